"""Near duplicates of texts: minimum-rank signatures, banding, exact
verification and grouping.

Every text becomes the set of its word shingles.  In a signature each element
visits all slots in an order of its own, with ranks that rise from visit to
visit, and a slot keeps the least rank (SuperMinHash).  Ranks of one element are thus correlated, which
lowers the variance against independent hashes, and a text is done as soon as
all of its slots are filled.  Bands of slots name buckets of likely partners.

Texts of equal sets are one class with one representative.  Representatives
in a bucket are first compared with a leader of the bucket, not pair by pair.
Buckets that still hold several components are then searched for links between
these: similar sets share one of their rarest elements, so texts that only have
common passages are never compared.  Large buckets are searched block by block.
No link of a bucket is left out, and every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from wattwise.llm.components import components
from wattwise.llm.storage import stored, table
from wattwise.llm.words import mix, shingle_hashes, slices, split_words

SLOTS = 128
STEP = np.uint64(0xD1342543DE82EF95)
EMPTY = np.uint64(2**64 - 1)
# Chance that two texts exactly at the threshold share no band.
MISS = 1e-6
# Set elements in one block of documents that are compared with each other.
BLOCK_ELEMENTS = 1_000_000


def signatures(elements: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """SuperMinHash of ``n`` sets; ``owner`` says whose element each is.

    An element visits the slots in the order first + k * stride (an odd stride
    reaches each slot once); its k-th rank is k plus a random fraction.  All
    elements take their k-th visit together, and sets without an empty slot
    drop out, since later ranks cannot be lower.
    """
    out = np.full((n, SLOTS), EMPTY)
    flat = out.reshape(-1)
    first, stride = elements & np.uint64(SLOTS - 1), (elements >> np.uint64(7)) | np.uint64(1)
    for k in range(SLOTS):
        if not len(elements):
            break
        slot = ((first + stride * np.uint64(k)) & np.uint64(SLOTS - 1)).astype(np.int64)
        rank = np.uint64(k << 56) | (mix(elements + np.uint64(int(STEP) * (k + 1) % 2**64)) >> np.uint64(8))
        np.minimum.at(flat, owner * SLOTS + slot, rank)
        open_ids = np.unique(owner)
        full = np.ones(n, bool)
        full[open_ids] = (out[open_ids] != EMPTY).all(axis=1)
        left = ~full[owner]
        if not left.all():
            elements, owner, first, stride = elements[left], owner[left], first[left], stride[left]
    return out


def band_rows(similarity: float) -> int:
    """Most slots a band can have while a pair at the threshold is still found."""
    fits = [r for r in range(1, 17) if (1 - similarity**r) ** (SLOTS // r) <= MISS]
    return max(fits, default=1)


def _sets(text: pa.Array, size: int) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    for i, j in slices(text):
        found, at = shingle_hashes(split_words(text.slice(i, j - i)), size)
        yield i, j, [np.unique(found[at[k]:at[k + 1]]) for k in range(j - i)]


def _lists(rows: list[np.ndarray]) -> pa.Array:
    at = np.concatenate([[0], np.cumsum([len(x) for x in rows])]).astype(np.int32)
    flat = np.concatenate(rows) if rows else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(at), pa.array(flat.view(np.int64)))


def _fingerprints(size: int, rows: int):
    def run(batches):
        for batch in batches:
            for i, j, sets in _sets(batch.column("text"), size):
                n = np.array([len(x) for x in sets])
                elements, owner = np.concatenate(sets), np.repeat(np.arange(j - i), n)
                slots = signatures(elements, owner, j - i)[:, :SLOTS // rows * rows].reshape(j - i, -1, rows)
                bands = np.broadcast_to(np.arange(slots.shape[1], dtype=np.uint64), slots.shape[:2])
                for r in range(rows):
                    bands = mix(bands * np.uint64(5) + slots[:, :, r])
                sums = np.zeros((2, j - i), np.uint64)
                np.add.at(sums[0], owner, mix(elements))
                np.add.at(sums[1], owner, mix(elements ^ STEP))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(i, j - i), pa.array(n), pa.array(sums[0].view(np.int64)),
                     pa.array(sums[1].view(np.int64)), _lists([b if k else b[:0] for b, k in zip(bands, n)])],
                    ["id", "n", "h1", "h2", "bands"])
    return run


def _set_rows(size: int):
    def run(batches):
        for batch in batches:
            for i, j, sets in _sets(batch.column("text"), size):
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(i, j - i), _lists(sets)],
                                                 ["id", "elements"])
    return run


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("elements").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("elements").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: id, n_shingles, component_id (the smallest id
    reachable over links) and kept (the document is its component's smallest).

    Two documents are linked when 100 * |intersection| >= ``percent`` * |union|
    of their shingle sets.  A null, empty or blank text has an empty set and
    no links; a null id stays alone and is kept.  Rows that share an id count
    as one document with several texts.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    marks = stored(texts.mapInArrow(_fingerprints(shingle_words, band_rows(percent / 100)),
                                    "id long, n long, h1 long, h2 long, bands array<long>"), "fingerprints")
    key = ["n", "h1", "h2"]
    classes = marks.where("n > 0").groupBy(*key).agg(
        F.min("id").alias("rep"), F.first("bands").alias("bands"))
    classes = stored(classes, "classes")
    buckets = classes.select("rep", "n", F.explode("bands").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(buckets.join(sizes, "bucket", "left_semi").select("bucket", "rep", "n"), "members")
    sets = stored(texts.join(members.select(F.col("rep").alias("id")).distinct(), "id", "left_semi")
                  .mapInArrow(_set_rows(shingle_words), "id long, elements array<long>"), "sets")
    found = components(_verified(_leader_pairs(members, percent), sets, percent))
    first = found.select(F.col("a").alias("rep"), F.col("b").alias("first"))
    rest = components(_blocks(_still_open(members, first)).join(sets, "id").groupBy("bucket", "i", "j").applyInArrow(
        _links_between(percent), "a long, b long"))
    second = rest.select(F.col("a").alias("first"), F.col("b").alias("second"))
    roots = (classes.select("rep").join(first, "rep", "left").select("rep", F.coalesce("first", "rep").alias("first"))
             .join(second, "first", "left").select("rep", F.coalesce("second", "first").alias("root")))
    out = marks.select("id", *key).join(classes.select(*key, "rep").join(roots, "rep").select(*key, "root"), key, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("root", "id"))
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                      F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def _leader_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Each member with its bucket's leader, if their sizes allow a link.

    The leader is drawn anew for every bucket, so a document meets many.
    """
    leaders = stored(members.groupBy("bucket").agg(
        F.min_by(F.struct("rep", "n"), F.xxhash64("rep", "bucket")).alias("x"))
        .select("bucket", "x.*").toDF("bucket", "b", "m"), "leaders")
    return (members.withColumnRenamed("rep", "a").join(leaders, "bucket")
            .where(f"a <> b and 100 * least(n, m) >= {percent} * greatest(n, m)").select("a", "b").distinct())


def _still_open(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members of the buckets that hold several components, with their component."""
    placed = members.join(roots, "rep", "left").withColumn("root", F.coalesce("first", "rep")).drop("first")
    split = placed.groupBy("bucket").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x < y")
    return stored(placed.join(split.select("bucket"), "bucket", "left_semi"), "open")


def _blocks(members: DataFrame) -> DataFrame:
    """(id, root, bucket, i, j): the members of each bucket, dealt into blocks.

    A bucket's blocks hold about BLOCK_ELEMENTS elements each, and every two of
    its blocks meet in one group (i, j).
    """
    blocks = members.groupBy("bucket").agg(F.ceil(F.sum("n") / BLOCK_ELEMENTS).alias("blocks"))
    own, other = F.expr("pmod(xxhash64(rep), blocks)"), F.col("other")
    return (members.join(blocks, "bucket")
            .select(F.col("rep").alias("id"), "root", "bucket", own.alias("own"),
                    F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
            .select("id", "root", "bucket", F.least("own", other).alias("i"), F.greatest("own", other).alias("j")))


def _links_between(percent: int):
    """Links between the components of a group, as pairs of components; one is enough for each two.

    Two sets that are similar enough share an element among the rarest of both,
    so only those elements lead to partners.  Members of the group's largest
    component need no search: any link of theirs is found from its other end.
    """
    def run(group: pa.Table) -> pa.Table:
        names, root = np.unique(group.column("root").to_numpy(), return_inverse=True)
        lists = group.column("elements").combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        owner = np.repeat(np.arange(len(root)), sizes)
        _, element, uses = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        order = np.lexsort((element, uses[element], owner))
        element = element[order]
        at = np.concatenate([[0], np.cumsum(sizes)])
        rare = np.arange(len(element)) - at[owner] <= sizes[owner] * (100 - percent) // 100
        finder = np.flatnonzero(rare)[np.argsort(element[rare], kind="stable")]
        keys, owners = element[finder], owner[finder]
        marked = np.zeros(len(uses), bool)
        a, b = [], []
        for k in np.flatnonzero(root != np.bincount(root).argmax()):
            own = element[at[k]:at[k + 1]]
            rarest = own[rare[at[k]:at[k + 1]]]
            low, high = np.searchsorted(keys, rarest), np.searchsorted(keys, rarest, "right")
            near = np.unique(np.concatenate([owners[i:j] for i, j in zip(low, high)]))
            near = near[(root[near] != root[k]) & (100 * np.minimum(sizes[near], sizes[k])
                                                   >= percent * np.maximum(sizes[near], sizes[k]))]
            marked[own] = True
            for other in near:
                if root[other] != root[k]:
                    shared = np.count_nonzero(marked[element[at[other]:at[other + 1]]])
                    if 100 * shared >= percent * (sizes[k] + sizes[other] - shared):
                        a.append(names[root[k]])
                        b.append(names[root[other]])
                        root[root == root[other]] = root[k]
            marked[own] = False
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies in ``documents``: 3-word shingles, similarity 0.85."""
    return near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, percent=85)
