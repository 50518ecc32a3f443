"""Approximate nearest neighbours by largest inner product, over balanced
posting lists.

Vectors are dealt into lists of equal size by halving a sample again and again;
the centre of each list is a node of a graph in memory that links near centres.
A vector near the border of several lists is stored in each of them.  A query
walks the graph to the closest centres and reads the lists whose distance is
within a ratio of the closest one's.  That ratio is measured on the sample, so
that nearly all true neighbours are found.

For the inner product, vectors get one more coordinate that makes them equally
long; the closest vector is then the one with the largest product.  The few that
are longer than all of the sample can have a large product with any query: they
stand in lists of their own, of which every query reads one.  Copies of one
vector are one entry of the index.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from wattwise.llm.storage import stored, table
from wattwise.llm.words import mix

SAMPLE_ROWS = 20_000
LIST_ROWS = 500
MAX_LISTS = 8192
# Vectors of one list that are compared in one group; longer lists take several.
GROUP_ROWS = 20_000
LINKS, COPIES = 24, 3
# Centres that a walk keeps: for a query, and for a vector that looks for its own lists.
BEAM, NARROW = 64, 8
BORDER = 1.05
# Share of the sample's true neighbours that the distance ratio must reach.
REACH = 0.98


def _halved(x: np.ndarray, lists: int, draw: np.random.Generator) -> list[np.ndarray]:
    """Parts of ``x`` of equal size, cut between two means each time."""
    if lists <= 1 or len(x) < 2:
        return [x.mean(axis=0)] if len(x) else []
    a, b = x[draw.choice(len(x), 2, replace=False)]
    for _ in range(5):
        side = x @ (a - b) > (a @ a - b @ b) / 2
        if side.all() or not side.any():
            break
        a, b = x[side].mean(axis=0), x[~side].mean(axis=0)
    order = np.argsort(x @ (a - b), kind="stable")
    half = len(x) // 2
    return _halved(x[order[:half]], lists // 2, draw) + _halved(x[order[half:]], lists - lists // 2, draw)


@dataclass
class Centres:
    """List centres with a graph of near centres; ``ratio`` is the reach of a query."""

    points: np.ndarray
    longest: float
    links: np.ndarray | None = None
    ratio: float = 1.0

    def __post_init__(self):
        draw, n = np.random.default_rng(1), len(self.points)
        near = [np.argsort(((self.points - p)**2).sum(axis=1), kind="stable")[1:LINKS + 1] for p in self.points]
        # Far links keep the graph in one piece.
        self.links = np.column_stack([np.array(near).reshape(n, -1), draw.integers(0, n, (n, 4)), (np.arange(n) + 1) % n])

    def lifted(self, x: np.ndarray) -> np.ndarray:
        """Vectors with the coordinate that brings them to the greatest length."""
        rest = np.maximum(self.longest**2 - (x * x).sum(axis=1), 0)
        return np.column_stack([x, np.sqrt(rest)])

    def aimed(self, x: np.ndarray) -> np.ndarray:
        """Queries as points of the same length, without that coordinate."""
        return np.column_stack([x * (self.longest / np.linalg.norm(x, axis=1))[:, None], np.zeros(len(x))])

    def nearest(self, x: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and distances of the closest centres of each point, closest first.

        All points walk the graph together: each opens its closest unopened
        centre, and keeps the ``beam`` closest of those it has met.
        """
        n, size = len(x), len(self.points)
        beam = min(beam, size)
        own, lengths = (x * x).sum(axis=1)[:, None], (self.points**2).sum(axis=1)
        met, rows = np.zeros((n, size), bool), np.arange(n)[:, None]
        ids = np.zeros((n, beam), int)
        distances, opened = np.full((n, beam), np.inf), np.ones((n, beam), bool)
        new = np.zeros((n, 1), int)
        while True:
            far = np.sqrt(np.maximum(own + lengths[new] - 2 * np.einsum("ijk,ik->ij", self.points[new], x), 0))
            order = np.argsort(new, axis=1, kind="stable")
            twice = np.zeros(new.shape, bool)
            np.put_along_axis(twice, order[:, 1:], np.diff(np.take_along_axis(new, order, 1), axis=1) == 0, 1)
            far[met[rows, new] | twice] = np.inf
            met[rows, new] = True
            ids, distances = np.hstack([ids, new]), np.hstack([distances, far])
            opened = np.hstack([opened, np.isinf(far)])
            best = np.argsort(distances, axis=1, kind="stable")[:, :beam]
            ids, distances, opened = (np.take_along_axis(v, best, 1) for v in (ids, distances, opened))
            if opened.all():
                return ids, distances
            pick = opened.argmin(axis=1)[:, None]
            new = self.links[np.take_along_axis(ids, pick, 1)[:, 0]]
            np.put_along_axis(opened, pick, True, 1)


def build_centres(sample: np.ndarray, rows: int, wanted: int) -> Centres:
    """Centres for ``rows`` vectors, from a sample of them."""
    longest = float(np.linalg.norm(sample, axis=1).max(initial=1e-9)) * 1.0001
    centres = Centres(np.zeros((1, sample.shape[1] + 1)), longest)
    lists = int(min(MAX_LISTS, max(1, rows // LIST_ROWS), max(1, len(sample) // 2)))
    if not len(sample):
        return centres
    points = centres.lifted(sample)
    centres = Centres(np.array(_halved(points, lists, np.random.default_rng(0))), longest)
    tried = sample[:: max(1, len(sample) // 300)]
    found = np.argsort(-(tried @ sample.T), axis=1)[:, 1:wanted + 1]
    home = np.concatenate([centres.nearest(points[i:i + 1000], NARROW)[0][:, 0] for i in range(0, len(points), 1000)])
    ids, distances = centres.nearest(centres.aimed(tried))
    # How far, against the closest centre, the list of each true neighbour lies.
    there = home[found][:, :, None] == ids[:, None, :]
    needed = np.where(there.any(axis=2), (there * distances[:, None, :]).sum(axis=2), distances[:, -1:]) / distances[:, :1]
    centres.ratio = float(np.quantile(needed, REACH)) + 1e-6 if needed.size else np.inf
    return centres


def _matrix(lists: pa.Array) -> np.ndarray:
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(len(lists), -1)


def _posted(centres: Centres, query: bool, extra: int):
    """Lists of each vector: for a query those in reach, else its own and, near a border, others.

    Vectors beyond the greatest length are in each of ``extra`` lists, numbered
    from -1 down, among which the queries are dealt out.
    """
    def run(batches):
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.slice(i, 1000)
                x = _matrix(part.column("v"))
                ids, far = centres.nearest(centres.aimed(x)) if query else centres.nearest(centres.lifted(x), NARROW)
                keep = far <= far[:, :1] * (centres.ratio if query else BORDER)
                keep[:, 0] = True
                if not query:
                    keep[:, COPIES:] = False
                if query:
                    also = np.arange(len(x))
                    beyond = (mix(part.column("rep").to_numpy().astype(np.uint64)) % np.uint64(extra)).astype(np.int64)
                else:
                    longer = np.flatnonzero(np.linalg.norm(x, axis=1) > centres.longest)
                    keep[longer] = False
                    also, beyond = np.repeat(longer, extra), np.tile(np.arange(extra), len(longer))
                owner, place = np.nonzero(keep)
                lists = np.concatenate([ids[owner, place], -1 - beyond])
                yield pa.RecordBatch.from_arrays([part.column("rep").take(pa.array(np.concatenate([owner, also]))), pa.array(lists)],
                                                 ["rep", "list"])
    return run


def _compared(wanted: int):
    """One row for each query of a group: its best entries, as (-score, rep)."""
    def run(queries: pa.Table, entries: pa.Table) -> pa.Table:
        ids, sizes, away, found = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)], [np.zeros(0)], [np.zeros(0, np.int64)]
        if len(queries) and len(entries):
            v, reps = _matrix(entries.column("v")), entries.column("rep").to_numpy()
            ids.append(queries.column("rep").to_numpy())
            for i in range(0, len(queries), 500):
                scores = _matrix(queries.column("v").slice(i, 500)) @ v.T
                if len(reps) > wanted:  # all entries that tie with the last wanted one stay
                    keep = scores >= -np.partition(-scores, wanted - 1, axis=1)[:, wanted - 1:wanted]
                else:
                    keep = np.ones(scores.shape, bool)
                row, place = np.nonzero(keep)
                sizes.append(keep.sum(axis=1))
                away.append(-scores[row, place])
                found.append(reps[place])
        best = pa.StructArray.from_arrays([pa.array(np.concatenate(away)), pa.array(np.concatenate(found))], ["away", "rep"])
        ends = pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32))
        return pa.table({"query": pa.array(np.concatenate(ids)), "best": pa.ListArray.from_arrays(ends, best)})
    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                       wanted: int = 20) -> DataFrame:
    """(query_id, rank, id, score): for each row where ``is_query`` holds, the ``wanted``
    rows with the largest inner products, without itself; ties go to smaller ids.

    Vectors take no part if they are null or zero, hold null or non-finite
    numbers, or differ in length from most.  Rows that repeat an id count as one.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
                          F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where("id is not null and exists(v, x -> x <> 0) and forall(v, x -> x is not null and abs(x) < double('infinity'))")
    width = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("v") == (width["n"] if width else 0))
    key = [F.xxhash64("v").alias("h1"), F.xxhash64(F.lit(1), "v").alias("h2")]
    # A query can meet itself and `wanted` more copies of one vector, those with the smallest ids.
    copy = F.row_number().over(Window.partitionBy("h1", "h2").orderBy("id"))
    entries = stored(rows.select("id", "v", *key).withColumn("copy", copy).where(F.col("copy") <= wanted + 1)
                     .groupBy("h1", "h2").agg(F.min("id").alias("rep"), F.first("v").alias("v"),
                                              F.sort_array(F.collect_set("id")).alias("ids")), "vectors")
    asking = stored(rows.where("asks").select("id", *key).distinct().join(entries.select("h1", "h2", "rep"), ["h1", "h2"])
                    .select(F.col("id").alias("query_id"), F.col("rep").alias("query")), "queries")
    total = entries.count()
    share = F.pmod(F.xxhash64("rep"), F.lit(1_000_000)) < 1_000_000 * min(1.0, SAMPLE_ROWS / max(total, 1))
    sample = entries.where(share).select("v").toArrow()
    centres = build_centres(_matrix(sample.column("v")) if len(sample) else np.zeros((0, 1)), total, wanted)

    extra = asking.count() // GROUP_ROWS + 1
    posted = stored(entries.select("rep", "v").mapInArrow(_posted(centres, False, extra), "rep long, list long"), "lists")
    # One row for each list, at most MAX_LISTS and the extra ones.
    groups = posted.groupBy("list").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("groups"))
    asked = entries.join(asking.select(F.col("query").alias("rep")).distinct(), "rep", "left_semi").select("rep", "v")
    probes = (asked.mapInArrow(_posted(centres, True, extra), "rep long, list long").join(F.broadcast(groups), "list")
              .withColumn("part", F.explode(F.expr("sequence(0, groups - 1)"))).select("rep", "list", "part")
              .join(entries.select("rep", "v"), "rep"))
    filed = (posted.join(F.broadcast(groups), "list").withColumn("part", F.pmod(F.xxhash64("rep"), "groups"))
             .join(entries.select("rep", "v"), "rep").select(F.col("list").alias("own_list"), F.col("part").alias("own_part"), "rep", "v"))
    found = probes.groupBy("list", "part").cogroup(filed.groupBy("own_list", "own_part")).applyInArrow(
        _compared(wanted + 1), "query long, best array<struct<away: double, rep: long>>")
    # A query reads at most BEAM lists and an extra one, so its candidates fit in a row.  An entry is in at most COPIES lists.
    found = (found.groupBy("query").agg(F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, COPIES * (wanted + 1)).alias("best"))
             .select("query", F.inline("best")).groupBy("query", "rep").agg((-F.min("away")).alias("score")))
    # An entry's own id is its smallest, so ids of further entries cannot come first.
    found = found.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "rep"))).where(
        F.col("place") <= wanted + 1).drop("place")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    kept = (found.join(entries.select("rep", "ids"), "rep").select("query", "score", F.explode("ids").alias("id"))
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= wanted + 1).drop("place"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (asking.join(kept, "query").where("id <> query_id").withColumn("rank", rank).where(F.col("rank") <= wanted)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every twentieth id."""
    return nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
