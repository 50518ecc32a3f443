"""Merkle manifest of a table: one digest that fixes every row, and a short proof for each.

Every row is a leaf, in the order of its id within its group (a language, say).
Runs of eight neighbours hash to their parent until one node is left, the
group's subroot; the subroots hash to the root in the same way.  Whoever knows
the root can check a row from its siblings' digests alone.

All nodes of a level are worked out together: lag and lead columns at fixed
offsets, masked by a node's slot in its run and by the run's length, are its
siblings, and the first child of each run hashes the parent.  Windows cover
ranges of positions, so a group may hold any share of the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from wattwise.llm.storage import stored

RUN = 8
# Positions in one window; whole runs.
RANGE = RUN**4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each as byte count, colon and value; a null is a dash."""
    texts = [x.cast("string") for x in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x), F.lit(":"), x), F.lit("-")) for x in texts]), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``at``, the position within ``family``, and ``n``, the family's size.

    A sort by ranges gives every task a stretch of the order; counts of the
    stretches then say where each of them begins.
    """
    key = ["family", F.asc_nulls_first("id"), "node"]
    ranked = stored(leaves.repartitionByRange(*key).sortWithinPartitions(*key).select(
        "*", F.spark_partition_id().alias("stretch"), F.monotonically_increasing_id().alias("row")), "ordered")
    stretches = ranked.groupBy("family", "stretch").agg(F.count("*").alias("rows"), F.min("row").alias("first"))
    family = Window.partitionBy("family")
    earlier = F.sum("rows").over(family.orderBy("stretch")) - F.col("rows")
    stretches = stretches.select("family", "stretch", (earlier - F.col("first")).alias("shift"),
                                 F.sum("rows").over(family).alias("n"))
    return ranked.join(stretches, ["family", "stretch"]).select(
        *leaves.columns, (F.col("row") + F.col("shift")).alias("at"), "n")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the digests ``before`` and ``after`` each node in its run."""
    order = Window.partitionBy("family", F.expr(f"at div {RANGE}")).orderBy("at")
    slot = F.col("at") % RUN
    length = F.least(F.lit(RUN), F.col("n") - F.col("at") + slot)
    before = [F.when(slot >= k, F.lag("node", k).over(order)) for k in range(RUN - 1, 0, -1)]
    after = [F.when(slot + k < length, F.lead("node", k).over(order)) for k in range(1, RUN)]
    return nodes.select("*", F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes (family, at, n, node, before, after) of each level, from the leaves up
    to the last node of the largest family; a family's last node has n = 1."""
    levels, nodes = [], leaves
    largest = leaves.agg(F.max("n")).first()[0] or 0
    while True:
        levels.append(stored(_with_siblings(nodes), "level"))
        if largest <= 1:
            return levels
        largest = -(-largest // RUN)
        nodes = levels[-1].where(f"n > 1 and at % {RUN} = 0").select(
            "family", F.expr(f"at div {RUN}").alias("at"), F.ceil(F.col("n") / RUN).alias("n"),
            F.sha2(F.concat("node", "after"), 256).alias("node"))


def _tops(levels: list[DataFrame]) -> DataFrame:
    """(family, top): the last node of each family."""
    return reduce(DataFrame.union, [x.where("n = 1").select("family", F.col("node").alias("top")) for x in levels])


def _with_proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with ``proof``, the siblings on every level from the leaf upwards.

    ``tops`` holds the proof of each family's last node, and further columns to
    hand down.  Each level takes them from the one above, in joins by parent.
    """
    handed = [x for x in tops.columns if x not in ("family", "proof")]
    above = None
    for level in reversed(levels):
        last = level.where("n = 1").join(tops, "family")
        if above is not None:
            parents = above.select("family", F.col("at").alias("parent"), F.col("proof").alias("upper"), *handed)
            own = F.array(F.struct("before", "after"))
            rest = level.where("n > 1").withColumn("parent", F.expr(f"at div {RUN}")).join(parents, ["family", "parent"])
            last = last.unionByName(rest.withColumn("proof", F.concat(own, "upper")).drop("parent", "upper"))
        above = last
    return above


def manifest(docs: DataFrame, id_col: str = "doc_id", group_col: str = "lang", fields: tuple[str, ...] = FIELDS,
             received: dict[str, str] | None = None) -> DataFrame:
    """One row per input row: id, leaf, subroot, root, proof and received_leaf.

    ``fields`` are the columns that the digests cover.  ``received`` names, for
    some of them, the column with the value as it arrived elsewhere;
    ``received_leaf`` is the digest with those values (else the leaf itself).
    Rows without a group form one of their own, which comes first; rows without
    an id come first in their group; repeated ids are ordered by digest, and
    equal rows are separate leaves.  Other columns are ignored.
    """
    arrived = [F.col((received or {}).get(x, x)) for x in fields]
    family = F.coalesce(F.concat(F.lit("+"), F.col(group_col).cast("string")), F.lit(""))
    leaves = stored(docs.select(F.col(id_col).alias("id"), family.alias("family"),
                                row_digest(*[F.col(x) for x in fields]).alias("node"),
                                row_digest(*arrived).alias("received_leaf")), "leaves")
    levels = _levels(_numbered(leaves))
    subroots = stored(_tops(levels).select(F.lit("").alias("family"), F.col("family").alias("id"),
                                           F.col("top").alias("node")), "subroots")
    upper = _levels(_numbered(subroots))
    none = F.expr("cast(array() as array<struct<before: string, after: string>>)")
    groups = _with_proofs(upper, _tops(upper).select("family", none.alias("proof"), F.col("top").alias("root")))
    rows = _with_proofs(levels, groups.select(F.col("id").alias("family"), "proof", F.col("node").alias("subroot"), "root"))
    return rows.select(F.col("id").alias(id_col), F.col("node").alias("leaf"), "subroot", "root", "proof", "received_leaf")


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, x: F.sha2(F.concat(x["before"], node, x["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(proof, lambda x: F.concat(x["before"], x["after"])), ""), 256)


def verified_rows(docs: DataFrame, received: dict[str, str] | None = None, **columns: object) -> DataFrame:
    """Check rows as ``received`` against the manifest of ``docs`` (see ``manifest``).

    ``verified`` is whether the received row and the original siblings lead to the root.
    """
    made = manifest(docs, received=received, **columns)
    folded = folded_root(F.col("received_leaf"), F.col("proof"))
    return made.select(made.columns[0], "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                       folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
