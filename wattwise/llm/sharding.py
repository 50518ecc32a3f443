"""Deal documents into shards of nearly equal bytes, by histogram sort.

Documents are ordered by a key made from their text and id, so equal texts lie
next to each other, and a text with very many copies can still be split.  The
boundaries between shards are found by counting: the bytes below a few hundred
candidate keys are summed over all partitions, and the candidates close in on
each wanted boundary until it is within the tolerance.  Only then do the rows
move, once.

Everything is built-in column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from wattwise.llm.storage import stored, table

KEY_BITS, ID_BITS = 62, 22
PROBES = 256
# Wanted precision of a boundary, as a share of one shard.
TOLERANCE = 0.001
# Rows of one shard that are numbered together.
ROWS_TOGETHER = 500_000


@dataclass
class Boundary:
    """A wanted boundary lies at a key from ``low`` to ``high``; ``below`` is the size under ``low``."""

    target: float
    low: int = 0
    high: int = 1 << KEY_BITS
    below: int = 0
    key: int | None = None


def _counted(rows: DataFrame, ranges: list[tuple[int, int]]) -> dict[tuple[int, int], dict[int, int]]:
    """Exact size in each of PROBES steps of every range, summed over all partitions."""
    which, step = F.lit(None).cast("int"), F.lit(None).cast("long")
    for k, (low, high) in enumerate(ranges):
        inside = (F.col("key") >= low) & (F.col("key") < high)
        which = F.when(inside, k).otherwise(which)
        step = F.when(inside, F.expr(f"(key - {low}L) div {_width(low, high)}L")).otherwise(step)
    found: dict[tuple[int, int], dict[int, int]] = {x: {} for x in ranges}
    sums = rows.select(which.alias("range"), step.alias("step"), "size").where("range is not null")
    for row in sums.groupBy("range", "step").agg(F.sum("size").alias("size")).collect():
        found[ranges[row["range"]]][row["step"]] = row["size"]
    return found


def _width(low: int, high: int) -> int:
    return -(-(high - low) // PROBES)


def boundaries(rows: DataFrame, shards: int) -> list[int]:
    """Keys that part ``rows`` (key, size) into ``shards`` of nearly equal size."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    wanted = [Boundary(total * k / shards) for k in range(1, shards)]
    while open_ones := [x for x in wanted if x.key is None]:
        found = _counted(rows, sorted({(x.low, x.high) for x in open_ones}))
        for x in open_ones:
            width, below = _width(x.low, x.high), x.below
            sizes, step = found[x.low, x.high], 0
            for step in sorted(sizes):
                if below + sizes[step] >= x.target:
                    break
                below += sizes[step]
            low, above = x.low + step * width, below + sizes.get(step, 0)
            near, edge = min((abs(x.target - below), low), (abs(above - x.target), min(low + width, x.high)))
            if near <= TOLERANCE * total / shards or width == 1:
                x.key = edge
            x.low, x.high, x.below = low, min(low + width, x.high), below
    return [x.key for x in wanted]


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 24,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Every row's id, size (UTF-8 bytes of the text and 8 more), text_crc32, shard
    (0 to shards - 1), slot (gapless from 0 in its shard) and the columns ``keep``.

    A null text has no bytes.  Rows that agree in id and text share a key and
    thus a shard.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    copy = F.shiftrightunsigned(F.xxhash64(text), 64 - (KEY_BITS - ID_BITS))
    own = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << ID_BITS))
    rows = stored(docs.select(
        F.col(id_col).cast("long").alias("id"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("crc"), (F.shiftleft(copy, ID_BITS) + own).alias("key"), F.struct(F.lit(0), *keep).alias("kept")),
        "shard-keys")
    shard: Column = F.lit(0)
    for k, key in enumerate(boundaries(rows, shards), 1):
        shard = F.when(F.col("key") >= key, k).otherwise(shard)
    parts = 16 + rows.count() // (shards * ROWS_TOGETHER)
    dealt = rows.withColumn("shard", shard).withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(parts)))
    # One row for each shard and part: where the part's slots begin.
    starts = dealt.groupBy("shard", "part").count().withColumn(
        "first", F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("key", "id"))
    return (dealt.withColumn("place", place).join(F.broadcast(starts), ["shard", "part"])
            .select(F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard",
                    (F.col("first") + F.col("place") - 1).alias("slot"), *[F.col(f"kept.{x}") for x in keep]))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All of ``documents`` in 24 shards of nearly equal bytes."""
    return assign_shards(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
