"""Completing series: lost and bad readings are filled from their neighbours.

A series is cut into blocks of slots, one row each.  Every block learns the nearest
good value before and after it from the other blocks, so a gap may span many blocks.
Within a block, each good value is followed by the slots up to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_SLOTS = 512
KEY = ["scenario_id", "role", "source"]


def repair_series(series: DataFrame, block_slots: int = BLOCK_SLOTS) -> DataFrame:
    """One row per series and slot from 0 to the series' largest slot: mwh and filled.

    A missing, NaN or infinite value lies on the straight line between the nearest
    good values on both sides, and equals the nearest one where only one side has
    any.  A series without good values stays NULL and counts as not filled.  Slots
    below 0 are left out.
    """
    good = F.when(F.abs("mwh") < float("inf"), F.struct("slot", "mwh"))
    found = (series.where("slot >= 0").withColumn("block", F.expr(f"slot div {block_slots}").cast("int"))
             .groupBy(*KEY, "block").agg(F.max("slot").alias("last"), F.array_sort(F.collect_list(good)).alias("values")))
    # Of rows that repeat a slot, the least value counts.
    found = found.withColumn("values", F.filter(
        "values", lambda x, k: (k == 0) | (F.get("values", k - 1)["slot"] != x["slot"])))
    blocks = f"over (partition by {', '.join(KEY)} order by block)"
    around = found.select(
        *KEY, "block", "last", "values", F.expr(f"lag(block, 1, -1) {blocks}").alias("block_before"),
        F.expr(f"lead(block) {blocks}").isNull().alias("is_last"),
        F.expr(f"lag(get(values, size(values) - 1)) ignore nulls {blocks}").alias("earlier"),
        F.expr(f"lead(get(values, 0)) ignore nulls {blocks}").alias("later"))
    # Blocks without any row come with the next one that has some.
    every = around.select(*KEY, "last", "is_last", "earlier", F.col("block").alias("found_block"), F.col("values").alias("found"),
                          F.col("later").alias("found_later"), F.explode(F.sequence(F.col("block_before") + 1, "block")).alias("block"))
    own = F.col("block") == F.col("found_block")
    every = every.select(
        *KEY, "earlier", F.when(own, F.col("found")).otherwise(F.slice("found", 1, 0)).alias("values"),
        F.when(own, F.col("found_later")).otherwise(F.coalesce(F.get("found", F.lit(0)), "found_later")).alias("later"),
        (F.col("block") * block_slots).alias("begin"),
        F.when(own & F.col("is_last"), F.col("last")).otherwise((F.col("block") + 1) * block_slots - 1).alias("end"))
    # Stretches of slots between two good values, the first of which is the stretch's first slot or lies before the block.
    stretches = every.select(*KEY, "begin", "end", F.explode(F.arrays_zip(
        F.concat(F.array("earlier"), "values").alias("a"), F.concat("values", F.array("later")).alias("b"))).alias("x"))
    a, b = F.col("a"), F.col("b")
    stretches = stretches.select(*KEY, "begin", "end", F.col("x.a").alias("a"), F.col("x.b").alias("b"))
    first = F.greatest("begin", a["slot"])
    last = F.least("end", b["slot"] - 1)
    slots = stretches.where(first <= last).select(*KEY, "a", "b", F.explode(F.sequence(first, last)).alias("slot"))
    share = (F.col("slot") - a["slot"]) / (b["slot"] - a["slot"])
    kept = F.coalesce(F.col("slot") == a["slot"], F.lit(False))
    line = (F.when(kept | b.isNull(), a["mwh"]).when(a.isNull(), b["mwh"])
            .otherwise(a["mwh"] * (1 - share) + b["mwh"] * share))
    return slots.select(*KEY, "slot", line.alias("mwh"), (~kept & (a.isNotNull() | b.isNotNull())).alias("filled"))
