"""Least-unserved dispatch of one battery, as a blocked parallel prefix scan.

For one battery the greedy rule is optimal: every MWh served counts the same
and stored energy does not leak, so waiting never pays.  In each slot, in
order from A = A0:

* shortage (D > 0): discharge min(O, D, A);
* surplus (D < 0): charge min(I, -D, (C - A) / E), nothing when E = 0;
* D = 0: nothing.

The stored energy after a slot is ``clamp(A + s, 0, C)`` with
``s = -min(O, D)`` in a shortage and ``s = E * min(I, -D)`` in a surplus.  Two
such steps compose to one of the same form ``a -> clamp(a + s, lo, hi)``, so
the recurrence is a prefix scan over an associative operator: each block of
slots folds to one triple in parallel, a short scan over the block triples
gives each block's opening energy, and the blocks then expand in parallel.
A long horizon therefore spreads over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SLOTS = 128

PARAMS = ["capacity_mwh", "initial_mwh", "max_charge_mw", "max_discharge_mw",
          "efficiency"]

_NEG_INF, _POS_INF = float("-inf"), float("inf")


def _clamp(v, lo, hi):
    return F.least(F.greatest(v, lo), hi)


def _step_shift(d, E, I, O):
    return (F.when(d > 0, -F.least(O, d))
            .when((d < 0) & (E > 0), E * F.least(I, -d))
            .otherwise(F.lit(0.0)))


def battery_flows(d, a, C, E, I, O):
    """(discharge, charge, end) of the single rule from stored energy ``a``."""
    dis = F.when(d > 0, F.least(O, d, a)).otherwise(F.lit(0.0))
    # Rounding may leave ``a`` a little above C.
    ch = (F.when((d < 0) & (E > 0), F.greatest(F.lit(0.0), F.least(I, -d, F.try_divide(C - a, E))))
          .otherwise(F.lit(0.0)))
    return dis, ch, F.least(C, a + E * ch - dis)


def hour_blocks(steps: DataFrame, keys: list[str], block_slots: int = BLOCK_SLOTS) -> DataFrame:
    """(keys, block, items): every key's slots and net demand, ``block_slots`` to a row."""
    return (steps.withColumn("block", F.floor(F.col("slot") / block_slots).cast("int"))
            .groupBy(*keys, "block")
            .agg(F.array_sort(F.collect_list(F.struct(
                F.col("slot"), F.col("net_mwh").alias("d")))).alias("items")))


def _opened(blocks: DataFrame, keys: list[str]) -> DataFrame:
    """Blocks, with the battery's parameters, and the energy stored as each one opens."""
    C, A0, I, O, E = (F.col(c) for c in PARAMS)
    # Fold the block to one clamp triple (s, lo, hi); identity is (0, -inf, inf).
    blocks = blocks.withColumn("triple", F.aggregate(
        "items",
        F.struct(F.lit(0.0).alias("s"), F.lit(_NEG_INF).alias("lo"),
                 F.lit(_POS_INF).alias("hi")),
        lambda acc, x: (lambda s: F.struct(
            (acc["s"] + s).alias("s"),
            _clamp(acc["lo"] + s, F.lit(0.0), C).alias("lo"),
            _clamp(acc["hi"] + s, F.lit(0.0), C).alias("hi")))(
                _step_shift(x["d"], E, I, O))))
    # Opening energy of each block: fold the earlier blocks' triples from A0.
    earlier = Window.partitionBy(*keys).orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn(
        "before", F.array_sort(F.collect_list(
            F.struct(F.col("block"), F.col("triple"))).over(earlier)))
    return blocks.withColumn("opening", F.aggregate(
        "before", A0,
        lambda a, t: _clamp(a + t["triple"]["s"], t["triple"]["lo"], t["triple"]["hi"])))


def single_rule(steps: DataFrame, keys: list[str],
                block_slots: int = BLOCK_SLOTS) -> DataFrame:
    """Apply the single-battery rule to every key's ordered slots.

    ``steps`` has the ``keys``, ``slot``, ``net_mwh`` (D) and the battery's
    ``capacity_mwh`` (C), ``initial_mwh`` (A0), ``max_charge_mw`` (I),
    ``max_discharge_mw`` (O) and ``efficiency`` (E), constant per key, with
    0 <= A0 <= C.  Returns one row per key and slot with ``net_mwh`` and the
    schedule columns ``start_mwh``, ``end_mwh``, ``charge_mwh``,
    ``discharge_mwh``, ``charge_flag`` and ``discharge_flag``.

    Shuffles: one on (keys, block) that builds the blocks, one of the blocks
    on the keys.  No Python workers.
    """
    C, _, I, O, E = (F.col(c) for c in PARAMS)
    group = [*keys, *PARAMS]
    blocks = _opened(hour_blocks(steps, group, block_slots), keys)
    # Expand each block from its opening energy.
    blocks = blocks.withColumn("starts", F.aggregate(
        "items",
        F.struct(F.col("opening").alias("a"),
                 F.array().cast("array<double>").alias("starts")),
        lambda acc, x: F.struct(
            battery_flows(x["d"], acc["a"], C, E, I, O)[2].alias("a"),
            F.concat(acc["starts"], F.array(acc["a"])).alias("starts")),
        lambda acc: acc["starts"]))
    rows = blocks.select(*group, F.explode(F.arrays_zip(
        F.col("items"), F.col("starts"))).alias("r"))
    d, a = F.col("r.items.d"), F.col("r.starts")
    dis, ch, end = battery_flows(d, a, C, E, I, O)
    return rows.select(
        *keys, F.col("r.items.slot").alias("slot"), d.alias("net_mwh"),
        a.alias("start_mwh"), end.alias("end_mwh"), ch.alias("charge_mwh"),
        dis.alias("discharge_mwh"),
        F.when(ch > 0, 1.0).otherwise(0.0).alias("charge_flag"),
        F.when(dis > 0, 1.0).otherwise(0.0).alias("discharge_flag"))


def unserved_of_blocks(blocks: DataFrame, keys: list[str]) -> DataFrame:
    """Total unserved energy per key under the rule, without its schedule.

    ``blocks`` are those of ``hour_blocks``, with the battery's parameters.
    """
    C, _, I, O, E = (F.col(c) for c in PARAMS)

    def step(acc, x):
        dis, _, end = battery_flows(x["d"], acc["a"], C, E, I, O)
        return F.struct(end.alias("a"), (acc["u"] + F.greatest(F.lit(0.0), x["d"] - dis)).alias("u"))

    unserved = F.aggregate("items", F.struct(F.col("opening").alias("a"), F.lit(0.0).alias("u")),
                           step, lambda acc: acc["u"])
    return (_opened(blocks, keys).select(*keys, unserved.alias("u"))
            .groupBy(*keys).agg(F.sum("u").alias("unserved_mwh")))


def unserved_of(schedule: DataFrame, keys: list[str]) -> DataFrame:
    """Total unserved energy per key of a single-battery schedule with net_mwh."""
    return (schedule.groupBy(*keys)
            .agg(F.sum(F.greatest(F.lit(0.0),
                                  F.col("net_mwh") - F.col("discharge_mwh")))
                 .alias("unserved_mwh")))
