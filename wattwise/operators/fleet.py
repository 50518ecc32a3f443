"""Dispatch of fleets of several batteries, and cheap bounds on their optimum.

Most fleets need no search: a greedy schedule, folded in column expressions,
meets a lower bound.  The others go to the NumPy solver in ``lp``.  Exact fleet
dispatch cannot be cut into independent pieces of the horizon (an early move may
depend on a late need), so each scenario is handled whole inside one task.  Spark spreads scenarios over
tasks: one row per scenario carries its net demand and battery limits as
arrays, hash-partitioned by ``scenario_id`` into an explicit number of
partitions so that adaptive execution does not fold CPU-heavy scenarios
together.  A task's memory is bounded by the horizon length, not by the data
volume, since supplies are netted off beforehand by a distributed aggregate.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwise.operators.lp import solve_fleet
from wattwise.operators.single import battery_flows, single_rule, unserved_of
from wattwise.session import new_work_dir

BATTERY_FIELDS = ["battery_id", "capacity_mwh", "initial_mwh", "max_charge_mw",
                  "max_discharge_mw", "efficiency"]

FLEET_SCHEDULE_SCHEMA = (
    "scenario_id long, battery_id int, slot int, start_mwh double, "
    "end_mwh double, charge_mwh double, discharge_mwh double, "
    "charge_flag double, discharge_flag double, solve_status string")


def fleet_problems(net: DataFrame, limits: DataFrame,
                   time_limits: DataFrame | None = None) -> DataFrame:
    """One row per scenario: net demand by slot and the battery limits, as arrays.

    ``time_limits`` (scenario_id, time_limit_s) is optional; without it no
    scenario has a limit.
    """
    demand = (net.groupBy("scenario_id")
              .agg(F.array_sort(F.collect_list(F.struct("slot", "net_mwh"))).alias("d"))
              .select("scenario_id", F.col("d.slot").alias("slots"),
                      F.col("d.net_mwh").alias("net")))
    fleet = (limits.groupBy("scenario_id")
             .agg(F.array_sort(F.collect_list(F.struct(*BATTERY_FIELDS))).alias("batteries")))
    problems = demand.join(fleet, "scenario_id")
    if time_limits is not None:
        problems = problems.join(time_limits, "scenario_id", "left")
    else:
        problems = problems.withColumn("time_limit_s", F.lit(None).cast("double"))
    return problems


def _solve_batches(batches):
    """Schedules of the scenarios in ``batches``, handed on one scenario at a time."""
    for pdf in batches:
        for row in pdf.itertuples(index=False):
            slots = np.asarray(row.slots, dtype=np.int32)
            ids = np.array([b["battery_id"] for b in row.batteries], dtype=np.int32)
            limits = [np.array([b[k] for b in row.batteries], dtype=float) for k in BATTERY_FIELDS[1:]]
            limit = row.time_limit_s
            limit = float(limit) if limit is not None and not pd.isna(limit) and limit > 0 else None
            A, P, H, status = solve_fleet(np.asarray(row.net, dtype=float), *limits, time_limit_s=limit)
            n, m = P.shape
            yield pd.DataFrame({
                "scenario_id": np.full(n * m, row.scenario_id, dtype=np.int64),
                "battery_id": np.tile(ids, n),
                "slot": np.repeat(slots, m),
                "start_mwh": A[:-1].ravel(),
                "end_mwh": A[1:].ravel(),
                "charge_mwh": H.ravel(),
                "discharge_mwh": P.ravel(),
                "charge_flag": (H.ravel() > 0).astype(float),
                "discharge_flag": (P.ravel() > 0).astype(float),
                "solve_status": status,
            })


def dispatch_fleet(net: DataFrame, limits: DataFrame,
                   time_limits: DataFrame | None = None,
                   num_partitions: int | None = None) -> DataFrame:
    """Jointly optimal schedule for each scenario's fleet, one row per battery and slot.

    Scenarios must be feasible (0 <= A0 <= C for every battery).  The column
    ``solve_status`` is 'optimal' when a bound proves the schedule, 'time_limit'
    when the scenario's limit ended the search first, and 'unproven' when
    rounding did (the schedule is then the best one found, never worse than the
    fixed-order cascade).
    """
    problems = fleet_problems(net, limits, time_limits)
    spark = problems.sparkSession
    if num_partitions is None:
        num_partitions = max(8, spark.sparkContext.defaultParallelism * 4)
    path = new_work_dir(spark, "fleets")
    with_proofs(problems.repartition(num_partitions, "scenario_id")).write.parquet(path)
    problems = spark.read.parquet(path)
    hard = problems.where("not settled").select("scenario_id", "slots", "net", "batteries", "time_limit_s")
    return _settled_schedules(problems.where("settled")).unionByName(
        hard.repartition(num_partitions, "scenario_id").mapInPandas(_solve_batches, FLEET_SCHEDULE_SCHEMA))


# --- fleets that need no search --------------------------------------------
#
# The cascade (every battery in turn takes what the earlier ones left) is a
# feasible schedule.  It is optimal where its unserved energy equals a lower
# bound: that of all batteries pooled into one, or the minimum cut.

# Slots folded before their results join those of the whole horizon.
FOLD_SLOTS = 128
# The minimum cut keeps a number for every subset of the fleet.
MOST_CUT_BATTERIES = 8
# Relative gap to a lower bound at which a schedule counts as optimal.
PROOF = 1e-9


def _pooled(batteries: Column) -> Column:
    """One battery with the fleet's summed limits and its best efficiency."""
    def total(name):
        return F.aggregate(batteries, F.lit(0.0), lambda s, b: s + b[name]).alias(name)
    return F.struct(F.lit(-1).alias("battery_id"), *[total(x) for x in BATTERY_FIELDS[1:5]],
                    F.array_max(F.transform(batteries, lambda b: b["efficiency"])).alias("efficiency"))


def _alike(batteries: Column) -> Column:
    """Whether all batteries differ in size only; such a fleet acts like one battery."""
    first = batteries[0]

    def in_proportion(b, name):
        own, same = b[name] * first["capacity_mwh"], first[name] * b["capacity_mwh"]
        return F.abs(own - same) <= 1e-12 * F.abs(same)
    return F.forall(batteries, lambda b: (b["capacity_mwh"] > 0) & (b["efficiency"] == first["efficiency"])
                    & reduce(Column.__and__, [in_proportion(b, x) for x in BATTERY_FIELDS[2:5]]))


def _cascade(net: Column, batteries: Column) -> Column:
    """(levels, unserved, openings): the fleet's last stored energies, its unserved
    energy, and the stored energies as each slot opens."""
    def slot(state, d):
        step = _cascade_step(d, batteries, state["levels"])
        return F.struct(step["lv"].alias("levels"),
                        (state["unserved"] + F.greatest(F.lit(0.0), step["r"])).alias("unserved"),
                        F.concat(state["openings"], F.array(state["levels"])).alias("openings"))

    def block(state, k):
        start = F.struct(state["levels"], state["unserved"],
                         F.expr("cast(array() as array<array<double>>)").alias("openings"))
        return F.aggregate(F.slice(net, k * FOLD_SLOTS + 1, F.lit(FOLD_SLOTS)), start, slot, lambda end: F.struct(
            end["levels"].alias("levels"), end["unserved"].alias("unserved"),
            F.concat(state["openings"], F.array(end["openings"])).alias("openings")))

    begin = F.struct(F.transform(batteries, lambda b: b["initial_mwh"]).alias("levels"), F.lit(0.0).alias("unserved"),
                     F.expr("cast(array() as array<array<array<double>>>)").alias("openings"))
    return F.aggregate(F.sequence(F.lit(0), F.floor((F.size(net) - 1) / FOLD_SLOTS).cast("int")), begin, block,
                       lambda end: F.struct(end["levels"].alias("levels"), end["unserved"].alias("unserved"),
                                            F.flatten(end["openings"]).alias("openings")))


# With one efficiency the program is a maximum flow over time.  ``x`` numbers the
# subsets of the fleet that a cut leaves on the source's side; the fold keeps the
# least cut that ends in each subset.  Batteries change sides one after the other,
# and only leaving costs: their capacity.
_MINIMUM_CUT = """
    aggregate(net, 0D, (s, d) -> s + greatest(0D, d)) - array_min(aggregate(
        net,
        transform(subsets, x -> aggregate(cells, 0D, (s, c) -> s + if(x & c.bit = 0, c.b.initial_mwh, 0D))),
        (cut, d) -> transform(
            aggregate(cells, cut, (now, c) -> transform(now, (y, x) ->
                least(y, now[x ^ c.bit] + if(x & c.bit = 0, c.b.capacity_mwh, 0D)))),
            (y, x) -> y + if(d > 0, least(d, outputs[x]), batteries[0].efficiency * least(-d, inputs[x])))))
"""


def minimum_cut(problems: DataFrame, wanted: Column | None = None) -> DataFrame:
    """``problems`` with ``cut_mwh``: the least unserved energy of any schedule, for
    fleets of one efficiency and at most MOST_CUT_BATTERIES batteries; else NULL.
    With ``wanted``, only where that holds."""
    fits = F.expr(f"size(batteries) <= {MOST_CUT_BATTERIES} and forall(batteries, b -> b.efficiency = batteries[0].efficiency)")
    fits = fits if wanted is None else wanted & fits
    given = problems.columns
    return (problems
            .withColumn("cells", F.expr("transform(batteries, (b, k) -> struct(shiftleft(1, k) as bit, b))"))
            .withColumn("subsets", F.when(fits, F.expr("sequence(0, shiftleft(1, size(batteries)) - 1)")))
            .withColumn("outputs", F.expr("transform(subsets, x -> aggregate(cells, 0D, (s, c) -> "
                                          "s + if(x & c.bit = 0, 0D, c.b.max_discharge_mw)))"))
            .withColumn("inputs", F.expr("transform(subsets, x -> aggregate(cells, 0D, (s, c) -> "
                                         "s + if(x & c.bit = 0, c.b.max_charge_mw, 0D)))"))
            .withColumn("cut_mwh", F.when(fits, F.expr(_MINIMUM_CUT))).select(*given, "cut_mwh"))


def with_proofs(problems: DataFrame) -> DataFrame:
    """``problems`` with the cascade's schedule and ``settled``, whether a bound proves it.

    A fleet of batteries that differ in size only acts as one, whose flows are
    split by size.  Fleets with infinite or missing limits are left to the solver.
    """
    finite = F.forall("batteries", lambda b: reduce(Column.__and__, [
        F.coalesce(F.abs(b[x]) < float("inf"), F.lit(False)) for x in BATTERY_FIELDS[1:]]))
    known = problems.withColumn("finite", finite).withColumn("alike", F.col("finite") & _alike(F.col("batteries")))
    known = known.withColumn("acting", F.when(F.col("alike"), F.array(_pooled(F.col("batteries")))).otherwise(F.col("batteries")))
    bounded = (known.withColumn("cascade", F.when(F.col("finite"), _cascade(F.col("net"), F.col("acting"))))
               .withColumn("pooled_mwh", F.when(F.col("finite"), _cascade(
                   F.col("net"), F.array(_pooled(F.col("batteries"))))["unserved"])))

    def meets(bound):
        return F.coalesce(F.col("cascade.unserved") - bound <= PROOF * F.greatest(F.lit(1.0), bound), F.lit(False))
    # No filter on the bound: Spark would fold every horizon once more for it, ahead of the shuffle.
    bounded = bounded.withColumn("settled", meets(F.col("pooled_mwh")))
    return (minimum_cut(bounded, ~F.col("settled"))
            .withColumn("settled", F.col("settled") | (F.col("finite") & meets(F.col("cut_mwh")))).drop("cut_mwh"))


def _settled_schedules(problems: DataFrame) -> DataFrame:
    """The schedules of settled fleets, one row per battery and slot."""
    def flows(state, x):
        b, a, r = x["b"], x["a"], state["r"]
        out, taken, end = battery_flows(r, a, b["capacity_mwh"], b["efficiency"], b["max_charge_mw"], b["max_discharge_mw"])
        return F.struct((r - out + taken).alias("r"), F.concat(state["flows"], F.array(F.struct(
            a.alias("start"), end.alias("end"), taken.alias("taken"), out.alias("out")))).alias("flows"))

    empty = F.expr("cast(array() as array<struct<start: double, end: double, taken: double, out: double>>)")
    slots = problems.select("scenario_id", "batteries", "acting", "alike", F.explode(F.arrays_zip(
        "slots", "net", F.col("cascade.openings").alias("openings"))).alias("x"))
    acted = slots.withColumn("flows", F.aggregate(
        F.arrays_zip(F.col("acting").alias("b"), F.col("x.openings").alias("a")),
        F.struct(F.col("x.net").alias("r"), empty.alias("flows")), flows, lambda s: s["flows"]))
    rows = acted.select("scenario_id", "acting", "alike", "flows", F.col("x.slots").alias("slot"),
                        F.posexplode("batteries").alias("k", "b"))
    flow = F.when(F.col("alike"), F.col("flows")[0]).otherwise(F.get("flows", "k"))
    share = F.when(F.col("alike"), F.col("b.capacity_mwh") / F.col("acting")[0]["capacity_mwh"]).otherwise(1.0)
    rows = rows.select("scenario_id", F.col("b.battery_id").alias("battery_id"), "slot", flow.alias("f"), share.alias("share"))
    return rows.select(
        "scenario_id", "battery_id", "slot", (F.col("f.start") * F.col("share")).alias("start_mwh"),
        (F.col("f.end") * F.col("share")).alias("end_mwh"), (F.col("f.taken") * F.col("share")).alias("charge_mwh"),
        (F.col("f.out") * F.col("share")).alias("discharge_mwh"), (F.col("f.taken") > 0).cast("double").alias("charge_flag"),
        (F.col("f.out") > 0).cast("double").alias("discharge_flag"), F.lit("optimal").alias("solve_status"))


# --- bounds ----------------------------------------------------------------

def pooled_battery(limits: DataFrame) -> DataFrame:
    """One battery per scenario with the fleet's summed C, A0, I, O and best E."""
    return (limits.groupBy("scenario_id")
            .agg(F.sum("capacity_mwh").alias("capacity_mwh"),
                 F.sum("initial_mwh").alias("initial_mwh"),
                 F.sum("max_charge_mw").alias("max_charge_mw"),
                 F.sum("max_discharge_mw").alias("max_discharge_mw"),
                 F.max("efficiency").alias("efficiency")))


def _cascade_step(d, batteries, levels):
    """One slot of the cascade: each battery in order acts on what is left."""
    def per_battery(state, bl):
        b, r = bl["b"], state["r"]
        out, taken, end = battery_flows(r, bl["a"], b["capacity_mwh"], b["efficiency"], b["max_charge_mw"],
                                        b["max_discharge_mw"])
        return F.struct((r - out + taken).alias("r"), F.concat(state["lv"], F.array(end)).alias("lv"))
    return F.aggregate(
        F.arrays_zip(batteries.alias("b"), levels.alias("a")),
        F.struct(d.alias("r"), F.array().cast("array<double>").alias("lv")),
        per_battery)


def cascade_unserved(net: DataFrame, limits: DataFrame) -> DataFrame:
    """Unserved energy of the fixed-order cascade, per scenario (an upper bound)."""
    problems = fleet_problems(net, limits)
    init = F.struct(
        F.transform("batteries", lambda b: b["initial_mwh"]).alias("levels"),
        F.lit(0.0).alias("unserved"))

    def merge(acc, d):
        step = _cascade_step(d, F.col("batteries"), acc["levels"])
        return F.struct(step["lv"].alias("levels"),
                        (acc["unserved"] + F.greatest(F.lit(0.0), step["r"])).alias("unserved"))

    return problems.select(
        "scenario_id",
        F.aggregate("net", init, merge, lambda acc: acc["unserved"]).alias("cascade_mwh"))


def fleet_bounds(net: DataFrame, limits: DataFrame) -> DataFrame:
    """Pooled lower bound and cascade upper bound on each fleet's optimum."""
    pooled = (single_rule(net.join(pooled_battery(limits), "scenario_id"), ["scenario_id"]))
    pooled = unserved_of(pooled, ["scenario_id"]).withColumnRenamed("unserved_mwh", "pooled_mwh")
    return (pooled.join(cascade_unserved(net, limits), "scenario_id")
            .select("scenario_id", "pooled_mwh", "cascade_mwh",
                    (F.col("cascade_mwh") - F.col("pooled_mwh")
                     <= F.lit(1e-9) * F.greatest(F.lit(1.0), F.col("pooled_mwh")))
                    .alias("bounds_meet")))
