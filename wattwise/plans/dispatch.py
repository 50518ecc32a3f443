"""Dispatch jobs: single-battery sites, fleets, bounds and what-if sweeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattwise.functions.numbers import tol
from wattwise.operators.fleet import dispatch_fleet as _dispatch_fleet
from wattwise.operators.fleet import fleet_bounds as _fleet_bounds
from wattwise.operators.netting import no_storage_baseline
from wattwise.operators.single import PARAMS, hour_blocks, single_rule, unserved_of, unserved_of_blocks
from wattwise.plans.prepare import Prepared, materialize, prepare, routing
from wattwise.schemas import SCHEDULE_COLUMNS
from wattwise.session import new_work_dir


class SolveInputs:
    """Validated net demand and limits, split by fleet size and feasibility."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.work = new_work_dir(spark, "dispatch")
        self.p: Prepared = prepare(spark, data_dir)
        self.route = routing(self.p.limits, self.p.net)

    def ids(self, single: bool, feasible: bool = True) -> DataFrame:
        size = F.col("n_batteries") == 1 if single else F.col("n_batteries") >= 2
        cond = size & (F.col("feasible") if feasible else ~F.col("feasible"))
        return self.route.where(cond).select("scenario_id")

    def single_schedule(self) -> DataFrame:
        """dispatch_single's schedule, with ``net_mwh`` beside each slot."""
        limits = self.p.limits.join(self.ids(True), "scenario_id", "left_semi")
        sched = single_rule(self.p.net.join(limits, "scenario_id"), ["scenario_id"])
        return sched.join(limits.select("scenario_id", "battery_id"), "scenario_id")

    def single_limits(self) -> DataFrame:
        return self.p.limits.join(self.ids(True), "scenario_id", "left_semi")


def solve_single_battery_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """With one battery at each site, how much demand goes unserved?

    One row per valid scenario with exactly one battery: 'optimal' with the
    greedy rule's unserved energy, or 'infeasible' (NULL) when the initial
    energy lies outside 0..C.
    """
    s = SolveInputs(spark, data_dir)
    totals = unserved_of(s.single_schedule(), ["scenario_id"])
    ones = s.route.where(F.col("n_batteries") == 1)
    return (ones.join(totals, "scenario_id", "left")
            .select("scenario_id",
                    F.when(F.col("feasible"), "optimal").otherwise("infeasible").alias("status"),
                    F.when(F.col("feasible"), F.col("unserved_mwh")).alias("unserved_mwh")))


def dispatch_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-unserved schedule of every valid, feasible one-battery scenario."""
    return SolveInputs(spark, data_dir).single_schedule().select(*SCHEDULE_COLUMNS)


def dispatch_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly optimal schedules of every valid, feasible fleet of two or more."""
    s = SolveInputs(spark, data_dir)
    ids = s.ids(False)
    sched = _dispatch_fleet(s.p.net.join(ids, "scenario_id", "left_semi"),
                            s.p.limits.join(ids, "scenario_id", "left_semi"))
    return sched.select(*SCHEDULE_COLUMNS)


def fleet_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled lower and cascade upper bounds on each fleet's least unserved energy."""
    s = SolveInputs(spark, data_dir)
    ids = s.ids(False)
    return _fleet_bounds(s.p.net.join(ids, "scenario_id", "left_semi"),
                         s.p.limits.join(ids, "scenario_id", "left_semi"))


# --- what-if sweeps over battery size --------------------------------------

SWEEP = [0.25, 0.5, 1.0, 2.0, 4.0]


def _scaled(limits: DataFrame, k_col) -> DataFrame:
    """Limits with C, A0, I and O scaled by ``k`` (efficiency unchanged)."""
    return limits.withColumn("k", k_col).select(
        "scenario_id", "k",
        *[(F.col(c) * F.col("k")).alias(c) for c in PARAMS if c != "efficiency"],
        "efficiency")


def unserved_at_scale(blocks: DataFrame, scaled: DataFrame) -> DataFrame:
    """Single-rule unserved energy per (scenario_id, k) for scaled batteries.

    Scales are attached where a scenario's blocks already lie together, so
    hours are shuffled once, not once per scale.
    """
    return unserved_of_blocks(blocks.repartition("scenario_id").join(scaled, "scenario_id"), ["scenario_id", "k"])


def capacity_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unserved demand of single-battery sites at 1/4, 1/2, 1, 2 and 4 times the size."""
    s = SolveInputs(spark, data_dir)
    limits = s.single_limits()
    scaled = _scaled(limits, F.explode(F.array(*[F.lit(k) for k in SWEEP])))
    return unserved_at_scale(hour_blocks(s.p.net.join(limits, "scenario_id", "left_semi"), ["scenario_id"]), scaled)


def minimum_capacity_for_target(spark: SparkSession, data_dir: str,
                                target_share: float = 0.05,
                                max_scale: float = 64.0) -> DataFrame:
    """Smallest battery scale that cuts unserved demand to ``target_share`` of the shortage.

    u(k) never increases with k, so the scale is found by a geometric search
    in three rounds of parallel evaluations: factors of 2 over [2^-16, 1] x
    ``max_scale``, then 16 steps inside the bracket, then 5 more, which pins
    k within 0.9 % of the smallest scale that meets the target.
    """
    s = SolveInputs(spark, data_dir)
    limits = s.single_limits()
    net = s.p.net.join(limits, "scenario_id", "left_semi")
    base = no_storage_baseline(net).where(F.col("shortage_mwh") > 0).select(
        "scenario_id", (F.lit(target_share) * F.col("shortage_mwh")).alias("target_mwh"))
    limits = limits.join(base, "scenario_id", "left_semi")
    blocks = materialize(hour_blocks(net.join(base, "scenario_id", "left_semi"), ["scenario_id"]),
                         f"{s.work}/blocks")
    meets = F.col("unserved_mwh") <= F.col("target_mwh") + tol(F.col("target_mwh"))

    def first_meeting(candidates: DataFrame, name: str) -> DataFrame:
        """Smallest candidate scale per scenario that meets the target, written
        out so that the next round starts from a short lineage."""
        u = unserved_at_scale(blocks, _scaled(limits.join(candidates, "scenario_id"),
                                           F.col("k_try")).drop("k_try"))
        found = (u.join(base, "scenario_id").where(meets)
                 .groupBy("scenario_id").agg(F.min("k").alias("k_hi")))
        return materialize(found, f"{s.work}/{name}")

    grid1 = [max_scale * 2.0 ** -t for t in range(17)]
    c1 = base.select("scenario_id", F.explode(F.array(*[F.lit(k) for k in grid1])).alias("k_try"))
    r1 = first_meeting(c1, "round1")
    c2 = r1.select("scenario_id", F.explode(F.transform(
        F.sequence(F.lit(1), F.lit(16)),
        lambda t: F.col("k_hi") / 2 * F.pow(F.lit(2.0), t / 16))).alias("k_try"))
    r2 = first_meeting(c2, "round2")
    c3 = r2.select("scenario_id", F.explode(F.transform(
        F.sequence(F.lit(1), F.lit(5)),
        lambda t: F.col("k_hi") / F.pow(F.lit(2.0), F.lit(1 / 16)) * F.pow(F.lit(2.0), t / 80)))
        .alias("k_try"))
    r3 = first_meeting(c3, "round3")
    # Scales below the smallest grid point already meet it within the slack.
    found = (r1.where(F.col("k_hi") <= grid1[-1] * (1 + 1e-12)).select("scenario_id", "k_hi")
             .unionByName(r3.join(r1.where(F.col("k_hi") > grid1[-1] * (1 + 1e-12)),
                                  "scenario_id", "left_semi")))
    final = unserved_at_scale(blocks, _scaled(limits.join(found, "scenario_id"),
                                           F.col("k_hi")).drop("k_hi"))
    return (base.join(final.withColumnRenamed("k", "k_found"), "scenario_id", "left")
            .select("scenario_id", "target_mwh", "k_found", "unserved_mwh"))


# --- single-battery schedule analyses ---------------------------------------

def _unserved_slot(d="net_mwh", dis="discharge_mwh"):
    gap = F.col(d) - F.col(dis)
    return gap > tol(F.col(d))


def first_unserved_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first hour at which a single battery can no longer cover the shortage."""
    s = SolveInputs(spark, data_dir)
    sched = s.single_schedule()
    gap = F.col("net_mwh") - F.col("discharge_mwh")
    first = (sched.groupBy("scenario_id")
             .agg(F.min(F.when(_unserved_slot(), F.struct(F.col("slot"), gap.alias("gap"))))
                  .alias("f")))
    return (first.join(s.p.scenarios.select("scenario_id", "starts_at"), "scenario_id", "left")
            .select("scenario_id", F.col("f.slot").alias("first_slot"),
                    F.col("f.gap").alias("first_unserved_mwh"),
                    F.when(F.col("f.slot").isNotNull(),
                           F.timestamp_add("HOUR", F.col("f.slot"), F.col("starts_at")))
                    .alias("starts_at_slot")))


def longest_shortage_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest stretch of consecutive unserved hours after single-battery dispatch."""
    s = SolveInputs(spark, data_dir)
    sched = s.single_schedule()
    unserved = sched.where(_unserved_slot()).select(
        "scenario_id", "slot", (F.col("net_mwh") - F.col("discharge_mwh")).alias("gap"))
    # Consecutive slots share slot - rank.
    w = Window.partitionBy("scenario_id").orderBy("slot")
    runs = (unserved.withColumn("grp", F.col("slot") - F.row_number().over(w))
            .groupBy("scenario_id", "grp")
            .agg(F.min("slot").alias("run_start"), F.count(F.lit(1)).cast("int").alias("run_hours"),
                 F.sum("gap").alias("run_unserved_mwh")))
    best = (runs.groupBy("scenario_id")
            .agg(F.max(F.struct(F.col("run_hours"), -F.col("run_start"),
                                F.col("run_start").alias("s"),
                                F.col("run_unserved_mwh").alias("u"))).alias("b")))
    return (sched.select("scenario_id").distinct().join(best, "scenario_id", "left")
            .select("scenario_id", F.col("b.s").alias("run_start"),
                    F.coalesce(F.col("b.run_hours"), F.lit(0)).alias("run_hours"),
                    F.col("b.u").alias("run_unserved_mwh")))


def _slot_start(starts_at="starts_at"):
    return F.timestamp_add("HOUR", F.col("slot"), F.col(starts_at))


def daily_unserved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortage and unserved energy per calendar day after single-battery dispatch."""
    s = SolveInputs(spark, data_dir)
    sched = s.single_schedule().join(s.p.scenarios.select("scenario_id", "starts_at"),
                                     "scenario_id")
    return (sched.groupBy("scenario_id", F.to_date(_slot_start()).alias("day"))
            .agg(F.count(F.lit(1)).cast("int").alias("hours"),
                 F.sum(F.greatest(F.lit(0.0), F.col("net_mwh"))).alias("shortage_mwh"),
                 F.sum(F.greatest(F.lit(0.0), F.col("net_mwh") - F.col("discharge_mwh")))
                 .alias("unserved_mwh")))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean net demand and unserved energy by wall-clock hour, per site."""
    s = SolveInputs(spark, data_dir)
    sched = s.single_schedule().join(
        s.p.scenarios.select("scenario_id", "site_code", "starts_at"), "scenario_id")
    return (sched.groupBy("site_code", F.hour(_slot_start()).alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("slots"),
                 F.avg("net_mwh").alias("mean_net_mwh"),
                 F.avg(F.greatest(F.lit(0.0), F.col("net_mwh") - F.col("discharge_mwh")))
                 .alias("mean_unserved_mwh")))
