"""The solve job: every valid scenario's least-unserved schedule and outcome.

Stages, each committed to the run folder before the next starts:

1. ``prepared``: validated net demand, battery limits and a routing table
   (horizon, fleet size, feasibility, time limit), every row tagged with a
   hash bucket of its scenario.
2. per chunk of buckets: schedules (the native scan for one battery, the
   NumPy solver for fleets) and the outcome rows of the chunk's scenarios.

A chunk whose outcome folder holds a success marker is skipped on restart,
so a stopped run resumes without redoing or duplicating finished scenarios.
Infeasible scenarios get an outcome and no schedule rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.operators.fleet import dispatch_fleet
from wattwise.operators.netting import net_demand
from wattwise.operators.single import single_rule
from wattwise.plans.prepare import finished, inputs_version, prepare, routing, shared_folder
from wattwise.schemas import SCHEDULE_COLUMNS

BUCKETS = 1024
SCENARIOS_PER_CHUNK = 50_000
SOLVE_STATUSES = ["optimal", "time_limit", "unproven"]


def _bucket(col="scenario_id"):
    return F.pmod(F.xxhash64(col), F.lit(BUCKETS)).cast("int")


@dataclass
class SolveRun:
    """Where a solve run keeps its tables."""

    root: str

    @property
    def prepared(self) -> str:
        return f"{self.root}/prepared"

    @property
    def schedule_path(self) -> str:
        return f"{self.root}/schedule"

    @property
    def outcome_path(self) -> str:
        return f"{self.root}/outcome"

    def schedule(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.schedule_path).select(*SCHEDULE_COLUMNS)

    def inputs(self, spark: SparkSession, name: str) -> DataFrame:
        """The run's ``net`` demand or battery ``limits``."""
        return spark.read.parquet(f"{self.prepared}/{name}").drop("bucket")

    def outcome(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.outcome_path).drop("chunk")


def _claim(spark: SparkSession, data_dir: str, run: SolveRun, use_time_limits: bool, repaired: bool):
    """Note what a run solves; refuse to go on with other inputs or settings."""
    asked = (inputs_version(spark, data_dir) + ":repaired" * repaired, use_time_limits)
    path = f"{run.root}/settings"
    if not finished(spark, path):
        spark.createDataFrame([asked], "inputs string, use_time_limits boolean").coalesce(1).write.mode(
            "overwrite").parquet(path)
    elif tuple(spark.read.parquet(path).first()) != asked:
        raise ValueError(f"{run.root} holds a run with other inputs or settings; name another folder")


def _write_prepared(spark, data_dir, run: SolveRun, use_time_limits: bool, repaired: bool, only: DataFrame | None):
    for name in ("net", "limits", "routing"):
        if not finished(spark, f"{run.prepared}/{name}"):
            break
    else:
        return
    p = prepare(spark, data_dir, write_solve_inputs=False, repaired=repaired)

    def write(name: str, df: DataFrame):
        df = df.join(only, "scenario_id", "left_semi") if only is not None else df
        (df.withColumn("bucket", _bucket())
         .repartition("bucket").sortWithinPartitions("bucket")
         .write.mode("overwrite").parquet(f"{run.prepared}/{name}"))

    write("net", p.net if only is None else net_demand(p.series, p.valid.join(only, "scenario_id", "left_semi")))
    write("limits", p.limits)
    route = routing(run.inputs(spark, "limits"), run.inputs(spark, "net")).join(
        p.scenarios.select("scenario_id", "time_limit_s"), "scenario_id")
    if not use_time_limits:
        route = route.withColumn("time_limit_s", F.lit(None).cast("double"))
    write("routing", route)


def schedule_totals(net: DataFrame, schedule: DataFrame) -> DataFrame:
    """Unserved energy and solve status of each scenario with a schedule.

    A status counts as its number in ``SOLVE_STATUSES``: Spark combines numbers in
    hash tables, but would sort the whole schedule to combine texts.
    """
    statuses = F.array(*map(F.lit, SOLVE_STATUSES))
    hours = schedule.select("scenario_id", "slot", "discharge_mwh", F.array_position(statuses, F.col("solve_status")).alias("status"))
    return (hours.unionByName(net.select("scenario_id", "slot", "net_mwh"), allowMissingColumns=True)
            .groupBy("scenario_id", "slot")
            .agg(F.sum("net_mwh").alias("net_mwh"), F.sum("discharge_mwh").alias("delivered"), F.max("status").alias("status"))
            .groupBy("scenario_id")
            .agg(F.sum(F.greatest(F.lit(0.0), F.col("net_mwh") - F.col("delivered"))).alias("unserved_mwh"),
                 F.max("status").alias("status"))
            .where("status is not null")
            .select("scenario_id", "unserved_mwh", F.get(statuses, (F.col("status") - 1).cast("int")).alias("solve_status")))


def _solve_chunk(spark, run: SolveRun, lo: int, hi: int, chunk: int):
    def read(name):
        return (spark.read.parquet(f"{run.prepared}/{name}")
                .where((F.col("bucket") >= lo) & (F.col("bucket") < hi))
                .drop("bucket"))
    net, limits, route = read("net"), read("limits"), read("routing")
    bad_limit = F.coalesce(F.col("time_limit_s") < 0, F.lit(False))
    runnable = route.where(F.col("feasible") & ~bad_limit)
    single_ids = runnable.where(F.col("n_batteries") == 1).select("scenario_id")
    fleet_ids = runnable.where(F.col("n_batteries") >= 2).select("scenario_id")
    single_limits = limits.join(single_ids, "scenario_id", "left_semi")
    single = single_rule(net.join(single_limits, "scenario_id"), ["scenario_id"])
    single = (single.join(single_limits.select("scenario_id", "battery_id"), "scenario_id")
              .select(*SCHEDULE_COLUMNS).withColumn("solve_status", F.lit("optimal")))
    fleet = dispatch_fleet(net.join(fleet_ids, "scenario_id", "left_semi"),
                           limits.join(fleet_ids, "scenario_id", "left_semi"),
                           route.select("scenario_id", "time_limit_s"))
    sched_path = f"{run.schedule_path}/chunk={chunk}"
    single.unionByName(fleet).write.mode("overwrite").parquet(sched_path)

    sched = spark.read.parquet(sched_path)
    totals = schedule_totals(net, sched)
    outcome = (route.join(totals, "scenario_id", "left")
               .select("scenario_id",
                       F.when(bad_limit, "bad_time_limit")
                       .when(~F.col("feasible"), "infeasible")
                       .otherwise(F.col("solve_status")).alias("status"),
                       F.when(bad_limit | ~F.col("feasible"), F.lit(None).cast("double"))
                       .otherwise(F.col("unserved_mwh")).alias("unserved_mwh"),
                       "n_slots", "n_batteries", "time_limit_s"))
    outcome.write.mode("overwrite").parquet(f"{run.outcome_path}/chunk={chunk}")


def solve(spark: SparkSession, data_dir: str, out_dir: str | None = None,
          use_time_limits: bool = False,
          scenarios_per_chunk: int = SCENARIOS_PER_CHUNK, repaired: bool = False,
          only: DataFrame | None = None) -> SolveRun:
    """Run (or resume) the solve job; returns the run with its tables.

    With ``repaired``, lost and bad readings are filled first, which makes more
    scenarios valid.  With ``only``, a table of scenario ids, no others are solved;
    name an ``out_dir`` of its own for each such set.

    Pass the same ``out_dir`` to resume a stopped run; a run with other inputs
    or settings is refused there.  Without it all jobs of an application share a
    run under the checkpoint root for as long as the input files stay the same.
    """
    run = SolveRun(out_dir or shared_folder(spark, data_dir, f"solve-{use_time_limits}-{repaired}"))
    _claim(spark, data_dir, run, use_time_limits, repaired)
    _write_prepared(spark, data_dir, run, use_time_limits, repaired, only)
    # The chunking is fixed by the first attempt, so a resumed run keeps the
    # same chunk boundaries whatever it is called with.
    plan_path = f"{run.root}/chunks"
    if not finished(spark, plan_path):
        n_valid = spark.read.parquet(f"{run.prepared}/routing").count()
        chunks = max(1, min(BUCKETS, math.ceil(n_valid / scenarios_per_chunk)))
        spark.createDataFrame([(chunks,)], "chunks int").coalesce(1).write.mode(
            "overwrite").parquet(plan_path)
    chunks = spark.read.parquet(plan_path).first()["chunks"]
    for k in range(chunks):
        lo, hi = (k * BUCKETS) // chunks, ((k + 1) * BUCKETS) // chunks
        if finished(spark, f"{run.outcome_path}/chunk={k}"):
            continue
        _solve_chunk(spark, run, lo, hi, k)
    return run


def solve_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome per valid scenario: status, least unserved energy, horizon, fleet size."""
    run = solve(spark, data_dir)
    return run.outcome(spark).select("scenario_id", "status", "unserved_mwh",
                                     "n_slots", "n_batteries")


def solve_repaired_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """As solve_scenarios, after lost and bad readings are filled; ``filled_values`` counts them."""
    run = solve(spark, data_dir, repaired=True)
    series = prepare(spark, data_dir, write_solve_inputs=False, repaired=True).series
    filled = series.where("filled").groupBy("scenario_id").agg(F.count(F.lit(1)).alias("filled_values"))
    return run.outcome(spark).join(filled, "scenario_id", "left").select(
        "scenario_id", "status", "unserved_mwh", "n_slots", "n_batteries",
        F.coalesce("filled_values", F.lit(0)).alias("filled_values"))


def dispatch_with_time_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """As solve_scenarios, under each scenario's own time limit."""
    run = solve(spark, data_dir, use_time_limits=True)
    return run.outcome(spark).select("scenario_id", "status", "unserved_mwh",
                                     "time_limit_s")
