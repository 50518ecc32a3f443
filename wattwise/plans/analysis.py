"""Portfolio analyses built on the validated inputs and the solve outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.operators.fleet import fleet_problems
from wattwise.operators.limits import battery_limits as _battery_limits
from wattwise.operators.limits import fleet_summary as _fleet_summary
from wattwise.operators.lp import solve_fleet, unserved
from wattwise.operators.netting import market_position as _market_position
from wattwise.operators.netting import net_demand as _net_demand
from wattwise.operators.netting import no_storage_baseline
from wattwise.plans.dispatch import SolveInputs
from wattwise.plans.solve import solve
from wattwise.sources.batteries import fleet_table
from wattwise.sources.series import latest_readings
from wattwise.sources.tables import Tables

QUANTILE_ACCURACY = 10_000   # rank error at most n / 10,000


def net_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand less all supplies per scenario and hour, from the landed readings."""
    t = Tables(spark, data_dir)
    return _net_demand(latest_readings(t.series_points).drop("received_at"))


def market_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hour's net demand split into shortage to serve and surplus to store."""
    return _market_position(net_demand(spark, data_dir))


def battery_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelled limits of every battery of the fleet table."""
    t = Tables(spark, data_dir)
    return _battery_limits(fleet_table(t.battery_forms, t.battery_ratings))


def fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scenario: fleet size, summed energy and power, efficiency range."""
    return _fleet_summary(battery_limits(spark, data_dir))


def unserved_without_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortage and surplus per valid scenario with no storage at all."""
    s = SolveInputs(spark, data_dir)
    return no_storage_baseline(s.p.net)


def peak_net_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour and size of the deepest shortage and of the largest surplus."""
    s = SolveInputs(spark, data_dir)
    d, slot = F.col("net_mwh"), F.col("slot")
    agg = (s.p.net.groupBy("scenario_id")
           .agg(F.max(F.struct(d.alias("v"), (-slot).alias("ns"))).alias("peak"),
                F.min(F.struct(d.alias("v"), slot.alias("s"))).alias("trough")))
    return agg.select("scenario_id", (-F.col("peak.ns")).cast("int").alias("peak_slot"),
                      F.col("peak.v").alias("peak_net_mwh"),
                      F.col("trough.s").alias("trough_slot"),
                      F.col("trough.v").alias("trough_net_mwh"))


def net_demand_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily shortage, surplus and net energy per valid scenario before storage."""
    s = SolveInputs(spark, data_dir)
    net = s.p.net.join(s.p.scenarios.select("scenario_id", "starts_at"), "scenario_id")
    day = F.to_date(F.timestamp_add("HOUR", F.col("slot"), F.col("starts_at")))
    d = F.col("net_mwh")
    return (net.groupBy("scenario_id", day.alias("day"))
            .agg(F.count(F.lit(1)).cast("int").alias("hours"),
                 F.sum(F.greatest(F.lit(0.0), d)).alias("shortage_mwh"),
                 F.sum(F.greatest(F.lit(0.0), -d)).alias("surplus_mwh"),
                 F.sum(d).alias("net_mwh")))


def net_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hourly net demand."""
    s = SolveInputs(spark, data_dir)
    q = F.percentile_approx("net_mwh", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (s.p.net.groupBy("scenario_id").agg(q.alias("q"))
            .select("scenario_id", F.col("q")[0].alias("q50_mwh"),
                    F.col("q")[1].alias("q90_mwh"), F.col("q")[2].alias("q99_mwh")))


# --- on the solve outcome ---------------------------------------------------

def _outcome(spark, data_dir, solve_dir=None):
    """The solve run's outcome; ``solve_dir`` reuses (or resumes) a stored run."""
    run = solve(spark, data_dir, out_dir=solve_dir)
    return run, run.outcome(spark)


def top_unserved_scenarios(spark: SparkSession, data_dir: str, top: int = 10,
                           solve_dir: str | None = None) -> DataFrame:
    """The ``top`` scenarios with the most unserved demand after optimal dispatch."""
    _, outcome = _outcome(spark, data_dir, solve_dir)
    t = Tables(spark, data_dir)
    best = (outcome.where(F.col("status") == "optimal")
            .orderBy(F.col("unserved_mwh").desc(), F.col("scenario_id").asc())
            .limit(top))
    # Rank the at most ``top`` rows kept above: sort them as one small array.
    ranked = (best.agg(F.array_sort(F.collect_list(F.struct(
        (-F.col("unserved_mwh")).alias("neg"), "scenario_id", "unserved_mwh"))).alias("r"))
        .select(F.posexplode("r").alias("i", "r"))
        .select((F.col("i") + 1).cast("int").alias("rank"), "r.scenario_id", "r.unserved_mwh"))
    return (ranked.join(t.scenarios.select("scenario_id", "site_code"), "scenario_id", "left")
            .select("rank", "scenario_id", "site_code", "unserved_mwh"))


def _status_per_scenario(spark, data_dir, outcome):
    """Every scenario with 'invalid' or its solve status, and its unserved energy."""
    t = Tables(spark, data_dir)
    return (t.scenarios.select("scenario_id", "site_code")
            .join(outcome.select("scenario_id", "status", "unserved_mwh"), "scenario_id", "left")
            .select("scenario_id", "site_code",
                    F.coalesce("status", F.lit("invalid")).alias("status"),
                    "unserved_mwh"))


def solve_status_summary(spark: SparkSession, data_dir: str,
                         solve_dir: str | None = None) -> DataFrame:
    """Scenario count and total unserved energy per solve outcome, invalid included."""
    _, outcome = _outcome(spark, data_dir, solve_dir)
    return (_status_per_scenario(spark, data_dir, outcome).groupBy("status")
            .agg(F.count(F.lit(1)).alias("scenarios"), F.sum("unserved_mwh").alias("unserved_mwh")))


def unserved_distribution(spark: SparkSession, data_dir: str,
                          solve_dir: str | None = None) -> DataFrame:
    """Approximate deciles of optimal unserved energy across solved scenarios."""
    _, outcome = _outcome(spark, data_dir, solve_dir)
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    agg = (outcome.where(F.col("status") == "optimal")
           .agg(F.percentile_approx("unserved_mwh", qs, QUANTILE_ACCURACY).alias("v"),
                F.count(F.lit(1)).alias("n")))
    return (agg.where(F.col("n") > 0)
            .select(F.posexplode("v").alias("i", "value_mwh"))
            .select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
                    "value_mwh"))


def storage_benefit(spark: SparkSession, data_dir: str,
                    solve_dir: str | None = None) -> DataFrame:
    """Unserved demand each optimal scenario's fleet avoids, against no storage."""
    run, outcome = _outcome(spark, data_dir, solve_dir)
    net = spark.read.parquet(f"{run.prepared}/net").drop("bucket")
    base = no_storage_baseline(net).select("scenario_id", F.col("shortage_mwh").alias("baseline_mwh"))
    b, o = F.col("baseline_mwh"), F.col("unserved_mwh")
    return (outcome.where(F.col("status") == "optimal").join(base, "scenario_id")
            .select("scenario_id", b.alias("baseline_mwh"), o.alias("optimal_mwh"),
                    (b - o).alias("avoided_mwh"),
                    F.when(b != 0, (b - o) / b).alias("avoided_share")))


def site_summary(spark: SparkSession, data_dir: str,
                 solve_dir: str | None = None) -> DataFrame:
    """Per site: scenarios, valid, optimal, shortage before and unserved after storage."""
    run, outcome = _outcome(spark, data_dir, solve_dir)
    net = spark.read.parquet(f"{run.prepared}/net").drop("bucket")
    base = no_storage_baseline(net).select("scenario_id", "shortage_mwh")
    per = _status_per_scenario(spark, data_dir, outcome).join(base, "scenario_id", "left")
    opt = F.col("status") == "optimal"
    agg = (per.groupBy("site_code")
           .agg(F.count(F.lit(1)).alias("scenarios"),
                F.count(F.when(F.col("status") != "invalid", 1)).alias("valid"),
                F.count(F.when(opt, 1)).alias("optimal"),
                F.coalesce(F.sum(F.when(opt, F.col("shortage_mwh"))), F.lit(0.0)).alias("baseline_mwh"),
                F.coalesce(F.sum(F.when(opt, F.col("unserved_mwh"))), F.lit(0.0)).alias("unserved_mwh")))
    return agg.withColumn("avoided_share", F.when(
        F.col("baseline_mwh") != 0, 1 - F.col("unserved_mwh") / F.col("baseline_mwh")))


def scenario_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scenario: series channel, number of series, horizon, fleet size, readiness."""
    s = SolveInputs(spark, data_dir)
    p = s.p
    # One row per series first: text in an aggregate would have every reading sorted.
    series = (p.series.groupBy("scenario_id", "role", "source", "channel").agg(F.count(F.lit(1)).alias("length"))
              .groupBy("scenario_id")
              .agg(F.min("channel").alias("channel"),
                   F.count_distinct("role", "source").cast("int").alias("n_series"),
                   F.coalesce(F.sum(F.when(F.col("role") == "demand", F.col("length"))), F.lit(0))
                   .cast("int").alias("n_demand")))
    fleet = p.fleet.groupBy("scenario_id").agg(F.count(F.lit(1)).cast("int").alias("n_batteries"))
    issues = p.issues.groupBy("scenario_id").agg(F.count(F.lit(1)).alias("n_issues"))
    return (p.scenarios.select("scenario_id")
            .join(series, "scenario_id", "left").join(fleet, "scenario_id", "left")
            .join(issues, "scenario_id", "left")
            .select("scenario_id", "channel",
                    F.coalesce("n_series", F.lit(0)).alias("n_series"),
                    F.when(F.col("n_demand") > 0, F.col("n_demand")).alias("n_slots"),
                    F.coalesce("n_batteries", F.lit(0)).alias("n_batteries"),
                    F.coalesce("n_issues", F.lit(0)).alias("n_issues"),
                    (F.coalesce("n_issues", F.lit(0)) == 0).alias("ready")))


def _without_one(batches):
    import numpy as np
    import pandas as pd
    fields = ["capacity_mwh", "initial_mwh", "max_charge_mw", "max_discharge_mw", "efficiency"]
    for pdf in batches:
        rows = []
        for r in pdf.itertuples(index=False):
            D = np.asarray(r.net, dtype=float)
            keep = [b for b in r.batteries if b["battery_id"] != r.dropped]
            cols = [np.array([b[k] for b in keep], dtype=float) for k in fields]
            _, P, _, status = solve_fleet(D, *cols)
            rows.append((r.scenario_id, r.dropped, unserved(D, P) if status == "optimal" else None))
        if rows:
            yield pd.DataFrame(rows, columns=["scenario_id", "battery_id", "without_mwh"])


def battery_marginal_value(spark: SparkSession, data_dir: str,
                           solve_dir: str | None = None) -> DataFrame:
    """Extra unserved demand if each battery of an optimal fleet were removed
    (NULL where the smaller fleet's optimum could not be proven).

    Each (scenario, removed battery) pair is its own problem row, so a fleet's
    re-solves spread over tasks.
    """
    run, outcome = _outcome(spark, data_dir, solve_dir)
    fleets = outcome.where((F.col("status") == "optimal") & (F.col("n_batteries") >= 2))
    net = (spark.read.parquet(f"{run.prepared}/net").drop("bucket")
           .join(fleets, "scenario_id", "left_semi"))
    limits = (spark.read.parquet(f"{run.prepared}/limits").drop("bucket")
              .join(fleets, "scenario_id", "left_semi"))
    problems = fleet_problems(net, limits).select(
        "scenario_id", "net", "batteries",
        F.explode(F.col("batteries.battery_id")).alias("dropped"))
    n_parts = max(8, spark.sparkContext.defaultParallelism * 4)
    without = (problems.repartition(n_parts, "scenario_id", "dropped")
               .mapInPandas(_without_one, "scenario_id long, battery_id int, without_mwh double"))
    w, wo = F.col("unserved_mwh"), F.col("without_mwh")
    return (without.join(fleets.select("scenario_id", "unserved_mwh"), "scenario_id")
            .select("scenario_id", "battery_id", w.alias("with_mwh"), wo.alias("without_mwh"),
                    (wo - w).alias("value_mwh")))
