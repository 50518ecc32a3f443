"""Keep stored results current: solve again only what changed since the last time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.plans.common import write_table
from wattwise.plans.kept import KeptTables
from wattwise.plans.prepare import inputs_version, prepare
from wattwise.plans.solve import solve
from wattwise.schemas import KEPT_OUTCOME, SCHEDULE


def problem_prints(series: DataFrame, fleet: DataFrame) -> DataFrame:
    """One number per scenario, ``problem``, that changes with any of its series or fleet rows.

    It is a sum over the rows, so their order does not matter and a long series is
    summed where it lies.
    """
    rows = (series.select("scenario_id", F.xxhash64(F.lit("series"), "role", "source", "slot", "mwh").alias("h"))
            .unionByName(fleet.select("scenario_id", F.xxhash64(
                F.lit("fleet"), *[c for c in fleet.columns if c != "scenario_id"]).alias("h"))))
    return rows.groupBy("scenario_id").agg(F.sum(F.col("h").cast("decimal(20,0)")).cast("decimal(38,0)").alias("problem"))


def stored_results(spark: SparkSession, store_dir: str) -> KeptTables:
    """The tables ``outcome`` and ``schedule`` that refreshes keep in ``store_dir``."""
    return KeptTables(spark, store_dir, {"outcome": KEPT_OUTCOME, "schedule": SCHEDULE})


def refresh_solutions(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """Bring the results in ``store_dir`` up to date with the tables in ``data_dir``.

    Returns a row for each scenario that is valid now or was at the last refresh:
    its ``change`` ('new', 'changed', 'kept' or 'withdrawn') with the status and
    unserved energy that hold now, NULL when withdrawn.  Only new and changed
    scenarios are solved.  A refresh that was stopped goes on where it stopped.
    """
    store = stored_results(spark, store_dir)
    inputs = prepare(spark, data_dir, write_solve_inputs=False)
    now = problem_prints(inputs.series, inputs.fleet).join(inputs.valid, "scenario_id", "left_semi")
    before = store.read("outcome").select("scenario_id", F.col("problem").alias("solved"))
    change = (F.when(F.col("solved").isNull(), "new").when(F.col("problem").isNull(), "withdrawn")
              .when(F.col("problem") == F.col("solved"), "kept").otherwise("changed"))
    changes = write_table(now.join(before, "scenario_id", "full").select("scenario_id", "problem", change.alias("change")),
                          "changes")
    touched = changes.where("change <> 'kept'")
    unsolved = touched.where("change <> 'withdrawn'")
    print_of_all = unsolved.agg(F.sum(F.xxhash64("scenario_id", "problem").cast("decimal(20,0)"))).first()[0]
    if print_of_all is not None:
        version = f"{inputs_version(spark, data_dir)}:{print_of_all}".replace(":", "_")
        run = solve(spark, data_dir, f"{store_dir}/runs/{version}", only=unsolved)
        outcome = run.outcome(spark).join(unsolved, "scenario_id").select(*KEPT_OUTCOME.names)
        store.replace({"schedule": (touched, run.schedule(spark)), "outcome": (touched, outcome)})
    elif not touched.isEmpty():
        store.replace({name: (touched, store.read(name).limit(0)) for name in ("schedule", "outcome")})
    return write_table(changes.join(store.read("outcome"), "scenario_id", "left").select(
        "scenario_id", "change", "status", "unserved_mwh"), "refreshed")
