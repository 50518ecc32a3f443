"""Shared first stages: read every channel, build the fleet, validate, net."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.operators.checks import validate
from wattwise.operators.limits import battery_limits
from wattwise.operators.netting import net_demand
from wattwise.operators.repair import repair_series
from wattwise.sources.batteries import fleet_table
from wattwise.sources.series import all_series
from wattwise.session import new_work_dir
from wattwise.sources.tables import Tables, table_path

INPUTS = ["scenarios", "series_points", "series_text", "load_files", "battery_forms", "battery_ratings"]


@dataclass
class Prepared:
    """Lazy frames every solve-side job starts from."""

    scenarios: DataFrame
    series: DataFrame      # all channels, with 'channel'
    fleet: DataFrame       # build_fleet_table
    issues: DataFrame      # validate_scenarios
    valid: DataFrame       # scenario_id of scenarios without issue
    net: DataFrame         # D per valid scenario and slot
    limits: DataFrame      # battery limits of valid scenarios


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet under ``path`` and read it back (cuts lineage)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def finished(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` in full."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(marker))


def inputs_version(spark: SparkSession, data_dir: str) -> str:
    """Changes whenever a file of the input tables is added, removed or rewritten."""
    files = spark.read.format("binaryFile").load([table_path(data_dir, name) for name in INPUTS])
    n, total = files.agg(F.count("*"), F.sum(F.xxhash64("path", "modificationTime", "length")
                                             .cast("decimal(20,0)"))).first()
    return f"{n}:{total}"


# Folders that this process filled, by purpose, application and version of the inputs.
_folders: dict[tuple[str, str, str], str] = {}


def shared_folder(spark: SparkSession, data_dir: str, purpose: str) -> str:
    """The application's folder for tables that only depend on the input files."""
    key = purpose, spark.sparkContext.applicationId, inputs_version(spark, data_dir)
    if key not in _folders:
        _folders[key] = new_work_dir(spark, purpose)
    return _folders[key]


def prepare(spark: SparkSession, data_dir: str, work_dir: str | None = None,
            write_solve_inputs: bool = True, repaired: bool = False) -> Prepared:
    """Read and check every input; write the series, fleet, issues, valid
    scenarios, net demand and limits, so that later stages read them instead of
    deriving them again (net demand and limits only with ``write_solve_inputs``,
    for callers that store their own copies).

    With ``repaired``, lost and bad readings are filled before anything is checked;
    the series then have a column ``filled`` instead of ``channel``.

    Without ``work_dir`` all jobs of an application share these tables: what is
    there for the same input files is read, not made again.
    """
    folder = work_dir or shared_folder(spark, data_dir, "repaired" if repaired else "inputs")
    t = Tables(spark, data_dir)

    def table(name: str, build: Callable[[], DataFrame], write: bool = True) -> DataFrame:
        path = f"{folder}/{name}"
        if not work_dir and finished(spark, path):
            return spark.read.parquet(path)
        return materialize(build(), path) if write else build()

    scenarios = t.scenarios

    def all_channels() -> DataFrame:
        received = all_series(t.series_points, t.series_text, t.load_files)
        return repair_series(received) if repaired else received

    series = table("series", all_channels)
    fleet = table("fleet", lambda: fleet_table(t.battery_forms, t.battery_ratings))
    issues = table("issues", lambda: validate(scenarios, series.drop("channel", "filled"), fleet.drop("origin")))
    valid = table("valid", lambda: scenarios.select("scenario_id").join(
        issues.select("scenario_id"), "scenario_id", "left_anti"))
    net = table("net", lambda: net_demand(series, valid), write_solve_inputs)
    limits = table("limits", lambda: battery_limits(fleet.join(valid, "scenario_id", "left_semi")), write_solve_inputs)
    return Prepared(scenarios, series, fleet, issues, valid, net, limits)


def routing(limits: DataFrame, net: DataFrame) -> DataFrame:
    """Per valid scenario: horizon, fleet size and feasibility (0 <= A0 <= C for all)."""
    fleet = (limits.groupBy("scenario_id")
             .agg(F.count(F.lit(1)).cast("int").alias("n_batteries"),
                  F.bool_and(F.coalesce(
                      (F.col("initial_mwh") >= 0)
                      & (F.col("initial_mwh") <= F.col("capacity_mwh")),
                      F.lit(False))).alias("feasible")))
    horizon = net.groupBy("scenario_id").agg(F.count(F.lit(1)).cast("int").alias("n_slots"))
    return horizon.join(fleet, "scenario_id")
