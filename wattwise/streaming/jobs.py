"""Streaming jobs over the landed readings and battery forms.

Each job reads its table as a file stream with an explicit schema.  Progress lies
in a checkpoint folder: a stopped job restarts where it stopped.  Readings are too
many for a state store: every batch adds its latest one per key to a table, where
the one received last is current.  Hours and batteries have their state in Spark's
state store.  The functions return the final tables once the stream has caught up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wattwise.operators.checks import validate
from wattwise.operators.limits import battery_limits
from wattwise.operators.netting import net_demand
from wattwise.operators.single import single_rule
from wattwise.plans.prepare import materialize, routing
from wattwise.schemas import BATTERY_FORMS, SCHEDULE_COLUMNS, SERIES_POINTS
from wattwise.session import new_work_dir
from wattwise.sources.batteries import BATTERY_COLUMNS, fleet_table, latest_forms
from wattwise.sources.series import SERIES_KEY, latest_readings
from wattwise.sources.tables import read_table, table_path
from wattwise.streaming.tables import current_readings, newest, one_batch, stream_path, write_epoch

POINT_COLUMNS = [*SERIES_KEY, "mwh", "received_at"]
# Input files of one batch, together.
BATCH_BYTES = 16 << 30
# Folders that a dispatched feed's series are split into, by scenario.
SERIES_PARTS = 64


def _stream(spark: SparkSession, data_dir: str, name: str, schema: StructType, batch_bytes: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
            .parquet(stream_path(table_path(data_dir, name))))


def _run(changes: DataFrame, handle: Callable[[DataFrame, int], object], root: str) -> None:
    """Hand every batch's changed rows to ``handle`` until the stream has caught up."""
    (changes.writeStream.outputMode("update").foreachBatch(handle)
     .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination())


def _keep_readings(points: DataFrame, root: str) -> str:
    """Add every batch's latest reading per key to a table; returns its path."""
    path = f"{root}/table"
    _run(points, _adaptive(lambda rows, epoch_id: write_epoch(latest_readings(rows), path, epoch_id)), root)
    return path


def _adaptive(handle: Callable[[DataFrame, int], object]) -> Callable[[DataFrame, int], object]:
    """``handle`` with adaptive execution, which a stream's own session turns off."""
    def adaptive(rows: DataFrame, epoch_id: int):
        rows.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        handle(rows, epoch_id)
    return adaptive


def _kept_current(changes: DataFrame, key: list[str], root: str) -> DataFrame:
    """Write what each batch changes; returns the current rows."""
    path = f"{root}/table"
    _run(changes, lambda rows, epoch_id: write_epoch(rows, path, epoch_id), root)
    return newest(changes.sparkSession.read.parquet(path), key)


def stream_series_points(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Keep one current reading per key as readings stream in; returns the table."""
    points = _stream(spark, data_dir, "series_points", SERIES_POINTS, batch_bytes)
    path = _keep_readings(points, out_dir or new_work_dir(spark, "stream_series"))
    return current_readings(spark, path).select(*POINT_COLUMNS)


def stream_net_demand(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Keep net demand per scenario and hour current as readings and corrections arrive.

    The state of an hour is its distinct readings, so a correction of one
    source is netted against the current readings of the others.
    """
    root = out_dir or new_work_dir(spark, "stream_net")
    points = _stream(spark, data_dir, "series_points", SERIES_POINTS, batch_bytes)
    hours = points.groupBy("scenario_id", "slot").agg(
        F.collect_set(F.struct("role", "source", "mwh", "received_at")).alias("readings"))

    def handle(changed: DataFrame, epoch_id: int):
        readings = changed.select("scenario_id", "slot", F.inline("readings"))
        # Hours without demand so far get no row.
        write_epoch(net_demand(latest_readings(readings)), f"{root}/table", epoch_id)

    _run(hours, handle, root)
    return newest(spark.read.parquet(f"{root}/table"), ["scenario_id", "slot"])


def stream_reading_issues(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Keep the list of current readings that are missing, NaN or infinite.

    Good readings are kept too: one that was received later clears an issue,
    whichever of them arrives first.
    """
    mwh = F.col("mwh")
    kind = (F.when(mwh.isNull(), "null").when(F.isnan(mwh), "nan")
            .when(F.abs(mwh) == float("inf"), "infinite"))
    points = _stream(spark, data_dir, "series_points", SERIES_POINTS, batch_bytes)
    path = _keep_readings(points, out_dir or new_work_dir(spark, "stream_issues"))
    return current_readings(spark, path, kind.isNotNull()).select(*SERIES_KEY, kind.alias("kind"), "received_at")


def stream_battery_edits(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Keep one current numeric row per battery as form saves stream in."""
    forms = _stream(spark, data_dir, "battery_forms", BATTERY_FORMS, batch_bytes)
    table = _kept_current(latest_forms(forms), ["scenario_id", "battery_id"],
                          out_dir or new_work_dir(spark, "stream_batteries"))
    return table.select(*BATTERY_COLUMNS)


def series_of(changed: DataFrame, path: str) -> DataFrame:
    """Current series of the scenarios in ``changed``, from their parts of the series under ``path``."""
    # At most SERIES_PARTS numbers.
    parts = [row["part"] for row in changed.select("part").distinct().collect()]
    stored = changed.sparkSession.read.schema(StructType([*changed.schema, StructField("epoch", LongType())])).parquet(path)
    ids = changed.select("scenario_id").distinct()
    return newest(stored.where(F.col("part").isin(parts)).drop("part").join(ids, "scenario_id", "left_semi"),
                  SERIES_KEY, "received_at")


def stream_single_dispatch(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Dispatch single-battery scenarios as their readings arrive.

    A batch settles the scenarios whose current readings it changed, from their
    whole series, so late corrections reach every later slot.  A scenario that
    is not (or no longer) valid, single-battery and feasible has no rows.
    """
    root = out_dir or new_work_dir(spark, "stream_dispatch")
    series, schedule = f"{root}/series", f"{root}/schedule"
    # Tables that one batch derives and uses several times; the next one replaces them.
    work = new_work_dir(spark, "stream_batch")
    scenarios = read_table(spark, data_dir, "scenarios")
    fleet = materialize(fleet_table(read_table(spark, data_dir, "battery_forms"),
                                    read_table(spark, data_dir, "battery_ratings")).drop("origin"), f"{work}/fleet")
    points = _stream(spark, data_dir, "series_points", SERIES_POINTS, batch_bytes)
    part = F.pmod(F.xxhash64("scenario_id"), F.lit(SERIES_PARTS)).cast("int")

    def handle(rows: DataFrame, epoch_id: int):
        rows = latest_readings(rows).withColumn("part", part)
        # Read by the caller's session: a stream's own one plans without adaptive execution.
        changed = spark.read.schema(rows.schema).parquet(write_epoch(rows, series, epoch_id, "part"))
        first = one_batch(spark, series)
        current = changed if first else materialize(series_of(changed, series), f"{work}/series")
        ids = changed.select("scenario_id").distinct()
        touched = scenarios.join(ids, "scenario_id", "left_semi")
        batteries = fleet.join(ids, "scenario_id", "left_semi")
        valid = materialize(touched.select("scenario_id").join(
            validate(touched, current, batteries), "scenario_id", "left_anti"), f"{work}/valid")
        net = materialize(net_demand(current).join(valid, "scenario_id", "left_semi"), f"{work}/net")
        limits = battery_limits(batteries.join(valid, "scenario_id", "left_semi"))
        ones = routing(limits, net).where((F.col("n_batteries") == 1) & F.col("feasible"))
        limits = limits.join(ones, "scenario_id", "left_semi")
        settled = single_rule(net.join(limits.drop("battery_id"), "scenario_id"), ["scenario_id"])
        write_epoch(settled.join(limits.select("scenario_id", "battery_id"), "scenario_id").select(*SCHEDULE_COLUMNS),
                    schedule, epoch_id)

    _run(points, _adaptive(handle), root)
    last = spark.read.parquet(series).groupBy("scenario_id").agg(F.max("epoch").alias("epoch"))
    return spark.read.parquet(schedule).join(last, ["scenario_id", "epoch"]).select(*SCHEDULE_COLUMNS)
