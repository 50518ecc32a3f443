"""The three series channels: landed readings, typed text and uploaded CSV.

Each returns rows of the series table ``(scenario_id, role, source, slot,
mwh)``; the channels cover disjoint scenarios, so the series of all scenarios
is their union.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwise.functions.numbers import leading_number, text_numbers

SERIES_KEY = ["scenario_id", "role", "source", "slot"]
# Slots of a scenario that lie together, of all its series.
BLOCK_SLOTS = 512
# Readings that one task picks the latest of; they take about 200 MB there.
READINGS_PER_TASK = 500_000


def dealt_readings(points: DataFrame) -> DataFrame:
    """Readings by scenario and ``block`` of slots, never too many for a task's memory.

    Readings shrink so well in a shuffle that partitions merged by their size in
    bytes would hold millions of them.  Counting a stored table reads no rows.
    """
    n = points.count()
    # What differs between neighbouring rows comes first and together: they compress better so.
    varying = ["mwh", "received_at", "slot"]
    points = points.select(*varying, *[c for c in points.columns if c not in varying],
                           F.expr(f"slot div {BLOCK_SLOTS}").alias("block"))
    if n <= READINGS_PER_TASK:
        return points.repartition("scenario_id", "block")
    tasks = max(math.ceil(n / READINGS_PER_TASK), points.sparkSession.sparkContext.defaultParallelism)
    return points.repartition(tasks, "scenario_id", "block")


def latest_readings(points: DataFrame) -> DataFrame:
    """One current reading per (scenario_id, role, source, slot).

    The reading with the latest ``received_at`` wins, whatever the arrival
    order; exact resends collapse.  Values are kept exactly as received (NULL,
    NaN, spikes).

    Nearly every reading has a key of its own, so combining them before the
    shuffle would fill memory and save nothing.  They are dealt by scenario and
    block of slots: a long scenario spreads over many tasks, and sums over its
    series or hours find their rows together.
    """
    # Two fixed-width aggregates keep the plan on hash aggregation; rows
    # equal in key and received_at are copies, so ties cannot disagree.
    return (dealt_readings(points)
            .groupBy("block", *SERIES_KEY)
            .agg(F.max_by("mwh", "received_at").alias("mwh"),
                 F.max("received_at").alias("received_at"))
            .drop("block"))


def series_from_text(series_text: DataFrame) -> DataFrame:
    """Series typed as free text: one row per number found, numbered from 0.

    Uses each (scenario_id, role, source)'s latest submission.
    """
    latest = (series_text
              .groupBy("scenario_id", "role", "source")
              .agg(F.max_by("text", "entered_at").alias("text")))
    return (latest
            .select("scenario_id", "role", "source",
                    F.posexplode(text_numbers("text")).alias("slot", "tok"))
            .select("scenario_id", "role", "source",
                    F.col("slot").cast("int").alias("slot"),
                    F.col("tok").cast("double").alias("mwh")))


# One field and its closing comma: a double-quoted field (which may hold
# commas and doubled quotes) or any run of non-commas.  Applied to the line
# with a comma appended, every field is matched exactly once, left to right.
_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*),'


def _fields(line):
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), 1)


def _unquote(field):
    """Strip enclosing double quotes and undo doubled quotes inside them."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, 2 ** 30)
                             .substr(F.lit(1), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def series_from_csv(load_files: DataFrame) -> DataFrame:
    """Uploaded load CSV files: one row per cell, using each scenario's latest upload.

    Lines split at CRLF, LF or CR; blank lines are dropped; the first line is
    the header and line k after it is slot k.  Quoted fields may hold commas
    and doubled quotes.  A cell's value is its leading number; missing cells
    are NULL and cells beyond the header are ignored.  The column named
    ``demand_column`` is the demand, every other column a supply.
    """
    latest = (load_files
              .groupBy("scenario_id")
              .agg(F.max_by(F.struct("content", "demand_column"),
                            F.struct("uploaded_at", "file_id")).alias("f")))
    lines = latest.select(
        "scenario_id",
        F.col("f.demand_column").alias("demand_column"),
        F.filter(F.split(F.col("f.content"), r"\r\n|\n|\r"),
                 lambda x: F.trim(F.regexp_replace(x, r"[\s\p{Z}]", " ")) != "")
        .alias("lines"))
    fields = _fields(F.col("line"))
    with_header = lines.select(
        "scenario_id", "demand_column",
        F.transform(_fields(F.get("lines", F.lit(0))), _unquote).alias("header"),
        F.slice("lines", 2, 2 ** 30).alias("rows"))
    cells = (with_header
             .select("scenario_id", "demand_column", "header",
                     F.posexplode("rows").alias("slot", "line"))
             .select("scenario_id", "demand_column", "header", "slot",
                     fields.alias("cells"))
             .select("scenario_id", "demand_column", "slot", "cells",
                     F.posexplode("header").alias("k", "source")))
    value = F.element_at("cells", F.col("k") + 1)
    value = F.when(F.col("k") < F.size("cells"), value)
    value = _unquote(value)
    return cells.select(
        "scenario_id",
        F.when(F.col("source") == F.col("demand_column"), "demand")
        .otherwise("supply").alias("role"),
        "source",
        F.col("slot").cast("int").alias("slot"),
        leading_number(value).alias("mwh"))


def all_series(points: DataFrame, series_text: DataFrame,
               load_files: DataFrame) -> DataFrame:
    """Series of every scenario from all three channels, tagged by channel."""
    return (latest_readings(points).drop("received_at")
            .withColumn("channel", F.lit("points"))
            .unionByName(series_from_text(series_text)
                         .withColumn("channel", F.lit("text")))
            .unionByName(series_from_csv(load_files)
                         .withColumn("channel", F.lit("csv"))))


def series_names(points: DataFrame, series_text: DataFrame,
                 load_files: DataFrame) -> DataFrame:
    """Distinct (scenario_id, role, source) of every channel, without reading values.

    Readings contribute their keys directly (a map-side combined distinct);
    typed text contributes every series with at least one number in its
    latest submission; uploads contribute the header names of their latest
    file when it has at least one data line.
    """
    from_points = points.select("scenario_id", "role", "source").distinct()
    from_text = (series_from_text(series_text).where(F.col("slot") == 0)
                 .select("scenario_id", "role", "source"))
    from_csv = (series_from_csv(load_files).where(F.col("slot") == 0)
                .select("scenario_id", "role", "source").distinct())
    return from_points.unionByName(from_text).unionByName(from_csv)


def read_series_csv(spark, path: str, demand_column: str) -> DataFrame:
    """Series from load CSV files on storage, one file per scenario.

    Each file is read whole (its line order is the time order) from a
    ``scenario_id=<id>`` folder under ``path``; the column named
    ``demand_column`` is the demand and every other column a supply.  A folder
    with several files keeps the most recently modified one.
    """
    # The scenario_id= folders are discovered as a partition column.
    files = (spark.read.text(path, wholetext=True)
             .select(F.col("value").alias("content"),
                     F.col("scenario_id").cast("long").alias("scenario_id"),
                     F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_modification_time").alias("uploaded_at"))
             .where(F.col("scenario_id").isNotNull())
             .select(F.xxhash64("path").alias("file_id"), "scenario_id", "path",
                     F.lit(demand_column).alias("demand_column"), "content",
                     F.col("uploaded_at").cast("timestamp_ntz").alias("uploaded_at")))
    return series_from_csv(files)
