"""Tables that a stream writes batch by batch.

A batch writes its rows into a folder of its own, which a replayed batch replaces.
The newest row of a key is the current one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.plans.prepare import finished
from wattwise.sources.series import SERIES_KEY, latest_readings


def write_epoch(rows: DataFrame, path: str, epoch_id: int, *parts: str) -> str:
    """Write a batch's rows, in a folder for each value of ``parts``; returns where."""
    folder = f"{path}/epoch={epoch_id}"
    rows.write.mode("overwrite").partitionBy(*parts).parquet(folder)
    return folder


def newest(rows: DataFrame, key: list[str], *order: str) -> DataFrame:
    """The row of each key that comes last by ``order``, then by batch."""
    values = [c for c in rows.columns if c not in (*key, "epoch")]
    by = F.struct(*order, "epoch") if order else F.col("epoch")
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*values), by).alias("v"))
    return latest.select(*key, "v.*")


def one_batch(spark: SparkSession, path: str) -> bool:
    """Whether the table holds the first batch only; batches are numbered from 0."""
    return not finished(spark, f"{path}/epoch=1")


def current_readings(spark: SparkSession, path: str, only: Column | None = None) -> DataFrame:
    """The current reading of each key, of a table whose batches each hold a key once.

    With ``only``, just those for which it holds now.
    """
    rows = spark.read.parquet(path).drop("epoch")
    if one_batch(spark, path):
        return rows if only is None else rows.where(only)
    if only is None:
        return latest_readings(rows)
    # Others never had such a value.
    ever = rows.where(only).select(*SERIES_KEY).distinct()
    return latest_readings(rows.join(ever, SERIES_KEY, "left_semi")).where(only)


def stream_path(path: str) -> str:
    """A file or folder path as a one-entry glob, which the file stream source accepts."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
