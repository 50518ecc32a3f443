"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattwise.session import new_work_dir


def write_table(df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Write ``df`` as the Parquet table ``name`` and return it read back.

    The table goes to ``out_dir`` when given (a rerun replaces it, never
    appends), else to a fresh folder under the checkpoint root.
    """
    spark = df.sparkSession
    path = out_dir or new_work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
