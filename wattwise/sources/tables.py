"""Read landed tables with their explicit schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattwise.schemas import LANDED


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table, read as Parquet with the schema of ``schemas.LANDED``."""
    return spark.read.schema(LANDED[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the landed tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in LANDED:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
