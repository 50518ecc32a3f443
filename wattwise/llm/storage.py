"""Intermediate tables on the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattwise.session import new_work_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once under the shared checkpoint folder and read it back.

    Later uses neither recompute it nor depend on the executors that made it.
    """
    path = new_work_dir(frame.sparkSession, name)
    frame.write.option("compression", "zstd").parquet(path)
    back = frame.sparkSession.read.schema(frame.schema).parquet(path)
    back.stored_at = path
    return back


def discard(*frames: DataFrame) -> None:
    """Delete tables that ``stored`` wrote, once nothing reads them any more."""
    for frame in frames:
        jvm = frame.sparkSession._jvm
        path = jvm.org.apache.hadoop.fs.Path(frame.stored_at)
        path.getFileSystem(frame.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
