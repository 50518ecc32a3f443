"""Load CSV files as they land in a folder, each of them once."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.plans.common import write_table
from wattwise.plans.kept import KeptTables
from wattwise.schemas import LOADED_FILES, SERIES
from wattwise.sources.series import series_from_csv


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Name and encoded path of every file in ``folder``, empty ones included."""
    # Only names pass through here; Spark lists a folder on the driver in any case.
    paths = spark.read.format("binaryFile").load(folder).inputFiles()
    return spark.createDataFrame([(unquote(x.rsplit("/", 1)[-1]), x) for x in paths], "name string, path string")


def load_csv_folder(spark: SparkSession, folder: str, uploads: DataFrame, store_dir: str) -> DataFrame:
    """Load the files of ``folder`` that no earlier run has loaded; returns the series table.

    ``uploads`` says what the files are: ``name``, ``scenario_id``,
    ``demand_column``, ``uploaded_at`` and ``file_id``.  A file that it does not
    name yet waits for a later run.  A scenario's newest file replaces all of its
    rows, even if the file is empty; one that was overtaken is noted as loaded,
    but changes nothing.  The tables ``series`` and ``loaded`` are kept in
    ``store_dir``.
    """
    store = KeptTables(spark, store_dir, {"series": SERIES, "loaded": LOADED_FILES})
    loaded = store.read("loaded")
    known = uploads.where("scenario_id is not null").dropDuplicates(["name"])
    fresh = write_table(landed_files(spark, folder).join(loaded, "name", "left_anti").join(known, "name"), "fresh_files")
    order = F.struct("uploaded_at", "file_id")
    last = loaded.groupBy("scenario_id").agg(F.max(order).alias("last"))
    newest = (fresh.groupBy("scenario_id").agg(F.max_by(F.struct("path", "demand_column", "uploaded_at", "file_id"), order)
                                               .alias("f")).select("scenario_id", "f.*")
              .join(last, "scenario_id", "left").where(F.col("last").isNull() | (order > F.col("last"))).drop("last"))
    newest = write_table(newest, "newest_files")
    paths = [row["path"] for row in newest.select("path").toLocalIterator()]
    if paths:
        # The reader takes paths as patterns.
        texts = (spark.read.text([re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(x)) for x in paths], wholetext=True)
                 .select(F.col("value").alias("content"), F.col("_metadata.file_name").alias("file")))
        series = series_from_csv(texts.join(newest.withColumn("file", F.element_at(F.split("path", "/"), -1)), "file"))
        rows = loaded.join(fresh, "scenario_id", "left_semi").unionByName(fresh.select(*LOADED_FILES.names))
        store.replace({"series": (newest, series), "loaded": (fresh, rows)})
    elif not fresh.isEmpty():
        rows = loaded.join(fresh, "scenario_id", "left_semi").unionByName(fresh.select(*LOADED_FILES.names))
        store.replace({"loaded": (fresh, rows)})
    return store.read("series")
