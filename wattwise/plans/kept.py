"""Result tables that later runs bring up to date, scenario by scenario.

The rows of a table lie in parts, by scenario hash, and a change rewrites only the
parts that hold a touched scenario.  The new parts are written aside first and
then moved in; where a run stops while moving, the next one finishes it.  One run
at a time may change a folder's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from wattwise.plans.prepare import finished

# A part should hold some hundred MB; name more for larger tables, the same in every run.
PARTS = 64


class KeptTables:
    """Tables under ``root``, each with a column ``scenario_id``."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType], parts: int = PARTS):
        self.spark, self.root, self.parts = spark, root.rstrip("/"), parts
        self.schemas = {name: StructType([*schema, StructField("part", IntegerType())]) for name, schema in schemas.items()}
        for name, schema in self.schemas.items():
            if not finished(spark, f"{self.root}/{name}"):
                nothing = spark.range(0).select(*[F.lit(None).cast(x.dataType).alias(x.name) for x in schema])
                nothing.write.mode("overwrite").partitionBy("part").parquet(f"{self.root}/{name}")
        self._move_in()

    def read(self, name: str) -> DataFrame:
        """The current rows; read them before the next change or write them elsewhere."""
        return self._rows(name).drop("part")

    def replace(self, changes: dict[str, tuple[DataFrame, DataFrame]]) -> None:
        """For each table, put rows in place of all rows of some scenarios: (scenario ids, rows)."""
        for name, (touched, rows) in changes.items():
            touched = self._with_part(touched.select("scenario_id").distinct())
            # At most ``parts`` numbers.
            parts = [row["part"] for row in touched.select("part").distinct().collect()]
            left = self._rows(name).where(F.col("part").isin(parts)).join(touched, "scenario_id", "left_anti")
            # A row without scenario keeps a part that lost all others from being passed over.
            marks = self.spark.range(self.parts).select(F.col("id").cast("int").alias("part")).where(F.col("part").isin(parts))
            whole = left.unionByName(self._with_part(rows)).unionByName(marks, allowMissingColumns=True)
            (whole.select(*self.schemas[name].names).hint("rebalance", "part")
             .write.mode("overwrite").partitionBy("part").parquet(f"{self.root}/aside/{name}"))
        self._note("aside/change", self._noted("moved-in")[0] + 1, list(changes))
        self._move_in()

    def _with_part(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("part", F.pmod(F.xxhash64("scenario_id"), F.lit(self.parts)).cast("int"))

    def _rows(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schemas[name]).parquet(f"{self.root}/{name}").where("scenario_id is not null")

    def _note(self, name: str, number: int, tables: list[str]) -> None:
        note = self.spark.range(1).select(F.lit(number).alias("number"), F.array(*map(F.lit, tables)).alias("tables"))
        note.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/{name}")

    def _noted(self, name: str) -> tuple[int, list[str]]:
        path = f"{self.root}/{name}"
        return tuple(self.spark.read.parquet(path).first()) if finished(self.spark, path) else (0, [])

    def _move_in(self) -> None:
        number, tables = self._noted("aside/change")
        if number in (0, self._noted("moved-in")[0]):
            return
        for name in tables:
            (self.spark.read.schema(self.schemas[name]).parquet(f"{self.root}/aside/{name}").hint("rebalance", "part")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part")
             .parquet(f"{self.root}/{name}"))
        self._note("moved-in", number, tables)
