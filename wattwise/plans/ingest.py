"""Ingest jobs: turn each landed channel into clean series and battery tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.operators import repair
from wattwise.operators.checks import first_refusals
from wattwise.plans.common import write_table
from wattwise.sources.batteries import BATTERY_COLUMNS, fleet_table, latest_forms
from wattwise.sources.series import all_series, latest_readings, series_from_csv, series_from_text
from wattwise.sources.tables import Tables


def ingest_series_points(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """The series table: one current reading per (scenario_id, role, source, slot)."""
    t = Tables(spark, data_dir)
    return write_table(latest_readings(t.series_points), "series", out_dir)


def ingest_series_text(spark: SparkSession, data_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Series rows from typed text, one per number of each series' latest submission."""
    t = Tables(spark, data_dir)
    return write_table(series_from_text(t.series_text), "series_text", out_dir)


def ingest_load_files(spark: SparkSession, data_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Series rows from each scenario's latest uploaded CSV, one per cell."""
    t = Tables(spark, data_dir)
    return write_table(series_from_csv(t.load_files), "series_csv", out_dir)


def ingest_battery_forms(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Numeric battery rows from the latest saved form of each battery."""
    t = Tables(spark, data_dir)
    return write_table(latest_forms(t.battery_forms).select(*BATTERY_COLUMNS),
                       "batteries", out_dir)


def build_fleet_table(spark: SparkSession, data_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """The fleet: typed and MW-rated batteries in one table, with durations."""
    t = Tables(spark, data_dir)
    return write_table(fleet_table(t.battery_forms, t.battery_ratings), "fleet", out_dir)


def repair_series(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every series of all channels, complete: lost and bad readings filled from their neighbours."""
    t = Tables(spark, data_dir)
    return write_table(repair.repair_series(all_series(t.series_points, t.series_text, t.load_files)),
                       "repaired_series", out_dir)


def form_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scenario the first input that its submitter must mend, NULL when none."""
    t = Tables(spark, data_dir)
    return first_refusals(t.scenarios, all_series(t.series_points, t.series_text, t.load_files),
                          fleet_table(t.battery_forms, t.battery_ratings))


def validate_scenarios(spark: SparkSession, data_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Every issue of every scenario; invalid scenarios are quarantined.

    Writes under ``out_dir``, if named: ``issues``, ``quarantine`` (the invalid
    scenarios with their rules) and ``valid`` (the solve input's scenario
    ids), beside the parsed ``series`` and ``fleet``.  Returns the issues.
    """
    from wattwise.plans.prepare import prepare
    from wattwise.session import new_work_dir
    root = out_dir or new_work_dir(spark, "validate")
    # The series of all channels are parsed once and written, then checked;
    # the run folder also receives the series, fleet and valid-scenario tables.
    p = prepare(spark, data_dir, out_dir, write_solve_inputs=False)
    quarantine = (p.issues.groupBy("scenario_id")
                  .agg(F.array_sort(F.collect_set("rule")).alias("rules")))
    write_table(quarantine, "quarantine", f"{root}/quarantine")
    return p.issues
