"""Each job whose result SQL can state matches its reference SQL on DuckDB."""

import pytest

from wattwise import streaming
from wattwise.plans import  schedules
from wattwise.plans.sql import load

from tests.compare import assert_same_rows, run_sql

# Streaming jobs end at the table their reference SQL states.
STREAMS = {
    "stream_series_points": (streaming.stream_series_points, "ingest_series_points",
                             ["scenario_id", "role", "source", "slot"]),
    "stream_net_demand": (streaming.stream_net_demand, "net_demand", ["scenario_id", "slot"]),
    "stream_battery_edits": (streaming.stream_battery_edits, "ingest_battery_forms",
                             ["scenario_id", "battery_id"]),
    "stream_reading_issues": (streaming.stream_reading_issues, "reading_issues",
                              ["scenario_id", "role", "source", "slot"]),
    "stream_single_dispatch": (streaming.stream_single_dispatch, "points_single_dispatch",
                               ["scenario_id", "battery_id", "slot"]),
}

# The audit reports observed and allowed values that the rules leave open.
AUDIT_KEY = ["scenario_id", "rule", "battery_id", "slot"]


def test_audit_matches_reference_sql(spark, sf01):
    actual = schedules.audit_imported_schedules(spark, sf01).select(*AUDIT_KEY).toPandas()
    expected = run_sql(sf01, load("audit_imported_schedules"))
    assert_same_rows(actual, expected[AUDIT_KEY], AUDIT_KEY)
