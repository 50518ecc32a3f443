"""Physical plans: Python only where fleets are solved, pushdown and pruning at the scans."""

import re

import pytest

from wattwise.plans import analysis, dispatch, ingest, schedules
from wattwise.sources.series import latest_readings
from wattwise.sources.tables import read_table

PYTHON_NODES = re.compile(r"MapInPandas|ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|"
                          r"FlatMapCoGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    ingest.ingest_series_points, analysis.net_demand, ingest.validate_scenarios,
    dispatch.solve_single_battery_sites, dispatch.dispatch_single, dispatch.capacity_sweep,
    dispatch.fleet_bounds, schedules.audit_imported_schedules, schedules.status_runs,
])
def test_no_python_outside_fleet_solves(spark, sf001, job):
    assert not PYTHON_NODES.search(_plan(job(spark, sf001)))


def test_fleet_dispatch_is_the_python_step(spark, sf001):
    assert "MapInPandas" in _plan(dispatch.dispatch_fleet(spark, sf001))


def test_windows_are_partitioned(spark, sf001):
    for job in (dispatch.dispatch_single, schedules.status_runs, schedules.served_energy,
                dispatch.longest_shortage_run, analysis.top_unserved_scenarios):
        for window in re.findall(r"Window \[.*", _plan(job(spark, sf001))):
            assert "scenario_id" in window, window


def test_scan_reads_only_needed_columns(spark, sf001):
    read_schema = re.search(r"ReadSchema: (.*)", _explain(spark, sf001)).group(1)
    # Neither the value nor the arrival time is needed for the keys alone.
    assert read_schema == "struct<scenario_id:bigint,role:string,source:string,slot:int>"


def _formatted(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _explain(spark, sf001):
    df = latest_readings(read_table(spark, sf001, "series_points")).select("scenario_id", "slot")
    return _formatted(spark, df)


def test_filters_reach_the_scan(spark, sf001):
    df = read_table(spark, sf001, "series_points").where("role = 'demand' AND slot < 24")
    text = _formatted(spark, df)
    assert re.search(r"PushedFilters: \[.*EqualTo\(role,demand\).*LessThan\(slot,24\)", text)


def test_the_inventory_does_not_sort_readings(spark, sf001):
    plan = _plan(analysis.scenario_inventory(spark, sf001))
    assert re.search(r"HashAggregate\(keys=\[scenario_id#\d+L, role#\d+, source#\d+, channel#\d+\]", plan)
    assert "first(channel" not in plan
