"""Validation and audit rules on a small made-up scenario and damaged copies of it."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from wattwise.operators import netting
from wattwise.operators.checks import audit_schedule, check_series, status_mismatch, validate
from wattwise.operators.limits import battery_limits
from wattwise.operators.netting import net_demand
from wattwise.operators.reports import battery_status, fleet_totals, power_history, service_class
from wattwise.schemas import BATTERIES, SCENARIOS, SCHEDULE, SERIES

# A made-up one-battery site over eight hours: demand, two supplies, and the
# battery (capacity 8, level 0.25, 2 h both ways, efficiency 0.75).
DEMAND = [4, 4, 8, 10, 9, 5, 6, 7]
SOLAR = [7, 6, 2, 0, 0, 3, 4, 0]
WIND = [3, 4, 3, 4, 5, 4, 2, 5]
BATTERY = (8.0, 0.25, 2.0, 2.0, 0.75)
# Its optimal schedule: (start, charge, discharge, end) per hour.
PLAN = [(2, 4, 0, 5), (5, 4, 0, 8), (8, 0, 3, 5), (5, 0, 4, 1), (1, 0, 1, 0),
        (0, 2, 0, 1.5), (1.5, 0, 0, 1.5), (1.5, 0, 1.5, 0)]


def series_rows(demand=DEMAND, solar=SOLAR, wind=WIND):
    rows = [(1, "demand", "load", j, float(v)) for j, v in enumerate(demand)]
    rows += [(1, "supply", "solar", j, float(v)) for j, v in enumerate(solar)]
    rows += [(1, "supply", "wind", j, float(v)) for j, v in enumerate(wind)]
    return rows


def fleet_rows(battery=BATTERY):
    return [(1, 0, *battery)] if battery else []


def plan_rows(plan=PLAN):
    return [(1, 0, j, float(a), float(b), float(h), float(p), float(h > 0), float(p > 0))
            for j, (a, h, p, b) in enumerate(plan)]


def _validate(spark, series, fleet, **kw):
    scenarios = spark.createDataFrame([(1, "SITE", None, datetime(2025, 1, 1), None, datetime(2025, 1, 1))],
                                      SCENARIOS)
    issues = validate(scenarios, spark.createDataFrame(series, SERIES),
                      spark.createDataFrame(fleet, BATTERIES), **kw)
    return issues.toPandas()


def test_clean_scenario_has_no_issue(spark):
    assert _validate(spark, series_rows(), fleet_rows()).empty


@pytest.mark.parametrize("change,rule", [
    (lambda s, f: ([r for r in s if r[1] != "demand"], f), "no_demand"),
    (lambda s, f: (s, []), "no_batteries"),
    (lambda s, f: ([r for r in s if not (r[2] == "wind" and r[3] == 7)], f), "length_mismatch"),
    (lambda s, f: (s + [(1, "supply", "solar", 3, 1.0)], f), "bad_slots"),
    (lambda s, f: ([r[:4] + (None,) if r[2] == "solar" and r[3] == 2 else r for r in s], f), "bad_value"),
    (lambda s, f: ([r[:4] + (float("nan"),) if r[2] == "solar" and r[3] == 2 else r for r in s], f),
     "bad_value"),
    (lambda s, f: (s, [(1, 0, 0.0, 0.25, 2.0, 2.0, 0.75)]), "bad_capacity"),
    (lambda s, f: (s, [(1, 0, 8.0, None, 2.0, 2.0, 0.75)]), "bad_level"),
    (lambda s, f: (s, [(1, 0, 8.0, 0.25, 2.0, 2.0, None)]), "bad_efficiency"),
    (lambda s, f: (s, [(1, 0, 8.0, 0.25, 2.0, 2.0, 1.2)]), "bad_efficiency"),
    (lambda s, f: (s, [(1, 0, 8.0, 0.25, 0.0, 2.0, 0.75)]), "bad_charge_hours"),
    (lambda s, f: (s, [(1, 0, 8.0, 0.25, 2.0, float("nan"), 0.75)]), "bad_discharge_hours"),
])
def test_each_damage_is_reported(spark, change, rule):
    series, fleet = change(series_rows(), fleet_rows())
    issues = _validate(spark, series, fleet)
    assert rule in set(issues.rule)


def test_length_mismatch_values(spark):
    series = [r for r in series_rows() if not (r[2] == "wind" and r[3] == 7)]
    issues = _validate(spark, series, fleet_rows())
    row = issues[issues.rule == "length_mismatch"].iloc[0]
    assert (row.source, row.observed, row.allowed) == ("wind", 7, 8)


def test_blank_supply_is_not_an_issue_and_level_zero_is_optional(spark):
    assert _validate(spark, series_rows(), [(1, 0, 8.0, 0.0, 2.0, 2.0, 0.75)]).empty
    issues = _validate(spark, series_rows(), [(1, 0, 8.0, 0.0, 2.0, 2.0, 0.75)], reject_empty=True)
    assert set(issues.rule) == {"bad_level"}


def _audit(spark, plan_rows_):
    net = net_demand(spark.createDataFrame(series_rows(), SERIES))
    limits = battery_limits(spark.createDataFrame(fleet_rows(), BATTERIES))
    sched = spark.createDataFrame(plan_rows_, SCHEDULE)
    return audit_schedule(sched, net, limits).toPandas()


def _edit(slot, **values):
    rows = plan_rows()
    cols = SCHEDULE.fieldNames()
    row = list(rows[slot])
    for k, v in values.items():
        row[cols.index(k)] = v
    rows[slot] = tuple(row)
    return rows


def test_optimal_plan_audits_clean(spark):
    assert _audit(spark, plan_rows()).empty


@pytest.mark.parametrize("slot,values,rule", [
    (0, {"start_mwh": 3.0}, "initial_energy"),
    (2, {"end_mwh": 6.0}, "energy_balance"),
    (0, {"charge_mwh": 5.0}, "charge_power"),
    (3, {"discharge_mwh": 5.0}, "discharge_power"),
    (6, {"charge_flag": 1.0, "discharge_flag": 1.0}, "one_mode"),
    (2, {"start_mwh": 9.0}, "capacity"),
    (4, {"discharge_mwh": 2.0}, "stored_energy"),
    (5, {"charge_mwh": 3.0}, "surplus_only"),
    (6, {"charge_flag": 0.5}, "domain"),
])
def test_each_breach_is_reported(spark, slot, values, rule):
    breaches = _audit(spark, _edit(slot, **values))
    assert rule in set(breaches.rule)
    hit = breaches[breaches.rule == rule]
    assert slot in set(hit.slot)


def test_status_reports_on_damaged_plan(spark):
    swapped = spark.createDataFrame(_edit(0, charge_flag=0.0, discharge_flag=1.0), SCHEDULE)
    rules = status_mismatch(swapped).toPandas()
    assert ("contradiction", 0) in set(zip(rules.rule, rules.slot))
    assert power_history(swapped).where("hour_ending = 1").first().power_mw == 0.0
    slack = spark.createDataFrame(_edit(6, discharge_flag=1.0), SCHEDULE)
    rules = status_mismatch(slack).toPandas()
    assert ("slack_flag", 6) in set(zip(rules.rule, rules.slot))
    both = spark.createDataFrame(_edit(6, charge_flag=1.0, discharge_flag=1.0), SCHEDULE)
    assert battery_status(both).where("slot = 6").first().status == "conflict"


def test_service_classes_of_the_optimal_plan(spark):
    net = net_demand(spark.createDataFrame(series_rows(), SERIES))
    sched = spark.createDataFrame(plan_rows(), SCHEDULE)
    classes = service_class(fleet_totals(sched, net)).orderBy("hour_ending").toPandas()
    assert list(classes.service_class) == [
        "partly_stored", "partly_stored", "fully_served", "under_served", "under_served",
        "fully_stored", "balanced", "under_served"]
    over = spark.createDataFrame(_edit(2, discharge_mwh=4.0), SCHEDULE)
    row = service_class(fleet_totals(over, net)).where(F.col("hour_ending") == 3).first()
    assert (row.service_class, row.gap_mwh) == ("over_served", 1.0)


def test_distinct_slots_are_counted_exactly_without_shuffling_each(spark, capsys):
    slots = {1: [0, 1, 2], 2: [0, 2, 2], 3: [-1, 0, 1], 4: [*range(130)], 5: [*range(64), 64, 64], 6: [0, 64, 128]}
    rows = [(i, "demand", "d", slot, 1.0) for i, found in slots.items() for slot in found]
    series = spark.createDataFrame(rows, SERIES)
    ids = spark.createDataFrame([(i,) for i in slots], "scenario_id long")
    found = check_series(ids, series)
    assert {(r["scenario_id"], r["rule"]) for r in found.collect()} == {(i, "bad_slots") for i in (2, 3, 5, 6)}
    found.explain()
    assert "distinct slot" not in capsys.readouterr().out


@pytest.mark.parametrize("most", [1, 0])
def test_net_demand_of_some_scenarios(spark, monkeypatch, most):
    """Other scenarios' hours are left out before they are shuffled, unless the ids are too many to send."""
    rows = [(s, role, role, k, float(s + k)) for s in (1, 2) for role in ("demand", "supply") for k in range(3)]
    wanted = spark.createDataFrame([(2,)], "scenario_id long")
    monkeypatch.setattr(netting, "MOST_SENT_IDS", most)
    net = net_demand(spark.createDataFrame(rows, SERIES), wanted)
    assert sorted(map(tuple, net.collect())) == [(2, 0, 0.0), (2, 1, 0.0), (2, 2, 0.0)]
    plan = net._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.index("Aggregate") < plan.index("LeftSemi")) == bool(most)
