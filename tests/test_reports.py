"""Report views of a made-up site whose figures are worked out by hand."""

import pytest

from tests.test_checks import BATTERY, DEMAND, PLAN, SOLAR, WIND
from wattwise.operators.reports import energy_history, served_energy, status_runs, unserved_by_hour, unserved_total
from wattwise.schemas import BATTERIES, SCHEDULE


@pytest.fixture(scope="module")
def plan(spark):
    return spark.createDataFrame([
        (1, 0, j, float(start), float(end), float(charge), float(discharge), float(charge > 0), float(discharge > 0))
        for j, (start, charge, discharge, end) in enumerate(PLAN)], SCHEDULE)


@pytest.fixture(scope="module")
def net(spark):
    return spark.createDataFrame([(1, j, float(d - s - w)) for j, (d, s, w) in enumerate(zip(DEMAND, SOLAR, WIND))],
                                 "scenario_id long, slot int, net_mwh double")


def test_status_runs(plan):
    rows = status_runs(plan).orderBy("start_hour").collect()
    assert [(r["start_hour"], r["end_hour"], r["status"]) for r in rows] == [
        (0, 2, "charging"), (2, 5, "discharging"), (5, 6, "charging"), (6, 7, "idle"), (7, 8, "discharging")]


def test_energy_history_has_the_opening_and_every_closing_instant(spark, plan):
    fleet = spark.createDataFrame([(1, 0, *BATTERY)], BATTERIES)
    rows = energy_history(plan, fleet).orderBy("hour").collect()
    assert [r["stored_mwh"] for r in rows] == [2, 5, 8, 5, 1, 0, 1.5, 1.5, 0]
    assert [r["level"] for r in rows[:3]] == [0.25, 0.625, 1]


def test_served_energy(plan, net):
    rows = served_energy(plan, net).orderBy("hour_ending").collect()
    assert [r["served_mwh"] for r in rows] == [-4, -4, 3, 4, 1, -2, 0, 1.5]
    assert [r["fleet_out_mwh"] for r in rows] == [0, 0, 3, 4, 1, 0, 0, 1.5]
    assert [r["fleet_in_mwh"] for r in rows] == [4, 4, 0, 0, 0, 2, 0, 0]


def test_unserved_energy(plan, net):
    hours = unserved_by_hour(plan, net)
    assert [r["unserved_mwh"] for r in hours.orderBy("slot").collect()] == [0, 0, 0, 2, 3, 0, 0, 0.5]
    assert unserved_total(hours).first()["unserved_mwh"] == 5.5
