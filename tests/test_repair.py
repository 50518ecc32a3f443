"""Filled readings and first refusals on hand-worked rows made up for the tests."""

import pytest

from wattwise.operators.checks import first_refusals
from wattwise.operators.repair import repair_series

NAN, INF = float("nan"), float("inf")
SERIES = "scenario_id long, role string, source string, slot int, mwh double"


@pytest.mark.parametrize("block_slots", [1, 2, 3, 512])
def test_gaps_lie_on_the_line_between_neighbours(spark, block_slots):
    values = {
        "across blocks": ({1: 2.0, 7: 14.0}, [2, 2, 4, 6, 8, 10, 12, 14]),
        "bad readings": ({0: NAN, 1: 3.0, 2: INF, 3: -1.0, 4: None}, [3, 3, 1, -1, -1]),
        "nothing good": ({1: None, 2: NAN}, [None, None, None]),
        "unchanged": ({0: 5.0, 1: 0.0, 2: 5000.0}, [5, 0, 5000]),
        "before the start": ({-2: 9.0, 0: 1.0}, [1]),
    }
    rows = [(1, "supply", name, j, x) for name, (given, _) in values.items() for j, x in given.items()]
    made = repair_series(spark.createDataFrame(rows, SERIES), block_slots)
    found = {}
    for r in made.orderBy("source", "slot").collect():
        found.setdefault(r["source"], []).append((r["mwh"], r["filled"]))
    for name, (given, want) in values.items():
        good = {j for j, x in given.items() if x is not None and abs(x) < INF}
        assert [x for x, _ in found[name]] == pytest.approx(want) if want[0] is not None else [None] * 3 == [x for x, _ in found[name]]
        assert [filled for _, filled in found[name]] == [j not in good and bool(good) for j in range(len(want))]
    again = repair_series(made.drop("filled"), block_slots)
    assert again.select("mwh").exceptAll(made.select("mwh")).count() == 0


def test_the_first_refusal_counts(spark):
    series = [(k, "demand", "d", j, 1.0) for k in (2, 3, 4, 5, 6) for j in range(2)] + [(2, "supply", "s", 0, 1.0)]
    batteries = [(4, 0, 1.0, 0.5, 1.0, 0.0, 1.0), (4, 1, 0.0, 0.5, 1.0, 1.0, 1.0),  # the first battery comes first
                 (5, 0, 1.0, 0.0, NAN, 1.0, 7.0), (6, 0, -1.0, 2.0, 1.0, 1.0, None)]
    made = first_refusals(
        spark.createDataFrame([(k,) for k in range(1, 7)], "scenario_id long"), spark.createDataFrame(series, SERIES),
        spark.createDataFrame(batteries, "scenario_id long, battery_id int, capacity_mwh double, initial_level double, "
                                         "charge_hours double, discharge_hours double, efficiency double"))
    assert sorted(tuple(r) for r in made.collect()) == [
        (1, "no_demand", None), (2, "length_mismatch", None), (3, "no_batteries", None),
        (4, "bad_discharge_hours", 0), (5, "bad_level", 0), (6, None, None)]


def test_a_repair_reads_its_series_once(spark):
    """Blocks learn of one another without a second pass over the readings."""
    rows = spark.createDataFrame([(1, "supply", "s", j, 1.0) for j in (0, 1500)], SERIES)
    plan = repair_series(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("collect_list(") == 1 and "Join" not in plan
