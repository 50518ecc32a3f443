"""Refreshing stored results: only changed scenarios are solved, and tables survive a stop."""

import os

import pandas as pd
import pytest
from pyspark.sql.types import IntegerType, LongType, StructType

from tests.compare import assert_same_rows
from wattwise.plans import refresh, solve
from wattwise.plans.kept import KeptTables
from wattwise.plans.prepare import INPUTS

SCHEMA = StructType().add("scenario_id", LongType()).add("v", IntegerType())


def _edited(src, dest, edit):
    """A copy of the tables in which ``edit`` changed the readings."""
    os.makedirs(dest)
    for name in INPUTS:
        if name != "series_points":
            os.symlink(f"{src}/{name}.parquet", f"{dest}/{name}.parquet")
    edit(pd.read_parquet(f"{src}/series_points.parquet")).to_parquet(f"{dest}/series_points.parquet", index=False)
    return str(dest)


def test_refresh_solves_only_what_changed(spark, sf001, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    first = refresh.refresh_solutions(spark, sf001, store).toPandas()
    assert set(first["change"]) == {"new"}
    points = pd.read_parquet(f"{sf001}/series_points.parquet")
    fed = [x for x in first["scenario_id"] if x in set(points["scenario_id"])]
    changed, withdrawn = fed[:2]

    def edit(rows):
        rows = rows[rows["scenario_id"] != withdrawn].copy()
        rows.loc[(rows["scenario_id"] == changed) & (rows["role"] == "demand"), "mwh"] += 1
        return rows.sample(frac=1, random_state=1)
    data = _edited(sf001, tmp_path / "edited", edit)
    got = refresh.refresh_solutions(spark, data, store).toPandas()
    other = got[got["change"] != "kept"].set_index("scenario_id")["change"].to_dict()
    assert other == {changed: "changed", withdrawn: "withdrawn"}

    # Stored results equal those of a full solve of the edited tables.
    run = solve.solve(spark, data)
    kept = refresh.stored_results(spark, store)
    want = run.outcome(spark).select("scenario_id", "status", "unserved_mwh").toPandas()
    assert_same_rows(got[got["change"] != "withdrawn"][list(want.columns)], want, ["scenario_id"])
    assert_same_rows(kept.read("schedule").toPandas(), run.schedule(spark).toPandas(), ["scenario_id", "battery_id", "slot"])

    monkeypatch.setattr(refresh, "solve", lambda *a, **k: pytest.fail("nothing to solve"))
    assert set(refresh.refresh_solutions(spark, data, store).toPandas()["change"]) == {"kept"}


def test_a_change_stopped_while_moving_in_is_finished(spark, tmp_path, monkeypatch):
    def rows(*pairs):
        return spark.createDataFrame(list(pairs), SCHEMA)
    root = str(tmp_path / "kept")
    tables = KeptTables(spark, root, {"a": SCHEMA, "b": SCHEMA}, parts=2)
    tables.replace({"a": (rows((1, 0), (2, 0), (3, 0)), rows((1, 1), (2, 1), (3, 1))), "b": (rows((1, 0)), rows((1, 5)))})
    with monkeypatch.context() as stopped:
        stopped.setattr(KeptTables, "_move_in", lambda self: None)
        # Scenario 1 loses its row, 2 gets two others.
        tables.replace({"a": (rows((1, 0), (2, 0)), rows((2, 7), (2, 8)))})
        assert sorted(map(tuple, tables.read("a").collect())) == [(1, 1), (2, 1), (3, 1)]
    again = KeptTables(spark, root, {"a": SCHEMA, "b": SCHEMA}, parts=2)
    assert sorted(map(tuple, again.read("a").collect())) == [(2, 7), (2, 8), (3, 1)]
    assert [tuple(x) for x in again.read("b").collect()] == [(1, 5)]
    again.replace({"a": (rows((2, 0), (3, 0)), rows().limit(0))})
    assert again.read("a").isEmpty()
