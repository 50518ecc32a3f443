"""Loading a folder of CSV files: each file once, the newest of a scenario counts."""

import datetime as dt

import pytest

from wattwise.plans import csv_folder
from wattwise.plans.csv_folder import load_csv_folder

# Made up for the test: name, scenario, hour of upload, text.
FILES = [
    ("a.csv", 1, 1, "load,wind\n5,1\n6,2\n7,3\n"),
    ("b [new] 100%.csv", 1, 3, "load\n8\n"),
    ("late.csv", 1, 2, "load\n99\n"),
    ("c.csv", 2, 1, "load\r\n1\r\n\r\n2"),
    ("cleared.csv", 2, 2, ""),
    ("d.csv", 3, 1, "sun,load\n4,\n"),
]
WANT = {(1, "demand", "load", 0, 8.0), (3, "supply", "sun", 0, 4.0), (3, "demand", "load", 0, None)}


def _uploads(spark, files):
    return spark.createDataFrame(
        [(name, scenario, "load", dt.datetime(2026, 1, 1, hour), k) for k, (name, scenario, hour, _) in enumerate(files)],
        "name string, scenario_id long, demand_column string, uploaded_at timestamp_ntz, file_id long")


@pytest.mark.parametrize("deliveries", [[[0, 1, 2, 3, 4, 5]], [[0, 3], [1, 5], [2, 4]]])
def test_result_does_not_depend_on_deliveries(spark, tmp_path, deliveries):
    folder = tmp_path / "landing"
    folder.mkdir()
    for chosen in deliveries:
        for k in chosen:
            (folder / FILES[k][0]).write_bytes(FILES[k][3].encode())
        series = load_csv_folder(spark, str(folder), _uploads(spark, FILES), str(tmp_path / "kept"))
    assert {tuple(row) for row in series.collect()} == WANT
    assert series.count() == len(WANT)


def test_no_file_is_read_twice(spark, tmp_path, monkeypatch):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "a.csv").write_text("load\n1\n")
    (folder / "unknown.csv").write_text("load\n1\n")
    load_csv_folder(spark, str(folder), _uploads(spark, FILES), str(tmp_path / "kept"))
    # Damaged on purpose: loading it again would change the value.
    (folder / "a.csv").write_text("load\n2\n")
    (folder / "d.csv").write_text("load\n3\n")
    rows = load_csv_folder(spark, str(folder), _uploads(spark, FILES), str(tmp_path / "kept")).collect()
    assert {(row["scenario_id"], row["mwh"]) for row in rows} == {(1, 1.0), (3, 3.0)}
    monkeypatch.setattr(csv_folder, "series_from_csv", lambda *a: pytest.fail("nothing new to read"))
    again = load_csv_folder(spark, str(folder), _uploads(spark, FILES), str(tmp_path / "kept"))
    assert sorted(again.collect()) == sorted(rows)
