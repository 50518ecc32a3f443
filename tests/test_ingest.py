"""Input channels: CSV uploads, typed text and form fields, against plain-Python readings."""

import re
from datetime import datetime

import pandas as pd
import pytest

from wattwise.plans import ingest
from wattwise.schemas import BATTERY_FORMS, LOAD_FILES, SERIES_TEXT
from wattwise.sources.batteries import latest_forms
from wattwise.sources.series import series_from_csv, series_from_text

_NUM = re.compile(r"[+-]?(?:Infinity|(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)")


def leading_number(cell):
    """The longest numeric prefix after leading white space, as a float."""
    if cell is None:
        return None
    m = _NUM.match(cell.lstrip())
    if not m:
        return None
    tok = m.group(0)
    return float(tok.replace("Infinity", "inf"))


def split_fields(line):
    """Comma-separated fields; double quotes enclose commas, doubled quotes are one quote."""
    fields, cur, quoted, i = [], "", False, 0
    while i < len(line):
        ch = line[i]
        if quoted:
            if ch == '"' and line[i + 1:i + 2] == '"':
                cur += '"'
                i += 1
            elif ch == '"':
                quoted = False
            else:
                cur += ch
        elif ch == '"' and cur == "":
            quoted = True
        elif ch == ",":
            fields.append(cur)
            cur = ""
        else:
            cur += ch
        i += 1
    fields.append(cur)
    return fields


def csv_rows(scenario_id, demand_column, content):
    lines = [ln for ln in re.split(r"\r\n|\n|\r", content) if ln.strip()]
    if not lines:
        return []
    header = split_fields(lines[0])
    out = []
    for slot, line in enumerate(lines[1:]):
        cells = split_fields(line)
        for k, name in enumerate(header):
            value = leading_number(cells[k]) if k < len(cells) else None
            out.append((scenario_id, "demand" if name == demand_column else "supply", name, slot, value))
    return out


def _frame(rows):
    return pd.DataFrame(rows, columns=["scenario_id", "role", "source", "slot", "mwh"])


def _assert_same(actual: pd.DataFrame, expected: pd.DataFrame):
    key = ["scenario_id", "source", "slot"]
    a = actual.sort_values(key).reset_index(drop=True)
    e = expected.sort_values(key).reset_index(drop=True)
    assert len(a) == len(e)
    pd.testing.assert_frame_equal(a[e.columns], e, check_dtype=False)


def test_csv_uploads_match_plain_python(spark, sf01):
    files = pd.read_parquet(f"{sf01}/load_files.parquet")
    latest = files.sort_values(["uploaded_at", "file_id"]).groupby("scenario_id").tail(1)
    rows = [r for f in latest.itertuples() for r in csv_rows(f.scenario_id, f.demand_column, f.content)]
    actual = ingest.ingest_load_files(spark, sf01).toPandas()
    _assert_same(actual, _frame(rows))


def test_csv_odd_files(spark):
    # Made-up uploads: quoted names with commas and doubled quotes, mixed line
    # endings, blank lines, units, empty cells, short and long rows.
    content = ('demand,"wind, north","a ""b"""\r\n10,"2.5",1\n\n   \r12kW,,.5\r7,1\n1,2,3,4\n'
               ' 12.5 ,-Infinity,1e3\n1"2,3"4,5,6\n')
    older = "demand,x\n99,99\n"
    files = spark.createDataFrame(
        [(1, 5, "p", "demand", older, datetime(2025, 1, 1)),
         (2, 5, "p", "demand", content, datetime(2025, 1, 2))], LOAD_FILES)
    actual = series_from_csv(files).toPandas()
    _assert_same(actual, _frame(csv_rows(5, "demand", content)))
    assert set(actual.source) == {"demand", "wind, north", 'a "b"'}


TEXT_CASES = {
    "1, 2\t3\n4": [1, 2, 3, 4],
    ".5 -.5": [5, 5],
    "1,000": [1, 0],
    "2024-01-05": [2024, -1, -5],
    "3-5": [3, -5],
    "1.2.3": [1.2, 3],
    "1.e3 2E-1 7e": [1000, 0.2, 7],
    "+4 5.": [4, 5],
    "1e999": [float("inf")],
    "none": [],
    "": [],
    "٣ 4": [4],   # non-ASCII digits only separate numbers
}


def test_typed_text(spark):
    # Made-up form submissions; the second save of series 0 replaces the first.
    rows = [(7, "supply", f"s{i}", text, datetime(2025, 1, 2)) for i, text in enumerate(TEXT_CASES)]
    rows.append((7, "supply", "s0", "999 999", datetime(2025, 1, 1)))
    out = series_from_text(spark.createDataFrame(rows, SERIES_TEXT)).toPandas()
    for i, want in enumerate(TEXT_CASES.values()):
        got = out[out.source == f"s{i}"].sort_values("slot")
        assert list(got.slot) == list(range(len(want)))
        assert list(got.mwh) == pytest.approx(want)


FORM_CASES = {" 40 MWh": 40, "12,5": 12, "2h": 2, "1.5e+01": 15, "abc": None, "NaN": None,
              "": None, " ": None, None: None, "-3": -3, ".5": 0.5, "Infinity": float("inf")}


def test_form_fields(spark):
    # Made-up battery form saves; the later save of each battery wins.
    rows = []
    for i, text in enumerate(FORM_CASES):
        rows.append((1, i, "1", "1", "1", "1", "1", datetime(2025, 1, 1)))
        rows.append((1, i, text, text, text, text, text, datetime(2025, 1, 2)))
    out = latest_forms(spark.createDataFrame(rows, BATTERY_FORMS)).toPandas().sort_values("battery_id")
    for (_, row), want in zip(out.iterrows(), FORM_CASES.values()):
        for col in ["capacity_mwh", "initial_level", "charge_hours", "discharge_hours", "efficiency"]:
            if want is None:
                assert pd.isna(row[col])
            else:
                assert row[col] == want


def test_csv_files_on_storage(spark, tmp_path):
    from wattwise.sources.series import read_series_csv
    # Made-up load files for two scenarios, laid out in scenario_id= folders.
    for sid, text in ((11, "load,pv\n5,1\n6,2\n"), (12, 'load,"wind, a"\r\n3,\r\n4,1\r\n')):
        folder = tmp_path / f"scenario_id={sid}"
        folder.mkdir()
        (folder / "upload.csv").write_text(text, newline="")
    got = read_series_csv(spark, str(tmp_path), "load").toPandas()
    rows = csv_rows(11, "load", "load,pv\n5,1\n6,2\n") + csv_rows(12, "load", 'load,"wind, a"\r\n3,\r\n4,1\r\n')
    _assert_same(got, _frame(rows))
