"""Compare a Spark result with a reference result, row for row, by key."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["scenarios", "series_points", "series_text", "load_files", "battery_forms",
          "battery_ratings", "imported_schedules", "solutions"]


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _same(a, b, rel=1e-9) -> bool:
    na = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT
    nb = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    if na or nb:
        return na and nb
    if isinstance(a, (list, tuple)) or hasattr(a, "tolist"):
        a, b = list(a), list(b)
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def _norm(df: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for row in df[cols].itertuples(index=False):
        vals = []
        for v in row:
            if not hasattr(v, "tolist") and not isinstance(v, (list, tuple)) and pd.isna(v):
                # pandas shows SQL NULL as NaN, NA or NaT, so all missing values are equal.
                vals.append(None)
            elif hasattr(v, "item") and not hasattr(v, "tolist"):
                vals.append(v.item())
            elif hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
                t = v.tolist()
                vals.append(t)
            else:
                vals.append(v)
        out.append(tuple(vals))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v)) if isinstance(v, (list, float)) else (1, str(v))
                 for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None = None,
                     rel: float = 1e-9):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a, e = _norm(actual, cols), _norm(expected, cols)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if key:
        idx = [cols.index(k) for k in key]
        ka = sorted(a, key=lambda r: _sort_key([r[i] for i in idx]))
        ke = sorted(e, key=lambda r: _sort_key([r[i] for i in idx]))
    else:
        ka, ke = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    bad = []
    for ra, re_ in zip(ka, ke):
        if not all(_same(x, y, rel) for x, y in zip(ra, re_)):
            bad.append((ra, re_))
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
