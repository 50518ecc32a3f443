"""Streaming jobs end at the batch result, whatever the batches and after a restart."""

import datetime
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from wattwise.plans import analysis, dispatch, ingest
from wattwise.schemas import SERIES_POINTS
from wattwise.streaming import (stream_battery_edits, stream_net_demand, stream_reading_issues,
                                stream_series_points, stream_single_dispatch)
from wattwise.streaming.jobs import series_of
from wattwise.streaming.tables import write_epoch

PARTS = 3
# Less than any file, so each file is a batch.
BATCH = 1


def _split_folder(src: str, first_parts: int | None = None, dest: str | None = None) -> str:
    """A copy of the tables with series_points and battery_forms cut into files by arrival time.

    With ``first_parts`` only the earliest files are written, so a later call
    can add the rest (the feed keeps arriving).
    """
    dest = dest or tempfile.mkdtemp(prefix="stream-data-")
    for name in os.listdir(src):
        if name.endswith(".parquet") and name not in ("series_points.parquet", "battery_forms.parquet"):
            target = os.path.join(dest, name)
            if not os.path.exists(target):
                os.symlink(os.path.join(src, name), target)
    for name, ts in (("series_points", "received_at"), ("battery_forms", "edited_at")):
        df = pd.read_parquet(os.path.join(src, f"{name}.parquet")).sort_values(ts, kind="stable")
        folder = os.path.join(dest, f"{name}.parquet")
        os.makedirs(folder, exist_ok=True)
        bounds = np.linspace(0, len(df), PARTS + 1).astype(int)
        for i, part in enumerate(df.iloc[a:b] for a, b in zip(bounds[:-1], bounds[1:])):
            if first_parts is not None and i >= first_parts:
                break
            part.to_parquet(os.path.join(folder, f"part-{i:03d}.parquet"), index=False)
    return dest


@pytest.fixture(scope="module")
def split(sf001):
    return _split_folder(sf001)


def test_series_points_stream_equals_batch(spark, sf001, split):
    got = stream_series_points(spark, split, batch_bytes=BATCH).toPandas()
    want = ingest.ingest_series_points(spark, sf001).toPandas()
    assert_same_rows(got, want[got.columns], ["scenario_id", "role", "source", "slot"])


def test_restart_resumes_without_loss_or_duplicates(spark, sf001):
    from wattwise.session import new_work_dir
    out = new_work_dir(spark, "stream-restart")
    folder = _split_folder(sf001, first_parts=1)
    stream_series_points(spark, folder, out_dir=out, batch_bytes=BATCH)
    _split_folder(sf001, dest=folder)            # the rest arrives after the stop
    got = stream_series_points(spark, folder, out_dir=out, batch_bytes=BATCH).toPandas()
    want = ingest.ingest_series_points(spark, sf001).toPandas()
    assert_same_rows(got, want[got.columns], ["scenario_id", "role", "source", "slot"])


def _feed(spark, folder, batches):
    """Readings made up for the test, one file for each batch: (received on day, mwh) of slots 0, 1, ..."""
    for batch in batches:
        rows = [(1, "demand", "d", slot, mwh, datetime.datetime(2025, 1, day)) for slot, (day, mwh) in enumerate(batch)]
        spark.createDataFrame(rows, SERIES_POINTS).coalesce(1).write.mode("append").parquet(f"{folder}/series_points.parquet")
    return str(folder)


LATE = [[(5, 1.0), (5, None), (5, None)], [(3, None), (7, 2.0), (3, 4.0)]]


def test_kept_readings_need_no_state_and_late_ones_change_nothing(spark, tmp_path):
    out = tmp_path / "out"
    got = stream_series_points(spark, _feed(spark, tmp_path, LATE), str(out), batch_bytes=BATCH).collect()
    assert {r["slot"]: r["mwh"] for r in got} == {0: 1.0, 1: 2.0, 2: None}
    assert len(list((out / "table").glob("epoch=*"))) == 2
    assert not (out / "checkpoint" / "state").exists()


def test_net_demand_stream_equals_batch(spark, sf001, split):
    got = stream_net_demand(spark, split, batch_bytes=BATCH).toPandas()
    want = analysis.net_demand(spark, sf001).toPandas()
    assert_same_rows(got, want[got.columns], ["scenario_id", "slot"])


def test_reading_issues_stream(spark, sf001, split):
    got = stream_reading_issues(spark, split, batch_bytes=BATCH).toPandas()
    series = ingest.ingest_series_points(spark, sf001).toPandas()
    bad = series[series.mwh.isna() | ~np.isfinite(series.mwh.fillna(0))]
    assert len(got) == len(bad)
    kinds = dict(zip(zip(got.scenario_id, got.source, got.slot), got.kind))
    for r in bad.itertuples():
        want = "null" if r.mwh is None or (pd.isna(r.mwh) and not isinstance(r.mwh, float)) else None
        kind = kinds[(r.scenario_id, r.source, r.slot)]
        assert kind in ("null", "nan", "infinite")
        if want:
            assert kind == want


def test_issues_need_no_state_and_late_readings_change_nothing(spark, tmp_path):
    out = tmp_path / "out"
    got = stream_reading_issues(spark, _feed(spark, tmp_path, LATE), str(out), batch_bytes=BATCH).collect()
    assert [(r["slot"], r["kind"]) for r in got] == [(2, "null")]
    assert not (out / "checkpoint" / "state").exists()


def test_battery_edits_stream_equals_batch(spark, sf001, split):
    got = stream_battery_edits(spark, split, batch_bytes=BATCH).toPandas()
    want = ingest.ingest_battery_forms(spark, sf001).toPandas()
    assert_same_rows(got, want[got.columns], ["scenario_id", "battery_id"])


def test_single_dispatch_stream_equals_batch(spark, sf001, split, tmp_path):
    got = stream_single_dispatch(spark, split, str(tmp_path), batch_bytes=BATCH).toPandas()
    assert not (tmp_path / "checkpoint" / "state").exists()
    want = dispatch.dispatch_single(spark, sf001).toPandas()
    points = set(pd.read_parquet(os.path.join(sf001, "series_points.parquet")).scenario_id)
    want = want[want.scenario_id.isin(points)]
    assert_same_rows(got, want[got.columns], ["scenario_id", "battery_id", "slot"], rel=1e-7)


def test_a_batch_opens_only_the_series_it_touches(spark, tmp_path):
    def batch(ids, epoch):
        rows = spark.createDataFrame([(i, "demand", "d", 0, float(epoch), None) for i in ids], SERIES_POINTS)
        rows = rows.withColumn("part", F.col("scenario_id").cast("int"))
        return spark.read.schema(rows.schema).parquet(write_epoch(rows, str(tmp_path), epoch, "part"))

    for epoch in range(4):
        batch([1, 2, 3], epoch)
    # Damaged on purpose: opening a file of another scenario's part would fail.
    for path in [*tmp_path.glob("*/part=2/*.parquet"), *tmp_path.glob("*/part=3/*.parquet")]:
        path.write_text("damaged for this test")
    row, = series_of(batch([1], 4), str(tmp_path)).collect()
    assert (row["scenario_id"], row["mwh"]) == (1, 4.0)
