"""Laws the jobs keep: order and partitioning do not matter, reruns replace, supply helps."""

import os
import shutil
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from wattwise.plans import dispatch, ingest
from wattwise.session import new_work_dir
from wattwise.sources import series
from wattwise.sources.series import latest_readings
from wattwise.sources.tables import read_table


def test_latest_readings_ignore_order_partitioning_and_resends(spark, sf001):
    points = read_table(spark, sf001, "series_points")
    base = latest_readings(points).toPandas()
    shuffled = points.unionByName(points.sample(fraction=0.3, seed=1)).repartition(13).orderBy(F.rand(7))
    again = latest_readings(shuffled).toPandas()
    assert_same_rows(again, base[again.columns], ["scenario_id", "role", "source", "slot"])


def test_rerun_replaces_rather_than_appends(spark, sf001):
    out = new_work_dir(spark, "rerun")
    first = ingest.ingest_series_points(spark, sf001, out_dir=out).count()
    second = ingest.ingest_series_points(spark, sf001, out_dir=out).count()
    assert first == second == spark.read.parquet(out).count()


def _copy_with_more_supply(src: str) -> str:
    """A copy of the tables where every readings-fed scenario gets one more supply.

    The added supply is made up for the test: 1.5 MWh every third hour.
    """
    dest = tempfile.mkdtemp(prefix="more-supply-")
    for name in os.listdir(src):
        if name.endswith(".parquet") and name != "series_points.parquet":
            os.symlink(os.path.join(src, name), os.path.join(dest, name))
    points = pd.read_parquet(os.path.join(src, "series_points.parquet"))
    demand = points[points.role == "demand"].copy()
    extra = demand.assign(role="supply", source="added supply",
                          mwh=np.where(demand.slot % 3 == 0, 1.5, 0.0))
    pd.concat([points, extra]).to_parquet(os.path.join(dest, "series_points.parquet"), index=False)
    return dest


def test_adding_supply_never_raises_unserved(spark, sf001):
    more = _copy_with_more_supply(sf001)
    try:
        base = dispatch.solve_single_battery_sites(spark, sf001).toPandas().set_index("scenario_id")
        plus = dispatch.solve_single_battery_sites(spark, more).toPandas().set_index("scenario_id")
    finally:
        shutil.rmtree(more)
    both = base.join(plus, rsuffix="_more", how="inner").dropna()
    assert len(both) > 0
    assert (both.unserved_mwh_more <= both.unserved_mwh + 1e-9 * np.maximum(1, both.unserved_mwh)).all()


def test_capacity_sweep_never_increases_with_size(spark, sf001):
    sweep = dispatch.capacity_sweep(spark, sf001).toPandas().sort_values(["scenario_id", "k"])
    for _, g in sweep.groupby("scenario_id"):
        u = g.unserved_mwh.to_numpy()
        assert (np.diff(u) <= 1e-9 * np.maximum(1, u[:-1])).all()


def test_minimum_capacity_meets_the_target(spark, sf001):
    found = dispatch.minimum_capacity_for_target(spark, sf001).toPandas()
    hit = found.dropna(subset=["k_found"])
    assert (hit.unserved_mwh <= hit.target_mwh + 1e-9 * np.maximum(1, hit.target_mwh)).all()
    assert ((hit.k_found > 0) & (hit.k_found <= 64)).all()


def test_no_task_picks_the_latest_of_too_many_readings(spark, monkeypatch):
    monkeypatch.setattr(series, "READINGS_PER_TASK", 1000)
    points = spark.range(40_000).select(
        (F.col("id") % 50).alias("scenario_id"), F.lit("demand").alias("role"), F.lit("d").alias("source"),
        (F.col("id") / 50).cast("int").alias("slot"), F.lit(1.0).alias("mwh"),
        F.lit("2024-01-01").cast("timestamp_ntz").alias("received_at"))
    latest = series.latest_readings(points)
    assert latest.count() == 40_000
    assert latest.rdd.getNumPartitions() == 40
