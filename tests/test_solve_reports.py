"""Reports on the solve outcome keep the laws their definitions imply."""

import numpy as np
import pytest

from wattwise.plans import analysis, dispatch, solve


@pytest.fixture(scope="module")
def run(spark, sf01):
    return solve.solve(spark, sf01)


@pytest.fixture(scope="module")
def outcome(spark, run):
    return run.outcome(spark).toPandas().set_index("scenario_id")


def test_every_scenario_gets_one_status(spark, sf01, run, outcome):
    summary = analysis.solve_status_summary(spark, sf01, solve_dir=run.root).toPandas()
    n = spark.read.parquet(f"{sf01}/scenarios.parquet").count()
    assert summary.scenarios.sum() == n
    assert set(summary.status) <= {"invalid", "optimal", "infeasible"}
    assert summary.set_index("status").scenarios.get("optimal", 0) == (outcome.status == "optimal").sum()


def test_bounds_bracket_the_optimum(spark, sf01, outcome):
    bounds = dispatch.fleet_bounds(spark, sf01).toPandas().set_index("scenario_id")
    both = bounds.join(outcome, how="inner")
    assert len(both) == len(bounds)
    tol = 1e-6 * np.maximum(1, both.unserved_mwh)
    assert (both.pooled_mwh <= both.unserved_mwh + tol).all()
    assert (both.unserved_mwh <= both.cascade_mwh + tol).all()
    met = both[both.bounds_meet]
    assert np.allclose(met.unserved_mwh, met.cascade_mwh, rtol=1e-6, atol=1e-6)


def test_fleet_schedules_are_complete_and_flag_their_flows(spark, sf01, outcome):
    sched = dispatch.dispatch_fleet(spark, sf01).toPandas()
    fleets = outcome[(outcome.status == "optimal") & (outcome.n_batteries >= 2)]
    assert len(sched) == (fleets.n_slots * fleets.n_batteries).sum()
    assert ((sched.charge_flag == 1) == (sched.charge_mwh > 0)).all()
    assert ((sched.discharge_flag == 1) == (sched.discharge_mwh > 0)).all()


def test_storage_helps_and_batteries_are_worth_something(spark, sf01, run):
    benefit = analysis.storage_benefit(spark, sf01, solve_dir=run.root).toPandas()
    tol = 1e-6 * np.maximum(1, benefit.baseline_mwh)
    assert (benefit.avoided_mwh >= -tol).all() and (benefit.avoided_mwh <= benefit.baseline_mwh + tol).all()
    share = benefit.avoided_share.dropna()
    assert ((share >= -1e-9) & (share <= 1 + 1e-9)).all()
    value = analysis.battery_marginal_value(spark, sf01, solve_dir=run.root).toPandas()
    assert len(value) > 0
    assert (value.value_mwh >= -1e-6 * np.maximum(1, value.with_mwh)).all()


def _rank_ok(values, v, q):
    n = len(values)
    below = (values < v).sum()
    at_or_below = (values <= v).sum()
    return v in set(values) and below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_deciles_and_quantiles_are_within_rank_error(spark, sf01, run, outcome):
    deciles = analysis.unserved_distribution(spark, sf01, solve_dir=run.root).toPandas()
    pop = outcome[outcome.status == "optimal"].unserved_mwh.to_numpy()
    assert len(deciles) == 9
    for row in deciles.itertuples():
        assert _rank_ok(pop, row.value_mwh, row.q)
    quantiles = analysis.net_demand_quantiles(spark, sf01).toPandas()
    net = spark.read.parquet(f"{run.prepared}/net").toPandas()
    for row in quantiles.itertuples():
        values = net[net.scenario_id == row.scenario_id].net_mwh.to_numpy()
        for q, v in ((0.5, row.q50_mwh), (0.9, row.q90_mwh), (0.99, row.q99_mwh)):
            assert _rank_ok(values, v, q)


def test_time_limited_solve(spark, sf01, outcome):
    limited = solve.dispatch_with_time_limits(spark, sf01).toPandas().set_index("scenario_id")
    assert set(limited.status) <= {"optimal", "time_limit", "infeasible", "bad_time_limit"}
    bad = limited[limited.status == "bad_time_limit"]
    assert (bad.time_limit_s < 0).all() and bad.unserved_mwh.isna().all()
    opt = limited[limited.status == "optimal"].join(outcome, rsuffix="_free")
    assert np.allclose(opt.unserved_mwh, opt.unserved_mwh_free, rtol=1e-6, atol=1e-6)
