"""The solve job: clean schedules, optimal totals, and resumption after a stop."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import wattwise.plans.solve as solve_job
from wattwise.operators.checks import audit_schedule
from wattwise.operators.single import hour_blocks
from wattwise.plans import dispatch, prepare
from wattwise.session import new_work_dir


@pytest.fixture(scope="module")
def run(spark, sf001):
    return solve_job.solve(spark, sf001)


def _prepared(spark, run, name):
    return spark.read.parquet(f"{run.prepared}/{name}").drop("bucket")


def test_schedules_obey_every_rule(spark, run):
    sched = run.schedule(spark)
    breaches = audit_schedule(sched, _prepared(spark, run, "net"), _prepared(spark, run, "limits"))
    assert breaches.count() == 0
    # Flags are 1 exactly when the flow is positive; nothing charges in a shortage.
    bad = sched.join(_prepared(spark, run, "net"), ["scenario_id", "slot"]).where(
        ((F.col("charge_flag") == 1) != (F.col("charge_mwh") > 0))
        | ((F.col("discharge_flag") == 1) != (F.col("discharge_mwh") > 0))
        | ((F.col("net_mwh") > 0) & (F.col("charge_mwh") > 0)))
    assert bad.count() == 0


def test_one_row_per_battery_and_slot(spark, run):
    sched = run.schedule(spark)
    assert sched.count() == sched.select("scenario_id", "battery_id", "slot").distinct().count()
    outcome = run.outcome(spark).where("status = 'optimal'")
    expected = outcome.select(F.sum(F.col("n_slots") * F.col("n_batteries"))).first()[0]
    assert sched.count() == expected


def test_resume_skips_finished_chunks(spark, sf001, monkeypatch):
    out = new_work_dir(spark, "solve-resume")
    real = solve_job._solve_chunk
    calls = []

    def stop_after_two(spark_, run_, lo, hi, chunk):
        if len(calls) == 2:
            raise RuntimeError("stopped")
        calls.append(chunk)
        real(spark_, run_, lo, hi, chunk)

    monkeypatch.setattr(solve_job, "_solve_chunk", stop_after_two)
    with pytest.raises(RuntimeError):
        solve_job.solve(spark, sf001, out_dir=out, scenarios_per_chunk=10)
    done = list(calls)
    stamps = {c: os.path.getmtime(f"{out}/outcome/chunk={c}/_SUCCESS") for c in done}
    calls.clear()
    monkeypatch.setattr(solve_job, "_solve_chunk", lambda *a: (calls.append(a[-1]), real(*a)))
    resumed = solve_job.solve(spark, sf001, out_dir=out, scenarios_per_chunk=10)
    assert not set(calls) & set(done)
    assert all(os.path.getmtime(f"{out}/outcome/chunk={c}/_SUCCESS") == t for c, t in stamps.items())
    fresh = solve_job.solve(spark, sf001).outcome(spark).toPandas().sort_values("scenario_id")
    again = resumed.outcome(spark).toPandas().sort_values("scenario_id")
    assert list(fresh.scenario_id) == list(again.scenario_id)
    assert np.allclose(fresh.unserved_mwh.fillna(-1), again.unserved_mwh.fillna(-1), rtol=1e-9)


def test_reports_reuse_a_stored_run(spark, sf001, run):
    from wattwise.plans import analysis
    summary = analysis.solve_status_summary(spark, sf001, solve_dir=run.root).toPandas()
    outcome = run.outcome(spark).toPandas()
    optimal = summary[summary.status == "optimal"].iloc[0]
    assert optimal.scenarios == (outcome.status == "optimal").sum()
    assert optimal.unserved_mwh == pytest.approx(outcome.unserved_mwh.sum(), rel=1e-9)
    top = analysis.top_unserved_scenarios(spark, sf001, solve_dir=run.root).toPandas()
    assert list(top["rank"]) == list(range(1, len(top) + 1))
    assert list(top.unserved_mwh) == sorted(top.unserved_mwh, reverse=True)


def test_run_refuses_other_settings(spark, sf001, run):
    with pytest.raises(ValueError, match="other inputs or settings"):
        solve_job.solve(spark, sf001, out_dir=run.root, use_time_limits=True)


def test_jobs_share_prepared_inputs(spark, sf001, monkeypatch):
    first = prepare.prepare(spark, sf001)
    monkeypatch.setattr(prepare, "all_series", lambda *a: pytest.fail("channels were parsed again"))
    again = prepare.prepare(spark, sf001)
    assert again.net.inputFiles() == first.net.inputFiles()


def test_sweep_shuffles_hours_before_scales_are_attached(spark, sf001):
    """Between attaching the scales and folding the blocks nothing is dealt out again."""
    blocks = hour_blocks(prepare.prepare(spark, sf001).net, ["scenario_id"])
    limits = prepare.prepare(spark, sf001).limits.where("battery_id = 1")
    scaled = dispatch._scaled(limits, F.explode(F.array(F.lit(1.0), F.lit(2.0))))
    plan = dispatch.unserved_at_scale(blocks, scaled)._jdf.queryExecution().executedPlan().toString()
    above_join = plan[:plan.index("Join")]
    assert "Window" in above_join and "Exchange" not in above_join


def test_repaired_scenarios_include_the_valid_ones(spark, sf01):
    plain = solve_job.solve_scenarios(spark, sf01).toPandas().set_index("scenario_id")
    repaired = solve_job.solve_repaired_scenarios(spark, sf01).toPandas().set_index("scenario_id")
    assert repaired.index.is_unique and len(repaired) > len(plain)
    same = repaired.loc[plain.index]
    assert (same["status"] == plain["status"]).all() and not same["filled_values"].any()
    solved = plain["status"] == "optimal"
    assert same["unserved_mwh"][solved].to_numpy() == pytest.approx(plain["unserved_mwh"][solved].to_numpy(), rel=1e-6, abs=1e-9)
    assert repaired["filled_values"].drop(plain.index).sum() > 0


def test_totals_of_a_schedule_are_combined_without_sorting(spark):
    net = spark.createDataFrame([(1, 0, 5.0), (1, 1, -2.0), (2, 0, 3.0), (3, 0, 4.0)], "scenario_id long, slot int, net_mwh double")
    schedule = spark.createDataFrame(
        [(1, 1, 0, 1.0, "optimal"), (1, 2, 0, 1.5, "optimal"), (1, 1, 1, 0.0, "optimal"), (1, 2, 1, 0.0, "optimal"),
         (2, 1, 0, 3.0, "time_limit")], "scenario_id long, battery_id int, slot int, discharge_mwh double, solve_status string")
    totals = solve_job.schedule_totals(net, schedule)
    assert sorted(map(tuple, totals.collect())) == [(1, 2.5, "optimal"), (2, 0.0, "time_limit")]
    assert "Sort" not in totals._jdf.queryExecution().executedPlan().toString()
