"""Fleets whose greedy schedule is proven without the solver, and the minimum cut."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from wattwise.operators.fleet import BATTERY_FIELDS, dispatch_fleet, fleet_problems, with_proofs

LIMITS = "scenario_id long, " + ", ".join(f"{x} {'int' if x == 'battery_id' else 'double'}" for x in BATTERY_FIELDS)


def test_infinite_limits_go_to_the_solver(spark):
    net = spark.createDataFrame([(1, 0, -5.0), (1, 1, 3.0)], "scenario_id long, slot int, net_mwh double")
    limits = spark.createDataFrame([(1, 0, float("inf"), 0.0, 1.0, 9.0, 1.0), (1, 1, 2.0, 0.0, 1.0, 1.0, 1.0)], LIMITS)
    assert not with_proofs(fleet_problems(net, limits)).first()["settled"]
    assert dispatch_fleet(net, limits).agg({"discharge_mwh": "sum"}).first()[0] == pytest.approx(2.0)


def test_each_horizon_is_folded_once_for_its_proof(spark):
    net = spark.range(8).select(F.lit(1).cast("long").alias("scenario_id"), F.col("id").cast("int").alias("slot"),
                                (F.col("id") - 4.0).alias("net_mwh"))
    limits = spark.createDataFrame([(1, k, 2.0, 1.0, 1.0, 1.0, 0.9 - k / 10) for k in range(2)],
                                   "scenario_id long, battery_id int, capacity_mwh double, initial_mwh double, "
                                   "max_charge_mw double, max_discharge_mw double, efficiency double")
    plan = with_proofs(fleet_problems(net, limits).repartition(4, "scenario_id"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("AS cascade#") == 1
