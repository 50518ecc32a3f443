"""Inputs that once broke a job; uploads, schedules and solutions are made up."""

from datetime import datetime

from pyspark.sql import functions as F

from wattwise.operators.single import single_rule
from wattwise.sources.series import series_from_csv


def test_bad_uploads_leave_others_alone(spark):
    at = datetime(2026, 1, 1)
    long_name = '"' + "a,b" * 40_000 + '"'
    uploads = ["", " \n\r\n", "demand,sun", f"demand,{long_name}\n1,2", "demand,sun\n5,3"]
    frame = spark.createDataFrame([(k, k, "demand", text, at) for k, text in enumerate(uploads)],
                                  "file_id long, scenario_id long, demand_column string, content string, uploaded_at timestamp_ntz")
    counts = {r["scenario_id"]: r["count"] for r in series_from_csv(frame).groupBy("scenario_id").count().collect()}
    assert counts == {3: 2, 4: 2}


def test_single_battery_never_charges_below_zero(spark):
    rows = [(1, slot, -20.0, 26.7, 8.277, 50.0, 50.0, 0.86) for slot in range(3)]
    steps = spark.createDataFrame(rows, "scenario_id long, slot int, net_mwh double, capacity_mwh double, initial_mwh double, "
                                        "max_charge_mw double, max_discharge_mw double, efficiency double")
    worst = single_rule(steps, ["scenario_id"]).agg(F.min("charge_mwh"), F.max("end_mwh")).first()
    assert worst[0] >= 0 and worst[1] <= 26.7
