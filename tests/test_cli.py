"""The command line runs a job over a data folder and writes its result."""

from wattwise.__main__ import main
from wattwise.jobs import JOBS


def test_every_job_has_a_name():
    assert "solve_single_battery_sites" in JOBS and len(JOBS) >= 60


def test_default_job_writes_its_result(spark, sf001, tmp_path):
    out = str(tmp_path / "result")
    main(["--data", sf001, "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["scenario_id", "status", "unserved_mwh"]
    assert written.count() > 0
