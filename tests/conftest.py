"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``.
"""

import os
import tempfile

import pytest

from wattwise.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="wattwise-test-")
    session = build_session("local[8]", app_name="wattwise-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(work, "checkpoint"),
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")
