"""Shared fixtures: one local Spark session and the landed test tables."""

from __future__ import annotations

import tempfile

import pytest

from classpulse.session import build_session
from table_checks import data_root


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="classpulse-test-ckpt-")
    s = build_session("local[4]", app_name="classpulse-tests", shuffle_partitions=8,
                      extra={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(ckpt)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_root("sf0.001")
