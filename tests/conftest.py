"""Shared fixtures: one local Spark session, scratch folders and the test tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)
# Python workers start from the JVM's environment; let them import the package.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [REPO] + [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p])


@pytest.fixture(scope="session")
def spark():
    from ledgerflow.session import build_session
    chk = tempfile.mkdtemp(prefix="lf-test-chk-")
    session = build_session(master="local[4]", app="ledgerflow-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": chk,
                                   "spark.driver.memory": "4g",
                                   "spark.sql.streaming.stopTimeout": "60s"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="lf-test-")
