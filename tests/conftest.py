"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` table
sets comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from plexus.session import build_session


os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and odd")
    return root


@pytest.fixture(scope="session")
def spark():
    conf = {}
    scratch = tempfile.mkdtemp(prefix="plexus-tests-")
    session = build_session("local[8]", app_name="plexus-tests", shuffle_partitions=8,
                            conf={"spark.sql.warehouse.dir": f"{scratch}/warehouse", **conf})
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="plexus-run-")
