"""Shared fixtures: one local Spark session and the test table folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from chargewise.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="chargewise-tests", **{
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
    })
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="chargewise-tests-"))
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return tables_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return tables_dir("sf0.01")


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
