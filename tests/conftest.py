"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 table
folders; tests that need it fail loudly when it is unset.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from admitspark.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="admitspark-tests-")
    session = build_session("local[8]", "admitspark-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture()
def tmp_dir() -> str:
    return tempfile.mkdtemp(prefix="admitspark-case-")
