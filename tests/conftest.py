"""Shared fixtures: one local Spark session and the folders of test tables.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 table sets.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from barwise.session import RECOMMENDED_CONF


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("barwise-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "4g"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="barwise-ckpt-"))
    yield session
    session.stop()


def _data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(_data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(_data_dir(), "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="barwise-test-")
