"""Shared fixtures: a local Spark session and the folder of test tables (from TEST_DATA_DIR)."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ck = tempfile.mkdtemp(prefix="unifeed-test-ck-", dir="/tmp")
    wh = tempfile.mkdtemp(prefix="unifeed-test-wh-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("unifeed-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", ck)
        .config("spark.sql.warehouse.dir", wh)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return f"{data_root}/sf0.01"
