"""Shared fixtures: one local Spark session and the folders of test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets is taken from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="offerlake-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("offerlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def table_folder(data_root: str, name: str) -> str:
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip(f"no table folder {folder}")
    return folder
