"""Shared fixtures: one local Spark session and DuckDB over the test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TEST_DATA_DIR = os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    """Folder of the test tables at one scale ('sf0.001', 'sf0.01', 'odd', ...)."""
    return os.path.join(TEST_DATA_DIR, scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="hapflow-test-")
    session = (SparkSession.builder.master("local[*]")
               .appName("hapflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", checkpoints)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="hapflow-run-")
