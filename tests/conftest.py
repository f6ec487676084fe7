"""Shared fixtures: one local Spark session and the test table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.find_spark_home import _find_spark_home
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def spark_defaults() -> str:
    """The text of the installation's spark-defaults.conf."""
    home = os.environ.get("SPARK_CONF_DIR") or os.path.join(_find_spark_home(), "conf")
    path = os.path.join(home, "spark-defaults.conf")
    return open(path).read() if os.path.exists(path) else ""


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("velocast-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    if "spark.checkpoint.dir" not in spark_defaults():
        # Tests only: a scratch checkpoint folder when the installation names none.
        builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="velocast-ckpt-"))
    s = builder.getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture()
def store(spark):
    """A fresh store per test, so no test sees another run's tables or stream checkpoints."""
    from velocast.sources.store import TableStore, checkpoint_root

    return TableStore(spark, f"{checkpoint_root(spark)}/test-{uuid.uuid4().hex}")
