"""Shared fixtures: the Spark session, sample tables and factories for small DataFrames."""

from __future__ import annotations

import os
from functools import partial

import pytest

from tastefit.operators.cleaning import filter_valid_ratings
from tastefit.session import build_session
from tastefit.sources.tables import read_table
from tests.support import SCALE_OUT_CONF, frame, settings

# Disable the optimizing JIT compiler, which costs more than it saves on thousands of tiny jobs.
JAVA_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_ratings(spark, small_dir):
    return filter_valid_ratings(read_table(spark, small_dir, "ratings"))


@pytest.fixture
def ratings_of(spark):
    return partial(frame, spark, "ratings")


@pytest.fixture
def movies_of(spark):
    return partial(frame, spark, "movies")


@pytest.fixture
def scaled_out(spark):
    """Force small inputs through the code paths for tables that are too large to broadcast."""
    with settings(spark, SCALE_OUT_CONF):
        yield


@pytest.fixture(params=["broadcast", "scaled_out"])
def either_scale(request, spark):
    with settings(spark, SCALE_OUT_CONF if request.param == "scaled_out" else {}):
        yield
