from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from farehouse.operators.sizing import BROADCAST_ROWS_SETTING, LOCAL_ROWS_SETTING
from farehouse.session import get_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a Spark session in a time zone with DST. Results must not depend on the session time zone."""
    session = get_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(params=["small_inputs", "large_inputs"])
def either_size(spark: SparkSession, request: pytest.FixtureRequest) -> Iterator[None]:
    """Run a test twice: once with the small-input optimizations enabled and once with them disabled."""
    threshold_keys = (BROADCAST_ROWS_SETTING, LOCAL_ROWS_SETTING)
    if request.param == "large_inputs":
        for key in threshold_keys:
            spark.conf.set(key, "0")
    yield
    for key in threshold_keys:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"
