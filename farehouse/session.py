"""Helpers for creating Spark sessions and running independent jobs concurrently."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only; these settings do not affect results.
TUNING_SETTINGS = {
    # Let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed join keys across tasks, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Successive loads generate the same code, so cache it to avoid recompilation and JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8

# The maximum input partition size for file scans, and the target size for coalesced shuffle partitions.
TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the cluster's setting applies."""
    builder = SparkSession.builder.appName("farehouse").config(
        map={**TUNING_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session and override the given SQL settings without affecting other jobs."""
    new_session = spark.newSession()
    # Non-Spark keys are Hadoop and Parquet settings, such as file system credentials.
    inherited_settings = {
        key: value
        for key, value in spark.conf.getAll.items()
        if not key.startswith("spark.") or spark.conf.isModifiable(key)
    }
    for key, value in (inherited_settings | dict(settings)).items():
        new_session.conf.set(key, value)
    return new_session


def create_small_task_session(spark: SparkSession, task_bytes: int) -> SparkSession:
    """Clone a session with target partition sizes capped at `task_bytes`, keeping any lower values."""
    size_settings = {
        key: str(min(task_bytes, _parse_bytes(spark.conf.get(key))))
        for key in TASK_SIZE_SETTINGS
    }
    return clone_session(spark, size_settings)


def with_session_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return `df` bound to a cloned session with the given settings."""
    spark = df.sparkSession
    view_name = f"farehouse_{uuid.uuid4().hex}"
    # Add a dummy column, because dropping a view with the same plan as `df` would also uncache `df`.
    df.withColumn(view_name, lit(True)).createGlobalTempView(view_name)
    try:
        database = spark.conf.get("spark.sql.globalTempDatabase")
        return (
            clone_session(spark, settings)
            .table(f"{database}.{view_name}")
            .drop(view_name)
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on each item in a thread pool, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in argument order."""
    return map_concurrently(spark, lambda job: job(), jobs)


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)
