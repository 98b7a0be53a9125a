"""Collect shuffle and memory metrics for a block of code from the Spark event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class CostMetrics:
    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    writer_memory: int = 0
    most_rows_grouped: int = 0


@contextmanager
def measured(spark: SparkSession, log_dir: Path) -> Iterator[CostMetrics]:
    """Log the block's Spark events to a new directory. The yielded metrics are populated on exit."""
    log_dir.mkdir()
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = CostMetrics()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "events").open(encoding="utf-8") as events:
        for task_metrics in filter(
            None, (json.loads(event).get("Task Metrics") for event in events)
        ):
            metrics.shuffled_bytes += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            metrics.shuffled_rows += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            if task_metrics["Peak Execution Memory"]:
                records_read = task_metrics["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                metrics.most_rows_grouped = max(metrics.most_rows_grouped, records_read)
            if task_metrics["Output Metrics"]["Records Written"]:
                metrics.writer_memory = max(
                    metrics.writer_memory, task_metrics["Peak Execution Memory"]
                )
