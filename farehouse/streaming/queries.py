"""Queries that replay a data folder's source tables through the streaming jobs.

Rows are written back out as their source files and delivered in batches. The stream stops after each
batch and resumes from its checkpoint for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.models import inputs
from farehouse.scratch import create_scratch_folder
from farehouse.sources import tables
from farehouse.sources.deliveries import replayed
from farehouse.streaming.settled_days import SettledDaysStream


def stream_settled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each vendor's daily delivery totals once, when late-arriving files can no longer change them."""
    with replayed(tables.trip_records(spark, data_dir)) as replay:
        job = SettledDaysStream(replay.landing, create_scratch_folder(spark))
        for _ in replay.drop_by_drop(tables.trip_files(spark, data_dir)):
            job.catch_up()
        return job.result()
