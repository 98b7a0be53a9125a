"""Daily totals that are emitted once and never updated, for reconciliation against vendor statements."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, timestamp_seconds, window

from farehouse.functions.amounts import sum_amount
from farehouse.functions.clock import SECONDS_PER_DAY, time_bucket_index
from farehouse.session import clone_session
from farehouse.sources.filesystem import FileSystem
from farehouse.sources.landing import LandingFolder
from farehouse.sources.literals import create_dataframe
from farehouse.streaming.jobs import KEY_LAYOUT, LATENESS, StreamJob

STATE_PARTITIONS = 2


@dataclass
class SettledDaysStream(StreamJob):
    """Appends each vendor's daily valid row count and billed total once the watermark passes the end of the day.

    The watermark trails the latest pickup by `lateness`. Rows are not deduplicated, and late rows for a
    finalized day are dropped. State is one row per vendor and open day. Spark advances the watermark after
    every micro-batch, so all pending files are processed as one batch: with smaller batches, one file
    could cause another's rows to be dropped as late.
    """

    lateness: timedelta = LATENESS

    def catch_up(self) -> None:
        # Use few shuffle partitions: each commits a state store after every batch, and the state is tiny.
        session = clone_session(
            self.landing.spark, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
        )
        totals_df = replace(
            self,
            landing=LandingFolder(session, self.landing.path, self.landing.pattern),
        )._totals()
        self._run(
            totals_df.writeStream.format("parquet").option(
                "path", f"{self.folder}/rows"
            )
        )

    def result(self) -> DataFrame:
        spark = self.landing.spark
        path = f"{self.folder}/rows"
        schema = self._totals().schema
        if not FileSystem(spark, path).exists(path):
            return create_dataframe(spark, [], schema)
        return spark.read.schema(schema).parquet(path)

    def _totals(self) -> DataFrame:
        # Watermarks require a TIMESTAMP column, so the TIMESTAMP_NTZ pickup time is interpreted as UTC.
        event_time = timestamp_seconds(time_bucket_index("pickup_datetime", 1))
        return (
            self._valid(self.landing.stream(KEY_LAYOUT))
            .withColumn("instant", event_time)
            .withWatermark("instant", f"{int(self.lateness.total_seconds())} seconds")
            .groupBy("vendor_id", window("instant", f"{SECONDS_PER_DAY} seconds"))
            .agg(
                expr("count(*) AS valid_rows"),
                sum_amount("total_amount").alias("billed"),
            )
            .withColumn(
                "date_day",
                expr(
                    f"date_from_unix_date(int(unix_seconds(window.start) div {SECONDS_PER_DAY}))"
                ),
            )
            .select("vendor_id", "date_day", "valid_rows", "billed")
        )
