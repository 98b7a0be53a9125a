"""Incremental batch loading, with a run log for resuming interrupted jobs."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql.functions import col, desc

from farehouse.functions.clock import wall_clock
from farehouse.models.staging import LATEST_VALID_PICKUP, stage_trips
from farehouse.plans.loading import append_trips, latest_pickup, filter_after_watermark
from farehouse.session import run_concurrently
from farehouse.sources.deliveries import FileBatch
from farehouse.sources.landing import LandingFolder
from farehouse.sources.literals import create_dataframe
from farehouse.sources.stored import StoredTable

RUN_LOG_SCHEMA = (
    "arrived_at timestamp_ntz, files bigint, raw_rows bigint, "
    "loaded_rows bigint, stored_rows bigint, latest_pickup timestamp_ntz"
)


class LoadRun(NamedTuple):
    """A run log entry with the batch's counts and the table's state after the load."""

    arrived_at: datetime = datetime.min
    files: int = 0
    raw_rows: int = 0
    loaded_rows: int = 0
    stored_rows: int = 0
    latest_pickup: datetime | None = None


def load_file_batch(
    landing: LandingFolder,
    batch: FileBatch,
    table: StoredTable,
    latest_valid_pickup: datetime = LATEST_VALID_PICKUP,
) -> None:
    """Append a batch's new trips, with `loaded_at` set to its arrival time.

    Files from earlier batches are never listed, since their valid trips are all at or before the watermark.
    """
    raw_df = landing.read_files(landing.locate(batch.filenames))
    # Most batches contain only later months, so the watermark lookup can be skipped.
    if any(
        month <= last_month
        for last_month in table.months()[-1:]
        for month in batch.months
    ):
        raw_df = filter_after_watermark(raw_df, latest_pickup(table))
    trips = stage_trips(raw_df, latest_valid_pickup).withColumn(
        "loaded_at", wall_clock(batch.arrived_at)
    )
    append_trips(trips, table, clustered=len(batch.months) <= 2)


class ResumableLoad:
    """An incremental load that can be interrupted at any point and resumed.

    Each batch is committed atomically, so a partial write never advances the watermark. Retrying a
    run that was committed but not logged is idempotent: it appends no rows, and produces the same
    log entry because the loaded rows are counted from the table.
    """

    def __init__(
        self,
        landing: LandingFolder,
        table: StoredTable,
        run_log: StoredTable,
        latest_valid_pickup: datetime = LATEST_VALID_PICKUP,
    ) -> None:
        self._landing = landing
        self._table = table
        self._log = run_log
        self._latest_valid_pickup = latest_valid_pickup

    def run(self, batches: Iterable[FileBatch]) -> None:
        """Load and log each batch after the last logged one. `batches` must be sorted by arrival time."""
        last_run = (
            LoadRun(*self._log.read().orderBy(desc("arrived_at")).first())
            if self._log.exists()
            else LoadRun()
        )
        for batch in batches:
            if batch.arrived_at > last_run.arrived_at:
                load_file_batch(
                    self._landing, batch, self._table, self._latest_valid_pickup
                )
                last_run = self._account_for(batch, last_run)
                self._log.append(
                    create_dataframe(self._log.spark, [last_run], RUN_LOG_SCHEMA)
                )

    def _account_for(self, batch: FileBatch, previous_run: LoadRun) -> LoadRun:
        load_stats_df = (
            self._table.read(self._table.months(since=previous_run.latest_pickup))
            .filter(col("loaded_at") == wall_clock(batch.arrived_at))
            .selectExpr("count(*)", "max(pickup_datetime)")
        )
        raw_df = self._landing.read_files(self._landing.locate(batch.filenames))
        raw_rows, (loaded_rows, max_pickup) = run_concurrently(
            self._log.spark, raw_df.count, load_stats_df.first
        )
        return LoadRun(
            arrived_at=batch.arrived_at,
            files=len(batch.filenames),
            raw_rows=raw_rows,
            loaded_rows=loaded_rows,
            stored_rows=previous_run.stored_rows + loaded_rows,
            latest_pickup=max_pickup or previous_run.latest_pickup,
        )
