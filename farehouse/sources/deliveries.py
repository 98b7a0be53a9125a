"""Reconstruct source files from a raw table to replay their arrival."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from farehouse.functions.file_names import month_in_name
from farehouse.scratch import create_scratch_folder, temporary_folder
from farehouse.session import map_concurrently, run_concurrently
from farehouse.sources.filesystem import FileSystem
from farehouse.sources.landing import MATCH_ALL_PATTERN, LandingFolder, escape_file_name
from farehouse.sources.outputs import with_concurrent_writers

# Spark splits Parquet files only at row group boundaries. Small row groups let a single-file batch use many cores.
ROWS_PER_ROW_GROUP = 100_000


@dataclass(frozen=True)
class FileBatch:
    """A batch of files with the same arrival time."""

    arrived_at: datetime
    filenames: frozenset[str]

    @property
    def name(self) -> str:
        """The arrival timestamp, formatted for use as a folder name."""
        return f"{self.arrived_at:%Y%m%d-%H%M%S-%f}"

    @property
    def months(self) -> set[str]:
        """The months parsed from the file names."""
        return set(filter(None, map(month_in_name, self.filenames)))


def get_file_batches(listing: DataFrame) -> list[FileBatch]:
    """Group a file listing into batches in arrival order. It has one row per file, so it is safe to collect."""
    entries = sorted(listing.select("arrived_at", "filename").collect())
    return [
        FileBatch(arrived_at, frozenset(entry.filename for entry in batch_entries))
        for arrived_at, batch_entries in groupby(
            entries, key=lambda entry: entry.arrived_at
        )
    ]


class FileDeliverySimulator:
    """Split `raw` into files by its `filename` column and keep them in `staging_dir` until delivery.

    A single job writes all files without a shuffle or sort. Each is a folder of part files, so a large
    file does not bottleneck on one task.
    """

    def __init__(
        self, raw: DataFrame, staging_dir: str, landing: LandingFolder
    ) -> None:
        self.landing = landing
        self._held = staging_dir
        self._files = FileSystem(raw.sparkSession, staging_dir)
        self._files.make_folder(landing.path)

        file_id = xxhash64("filename")
        file_ids = raw.select("filename").distinct().withColumn("file_id", file_id)
        writer = with_concurrent_writers(
            raw.withColumn("file_id", file_id).drop("filename")
        ).write.partitionBy("file_id")
        writer = writer.option("compression", "zstd").option(
            "parquet.block.row.count.limit", ROWS_PER_ROW_GROUP
        )
        file_id_rows, _ = run_concurrently(
            raw.sparkSession, file_ids.collect, lambda: writer.parquet(staging_dir)
        )
        self._ids = dict(file_id_rows)

    def waiting(self) -> list[str]:
        """Return the sorted names of the files pending delivery."""
        return sorted(self._ids)

    def deliver(self, filenames: Iterable[str] | None = None) -> None:
        """Move the given files (default: all pending) to the landing folder. Names with no rows are skipped."""
        for name in self.waiting() if filenames is None else filenames:
            if name in self._ids:
                source = f"{self._held}/file_id={self._ids.pop(name)}"
                self._files.merge(
                    source, f"{self.landing.path}/{escape_file_name(name)}"
                )

    def drop_by_drop(self, listing: DataFrame) -> Iterator[FileBatch]:
        """Deliver the listed files in arrival order, yielding after each batch."""
        for batch in get_file_batches(listing):
            self.deliver(batch.filenames)
            yield batch

    def out_of_order(self) -> Iterator[list[str]]:
        """Deliver every other file and then the rest, yielding after each of the two batches."""
        filenames = self.waiting()
        for batch in (filenames[1::2], filenames[::2]):
            self.deliver(batch)
            yield batch


@contextmanager
def replayed(raw: DataFrame) -> Iterator[FileDeliverySimulator]:
    """Yield a delivery simulator for `raw` with an empty landing folder, deleting all its files on exit."""
    with temporary_folder(raw.sparkSession) as folder:
        yield FileDeliverySimulator(
            raw,
            f"{folder}/held",
            LandingFolder(raw.sparkSession, f"{folder}/landing", MATCH_ALL_PATTERN),
        )


def write_landing_files(*tables: DataFrame) -> LandingFolder:
    """Write the source files of the given tables to a new landing folder, preserving each table's schema."""
    spark = tables[0].sparkSession
    landing = LandingFolder(spark, create_scratch_folder(spark), MATCH_ALL_PATTERN)

    def stage_files(raw: DataFrame) -> FileDeliverySimulator:
        return FileDeliverySimulator(
            raw, f"{create_scratch_folder(spark)}/held", landing
        )

    for simulator in map_concurrently(spark, stage_files, tables):
        simulator.deliver()
    return landing
