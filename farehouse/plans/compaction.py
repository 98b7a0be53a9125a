"""Compaction of the small files produced by frequent loads."""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farehouse.functions.amounts import sum_amount
from farehouse.models.trips import pickup_month
from farehouse.operators.assertions import find_duplicate_keys
from farehouse.operators.dedupe import find_candidate_duplicates
from farehouse.sources.literals import create_dataframe
from farehouse.sources.stored import StoredTable

TARGET_FILE_BYTES = 128 << 20
FILE_STATS_SCHEMA = "month timestamp_ntz, files_before long, bytes_before long, files_after long, largest_file_bytes long"

# Maximum combined size of the input files for one output file, as a multiple of the target size.
MAX_BIN_SIZE_FACTOR = 1.5


def compact(table: StoredTable, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact each month partition with more files than the target size requires. Return file stats for every month.

    The data is unchanged, so downstream derived tables stay fresh.
    """
    files = {month: table.data_files(month) for month in table.months()}
    before = {month: list(sizes.values()) for month, sizes in files.items()}
    target_file_counts = {
        month: math.ceil(sum(sizes) / target_bytes) for month, sizes in before.items()
    }

    def plan_output_files(month: str) -> list[DataFrame]:
        """Plan one task per output file. Shuffle only if the input files are too uneven in size to bin-pack."""
        bins = _bin_pack_files(files[month], target_file_counts[month])
        if max(size for size, _ in bins) > MAX_BIN_SIZE_FACTOR * target_bytes:
            return [table.read([month]).repartition(target_file_counts[month])]
        return [
            table.read_files(month, file_names).coalesce(1)
            for _, file_names in bins
            if file_names
        ]

    if months_to_compact := [
        month
        for month, sizes in before.items()
        if len(sizes) > target_file_counts[month]
    ]:
        compacted = reduce(
            DataFrame.union,
            (df for month in months_to_compact for df in plan_output_files(month)),
        )
        table.replace_months(
            compacted,
            months_to_compact,
            clustered=True,
            month_versions=table.month_versions(),
        )

    def get_stats(month: str) -> tuple:
        after = table.data_files(month).values()
        return (
            datetime.strptime(month, "%Y-%m"),
            len(before[month]),
            sum(before[month]),
            len(after),
            max(after),
        )

    return create_dataframe(
        table.spark,
        [get_stats(month) for month, sizes in before.items() if sizes],
        FILE_STATS_SCHEMA,
    )


def compact_trips(
    table: StoredTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a trips table, adding monthly totals to the file stats to show that no rows were lost or duplicated."""
    file_stats = compact(table, target_bytes)
    trips = table.read().select(
        pickup_month().alias("month"), "trip_id", "total_amount"
    )
    duplicates = find_duplicate_keys(
        find_candidate_duplicates(trips.dropna(subset="trip_id"), ["trip_id"]),
        ["month", "trip_id"],
    )
    duplicate_counts = duplicates.groupBy("month").agg(
        expr("sum(n_records - 1) AS copies")
    )
    monthly_totals = trips.groupBy("month").agg(
        expr("count(*) AS trips"),
        expr("count(trip_id) AS ids"),
        sum_amount("total_amount").alias("revenue"),
    )
    report = file_stats.join(monthly_totals, "month").join(
        duplicate_counts, "month", "left"
    )
    return report.selectExpr(
        *file_stats.columns,
        "trips",
        "ids - coalesce(copies, 0) AS distinct_trips",
        "revenue",
    )


def _bin_pack_files(
    file_sizes: Mapping[str, int], num_bins: int
) -> list[tuple[int, list[str]]]:
    """Assign files, largest first, to the smallest of `num_bins` bins. Return each bin's total bytes and file names."""
    bins: list[tuple[int, list[str]]] = [(0, []) for _ in range(num_bins)]
    for name in sorted(file_sizes, key=file_sizes.get, reverse=True):
        bin_size, file_names = bins[0]
        file_names.append(name)
        heapq.heapreplace(bins, (bin_size + file_sizes[name], file_names))
    return bins
