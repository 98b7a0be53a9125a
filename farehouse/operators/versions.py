"""SCD Type 2 history: one row per version of a key, valid from `valid_from` (inclusive) to `valid_to` (exclusive)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, coalesce, explode, expr, lag, lead, lit, struct

from farehouse.functions.clock import wall_clock


def build_version_history(
    snapshots: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history from snapshots with at most one row per key and `valid_from`.

    A row starts a new version if it is the first for its key or a tracked column differs from the previous
    row, using null-safe comparison. Untracked columns keep their values from the start of the version. A
    version stays open even if its key is missing from later snapshots.
    """
    window = Window.partitionBy(key).orderBy("valid_from")
    tracked_values = struct(*tracked_cols)
    return (
        snapshots.withColumn(
            "_unchanged", tracked_values.eqNullSafe(lag(tracked_values).over(window))
        )
        .filter("NOT _unchanged")
        .drop("_unchanged")
        .withColumn("valid_to", lead("valid_from").over(window))
    )


def merge_versions(
    history: DataFrame | None,
    current: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    snapshot_time: datetime,
) -> DataFrame:
    """Merge the `current` snapshot, one row per key, into the history at `snapshot_time`. Null keys are ignored.

    If a key's latest version starts at the same timestamp and a tracked column differs, that version is
    overwritten, so no version ever has zero duration.
    """
    snapshots = current.filter(f"{key} IS NOT NULL").withColumn(
        "valid_from", wall_clock(snapshot_time)
    )
    if history is not None:
        existing = history.selectExpr(*snapshots.columns, "false AS _incoming")
        window = Window.partitionBy(key, "valid_from").orderBy("_incoming")
        tracked_values = struct(*tracked_cols)
        is_superseded = lead(tracked_values).over(window) != tracked_values
        is_duplicate = lag(tracked_values).over(window) == tracked_values
        snapshots = (
            existing.unionByName(snapshots.selectExpr("*", "true AS _incoming"))
            .repartition(key)
            .withColumn("_void", coalesce(is_superseded, is_duplicate, lit(False)))
            .filter("NOT _void")
            .drop("_incoming", "_void")
        )
    return build_version_history(snapshots, key, tracked_cols)


def is_valid_at(timestamp_expr: str) -> Column:
    """Check whether a version is valid at a timestamp. At a version boundary, only the new version is valid."""
    return expr(
        f"valid_from <= {timestamp_expr} AND (valid_to IS NULL OR valid_to > {timestamp_expr})"
    )


def get_versions_as_of(history: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Return the versions valid at each of the given timestamps, with the timestamp in `as_of`."""
    as_of_times = array(*map(wall_clock, timestamps)).cast("array<timestamp_ntz>")
    return history.select(explode(as_of_times).alias("as_of"), "*").filter(
        is_valid_at("as_of")
    )
