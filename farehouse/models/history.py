"""Slowly changing dimension (SCD) Type 2 history of each zone's demand tier."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from farehouse.functions.clock import next_month_start, wall_clock
from farehouse.functions.keys import surrogate_key
from farehouse.models.demand import CurrentMonth, aggregate_by_month
from farehouse.operators.versions import merge_versions, build_version_history

# Only a tier change creates a new version. Counts and averages vary every month and would obscure tier changes.
TRACKED_COLUMNS = ("demand_tier",)

# SQL predicate for whether a newly loaded month becomes current, for each `CurrentMonth` strategy.
CURRENT_MONTH_CONDITIONS = {"busiest": "total_trips > busiest_before", "latest": "true"}


def merge_snapshot(
    history: DataFrame | None, snapshot: DataFrame, as_of: datetime
) -> DataFrame:
    """Merge a demand snapshot taken at `as_of` into the tier history, assigning an ID to every version."""
    return _with_version_ids(
        merge_versions(history, snapshot, "location_id", TRACKED_COLUMNS, as_of),
        snapshot.columns,
    )


def merge_monthly_snapshots(
    history: DataFrame | None,
    demand: DataFrame,
    watermark: datetime | None,
    by: CurrentMonth,
) -> DataFrame:
    """Merge all month-end snapshots after `watermark` in one pass, as if calling `merge_snapshot` for each."""
    snapshots = _build_month_end_snapshots(demand, CURRENT_MONTH_CONDITIONS[by])
    if history is not None:
        snapshots = history.select(*snapshots.columns).union(
            snapshots.filter(col("valid_from") > wall_clock(watermark))
        )
    return _with_version_ids(
        build_version_history(snapshots, "location_id", TRACKED_COLUMNS), demand.columns
    )


def build_peak_month_history(demand: DataFrame) -> DataFrame:
    """Build, in one pass, the tier history that a snapshot after each monthly load would produce.

    Each snapshot reflects the busiest month to date, so only a month that sets a new peak can change
    the history. `demand` is read twice, so materialize or checkpoint it first.
    """
    return build_version_history(
        _build_month_end_snapshots(demand, CURRENT_MONTH_CONDITIONS["busiest"]),
        "location_id",
        TRACKED_COLUMNS,
    )


def build_substantial_month_history(demand: DataFrame) -> DataFrame:
    """Build the tier history from months with at least half the trips of the previous peak month."""
    return build_version_history(
        _build_month_end_snapshots(demand, "2 * total_trips >= busiest_before"),
        "location_id",
        TRACKED_COLUMNS,
    )


def _with_version_ids(versions: DataFrame, columns: list[str]) -> DataFrame:
    version_id = surrogate_key("location_id", "valid_from").alias("scd_id")
    return versions.select(
        *columns, version_id, expr("valid_from AS updated_at"), "valid_from", "valid_to"
    )


def _build_month_end_snapshots(demand: DataFrame, month_filter: str) -> DataFrame:
    """Build month-end demand snapshots for the first month and every month matching `month_filter`."""
    # There is only one row per calendar month, so an unpartitioned window is safe.
    prior_months_window = Window.orderBy("month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    eligible_months = (
        aggregate_by_month(demand)
        .withColumn("busiest_before", F.max("total_trips").over(prior_months_window))
        .filter(f"busiest_before IS NULL OR {month_filter}")
        .selectExpr("month AS _counting")
    )
    return (
        demand.filter("location_id IS NOT NULL")
        .join(eligible_months, expr("month = _counting"), "left_semi")
        .withColumn("valid_from", next_month_start("month"))
    )
