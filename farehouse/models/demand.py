"""Monthly demand per pickup zone, ranked into tiers.

Trips are partially aggregated before the shuffle, which avoids skew from busy zones. All downstream steps
operate on one row per zone and month.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from farehouse.functions.amounts import from_cents, rounded_ratio, sum_as_cents
from farehouse.models.dimensions import with_zone_names
from farehouse.models.trips import pickup_month, trip_minutes

# Demand tier labels, from the lowest tercile of zones to the highest.
TIERS = ("Low", "Medium", "High")

# Order each month's zones by trip count. The location ID breaks ties so that reruns are deterministic.
DEMAND_WINDOW_SPEC = "PARTITION BY month ORDER BY trip_count, location_id NULLS LAST"
DEMAND_TERCILE = f"ntile({len(TIERS)}) OVER ({DEMAND_WINDOW_SPEC})"

CurrentMonth = Literal["busiest", "latest"]


def tier_label(tercile: str) -> Column:
    """Map a 1-based tercile to its tier label."""
    return expr(f"element_at(array{TIERS}, {tercile})")


def tier_level(tier: str) -> Column:
    """Map a tier label to its 1-based tercile."""
    return expr(f"array_position(array{TIERS}, {tier})")


def aggregate_by_zone_month(trips: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Aggregate additive measures (trip count, fare cents and minutes) by pickup zone and month."""
    grain = (
        expr("pickup_location_id AS location_id"),
        pickup_month().alias("month"),
        *extra_group_cols,
    )
    return trips.groupBy(*grain).agg(
        expr("count(*) AS trip_count"),
        sum_as_cents("fare_amount").alias("fare_cents"),
        F.sum(trip_minutes()).alias("minutes"),
    )


def with_tiers(trip_counts: DataFrame) -> DataFrame:
    """Add `demand_tier` to a DataFrame with one `trip_count` per zone and month."""
    return trip_counts.withColumn("demand_tier", tier_label(DEMAND_TERCILE))


def demand_from_totals(totals: DataFrame) -> DataFrame:
    """Compute averages and demand tiers from one row of totals per zone and month."""
    return with_tiers(totals).select(
        "location_id",
        "month",
        "trip_count",
        from_cents(expr("fare_cents / trip_count")).alias("avg_fare"),
        rounded_ratio("minutes", "trip_count", 1).alias("avg_trip_duration_minutes"),
        "demand_tier",
    )


def monthly_demand(trips: DataFrame) -> DataFrame:
    """Compute trip count, average fare and duration, and tier per pickup zone and month. Null counts as a zone."""
    return demand_from_totals(aggregate_by_zone_month(trips))


def aggregate_by_month(demand: DataFrame) -> DataFrame:
    """Compute `total_trips` per month."""
    return demand.groupBy("month").agg(expr("sum(trip_count) AS total_trips"))


def current_month(monthly_totals: DataFrame, by: CurrentMonth = "busiest") -> DataFrame:
    """Select the row of `monthly_totals` to treat as the current month.

    Defaults to the busiest month, with ties going to the earliest. The latest month may be incomplete,
    with too few trips to produce meaningful tiers.
    """
    sort_cols = {"busiest": (desc("total_trips"), "month"), "latest": (desc("month"),)}[
        by
    ]
    return monthly_totals.orderBy(*sort_cols).limit(1)


def get_current_demand(demand: DataFrame, by: CurrentMonth = "busiest") -> DataFrame:
    """Return the current month's rows. `demand` is read twice, so materialize or checkpoint it first."""
    selected_month = current_month(aggregate_by_month(demand), by).selectExpr(
        "month AS _current"
    )
    return demand.join(selected_month, expr("month = _current"), "left_semi")


def sort_for_report(demand: DataFrame) -> DataFrame:
    """Sort by month, then by descending trip count."""
    return demand.orderBy("month", desc("trip_count"))


def build_demand_summary(demand: DataFrame, zones: DataFrame) -> DataFrame:
    """Label monthly demand with zone and borough names. Zones that share a name remain separate rows."""
    return with_zone_names(demand, zones).selectExpr(
        "month",
        "zone",
        "borough",
        "trip_count",
        "avg_fare",
        "avg_trip_duration_minutes",
        "demand_tier",
    )
