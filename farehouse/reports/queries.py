"""Report entry points that query the source tables in a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from farehouse.models import inputs
from farehouse.models.demand import monthly_demand
from farehouse.models.dimensions import build_date_dimension
from farehouse.operators.versions import get_versions_as_of
from farehouse.reports import (
    growth,
    networks,
    revenue,
    rhythms,
    routes,
    sketches,
    tiers,
)
from farehouse.sources.stored import create_scratch_table

AS_OF_INSTANTS = (
    datetime(2024, 1, 15),
    datetime(2024, 4, 1),
    datetime(2024, 8, 15, 12),
    datetime(2025, 6, 1),
)


def warehouse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics: trip count, date range, zones tracked and versions recorded."""
    return tiers.compute_summary_metrics(inputs.trips(spark, data_dir))


def tier_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the zones with and without demand tier changes."""
    return tiers.summarize_stability(inputs.load_tier_history(spark, data_dir))


def tier_net_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zones by first and last recorded tier to detect citywide demand drift."""
    return tiers.compute_net_drift(inputs.load_tier_history(spark, data_dir))


def tier_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tier sequences of the three zones with the most tier changes."""
    return tiers.find_most_changed_zones(
        inputs.load_tier_history(spark, data_dir), inputs.zones(spark, data_dir)
    )


def tier_trend_or_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each zone's tier history as stable, rising, falling or oscillating."""
    return tiers.classify_tier_changes(inputs.load_tier_history(spark, data_dir))


def tier_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's recorded tier as of four points in time."""
    versions = get_versions_as_of(
        inputs.load_tier_history(spark, data_dir), AS_OF_INSTANTS
    )
    return versions.select(
        "as_of",
        "location_id",
        "demand_tier",
        "month",
        "trip_count",
        "valid_from",
        "valid_to",
    )


def check_column_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the zones a snapshot would record as changed for each set of tracked columns."""
    return tiers.compute_tracking_sensitivity(
        monthly_demand(inputs.trips(spark, data_dir))
    )


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-to-month transition probabilities between tiers."""
    return tiers.count_transitions(monthly_demand(inputs.trips(spark, data_dir)))


def tier_boundary_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each zone is near a tier boundary, where small volume changes can alter its tier."""
    return tiers.summarize_boundary_zones(monthly_demand(inputs.trips(spark, data_dir)))


def trips_by_tier_at_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and revenue by zone tier as of pickup time, without lookahead."""
    return tiers.aggregate_trips_by_tier(inputs.trips(spark, data_dir))


def zone_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each zone's share of all trips for a significant upward or downward trend."""
    return growth.compute_share_trends(inputs.load_monthly_demand(spark, data_dir))


def zone_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's month-over-month growth, rank and year-to-date trips."""
    return growth.compute_monthly_growth(inputs.trips(spark, data_dir))


def daily_demand_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily demand series per borough, with a trailing 7-day average."""
    trips = inputs.trips(spark, data_dir)
    zones = inputs.zones(spark, data_dir)
    return rhythms.compute_daily_borough_demand(
        trips, zones, build_date_dimension(spark)
    )


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's trip volume and average duration by weekday and hour."""
    return rhythms.compute_weekly_profile(inputs.trips(spark, data_dir))


def zone_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's hourly net inflow of cabs and its running total for the day."""
    return rhythms.compute_hourly_balance(inputs.trips(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent trips per day, a lower bound on the required fleet size."""
    return rhythms.compute_daily_peak_concurrency(inputs.trips(spark, data_dir))


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly origin-destination matrix between boroughs."""
    return routes.build_borough_matrix(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 busiest routes per month, with zone names."""
    return routes.find_busiest_routes(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for more than 0.1% of all trips."""
    return routes.find_heavy_hitter_routes(inputs.trips(spark, data_dir))


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail travel times per route, in and outside rush hours."""
    return routes.compute_duration_percentiles(inputs.trips(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trips and revenue by month, borough and zone, with subtotals at every level."""
    trips = inputs.trips(spark, data_dir, "tip_amount", "tolls_amount")
    return revenue.build_revenue_rollup(trips, inputs.zones(spark, data_dir))


def tipping_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize tips by payment type and distance band."""
    return revenue.summarize_tips(
        inputs.trips(spark, data_dir, "trip_distance", "payment_type", "tip_amount")
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and overall quantiles of fare, distance and duration."""
    return sketches.estimate_quantiles(inputs.trips(spark, data_dir, "trip_distance"))


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly HyperLogLog sketches and merge them to estimate distinct trips and routes per period."""
    monthly_sketches = create_scratch_table(spark).replace(
        sketches.build_monthly_sketches(inputs.load_valid_trips(spark, data_dir))
    )
    return sketches.estimate_distinct_counts(monthly_sketches)


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by centrality in the trip graph."""
    return networks.compute_centrality(inputs.trips(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone-to-zone travel time matrix, filling gaps with multi-hop paths over observed routes."""
    return networks.compute_travel_times(inputs.trips(spark, data_dir))


def zone_flow_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into service areas by detecting communities in the trip graph."""
    return networks.find_service_areas(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )
