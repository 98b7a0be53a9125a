"""Route volume and travel time reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from farehouse.functions.amounts import from_cents, sum_as_cents, sum_of_cents
from farehouse.models.dimensions import with_route_names
from farehouse.models.staging import ROUTE_COLUMNS
from farehouse.models.trips import pickup_month, trip_minutes, filter_trips_with_route
from farehouse.operators import quantiles
from farehouse.scratch import eager_checkpoint

# Pickup hours that count as rush hours, Monday to Friday.
RUSH_HOURS = (7, 8, 9, 16, 17, 18)


def aggregate_routes_by_month(trips: DataFrame) -> DataFrame:
    """Aggregate trips, revenue in cents and minutes by pickup month and route, including null zones."""
    return trips.groupBy(pickup_month().alias("month"), *ROUTE_COLUMNS).agg(
        expr("count(*) AS trips"),
        sum_as_cents("total_amount").alias("cents"),
        F.sum(trip_minutes()).alias("minutes"),
    )


def build_borough_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate monthly trips by borough pair, with each pair's share of the origin borough's trips."""
    return (
        with_route_names(aggregate_routes_by_month(trips), zones)
        .groupBy("month", "pickup_borough", "dropoff_borough")
        .agg(
            expr("sum(trips) AS trips"),
            from_cents(sum_of_cents("cents")).alias("revenue"),
            expr("sum(minutes) / sum(trips) AS avg_minutes"),
        )
        .withColumn(
            "origin_share",
            expr("trips / sum(trips) OVER (PARTITION BY month, pickup_borough)"),
        )
    )


def find_busiest_routes(trips: DataFrame, zones: DataFrame, top: int = 20) -> DataFrame:
    """Return each month's top routes by trip count, with zone names. Ties are broken by lowest location IDs."""
    rank = f"row_number() OVER (PARTITION BY month ORDER BY trips DESC, {', '.join(ROUTE_COLUMNS)})"
    ranked = aggregate_routes_by_month(filter_trips_with_route(trips)).withColumn(
        "route_rank", expr(rank)
    )
    return with_route_names(ranked.filter(f"route_rank <= {top}"), zones).select(
        "month",
        "route_rank",
        *ROUTE_COLUMNS,
        "pickup_zone",
        "dropoff_zone",
        "trips",
        from_cents("cents").alias("revenue"),
    )


def find_heavy_hitter_routes(
    trips: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Return the routes whose share of trips exceeds `1 / support_denominator`.

    Route cardinality is bounded by the number of zone pairs, so map-side aggregation is as
    cheap as a frequent-items sketch and gives exact counts.
    """
    counts = eager_checkpoint(
        filter_trips_with_route(trips)
        .groupBy(*ROUTE_COLUMNS)
        .agg(expr("count(*) AS est_trips"))
    )
    total = counts.agg(F.sum("est_trips")).scalar()
    return counts.withColumn("total_trips", total).filter(
        f"est_trips * {support_denominator} > total_trips"
    )


def compute_duration_percentiles(
    trips: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of trip duration in minutes per route, in and outside rush hours."""
    is_rush = expr(
        f"weekday(pickup_datetime) < 5 AND hour(pickup_datetime) IN {RUSH_HOURS}"
    )
    trips_with_route = filter_trips_with_route(trips).withColumn("is_rush", is_rush)
    return quantiles.build_distributions(
        trips_with_route, [*ROUTE_COLUMNS, "is_rush"], trip_minutes()
    ).agg(
        quantiles.group_size().alias("trips"),
        *(quantiles.percentile(pct).alias(f"p{pct}_minutes") for pct in percentiles),
    )
