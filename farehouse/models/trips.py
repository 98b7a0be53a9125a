"""Trip-level models built on staged trips. None of them requires a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from farehouse.functions.amounts import tip_percent
from farehouse.functions.clock import count_minute_boundaries, month_start
from farehouse.models.dimensions import with_route_names

HAS_ROUTE = "pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL"


def trip_minutes() -> Column:
    """Return the trip duration, defined as the number of minute boundaries crossed from pickup to dropoff."""
    return count_minute_boundaries("pickup_datetime", "dropoff_datetime")


def pickup_month() -> Column:
    """Truncate the pickup time to the start of its month."""
    return month_start("pickup_datetime")


def tip_pct() -> Column:
    """Return the tip as a percentage of the fare."""
    return tip_percent("tip_amount", "fare_amount")


def trip_measures() -> dict[str, Column]:
    """Return the fare, distance and duration measures, keyed by name."""
    return {
        "fare": col("fare_amount"),
        "distance": col("trip_distance"),
        "minutes": trip_minutes(),
    }


def filter_trips_with_route(trips: DataFrame) -> DataFrame:
    """Return trips with non-null pickup and dropoff location IDs, even if the IDs are missing from the zone lookup."""
    return trips.filter(HAS_ROUTE)


def enrich_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Enrich staged trips with zone names, duration, pickup month and tip percentage."""
    return with_route_names(trips, zones).withColumns(
        {
            "trip_duration_minutes": trip_minutes(),
            "pickup_month": pickup_month(),
            "tip_pct": tip_pct(),
        }
    )


def build_trip_facts(trips: DataFrame) -> DataFrame:
    """Build the fact table by adding duration and tip percentage. It omits zone names, so no join is needed."""
    return trips.withColumns(
        {"trip_duration_minutes": trip_minutes(), "tip_pct": tip_pct()}
    )
