"""The zone and date dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from farehouse.functions.clock import date_parts, day_name, is_weekend
from farehouse.operators.calendars import date_spine
from farehouse.operators.sizing import broadcast_lookup

# Date dimension range (start inclusive, end exclusive), with padding around the loaded months.
CALENDAR_START = date(2023, 1, 1)
CALENDAR_END = date(2025, 12, 31)


def stage_zones(zone_lookup: DataFrame) -> DataFrame:
    """Rename the zone lookup columns to their staging names, without filtering or deduplicating."""
    return zone_lookup.selectExpr(
        "locationid AS location_id", "borough", "zone", "service_zone"
    )


def with_zone_names(df: DataFrame, zones: DataFrame, prefix: str = "") -> DataFrame:
    """Add `<prefix>borough` and `<prefix>zone` by joining on `<prefix>location_id`. Null or unknown IDs get nulls."""
    zone_names = zones.selectExpr(
        "location_id AS _zone_id",
        f"borough AS {prefix}borough",
        f"zone AS {prefix}zone",
    )
    return df.join(
        broadcast_lookup(zone_names), expr(f"{prefix}location_id = _zone_id"), "left"
    ).drop("_zone_id")


def with_route_names(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add borough and zone names for both the pickup and the dropoff."""
    return with_zone_names(with_zone_names(df, zones, "pickup_"), zones, "dropoff_")


def build_date_dimension(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build one row of calendar attributes per day from `start` (inclusive) to `end` (exclusive)."""
    weekday_cols = {
        "day_name": day_name("date_day"),
        "is_weekend": is_weekend("date_day"),
    }
    return date_spine(spark, start, end).withColumns(
        date_parts("date_day") | weekday_cols
    )
