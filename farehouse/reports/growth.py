"""Monthly demand growth and trends by zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farehouse.functions.clock import truncate_to_month
from farehouse.models.demand import aggregate_by_month
from farehouse.operators.calendars import fill_calendar

# Hundreds of zones are tested at once, so a lower threshold would produce false positives.
TREND_Z_SCORE = 3


def compute_share_trends(demand_df: DataFrame) -> DataFrame:
    """Run a Cochran-Armitage trend test on each zone's share of all trips.

    Using shares instead of counts controls for citywide growth. `demand_df` is read twice, so pass a
    stored table or a checkpointed DataFrame.
    """
    # Unpartitioned windows are safe here: there is only one row per calendar month.
    monthly_stats_df = (
        aggregate_by_month(demand_df)
        .selectExpr("*", "12 * year(month) + month(month) AS number")
        .selectExpr(
            "*",
            "number - min(number) OVER () AS age",
            "sum(total_trips) OVER () AS all_trips",
        )
        .selectExpr("*", "age - sum(age * total_trips) OVER () / all_trips AS lead")
        .selectExpr(
            "month",
            "all_trips",
            "lead",
            "sum(total_trips * lead * lead) OVER () AS spread",
        )
    )
    trend_sql = (
        f"CASE WHEN z_score > {TREND_Z_SCORE} THEN 'rising' "
        f"WHEN z_score < -{TREND_Z_SCORE} THEN 'falling' ELSE 'steady' END"
    )
    return (
        demand_df.filter("location_id IS NOT NULL")
        .join(monthly_stats_df, "month")
        .groupBy("location_id")
        .agg(
            expr("sum(trip_count) AS trips"),
            expr("sum(trip_count * lead) AS tilt"),
            expr("sum(trip_count) / max(all_trips) AS share"),
            expr("max(spread) AS spread"),
        )
        .selectExpr(
            "location_id",
            "trips",
            "try_divide(tilt, spread) AS share_slope",
            "try_divide(tilt, sqrt(share * (1 - share) * spread)) AS z_score",
        )
        .withColumn("trend", expr(trend_sql))
    )


def compute_monthly_growth(trips_df: DataFrame) -> DataFrame:
    """Compute each zone's monthly trip count, growth, year-to-date total and rank, including months with no pickups."""
    monthly_counts_df = (
        trips_df.filter("pickup_location_id IS NOT NULL")
        .groupBy(
            expr("pickup_location_id AS location_id"),
            truncate_to_month("pickup_datetime").alias("month"),
        )
        .agg(expr("count(*) AS trips"))
    )
    return (
        fill_calendar(monthly_counts_df, "location_id", "month", "month")
        .selectExpr(
            "*",
            "lag(trips) OVER (PARTITION BY location_id ORDER BY month) AS previous_trips",
            "sum(trips) OVER (PARTITION BY location_id, year(month) ORDER BY month) AS year_to_date",
        )
        .selectExpr(
            "location_id",
            "cast(month AS timestamp_ntz) AS month",
            "trips",
            "previous_trips",
            "try_divide(trips - previous_trips, previous_trips) AS growth",
            "year_to_date",
            "rank() OVER (PARTITION BY month ORDER BY trips DESC) AS demand_rank",
        )
    )
