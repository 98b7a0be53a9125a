"""Time series reports: daily demand, hourly demand and trip concurrency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, expr

from farehouse.functions.amounts import from_cents, sum_as_cents
from farehouse.functions.clock import (
    DAY_NAMES,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    truncate_to_day,
    time_bucket_index,
    time_bucket_start,
)
from farehouse.models.dimensions import with_zone_names
from farehouse.models.trips import trip_minutes
from farehouse.operators.calendars import fill_calendar


def compute_daily_borough_demand(
    trips: DataFrame, zones: DataFrame, dates: DataFrame
) -> DataFrame:
    """Compute daily trips and revenue per borough, gap-filled over the loaded range, with a trailing 7-day average."""
    daily_totals = trips.groupBy(
        expr("pickup_location_id AS location_id"),
        truncate_to_day("pickup_datetime").alias("date_day"),
    ).agg(expr("count(*) AS trips"), sum_as_cents("total_amount").alias("cents"))
    by_borough = with_zone_names(daily_totals, zones).select(
        "borough", "date_day", "trips", "cents"
    )
    return (
        fill_calendar(by_borough, "borough", "date_day", "day")
        .join(dates, "date_day")
        .select(
            "date_day",
            "borough",
            "day_name",
            "is_weekend",
            "trips",
            from_cents("cents").alias("revenue"),
            expr(
                "avg(trips) OVER (PARTITION BY borough ORDER BY date_day ROWS 6 PRECEDING) AS avg_trips_7d"
            ),
        )
    )


def compute_weekly_profile(trips: DataFrame) -> DataFrame:
    """Compute trip count, share of the zone's total and average duration by pickup zone, weekday and hour."""
    return (
        trips.groupBy(
            expr("pickup_location_id AS location_id"),
            expr("weekday(pickup_datetime) AS weekday"),
            expr("hour(pickup_datetime) AS pickup_hour"),
        )
        .agg(expr("count(*) AS trips"), avg(trip_minutes()).alias("avg_minutes"))
        .selectExpr(
            "location_id",
            f"array{DAY_NAMES}[weekday] AS day_name",
            "pickup_hour",
            "trips",
            "trips / sum(trips) OVER (PARTITION BY location_id) AS zone_share",
            "avg_minutes",
        )
    )


def compute_hourly_balance(trips: DataFrame) -> DataFrame:
    """Count departures and arrivals per zone and hour, with the cumulative net inflow since midnight."""
    events = trips.selectExpr(
        "stack(2, pickup_location_id, pickup_datetime, false, dropoff_location_id, dropoff_datetime, true) "
        "AS (location_id, moment, arrives)"
    )
    intraday_window = (
        "PARTITION BY location_id, hour div 24 ORDER BY hour ROWS UNBOUNDED PRECEDING"
    )
    return (
        events.filter("location_id IS NOT NULL")
        .groupBy(
            "location_id", time_bucket_index("moment", SECONDS_PER_HOUR).alias("hour")
        )
        .agg(
            expr("count_if(NOT arrives) AS departures"),
            expr("count_if(arrives) AS arrivals"),
        )
        .select(
            "location_id",
            time_bucket_start("hour", SECONDS_PER_HOUR).alias("hour_start"),
            "departures",
            "arrivals",
            expr("arrivals - departures AS net_inflow"),
            expr(f"sum(arrivals - departures) OVER ({intraday_window}) AS day_balance"),
        )
    )


def compute_daily_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute each day's peak concurrent trips, when the peak is first reached, and the count at midnight.

    Concurrency is a running sum over all pickups and dropoffs, which is too much data for a single
    task. The sum is therefore computed hierarchically: within minutes, within days, then across days.
    """
    deltas = (
        trips.selectExpr(
            "stack(2, pickup_datetime, 1, dropoff_datetime, -1) AS (peak_at, change)"
        )
        .groupBy("peak_at")
        .agg(expr("sum(change) AS change"))
        .selectExpr(
            "*",
            "change AS rise",
            "if(peak_at = date(peak_at), change, 0) AS at_midnight",
        )
    )
    daily_deltas = _roll_up_intervals(
        _roll_up_intervals(deltas, time_bucket_index("peak_at", SECONDS_PER_MINUTE)),
        expr("date(peak_at)"),
    )
    # Unpartitioned windows are safe here because there is only one row per day.
    daily_balances = daily_deltas.selectExpr(
        "*",
        "sum(change) OVER (ORDER BY period) - change AS carried_in",
        "lead(period) OVER (ORDER BY period) - 1 AS quiet_until",
    )
    # Forward-fill trips still active at the end of a day across the following days without events.
    fill_end_date = "if(carried_in + change > 0, quiet_until, period)"
    return (
        daily_balances.selectExpr(
            "*",
            f"explode(sequence(0, datediff({fill_end_date}, period))) AS days_later",
        )
        .selectExpr(
            "period + days_later AS date_day",
            "carried_in + if(days_later = 0, greatest(rise, at_midnight), change) AS peak_trips",
            "if(days_later = 0 AND rise > at_midnight, peak_at, cast(date_day AS timestamp_ntz)) AS peak_at",
            "carried_in + if(days_later = 0, at_midnight, change) AS trips_at_midnight",
        )
        .filter("peak_trips > 0")
    )


def _roll_up_intervals(intervals: DataFrame, period: Column) -> DataFrame:
    """Aggregate consecutive intervals by `period` into a net `change` and a maximum running sum, `rise`."""
    preceding_sum = "sum(change) OVER (PARTITION BY period ORDER BY peak_at ROWS UNBOUNDED PRECEDING) - change"
    return (
        intervals.withColumn("period", period)
        .withColumn("rise", expr(f"{preceding_sum} + rise"))
        .groupBy("period")
        .agg(
            expr("sum(change) AS change"),
            expr("max(rise) AS rise"),
            expr("min_by(peak_at, (-rise, peak_at)) AS peak_at"),
            expr("sum(at_midnight) AS at_midnight"),
        )
    )
