"""Monitors for volume anomalies, distribution drift and fare outliers in trips that pass row-level validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    expr,
    greatest,
    lag,
    least,
    lit,
    struct,
    when,
)

from farehouse.functions.amounts import to_whole_cents
from farehouse.functions.clock import truncate_to_day, next_month_start
from farehouse.models import staging
from farehouse.models.staging import ROUTE_COLUMNS, TRIP_KEY
from farehouse.models.trips import pickup_month, trip_measures, filter_trips_with_route
from farehouse.operators import quantiles
from farehouse.operators.calendars import fill_calendar
from farehouse.operators.sizing import join_summary
from farehouse.scratch import eager_checkpoint

# Minimum baseline for evaluating a vendor's daily volume, and the factor above or below it that flags an anomaly.
MIN_EXPECTED_TRIPS = 5
VOLUME_ANOMALY_FACTOR = 2

# Histogram bin width for each measure; the last bin is open-ended.
BIN_WIDTHS = {"fare": 5, "distance": 1, "minutes": 5}
NUM_BINS = 21

# Minimum sample size per route, and the outlier threshold in interquartile ranges (IQRs) beyond the quartiles.
MIN_ROUTE_TRIPS = 10
IQR_MULTIPLIER = 3


def detect_vendor_volume_anomalies(trips_df: DataFrame) -> DataFrame:
    """Compare each vendor's daily trip count with the median for the same weekday over the previous four weeks."""
    daily_counts_df = trips_df.groupBy(
        "vendor_id", truncate_to_day("pickup_datetime").alias("date_day")
    ).agg(expr("count(*) AS trips"))
    vendor_window = Window.partitionBy("vendor_id").orderBy("date_day")
    lagged_counts = [
        lag("trips", 7 * weeks).over(vendor_window) for weeks in (1, 2, 3, 4)
    ]
    status_sql = f"""CASE
        WHEN expected_trips IS NULL OR expected_trips < {MIN_EXPECTED_TRIPS} THEN 'unjudged'
        WHEN trips * {VOLUME_ANOMALY_FACTOR} < expected_trips THEN 'low'
        WHEN trips > expected_trips * {VOLUME_ANOMALY_FACTOR} THEN 'high'
        ELSE 'normal' END"""
    return (
        fill_calendar(daily_counts_df, "vendor_id", "date_day", "day")
        .withColumn(
            "expected_trips",
            (sum(lagged_counts) - least(*lagged_counts) - greatest(*lagged_counts)) / 2,
        )
        .withColumn("status", expr(status_sql))
    )


def compute_distribution_drift(trips_df: DataFrame) -> DataFrame:
    """Compute the month-over-month population stability index (PSI) of fare, distance and duration."""
    bin_columns = (
        least(value / BIN_WIDTHS[measure], lit(NUM_BINS - 1)).cast("int").alias(measure)
        for measure, value in trip_measures().items()
    )
    histograms_df = (
        trips_df.groupBy(pickup_month().alias("month"), *bin_columns)
        .count()
        .unpivot(["month", "count"], list(BIN_WIDTHS), "measure", "bin")
        .groupBy("month", "measure")
        .agg(
            expr("sum(count) AS trips"),
            array(
                *(
                    expr(f"sum(if(bin = {bin_index}, count, 0))")
                    for bin_index in range(NUM_BINS)
                )
            ).alias("counts"),
        )
        # Additive smoothing: adding 0.5 to every bin keeps the logarithm finite.
        .withColumn(
            "shares",
            expr(
                f"transform(counts, count -> (count + 0.5D) / (trips + {NUM_BINS / 2}D))"
            ),
        )
    )
    month_stats = struct(next_month_start("month").alias("until"), "trips", "shares")
    psi_terms_sql = "zip_with(shares, previous.shares, (now, before) -> (now - before) * ln(now / before))"
    return (
        histograms_df.withColumn(
            "previous",
            lag(month_stats).over(Window.partitionBy("measure").orderBy("month")),
        )
        .filter("previous.until = month")
        .selectExpr(
            "month",
            "measure",
            "trips",
            "previous.trips AS previous_trips",
            f"aggregate({psi_terms_sql}, 0D, (total, term) -> total + term) AS psi",
        )
    )


def find_fare_outliers(valid_df: DataFrame) -> DataFrame:
    """Return trips whose fare is an outlier for their route, using the IQR rule."""
    trips_df = filter_trips_with_route(valid_df).selectExpr(*TRIP_KEY)
    fare_cents = to_whole_cents("fare_amount")
    route_stats_df = eager_checkpoint(
        quantiles.build_distributions(trips_df.distinct(), ROUTE_COLUMNS, fare_cents)
        .agg(
            quantiles.group_size().alias("route_trips"),
            quantiles.percentile(25).alias("q1"),
            quantiles.percentile(75).alias("q3"),
        )
        .filter(f"route_trips >= {MIN_ROUTE_TRIPS}")
    )
    iqr_margin = expr(f"{IQR_MULTIPLIER} * (q3 - q1)")
    outlier_side = when(fare_cents > col("q3") + iqr_margin, "high").when(
        fare_cents < col("q1") - iqr_margin, "low"
    )
    # Deduplicate after filtering to avoid a second shuffle of all trips.
    flagged_df = join_summary(
        trips_df, route_stats_df, ROUTE_COLUMNS, "route_trips"
    ).withColumn("side", outlier_side)
    outliers_df = flagged_df.filter("q3 > q1 AND side IS NOT NULL").distinct()
    return outliers_df.select(
        staging.trip_id().alias("trip_id"),
        *ROUTE_COLUMNS,
        "fare_amount",
        "route_trips",
        expr("q1 / 100 AS q1_fare"),
        expr("q3 / 100 AS q3_fare"),
        "side",
    )
