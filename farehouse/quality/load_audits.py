"""Audits for trips silently dropped by incremental loads, which checks on the loaded rows cannot detect."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, floor, when

from farehouse.functions.amounts import from_cents, sum_amount, sum_as_cents
from farehouse.functions.clock import (
    SECONDS_PER_DAY,
    truncate_to_day,
    month_start,
    seconds_elapsed,
)
from farehouse.models import staging
from farehouse.models.arrivals import compute_high_watermarks, with_load_time
from farehouse.models.staging import LATEST_VALID_PICKUP, TRIP_KEY
from farehouse.operators.sizing import broadcast_if_small

# Increasingly strict guards against loading bad timestamps, as SQL predicates on otherwise valid rows.
GUARDS = {
    "none": "true",
    "date_bound": "in_bounds",
    "file_month": "in_bounds AND in_file_month",
}


def audit_table_completeness(valid_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Compare a staging table with its source, returning monthly trip counts and missing revenue."""
    expected_df = valid_df.selectExpr(*TRIP_KEY, "true AS expected", "false AS loaded")
    return _summarize_completeness(
        expected_df.union(loaded_df.selectExpr(*TRIP_KEY, "false", "true"))
    )


def audit_incremental_completeness(
    valid_df: DataFrame, files_df: DataFrame
) -> DataFrame:
    """Return the `audit_table_completeness` report for a simulated incremental load of the listed files."""
    load_times_df = with_load_time(valid_df, files_df)
    return _summarize_completeness(
        load_times_df.selectExpr(
            *TRIP_KEY, "true AS expected", "loaded_at IS NOT NULL AS loaded"
        )
    )


def _summarize_completeness(trip_flags_df: DataFrame) -> DataFrame:
    status_sql = "CASE WHEN missing_trips = 0 THEN 'complete' WHEN loaded_trips = 0 THEN 'absent' ELSE 'partial' END"
    return (
        trip_flags_df.groupBy(*TRIP_KEY)
        .agg(expr("any(expected) AS expected"), expr("any(loaded) AS loaded"))
        .filter("expected")
        .groupBy(truncate_to_day("pickup_datetime").alias("day"))
        .agg(
            expr("count(*) AS trips"),
            expr("count_if(loaded) AS found"),
            sum_as_cents("if(loaded, 0, total_amount)").alias("missing_cents"),
        )
        .groupBy(month_start("day").alias("month"))
        .agg(
            expr("sum(trips) AS expected_trips"),
            expr("sum(found) AS loaded_trips"),
            expr("sum(trips - found) AS missing_trips"),
            from_cents(F.sum("missing_cents")).alias("missing_revenue"),
            expr("count_if(found = 0) AS empty_days"),
        )
        .withColumn("status", expr(status_sql))
    )


def count_missed_trips_by_lookback(
    valid_df: DataFrame, files_df: DataFrame
) -> DataFrame:
    """Count the trips an incremental load misses, by the days of watermark lookback needed to recover them."""
    watermarks_df = broadcast_if_small(
        compute_high_watermarks(valid_df, files_df, {"load": "true"})
    )
    days_behind = floor(
        seconds_elapsed("pickup_datetime", "before_load") / SECONDS_PER_DAY
    )
    lookback_days = when(
        expr("pickup_datetime <= before_load"), days_behind + 1
    ).otherwise(0)
    # Unpartitioned windows are safe here: there is only one row per lookback value.
    recovered_share_sql = (
        "sum(trips) OVER (ORDER BY lookback_days) / sum(trips) OVER ()"
    )
    return (
        valid_df.join(watermarks_df, "filename")
        .groupBy(*TRIP_KEY)
        .agg(F.min(lookback_days).alias("lookback_days"))
        .filter("lookback_days > 0")
        .groupBy("lookback_days")
        .agg(expr("count(*) AS trips"), sum_amount("total_amount").alias("revenue"))
        .withColumn("recovered_share", expr(recovered_share_sql))
    )


def compare_guards(
    raw_df: DataFrame,
    files_df: DataFrame,
    latest_valid_pickup: datetime = LATEST_VALID_PICKUP,
) -> DataFrame:
    """Simulate loading under each guard, returning trips loaded, high watermark and valid trips lost per batch.

    All guards and batches share one aggregation by trip key. A key is inserted at most once, and a valid key
    skipped by its batch stays behind the watermark permanently. It counts as lost if no batch inserts it.
    """
    rules = staging.validity_rules(latest_valid_pickup)
    unbounded_rules = staging.validity_rules(datetime.max)
    flagged_df = staging.rename_to_staging(
        raw_df.filter(
            staging.combine_rules(
                rule for name, rule in unbounded_rules.items() if name != "file_month"
            )
        ).withColumns(
            {"in_bounds": rules["date_bounds"], "in_file_month": rules["file_month"]}
        )
    )
    watermarks_df = broadcast_if_small(
        compute_high_watermarks(flagged_df, files_df, GUARDS)
    )
    num_batches = files_df.select("arrived_at").distinct().count()
    stack_args = ", ".join(f"'{guard}', after_{guard}" for guard in GUARDS)
    runs_df = watermarks_df.selectExpr(
        "drop_number",
        "arrived_at",
        f"stack({len(GUARDS)}, {stack_args}) AS (guard, maximum)",
    )
    return (
        runs_df.unionByName(
            _count_load_outcomes(
                flagged_df.join(watermarks_df, "filename"), num_batches
            ),
            allowMissingColumns=True,
        )
        .groupBy("guard", "drop_number")
        .agg(
            expr("max(arrived_at) AS arrived_at"),
            expr(
                "coalesce(sum(count) FILTER (WHERE added_by IS NOT NULL), 0) AS loaded_trips"
            ),
            expr("max(maximum) AS latest_pickup"),
            expr(
                "coalesce(sum(count) FILTER (WHERE added_by IS NULL), 0) AS lost_trips"
            ),
        )
        .drop("drop_number")
    )


def _count_load_outcomes(arrivals_df: DataFrame, num_batches: int) -> DataFrame:
    """Count trip keys per guard and batch: loaded keys under `added_by`, lost keys under each batch with a valid row."""
    added_by_exprs = (
        expr(
            f"min(if({predicate} AND (pickup_datetime <= before_{guard}) IS NOT TRUE, drop_number, NULL)) AS {guard}"
        )
        for guard, predicate in GUARDS.items()
    )
    # Use a bitmask with one bit per batch. collect_set would turn this hash aggregation into a sort-based one.
    batch_bitmasks = (
        f"bit_or(if({GUARDS['file_month']} AND drop_number div 64 = {word_index}, shiftleft(1L, drop_number % 64), 0))"
        for word_index in range(num_batches // 64 + 1)
    )
    source_batches_sql = f"filter(sequence(0, {num_batches}), number -> getbit(offers[int(number div 64)], number % 64) = 1)"
    return (
        arrivals_df.groupBy(*TRIP_KEY)
        .agg(array(*map(expr, batch_bitmasks)).alias("offers"), *added_by_exprs)
        .groupBy("offers", *GUARDS)
        .count()
        .unpivot(["offers", "count"], list(GUARDS), "guard", "added_by")
        .selectExpr(
            "*",
            f"explode(if(added_by IS NULL, {source_batches_sql}, array(added_by))) AS drop_number",
        )
    )
