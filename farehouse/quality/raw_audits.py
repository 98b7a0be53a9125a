"""Audits of raw source data and its validation results, including invalid and duplicate rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, try_divide, when
from pyspark.sql.types import IntegralType, NumericType

from farehouse.functions.amounts import sum_amount, to_whole_cents
from farehouse.functions.clock import seconds_elapsed, year_month
from farehouse.functions.file_names import file_month
from farehouse.models import staging
from farehouse.models.staging import LATEST_VALID_PICKUP, TRIP_KEY
from farehouse.models.trips import pickup_month
from farehouse.operators.columns import null_non_finite
from farehouse.operators.dedupe import find_candidate_matches
from farehouse.session import run_concurrently
from farehouse.sources.stored import StoredTable

# The charges that should sum to `total_amount`.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)


def count_rejections_per_rule(
    raw_df: DataFrame, latest_valid_pickup: datetime = LATEST_VALID_PICKUP
) -> DataFrame:
    """For each validity rule and overall (`any`), count the rejected rows and those that fail only one rule."""
    failure_conditions = _rule_failure_conditions(latest_valid_pickup)
    outcomes_df = raw_df.groupBy(
        *(condition.alias(rule) for rule, condition in failure_conditions.items())
    ).count()
    rejection_predicates = {rule: rule for rule in failure_conditions} | {
        "any": "failed_rules > 0"
    }
    rule_stats_sql = ", ".join(
        f"struct('{rule}' AS rule, {_count_where_sql(predicate)} AS rejected_rows, "
        f"{_count_where_sql(f'{predicate} AND failed_rules = 1')} AS sole_rows)"
        for rule, predicate in rejection_predicates.items()
    )
    return (
        outcomes_df.withColumn(
            "failed_rules",
            expr(" + ".join(f"int({rule})" for rule in failure_conditions)),
        )
        .selectExpr(
            f"array({rule_stats_sql}) AS lines",
            f"{_count_where_sql('true')} AS raw_rows",
        )
        .selectExpr("inline(lines)", "raw_rows")
        .withColumn("rejected_share", try_divide("rejected_rows", "raw_rows"))
    )


def quarantine(
    raw_df: DataFrame,
    valid_table: StoredTable,
    quarantine_table: StoredTable,
    latest_valid_pickup: datetime = LATEST_VALID_PICKUP,
) -> DataFrame:
    """Split rows by validity, overwrite both tables, and return the quarantined rows with their `reasons`."""
    failure_conditions = _rule_failure_conditions(latest_valid_pickup)
    cleaned_df = null_non_finite(raw_df)
    is_valid = staging.combine_rules(
        ~condition for condition in failure_conditions.values()
    )
    reasons = concat_ws(
        ",", *(when(condition, rule) for rule, condition in failure_conditions.items())
    )
    _, quarantined_df = run_concurrently(
        raw_df.sparkSession,
        lambda: valid_table.replace(cleaned_df.filter(is_valid)),
        lambda: quarantine_table.replace(
            cleaned_df.filter(~is_valid).withColumn("reasons", reasons)
        ),
    )
    return quarantined_df


def summarize_out_of_month_rows(raw_df: DataFrame) -> DataFrame:
    """Count each file's rows outside its declared month and measure how far they would advance the high watermark."""
    pickup_column = "tpep_pickup_datetime"
    return (
        raw_df.groupBy("filename", year_month(pickup_column).alias("month"))
        .agg(expr("count(*) AS count"), expr(f"max({pickup_column}) AS latest"))
        .withColumn("file_month", file_month("filename"))
        .groupBy("filename", "file_month")
        .agg(
            expr("sum(count) AS raw_rows"),
            expr(f"{_count_where_sql('month IS NULL')} AS undated_rows"),
            expr(
                f"nvl2(file_month, {_count_where_sql('month < file_month')}, NULL) AS early_rows"
            ),
            expr(
                f"nvl2(file_month, {_count_where_sql('month > file_month')}, NULL) AS future_rows"
            ),
            expr("max(latest) FILTER (WHERE month = file_month) AS last_in_month"),
            expr("max(latest) AS last_pickup"),
        )
        .withColumn("push_seconds", seconds_elapsed("last_in_month", "last_pickup"))
    )


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Compute null, zero, negative and exact distinct counts, plus min and max, per numeric column and file month.

    Value counts are pre-aggregated before the shuffle, and most columns have low cardinality.
    """
    numeric_fields = [
        field for field in raw_df.schema if isinstance(field.dataType, NumericType)
    ]
    # Keep integers as bigint alongside the double, which loses precision for very large values.
    stack_args = ", ".join(
        f"{index}, double({field.name}), bigint({field.name if isinstance(field.dataType, IntegralType) else 0})"
        for index, field in enumerate(numeric_fields)
    )
    column_names = lit([field.name for field in numeric_fields])
    return (
        null_non_finite(raw_df)
        .withColumn("file_month", file_month("filename"))
        .selectExpr(
            "file_month",
            f"stack({len(numeric_fields)}, {stack_args}) AS (number, value, whole)",
        )
        .groupBy("file_month", "number", "value", "whole")
        .count()
        .groupBy("file_month", column_names[col("number")].alias("column_name"))
        .agg(
            expr("sum(count) AS raw_rows"),
            expr(f"{_count_where_sql('value IS NULL')} AS null_rows"),
            expr(f"{_count_where_sql('value = 0')} AS zero_rows"),
            expr(f"{_count_where_sql('value < 0')} AS negative_rows"),
            expr("count(value) AS distinct_values"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
        )
    )


def reconcile_totals(valid_df: DataFrame) -> DataFrame:
    """Compare totals with summed charges, returning mismatch counts and differences in cents by month and vendor."""
    charges_cents = sum(
        coalesce(to_whole_cents(column), lit(0)) for column in CHARGE_COLUMNS
    )
    difference_cents = to_whole_cents("total_amount") - charges_cents
    return (
        valid_df.groupBy(
            pickup_month().alias("month"), "vendor_id", difference_cents.alias("gap")
        )
        .count()
        .groupBy("month", "vendor_id")
        .agg(
            expr("sum(count) AS valid_rows"),
            expr(f"{_count_where_sql('gap IS NULL')} AS no_total_rows"),
            expr(f"{_count_where_sql('gap != 0')} AS mismatched_rows"),
            expr("try_cast(coalesce(sum(gap * count), 0) AS bigint) AS net_gap_cents"),
            expr(
                "try_cast(min_by(gap, (-count, gap)) FILTER (WHERE gap != 0) AS bigint) AS usual_gap_cents"
            ),
        )
    )


def summarize_dropped_refunds(
    raw_df: DataFrame, latest_valid_pickup: datetime = LATEST_VALID_PICKUP
) -> DataFrame:
    """Summarize refunds dropped by validation, their matching staged trips and the overstated revenue, by month.

    A refund is a copy of its trip with the fare and total negated. The original trip stays in the
    warehouse, so revenue is overstated by the refunded amount.
    """
    rules = staging.validity_rules(latest_valid_pickup)
    is_refund = (
        expr("fare_amount < 0 AND fare_amount > double('-inf')")
        & rules["date_bounds"]
        & rules["file_month"]
    )
    negated_amounts = {
        column: -col(column) for column in ("fare_amount", "total_amount")
    }
    refunded_keys_df = (
        staging.rename_to_staging(raw_df.filter(is_refund))
        .withColumns(negated_amounts)
        .selectExpr(*TRIP_KEY)
    )
    candidates_df = find_candidate_matches(
        staging.valid_rows(raw_df, latest_valid_pickup), refunded_keys_df, TRIP_KEY
    )
    return (
        refunded_keys_df.selectExpr("*", "true AS is_refund")
        .union(
            candidates_df.filter("total_amount IS NOT NULL").selectExpr(
                *TRIP_KEY, "false"
            )
        )
        .groupBy(*TRIP_KEY)
        .agg(
            expr("any(is_refund) AS has_refund"), expr("any(NOT is_refund) AS has_trip")
        )
        .filter("has_refund")
        .groupBy(pickup_month().alias("month"))
        .agg(
            expr("count(*) AS refunds"),
            expr("count_if(has_trip) AS refunded_trips"),
            sum_amount("if(has_trip, total_amount, 0)").alias("overstated_revenue"),
        )
    )


def _rule_failure_conditions(latest_valid_pickup: datetime) -> dict[str, Column]:
    return {
        name: ~rule.eqNullSafe(True)
        for name, rule in staging.validity_rules(latest_valid_pickup).items()
    }


def _count_where_sql(condition: str) -> str:
    return f"coalesce(sum(count) FILTER (WHERE {condition}), 0)"
