"""Queries that return the rows failing a data quality check, for debugging.

Inputs must use staging column names but need not be deduplicated. Failing rows are rare, so they
are filtered first and only that subset is deduplicated.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farehouse.models import staging
from farehouse.models.staging import LATEST_VALID_PICKUP, ROUTE_COLUMNS, TRIP_KEY
from farehouse.operators import assertions
from farehouse.operators.dedupe import find_candidate_matches
from farehouse.quality.suite import ACCEPTED_CODES, REQUIRED_COLUMNS, value_bounds


def find_missing_required_values(valid_df: DataFrame) -> DataFrame:
    """Return one row per trip and null required column. All required columns are in the trip key or derived from it."""
    required_columns = [column for column in REQUIRED_COLUMNS if column in TRIP_KEY]
    incomplete_df = assertions.find_null_values(
        valid_df.selectExpr(*TRIP_KEY), required_columns
    ).distinct()
    return incomplete_df.select(
        "column_name", staging.trip_id().alias("trip_id"), "pickup_datetime"
    )


def find_unknown_zones(valid_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Return one row per trip and pickup or dropoff zone id that is missing from the zone dimension."""
    locations_df = valid_df.selectExpr(*TRIP_KEY).unpivot(
        TRIP_KEY, ROUTE_COLUMNS, "column_name", "location_id"
    )
    orphans_df = assertions.find_orphan_rows(
        locations_df, "location_id", zones_df, "location_id"
    ).distinct()
    return orphans_df.select(
        "column_name",
        staging.trip_id().alias("trip_id"),
        "location_id",
        "pickup_datetime",
    )


def find_invalid_codes(valid_df: DataFrame) -> DataFrame:
    """Return the trip count and first and last pickup for each vendor or payment code not in `ACCEPTED_CODES`."""
    invalid_predicates = {
        column: f"NOT IN {codes}" for column, codes in ACCEPTED_CODES.items()
    }
    candidates_df = valid_df.filter(
        " OR ".join(
            f"{column} {predicate}" for column, predicate in invalid_predicates.items()
        )
    )
    # Deduplication may drop the row with the invalid code, so include all rows with the same trip key.
    deduplicated_df = staging.deduplicate_trips(
        find_candidate_matches(valid_df, candidates_df, TRIP_KEY),
        staging.get_required_detail_columns("payment_type"),
    )
    return (
        deduplicated_df.unpivot(
            "pickup_datetime", list(ACCEPTED_CODES), "column_name", "bad_value"
        )
        .filter(
            " OR ".join(
                f"column_name = '{column}' AND bad_value {predicate}"
                for column, predicate in invalid_predicates.items()
            )
        )
        .groupBy("column_name", "bad_value")
        .agg(
            expr("count(*) AS n_records"),
            expr("min(pickup_datetime) AS first_pickup"),
            expr("max(pickup_datetime) AS last_pickup"),
            expr("'warn' AS severity"),
        )
    )


def find_out_of_bounds_values(
    df: DataFrame, latest_valid_pickup: datetime = LATEST_VALID_PICKUP
) -> DataFrame:
    """Return one row per bound violation, with its source file. Nulls pass, and duplicates are kept."""
    bounds = {
        column: expr(f"{column} {bound}")
        for column, bound in value_bounds(latest_valid_pickup).items()
    }
    return assertions.find_violations(df, bounds).select(
        "column_name", "filename", staging.trip_id().alias("trip_id"), *bounds
    )
