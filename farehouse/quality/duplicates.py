"""Audits for exact and partial duplicates.

Audits that list duplicates first filter the renamed rows by a hash of their key, so only the few
candidate duplicates are grouped at full row width. Duplicates are pre-aggregated before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, count_distinct, expr, struct

from farehouse.models import staging
from farehouse.models.staging import DETAIL_COLUMNS, RIDE_KEY, SHUFFLE_KEY, TRIP_KEY
from farehouse.operators.assertions import find_duplicate_keys
from farehouse.operators.dedupe import find_candidate_matches, find_candidate_duplicates


def find_duplicate_trips(valid_df: DataFrame) -> DataFrame:
    """Return duplicated trips with record, variant and file counts. Duplicates with a single variant are harmless."""
    return find_duplicate_keys(
        find_candidate_duplicates(valid_df, TRIP_KEY),
        TRIP_KEY,
        count_distinct(struct(*DETAIL_COLUMNS)).alias("n_variants"),
        count_distinct("filename").alias("n_files"),
    ).select(staging.trip_id().alias("trip_id"), "n_records", "n_variants", "n_files")


def find_exact_duplicates(df: DataFrame) -> DataFrame:
    """Return duplicated records that match on every column except `filename`."""
    data_columns = [column for column in df.columns if column != "filename"]
    file_count = count_distinct("filename").alias("files")
    duplicates_df = find_duplicate_keys(
        find_candidate_duplicates(df, TRIP_KEY), data_columns, file_count
    )
    return duplicates_df.withColumnRenamed("n_records", "copies")


def find_conflicting_totals(valid_df: DataFrame) -> DataFrame:
    """Return trips that would collide if `total_amount` were not part of the key."""
    return find_duplicate_keys(
        find_candidate_duplicates(valid_df, RIDE_KEY).selectExpr(*TRIP_KEY).distinct(),
        RIDE_KEY,
        expr("min(total_amount) AS least_total"),
        expr("max(total_amount) AS greatest_total"),
    )


def find_reversed_charges(df: DataFrame) -> DataFrame:
    """Return each ride and `amount` that was both charged and reversed, with charge and reversal counts."""
    billed_df = df.filter("total_amount != 0").selectExpr(
        *TRIP_KEY, "abs(total_amount) AS amount"
    )
    match_key = (*RIDE_KEY, "amount")
    return (
        find_candidate_matches(
            billed_df, billed_df.filter("total_amount < 0"), match_key
        )
        .groupBy(*match_key)
        .agg(
            expr("count_if(total_amount > 0) AS charge_rows"),
            expr("count_if(total_amount < 0) AS reversal_rows"),
        )
        .filter("charge_rows > 0 AND reversal_rows > 0")
    )


def summarize_file_overlap(df: DataFrame) -> DataFrame:
    """Count each file's trips that also appear in other files. A file with no exclusive trips is redundant."""
    return (
        df.groupBy(*SHUFFLE_KEY, "filename")
        .count()
        .withColumn("files", count("*").over(Window.partitionBy(*SHUFFLE_KEY)))
        .groupBy("filename")
        .agg(
            expr("sum(count) AS raw_rows"),
            expr("count(*) AS trips"),
            expr("count_if(files > 1) AS shared_trips"),
            expr("count_if(files = 1) AS exclusive_trips"),
        )
    )
