"""Stage raw trip records: validate, rename, deduplicate and add surrogate keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from farehouse.functions.file_names import is_in_file_month
from farehouse.functions.keys import surrogate_key
from farehouse.operators.columns import null_non_finite
from farehouse.operators.dedupe import deduplicate_by_key, split_candidate_duplicates
from farehouse.operators.sizing import fits_broadcast
from farehouse.sources.stored import StoredTable

# Inclusive bounds for valid pickup times. The upper bound is pinned to the period the dataset covers.
# Deriving it from the current time would let corrupt future-dated pickups pass on later runs.
EARLIEST_VALID_PICKUP = datetime(2009, 1, 1)
LATEST_VALID_PICKUP = datetime(2025, 1, 1)

# Minimum average rows per output file required to write trips without repartitioning.
MIN_ROWS_PER_FILE = 100_000

# Maps source column names to staging column names.
STAGING_COLUMN_MAPPING = {
    "vendorid": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
    "ratecodeid": "rate_code_id",
}

ROUTE_COLUMNS = ("pickup_location_id", "dropoff_location_id")

# A charge and its reversal share a ride key; the trip key adds `total_amount` to distinguish them.
RIDE_KEY = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    *ROUTE_COLUMNS,
    "fare_amount",
)
TRIP_KEY = (*RIDE_KEY, "total_amount")

# The trip key with the pickup time first. Spark sorts on a prefix of the first column before it compares
# whole rows, so that column should have the highest cardinality.
SHUFFLE_KEY = (
    "pickup_datetime",
    *(name for name in TRIP_KEY if name != "pickup_datetime"),
)

# Non-key columns, in tie-breaker order. Deduplication keeps the row that sorts first by these columns.
DETAIL_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "rate_code_id",
    "payment_type",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
)

STAGED_COLUMNS = (
    "trip_id",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "passenger_count",
    "trip_distance",
    "rate_code_id",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "total_amount",
)


def validity_rules(
    latest_valid_pickup: datetime = LATEST_VALID_PICKUP,
) -> dict[str, Column]:
    """Return the validation rules for raw rows, keyed by name. Null, NaN and infinite inputs never pass.

    The `file_month` rule protects incremental loads: a pickup misdated into the next month passes the
    other rules, but would advance the high watermark and cause later loads to skip every trip before it.
    """
    pickup_col = "tpep_pickup_datetime"
    return {
        "fare": expr("fare_amount >= 0 AND fare_amount < double('inf')"),
        "distance": expr("trip_distance > 0 AND trip_distance < double('inf')"),
        "time_order": expr(f"tpep_dropoff_datetime > {pickup_col}"),
        "date_bounds": expr(
            f"{pickup_col} >= timestamp_ntz'{EARLIEST_VALID_PICKUP}' "
            f"AND {pickup_col} <= timestamp_ntz'{latest_valid_pickup}'"
        ),
        "file_month": is_in_file_month(pickup_col, "filename"),
    }


def combine_rules(rules: Iterable[Column]) -> Column:
    """Combine rules with a logical AND."""
    return reduce(and_, rules)


def rename_to_staging(raw_df: DataFrame) -> DataFrame:
    """Rename source columns to their staging names and replace NaN and infinite values with null."""
    return null_non_finite(raw_df).withColumnsRenamed(STAGING_COLUMN_MAPPING)


def rename_to_raw(df: DataFrame) -> DataFrame:
    """Rename staging columns back to their source names."""
    return df.withColumnsRenamed(
        {
            staging_name: raw_name
            for raw_name, staging_name in STAGING_COLUMN_MAPPING.items()
        }
    )


def valid_rows(
    raw_df: DataFrame, latest_valid_pickup: datetime = LATEST_VALID_PICKUP
) -> DataFrame:
    """Return the batch or streaming rows that pass every rule, with staging column names. Does not deduplicate."""
    return rename_to_staging(
        raw_df.filter(combine_rules(validity_rules(latest_valid_pickup).values()))
    )


def key_id(key_cols: Sequence[str]) -> Column:
    """Build a surrogate key from the given columns."""
    # Adding zero normalizes -0.0 to 0.0: the amounts are equal but have different string representations.
    return surrogate_key(
        *(f"{name} + 0" if name.endswith("_amount") else name for name in key_cols)
    )


def trip_id() -> Column:
    """Build the trip's surrogate key. Requires staging column names."""
    return key_id(TRIP_KEY)


def select_staging_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add `trip_id` to renamed rows and select the staging columns, followed by `extra_cols`."""
    return df.withColumn("trip_id", trip_id()).selectExpr(*STAGED_COLUMNS, *extra_cols)


def deduplicate_trips(
    df: DataFrame, detail_cols: Sequence[str] = DETAIL_COLUMNS
) -> DataFrame:
    """Deduplicate by trip key, returning the key and `detail_cols`. IDs are hashed later to reduce shuffle size."""
    return deduplicate_by_key(
        df.selectExpr(*TRIP_KEY, *detail_cols), SHUFFLE_KEY, detail_cols
    )


def stage_trips(
    raw_df: DataFrame, latest_valid_pickup: datetime = LATEST_VALID_PICKUP
) -> DataFrame:
    """Return one valid row per trip key. Validation runs first so an invalid duplicate never replaces a valid row."""
    return select_staging_columns(
        deduplicate_trips(valid_rows(raw_df, latest_valid_pickup))
    )


def split_and_deduplicate_trips(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return `deduplicate_trips` output in two parts: unique trips (no shuffle) and the few deduplicated candidates."""
    candidates_df, unique_df = split_candidate_duplicates(
        df.selectExpr(*TRIP_KEY, *DETAIL_COLUMNS), TRIP_KEY
    )
    # This no-op coalesce ends the scan's codegen stage; ID hashing would make its method too large to JIT-compile.
    return unique_df.coalesce(2**31 - 1), deduplicate_trips(candidates_df)


def stage_trips_for_table(
    table: StoredTable,
    raw_df: DataFrame,
    latest_valid_pickup: datetime = LATEST_VALID_PICKUP,
) -> DataFrame:
    """Return the `stage_trips` rows, clustered for writing to `table`. IDs are hashed last to avoid shuffling them.

    For large loads, only candidate duplicates are shuffled, unless writing the remaining rows without
    repartitioning would produce small files.
    """
    valid_df = valid_rows(raw_df, latest_valid_pickup)
    row_count, file_count = table.rows_and_files(valid_df)
    if fits_broadcast(valid_df, row_count):
        return select_staging_columns(table.regrouped(deduplicate_trips(valid_df)))
    unique_df, deduplicated_df = split_and_deduplicate_trips(valid_df)
    if row_count < file_count * MIN_ROWS_PER_FILE:
        return select_staging_columns(
            table.regrouped(unique_df.unionByName(deduplicated_df))
        )
    return select_staging_columns(
        unique_df.unionByName(table.regrouped(deduplicated_df))
    )


def stage_archive(archive_df: DataFrame) -> DataFrame:
    """Stage archived rows in their legacy schema, preserving the original data types and `booking_fee`.

    The booking fee has since been replaced by the congestion surcharge.
    """
    staged_df = stage_trips(
        archive_df.withColumnRenamed("booking_fee", "congestion_surcharge")
    )
    return staged_df.withColumnRenamed("congestion_surcharge", "booking_fee")


def get_required_detail_columns(*required_cols: str) -> Sequence[str]:
    """Return `DETAIL_COLUMNS` through the last required one. Later tie-breakers cannot affect these columns' values."""
    return DETAIL_COLUMNS[
        : max((DETAIL_COLUMNS.index(name) + 1 for name in required_cols), default=0)
    ]


def stage_trips_pruned(raw_df: DataFrame, *required_cols: str) -> DataFrame:
    """Stage trips with only the key columns and the detail columns needed to resolve `required_cols`.

    Other columns are neither read nor shuffled. With no detail columns, deduplication is a hash aggregate, not a sort.
    """
    return deduplicate_trips(
        valid_rows(raw_df), get_required_detail_columns(*required_cols)
    )
