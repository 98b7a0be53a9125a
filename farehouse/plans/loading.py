"""Load raw trips into the staging table and zones into the zone dimension."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from farehouse.functions.clock import wall_clock
from farehouse.functions.file_names import file_month_text
from farehouse.models import staging
from farehouse.models.dimensions import stage_zones
from farehouse.models.staging import (
    DETAIL_COLUMNS,
    LATEST_VALID_PICKUP,
    SHUFFLE_KEY,
    TRIP_KEY,
)
from farehouse.operators.columns import SchemaChange, sync_columns, widen_numeric_types
from farehouse.operators.dedupe import deduplicate_new_records
from farehouse.sources.schemas import build_schema
from farehouse.sources.stored import StoredTable
from farehouse.sources.zone_file import read_zone_file

log = logging.getLogger(__name__)

# Load metadata columns. They stay in the table schema even when a load does not populate them.
AUDIT_COLUMNS = ("loaded_at", "revised_at")


def latest_pickup(table: StoredTable) -> datetime | None:
    """Return the latest pickup time, reading only the last month. Return None if the table is empty or missing."""
    last_month = table.months()[-1:]
    if not last_month:
        return None
    # Sorting and taking the first row needs one Spark stage; `max` would need two.
    return (
        table.read(last_month)
        .select("pickup_datetime")
        .orderBy(desc("pickup_datetime"))
        .first()[0]
    )


def filter_after_watermark(raw_df: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return potentially valid raw rows with a pickup strictly after `watermark`, or all rows if it is None.

    This is safe to apply before deduplication because the pickup time is part of the trip key. On a landing
    folder, Spark pushes the filename filter down to the file listing and prunes files from earlier months.
    """
    if watermark is None:
        return raw_df
    is_after_watermark = col("tpep_pickup_datetime") > wall_clock(watermark)
    return raw_df.filter(
        is_after_watermark & (file_month_text("filename") >= f"{watermark:%Y-%m}")
    )


def load_new_trips(
    raw_df: DataFrame,
    table: StoredTable,
    latest_valid_pickup: datetime = LATEST_VALID_PICKUP,
    full_refresh: bool = False,
    narrow_types: bool = False,
) -> DataFrame:
    """Append and return staged trips strictly after the watermark (the latest stored pickup).

    Late-arriving trips are skipped; use `backfill_trips` to load them. A full refresh overwrites the
    whole table instead. Stored numeric types are only widened, unless `narrow_types` is set: then they
    are cast to the incoming types, and stored values that do not fit are lost.
    """
    watermark = None if full_refresh else latest_pickup(table)
    trips = staging.stage_trips_for_table(
        table, filter_after_watermark(raw_df, watermark), latest_valid_pickup
    )
    if full_refresh:
        return table.replace(trips, clustered=True)
    append = append_following_schema if narrow_types else append_trips
    return append(trips, table, clustered=True)


def backfill_trips(
    raw_df: DataFrame,
    table: StoredTable,
    latest_valid_pickup: datetime = LATEST_VALID_PICKUP,
) -> DataFrame:
    """Append and return staged trips missing from an existing table, regardless of the watermark."""
    valid_df = staging.valid_rows(raw_df, latest_valid_pickup).selectExpr(
        *TRIP_KEY, *DETAIL_COLUMNS
    )
    missing_df = deduplicate_new_records(
        valid_df, table.read(), SHUFFLE_KEY, DETAIL_COLUMNS
    )
    return append_trips(staging.select_staging_columns(missing_df), table)


def append_trips(trips: DataFrame, table: StoredTable, **options: Any) -> DataFrame:
    """Call `append_following_schema` with numeric types widened to fit both incoming and stored values."""
    return append_following_schema(
        widen_numeric_types(trips, table.schema()), table, **options
    )


def append_following_schema(
    trips: DataFrame, table: StoredTable, **options: Any
) -> DataFrame:
    """Evolve the table schema to match the incoming trips, then append them.

    Adding a column needs no rewrite. Dropping a column or changing its type rewrites the table, and the
    previous version stays current until the rewrite succeeds. `options` are passed to `StoredTable.append`.
    """
    stored_schema = table.schema()
    if stored_schema is None or not SchemaChange.between(stored_schema, trips.schema):
        return table.append(trips, **options)
    audit_fields = (
        field
        for field in stored_schema
        if field.name in AUDIT_COLUMNS and field.name not in trips.columns
    )
    target_schema = build_schema(*trips.schema, *audit_fields)
    schema_change = SchemaChange.between(stored_schema, target_schema)
    if schema_change.removed or schema_change.retyped:
        table.replace(sync_columns(table.read(), target_schema), clustered=True)
    return table.append(sync_columns(trips, target_schema), **options)


def load_zone_file(
    path: str, dimension: StoredTable, rejected: StoredTable
) -> DataFrame:
    """Overwrite the zone dimension from a hand-edited file and return it. Write malformed lines to `rejected`."""
    zone_file = read_zone_file(dimension.spark, path)
    if rejected_count := rejected.replace(zone_file.rejected).count():
        log.warning(
            "%d lines of %s were rejected; they are kept in %s",
            rejected_count,
            path,
            rejected.path,
        )
    return dimension.replace(stage_zones(zone_file.zones))
