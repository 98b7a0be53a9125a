"""Determine which rows an incremental load ingests or skips, without running it.

Each run advances the high watermark to the latest pickup in its file drop, unless it is already later.
A drop's starting watermark is therefore the latest pickup across all earlier drops, so any number of
drops can be evaluated in a single pass.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farehouse.models import staging
from farehouse.models.staging import DETAIL_COLUMNS
from farehouse.operators.sizing import broadcast_if_small


def compute_high_watermarks(
    df: DataFrame, file_listing: DataFrame, load_filters: Mapping[str, str]
) -> DataFrame:
    """Return each listed file with its `drop_number` and its `before_<name>` and `after_<name>` high watermarks.

    `load_filters` maps each load name to a SQL predicate on `df`, which must use staging column names.
    """
    latest_pickups = df.groupBy("filename").agg(
        *(
            expr(f"max(if({condition}, pickup_datetime, NULL)) AS {name}")
            for name, condition in load_filters.items()
        )
    )
    # There is only one row per file, so unpartitioned windows are safe.
    frame = "ORDER BY drop_number RANGE BETWEEN UNBOUNDED PRECEDING AND"
    return (
        file_listing.join(latest_pickups, "filename", "left")
        .selectExpr("*", "dense_rank() OVER (ORDER BY arrived_at) AS drop_number")
        .selectExpr(
            "filename",
            "arrived_at",
            "drop_number",
            *(
                f"max({name}) OVER ({frame} 1 PRECEDING) AS before_{name}"
                for name in load_filters
            ),
            *(
                f"max({name}) OVER ({frame} CURRENT ROW) AS after_{name}"
                for name in load_filters
            ),
        )
    )


def with_load_time(valid_df: DataFrame, file_listing: DataFrame) -> DataFrame:
    """Add `loaded_at`: the file's arrival time, or null for late-arriving rows and files that never arrived."""
    watermarks = compute_high_watermarks(valid_df, file_listing, {"load": "true"}).drop(
        "after_load"
    )
    loaded_at = expr(
        "if(pickup_datetime <= before_load, NULL, arrived_at) AS loaded_at"
    )
    return valid_df.join(broadcast_if_small(watermarks), "filename", "left").select(
        *valid_df.columns, loaded_at
    )


def replay_incremental_loads(valid_df: DataFrame, file_listing: DataFrame) -> DataFrame:
    """Return the table produced by incrementally loading the listed files, one drop at a time."""
    loaded_df = with_load_time(valid_df, file_listing).filter("loaded_at IS NOT NULL")
    return staging.select_staging_columns(
        staging.deduplicate_trips(loaded_df, (*DETAIL_COLUMNS, "loaded_at")),
        "loaded_at",
    )
