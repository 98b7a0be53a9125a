"""Helpers for parsing the month from trip file names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, nullif

from farehouse.functions.clock import year_month

# The publisher's naming convention for trip files, and a regex that captures the month.
TRIP_FILE_GLOB = "yellow_tripdata_*.parquet"
FILE_MONTH_PATTERN = r"yellow_tripdata_([0-9]{4}-[0-9]{2})\.parquet"
TRIP_FILE_PREFIX, TRIP_FILE_SUFFIX = TRIP_FILE_GLOB.split("*")


def file_month_text(name: str) -> Column:
    """Extract `YYYY-MM` from the first trip file name in a path, or return an empty string if none matches."""
    return expr(f"regexp_extract({name}, r'{FILE_MONTH_PATTERN}', 1)")


def file_month(name: str) -> Column:
    """Extract `YYYY-MM` from the first trip file name in a path, or return null if none matches."""
    return nullif(file_month_text(name), lit(""))


def is_in_file_month(timestamp: str, name: str) -> Column:
    """Check whether a timestamp falls in the month of the first trip file name in a path."""
    month = year_month(timestamp)
    # Fast path: nearly all rows pass the suffix check, which short-circuits the much slower regex.
    first_stem = expr(f"substring_index(concat({name}, '/'), '{TRIP_FILE_SUFFIX}', 1)")
    return first_stem.endswith(concat(lit(TRIP_FILE_PREFIX), month)) | (
        file_month_text(name) == month
    )


def month_in_name(name: str) -> str | None:
    """Extract the month from a file name in a directory listing. Driver-side equivalent of `file_month`."""
    match = re.search(FILE_MONTH_PATTERN, name)
    return match.group(1) if match else None
