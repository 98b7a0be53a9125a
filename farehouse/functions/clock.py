"""Date and time arithmetic on `timestamp_ntz` values, independent of the session time zone.

This module avoids Spark's `date_trunc`, `date_format` and `timestampdiff`. They convert to the session
time zone first, which shifts timestamps that fall in a daylight saving time (DST) gap, such as 02:30.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import add_months, expr, lit

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTH_SUFFIXES = tuple(f"-{month:02d}" for month in range(1, 13))


def wall_clock(moment: datetime | date | str | None) -> Column:
    """Build a `timestamp_ntz` literal. A date is interpreted as midnight."""
    return lit(None if moment is None else str(moment)).cast("timestamp_ntz")


def truncate_to_day(timestamp: str) -> Column:
    """Return the date part of a timestamp."""
    return expr(_to_date_sql(timestamp))


def truncate_to_month(timestamp: str) -> Column:
    """Return the first day of the month as a date."""
    return expr(f"trunc({_to_date_sql(timestamp)}, 'month')")


def month_start(timestamp: str) -> Column:
    """Return the start of the month as a timestamp."""
    return truncate_to_month(timestamp).cast("timestamp_ntz")


def next_month_start(timestamp: str) -> Column:
    """Return the start of the next month as a timestamp."""
    return add_months(truncate_to_month(timestamp), 1).cast("timestamp_ntz")


def year_month(timestamp: str) -> Column:
    """Format a timestamp as `YYYY-MM`."""
    date_expr = _to_date_sql(timestamp)
    return expr(
        f"concat(lpad(year({date_expr}), 4, '0'), element_at(array{MONTH_SUFFIXES}, month({date_expr})))"
    )


def within_months(timestamp: str, months: Iterable[str]) -> Column:
    """Check whether a timestamp is in any of the `YYYY-MM` months, using ranges for Parquet predicate pushdown."""
    starts = (f"timestamp_ntz'{month}-01'" for month in months)
    predicates = (
        f"({timestamp} >= {start} AND {timestamp} < {start} + INTERVAL 1 MONTH)"
        for start in starts
    )
    return expr(" OR ".join(predicates) or "false")


def time_bucket_index(timestamp: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the Unix epoch."""
    return expr(f"unix_timestamp({timestamp}) div {bucket_seconds}")


def time_bucket_start(bucket_index: str, bucket_seconds: int) -> Column:
    """Return the start timestamp of a time bucket."""
    return expr(f"{EPOCH} + ({bucket_index}) * INTERVAL {bucket_seconds} SECONDS")


def epoch_micros(timestamp: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return expr(f"bigint(cast({timestamp} - {EPOCH} AS decimal(20, 6)) * 1000000)")


def count_minute_boundaries(start: str, end: str) -> Column:
    """Count the minute boundaries between two timestamps. For example, 10:00:50 to 10:02:10 crosses two."""
    return time_bucket_index(end, SECONDS_PER_MINUTE) - time_bucket_index(
        start, SECONDS_PER_MINUTE
    )


def seconds_elapsed(start: str, end: str) -> Column:
    """Return the seconds between two timestamps, truncating any fractional part."""
    return expr(f"bigint({end} - {start})")


def date_parts(date_expr: str) -> dict[str, Column]:
    """Return year, month and day-of-month expressions keyed by column name."""
    return {
        "year": expr(f"bigint(year({date_expr}))"),
        "month": expr(f"bigint(month({date_expr}))"),
        "day_of_month": expr(f"bigint(day({date_expr}))"),
    }


def day_name(date_expr: str) -> Column:
    """Return the full English name of the weekday."""
    return expr(f"array{DAY_NAMES}[weekday({date_expr})]")


def is_weekend(date_expr: str) -> Column:
    """Return true for Saturday and Sunday, and false for other days or null."""
    return expr(f"coalesce(weekday({date_expr}) >= 5, false)")


def _to_date_sql(timestamp: str) -> str:
    # Casting allocates calendar objects for every row. After the Unix epoch, integer division gives the same date.
    epoch_seconds = f"unix_timestamp(cast({timestamp} AS timestamp_ntz))"
    return f"if({epoch_seconds} > 0, date_from_unix_date(int({epoch_seconds} div {SECONDS_PER_DAY})), date({timestamp}))"
