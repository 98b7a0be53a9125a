"""Exact quantiles per group, computed from value counts.

Counts are aggregated before the shuffle, so a task only sorts a group's distinct values
(such as minutes or cents), however skewed the group sizes are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr


def build_distributions(
    df: DataFrame, group_by: Sequence[str], value: Column, *extra_aggs: Column
) -> GroupedData:
    """Build each group's frequency distribution of a non-null value, for `agg` with this module's aggregates.

    Other aggregates can use the `value` and `occurrences` columns, and any per-value aggregates passed
    in `extra_aggs`.
    """
    window = Window.partitionBy(*group_by)
    cumulative = window.orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counts = df.groupBy(*group_by, value.alias("value")).agg(
        count("*").alias("occurrences"), *extra_aggs
    )
    total = F.sum("occurrences")
    return counts.withColumns(
        {"_through": total.over(cumulative), "_size": total.over(window)}
    ).groupBy(*group_by)


def group_size() -> Column:
    """Return the number of rows in the group."""
    return F.sum("occurrences")


def percentile(percent: int) -> Column:
    """Return the nearest-rank percentile: the value at rank ceiling(n * percent / 100) of the group's n values."""
    return _value_at(f"(_size * {percent} + 99) div 100")


def median() -> Column:
    """Return the middle value, or the mean of the two middle values."""
    return (_value_at("(_size + 1) div 2") + _value_at("_size div 2 + 1")) / 2


def _value_at(rank: str) -> Column:
    return expr(f"min(value) FILTER (WHERE _through >= {rank})")
