"""Date spines and gap filling for daily and monthly time series."""

from __future__ import annotations

from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from farehouse.scratch import eager_checkpoint


def date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one `date_day` row per day from `start` (inclusive) to `end` (exclusive)."""
    days = spark.range(0, max((end - start).days, 0), numPartitions=1)
    return days.selectExpr(f"date_add(date'{start}', int(id)) AS date_day")


def fill_calendar(
    totals: DataFrame, group_col: str, period_col: str, unit: Literal["day", "month"]
) -> DataFrame:
    """Fill gaps so that every group has a row for each day or month in the overall date range.

    `period_col` holds dates, using the first of the month for monthly data. All other columns are additive
    measures, set to 0 in added rows. Null is treated as its own group.
    """
    totals = eager_checkpoint(totals)
    start, end = totals.agg(F.min(period_col), F.max(period_col)).first()
    if start is None:
        return totals
    if unit == "day":
        add_function = "date_add"
        max_offset = (end - start).days
    else:
        add_function = "add_months"
        max_offset = 12 * (end.year - start.year) + end.month - start.month
    periods = f"transform(sequence(0, {max_offset}), step -> {add_function}(date'{start}', step))"
    spine = (
        totals.select(group_col)
        .distinct()
        .selectExpr(group_col, f"explode({periods}) AS {period_col}")
    )
    measures = [name for name in totals.columns if name not in (group_col, period_col)]
    return (
        totals.unionByName(spine, allowMissingColumns=True)
        .groupBy(group_col, period_col)
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures))
    )
