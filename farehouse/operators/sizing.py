"""Broadcast and collect helpers, guarded by size checks because they are only safe for small inputs.

File-backed lookup tables are sized in bytes. Derived results with a few fixed-width columns are sized by
row count, as Spark cannot estimate their size until it has already shuffled the large side of the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from farehouse.scratch import eager_checkpoint

BROADCAST_ROWS_SETTING = "spark.farehouse.maxBroadcastRows"
LOCAL_ROWS_SETTING = "spark.farehouse.maxLocalRows"
DEFAULT_LIMITS = {BROADCAST_ROWS_SETTING: 1_000_000, LOCAL_ROWS_SETTING: 200_000}
MAX_BROADCAST_LOOKUP_BYTES = 16 << 20


def get_row_limit(spark: SparkSession, setting: str) -> int:
    """Read the broadcast or local row limit from the session config, falling back to its default."""
    return int(spark.conf.get(setting, str(DEFAULT_LIMITS[setting])))


def fits_broadcast(df: DataFrame, at_most: int | None = None) -> bool:
    """Check whether `df` is within the broadcast row limit, using the upper bound `at_most` or else a row count."""
    limit = get_row_limit(df.sparkSession, BROADCAST_ROWS_SETTING)
    return (df.count() if at_most is None else at_most) <= limit


def broadcast_if_small(df: DataFrame, at_most: int | None = None) -> DataFrame:
    """Add a broadcast hint if `df` is within the broadcast row limit; otherwise the join shuffles.

    `df` is checkpointed and counted first, unless the caller passes an upper bound in `at_most`. If the
    other side of the join may have hot keys, use `join_summary` instead.
    """
    if at_most is None:
        df = eager_checkpoint(df)
    return broadcast(df) if fits_broadcast(df, at_most) else df


def broadcast_lookup(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup table's files are small, even when automatic broadcasts are disabled.

    A shuffle join would send all rows of a hot key, such as an airport, to a single task.
    """
    size_bytes = lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return broadcast(lookup) if size_bytes <= MAX_BROADCAST_LOOKUP_BYTES else lookup


def is_hot_key(summary: DataFrame, count_col: str) -> Column:
    """Flag keys whose `count_col` exceeds the total divided by the broadcast row limit, so all fit in a broadcast."""
    limit = get_row_limit(summary.sparkSession, BROADCAST_ROWS_SETTING)
    return col(count_col) * float(limit) > summary.agg(F.sum(count_col)).first()[0]


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    key: Sequence[str],
    count_col: str,
    how: Literal["inner", "left"] = "inner",
    at_most: int | None = None,
) -> DataFrame:
    """Join `df` to a checkpointed summary with one row per key, handling key skew.

    `count_col` holds each key's row count. The summary may omit infrequent keys, but must include all hot keys.

    A summary that is too large to broadcast is split. Fewer than `limit` keys can each hold more than
    1 / `limit` of the rows, so these hot keys are still broadcast and only the remaining rows are shuffled.
    Adaptive query execution is no substitute: it detects skew by byte size, and duplicates compress very well.
    """
    on = list(key)
    if fits_broadcast(summary, at_most):
        return df.join(broadcast(summary), on, how)
    is_hot = is_hot_key(summary, count_col)
    hot_keys = broadcast(summary.filter(is_hot))
    return df.join(hot_keys, on).unionByName(
        df.join(hot_keys, on, "left_anti").join(summary.filter(~is_hot), on, how)
    )


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect a checkpointed aggregate as an Arrow table, or return None if it exceeds the local row limit."""
    is_small = df.count() <= get_row_limit(df.sparkSession, LOCAL_ROWS_SETTING)
    return df.toArrow() if is_small else None
