"""Deterministic sampling that keeps or drops all rows of a key together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farehouse.operators.sizing import broadcast_if_small
from farehouse.scratch import eager_checkpoint
from farehouse.sources.literals import create_dataframe

# Expected number of ids below the initial cutoff, as a multiple of the sample size.
INITIAL_OVERSAMPLING_FACTOR = 8.0
HEX_ID_UPPER_BOUND = "g"


def sample_smallest_ids_per_period(
    df: DataFrame,
    period_col: str,
    id_col: str,
    n: int,
    margin: float = INITIAL_OVERSAMPLING_FACTOR,
) -> DataFrame:
    """Return all rows for the `n` smallest distinct ids in each period.

    `period_col` must hold non-null strings, such as months, and `id_col` hexadecimal hashes. Hashes are
    uniformly distributed, so a cutoff can be estimated from each period's row count, oversampling by `margin`.
    Rows above it are filtered out before any shuffle. If a period has too few ids left, the cutoffs are
    raised until it has enough, so the result is always exact.
    """
    row_counts = dict(df.groupBy(period_col).count().collect())
    row_number = expr(
        f"row_number() OVER (PARTITION BY {period_col} ORDER BY {id_col})"
    )
    while True:
        cutoffs = {
            period: _get_id_threshold(margin * n / row_count)
            for period, row_count in row_counts.items()
        }
        lookup = create_dataframe(
            df.sparkSession, cutoffs.items(), f"{period_col} string, _cut string"
        )
        candidates = eager_checkpoint(
            df.join(broadcast_if_small(lookup, len(cutoffs)), period_col).filter(
                f"{id_col} < _cut"
            )
        )
        ids = candidates.select(period_col, id_col).distinct()
        id_counts = dict(ids.groupBy(period_col).count().collect())
        if all(
            cutoff == HEX_ID_UPPER_BOUND or id_counts.get(period, 0) >= n
            for period, cutoff in cutoffs.items()
        ):
            break
        margin *= 16
    sampled = broadcast_if_small(
        ids.withColumn("_position", row_number).filter(f"_position <= {n}"),
        n * len(cutoffs),
    )
    return candidates.join(sampled, [period_col, id_col], "left_semi").select(
        *df.columns
    )


def _get_id_threshold(fraction: float) -> str:
    """Return the cutoff string below which the given fraction of all possible ids sorts."""
    return f"{int(fraction * 16**15):015x}" if fraction < 1 else HEX_ID_UPPER_BOUND
