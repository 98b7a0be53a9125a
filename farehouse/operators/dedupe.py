"""Deduplication, upserts and matching by key. Key comparisons are null-safe unless stated otherwise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr

from farehouse.functions.keys import fingerprint
from farehouse.operators.sizing import (
    BROADCAST_ROWS_SETTING,
    broadcast_if_small,
    fits_broadcast,
    get_row_limit,
)
from farehouse.scratch import eager_checkpoint

# When there are too many fingerprints to broadcast, a blocked Bloom filter is used: each fingerprint sets a few bits
# in one 64-bit word, with as many words as can be broadcast. Above the per-word maximum, false positives dominate.
BITS_PER_FINGERPRINT = 4
MAX_FINGERPRINTS_PER_WORD = 32


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key according to `order_by`, whose entries may end in `DESC`. Nulls sort last.

    Spark applies the limit within each input partition before the shuffle, so at most one row per key
    and partition is shuffled, regardless of the number of duplicates.
    """
    if set(df.columns) == set(key):
        return df.distinct()
    ordering = ", ".join(f"{column} NULLS LAST" for column in order_by)
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {ordering})"
    )
    return (
        df.selectExpr("*", f"{row_number} AS _position")
        .filter("_position = 1")
        .drop("_position")
    )


def deduplicate_new_records(
    df: DataFrame, existing: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Apply `deduplicate_by_key`, keeping only the keys that are not in `existing`.

    Existing keys are included in the ranking and always rank first, so a single shuffle performs both
    the deduplication and the anti join.
    """
    combined = df.selectExpr("*", "true AS _is_new").unionByName(
        existing.selectExpr(*key, "false AS _is_new"), allowMissingColumns=True
    )
    return (
        deduplicate_by_key(combined, key, ["_is_new", *order_by])
        .filter("_is_new")
        .drop("_is_new")
    )


def find_new_keys(keys: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct keys that are not in `existing`, using a single shuffle with map-side aggregation."""
    combined = keys.selectExpr("*", "true AS _is_new").unionByName(
        existing.selectExpr("*", "false AS _is_new")
    )
    return (
        combined.groupBy(*keys.columns)
        .agg(expr("every(_is_new) AS _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def upsert_by_key(
    existing: DataFrame, incoming: DataFrame, key: str, at_most: int | None = None
) -> DataFrame:
    """Upsert `incoming`, which must have one row per non-null key, into `existing`.

    Existing rows are not shuffled if the incoming keys fit in a broadcast. Pass `at_most` if an upper
    bound on the incoming row count is known.
    """
    unchanged = existing.join(
        broadcast_if_small(incoming.select(key), at_most), key, "left_anti"
    )
    return unchanged.unionByName(incoming, allowMissingColumns=True)


def find_candidate_matches(
    df: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Prefilter to rows whose key occurs in `other`, ahead of an exact aggregation. May include false positives."""
    return split_candidate_matches(df, other, key)[0]


def find_candidate_duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Prefilter to rows whose key occurs more than once. May include false positives.

    Duplicates are rare, so counting 8-byte fingerprints first leaves few full-width rows for the exact
    aggregation that follows. If all fingerprints are unique, the input is not scanned again.
    """
    return split_candidate_duplicates(df, key)[0]


def split_candidate_matches(
    df: DataFrame, other: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into candidate matches and remaining rows. Neither is shuffled, and their keys are disjoint."""
    return _split_by_fingerprint(
        df, key, other.select(fingerprint(*key).alias("_print")).distinct()
    )


def split_candidate_duplicates(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into candidate duplicates and remaining rows. Neither is shuffled, and their keys are disjoint."""
    counts = df.groupBy(fingerprint(*key).alias("_print")).agg(
        count("*").alias("copies")
    )
    return _split_by_fingerprint(df, key, counts.filter("copies > 1").select("_print"))


def _split_by_fingerprint(
    df: DataFrame, key: Sequence[str], fingerprints: DataFrame
) -> tuple[DataFrame, DataFrame]:
    fingerprints = eager_checkpoint(fingerprints)
    if not (num_fingerprints := fingerprints.count()):
        return df.limit(0), df
    hashed = df.withColumn("_print", fingerprint(*key))
    if fits_broadcast(fingerprints, num_fingerprints):
        candidates, rest = (
            hashed.join(broadcast(fingerprints), "_print", how)
            for how in ("left_semi", "left_anti")
        )
        return candidates.drop("_print"), rest.drop("_print")

    num_words = max(1, get_row_limit(df.sparkSession, BROADCAST_ROWS_SETTING))
    if num_fingerprints > num_words * MAX_FINGERPRINTS_PER_WORD:
        # Skip the prefilter: a shuffle join would cost as much as the aggregation itself, with no map-side combine.
        return df, df.limit(0)
    word_index = expr(
        f"shiftrightunsigned(_print, {6 * BITS_PER_FINGERPRINT}) % {num_words}"
    )
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_print, {6 * bit}) & 63))"
        for bit in range(BITS_PER_FINGERPRINT)
    )
    bloom = eager_checkpoint(
        fingerprints.groupBy(word_index.alias("_word")).agg(
            expr(f"bit_or({mask}) AS _bits")
        )
    )
    probed = hashed.withColumn("_word", word_index).join(
        broadcast(bloom), "_word", "left"
    )
    is_candidate = expr(f"(({mask}) & ~coalesce(_bits, 0L)) = 0")
    temp_cols = ("_print", "_word", "_bits")
    return probed.filter(is_candidate).drop(*temp_cols), probed.filter(
        ~is_candidate
    ).drop(*temp_cols)
