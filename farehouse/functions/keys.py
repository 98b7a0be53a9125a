"""Surrogate keys and hashes for rows that have no natural key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Existing trip IDs were generated with this separator and null placeholder. Changing either changes the IDs.
KEY_SEPARATOR = "-"
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*values: str) -> Column:
    """Return the MD5 hex digest of the values, cast to strings and concatenated in order."""
    string_exprs = ", ".join(
        f"coalesce(string({value}), '{NULL_KEY_PLACEHOLDER}')" for value in values
    )
    return expr(f"md5(concat_ws('{KEY_SEPARATOR}', {string_exprs}))")


def fingerprint(*values: str) -> Column:
    """Compute a fast, deterministic 64-bit hash. Collisions are possible, so do not use it as a unique key.

    `xxhash64` skips nulls, so their positions are hashed as well.
    """
    return expr(
        f"xxhash64({', '.join(f'{value}, isnull({value})' for value in values)})"
    )
