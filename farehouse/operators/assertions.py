"""Data quality assertions. Each returns the failing records, so an empty result means the check passed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, explode, expr, lit, when

from farehouse.operators.dedupe import find_candidate_duplicates
from farehouse.operators.sizing import broadcast_lookup


def find_violations(df: DataFrame, assertions: dict[str, Column]) -> DataFrame:
    """Return each row once per failed assertion, named in `column_name`. An assertion that evaluates to null passes."""
    violations = {name: ~condition for name, condition in assertions.items()}
    failed_names = array_compact(
        array(*(when(is_violated, name) for name, is_violated in violations.items()))
    )
    # Filter on the plain predicate first: it can be pushed down to the scan, unlike a filter on the exploded array.
    has_violation = lit(False)
    for is_violated in violations.values():
        has_violation |= is_violated
    return df.filter(has_violation).select(
        explode(failed_names).alias("column_name"), "*"
    )


def find_null_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in `columns`, with the column's name in `column_name`."""
    return find_violations(df, {name: expr(f"{name} IS NOT NULL") for name in columns})


def find_duplicate_keys(
    df: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the keys that occur more than once, with `n_records` and the aggregates in `extra_aggs`.

    Nulls are treated as equal.
    """
    return (
        df.groupBy(*columns)
        .agg(expr("count(*) AS n_records"), *extra_aggs)
        .filter("n_records > 1")
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the non-null values that occur more than once, with their count in `n_records`."""
    non_null = df.filter(f"{column} IS NOT NULL")
    # Prefiltering by hash only pays off for strings; a number is no wider than its hash.
    is_string = dict(df.dtypes)[column] == "string"
    return find_duplicate_keys(
        find_candidate_duplicates(non_null, [column]) if is_string else non_null,
        [column],
    )


def find_orphan_rows(
    df: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return the rows whose non-null foreign key has no match in the parent table."""
    parent_keys = broadcast_lookup(parent.selectExpr(f"{parent_column} AS _parent_key"))
    return df.filter(f"{column} IS NOT NULL").join(
        parent_keys, expr(f"{column} = _parent_key"), "left_anti"
    )
