"""Define and run data quality checks on models."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from farehouse.operators import assertions
from farehouse.sources.literals import create_dataframe

Severity = Literal["warn", "error"]
ModelReader = Callable[[str], DataFrame]

STATUSES = ("pass", "warn", "error")


@dataclass(frozen=True)
class Check:
    """A data quality check on a column.

    Row-level checks define `suspect`, a SQL expression whose non-null values are failures unless they exist in
    the `parent` (model, column). Failures are counted per row, or per distinct value if `once_per_value` is set.
    Checks that span multiple rows define `offenders`, a function that returns one row per violation.
    """

    test: str
    column: str
    severity: Severity = "error"
    suspect: str | None = None
    parent: tuple[str, str] | None = None
    once_per_value: bool = False
    offenders: Callable[[DataFrame], DataFrame] | None = None

    def verdict(self, model: str, failures: int) -> CheckResult:
        return CheckResult(
            model,
            self.test,
            self.column,
            failures,
            self.severity if failures else "pass",
        )


class CheckResult(NamedTuple):
    """The outcome of one check."""

    model: str
    test: str
    column_name: str
    failures: int
    status: str


def not_null(column: str) -> Check:
    """Create a check that counts one failure per row with a null value."""
    return Check("not_null", column, suspect=f"if({column} IS NULL, true, NULL)")


def expression(column: str, comparison: str) -> Check:
    """Create a check that counts one failure per row where the comparison is false."""
    return Check(
        "expression", column, suspect=f"if(NOT ({column} {comparison}), true, NULL)"
    )


def unique(column: str) -> Check:
    """Create a check that counts one failure per duplicated value."""
    return Check(
        "unique",
        column,
        offenders=lambda df: assertions.find_duplicate_values(df, column),
    )


def unique_combination(*columns: str) -> Check:
    """Create a check that counts one failure per duplicated composite key."""
    return Check(
        "unique_combination",
        ",".join(columns),
        offenders=lambda df: assertions.find_duplicate_keys(df, columns),
    )


def accepted_values(
    column: str, values: Sequence, severity: Severity = "error"
) -> Check:
    """Create a check that counts one failure per distinct non-null value not in `values`."""
    invalid_value_expr = (
        f"if({column} IN ({', '.join(map(repr, values))}), NULL, {column})"
    )
    return Check(
        "accepted_values",
        column,
        severity,
        suspect=invalid_value_expr,
        once_per_value=True,
    )


def relationships(column: str, parent_model: str, parent_column: str) -> Check:
    """Create a check that counts one failure per row whose non-null foreign key is missing from the parent model."""
    return Check(
        "relationships", column, suspect=column, parent=(parent_model, parent_column)
    )


def run_checks(
    model: str, checks: Sequence[Check], read_model: ModelReader
) -> list[CheckResult]:
    """Run a model's checks. Row-level checks share one scan, and each uniqueness check adds another."""
    if not checks:
        return []
    df = read_model(model)
    failures_df = _count_row_level_failures(df, checks, read_model)
    for index, check in enumerate(checks):
        if check.offenders:
            failures_df = failures_df.union(
                check.offenders(df).selectExpr(str(index), "1")
            )
    failure_counts = dict(
        failures_df.groupBy("number").agg(F.sum("failures")).collect()
    )
    return [
        check.verdict(model, failure_counts.get(index, 0))
        for index, check in enumerate(checks)
    ]


def _count_row_level_failures(
    df: DataFrame, checks: Sequence[Check], read_model: ModelReader
) -> DataFrame:
    """Return the check index (`number`) and `failures` count for each failing value.

    Values are aggregated before the join to avoid shuffling individual rows.
    """
    stack_args = [
        f"{index}, string({check.suspect})"
        for index, check in enumerate(checks)
        if check.suspect
    ]
    stack_expr = (
        f"stack({len(stack_args)}, {', '.join(stack_args)})"
        if stack_args
        else "stack(1, 0, string(NULL))"
    )
    value_counts_df = (
        df.selectExpr(f"{stack_expr} AS (number, value)")
        .dropna()
        .groupBy("number", "value")
        .count()
    )
    parent_keys_df = value_counts_df.select("number", "value").limit(0)
    for index, check in enumerate(checks):
        if check.parent:
            parent_model, column = check.parent
            key = col(column).try_cast(df.schema[check.column].dataType)
            parent_keys_df = parent_keys_df.union(
                read_model(parent_model)
                .filter(key == col(column))
                .select(lit(index), key.cast("string"))
            )
    once_per_value = col("number").isin(
        [index for index, check in enumerate(checks) if check.once_per_value]
    )
    failures = when(once_per_value, 1).otherwise(col("count")).alias("failures")
    return value_counts_df.join(
        parent_keys_df, ["number", "value"], "left_anti"
    ).select("number", failures)


def get_worst_status(results: Iterable[CheckResult]) -> str:
    """Return the most severe status among the results, or `pass` if there are none."""
    return max(
        (result.status for result in results), key=STATUSES.index, default="pass"
    )


def build_check_report(
    spark: SparkSession, results: Mapping[str, Sequence[CheckResult]]
) -> DataFrame:
    """Combine the check results of multiple models into one report."""
    schema = (
        "model string, test string, column_name string, failures bigint, status string"
    )
    return create_dataframe(
        spark,
        (result for model_results in results.values() for result in model_results),
        schema,
    )
