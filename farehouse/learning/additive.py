"""Additive models, where a prediction is the sum of one effect per factor, looked up by the row's factor level.

Fitting takes Newton steps on the residuals of previous steps. A single aggregation updates several factors and
produces an effects table with one row per observed level, regardless of cardinality. Results are deterministic,
unlike those of MLlib's solvers, which accumulate gradients in task completion order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from farehouse.operators.sizing import join_summary
from farehouse.scratch import eager_checkpoint, materialized


class Loss(NamedTuple):
    """A loss's negative gradient and Hessian as SQL over `target` and `score`, and the ridge penalty on each effect."""

    residual: str
    curvature: str
    ridge: float


# Squared error with residuals clipped to [-1, 1] to limit the influence of outliers.
HUBER_LOSS = Loss("least(greatest(target - score, -1), 1)", "1", ridge=5)
LOGISTIC_LOSS = Loss(
    "target - 1 / (1 + exp(-score))", "1 / (2 + exp(score) + exp(-score))", ridge=3
)


class FitStep(NamedTuple):
    """The result of one fitting pass: a table of `effect` by `factor` and `level`, and its row count."""

    factors: Sequence[str]
    effects: DataFrame
    size: int


@dataclass(frozen=True)
class AdditiveModel:
    """Factor expressions and their fitted effects. Unseen levels contribute zero, and null is its own level."""

    values: Mapping[str, str]
    steps: Sequence[FitStep]

    def scored(self, df: DataFrame) -> DataFrame:
        """Add a `score` column containing the sum of each row's effects."""
        df = df.withColumn("score", lit(0.0))
        for step in self.steps:
            for factor in step.factors:
                effects = step.effects.filter(col("factor") == factor).drop("factor")
                keyed_df = df.withColumn(
                    "level", _null_safe_join_key(self.values[factor])
                )
                joined_df = join_summary(
                    keyed_df, effects, ["level"], "support", "left", step.size
                )
                df = joined_df.withColumn(
                    "score", F.expr("score + coalesce(effect, 0)")
                ).drop(*effects.columns)
        return df


def fit_additive(
    df: DataFrame,
    factors: Mapping[str, str],
    target: Column,
    loss: Loss,
    passes: Sequence[Sequence[str]],
) -> AdditiveModel | None:
    """Fit `factors`, a mapping of names to integer expressions, in the order of `passes`. Return None for empty input.

    A factor may appear in several passes, but factors within a pass should not be redundant. Put coarse factors before
    fine ones so that sparse levels fall back to the coarser effect.
    """
    train_df = materialized(
        df.select(
            *(F.expr(expr).alias(name) for name, expr in factors.items()),
            target.alias("target"),
        )
    )
    effect = F.expr(
        f"{_fixed_point_sum_sql('residual')} / ({_fixed_point_sum_sql('curvature')} + {loss.ridge}) AS effect"
    )
    steps: list[FitStep] = []
    for factor_names in passes:
        levels = array(
            *(
                struct(
                    lit(name).alias("factor"), _null_safe_join_key(name).alias("level")
                )
                for name in factor_names
            )
        )
        effects = eager_checkpoint(
            AdditiveModel({name: name for name in factors}, steps)
            .scored(train_df)
            .select(
                inline(levels),
                F.expr(f"{loss.residual} AS residual"),
                F.expr(f"{loss.curvature} AS curvature"),
            )
            .groupBy("factor", "level")
            .agg(effect, F.expr("count(*) AS support"))
        )
        if not (num_effects := effects.count()):
            return None
        steps.append(FitStep(factor_names, effects, num_effects))
    return AdditiveModel(factors, steps)


def _null_safe_join_key(value: str) -> Column:
    """Wrap a value in a struct so that nulls match each other in a join."""
    return F.expr(f"named_struct('value', bigint({value}))")


def _fixed_point_sum_sql(value: str) -> str:
    return f"sum(bigint(rint({value} * 1e4))) / 1e4"
