"""Rounding and aggregation of monetary amounts, deterministic regardless of row order or partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when


def round_scaled(value: str, places: int) -> Column:
    """Round a double to `places` decimal places by scaling it first. Ties round away from zero.

    This uses the binary value, so 1.005 becomes 1.0, whereas Spark's `round` uses the decimal
    representation and returns 1.01.
    """
    return expr(f"round(({value}) * {10**places}) / {10**places}")


def rounded_ratio(numerator: str, denominator: str, places: int) -> Column:
    """Divide two integers and round half up, handling ties exactly. Return null for a zero denominator."""
    return expr(
        f"round(try_divide(double({numerator}) * {10**places}, {denominator})) / {10**places}"
    )


def to_whole_cents(amount: str) -> Column:
    """Convert an amount to whole cents, rounding ties away from zero. The result is a double to avoid overflow."""
    scaled = f"{amount} * 100"
    # `round` uses BigDecimal, so reserve it for the rare amounts close to a half-cent tie.
    return expr(
        f"rint(if(abs({scaled} - rint({scaled})) < 0.49, {amount}, round({amount}, 2)) * 100)"
    )


def sum_as_cents(amount: str) -> Column:
    """Sum amounts and return the total in cents, treating nulls as 0."""
    return sum_of_cents(f"{amount} * 100")


def sum_of_cents(cents: str) -> Column:
    """Sum values already in cents, such as partial totals, treating nulls as 0.

    Whole cents are summed as integers and millionths of a cent are summed separately. This is exact in any order and
    much cheaper than a decimal sum. It falls back to doubles only where a 64-bit integer would overflow.
    """
    whole_cents = f"rint({cents})"
    fits_bigint = f"abs({whole_cents}) < 1e18"
    integer_sum = f"try_sum(if({fits_bigint}, bigint({whole_cents}), 0)) + sum(if({fits_bigint}, 0, {whole_cents}))"
    microcents = f"rint(({cents} - {whole_cents}) * 1e6)"
    return expr(
        f"coalesce(coalesce({integer_sum}, sum({whole_cents})) + sum({microcents}) / 1e6, 0)"
    )


def from_cents(cents: Column | str) -> Column:
    """Convert cents to an amount, rounding to whole cents with ties away from zero."""
    return F.round(cents) / 100


def sum_amount(amount: str) -> Column:
    """Sum amounts and round the total to cents, treating nulls as 0."""
    return from_cents(sum_as_cents(amount))


def tip_percent(tip: str, fare: str) -> Column:
    """Return the uncapped tip percentage to one decimal place, or null if the fare is not positive."""
    return when(expr(f"{fare} > 0"), round_scaled(f"{tip} / {fare} * 100", 1))
