"""Floating-point helpers: finiteness checks, tie-breaking precision and RMSE."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIE_DECIMALS = 9
TIE_TOLERANCE = 10.0**-TIE_DECIMALS


def double_literal(value: float | None) -> Column:
    """Return a literal that is typed as double even when it is null."""
    return F.lit(value).cast("double")


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities (Spark orders NaN above infinity), and null for null."""
    return F.abs(value) < float("inf")


def round_for_ranking(value: Column | str) -> Column:
    """Round to ranking precision so that summation order cannot affect tie-breaking."""
    return F.round(value, TIE_DECIMALS)


def denoised(name: str) -> Column:
    """Replace values within ``TIE_TOLERANCE`` of zero with 0.0 to remove rounding error."""
    return F.when(F.abs(name) <= TIE_TOLERANCE, 0.0).otherwise(F.col(name)).alias(name)


def root_mean_square(sum_squares: Column, count: Column) -> Column:
    """Compute the root mean square from a sum of squares and a count; null if the count is zero."""
    return F.sqrt(F.try_divide(F.greatest(sum_squares, F.lit(0.0)), count))


def rmse(actual: str, predicted: str) -> Column:
    """Aggregate the root mean squared error; null if the group is empty or any row is unscored.

    ``avg`` alone would skip null predictions and make a model with missing scores look too good.
    """
    squared_error = F.expr(f"({actual} - {predicted}) * ({actual} - {predicted})")
    return F.when(F.count(squared_error) == F.count("*"), F.sqrt(F.avg(squared_error)))
