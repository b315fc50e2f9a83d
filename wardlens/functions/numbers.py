"""Rounding and ratios."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, signum, try_divide, when

from wardlens.functions.columns import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Return false for null, NaN and infinite values. Uses plain comparisons to allow Parquet predicate pushdown."""
    value = as_column(value)
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def round_half_away(value: Column) -> Column:
    """Round to the nearest integer, with ties away from zero, and return a double.

    ``F.round`` gives the same result, but converts every double to a string and then a BigDecimal.
    """
    nearest = rint(value)
    return when(F.abs(value - nearest) == 0.5, value + signum(value) * 0.5).otherwise(
        nearest
    )


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int = 2
) -> Column:
    """Divide and round to ``decimals`` places, with ties away from zero. Return null if the denominator is 0.

    Scaling before dividing prevents floating-point error from rounding down an exact tie such as 201 / 200.
    """
    scale = 10.0**decimals
    return (
        round_half_away(try_divide(as_column(numerator) * scale, denominator)) / scale
        + 0.0
    )


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimals."""
    return rounded_ratio(as_column(part) * 100.0, total)


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return coalesce(F.sum(when(condition, as_column(value))), lit(0))
