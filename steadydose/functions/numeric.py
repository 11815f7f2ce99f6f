"""Scaling, weighting and rounding helpers shared by all scores."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    format_number,
    greatest,
    least,
    lit,
    replace,
    rint,
    stddev_pop,
    try_divide,
    when,
)

# Epsilon added to the min-max denominator. It keeps scaled values just below round numbers, which
# affects the rounding of many scores, so it is part of the score definition.
RANGE_PADDING = 1e-9


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def min_max_scale_or_zero(value: Column, low: float, high: float) -> Column:
    """Min-max scale ``value`` and clamp it to [0, 1], mapping null to 0."""
    scaled = (value.cast("double") - low) / (high - low + RANGE_PADDING)
    return least(greatest(scaled, lit(0.0)), lit(1.0))


def min_max_scale(value: Column, low: float, high: float) -> Column:
    """Min-max scale ``value`` and clamp it to [0, 1], preserving nulls."""
    return when(value.isNotNull(), min_max_scale_or_zero(value, low, high))


def weighted_sum(*terms: tuple[float, Column]) -> Column:
    """Sum ``(weight, value)`` terms left to right. Summation order can affect rounded scores."""
    return reduce(add, (value * weight for weight, value in terms))


def round_scaled(value: Column) -> Column:
    """Round to two decimals like NumPy: multiply by 100, round half to even, divide by 100."""
    # Adding zero normalises -0.0 to 0.0.
    return rint(value * 100) / 100 + 0.0


def round_exact(value: Column) -> Column:
    """Round to two decimals like Python, using the exact binary value.

    Spark's ``round`` and ``bround`` use the string representation of a double and differ near ties.
    """
    return replace(format_number(value, 2), lit(",")).cast("double") + 0.0


def points(score: Column) -> Column:
    """Convert a score to an integer number of hundredths."""
    return rint(score * 100).cast("int")


def correlation(left: Column, right: Column) -> Column:
    """Compute the Pearson correlation aggregate, returning null if either column is constant.

    Both columns must be null in the same rows.
    """
    both_vary = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    # Spark's ``corr`` can fail on division by zero before an enclosing guard is evaluated.
    stddev_product = stddev_pop(left) * stddev_pop(right)
    return when(both_vary, try_divide(covar_pop(left, right), stddev_product))
