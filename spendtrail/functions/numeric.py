"""Ratio, currency and statistics helpers that safely handle empty, zero and constant input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    isnan,
    log2,
    rint,
    stddev_pop,
    try_divide,
    when,
)

from spendtrail.functions.columns import ColumnOrName, as_column

# Upper bound on the relative floating-point error from summing the same amounts in a different order.
_RELATIVE_TOLERANCE = 1e-12


def safe_divide(
    numerator: ColumnOrName, divisor: ColumnOrName, default: float | None = 0.0
) -> Column:
    """Divide if the divisor is positive, otherwise return ``default``. Dividing a null numerator yields null."""
    divisor = as_column(divisor)
    return when(divisor > 0, as_column(numerator) / divisor).otherwise(default)


def is_valid_amount(amount: ColumnOrName) -> Column:
    """Check that an amount is non-negative and not NaN, which Spark orders above all numbers. Nulls propagate."""
    amount = as_column(amount)
    return (amount >= 0) & ~isnan(amount)


def cents(amount: ColumnOrName) -> Column:
    """Convert dollars to whole cents for exact sums and comparisons. Values remain doubles to avoid overflow."""
    return F.round(as_column(amount) * 100)


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return a Pearson correlation aggregate over non-null pairs. The result is null if either column is constant.

    The built-in ``corr`` raises an error on a constant series in ANSI mode.
    """
    x, y = as_column(x), as_column(y)
    both_not_null = x.isNotNull() & y.isNotNull()
    x = when(both_not_null, x)
    y = when(both_not_null, y)
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        _has_variance(x) & _has_variance(y) & ~isnan(pearson), clamp(pearson, -1.0, 1.0)
    )


def _has_variance(values: Column) -> Column:
    return F.max(values) - F.min(values) > _RELATIVE_TOLERANCE * F.max(F.abs(values))


def clamp(value: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to the range ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def log2_bucket(count: Column) -> Column:
    """Bucket a count on a log2 scale to dampen outliers and let millions of users aggregate into few examples."""
    return rint(log2(count + 1))
