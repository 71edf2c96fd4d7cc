"""Column expressions for missing values and correlation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_present(value: Column) -> Column:
    """Return whether a number is neither null nor NaN."""
    return value.isNotNull() & ~F.isnan(value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so aggregates skip it. Spark sorts NaN above every number."""
    return F.when(~F.isnan(value), value)


def correlation(x: Column, y: Column) -> Column:
    """Aggregate two non-null columns into their Pearson correlation, or null if either is constant.

    Constant columns are detected with min and max: ``corr`` fails on them in ANSI mode, and
    rounding error can leave a constant column with a variance just above zero.
    """
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
