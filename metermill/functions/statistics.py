"""Correlation and linear regression aggregates that handle degenerate input safely.

Spark's ``corr`` raises an error on a constant column in ANSI mode, and merging partial variances
can give a constant column a tiny non-zero variance. Constant columns are therefore detected by
comparing min and max, which is exact.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    regr_intercept,
    regr_slope,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
)

# Critical z-value for a two-sided 95% confidence interval.
Z_CRITICAL_95 = 1.96


def has_variance(value: Column) -> Column:
    """Aggregate to true if there are at least two distinct non-null values, otherwise false."""
    return coalesce(F.min(value) < F.max(value), lit(False))


def pearson(x: Column, y: Column) -> Column:
    """Aggregate non-null pairs to their Pearson correlation, or null if either is constant."""
    coefficient = try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x)))
    return when(has_variance(x) & has_variance(y), coefficient)


def slope(x: Column, y: Column) -> Column:
    """Aggregate non-null pairs to the least-squares slope of ``y`` on ``x``."""
    return when(has_variance(x), regr_slope(y, x))


def intercept(x: Column, y: Column) -> Column:
    """Aggregate non-null pairs to the least-squares intercept of ``y`` on ``x``."""
    return when(has_variance(x), regr_intercept(y, x))


def between(start: Column, end: Column, fraction: Column) -> Column:
    """Linearly interpolate from ``start`` to ``end`` by ``fraction``; exact at both endpoints."""
    return when(fraction == 1, end).otherwise(start + (end - start) * fraction)
