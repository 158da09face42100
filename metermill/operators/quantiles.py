"""Exact order statistics for groups of any size.

Spark's exact ``percentile`` collects all distinct values of a group in one task. This module
counts the values first and range-partitions the counts into slices, so each value's rank can be
computed from just one total per slice.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from metermill.functions.statistics import between, has_variance
from metermill.operators.ordering import assign_range_slices

QUARTILES = {"q1": Fraction(1, 4), "q2": Fraction(1, 2), "q3": Fraction(3, 4)}


class Distribution:
    """Per-group frequency distribution of a numeric expression's non-null values.

    The input is scanned once, and each row is weighted by ``copies``.

    Attributes:
        by: The grouping columns.
        counts: One row per group and distinct ``value``, with its frequency in ``weight``.
    """

    def __init__(
        self,
        rows: DataFrame,
        value: Column,
        by: Sequence[str] = (),
        copies: Column | int = 1,
    ):
        self.by = list(by)
        value_counts_df = (
            rows.groupBy(*by, value.alias("value"))
            .agg(F.sum(lit(copies)).alias("weight"))
            .filter(col("value").isNotNull())
        )
        self._sliced = assign_range_slices(value_counts_df, [*by, "value"])
        self.counts = self._sliced.drop("slice_no")

    def ranked(self) -> DataFrame:
        """Return ``counts`` with the number of ``smaller`` values and group-level statistics.

        The statistics are the group's ``size``, ``mean`` and largest absolute value (``magnitude``).
        """
        weight = col("weight")
        slice_cols = [*self.by, "slice_no"]
        # A struct is used as the join key because it also matches groups whose key is null.
        join_key = struct(*slice_cols).alias("piece")
        group_window = Window.partitionBy(*self.by)
        offsets_df = (
            self._sliced.groupBy(*slice_cols)
            .agg(
                F.sum(weight).alias("weight"),
                F.sum(weight * col("value")).alias("sum"),
                F.max(F.abs("value")).alias("magnitude"),
            )
            .select(
                join_key,
                (F.sum(weight).over(group_window.orderBy("slice_no")) - weight).alias(
                    "smaller"
                ),
                F.sum(weight).over(group_window).alias("size"),
                (
                    F.sum("sum").over(group_window) / F.sum(weight).over(group_window)
                ).alias("mean"),
                F.max("magnitude").over(group_window).alias("magnitude"),
            )
        )
        rank_in_slice = (
            F.sum(weight).over(Window.partitionBy("piece").orderBy("value")) - weight
        )
        return (
            self._sliced.select(*self.by, "value", "weight", join_key)
            .join(offsets_df, "piece", "left")
            .withColumn("smaller", col("smaller") + rank_in_slice)
            .drop("piece")
        )

    def summarise(self, aggregates: Mapping[str, Column]) -> DataFrame:
        """Aggregate ``ranked`` to one row per group, e.g. with this module's aggregate functions."""
        agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
        return self.ranked().groupBy(*self.by).agg(*agg_exprs)


def size() -> Column:
    """Return the number of values."""
    return zeroifnull(F.sum("weight"))


def mean() -> Column:
    """Return the mean of the values."""
    return F.max("mean")


def stddev() -> Column:
    """Return the sample standard deviation, or null for a single value."""
    # Scale deviations to about 1 first; squaring an extreme outlier would otherwise overflow.
    deviation = try_divide(col("value") - col("mean"), "magnitude")
    sum_of_squares = when(
        has_variance(col("value")), F.sum(col("weight") * deviation * deviation)
    )
    return sqrt(try_divide(zeroifnull(sum_of_squares), size() - 1)) * F.max("magnitude")


def quantile(probability: Fraction) -> Column:
    """Return the quantile, linearly interpolated at the 0-based rank ``probability * (n - 1)``."""
    rank = (col("size") - 1) * probability.numerator / probability.denominator
    lower = _value_at_rank(floor(rank))
    upper = _value_at_rank(ceil(rank))
    return between(lower, upper, F.max(rank - floor(rank)))


def quartiles() -> dict[str, Column]:
    """Return the aggregate expressions for ``q1``, ``q2`` and ``q3``."""
    return {name: quantile(probability) for name, probability in QUARTILES.items()}


def lower_median() -> Column:
    """Return the middle value, or the smaller of the two middle values."""
    return _value_at_rank(floor((col("size") - 1) / 2))


def upper_median() -> Column:
    """Return the middle value, or the larger of the two middle values."""
    return _value_at_rank(floor(col("size") / 2))


def _value_at_rank(rank: Column) -> Column:
    return F.max(when(col("smaller") <= rank, col("value")))
