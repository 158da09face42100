"""Exact fixed-point arithmetic implemented with doubles for speed.

Consumption and cost have a fixed number of decimal places, so they can be scaled to integer units
(hundredths, thousandths). Integers add exactly in doubles, in any order, and a single IEEE
division of two integers produces a rounding tie only if the true quotient is one. Sums, ties and
rounding are therefore independent of partitioning, and no ``BigDecimal`` is allocated per row.
Totals are accumulated in two doubles, exact up to 2**65 units and 2**42 rows, and are rounded once
at the end.
"""

from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    col,
    floor,
    lit,
    rint,
    signum,
    try_divide,
    when,
)

_CARRY_BASE = 2.0**12


def divide_half_even(
    numerator: Column, denominator: Column | int, places: int
) -> Column:
    """Divide two integers with half-even rounding; return null for a zero denominator."""
    scale = float(10**places)
    return rint(try_divide(numerator * scale, lit(denominator))) / scale


def percent(part: Column, total: Column, places: int = 2) -> Column:
    """Return ``part`` as a percentage of ``total`` (both integers), rounded half to even."""
    return divide_half_even(part * 100.0, total, places)


def mean_half_up(value: Column, *, over: WindowSpec | None = None) -> Column:
    """Average readings by their printed decimal values, rounding half up to two places.

    Works as an aggregate or, with ``over``, as a window function. The sums are longs, large enough
    for a month of per-second readings of up to 10,000 each.
    """
    aggregates = [*map(F.sum, split_decimals(value)), F.count(value)]
    return mean_from_split_sums(
        *(agg.over(over) if over else agg for agg in aggregates)
    )


def split_decimals(value: Column) -> tuple[Column, Column]:
    """Split a reading into two integers: the value to eight decimal places, and the next twelve.

    The expensive decimal cast only runs for the rare readings with more than eight places.
    """
    high = rint(value * 1e8).cast("long")
    remainder = value.cast("decimal(26,20)") * 10**8 - high.cast("decimal(14,0)")
    low = when(high / 1e8 == value, 0).otherwise(
        (remainder.cast("decimal(13,12)") * 10**12).cast("long")
    )
    return high, low


def mean_from_split_sums(high_sum: Column, low_sum: Column, count: Column) -> Column:
    """Compute the mean from summed ``split_decimals`` parts, rounded half up to two places."""
    total = high_sum + floor(low_sum / 1e12)
    divisor = count * 10**6
    return call_function("div", total * 2 + divisor, divisor * 2) / 100.0


def _exact_sum(units: Column) -> Column:
    high = rint(units / _CARRY_BASE) * _CARRY_BASE
    return F.sum(high) + F.sum(units - high)


@dataclass(frozen=True)
class FixedPoint:
    """A double column known to have at most ``places`` decimal places."""

    name: str
    places: int

    @property
    def scale(self) -> float:
        """The scale factor, ``10**places``."""
        return float(10**self.places)

    def units(self, where: Column | None = None) -> Column:
        """Return the value scaled to integer units, or null in rows that fail ``where``."""
        units = rint(col(self.name) * self.scale)
        return units if where is None else when(where, units)

    def sum(self, where: Column | None = None) -> Column:
        """Aggregate to the exact sum, or null if there are no values."""
        return _exact_sum(self.units(where)) / self.scale

    def sum_or_zero(self, where: Column | None = None) -> Column:
        """Aggregate to the exact sum, or 0 if there are no values."""
        return coalesce(self.sum(where), lit(0.0))

    def mean(
        self, where: Column | None = None, *, counted_by: str | None = None
    ) -> Column:
        """Aggregate to the double nearest the exact mean, so that equal means compare equal.

        For pre-aggregated sums, ``counted_by`` names the column holding each row's value count.
        """
        units = self.units(where)
        count = F.sum(counted_by) if counted_by else F.count(units)
        return try_divide(_exact_sum(units), count * self.scale)

    def rounded_sum(self, places: int) -> Column:
        """Aggregate to the exact sum, rounded half to even."""
        return self._rounded(_exact_sum(self.units()), lit(1), places)

    def rounded_mean(self, places: int, *, counted_by: str | None = None) -> Column:
        """Aggregate to the exact mean, rounded half to even. See ``mean`` for ``counted_by``."""
        count = F.sum(counted_by) if counted_by else F.count(self.name)
        return self._rounded(_exact_sum(self.units()), count, places)

    def per(self, divisor: Column, places: int, *, half_up: bool = False) -> Column:
        """Divide the value by an integer and round; return null for a zero divisor."""
        return self._rounded(self.units(), divisor, places, half_up=half_up)

    def times(self, factor: Column, places: int) -> Column:
        """Multiply by the printed decimal value of ``factor``, rounding half to even.

        Factors with more than six decimal places, and very large products, fall back to
        Spark's slower decimal arithmetic.
        """
        scaled_factor = rint(factor * 1e6)
        product = self.units() * scaled_factor
        fits_in_double = (scaled_factor / 1e6 == factor) & (F.abs(product) < 2.0**52)
        value = col(self.name).cast(f"decimal({5 + self.places},{self.places})")
        fallback = bround(value * factor.cast("decimal(30,20)"), places).cast("double")
        return when(fits_in_double, self._rounded(product, lit(1e6), places)).otherwise(
            fallback
        )

    def _rounded(
        self, units: Column, divisor: Column, places: int, *, half_up: bool = False
    ) -> Column:
        shift = places - self.places
        quotient = try_divide(
            units * 10.0 ** max(shift, 0), divisor * 10.0 ** max(-shift, 0)
        )
        rounded = (
            signum(quotient) * floor(F.abs(quotient) + 0.5)
            if half_up
            else rint(quotient)
        )
        return rounded / float(10**places)


# Fixed-point columns of the hourly and enriched tables.
CONSUMPTION = FixedPoint("consumption", 2)
COST = FixedPoint("cost", 3)
PER_M2 = FixedPoint("per_m2", 3)
INTENSITY = FixedPoint("intensity", 3)
RATING_GAP = FixedPoint("rating_gap", 3)
