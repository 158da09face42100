"""Row-level expressions for range checks, energy ratings, heating demand and labels."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, greatest, least, lit, when

from metermill.domain import HEATING_BASE_C, RATING_SCALE, Bounds


def clip(value: Column, bounds: Bounds) -> Column:
    """Clamp ``value`` to ``bounds``, preserving nulls."""
    low, high = bounds
    return when(value < low, low).when(value > high, high).otherwise(value)


def null_outside(value: Column, bounds: Bounds) -> Column:
    """Replace values outside ``bounds`` with null."""
    return when(value.between(*bounds), value)


def heating_degrees(temperature: Column, base: float = HEATING_BASE_C) -> Column:
    """Return the number of degrees below ``base``, or 0 if the temperature is above it."""
    return clip(base - temperature, Bounds(0.0))


def rating_to_kwh_per_m2(rating: Column) -> Column:
    """Map a rating to its upper bound in kWh per square metre, or null for an unknown rating."""
    return coalesce(
        *(
            when(rating == letter, float(value))
            for letter, value in RATING_SCALE.items()
        )
    )


def rating_for(yearly_kwh_m2: Column) -> Column:
    """Return the best rating whose upper bound covers the consumption, defaulting to the worst."""
    *better_ratings, worst_rating = RATING_SCALE
    candidates = (
        when(yearly_kwh_m2 <= RATING_SCALE[letter], letter) for letter in better_ratings
    )
    return coalesce(*candidates, lit(worst_rating))


def excess_over_target(
    consumption_per_m2: Column, rating: Column, target: str = "C"
) -> Column:
    """Return consumption per square metre above the stricter of ``target`` and ``rating``.

    The result is 0 if the threshold is met or consumption is null.
    """
    threshold = least(rating_to_kwh_per_m2(rating), lit(float(RATING_SCALE[target])))
    return greatest(consumption_per_m2 - threshold, lit(0.0))


def building_label(building_id: Column, name: Column, town: Column) -> Column:
    """Format a ``name (town)`` chart label, using the id for a null name and ``?`` for a null town."""
    return concat(
        coalesce(name, building_id), lit(" ("), coalesce(town, lit("?")), lit(")")
    )
