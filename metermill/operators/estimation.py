"""Impute meter outages from each meter's own history so missing readings do not lower totals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lead,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
)

from metermill.domain import ENERGY_COLUMNS
from metermill.functions.calendar import from_epoch_hour, to_epoch_hour
from metermill.functions.exact import CONSUMPTION
from metermill.operators.readings import METER_KEY

_DAY, _WEEK = 24, 168


def impute_gaps(
    hourly: DataFrame, buildings: DataFrame, max_gap_hours: int = _WEEK
) -> DataFrame:
    """Return each meter's measured and imputed hours, with each value's source in ``basis``.

    Gaps of up to ``max_gap_hours`` are filled for known energy types of registered buildings. The
    imputed value is the mean of the measurements at the same hour of the week within four weeks,
    falling back to the same hour of the day within six days, then to the two ends of the gap.

    A building's rows are bounded by the number of hours, so all steps share one shuffle by building.
    """
    hour, measured = col("hour"), col("measured")
    epoch_hour = to_epoch_hour(col("reading_date"), col("hour_of_day")).alias("hour")
    registered_buildings = buildings.select(
        "building_id", lit(True).alias("registered")
    ).distinct()
    meter_window = Window.partitionBy(*METER_KEY).orderBy(hour)
    next_hour = lead(hour).over(meter_window)
    is_fillable = col("registered") & col("energy").isin(*ENERGY_COLUMNS.values())
    fill_until = when(
        is_fillable & (next_hour - hour - 1 <= max_gap_hours), next_hour - 1
    ).otherwise(hour)
    gap_cols = {
        "until": fill_until,
        "gap_ends": (measured + lead(measured).over(meter_window)) / 2,
    }
    series = (
        hourly.repartition("building_id")
        .groupBy(*METER_KEY, epoch_hour)
        .agg(CONSUMPTION.mean().alias("measured"))
        .join(registered_buildings, "building_id", "left")
        .withColumns(gap_cols)
        .select("*", posexplode(sequence(hour, "until")).alias("step", "any_hour"))
        .withColumns(
            {"hour": col("any_hour"), "measured": when(col("step") == 0, measured)}
        )
        .withColumns(
            {
                "same_weekday": _seasonal_mean(_WEEK, 4),
                "same_hour": _seasonal_mean(_DAY, 6),
            }
        )
    )
    basis_cols = ("measured", "same_weekday", "same_hour", "gap_ends")
    return series.select(
        *METER_KEY,
        from_epoch_hour(hour).alias("ts_hour"),
        coalesce(*basis_cols).alias("consumption"),
        coalesce(*(when(col(basis).isNotNull(), basis) for basis in basis_cols)).alias(
            "basis"
        ),
    )


def _seasonal_mean(period: int, num_periods: int) -> Column:
    """Average the measurements at the same phase within ``num_periods`` periods of each row."""
    phase_window = Window.partitionBy(*METER_KEY, pmod("hour", lit(period))).orderBy(
        "hour"
    )
    return avg("measured").over(
        phase_window.rangeBetween(-num_periods * period, num_periods * period)
    )
