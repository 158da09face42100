"""Join hourly use to buildings, tariffs and weather, and derive cost and ratios.

Rows that need weather are shuffled to it while they are narrow, knowing only their town, and gain
their other columns afterwards. For that the register is broadcast while its size allows; the
weather never has to be. Neither has a hot key to fear: hourly rows are bounded per building by the
calendar, and a large town's rows are spread over its days.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, rint

from metermill.domain import (
    BUILDING_IDENTITY_COLUMNS,
    BUILDING_ATTRIBUTE_COLUMNS,
    ELECTRICITY,
    ENERGY_COLUMNS,
    GAS,
    CONTINUOUS_MEASURES,
    WEATHER_MEASURES,
)
from metermill.functions.calendar import make_hour_timestamp, month_start
from metermill.functions.exact import CONSUMPTION, COST, PER_M2
from metermill.functions.measures import rating_to_kwh_per_m2
from metermill.operators import reading_days
from metermill.operators.lookups import attach, broadcast_if_small

TOWN_DAY_KEY = ("town", "reading_date")

# A broadcast register spares every hourly row a shuffle, so it may be larger than other lookups.
_REGISTER_BROADCAST_FACTOR = 8
_BLOCK_ROWS = 250_000

# The columns of the enriched table, in order, with their meaning.
ENRICHED_COLUMNS = {
    "building_id": "Key of the building in the register",
    "energy": "What the meter measures",
    "unit": "Unit of the consumption, as the meter gave it",
    "ts_hour": "Start of the hour, on the local wall clock",
    "reading_date": "Day of the hour",
    "hour_of_day": "Hour, from 0 to 23",
    "consumption": "Mean of the hour's clean readings",
    "building_name": "Name of the building",
    "building_type": "What the building is used for",
    "town": "Town of the building",
    "area_m2": "Floor area in square metres",
    "year_built": "Year of construction",
    "rating": "Registered energy rating, from A (best) to G",
    "occupants": "Mean number of occupants",
    "temperature_c": "Outdoor temperature in degrees Celsius",
    "humidity_pct": "Relative humidity in percent",
    "radiation_wm2": "Solar radiation in watts per square metre",
    "wind_kmh": "Wind speed in kilometres per hour",
    "precipitation_mm": "Rain since the station's last report, in millimetres",
    "season": "Season of the hour; null without a weather report",
    "day_of_week": "Weekday with Monday as 0; null without a weather report",
    "valid_from": "First day of the tariff applied",
    "valid_to": "Last day of the tariff applied",
    "unit_price": "Price in euros per unit",
    "cost": "Consumption times unit price, in euros",
    "per_occupant": "Consumption per occupant",
    "per_m2": "Consumption per square metre",
    "performance_index": "Energy performance index: consumption per square metre",
    "type_deviation": "Consumption minus the mean of the building type",
}


def join_buildings(
    rows: DataFrame,
    buildings: DataFrame,
    columns: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Add the given register columns, by default all. A left join keeps unknown buildings."""
    register = buildings.select("building_id", *columns) if columns else buildings
    return rows.join(register, "building_id", how)


def add_town(rows: DataFrame, buildings: DataFrame) -> DataFrame:
    """Add just the town; ``price_readings`` adds the rest. Unknown buildings are left out."""
    towns = buildings.select("building_id", "town").distinct()
    return join_buildings(rows, broadcast_if_small(towns, _REGISTER_BROADCAST_FACTOR))


def repartition_by_town_and_day(rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """Shuffle once for ``join_weather`` and for all groupings by town, building and hour or day."""
    return (
        rows.repartition(tasks, *TOWN_DAY_KEY)
        if tasks
        else rows.repartition(*TOWN_DAY_KEY)
    )


def join_tariffs(rows: DataFrame, tariffs: DataFrame, how: str = "inner") -> DataFrame:
    """Pair each row with every tariff of its energy that covers its date, both ends included."""
    periods = broadcast_if_small(tariffs).withColumnRenamed("energy", "tariff_energy")
    same_energy = col("energy") == col("tariff_energy")
    covered = col("reading_date").between(col("valid_from"), col("valid_to"))
    return rows.join(periods, same_energy & covered, how).drop("tariff_energy")


def join_weather(
    rows: DataFrame, weather: DataFrame, also_on: Sequence[str] = ()
) -> DataFrame:
    """Add the weather, season and weekday of each row's town and hour; null where there is none."""
    keys = [*TOWN_DAY_KEY, "ts_hour", *also_on]
    dated = weather.withColumn("reading_date", col("ts_hour").cast("date"))
    return rows.join(
        dated.select(*keys, *WEATHER_MEASURES, "season", "day_of_week"), keys, "left"
    )


def price_readings(
    hourly: DataFrame, buildings: DataFrame, tariffs: DataFrame, *, by_day: bool = False
) -> DataFrame:
    """The rows of the enriched table, without the weather and ``type_deviation`` columns.

    Hours of unknown buildings and hours that no tariff covers are left out. Most analyses need
    nothing more than this. Hourly means that come ``by_day`` look up their building and tariff
    once per meter day, and only then become a row each.
    """
    per_m2 = CONSUMPTION.per(col("area_m2"), 3)
    matched = join_tariffs(_join_building_attributes(hourly, buildings), tariffs)
    return (reading_days.explode_hours(matched) if by_day else matched).withColumns(
        {
            "ts_hour": make_hour_timestamp(col("reading_date"), col("hour_of_day")),
            "cost": _cost(),
            "per_occupant": CONSUMPTION.per(col("occupants"), 3),
            "per_m2": per_m2,
            "performance_index": per_m2,
        }
    )


def price_meter_days(
    hourly: DataFrame, buildings: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """The priced ``hours``, use and cost of each meter and day, with the register's columns.

    For questions about totals only. The register then meets one row per day instead of 24.
    """
    priced = join_tariffs(hourly, tariffs).withColumn("cost", _cost())
    days = priced.groupBy("building_id", "energy", "reading_date").agg(
        *_daily_aggregates()
    )
    return join_buildings(days, buildings)


def aggregate_meter_days(rows: DataFrame) -> DataFrame:
    """Enriched rows summed per meter and day; rows that are such sums already stay as they are.

    Besides ``hours``, ``consumption`` and ``cost``, a day has the sum of ``per_m2``, with its count
    and its sum of squared units. Totals, means and spreads of the hours follow exactly from these.
    """
    if "hours" in rows.columns:
        return rows
    units = PER_M2.units().cast("long")
    return rows.groupBy(
        *BUILDING_IDENTITY_COLUMNS, "rating", "area_m2", "energy", "reading_date"
    ).agg(
        *_daily_aggregates(),
        PER_M2.sum().alias("per_m2"),
        count("per_m2").alias("per_m2_hours"),
        F.sum(units * units).alias("per_m2_squares"),
    )


def compute_type_means(priced: DataFrame) -> DataFrame:
    """The mean consumption of each building type, to three decimals."""
    return priced.groupBy("building_type").agg(
        CONSUMPTION.rounded_mean(3).alias("type_mean")
    )


def matches_type_means(enriched: DataFrame, means: DataFrame) -> bool:
    """Whether every ``type_deviation`` was taken from these ``type_means``; looked up now."""
    used = enriched.select(
        "building_type", _consumption_minus(col("type_deviation"))
    ).distinct()
    return used.subtract(means).isEmpty()


def enrich(
    hourly: DataFrame,
    buildings: DataFrame,
    weather: DataFrame,
    tariffs: DataFrame,
    means: DataFrame | None = None,
    *,
    by_month: bool = False,
) -> DataFrame:
    """The table that all analyses read, with the columns of ``ENRICHED_COLUMNS``.

    Unless the ``type_means`` are given, ``hourly`` is read twice, first for those. With
    ``by_month`` it is also counted, and each task ends up with few months, ready to be stored.
    """
    hours = add_town(hourly, buildings)
    if means is None:
        means = compute_type_means(price_readings(hours, buildings, tariffs))
    if by_month:
        hours, weather = _copartition_by_month_block(hours, weather)
    else:
        hours = repartition_by_town_and_day(hours)
    priced = attach(price_readings(hours, buildings, tariffs), means, ["building_type"])
    return (
        join_weather(priced, weather, also_on=["block"] if by_month else [])
        .withColumn("type_deviation", _consumption_minus(col("type_mean")))
        .select(*ENRICHED_COLUMNS)
    )


def compute_energy_intensity(hourly: DataFrame, buildings: DataFrame) -> DataFrame:
    """Hourly electricity and gas of buildings with a floor area, with kWh per square metre."""
    return join_buildings(
        hourly.filter(col("energy").isin(ELECTRICITY, GAS)),
        buildings.filter(col("area_m2") != 0),
        ["building_type", "town", "area_m2"],
    ).withColumn("intensity", CONSUMPTION.per(col("area_m2"), 3, half_up=True))


def add_rating_gap(enriched: DataFrame, periods_per_year: int = 1) -> DataFrame:
    """Add ``rating_gap``: use per square metre minus what the building's rating stands for.

    By default one hour is held against the scale. With 8760 periods the hour stands for a year.
    """
    allowed = rating_to_kwh_per_m2(col("rating")) * PER_M2.scale
    gap = (PER_M2.units() * periods_per_year - allowed) / PER_M2.scale
    return enriched.withColumn("rating_gap", gap)


def pivot_energies(rows: DataFrame, index: Sequence[str]) -> DataFrame:
    """One row per value of ``index`` with the mean consumption of each energy in its own column."""
    means = (
        CONSUMPTION.mean(col("energy") == energy).alias(name)
        for name, energy in ENERGY_COLUMNS.items()
    )
    return rows.groupBy(*index).agg(*means)


def build_building_hour_features(
    rows: DataFrame, weather: DataFrame | None = None
) -> DataFrame:
    """One row per building and hour: the three energies side by side, weather and traits.

    ``rows`` are enriched rows, or priced rows if ``weather`` is given. That is then joined after
    the energies have been merged, to a third as many rows.
    """
    conditions = (*CONTINUOUS_MEASURES, "season")
    traits = ("building_type", *BUILDING_ATTRIBUTE_COLUMNS)
    # Town and date follow from building and hour. Naming them lets this step run without a
    # shuffle on rows that the hourly means or the weather join have already partitioned.
    index = ("building_id", "ts_hour", "town", "reading_date", *traits)
    if weather is None:
        # Stored energies lie in separate files, so merging before the shuffle only widens rows.
        hours = pivot_energies(repartition_by_town_and_day(rows), (*index, *conditions))
    else:
        hours = join_weather(pivot_energies(rows, index), weather)
    return hours.select("building_id", "ts_hour", *ENERGY_COLUMNS, *conditions, *traits)


def _copartition_by_month_block(
    hours: DataFrame, weather: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Both tables dealt alike by ``block``, a share of one month's town days that fits a task."""
    months = hours.groupBy(month_start(col("reading_date"))).count()
    total, largest = months.agg(F.sum("count"), F.max("count")).first()
    lanes = math.ceil((largest or 1) / _BLOCK_ROWS)
    cores = hours.sparkSession.sparkContext.defaultParallelism
    tasks = max(cores, math.ceil((total or 1) / _BLOCK_ROWS))

    def dealt(rows: DataFrame, day: Column) -> DataFrame:
        block = F.hash(month_start(day), pmod(F.hash("town", day), lit(lanes)))
        return rows.withColumn("block", block).repartition(tasks, "block")

    return dealt(hours, col("reading_date")), dealt(
        weather, col("ts_hour").cast("date")
    )


def _join_building_attributes(rows: DataFrame, buildings: DataFrame) -> DataFrame:
    if "town" not in rows.columns:
        return join_buildings(rows, buildings)
    names = {"building_id": "listed_id", "town": "listed_town"}
    register = broadcast_if_small(
        buildings, _REGISTER_BROADCAST_FACTOR
    ).withColumnsRenamed(names)
    same_id = col("building_id") == col("listed_id")
    same_town = col("town").eqNullSafe(col("listed_town"))
    return rows.join(register, same_id & same_town).drop(*names.values())


def _cost() -> Column:
    return CONSUMPTION.times(col("unit_price"), COST.places)


def _daily_aggregates() -> list[Column]:
    sums = (measure.sum().alias(measure.name) for measure in (CONSUMPTION, COST))
    return [count("*").alias("hours"), *sums]


def _consumption_minus(amount: Column) -> Column:
    # Consumption is an even number of thousandths, so rounding a mean first changes no tie.
    return rint((col("consumption") - amount) * 1000) / 1000
