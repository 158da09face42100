"""Consumption totals and means by location, building, rating and time.

Functions that need neither hour nor weather columns also accept the output of
``aggregate_meter_days`` as ``enriched``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    grouping,
    sqrt,
    try_divide,
    when,
)

from metermill.domain import (
    BUILDING_IDENTITY_COLUMNS,
    ENERGY_COLUMNS,
    RATING_SCALE,
    WEEKDAYS,
)
from metermill.functions.calendar import month_start
from metermill.functions.exact import CONSUMPTION, COST, PER_M2, FixedPoint
from metermill.functions.measures import rating_to_kwh_per_m2
from metermill.functions.moments import Moments
from metermill.functions.statistics import Z_CRITICAL_95
from metermill.operators.enrichment import join_buildings, aggregate_meter_days
from metermill.operators.frames import create_small_df, tagged_union, filter_not_null
from metermill.operators.ordering import add_row_number_single_partition, top_k
from metermill.sources.scratch import materialize

_TOTAL_CONSUMPTION = FixedPoint("total_consumption", CONSUMPTION.places)


def totals_by(df: DataFrame, *keys) -> DataFrame:
    """Compute the exact ``total_consumption`` of each group. Units are not converted."""
    return df.groupBy(*keys).agg(CONSUMPTION.sum().alias(_TOTAL_CONSUMPTION.name))


def meter_totals(hourly_df: DataFrame) -> DataFrame:
    """Sum consumption per building, energy and unit over the whole period."""
    return totals_by(hourly_df, "building_id", "energy", "unit")


def town_type_totals(meter_totals_df: DataFrame, buildings_df: DataFrame) -> DataFrame:
    """Sum consumption and count metered buildings per town, building type, energy and unit.

    Unmatched buildings are grouped under a null town and type. Starting from ``meter_totals``
    shrinks the join and avoids a distinct count.
    """
    return (
        join_buildings(
            meter_totals_df, buildings_df, ["town", "building_type"], how="left"
        )
        .groupBy("town", "building_type", "energy", "unit")
        .agg(
            count("*").alias("building_count"),
            _TOTAL_CONSUMPTION.sum().alias(_TOTAL_CONSUMPTION.name),
        )
    )


def segment_stats(enriched: DataFrame) -> DataFrame:
    """Compute mean and total consumption and total cost per energy, building type and town."""
    segments = aggregate_meter_days(enriched).groupBy("energy", "building_type", "town")
    return segments.agg(
        CONSUMPTION.rounded_mean(2, counted_by="hours").alias("mean_consumption"),
        CONSUMPTION.sum().alias("total_consumption"),
        COST.rounded_sum(2).alias("total_cost"),
    )


def building_totals(enriched: DataFrame) -> DataFrame:
    """Sum consumption per building over the whole period."""
    return totals_by(enriched, *BUILDING_IDENTITY_COLUMNS)


def extreme_consumers(enriched: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` largest (``top``) and smallest (``bottom``) consumers, each ranked descending."""
    totals_df = building_totals(enriched)
    descending_order = [desc(_TOTAL_CONSUMPTION.name), asc("building_id")]
    bottom_df = totals_df.orderBy(
        asc(_TOTAL_CONSUMPTION.name), desc("building_id")
    ).limit(k)
    dfs_by_side = {
        "top": top_k(totals_df, k, descending_order),
        "bottom": add_row_number_single_partition(bottom_df, descending_order),
    }
    return tagged_union(dfs_by_side, "side").select(
        "side", "sort_position", *totals_df.columns
    )


def building_daily(enriched: DataFrame) -> DataFrame:
    """Sum consumption per building and day, with floor area. Partial days are not extrapolated."""
    return totals_by(
        enriched,
        "building_id",
        "reading_date",
        *BUILDING_IDENTITY_COLUMNS[1:],
        "area_m2"
    )


def monthly_trend(enriched: DataFrame) -> DataFrame:
    """Sum consumption across all buildings per calendar month."""
    return totals_by(enriched, month_start(col("reading_date")).alias("month_start"))


def town_monthly(enriched: DataFrame) -> DataFrame:
    """Sum consumption per town and calendar month."""
    return totals_by(
        enriched, "town", month_start(col("reading_date")).alias("month_start")
    )


def top_towns_monthly(enriched: DataFrame, k: int = 6) -> DataFrame:
    """Return the monthly totals of the ``k`` towns with the highest overall consumption."""
    monthly_df = town_monthly(enriched)
    town_totals_df = monthly_df.groupBy("town").agg(
        _TOTAL_CONSUMPTION.sum().alias("overall")
    )
    top_towns_df = top_k(town_totals_df, k, [desc("overall"), "town"], "town_position")
    top_monthly_df = monthly_df.join(broadcast(top_towns_df), "town")
    return top_monthly_df.select(
        "town", "month_start", "town_position", _TOTAL_CONSUMPTION.name
    )


def daily_by_energy(enriched: DataFrame) -> DataFrame:
    """Sum daily consumption, pivoted by energy; null on days with no rows for that energy."""
    return enriched.groupBy("reading_date").agg(
        *(
            CONSUMPTION.sum(col("energy") == energy).alias(name)
            for name, energy in ENERGY_COLUMNS.items()
        )
    )


def seasonal_means(enriched: DataFrame) -> DataFrame:
    """Compute mean hourly consumption per season, over rows with matching weather data."""
    return (
        filter_not_null(enriched, ["season"])
        .groupBy("season")
        .agg(
            count("*").alias("row_count"),
            CONSUMPTION.rounded_mean(2).alias("mean_consumption"),
        )
    )


def materialize_hourly_aggregates(enriched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Eagerly materialize two aggregates of the enriched rows in a single pass.

    The first has one row per building type and ``consumption`` value. The second sums
    ``consumption`` per hour of day and weekday. In both, ``hours`` is the input row count.
    """
    value_keys = ["building_type", "value"]
    time_keys = ["hour_of_day", "day_of_week"]
    aggregated_df = (
        enriched.withColumn("value", col("consumption"))
        .groupingSets([value_keys, time_keys], *value_keys, *time_keys)
        .agg(
            count("*").alias("hours"),
            CONSUMPTION.sum().alias("consumption"),
            (grouping("value") == 0).alias("by_value"),
        )
    )
    materialized_df = materialize(aggregated_df, "hour-tallies")
    value = col("value").alias("consumption")
    return (
        materialized_df.filter("by_value").select("building_type", value, "hours"),
        materialized_df.filter("NOT by_value").select(
            *time_keys, "consumption", "hours"
        ),
    )


def load_profile(enriched: DataFrame, counted_by: str | None = None) -> DataFrame:
    """Compute mean consumption per hour, pivoted by weekday, over rows with matching weather data.

    For pre-aggregated input, ``counted_by`` names the column holding each row's hour count.
    """

    def mean_if(condition: Column) -> Column:
        if counted_by is None:
            return CONSUMPTION.mean(condition)
        hour_count = F.sum(when(condition, col(counted_by)))
        return try_divide(
            F.sum(CONSUMPTION.units(condition)), hour_count * CONSUMPTION.scale
        )

    weekday_means = (
        mean_if(col("day_of_week") == index).alias(name)
        for index, name in enumerate(WEEKDAYS)
    )
    return (
        filter_not_null(enriched, ["day_of_week"])
        .groupBy("hour_of_day")
        .agg(*weekday_means)
    )


def rating_totals(enriched: DataFrame) -> DataFrame:
    """Sum consumption per rating and rank the totals in descending order."""
    return add_row_number_single_partition(
        totals_by(enriched, "rating"), [desc(_TOTAL_CONSUMPTION.name), "rating"]
    )


def rating_comparison(enriched: DataFrame) -> DataFrame:
    """Compare each rating's mean hourly consumption per square metre with its theoretical value."""
    return (
        aggregate_meter_days(enriched)
        .groupBy("rating")
        .agg(PER_M2.rounded_mean(2, counted_by="per_m2_hours").alias("mean_per_m2"))
        .withColumn("theoretical_per_m2", rating_to_kwh_per_m2(col("rating")))
    )


def rating_profile(enriched: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of consumption per square metre by rating.

    All ratings from A to G are included, even those with no rows.
    """
    return (
        all_ratings(enriched.sparkSession)
        .join(_per_m2_moments(enriched, "rating"), "rating", "left")
        .fillna({"row_count": 0})
    )


def rating_type_intervals(enriched: DataFrame) -> DataFrame:
    """Compute mean consumption per square metre by rating and building type.

    Each mean comes with a 95% confidence interval based on the normal approximation.
    """
    mean = col("mean_per_m2")
    margin = Z_CRITICAL_95 * col("stddev_per_m2") / sqrt("row_count")
    return (
        _per_m2_moments(enriched, "rating", "building_type")
        .withColumns({"interval_low": mean - margin, "interval_high": mean + margin})
        .drop("stddev_per_m2")
    )


def all_ratings(spark: SparkSession) -> DataFrame:
    """Return one row per ``rating`` in the scale, for reports that must list every rating."""
    return create_small_df(spark, zip(RATING_SCALE), "rating string")


def _per_m2_moments(enriched: DataFrame, *keys: str) -> DataFrame:
    moments = Moments(col("moments"), PER_M2)
    return (
        aggregate_meter_days(enriched)
        .filter(col("rating").isin(*RATING_SCALE) & (col("per_m2_hours") > 0))
        .groupBy(*keys)
        .agg(
            F.sum("per_m2_hours").alias("row_count"),
            Moments.of_sums(PER_M2, "per_m2_hours", "per_m2_squares").alias("moments"),
        )
        .withColumns({"mean_per_m2": moments.mean, "stddev_per_m2": moments.stddev})
        .drop("moments")
    )
