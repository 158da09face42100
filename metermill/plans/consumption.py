"""Plans that aggregate consumption and cost by building, town and period."""

from pyspark.sql import DataFrame, SparkSession

from metermill.jobs import analysis
from metermill.operators import costs, readings, summaries
from metermill.plans.estate import DataInput, DataStages

TOP_TEN_TOTALS_SQL = f"""
    WITH largest AS (
        SELECT * FROM {analysis.TOTALS_VIEW}
        ORDER BY total_consumption DESC, town NULLS LAST, building_type NULLS LAST, energy, unit
        LIMIT 10
    )
    SELECT row_number() OVER (
        ORDER BY total_consumption DESC, town NULLS LAST, building_type NULLS LAST, energy, unit
    ) AS sort_position, *
    FROM largest
"""


def town_type_totals(spark: SparkSession, data: DataInput) -> DataFrame:
    """Write consumption totals by town, building type and energy type, and register a SQL view."""
    stages = DataStages.of(spark, data)
    return analysis.town_type_totals(
        stages.hourly(), stages.buildings(), stages.scratch_outputs()
    )


def top_totals_sql(spark: SparkSession, data: DataInput) -> DataFrame:
    """Query the town totals view with Spark SQL for the ten largest totals."""
    town_type_totals(spark, data)
    return spark.sql(TOP_TEN_TOTALS_SQL)


def segment_stats(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return mean and total consumption and total cost per energy type, building type and town."""
    return summaries.segment_stats(DataStages.of(spark, data).totals())


def building_totals(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return each building's total consumption over the whole period."""
    return summaries.building_totals(DataStages.of(spark, data).totals())


def extreme_consumers(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return the top ten and bottom ten buildings by consumption."""
    return summaries.extreme_consumers(DataStages.of(spark, data).totals())


def rating_totals(spark: SparkSession, data: DataInput) -> DataFrame:
    """Break down total consumption by energy rating."""
    return summaries.rating_totals(DataStages.of(spark, data).totals())


def rating_comparison(spark: SparkSession, data: DataInput) -> DataFrame:
    """Compare actual and theoretical consumption per square metre for each rating."""
    return summaries.rating_comparison(DataStages.of(spark, data).priced())


def monthly_trend(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return total monthly consumption across all buildings."""
    return summaries.monthly_trend(DataStages.of(spark, data).totals())


def town_monthly(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return monthly consumption per town."""
    return summaries.town_monthly(DataStages.of(spark, data).totals())


def town_energy_monthly(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return monthly consumption per town, energy type and unit, including unpriced readings."""
    stages = DataStages.of(spark, data)
    return readings.town_energy_monthly(stages.clean_readings(), stages.buildings())


def seasonal_means(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return mean hourly consumption per season."""
    return summaries.seasonal_means(DataStages.of(spark, data).with_weather())


def descriptive_exports(spark: SparkSession, data: DataInput) -> DataFrame:
    """Export six summaries as CSV and return their row counts and control totals."""
    stages = DataStages.of(spark, data)
    return analysis.descriptive_exports(stages.priced(), stages.scratch_outputs())


def cost_rollup(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return each building's daily, monthly, yearly and total cost, plus the grand total."""
    return costs.cost_rollup(DataStages.of(spark, data).totals())


def town_comparison(spark: SparkSession, data: DataInput) -> DataFrame:
    """Rank towns by cost and by consumption per square metre."""
    return costs.town_comparison(DataStages.of(spark, data).priced())


def off_hours_use(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return each meter's night and weekend consumption and cost."""
    return costs.off_hours_use(DataStages.of(spark, data).priced())
