"""Plans that load, clean and gap-fill weather station observations."""

from pyspark.sql import DataFrame, SparkSession

from metermill.jobs import preparation
from metermill.operators import quality, weather
from metermill.operators.frames import tagged_union
from metermill.plans.estate import DataInput, DataStages
from metermill.sources import csv_files
from metermill.sources.scratch import create_scratch_folder


def load_weather_csv(spark: SparkSession, data: DataInput) -> DataFrame:
    """Export the observations as CSV and read them back with numeric measure columns."""
    csv_dir = create_scratch_folder(spark, "weather-export") / "reports.csv"
    csv_files.write_csv(DataStages.of(spark, data).observations(), csv_dir)
    return csv_files.load_weather_csv(csv_dir)


def clean_weather(spark: SparkSession, data: DataInput) -> DataFrame:
    """Write one row per town and hour as CSV, with missing values filled, and read it back."""
    stages = DataStages.of(spark, data)
    return preparation.clean_weather(stages.observations(), stages.scratch_outputs())


def weather_repairs(spark: SparkSession, data: DataInput) -> DataFrame:
    """Count the rows that cleaning drops and the values it corrects, fills or leaves null."""
    return weather.repair_counts(DataStages.of(spark, data).observations())


def resample_weather(spark: SparkSession, data: DataInput) -> DataFrame:
    """Resample observations of any frequency to hourly means and precipitation totals."""
    return weather.resample_weather(DataStages.of(spark, data).observations())


def weather_gap_fill(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return the cleaned weather with the missing hours of short outages interpolated."""
    return weather.interpolate_short_outages(DataStages.of(spark, data).clean_weather())


def weather_completeness(spark: SparkSession, data: DataInput) -> DataFrame:
    """Report the completeness of each weather column before and after cleaning."""
    stages = DataStages.of(spark, data)
    raw_stats_df, clean_stats_df = map(
        quality.completeness, (stages.observations(), stages.clean_weather())
    )
    return tagged_union({"raw": raw_stats_df, "clean": clean_stats_df}, "stage")
