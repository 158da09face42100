"""Plans that profile data quality issues in the raw exports before cleaning."""

from pyspark.sql import DataFrame, SparkSession

from metermill.domain import WEATHER_BOUNDS, WEATHER_MEASURES
from metermill.jobs import preparation
from metermill.operators import profiling
from metermill.operators.frames import tagged_union
from metermill.plans.estate import DataInput, DataStages


def audit_raw_readings(spark: SparkSession, data: DataInput) -> DataFrame:
    """Count the meter export's rows per defect type and write the counts as a report."""
    stages = DataStages.of(spark, data)
    return preparation.audit_raw_readings(stages.readings(), stages.scratch_outputs())


def source_schema_profile(spark: SparkSession, data: DataInput) -> DataFrame:
    """Profile the schema of both exports, including the values that prevent type casting."""
    stages = DataStages.of(spark, data)
    return _union_exports(
        profiling.text_column_profile(stages.readings()),
        profiling.text_column_profile(stages.observations()),
    )


def timestamp_format_counts(spark: SparkSession, data: DataInput) -> DataFrame:
    """Count the occurrences of each timestamp format in each export."""
    stages = DataStages.of(spark, data)
    return _union_exports(
        profiling.time_format_counts(stages.readings()),
        profiling.time_format_counts(stages.observations(), padded=False),
    )


def non_numeric_tokens(spark: SparkSession, data: DataInput) -> DataFrame:
    """Find non-numeric tokens in the consumption and temperature columns."""
    stages = DataStages.of(spark, data)
    tables_by_column = {
        "consumption": stages.readings(),
        "temperature_c": stages.observations(),
    }
    tokens_by_column = {
        name: profiling.non_numeric_tokens(raw_df, name)
        for name, raw_df in tables_by_column.items()
    }
    return tagged_union(tokens_by_column, "column_name")


def decimal_commas(spark: SparkSession, data: DataInput) -> DataFrame:
    """Report how often each raw measure has a decimal comma, which a plain cast cannot parse."""
    stages = DataStages.of(spark, data)
    return _union_exports(
        profiling.decimal_commas(stages.readings(), ["consumption"]),
        profiling.decimal_commas(stages.observations(), WEATHER_MEASURES),
    )


def range_violations(spark: SparkSession, data: DataInput) -> DataFrame:
    """Report physically impossible raw values per energy type and weather measure."""
    stages = DataStages.of(spark, data)
    return _union_exports(
        profiling.consumption_violations(stages.readings()),
        profiling.measure_violations(stages.observations(), WEATHER_BOUNDS),
    )


def raw_energy_stats(spark: SparkSession, data: DataInput) -> DataFrame:
    """Summarize raw consumption per energy type, including outliers, with the exact median."""
    return profiling.raw_energy_stats(DataStages.of(spark, data).readings())


def raw_profile_approx(spark: SparkSession, data: DataInput) -> DataFrame:
    """Build a fast monthly profile of the meter export using approximate aggregations."""
    return profiling.approximate_profile(DataStages.of(spark, data).readings())


def reading_counts(spark: SparkSession, data: DataInput) -> DataFrame:
    """Rank buildings by their number of raw readings."""
    stages = DataStages.of(spark, data)
    return profiling.reading_counts(stages.readings(), stages.buildings())


def weather_describe(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return summary statistics for raw temperature and humidity, including out-of-range values."""
    observations_df = DataStages.of(spark, data).observations()
    return profiling.describe_text_columns(
        observations_df, ["temperature_c", "humidity_pct"]
    )


def _union_exports(readings: DataFrame, weather: DataFrame) -> DataFrame:
    return tagged_union(
        {"meter_readings": readings, "weather_observations": weather}, "table_name"
    )
