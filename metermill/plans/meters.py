"""Plans that clean the meter export and merge late-arriving data into the hourly store."""

from pyspark.sql import DataFrame, SparkSession

from metermill.jobs import preparation
from metermill.jobs.hourly_store import HourlyStore
from metermill.operators import quality, readings, runs
from metermill.plans.estate import DataInput, DataStages


def parse_readings(spark: SparkSession, data: DataInput) -> DataFrame:
    """Parse the timestamp and value of each raw reading, and add its rejection reason, if any."""
    return readings.parse_readings(DataStages.of(spark, data).readings())


def clean_readings(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return valid readings, deduplicated by building, timestamp and energy type."""
    return DataStages.of(spark, data).clean_readings()


def clean_reading_checks(spark: SparkSession, data: DataInput) -> DataFrame:
    """Run the quality checks that cleaned readings must pass before aggregation and publishing."""
    return quality.check_clean_readings(DataStages.of(spark, data).clean_readings())


def cleaning_funnel(spark: SparkSession, data: DataInput) -> DataFrame:
    """Count raw readings by outcome: rejected (by reason), dropped as duplicates, or kept."""
    return readings.cleaning_funnel(
        readings.aggregate_raw_readings(DataStages.of(spark, data).readings())
    )


def duplicate_reading_keys(spark: SparkSession, data: DataInput) -> DataFrame:
    """Find duplicate reading keys and flag those with conflicting values."""
    return readings.duplicate_reading_keys(DataStages.of(spark, data).readings())


def date_order_impact(spark: SparkSession, data: DataInput) -> DataFrame:
    """Measure how monthly figures change when slash dates are parsed in the meters' date order."""
    return readings.date_order_impact(DataStages.of(spark, data).readings())


def hourly_store(spark: SparkSession, data: DataInput) -> DataFrame:
    """Validate hourly means, write them partitioned by date and energy type, and read them back."""
    stages = DataStages.of(spark, data)
    return preparation.build_hourly_store(stages.readings(), stages.scratch_outputs())


def daily_means(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return mean consumption per meter and day."""
    return readings.daily_means(DataStages.of(spark, data).clean_readings())


def monthly_stats(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return each meter's monthly mean, minimum, maximum and reading count, with its town."""
    stages = DataStages.of(spark, data)
    return readings.monthly_stats(stages.clean_readings(), stages.buildings())


def meter_outages(spark: SparkSession, data: DataInput) -> DataFrame:
    """Find the periods in which a meter has no valid readings."""
    return runs.meter_outages(DataStages.of(spark, data).hourly())


def estimate_missing_readings(spark: SparkSession, data: DataInput) -> DataFrame:
    """Impute gaps of up to a week in each meter's hourly series, then write and read it back."""
    stages = DataStages.of(spark, data)
    outputs = stages.scratch_outputs()
    return preparation.estimate_missing_hours(
        stages.hourly(), stages.buildings(), outputs
    )


def unknown_buildings(spark: SparkSession, data: DataInput) -> DataFrame:
    """Find building IDs that have readings but are missing from the buildings table."""
    stages = DataStages.of(spark, data)
    return quality.unknown_buildings(stages.hourly(), stages.buildings())


def ingest_reading_csv(spark: SparkSession, data: DataInput) -> DataFrame:
    """Write valid records, quarantine the rest, and return every input line with its status."""
    stages = DataStages.of(spark, data)
    return preparation.ingest_delivery(stages.late_lines(), stages.scratch_outputs())


def merge_late_readings(spark: SparkSession, data: DataInput) -> DataFrame:
    """Merge late-arriving readings into a newly built hourly store and return the changed rows."""
    stages = DataStages.of(spark, data)
    outputs = stages.scratch_outputs()
    HourlyStore(outputs.hourly_store).build(stages.readings())
    return preparation.merge_delivery(stages.late_lines(), outputs)
