"""Plans that build the source tables for the analysis charts."""

from pyspark.sql import DataFrame, SparkSession

from metermill.jobs import analysis
from metermill.operators import distributions, regression, summaries
from metermill.plans.estate import DataInput, DataStages
from metermill.sources.scratch import scratch_scope, materialize


def daily_by_energy(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return daily electricity, gas and water totals for the trend chart."""
    return summaries.daily_by_energy(DataStages.of(spark, data).totals())


def box_stats(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return box plot statistics of hourly consumption per building type."""
    return distributions.box_stats(DataStages.of(spark, data).priced())


def load_profile(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return mean consumption by hour and weekday for the heatmap."""
    return summaries.load_profile(DataStages.of(spark, data).with_weather())


def heating_fit(spark: SparkSession, data: DataInput) -> DataFrame:
    """Regress gas consumption on outdoor temperature, with points for plotting the fitted line."""
    return regression.heating_fit(DataStages.of(spark, data).with_weather())


def heating_point_cloud(spark: SparkSession, data: DataInput) -> DataFrame:
    """Count hourly gas readings per temperature and consumption bin for the heating chart."""
    return regression.heating_point_cloud(DataStages.of(spark, data).with_weather())


def rating_profile(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return the mean and spread of consumption per square metre for each rating."""
    return summaries.rating_profile(DataStages.of(spark, data).priced())


def rating_type_intervals(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return mean consumption per square metre by rating and building type, with a 95% interval."""
    return summaries.rating_type_intervals(DataStages.of(spark, data).priced())


def season_pair_sample(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return a deterministic sample of building-hour rows per season for the pair plot."""
    complete_hours_df = distributions.complete_hours(
        DataStages.of(spark, data).features()
    )
    return distributions.season_pair_sample(
        materialize(complete_hours_df, "complete-hours")
    )


def season_pair_densities(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return density estimates per energy type and season for the pair plot's diagonal."""
    return distributions.season_pair_densities(DataStages.of(spark, data).features())


def electricity_density(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return violin plot statistics of hourly electricity consumption per building type."""
    return distributions.electricity_density(DataStages.of(spark, data).features())


def top_towns_monthly(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return monthly consumption for the six highest-consuming towns."""
    return summaries.top_towns_monthly(DataStages.of(spark, data).totals())


def building_daily(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return each building's daily consumption and floor area."""
    return DataStages.of(spark, data).building_days()


def area_fit(spark: SparkSession, data: DataInput) -> DataFrame:
    """Fit a linear regression of daily building consumption on floor area."""
    return regression.area_fit(DataStages.of(spark, data).building_days())


def area_fit_band(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return the 95% confidence band for the regression of daily consumption on floor area."""
    return regression.area_fit_band(DataStages.of(spark, data).building_days())


def area_daily_histograms(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return marginal histograms of floor area and daily consumption for the floor area chart."""
    return distributions.area_daily_histograms(
        DataStages.of(spark, data).building_days()
    )


def chart_exports(spark: SparkSession, data: DataInput) -> DataFrame:
    """Write all fourteen chart tables and return their row counts."""
    stages = DataStages.of(spark, data)
    outputs = stages.scratch_outputs()
    with scratch_scope():
        enriched_df, priced_df = stages.enriched_and_priced()
        return analysis.chart_exports(enriched_df, outputs, priced_df)
