"""Plans for anomaly detection, energy audit prioritization and recommended actions."""

from pyspark.sql import DataFrame, SparkSession

from metermill.jobs import analysis
from metermill.operators import actions, anomalies, audits
from metermill.plans.estate import DataInput, DataStages
from metermill.sources.scratch import scratch_scope, materialize


def anomaly_log(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return hours flagged as spikes, very low or far above their rating, and export as CSV."""
    stages = DataStages.of(spark, data)
    outputs = stages.scratch_outputs()
    with scratch_scope():
        enriched_df, priced_df = stages.enriched_and_priced()
        anomalies_df = analysis.anomaly_log(enriched_df, outputs, priced_df)
    metric_columns = ("consumption", "cost", "per_m2", "zscore", "rating_gap")
    return anomalies_df.select(
        *anomalies.ENRICHED_KEY,
        "anomaly_type",
        "building_name",
        "town",
        *metric_columns
    )


def consumption_spikes(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return hours more than three standard deviations from their building's mean."""
    return anomalies.consumption_spikes(DataStages.of(spark, data).staged_priced())


def meter_spikes(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return hours more than three standard deviations from their meter's mean."""
    return anomalies.detect_meter_spikes(DataStages.of(spark, data).staged_priced())


def under_consumption(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return hours more than two standard deviations below their building's mean."""
    return anomalies.detect_under_consumption(
        DataStages.of(spark, data).staged_priced()
    )


def closure_periods(spark: SparkSession, data: DataInput) -> DataFrame:
    """Find consecutive hours of abnormally low consumption, which may be unreported closures."""
    return anomalies.closure_periods(DataStages.of(spark, data).staged_priced())


def peer_medians(spark: SparkSession, data: DataInput) -> DataFrame:
    """Compute the exact median energy intensity per building type."""
    return anomalies.compute_peer_medians(DataStages.of(spark, data).intensities())


def peer_median_approx(spark: SparkSession, data: DataInput) -> DataFrame:
    """Compute the approximate median energy intensity per building type."""
    return anomalies.compute_peer_medians(
        DataStages.of(spark, data).intensities(), exact=False
    )


def above_peer_median(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return hours whose energy intensity exceeds three times their building type's median."""
    intensities_df = materialize(
        DataStages.of(spark, data).intensities(), "intensities"
    )
    return anomalies.filter_above_peer_median(intensities_df)


def out_of_norm_buildings(spark: SparkSession, data: DataInput) -> DataFrame:
    """Flag buildings whose typical energy intensity exceeds three times that of their type."""
    stages = DataStages.of(spark, data)
    return anomalies.flag_out_of_norm_buildings(
        stages.intensities(), stages.buildings()
    )


def clipped_meter_baselines(spark: SparkSession, data: DataInput) -> DataFrame:
    """Compute each meter's baseline level and spread, using sigma clipping to exclude spikes."""
    return anomalies.compute_sigma_clipped_baselines(
        DataStages.of(spark, data).hourly()
    )


def rating_mismatch(spark: SparkSession, data: DataInput) -> DataFrame:
    """Find buildings whose consumption per square metre far exceeds what their rating implies."""
    return audits.find_rating_mismatches(DataStages.of(spark, data).priced())


def annual_rating_check(spark: SparkSession, data: DataInput) -> DataFrame:
    """Compare each building's annual kWh per square metre to its rating, with potential savings."""
    return audits.check_annual_ratings(DataStages.of(spark, data).priced())


def audit_scorecard(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return each building's spikes, energy intensity, cost, rating gap and audit priority."""
    return audits.build_audit_scorecard(DataStages.of(spark, data).staged_priced())


def audit_shortlist(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return a ranked list of the buildings that need an energy audit."""
    return audits.build_audit_shortlist(audit_scorecard(spark, data))


def renovation_action_plan(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return immediate, short-term and renovation actions per building, most urgent first."""
    return actions.build_action_plan(DataStages.of(spark, data).staged_priced())
