"""Jobs that publish summaries, anomalies, chart tables, the dashboard and the forecast."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from metermill.functions.exact import FixedPoint
from metermill.jobs.concurrency import run_concurrently
from metermill.jobs.outputs import OutputPaths
from metermill.operators import (
    anomalies,
    correlation,
    dashboard,
    distributions,
    forecasting,
    quality,
    regression,
    summaries,
)
from metermill.operators.enrichment import (
    build_building_hour_features,
    aggregate_meter_days,
)
from metermill.operators.frames import create_small_df, tagged_union
from metermill.sources.csv_files import write_csv
from metermill.sources.parquet_files import write_parquet
from metermill.sources.scratch import scratch_scope, materialize

log = logging.getLogger(__name__)

TOTALS_VIEW = "town_type_totals"


@scratch_scope()
def town_type_totals(
    hourly: DataFrame, buildings: DataFrame, outputs: OutputPaths
) -> DataFrame:
    """Write consumption by town, building type and energy, and register it as ``TOTALS_VIEW``."""
    meter_totals = materialize(summaries.meter_totals(hourly), "meter-totals")
    orphan_id_count = (
        quality.orphans(meter_totals, buildings)
        .select("building_id")
        .distinct()
        .count()
    )
    log.info("%d building ids with readings are not in the register", orphan_id_count)
    totals = write_parquet(
        summaries.town_type_totals(meter_totals, buildings), outputs.town_type_totals
    )
    totals.createOrReplaceTempView(TOTALS_VIEW)
    return totals


@scratch_scope()
def descriptive_exports(enriched: DataFrame, outputs: OutputPaths) -> DataFrame:
    """Export six summaries as CSV and return each written table's row count and control total."""
    meter_days = materialize(aggregate_meter_days(enriched), "meter-days")
    ranked_consumers = summaries.extreme_consumers(meter_days)
    side = col("side")
    exports = {
        "segment_stats": (summaries.segment_stats(meter_days), "total_cost"),
        "top_consumers": (ranked_consumers.filter(side == "top"), "total_consumption"),
        "bottom_consumers": (
            ranked_consumers.filter(side == "bottom"),
            "total_consumption",
        ),
        "rating_totals": (summaries.rating_totals(meter_days), "total_consumption"),
        "monthly_trend": (summaries.monthly_trend(meter_days), "total_consumption"),
        "rating_comparison": (summaries.rating_comparison(meter_days), "mean_per_m2"),
    }

    def export_summary(name: str, df: DataFrame, control_column: str) -> DataFrame:
        return write_csv(df, outputs.summaries / f"{name}.csv").agg(
            count("*").alias("row_count"),
            FixedPoint(control_column, 2).sum_or_zero().alias("control_total"),
        )

    actions = {
        name: partial(export_summary, name, *args) for name, args in exports.items()
    }
    return tagged_union(run_concurrently(enriched.sparkSession, actions), "export_name")


def correlation_matrix(features: DataFrame, outputs: OutputPaths) -> DataFrame:
    """Export the correlation matrix as a square CSV table and return it in long format."""
    matrix = materialize(correlation.correlation_matrix(features), "matrix")
    write_csv(correlation.as_square(matrix), outputs.correlation_matrix)
    return matrix


@scratch_scope()
def anomaly_log(
    enriched: DataFrame, outputs: OutputPaths, priced: DataFrame | None = None
) -> DataFrame:
    """Export all anomalous hours as CSV, with their enriched columns and anomaly scores."""
    return write_csv(
        anomalies.anomaly_log(enriched, priced=priced), outputs.anomalies, gzip=True
    )


@scratch_scope()
def chart_exports(
    enriched: DataFrame, outputs: OutputPaths, priced: DataFrame | None = None
) -> DataFrame:
    """Write the source table for each chart and return the row counts of the written tables.

    If ``priced`` (the same rows without weather columns) is given, it is used for the daily sums.
    """
    spark = enriched.sparkSession
    input_actions = {
        "features": lambda: materialize(
            build_building_hour_features(enriched), "features"
        ),
        "meters": lambda: materialize(
            aggregate_meter_days(enriched if priced is None else priced), "meter-days"
        ),
        "tallies": lambda: summaries.materialize_hourly_aggregates(enriched),
    }
    features, meter_days, (by_value, by_time) = run_concurrently(
        spark, input_actions
    ).values()
    building_days = materialize(summaries.building_daily(meter_days), "building-days")
    season_values = distributions.season_values(features)
    compute_densities = partial(
        distributions.season_pair_densities, values=season_values
    )
    sample_pairs = partial(distributions.season_pair_sample, values=season_values)
    tables = {
        "season_pair_densities": (compute_densities, features),
        "electricity_density": (distributions.electricity_density, features),
        "area_daily_histograms": (distributions.area_daily_histograms, building_days),
        "box_stats": (partial(distributions.box_stats, copies=col("hours")), by_value),
        "correlation_matrix": (correlation.correlation_matrix, features),
        "season_pair_sample": (sample_pairs, features),
        "daily_by_energy": (summaries.daily_by_energy, meter_days),
        "load_profile": (partial(summaries.load_profile, counted_by="hours"), by_time),
        "heating_fit": (regression.heating_fit, enriched),
        "rating_profile": (summaries.rating_profile, meter_days),
        "rating_type_intervals": (summaries.rating_type_intervals, meter_days),
        "top_towns_monthly": (summaries.top_towns_monthly, meter_days),
        "building_daily": (lambda df: df, building_days),
        "area_fit": (regression.area_fit, building_days),
    }

    def export_table(
        name: str, transform: Callable[[DataFrame], DataFrame], source_df: DataFrame
    ) -> int:
        return write_parquet(
            transform(source_df), outputs.charts / f"{name}.parquet"
        ).count()

    actions = {
        name: partial(export_table, name, *args) for name, args in tables.items()
    }
    row_counts = run_concurrently(spark, actions)
    return create_small_df(
        spark, row_counts.items(), "table_name string, row_count bigint"
    )


@scratch_scope()
def executive_dashboard(enriched: DataFrame, outputs: OutputPaths) -> DataFrame:
    """Write the metrics for all six dashboard panels as a single table."""
    return write_parquet(dashboard.dashboard_panels(enriched), outputs.dashboard)


@scratch_scope()
def daily_forecast(enriched: DataFrame, outputs: OutputPaths) -> DataFrame:
    """Write the forecast for the held-out months and log the model and baseline errors."""
    forecast = write_parquet(forecasting.forecast_daily_use(enriched), outputs.forecast)
    for row in forecasting.compute_forecast_errors(forecast).collect():
        log.info("Held-out mean absolute error: %s", row.asDict())
    return forecast
