"""Detect anomalous hourly consumption relative to a building's history, peers or energy rating."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    percentile_approx,
    rint,
    size,
    stddev_samp,
    when,
)

from metermill.domain import BUILDING_IDENTITY_COLUMNS, ENERGY_COLUMNS
from metermill.functions.exact import CONSUMPTION, INTENSITY
from metermill.functions.moments import Moments
from metermill.functions.statistics import has_variance
from metermill.operators import quantiles
from metermill.operators.enrichment import add_rating_gap, join_buildings
from metermill.operators.frames import with_pushdown_barrier, named_struct
from metermill.operators.lookups import attach
from metermill.operators.profiling import QUANTILE_SKETCH_ACCURACY
from metermill.operators.quantiles import Distribution
from metermill.operators.readings import HOURLY_KEY, METER_KEY
from metermill.operators.runs import find_consecutive_hour_runs
from metermill.sources.scratch import materialize

# Z-score thresholds for spikes, anomaly log entries and under-consumption.
SPIKE_Z_THRESHOLD = 3.0
LOGGED_Z_THRESHOLD = 2.0
LOW_Z_THRESHOLD = -2.0
# Maximum consumption per square metre by which a building may exceed its rating.
MAX_RATING_GAP = 50.0

ENRICHED_KEY = ("building_id", "energy", "unit", "ts_hour", "valid_from")


def add_zscore(
    enriched: DataFrame,
    by: Sequence[str] = ("building_id",),
    *,
    priced: DataFrame | None = None,
) -> DataFrame:
    """Add ``zscore``, ``building_mean`` and ``building_stddev`` columns.

    By default all energy types of a building are pooled; include ``energy`` in ``by`` to score each
    meter separately. ``enriched`` is scanned twice, first for the moments, to avoid buffering whole
    groups. If ``priced`` (the same rows without weather) is given, the moments are computed from it.
    """
    source = enriched if priced is None else priced
    moments = source.groupBy(*by).agg(Moments.of(CONSUMPTION).alias("moments"))
    stats = Moments(col("moments"), CONSUMPTION)
    score_cols = {
        "building_mean": stats.mean,
        "building_stddev": stats.stddev,
        "zscore": stats.zscore,
    }
    return attach(enriched, moments, by).withColumns(score_cols).drop("moments")


def consumption_spikes(
    enriched: DataFrame, z_threshold: float = SPIKE_Z_THRESHOLD
) -> DataFrame:
    """Return hours whose absolute per-building z-score exceeds ``z_threshold``."""
    return _compute_hourly_zscores(enriched).filter(F.abs("zscore") > z_threshold)


def detect_meter_spikes(
    enriched: DataFrame, z_threshold: float = SPIKE_Z_THRESHOLD
) -> DataFrame:
    """Return hours whose absolute per-meter z-score exceeds ``z_threshold``.

    Pooling a building's energy types can mask a water leak, as gas values may be 100 times larger.
    """
    renames = {"building_mean": "meter_mean", "building_stddev": "meter_stddev"}
    return (
        _compute_hourly_zscores(enriched, METER_KEY)
        .filter(F.abs("zscore") > z_threshold)
        .withColumnsRenamed(renames)
    )


def detect_under_consumption(
    enriched: DataFrame, z_threshold: float = LOW_Z_THRESHOLD
) -> DataFrame:
    """Return hours whose per-building z-score is below ``z_threshold``."""
    return _compute_hourly_zscores(enriched).filter(col("zscore") < z_threshold)


def closure_periods(
    enriched: DataFrame, z_threshold: float = LOW_Z_THRESHOLD
) -> DataFrame:
    """Return each building's runs of consecutive hours with a z-score below ``z_threshold``."""
    low_hours = add_zscore(enriched).filter(col("zscore") < z_threshold)
    return find_consecutive_hour_runs(low_hours, ["building_id"], lowest=["zscore"])


def anomaly_log(
    enriched: DataFrame,
    z_threshold: float = LOGGED_Z_THRESHOLD,
    max_gap: float = MAX_RATING_GAP,
    periods_per_year: int = 1,
    *,
    priced: DataFrame | None = None,
) -> DataFrame:
    """Return anomalous enriched rows with their scores, one row per matching ``anomaly_type``.

    ``pic_conso`` is an absolute z-score above ``z_threshold``, ``sous_conso`` is a z-score below
    ``-z_threshold``, and ``ecart_dpe`` is consumption per square metre more than ``max_gap`` above
    the rating. See ``add_zscore`` for ``priced``.
    """
    conditions = {
        "pic_conso": F.abs("zscore") > z_threshold,
        "sous_conso": col("zscore") < -z_threshold,
        "ecart_dpe": col("rating_gap") > max_gap,
    }
    labels = array(*(when(condition, label) for label, condition in conditions.items()))
    return (
        add_rating_gap(add_zscore(enriched, priced=priced), periods_per_year)
        .select(
            *enriched.columns,
            "zscore",
            "rating_gap",
            explode(labels).alias("anomaly_type"),
        )
        .filter(col("anomaly_type").isNotNull())
    )


def compute_peer_medians(intensities: DataFrame, *, exact: bool = True) -> DataFrame:
    """Compute the lower median intensity per building type, exactly or within 0.01% rank error."""
    if exact:
        return Distribution(
            intensities, col("intensity"), by=["building_type"]
        ).summarise(
            {
                "row_count": quantiles.size(),
                "median_intensity": quantiles.lower_median(),
            }
        )
    return intensities.groupBy("building_type").agg(
        count("*").alias("row_count"),
        percentile_approx("intensity", 0.5, QUANTILE_SKETCH_ACCURACY).alias(
            "median_intensity"
        ),
    )


def filter_above_peer_median(intensities: DataFrame, factor: float = 3.0) -> DataFrame:
    """Return hours whose intensity exceeds ``factor`` times the median of their building type.

    ``intensities`` is scanned twice, first to compute the medians.
    """
    metric_cols = ("consumption", "intensity", "median_intensity")
    threshold = factor * rint(col("median_intensity") * INTENSITY.scale)
    return (
        attach(intensities, compute_peer_medians(intensities), ["building_type"])
        .filter(INTENSITY.units() > threshold)
        .select(*HOURLY_KEY, "building_type", "town", *metric_cols)
    )


def flag_out_of_norm_buildings(
    intensities: DataFrame, buildings: DataFrame, factor: float = 3.0
) -> DataFrame:
    """Compare each building's median intensity per energy type with its building type's median.

    A building is ``out_of_norm`` if any of its medians exceeds ``factor`` times the peer median.
    ``intensities`` is scanned once to build per-meter value counts, bounded by the number of hours.
    """
    peer_keys = ["building_type", "energy"]
    value = col("value")
    hours = col("hours")
    norm = col("norm")
    counts = intensities.groupBy(
        "building_id", *peer_keys, INTENSITY.units().alias("value")
    )
    counts = materialize(counts.agg(count("*").alias("hours")), "intensity-counts")
    peer_medians = Distribution(counts, value, peer_keys, hours).summarise(
        {"norm": quantiles.lower_median()}
    )
    meter_window = Window.partitionBy(*METER_KEY)
    in_upper_half = 2 * F.sum(hours).over(meter_window.orderBy(value)) >= F.sum(
        hours
    ).over(meter_window)

    medians, is_out_of_norm = {}, lit(False)
    for name in ("electricity", "gas"):
        matches_energy = col("energy") == ENERGY_COLUMNS[name]
        building_median = F.min(when(matches_energy & col("upper_half"), value))
        peer_median = F.max(when(matches_energy, norm))
        medians |= {f"{name}_intensity": building_median, f"{name}_median": peer_median}
        is_out_of_norm |= coalesce(building_median > factor * peer_median, lit(False))
    aggregates = {
        "row_count": F.sum(hours),
        "above_rows": F.sum(when(value > factor * norm, hours).otherwise(0)),
        **{name: median / INTENSITY.scale for name, median in medians.items()},
        "out_of_norm": is_out_of_norm,
    }
    building_stats = (
        attach(counts, peer_medians, peer_keys)
        .withColumn("upper_half", in_upper_half)
        .groupBy("building_id")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    return join_buildings(building_stats, buildings).select(
        *BUILDING_IDENTITY_COLUMNS, *aggregates
    )


def compute_alert_thresholds(
    clean: DataFrame, z_threshold: float = SPIKE_Z_THRESHOLD
) -> DataFrame:
    """Compute ``mean + z_threshold * stddev`` per meter, excluding meters with no variance."""
    value = col("consumption")
    alert_limit = when(
        has_variance(value), avg(value) + z_threshold * stddev_samp(value)
    )
    return (
        clean.groupBy(*METER_KEY)
        .agg(alert_limit.alias("alert_limit"))
        .dropna(subset=["alert_limit"])
    )


def compute_sigma_clipped_baselines(
    hourly: DataFrame, z_threshold: float = SPIKE_Z_THRESHOLD, max_passes: int = 10
) -> DataFrame:
    """Compute each meter's mean and standard deviation after iterative sigma clipping.

    A meter's values are collected into one array, bounded by the number of hours. Each pass
    subtracts the outliers from the exact sums. Once a pass removes nothing, the meter has
    converged and its remaining passes are skipped.
    """

    def build_state(values: Column, sums: Column, rounds: Column) -> Column:
        stats = Moments(Moments.of_terms(*(sums[i] for i in range(4))), CONSUMPTION)
        # Use slightly tighter bounds so that clear inliers can skip the exact z-score.
        half_width = 0.999 * z_threshold * stats.stddev
        low, high = (
            (stats.mean + sign * half_width) * CONSUMPTION.scale for sign in (-1, 1)
        )
        fields = {"sums": sums, "moments": stats.struct, "low": low, "high": high}
        return named_struct({"values": values, "rounds": rounds, **fields})

    def clip_outliers(state: Column, pass_index: Column) -> Column:
        def is_outlier(value: Column) -> Column:
            exceeds_threshold = (
                F.abs(Moments(state["moments"], CONSUMPTION).zscore_of(value))
                > z_threshold
            )
            return (
                ~value.between(state["low"], state["high"]) & exceeds_threshold
            ).eqNullSafe(True)

        def subtract_terms(sums: Column, value: Column) -> Column:
            return array(
                *(sums[i] - term for i, term in enumerate(Moments.terms(value)))
            )

        def finish_pass(sums: Column) -> Column:
            inliers = F.filter(state["values"], lambda value: ~is_outlier(value))
            removed_outliers = sums[0] < state["sums"][0]
            return when(
                removed_outliers, build_state(inliers, sums, state["rounds"] + 1)
            ).otherwise(state)

        next_state = aggregate(
            F.filter(state["values"], is_outlier),
            state["sums"],
            subtract_terms,
            finish_pass,
        )
        return when(state["rounds"] == pass_index, next_state).otherwise(state)

    units = CONSUMPTION.units()
    meters = hourly.groupBy(*METER_KEY).agg(
        count("*").alias("row_count"),
        collect_list(units).alias("values"),
        array(*map(F.sum, Moments.terms(units))).alias("sums"),
    )
    pass_indices = lit(list(range(max_passes))).cast("array<int>")
    final_state = aggregate(
        pass_indices, build_state(col("values"), col("sums"), lit(0)), clip_outliers
    )
    baseline = Moments(col("last.moments"), CONSUMPTION)
    return meters.select("*", with_pushdown_barrier({"last": final_state})).select(
        *METER_KEY,
        "row_count",
        (col("row_count") - size("values") + size("last.values")).alias("kept_rows"),
        col("last.rounds").alias("rounds_used"),
        baseline.mean.alias("baseline_mean"),
        baseline.stddev.alias("baseline_stddev"),
    )


def _compute_hourly_zscores(
    enriched: DataFrame, by: Sequence[str] = ("building_id",)
) -> DataFrame:
    return add_zscore(enriched.select(*ENRICHED_KEY, "consumption"), by)
