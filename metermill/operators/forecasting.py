"""Forecast each meter's daily consumption and evaluate it on a holdout of the most recent months.

The model is multiplicative: the meter's training mean times one factor per entry in ``FACTORS``.
Factors are fitted sequentially, each on the residual of the previous ones. Each fit is a single
aggregation over meter-days, so one job trains all meters, and meters with little history use the
weather and calendar effects pooled across their peers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    least,
    lit,
    month,
    rint,
    try_divide,
    weekday,
    when,
)

from metermill.functions.exact import CONSUMPTION
from metermill.functions.measures import heating_degrees
from metermill.operators.frames import filter_not_null
from metermill.operators.lookups import attach
from metermill.operators.periods import latest_date, months_before
from metermill.operators.readings import METER_KEY
from metermill.sources.scratch import materialize

# Grouping keys of each factor, in fitting order.
FACTORS = {
    "weather": ("energy", "cold_band"),
    "calendar": ("energy", "building_type", "weekday"),
    "metered-hours": ("energy", "daytime_band"),
    "own-level": ("building_id", "energy"),
    "own-calendar": ("building_id", "energy", "weekday"),
}

_DEGREES_PER_BAND = 2
_DAYTIME_HOURS = (7, 18)
_DAYTIME_BANDS = 4
# Weight, in hours, of the prior that shrinks every factor towards 1.
_PRIOR_WEIGHT_HOURS = 24.0
# Cap a training day at this multiple of its expected consumption to limit the effect of spikes.
_MAX_OBSERVED_RATIO = 4.0


def forecast_daily_use(enriched: DataFrame, held_out_months: int = 6) -> DataFrame:
    """Return ``actual``, ``baseline`` and ``predicted`` mean hourly use per held-out meter-day.

    The baseline is the meter's mean over its training days; meters with no training data are
    dropped. Held-out consumption is masked before fitting to prevent leakage.
    """
    meter_days = _build_training_frame(enriched, held_out_months).withColumn(
        "predicted", col("baseline")
    )
    adjusted_prediction = col("predicted") * coalesce("factor", lit(1.0))
    for keys in FACTORS.values():
        meter_days = attach(meter_days, _fit_factor(meter_days, keys), keys)
        meter_days = meter_days.withColumn("predicted", adjusted_prediction).drop(
            "factor"
        )
    return meter_days.filter(col("known_use").isNull()).select(
        *METER_KEY, "reading_date", "actual", "baseline", "predicted"
    )


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute the holdout mean absolute error of the model and the baseline per energy type."""
    model_mae, baseline_mae = (
        avg(F.abs(col(name) - col("actual"))) for name in ("predicted", "baseline")
    )
    return forecast.groupBy("energy").agg(
        count("*").alias("meter_days"),
        model_mae.alias("model_error"),
        baseline_mae.alias("baseline_error"),
        try_divide(model_mae, baseline_mae).alias("error_ratio"),
    )


def _build_training_frame(enriched: DataFrame, held_out_months: int) -> DataFrame:
    """Build features per meter-day. ``known_use`` is null for held-out days."""
    date = col("reading_date")
    daytime_fraction = avg(col("hour_of_day").between(*_DAYTIME_HOURS).cast("int"))
    # Round heating degrees to whole hundredths so that their means do not depend on row order.
    mean_heating_degrees = rint(avg(rint(heating_degrees(col("temperature_c")) * 100)))
    meter_days = materialize(
        enriched.groupBy(*METER_KEY, "reading_date", "building_type")
        .agg(
            CONSUMPTION.mean().alias("actual"),
            count("*").alias("hours"),
            rint(daytime_fraction * _DAYTIME_BANDS).cast("int").alias("daytime_band"),
            mean_heating_degrees.alias("cold"),
        )
        .withColumns({"weekday": weekday(date), "month": month(date)}),
        "meter-days",
    )
    is_training = date < months_before(latest_date(meter_days), held_out_months)
    meter_days = meter_days.withColumn("known_use", when(is_training, col("actual")))
    training = filter_not_null(meter_days, ["known_use"])
    baselines = training.groupBy(*METER_KEY).agg(
        avg(col("known_use").cast("decimal(25,18)")).cast("double").alias("baseline")
    )
    # Impute missing weather with that day's mean across meters, or else the month's training mean.
    weather_fallbacks = (
        meter_days.groupBy("reading_date", "month")
        .agg(avg("cold").alias("elsewhere"))
        .join(
            training.groupBy("month").agg(avg("cold").alias("usual")), "month", "left"
        )
        .select("reading_date", coalesce("elsewhere", "usual").alias("stand_in"))
    )
    cold_band = ceil(coalesce("cold", "stand_in") / (100 * _DEGREES_PER_BAND))
    return materialize(
        attach(meter_days, weather_fallbacks, ["reading_date"])
        .withColumn("cold_band", cold_band)
        .drop("cold", "stand_in", "month")
        .join(baselines, list(METER_KEY)),
        "forecast-features",
    )


def _fit_factor(meter_days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the observed-to-expected ratio per key, normalising each meter by its baseline."""
    expected = col("predicted")
    observed = least("known_use", _MAX_OBSERVED_RATIO * expected)

    def sum_with_prior(consumption):
        relative_hours = col("hours") * try_divide(consumption, "baseline")
        return F.sum(rint(relative_hours * 1000)) / 1000 + _PRIOR_WEIGHT_HOURS

    training = filter_not_null(meter_days, ["known_use"])
    return training.groupBy(*keys).agg(
        (sum_with_prior(observed) / sum_with_prior(expected)).alias("factor")
    )
