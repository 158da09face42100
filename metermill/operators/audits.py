"""Score and prioritise buildings for energy audits."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    when,
    zeroifnull,
)

from metermill.domain import BUILDING_IDENTITY_COLUMNS, ELECTRICITY, GAS, HOURS_PER_YEAR
from metermill.functions.exact import CONSUMPTION, COST, PER_M2, RATING_GAP
from metermill.functions.measures import (
    excess_over_target,
    rating_for,
    rating_to_kwh_per_m2,
)
from metermill.operators.anomalies import SPIKE_Z_THRESHOLD, MAX_RATING_GAP, add_zscore
from metermill.operators.enrichment import add_rating_gap
from metermill.operators.ordering import add_row_number
from metermill.operators.quantiles import Distribution, quantile
from metermill.sources.scratch import materialize

MAX_SPIKES = 5
HIGH_INTENSITY_QUANTILE = Fraction(9, 10)
SCORE_COLUMNS = ("spike_count", "mean_per_m2", "mean_cost", "mean_rating_gap")


def find_rating_mismatches(
    enriched: DataFrame, max_gap: float = MAX_RATING_GAP, periods_per_year: int = 1
) -> DataFrame:
    """Return buildings whose mean rating gap exceeds ``max_gap``, ranked by descending gap."""
    mismatched = (
        add_rating_gap(enriched, periods_per_year)
        .groupBy(*BUILDING_IDENTITY_COLUMNS, "rating")
        .agg(RATING_GAP.mean().alias("mean_rating_gap"))
        .filter(col("mean_rating_gap") > max_gap)
    )
    return add_row_number(mismatched, [desc("mean_rating_gap"), "building_id"])


def build_audit_scorecard(enriched: DataFrame, periods_per_year: int = 1) -> DataFrame:
    """Compute each building's spike count, intensity, cost, rating gap, flags and ``priority``.

    Priority is high for a building in the top intensity decile with more than ``MAX_SPIKES``
    spikes, medium if any of the three flags is set, and low otherwise.
    """
    scores = materialize(
        add_rating_gap(add_zscore(enriched), periods_per_year)
        .groupBy(*BUILDING_IDENTITY_COLUMNS)
        .agg(
            count_if(F.abs("zscore") > SPIKE_Z_THRESHOLD).alias("spike_count"),
            PER_M2.mean().alias("mean_per_m2"),
            COST.mean().alias("mean_cost"),
            RATING_GAP.mean().alias("mean_rating_gap"),
        ),
        "scores",
    )
    intensity_threshold = Distribution(scores, col("mean_per_m2")).summarise(
        {"limit": quantile(HIGH_INTENSITY_QUANTILE)}
    )
    flags = {
        "many_spikes": col("spike_count") > MAX_SPIKES,
        "large_gap": col("mean_rating_gap") > MAX_RATING_GAP,
        "high_intensity": col("mean_per_m2") > intensity_threshold.scalar(),
    }
    has_many_spikes, has_large_gap, has_high_intensity = map(col, flags)
    priority = (
        when(has_high_intensity & has_many_spikes, "high")
        .when(has_many_spikes | has_large_gap | has_high_intensity, "medium")
        .otherwise("low")
    )
    return scores.withColumns(
        {name: coalesce(flag, lit(False)) for name, flag in flags.items()}
    ).withColumn("priority", priority)


def build_audit_shortlist(scorecard: DataFrame) -> DataFrame:
    """Rank all flagged buildings by descending rating gap, then spike count, then intensity."""
    sort_keys = [
        *map(desc_nulls_last, ("mean_rating_gap", "spike_count", "mean_per_m2"))
    ]
    ranked = add_row_number(
        scorecard.filter(col("priority") != "low"), [*sort_keys, "building_id"]
    )
    return ranked.select(
        "building_id", "sort_position", *BUILDING_IDENTITY_COLUMNS[1:], *SCORE_COLUMNS
    )


def check_annual_ratings(
    enriched: DataFrame, max_gap: float = MAX_RATING_GAP
) -> DataFrame:
    """Compare each building's annualised electricity and gas use with its registered rating."""
    energy, rating, area, yearly_kwh_m2 = map(
        col, ("energy", "rating", "area_m2", "yearly_kwh_m2")
    )
    electricity, gas = (
        zeroifnull(CONSUMPTION.mean(energy == e)) for e in (ELECTRICITY, GAS)
    )
    rating_gap = yearly_kwh_m2 - rating_to_kwh_per_m2(rating)
    return (
        enriched.filter(energy.isin(ELECTRICITY, GAS) & (area > 0))
        .groupBy("building_id", "rating", "area_m2")
        .agg(((electricity + gas) * HOURS_PER_YEAR / area).alias("yearly_kwh_m2"))
        .select(
            "building_id",
            "rating",
            "yearly_kwh_m2",
            rating_for(yearly_kwh_m2).alias("implied_rating"),
            rating_gap.alias("rating_gap"),
            coalesce(rating_gap > max_gap, lit(False)).alias("mismatch"),
            (area * excess_over_target(yearly_kwh_m2, rating)).alias(
                "yearly_savings_kwh"
            ),
        )
    )
