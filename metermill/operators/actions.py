"""Build a prioritised action plan from per-building metrics."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_if,
    desc,
    format_string,
    inline,
    least,
    lit,
    size,
    try_divide,
    when,
)

from metermill.domain import BUILDING_IDENTITY_COLUMNS, ELECTRICITY, GAS, HOURS_PER_YEAR
from metermill.functions.calendar import is_off_hours
from metermill.functions.exact import CONSUMPTION, COST
from metermill.functions.measures import excess_over_target, rating_to_kwh_per_m2
from metermill.operators.anomalies import (
    LOW_Z_THRESHOLD,
    SPIKE_Z_THRESHOLD,
    MAX_RATING_GAP,
    add_zscore,
)
from metermill.operators.audits import MAX_SPIKES
from metermill.operators.frames import named_struct
from metermill.operators.ordering import add_row_number
from metermill.operators.readings import METER_KEY

PRIORITIES = ("high", "medium", "low")
POOR_RATINGS = ("E", "F", "G")

# A registered floor area below this is a placeholder and is not used for per-square-metre metrics.
MIN_PLAUSIBLE_AREA_M2 = 10
# Maximum hours of abnormally low consumption before a meter check is recommended.
MAX_LOW_HOURS = 24
# Target hourly consumption during off-hours, as a fraction of that during opening hours.
TARGET_IDLE_SHARE = 0.5
# Minimum saving, as a fraction of a building's yearly cost, to recommend an operational change.
MIN_SAVING_SHARE = 0.05


class _Rule(NamedTuple):
    horizon: str
    action: str
    applies: Column
    reason: Column
    yearly_saving: Column | None = None


def build_action_plan(enriched_df: DataFrame) -> DataFrame:
    """Return one row per building and recommended action, with its reason and saving, if known.

    A building's ``priority`` is high if it has repeated spikes and consumes far more than its
    rating allows, medium if it only overconsumes or needs any immediate action, and low otherwise.
    A building that matches no rule gets the single action ``keep_monitoring``. ``sort_position``
    orders by priority, then by descending yearly cost, and within a building from immediate actions
    to renovation. Amounts are in euros per year, extrapolated from the metered hours. Savings from
    different horizons overlap and are not additive.
    """
    exceeds_rating = col("rating_gap") > MAX_RATING_GAP
    has_frequent_spikes = col("spikes") > MAX_SPIKES
    rules = _build_rules(exceeds_rating, has_frequent_spikes)
    actions = array_compact(
        array(*(_rule_to_action(step_no, rule) for step_no, rule in enumerate(rules)))
    )
    default_rule = _Rule(
        "none", "keep_monitoring", lit(True), lit("no indicator stands out")
    )
    has_actions = size("steps") > 0
    has_immediate_action = array_contains("steps.horizon", "immediate")
    priority_index = (
        when(exceeds_rating & has_frequent_spikes, 0)
        .when(exceeds_rating | has_immediate_action, 1)
        .otherwise(2)
    )
    actions_df = (
        _compute_building_metrics(enriched_df)
        .withColumn("steps", actions)
        .select(
            *BUILDING_IDENTITY_COLUMNS,
            "rating",
            "yearly_cost",
            priority_index.alias("urgency"),
            inline(
                when(has_actions, col("steps")).otherwise(
                    array(_rule_to_action(0, default_rule))
                )
            ),
        )
    )
    return add_row_number(
        actions_df, ["urgency", desc("yearly_cost"), "building_id", "step_no"]
    ).select(
        "sort_position",
        *BUILDING_IDENTITY_COLUMNS,
        "rating",
        lit(list(PRIORITIES))[col("urgency")].alias("priority"),
        "horizon",
        "action",
        "reason",
        "yearly_cost",
        "yearly_saving",
    )


def _build_rules(exceeds_rating: Column, has_frequent_spikes: Column) -> list[_Rule]:
    rating = col("rating")
    yearly_kwh_m2 = col("yearly_kwh_m2")
    rating_gap = col("rating_gap")
    min_saving = MIN_SAVING_SHARE * col("yearly_cost")

    def estimate_saving(kwh_m2: Column) -> Column:
        return col("kwh_cost") * try_divide(kwh_m2, yearly_kwh_m2)

    return [
        _Rule(
            "immediate",
            "inspect_equipment",
            has_frequent_spikes,
            format_string("%d hours far above their meter's usual level", "spikes"),
            col("spike_cost"),
        ),
        _Rule(
            "immediate",
            "check_meters",
            col("low_hours") > MAX_LOW_HOURS,
            format_string(
                "%d suspiciously low hours: a fault or a closure", "low_hours"
            ),
        ),
        _Rule(
            "immediate",
            "measure_floor_area",
            col("area_m2") < MIN_PLAUSIBLE_AREA_M2,
            format_string("the register gives %d m2", "area_m2"),
        ),
        _Rule(
            "short_term",
            "adjust_heating_hours",
            col("idle_gas_cost") > min_saving,
            lit("gas use stays high at night and on weekends"),
            col("idle_gas_cost"),
        ),
        _Rule(
            "short_term",
            "cut_standby_use",
            col("idle_electricity_cost") > min_saving,
            lit("electricity use stays high at night and on weekends"),
            col("idle_electricity_cost"),
        ),
        _Rule(
            "renovation",
            "modernise_equipment",
            exceeds_rating,
            format_string(
                "%.0f kWh/m2 a year more than rating %s allows", rating_gap, rating
            ),
            estimate_saving(rating_gap),
        ),
        _Rule(
            "renovation",
            "insulate",
            rating.isin(*POOR_RATINGS),
            format_string("rated %s", rating),
            estimate_saving(
                excess_over_target(
                    least(yearly_kwh_m2, rating_to_kwh_per_m2(rating)), rating
                )
            ),
        ),
    ]


def _rule_to_action(step_no: int, rule: _Rule) -> Column:
    fields = {
        "step_no": step_no,
        "horizon": rule.horizon,
        "action": rule.action,
        "reason": rule.reason,
        "yearly_saving": F.round(lit(rule.yearly_saving).cast("double"), 2),
    }
    return when(rule.applies, named_struct(fields))


def _compute_building_metrics(enriched_df: DataFrame) -> DataFrame:
    """Aggregate to one row per building. Z-scores are per meter, so gas cannot mask a water leak."""
    building_cols = (*BUILDING_IDENTITY_COLUMNS, "rating", "area_m2")
    energy = col("energy")
    is_spike = col("zscore") > SPIKE_Z_THRESHOLD
    is_idle = is_off_hours(col("reading_date"), col("hour_of_day"))
    annual_factor = HOURS_PER_YEAR / count("*")
    spike_excess = when(is_spike, col("consumption") - col("building_mean")) * col(
        "unit_price"
    )
    idle_excess = COST.sum(is_idle) - TARGET_IDLE_SHARE * COST.mean(
        ~is_idle
    ) * count_if(is_idle)
    meter_metrics_df = (
        add_zscore(enriched_df, by=METER_KEY)
        .groupBy(*building_cols, "energy")
        .agg(
            count_if(is_spike).alias("spikes"),
            count_if(col("zscore") < LOW_Z_THRESHOLD).alias("low_hours"),
            (CONSUMPTION.sum() * annual_factor).alias("use"),
            (COST.sum() * annual_factor).alias("cost"),
            (F.sum(spike_excess) * annual_factor).alias("spike_cost"),
            (idle_excess * annual_factor).alias("idle_cost"),
        )
    )

    def sum_for_energy(col_name: str, *energy_types: str) -> Column:
        return F.sum(when(energy.isin(*energy_types), col(col_name)))

    valid_area = when(col("area_m2") >= MIN_PLAUSIBLE_AREA_M2, col("area_m2"))
    return (
        meter_metrics_df.groupBy(*building_cols)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("spikes", "low_hours", "spike_cost")
            ),
            F.round(F.sum("cost"), 2).alias("yearly_cost"),
            sum_for_energy("idle_cost", GAS).alias("idle_gas_cost"),
            sum_for_energy("idle_cost", ELECTRICITY).alias("idle_electricity_cost"),
            sum_for_energy("cost", ELECTRICITY, GAS).alias("kwh_cost"),
            (sum_for_energy("use", ELECTRICITY, GAS) / valid_area).alias(
                "yearly_kwh_m2"
            ),
        )
        .withColumn(
            "rating_gap", col("yearly_kwh_m2") - rating_to_kwh_per_m2(col("rating"))
        )
    )
