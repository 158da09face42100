"""Clean the raw meter export and aggregate readings to hourly, daily and monthly means."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count_if,
    get,
    hour,
    inline,
    inline_outer,
    lit,
    month,
    nullif,
    rint,
    row_number,
    size,
    struct,
    timestamp_add,
    when,
    year,
)

from metermill.domain import VALID_CONSUMPTION
from metermill.functions.calendar import month_start
from metermill.functions.exact import (
    CONSUMPTION,
    mean_half_up,
    mean_from_split_sums,
    split_decimals,
)
from metermill.functions.parsing import DateOrder, parse_number, parse_time
from metermill.functions.statistics import has_variance
from metermill.operators import reading_days, reading_sets
from metermill.operators.frames import (
    with_pushdown_barrier,
    find_duplicate_keys,
    named_struct,
)

REJECT_REASONS = ("bad_timestamp", "non_numeric", "negative", "outlier")

# The timestamp comes first because sorting compares a prefix of the first key, and building IDs
# share a common prefix.
READING_KEY = ("ts", "building_id", "energy")
READING_COLUMNS = ("building_id", "ts", "energy", "consumption", "unit")
METER_KEY = ("building_id", "energy")
METER_HOUR_KEY = (*METER_KEY, "reading_date", "hour_of_day")
HOURLY_KEY = (*METER_KEY, "unit", "reading_date", "hour_of_day")


def parse_readings(
    raw_df: DataFrame, date_order: DateOrder = DateOrder.DAY_FIRST
) -> DataFrame:
    """Parse each raw row's timestamp and value, and add the first matching reject reason, if any."""
    value = col("consumption")
    reject_reason = (
        when(col("ts").isNull(), "bad_timestamp")
        .when(value.isNull(), "non_numeric")
        .when(value < VALID_CONSUMPTION.low, "negative")
        .when(value > VALID_CONSUMPTION.high, "outlier")
    )
    parsed_cols = {
        "ts": parse_time(col("ts"), date_order=date_order),
        "consumption": parse_number(value),
    }
    return raw_df.select(
        "building_id",
        "energy",
        "unit",
        col("ts").alias("ts_text"),
        value.alias("consumption_text"),
        with_pushdown_barrier(parsed_cols),
    ).withColumn("reject_reason", reject_reason)


def valid_readings(
    raw_df: DataFrame, date_order: DateOrder = DateOrder.DAY_FIRST
) -> DataFrame:
    """Return the parsed rows that pass validation, including duplicates."""
    return parse_readings(raw_df, date_order).filter(col("reject_reason").isNull())


def deduplicate(valid_df: DataFrame) -> DataFrame:
    """Keep one reading per building, timestamp and energy: the smallest by value, then by unit.

    Taking the minimum makes the result independent of row order and lets partial aggregation
    remove each task's duplicates before the shuffle, however many there are.
    """
    deduplicated_df = valid_df.groupBy(*READING_KEY).agg(
        _preferred_duplicate().alias("copy")
    )
    return add_time_parts(
        deduplicated_df.select(*READING_KEY, "copy.*").select(*READING_COLUMNS)
    )


def add_time_parts(readings_df: DataFrame) -> DataFrame:
    """Add the date, hour, year and month of ``ts``."""
    ts = col("ts")
    return readings_df.withColumns(
        {
            "reading_date": ts.cast("date"),
            "hour_of_day": hour(ts),
            "reading_year": year(ts),
            "reading_month": month(ts),
        }
    )


def clean_readings(
    raw_df: DataFrame, date_order: DateOrder = DateOrder.DAY_FIRST
) -> DataFrame:
    """Return valid readings, deduplicated by building, timestamp and energy, with time parts."""
    return deduplicate(valid_readings(raw_df, date_order))


def hourly_means(
    clean_df: DataFrame, *, with_count: bool = False, also_by: Sequence[str] = ()
) -> DataFrame:
    """Compute mean consumption per meter, unit and hour, rounded half up to two decimals."""
    hourly_df = clean_df.groupBy(*HOURLY_KEY, *also_by).agg(
        mean_half_up(col("consumption")).alias("consumption"),
        F.count("*").alias("reading_count"),
    )
    return hourly_df if with_count else hourly_df.drop("reading_count")


def clean_hourly_means(
    raw_df: DataFrame,
    date_order: DateOrder = DateOrder.DAY_FIRST,
    *,
    by_day: bool = False,
) -> DataFrame:
    """Compute the ``hourly_means`` of ``clean_readings`` with a single shuffle of meter-day rows.

    Each meter-day's hours are contiguous and sorted, so downstream shuffles and files compress
    well at any partition count. With ``by_day`` they stay in one row per meter and day, which is
    even more compact and can be expanded with ``reading_days.explode_hours``.
    """
    meter_days_df = reading_days.compute_hourly_means(
        reading_days.pack_daily_readings(valid_readings(raw_df, date_order))
    )
    return meter_days_df if by_day else reading_days.explode_hours(meter_days_df)


def repartition_by_building_and_day(clean_df: DataFrame) -> DataFrame:
    """Shuffle once for ``hourly_means`` and all later aggregations by building and hour or day.

    Skew is bounded: each partition key has at most 86,400 readings per meter.
    """
    return clean_df.repartition("building_id", "reading_date")


def daily_means(clean_df: DataFrame) -> DataFrame:
    """Compute mean consumption per meter, unit and day, weighting all readings equally."""
    return clean_df.groupBy("building_id", "energy", "unit", "reading_date").agg(
        mean_half_up(col("consumption")).alias("mean_consumption")
    )


def monthly_stats(clean_df: DataFrame, buildings_df: DataFrame) -> DataFrame:
    """Compute the count, mean, min and max of readings per meter, unit and month, with the town."""
    keys = ("building_id", "energy", "unit", "reading_year", "reading_month")
    aggregates = {
        "reading_count": F.count("*"),
        "mean_consumption": mean_half_up(col("consumption")),
        "min_consumption": F.round(F.min("consumption"), 2),
        "max_consumption": F.round(F.max("consumption"), 2),
    }
    return (
        clean_df.groupBy(*keys)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .join(buildings_df.select("building_id", "town"), "building_id", "left")
        .select(*keys, "town", *aggregates)
    )


def town_energy_monthly(clean_df: DataFrame, buildings_df: DataFrame) -> DataFrame:
    """Aggregate readings per town, energy, unit and month; unmatched buildings get a null town.

    The mean, min and max are over individual readings. The total sums hourly means, so meters that
    report more often are not overweighted. Readings are pre-aggregated to one row per meter, unit
    and month before the join to the building register.
    """
    value = col("consumption")
    head, tail = split_decimals(value)
    # Shuffle before aggregating: most hours have one reading, far smaller than its partial sums.
    repartitioned_df = repartition_by_building_and_day(clean_df)
    hourly_df = repartitioned_df.groupBy(*HOURLY_KEY).agg(
        F.count("*").alias("readings"),
        F.sum(head).alias("heads"),
        F.sum(tail).alias("tails"),
        F.min(value).alias("least"),
        F.max(value).alias("most"),
        mean_half_up(value).alias("consumption"),
    )
    rollup_exprs = (
        F.sum("readings").alias("readings"),
        *(
            F.sum(col(name).cast("decimal(36,0)")).alias(name)
            for name in ("heads", "tails")
        ),
        F.min("least").alias("least"),
        F.max("most").alias("most"),
        CONSUMPTION.sum().alias("consumption"),
    )
    keys = ("town", "energy", "unit", "month_start")
    mean = mean_from_split_sums(col("heads"), col("tails"), col("readings"))
    return (
        hourly_df.groupBy(
            *METER_KEY, "unit", month_start(col("reading_date")).alias("month_start")
        )
        .agg(*rollup_exprs)
        .join(buildings_df.select("building_id", "town"), "building_id", "left")
        .groupBy(*keys)
        .agg(F.count("*").alias("building_count"), *rollup_exprs)
        .select(
            *keys,
            "building_count",
            col("readings").alias("reading_count"),
            mean.alias("mean_consumption"),
            F.round("least", 2).alias("min_consumption"),
            F.round("most", 2).alias("max_consumption"),
            value.alias("total_consumption"),
        )
    )


def aggregate_raw_readings(
    raw_df: DataFrame, date_order: DateOrder = DateOrder.DAY_FIRST
) -> DataFrame:
    """Collect valid readings and count rejected rows in a single pass over the export.

    Returns one row per meter and day, with its distinct readings in ``received``, plus one row per
    ``reject_reason``, with null keys and no readings. ``copies`` is the raw row count of each group.
    """
    is_valid = col("reject_reason").isNull()
    meter_day_key = ("reading_date", *METER_KEY)
    return (
        add_time_parts(parse_readings(raw_df, date_order))
        .select(*meter_day_key, reading_sets.to_reading_struct(), "reject_reason")
        .withColumns(
            {name: when(is_valid, col(name)) for name in (*meter_day_key, "reading")}
        )
        .groupBy(*meter_day_key, "reject_reason")
        .agg(reading_sets.collect_distinct_readings(), F.count("*").alias("copies"))
    )


def explode_aggregated_readings(aggregated_df: DataFrame) -> DataFrame:
    """Explode ``aggregate_raw_readings`` output to one row per clean reading.

    Rows are ordered by day, energy, building and hour. ``copies`` is set on the first reading of
    each meter-day, and ``hour_mean`` on the first of each hour and unit. ``repeats_key`` flags a
    duplicate meter-day, or an hour that contains a duplicate timestamp.
    """
    meter_day_window = Window.partitionBy(
        "reading_date", "energy", "building_id"
    ).orderBy("reject_reason")
    meter_days_df = aggregated_df.withColumns(
        {
            "repeats_key": row_number().over(meter_day_window) > 1,
            "first_second": get("received", 0)["second"],
        }
    )
    second = col("reading.second")
    seconds = col("received.reading.second")
    has_duplicate_timestamp = size(array_distinct(seconds)) < size("received")
    midnight = col("reading_date").cast("timestamp_ntz")
    return (
        reading_sets.split(meter_days_df, "hour_of_day", reading_sets.hour_of)
        .withColumn("received", reading_sets.clean_readings_with_means())
        .withColumn("repeats_key", col("repeats_key") | has_duplicate_timestamp)
        .select("*", inline_outer("received"))
        .withColumns(
            {
                "ts": timestamp_add("SECOND", second, midnight),
                "consumption": col("reading.consumption"),
                "unit": col("reading.unit"),
                "copies": when(second.eqNullSafe(col("first_second")), col("copies")),
            }
        )
        .drop("received", "reading", "first_second")
    )


def cleaning_funnel(aggregated_df: DataFrame) -> DataFrame:
    """Summarise ``aggregate_raw_readings`` output as one row of rejected, duplicate and clean counts."""
    count_exprs = (
        count.alias(name) for name, count in funnel_count_aggregates().items()
    )
    return explode_aggregated_readings(aggregated_df).agg(*count_exprs)


def funnel_count_aggregates() -> dict[str, Column]:
    """Return the row count aggregates to apply to ``explode_aggregated_readings`` output."""
    reject_reason = col("reject_reason")
    copies = col("copies")
    is_valid = reject_reason.isNull()

    def sum_if(count: Column, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, count)), lit(0))

    input_rows = sum_if(copies, lit(True))
    clean_rows = count_if(is_valid)
    return {
        "input_rows": input_rows,
        **{
            f"{name}_rows": sum_if(copies, reject_reason == name)
            for name in REJECT_REASONS
        },
        "duplicate_rows": sum_if(copies, is_valid) - clean_rows,
        "removed_rows": input_rows - clean_rows,
        "clean_rows": clean_rows,
        "hourly_rows": F.count("hour_mean"),
    }


def duplicate_reading_keys(raw_df: DataFrame) -> DataFrame:
    """Find duplicate keys among the valid readings and flag those with conflicting values."""
    return find_duplicate_keys(
        valid_readings(raw_df),
        ["building_id", "ts", "energy"],
        # A timestamp has few raw formats, and a distinct count would shuffle all readings twice.
        size(collect_set("ts_text")).cast("long").alias("spellings"),
        F.min("consumption").alias("min_consumption"),
        F.max("consumption").alias("max_consumption"),
        has_variance(col("consumption")).alias("conflicting"),
    )


def date_order_impact(raw_df: DataFrame) -> DataFrame:
    """Compare monthly counts and totals with slash dates parsed day-first and in the meters' order.

    Both variants share one scan and one deduplication shuffle: a row is emitted twice only if the
    two date orders give different timestamps.
    """
    date_orders = {"default": DateOrder.DAY_FIRST, "source": DateOrder.AS_METERED}
    value = col("value")
    default_ts = col("default")
    source_ts = col("source")
    parsed_cols = {
        variant: parse_time(col("ts"), date_order=order)
        for variant, order in date_orders.items()
    }
    parsed_cols["value"] = parse_number(col("consumption"))
    readings = array(
        named_struct(
            {
                "ts": default_ts,
                "default": value,
                "source": when(default_ts == source_ts, value),
            }
        ),
        named_struct(
            {"ts": nullif(source_ts, default_ts), "default": None, "source": value}
        ),
    )
    return (
        raw_df.select("building_id", "energy", with_pushdown_barrier(parsed_cols))
        .filter(value.between(*VALID_CONSUMPTION))
        .select("building_id", "energy", inline(readings))
        .filter(col("ts").isNotNull())
        .groupBy(*READING_KEY)
        .agg(*(F.min(variant).alias(variant) for variant in date_orders))
        .groupBy(month_start(col("ts")).alias("month_start"), "energy")
        .agg(
            *(F.count(variant).alias(f"{variant}_rows") for variant in date_orders),
            *(
                _stable_sum(col(variant)).alias(f"{variant}_total")
                for variant in date_orders
            ),
        )
    )


def meter_faults(raw_df: DataFrame) -> DataFrame:
    """Count each meter's rejected rows by reason and find its latest valid timestamp.

    ``raw_df`` may be a streaming DataFrame, in which case the state is one row per meter.
    """
    reject_reason = col("reject_reason")
    return (
        parse_readings(raw_df)
        .groupBy(*METER_KEY)
        .agg(
            F.count("*").alias("row_count"),
            *(
                count_if(reject_reason == name).alias(f"{name}_rows")
                for name in REJECT_REASONS
            ),
            (F.count(reject_reason) / F.count("*")).alias("fault_share"),
            F.max(when(reject_reason.isNull(), col("ts"))).alias("last_valid_ts"),
        )
    )


def _preferred_duplicate() -> Column:
    return F.min(struct("consumption", "unit"))


def _stable_sum(value: Column) -> Column:
    # Whole hundredths sum exactly in any order; the remainders are almost always all zero.
    hundredths = rint(value * 100)
    return coalesce(F.sum(hundredths) / 100 + F.sum(value - hundredths / 100), lit(0.0))
