"""Transform raw weather station observations into one complete row per town and hour."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lag,
    lead,
    lit,
    month,
    sequence,
    struct,
    weekday,
    when,
    zeroifnull,
)

from metermill.domain import CONTINUOUS_MEASURES, WEATHER_BOUNDS, WEATHER_MEASURES
from metermill.functions import calendar
from metermill.functions.measures import clip, null_outside
from metermill.functions.parsing import DateOrder, parse_number, parse_time
from metermill.functions.statistics import between
from metermill.operators.filling import fill_missing
from metermill.operators.frames import explode_records, with_pushdown_barrier

_GAP_BLOCK_HOURS = 24 * 30


def parse_observations(
    raw_df: DataFrame, date_order: DateOrder = DateOrder.DAY_FIRST
) -> DataFrame:
    """Parse the timestamp and measures of each row. Whitespace-padded timestamps become null."""
    parsed_columns = {"ts": parse_time(col("ts"), padded=False, date_order=date_order)}
    parsed_columns |= {name: parse_number(col(name)) for name in WEATHER_MEASURES}
    return raw_df.select("town", with_pushdown_barrier(parsed_columns))


def usable_observations(
    raw_df: DataFrame, date_order: DateOrder = DateOrder.DAY_FIRST
) -> DataFrame:
    """Drop observations without a valid timestamp, and nullify or clip out-of-range values."""
    valid_df = parse_observations(raw_df, date_order).filter(col("ts").isNotNull())
    return valid_df.withColumns({name: _apply_bounds(name) for name in WEATHER_BOUNDS})


def clean_weather(
    raw_df: DataFrame,
    *,
    date_order: DateOrder = DateOrder.DAY_FIRST,
    by_time: bool = False,
    resample: bool = False,
) -> DataFrame:
    """Return the first observation per town and hour, with nulls filled and calendar columns.

    Continuous measures are linearly interpolated over each town's ordered observations, including
    duplicates: by row position, or by elapsed time if ``by_time`` is set. Precipitation is
    forward-filled. With ``resample``, observations are first aggregated by hour as in
    ``resample_weather``. Missing hours are not added. Exact duplicates are collapsed into a count
    to reduce shuffle size, and the data is partitioned by town and day.
    """
    if resample:
        observations_df = resample_weather(raw_df, date_order).withColumnRenamed(
            "ts_hour", "ts"
        )
    else:
        observations_df = usable_observations(raw_df, date_order)
    sort_columns = ["ts", *(asc_nulls_last(name) for name in WEATHER_MEASURES)]
    ts = col("ts")
    previous_hour = lag("ts_hour").over(
        Window.partitionBy("town", "obs_date").orderBy(*sort_columns)
    )
    observations_df = (
        observations_df.groupBy("town", "ts", *WEATHER_MEASURES)
        .agg(F.count("*").alias("copies"))
        .withColumn("obs_date", ts.cast("date"))
        .repartition("town", "obs_date")
        .withColumns(
            {
                "ts_hour": calendar.truncate_to_hour(ts),
                "second": calendar.to_epoch_second(ts),
            }
        )
        .withColumn("opens_hour", ~previous_hour.eqNullSafe(col("ts_hour")))
    )
    filled_df = fill_missing(
        observations_df,
        series=["town"],
        block="obs_date",
        order=sort_columns,
        linear=CONTINUOUS_MEASURES,
        carried=["precipitation_mm"],
        copies="copies",
        axis="second" if by_time else None,
    )
    return add_calendar_columns(
        filled_df.filter("opens_hour").select("town", "ts_hour", *WEATHER_MEASURES)
    )


def add_calendar_columns(df: DataFrame) -> DataFrame:
    """Add the date, month, season and weekday (Monday is 0) of ``ts_hour``."""
    date = col("ts_hour").cast("date")
    return df.withColumns(
        {
            "obs_date": date,
            "obs_month": month(date),
            "season": calendar.season(date),
            "day_of_week": weekday(date),
        }
    )


def resample_weather(
    raw_df: DataFrame, date_order: DateOrder = DateOrder.DAY_FIRST
) -> DataFrame:
    """Resample observations to hourly means and precipitation totals, without filling gaps."""
    return (
        usable_observations(raw_df, date_order)
        .groupBy("town", calendar.truncate_to_hour(col("ts")).alias("ts_hour"))
        .agg(
            F.count("*").alias("report_count"),
            *(avg(name).alias(name) for name in CONTINUOUS_MEASURES),
            coalesce(F.sum("precipitation_mm"), lit(0.0)).alias("precipitation_mm"),
        )
    )


def interpolate_short_outages(
    weather_df: DataFrame, max_missing_hours: int = 24
) -> DataFrame:
    """Add the missing hours to cleaned weather for outages of at most ``max_missing_hours``.

    In the added rows, continuous measures are linearly interpolated and precipitation is
    forward-filled. Each town's series is partitioned into time blocks. A block overlaps the first
    hours of the next one, which is enough to find the end of any short outage.
    """
    max_span_hours = max_missing_hours + 1
    block_hours = max(_GAP_BLOCK_HOURS, max_span_hours)
    hour = col("hour")
    step = col("step")
    next_row = col("following")
    primary_block = floor(hour / block_hours)
    block_ids = sequence(floor((hour - max_span_hours) / block_hours), primary_block)
    block_window = Window.partitionBy("town", "block").orderBy("hour")
    span_hours = next_row["hour"] - hour

    def interpolate_column(name: str) -> Column:
        interpolated = between(col(name), next_row[name], step / span_hours)
        return when(step == 0, col(name)).otherwise(interpolated).alias(name)

    return (
        weather_df.withColumn(
            "hour", calendar.to_epoch_hour(col("obs_date"), F.hour("ts_hour"))
        )
        .withColumn("block", explode(block_ids))
        .withColumn(
            "following", lead(struct("hour", *CONTINUOUS_MEASURES)).over(block_window)
        )
        .filter(col("block") == primary_block)
        .withColumn(
            "step",
            explode(
                sequence(
                    lit(0),
                    when(span_hours <= max_span_hours, span_hours - 1).otherwise(0),
                )
            ),
        )
        .select(
            "town",
            calendar.from_epoch_hour(hour + step).alias("ts_hour"),
            (step > 0).alias("is_added"),
            *map(interpolate_column, CONTINUOUS_MEASURES),
            "precipitation_mm",
        )
    )


def repair_counts(
    raw_df: DataFrame, date_order: DateOrder = DateOrder.DAY_FIRST
) -> DataFrame:
    """Count the repairs ``clean_weather`` applies, as a ``row_count`` per repair type and column.

    Rows without a valid timestamp are ``dropped``. In the remaining rows, out-of-range values are
    ``corrected``, and nulls are ``filled`` unless the town has no value at all for that measure.
    """
    has_timestamp = col("ts").isNotNull()
    town_counts_df = (
        parse_observations(raw_df, date_order)
        .groupBy("town")
        .agg(
            count_if(~has_timestamp).alias("untimed"),
            count_if(has_timestamp).alias("timed"),
            *(
                count_if(has_timestamp & _apply_bounds(name).isNotNull()).alias(
                    f"known_{name}"
                )
                for name in WEATHER_MEASURES
            ),
            *(
                count_if(has_timestamp & ~col(name).between(*bounds)).alias(
                    f"outside_{name}"
                )
                for name, bounds in WEATHER_BOUNDS.items()
            ),
        )
    )
    counts = [("dropped", "ts", col("untimed"))]
    counts += [("corrected", name, col(f"outside_{name}")) for name in WEATHER_BOUNDS]
    for name in WEATHER_MEASURES:
        non_null_count = col(f"known_{name}")
        counts.append(
            ("filled", name, when(non_null_count > 0, col("timed") - non_null_count))
        )
        counts.append(("left_null", name, when(non_null_count == 0, col("timed"))))
    return town_counts_df.select(
        explode_records(
            {
                "repair": repair,
                "column_name": name,
                "row_count": zeroifnull(F.sum(count)),
            }
            for repair, name, count in counts
        )
    )


def _apply_bounds(name: str) -> Column:
    if name not in WEATHER_BOUNDS:
        return col(name)
    # An out-of-range temperature says nothing about the true value, so it is set to null.
    # The other sensors saturate, so their values are clipped.
    correction_fn = null_outside if name == "temperature_c" else clip
    return correction_fn(col(name), WEATHER_BOUNDS[name])
