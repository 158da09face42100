"""Hourly means from rows that hold an array of readings, such as one row per meter and day.

Deduplication and averaging both happen within the row, so neither needs a shuffle, a partition
sort or a hash table with an entry per hour.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    col,
    collect_set,
    flatten,
    get,
    inline_outer,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from metermill.functions.exact import mean_from_split_sums, split_decimals
from metermill.operators.frames import named_struct


def second_of_day() -> Column:
    """Return the number of seconds from midnight to ``ts``."""
    ts = col("ts")
    return (ts - ts.cast("date").cast("timestamp_ntz")).cast("int")


def to_reading_struct(*leading_cols: str, **extra_fields: Column) -> Column:
    """Build a struct from a valid reading that sorts by time of day, preferred duplicate first."""
    second = second_of_day().alias("second")
    trailing_cols = (field.alias(name) for name, field in extra_fields.items())
    return struct(*leading_cols, second, "consumption", "unit", *trailing_cols).alias(
        "reading"
    )


def collect_distinct_readings() -> Column:
    """Aggregate the distinct ``to_reading_struct`` values into a sorted array.

    Partial aggregation removes each task's duplicates before the shuffle, however many there are.
    """
    return sort_array(collect_set("reading")).alias("received")


def hour_of(reading: Column) -> Column:
    """Return the hour of the day in which a reading was taken."""
    return (reading["second"] / 3600).cast("int")


def run_end_positions(labels: Column) -> Column:
    """Return the 1-based end position of each run of equal labels."""
    label_count = size(labels)

    def is_run_end(position: Column) -> Column:
        return ~get(labels, position).eqNullSafe(get(labels, position - 1)) | (
            position == label_count
        )

    return F.filter(sequence(lit(1), label_count), is_run_end)


def split_into_runs(readings: Column, run_ends: Column) -> Column:
    """Split the readings into an array of arrays at the positions from ``run_end_positions``."""

    def slice_run(end: Column, run_index: Column) -> Column:
        start = zeroifnull(get(run_ends, run_index - 1))
        return F.slice(readings, start + 1, end - start)

    return transform(run_ends, slice_run)


def split(
    df: DataFrame, label_col: str, label_fn: Callable[[Column], Column]
) -> DataFrame:
    """Explode ``received`` to one row per run of equal ``label_fn`` values, added as ``label_col``."""
    start = zeroifnull(get("_ends", col("_run") - 1))
    end = col("_end")
    # An outer generator stops the optimizer from recomputing the array to check for emptiness.
    return (
        df.withColumn("_labels", transform("received", label_fn))
        .withColumn("_ends", run_end_positions(col("_labels")))
        .select("*", posexplode_outer("_ends").alias("_run", "_end"))
        .withColumn(label_col, get("_labels", start))
        .withColumn("received", F.slice("received", start + 1, end - start))
        .select(*df.columns, label_col)
    )


def compute_hourly_means(meter_hours_df: DataFrame) -> DataFrame:
    """Compute the mean ``consumption`` and ``reading_count`` per ``unit`` for each meter-hour row.

    Only the first reading per timestamp in ``received`` is used.
    """

    def build_unit_stats(unit_readings: Column, mean: Column) -> Column:
        unit = unit_readings[0]["unit"]
        count = size(unit_readings).cast("long")
        return array(
            named_struct({"unit": unit, "consumption": mean, "reading_count": count})
        )

    means_df = meter_hours_df.withColumn(
        "received", flat_map_units(col("received"), build_unit_stats)
    )
    return means_df.select("*", inline_outer("received")).drop("received")


def clean_readings_with_means() -> Column:
    """Return a meter-hour's deduplicated readings, with ``hour_mean`` set on the first per unit."""

    def attach_mean(unit_readings: Column, mean: Column) -> Column:
        reading_schema = "struct<second: int, consumption: double, unit: string>"
        pairs = arrays_zip(unit_readings, array(mean))
        return pairs.cast(
            f"array<struct<reading: {reading_schema}, hour_mean: double>>"
        )

    return flat_map_units(col("received"), attach_mean)


def flat_map_units(
    readings: Column, map_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``map_fn`` to each unit's deduplicated readings and their mean, then flatten."""

    def is_first_for_timestamp(reading: Column, index: Column) -> Column:
        return ~reading["second"].eqNullSafe(get(readings, index - 1)["second"])

    def accumulate(acc: Column, reading: Column) -> Column:
        head, tail = split_decimals(reading["consumption"])
        return array(acc[0] + head, acc[1] + tail, acc[2] + 1)

    def finalize_mean(acc: Column) -> Column:
        return mean_from_split_sums(acc[0], acc[1], acc[2])

    def map_unit(unit: Column) -> Column:
        unit_readings = F.filter(
            deduplicated, lambda reading: reading["unit"].eqNullSafe(unit)
        )
        return map_fn(
            unit_readings,
            aggregate(
                unit_readings,
                lit([0, 0, 0]).cast("array<long>"),
                accumulate,
                finalize_mean,
            ),
        )

    deduplicated = F.filter(readings, is_first_for_timestamp)
    per_unit_results = flatten(
        transform(array_distinct(deduplicated["unit"]), map_unit)
    )
    # Higher-order functions do not support codegen, so single-reading hours bypass them.
    single_reading_mean = mean_from_split_sums(
        *split_decimals(readings[0]["consumption"]), lit(1).cast("long")
    )
    return when(size(readings) == 1, map_fn(readings, single_reading_mean)).otherwise(
        per_unit_results
    )
