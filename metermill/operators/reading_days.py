"""Compact rows, one per meter and day, holding arrays of distinct readings or hourly means.

A reading with at most two decimals and a short unit is bit-packed into a long, a sixth of the size
of its struct. Other readings are kept as structs in a separate array, so packing is lossless.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    call_function,
    char,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    forall,
    get,
    greatest,
    left,
    length,
    lit,
    posexplode_outer,
    rint,
    shiftleft,
    shiftright,
    size,
    sort_array,
    substring,
    transform,
    unix_date,
    when,
)

from metermill.functions.exact import CONSUMPTION
from metermill.operators import reading_sets
from metermill.operators.frames import named_struct

_METER_KEY = ("building_id", "energy")

# Bit layout, most significant first: second of day, value in hundredths, unit characters, unit
# length. Packed readings therefore sort in the same order as their structs.
_LETTERS = 3
_LETTER_BITS = 8
_LENGTH_BITS = 2
_VALUE_BITS = 20
_UNIT_BITS = _LETTERS * _LETTER_BITS + _LENGTH_BITS
_LETTER_SHIFTS = range(_UNIT_BITS - _LETTER_BITS, 0, -_LETTER_BITS)
_SECOND_SHIFT = _VALUE_BITS + _UNIT_BITS


def pack_daily_readings(valid_df: DataFrame) -> DataFrame:
    """Collect each meter-day's distinct readings into the sorted arrays ``packed`` and ``received``.

    Partial aggregation removes each task's duplicates before the shuffle, however many there are.
    """
    reading_date = col("ts").cast("date")
    unpacked = when(col("packed").isNull(), reading_sets.to_reading_struct())
    # Sort-based aggregation is fast only when the leading key differs between rows. In a
    # time-ordered export, a task's rows span few dates and the IDs share a common prefix.
    sort_prefix = shiftleft(unix_date(reading_date).cast("long"), 32) + F.hash(
        *_METER_KEY
    )
    return (
        _add_packed_reading(valid_df)
        .select(
            sort_prefix.alias("place"),
            reading_date,
            *_METER_KEY,
            "packed",
            unpacked.alias("reading"),
        )
        .groupBy("place", "ts", *_METER_KEY)
        .agg(
            sort_array(collect_set("packed")).alias("packed"),
            reading_sets.collect_distinct_readings(),
        )
        .select(*_METER_KEY, col("ts").alias("reading_date"), "packed", "received")
    )


def compute_hourly_means(meter_days_df: DataFrame) -> DataFrame:
    """Compute hourly means from ``pack_daily_readings`` output, as arrays for ``explode_hours``.

    ``hour_of_day``, ``unit`` and ``consumption`` (in hundredths) are parallel arrays with one
    element per mean. Only the first reading per timestamp is used.
    """
    packed = col("packed")
    received = col("received")
    run_ends = col("_ends")
    is_uniform = col("_uniform")
    means = col("_means")

    def matches_first_unit(reading: Column) -> Column:
        return _extract_bits(reading.bitwiseXOR(packed[0]), 0, _UNIT_BITS) == 0

    def is_first_for_timestamp(reading: Column, index: Column) -> Column:
        return ~_unpack_second(reading).eqNullSafe(
            _unpack_second(get(packed, index - 1))
        )

    def unpack_hour(reading: Column) -> Column:
        return call_function("div", reading, lit(3600 << _SECOND_SHIFT))

    # Fully packed days with a single unit are averaged directly; all others are unpacked first.
    reading_arrays = {
        "packed": when(is_uniform, F.filter(packed, is_first_for_timestamp)),
        "received": when(
            ~is_uniform,
            sort_array(concat(transform(packed, _unpack_reading), received)),
        ),
    }
    hour_labels = coalesce(
        transform(packed, unpack_hour), transform(received, reading_sets.hour_of)
    )
    unpacked_means = flatten(
        transform(reading_sets.split_into_runs(received, run_ends), _means_per_unit)
    )
    single_reading_means = when(
        size(run_ends) == size(packed), transform(packed, _unpack_hundredths)
    )
    uniform_arrays = {
        "unit": array_repeat(_unpack_unit(packed[0]), size(run_ends)),
        "hour_of_day": array_distinct("_labels"),
        "consumption": single_reading_means.otherwise(
            transform(reading_sets.split_into_runs(packed, run_ends), _mean_hundredths)
        ),
    }
    return (
        meter_days_df.withColumn(
            "_uniform", (size(received) == 0) & forall(packed, matches_first_unit)
        )
        .withColumns(reading_arrays)
        .withColumn("_labels", hour_labels)
        .withColumn("_ends", reading_sets.run_end_positions(col("_labels")))
        .withColumn("_means", when(~is_uniform, unpacked_means))
        .withColumns(
            {
                name: when(is_uniform, uniform_arrays[name]).otherwise(means[name])
                for name in uniform_arrays
            }
        )
        .select(
            *_METER_KEY,
            "unit",
            "reading_date",
            col("hour_of_day").cast("array<byte>"),
            col("consumption").cast("array<int>"),
        )
    )


def explode_hours(meter_days_df: DataFrame) -> DataFrame:
    """Explode ``compute_hourly_means`` output to one row per mean, repeating any extra columns."""
    # An outer generator stops the optimizer from recomputing the array to check for emptiness.
    exploded_df = meter_days_df.select(
        "*", posexplode_outer("hour_of_day").alias("_at", "_hour")
    )
    return exploded_df.withColumns(
        {
            "unit": get("unit", "_at"),
            "hour_of_day": col("_hour").cast("int"),
            "consumption": get("consumption", "_at") / CONSUMPTION.scale,
        }
    ).select(meter_days_df.columns)


def _add_packed_reading(valid_df: DataFrame) -> DataFrame:
    """Add ``packed``: the reading encoded as a long, or null if it cannot be packed losslessly."""
    hundredths = CONSUMPTION.units()
    unit_length = length("unit")
    char_codes = {
        f"_letter{i}": F.ascii(substring("unit", i + 1, 1)) for i in range(_LETTERS)
    }
    is_packable = (
        (hundredths / CONSUMPTION.scale == col("consumption"))
        & hundredths.between(0, 2**_VALUE_BITS - 1)
        & (unit_length <= _LETTERS)
        & (greatest(*char_codes) < 2**_LETTER_BITS)
    )
    packed = (
        shiftleft(reading_sets.second_of_day().cast("long"), _SECOND_SHIFT)
        + shiftleft(hundredths.cast("long"), _UNIT_BITS)
        + sum(map(shiftleft, char_codes, _LETTER_SHIFTS), unit_length)
    )
    return (
        valid_df.withColumns(char_codes)
        .withColumn("packed", when(is_packable, packed))
        .drop(*char_codes)
    )


def _extract_bits(packed: Column, shift: int, width: int) -> Column:
    return shiftright(packed, shift).bitwiseAND(2**width - 1)


def _unpack_second(packed: Column) -> Column:
    return shiftright(packed, _SECOND_SHIFT)


def _unpack_hundredths(packed: Column) -> Column:
    return _extract_bits(packed, _UNIT_BITS, _VALUE_BITS)


def _unpack_unit(packed: Column) -> Column:
    chars = (
        char(_extract_bits(packed, shift, _LETTER_BITS)) for shift in _LETTER_SHIFTS
    )
    return left(concat(*chars), _extract_bits(packed, 0, _LENGTH_BITS).cast("int"))


def _unpack_reading(packed: Column) -> Column:
    second = _unpack_second(packed).cast("int")
    value = _unpack_hundredths(packed) / CONSUMPTION.scale
    return named_struct(
        {"second": second, "consumption": value, "unit": _unpack_unit(packed)}
    )


def _mean_hundredths(hour: Column) -> Column:
    """Return the mean of one hour's packed readings in hundredths, rounded half up."""
    total = aggregate(
        hour, lit(0).cast("long"), lambda acc, x: acc + _unpack_hundredths(x)
    )
    return call_function("div", total * 2 + size(hour), size(hour) * 2)


def _means_per_unit(hour: Column) -> Column:
    def build_mean_entry(unit_readings: Column, mean: Column) -> Column:
        key_fields = {
            "unit": unit_readings[0]["unit"],
            "hour_of_day": reading_sets.hour_of(hour[0]),
        }
        hundredths = rint(mean * CONSUMPTION.scale).cast("long")
        return array(named_struct(key_fields | {"consumption": hundredths}))

    return reading_sets.flat_map_units(hour, build_mean_entry)
