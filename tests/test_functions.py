"""Test exact arithmetic against Python's fractions, plus the calendar and domain expressions."""

import math
import random
import statistics
from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, hour, lit

from metermill.domain import Bounds
from metermill.functions import calendar, measures
from metermill.functions.exact import CONSUMPTION, COST, mean_half_up, percent
from metermill.functions.statistics import pearson, slope
from metermill.operators.frames import create_small_df
from tests.helpers import apply_column_function, collect_sorted_rows


def exact(number: float) -> Fraction:
    return Fraction(repr(number))


def round_half_even(value: Fraction, places: int) -> float:
    return float(round(value, places))


def round_half_up(value: Fraction, places: int) -> float:
    return (
        math.copysign(math.floor(abs(value) * 10**places + Fraction(1, 2)), value)
        / 10**places
    )


def aggregate_per_group(
    spark, groups: list[list[float]], column_name: str, *aggregates
) -> list[tuple]:
    rows = [
        (group_id, value) for group_id, group in enumerate(groups) for value in group
    ]
    df = create_small_df(spark, rows, f"number int, {column_name} double")
    grouped = df.repartition(5).groupBy("number")
    return [
        tuple(row[1:]) for row in grouped.agg(*aggregates).orderBy("number").collect()
    ]


def test_mean_rounds_half_up_at_any_input_precision(spark):
    rng = random.Random(1)
    groups = [
        [
            round(rng.uniform(0, rng.choice((1, 10_000))), places)
            for _ in range(rng.randint(1, 4))
        ]
        for places in (2, 3, 9, 15)
        for _ in range(300)
    ]
    groups += [
        [1.00, 1.01],
        [1.005],
        [1.004999999999999],
        [1.000000000001, 1.009999999999],
    ]
    groups += [[1.0000000049, 1.009999995], [10_000.0] * 3600, [1e-300]]
    expected = [
        (round_half_up(statistics.mean(map(exact, group)), 2),) for group in groups
    ]
    assert (
        aggregate_per_group(spark, groups, "value", mean_half_up(col("value")))
        == expected
    )


def test_cost_sums_and_means_are_exact(spark):
    rng = random.Random(2)
    groups = [
        [rng.randint(-999, 99_999) / 1000 for _ in range(n)]
        for n in (1, 2, 4, 50) * 100
    ]
    aggregates = (COST.sum(), COST.rounded_sum(2), COST.mean(), COST.rounded_mean(2))

    def compute_expected(group: list[float]) -> tuple:
        total = sum(map(exact, group))
        mean = total / len(group)
        return (
            float(total),
            round_half_even(total, 2),
            float(mean),
            round_half_even(mean, 2),
        )

    assert aggregate_per_group(spark, groups, "cost", *aggregates) == list(
        map(compute_expected, groups)
    )


def test_products_and_quotients_apply_rounding_mode_to_exact_ties(spark):
    rng = random.Random(3)
    prices = (0.05, 0.125, 0.1045, -0.35, 0.187654321, 0.0500000000001, 123456789.25)
    cases = [
        (
            n,
            rng.randint(0, 10**6) / 100,
            rng.choice(prices),
            rng.choice((4, 20, -8, 7, 1200)),
        )
        for n in range(2000)
    ]
    result_df = create_small_df(
        spark, cases, "n int, consumption double, price double, area int"
    ).select(
        "n",
        CONSUMPTION.times(col("price"), 3).alias("cost"),
        CONSUMPTION.per(col("area"), 3).alias("even"),
        CONSUMPTION.per(col("area"), 3, half_up=True).alias("up"),
        CONSUMPTION.per(lit(0), 3).alias("undefined"),
    )
    assert collect_sorted_rows(result_df) == [
        (
            n,
            round_half_even(exact(consumption) * exact(price), 3),
            round_half_even(exact(consumption) / area, 3),
            round_half_up(exact(consumption) / area, 3),
            None,
        )
        for n, consumption, price, area in cases
    ]


def test_percent_rounds_half_to_even(spark):
    def percent_of_total(total):
        return percent(lit(1), total)

    assert apply_column_function(spark, percent_of_total, [800, 160, 3, 0], "long") == [
        0.12,
        0.62,
        33.33,
        None,
    ]


def test_correlation_and_slope_are_null_for_constant_columns(spark):
    df = spark.range(21, numPartitions=7).selectExpr("0.1D AS x", "id AS y")
    x, y = col("x"), col("y")
    assert tuple(df.agg(pearson(x, y), pearson(y, x), slope(x, y)).first()) == (
        None,
        None,
        None,
    )


def test_epoch_hours_use_wall_clock_time(spark):
    timestamps = [
        datetime(2023, 3, 26, 1, 59),
        datetime(2023, 10, 29, 2, 1),
        datetime(1969, 12, 31, 23),
    ]

    def next_hour(ts):
        return calendar.from_epoch_hour(
            calendar.to_epoch_hour(ts.cast("date"), hour(ts)) + 1
        )

    assert apply_column_function(spark, next_hour, timestamps, "timestamp_ntz") == [
        datetime(2023, 3, 26, 2),
        datetime(2023, 10, 29, 3),
        datetime(1970, 1, 1),
    ]


def test_winter_starts_in_december(spark):
    seasons = apply_column_function(
        spark, calendar.season, [date(2023, m, 1) for m in range(1, 13)], "date"
    )
    assert seasons == ["Hiver"] * 2 + ["Printemps"] * 3 + ["Ete"] * 3 + [
        "Automne"
    ] * 3 + ["Hiver"]


def test_clip_preserves_nulls(spark):
    def clip_to_bounds(value):
        return measures.clip(value, Bounds(0.0, 100.0))

    assert apply_column_function(
        spark, clip_to_bounds, [120.0, -1.0, 40.0, None], "double"
    ) == [100, 0, 40, None]


def test_rating_upper_bounds_are_inclusive(spark):
    intensities = [0.0, 50.0, 50.01, 450.0, 600.0, 9000.0]
    assert apply_column_function(
        spark, measures.rating_for, intensities, "double"
    ) == list("AABFGG")


def test_excess_uses_stricter_of_target_and_building_rating(spark):
    def compute_excess(rating):
        return measures.excess_over_target(lit(200.0), rating)

    assert apply_column_function(
        spark, compute_excess, ["A", "B", "G", "?"], "string"
    ) == [150, 110, 50, 50]
