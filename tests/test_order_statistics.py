"""Test distributed row numbering, quantiles, binning and run detection against single-node references."""

import itertools
from datetime import datetime, timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, desc_nulls_last
from metermill.operators import ordering, quantiles, runs
from metermill.operators.frames import create_small_df
from tests.helpers import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spread_out")


def test_row_numbers_are_global_across_partitions_with_skewed_sort_key(spark):
    rows = [
        (n, None if n % 50 == 0 else 7 if n % 3 == 0 else n % 97) for n in range(2000)
    ]
    numbered_df = ordering.add_row_number(
        create_small_df(spark, rows, "key int, score int"),
        [desc_nulls_last("score"), "key"],
    )
    expected = sorted(rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
    assert collect_sorted_rows(numbered_df, "sort_position", "key") == [
        (position, key) for position, (key, _) in enumerate(expected, start=1)
    ]


def test_quantiles_are_exact_for_skewed_singleton_and_null_groups(spark):
    rng = np.random.default_rng(5)
    groups = {
        "hot": [2.5] * 3000 + rng.normal(2, 1, 3001).round(3).tolist(),
        "wide": (rng.normal(size=500) * 10.0 ** rng.integers(-9, 9, 500)).tolist(),
        "pair": [1.0, 2.0],
        None: [4.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = create_small_df(spark, rows, "name string, x double")
    summary_df = quantiles.Distribution(df, col("x"), ["name"]).summarise(
        {
            "size": quantiles.size(),
            **quantiles.quartiles(),
            "p90": quantiles.quantile(Fraction(9, 10)),
            "lower": quantiles.lower_median(),
            "stddev": quantiles.stddev(),
        }
    )
    assert summary_df.count() == len(groups)
    for name, *stats, stddev in summary_df.collect():
        values = groups[name]
        expected = [
            *np.quantile(values, [0.25, 0.5, 0.75, 0.9]),
            np.quantile(values, 0.5, method="lower"),
        ]
        assert stats == pytest.approx([len(values), *expected], rel=1e-12)
        assert stddev == (
            pytest.approx(np.std(values, ddof=1), rel=1e-12)
            if len(values) > 1
            else None
        )


def test_runs_span_midnight_and_count_duplicate_hours_once(spark):
    rng = np.random.default_rng(6)
    hour_offsets = sorted(
        {*np.flatnonzero(rng.random(400) < 0.7).tolist(), *range(100, 190)}
    )

    def to_timestamp(offset: int) -> datetime:
        return datetime(2023, 3, 20) + timedelta(hours=offset)

    rows = [
        ("B", to_timestamp(n).date(), to_timestamp(n).hour, float(n + copy_index))
        for n in hour_offsets
        for copy_index in (0, 1)
    ]
    hourly_df = create_small_df(
        spark, rows, "key string, reading_date date, hour_of_day int, score double"
    )
    expected = []
    for _, run in itertools.groupby(
        enumerate(hour_offsets), lambda pair: pair[1] - pair[0]
    ):
        run_offsets = [offset for _, offset in run]
        expected.append(
            (
                "B",
                to_timestamp(run_offsets[0]),
                to_timestamp(run_offsets[-1]),
                len(run_offsets),
                run_offsets[0],
            )
        )
    assert (
        collect_sorted_rows(
            runs.find_consecutive_hour_runs(hourly_df, ["key"], lowest=["score"])
        )
        == expected
    )
