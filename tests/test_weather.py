"""Check gap filling against pandas and test the weather operators on handcrafted time series."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from metermill.operators import weather
from metermill.operators.filling import fill_missing
from metermill.operators.frames import create_small_df
from metermill.sources import schemas
from tests.helpers import from_arrow, collect_sorted_rows


@pytest.fixture(scope="module")
def series() -> pd.DataFrame:
    """Return three time series: dense, sparse (with gaps spanning many blocks) and all-null."""
    rng = np.random.default_rng(4)
    series_pdfs = []
    for name, non_null_fraction in {
        "dense": 0.8,
        "sparse": 0.03,
        "unknown": 0.0,
    }.items():
        times = np.cumsum(rng.integers(1, 6, 300))
        values = np.where(
            rng.random(300) < non_null_fraction, rng.normal(size=300), np.nan
        )
        columns = {"time": times, "block": times // 20, "line": values, "step": values}
        series_pdfs.append(
            pd.DataFrame({"name": name, "copies": rng.integers(1, 4, 300), **columns})
        )
    return pd.concat(series_pdfs, ignore_index=True)


@pytest.mark.parametrize("options", [{}, {"copies": "copies"}, {"axis": "time"}])
def test_fill_missing_matches_pandas_across_blocks(spark, spread_out, series, options):
    filled_pdf = fill_missing(
        from_arrow(
            spark, pa.table(series.sample(frac=1, random_state=0, ignore_index=True))
        ),
        series=["name"],
        block="block",
        order=["time"],
        linear=["line"],
        carried=["step"],
        **options,
    ).toPandas()

    for name, group in series.groupby("name"):
        group = (
            group.loc[group.index.repeat(group.copies)]
            if "copies" in options
            else group
        )
        group = group.set_index("time")
        method = "index" if "axis" in options else "linear"
        is_first_occurrence = ~group.index.duplicated()
        actual = filled_pdf[filled_pdf.name == name].sort_values("time")
        expected = group.line.interpolate(method, limit_direction="both")[
            is_first_occurrence
        ]
        np.testing.assert_allclose(actual.line, expected, atol=1e-12)
        np.testing.assert_array_equal(
            actual.step, group.step.ffill().bfill()[is_first_occurrence]
        )


def make_weather_reports(spark, temperatures: dict[float, str | None]):
    """Build one town's weather reports at hour offsets from a midnight just before a DST change."""
    start = datetime(2023, 3, 25)
    rows = [
        ("T", str(start + timedelta(hours=hour)), temperature, "120", "-3", None, "0,5")
        for hour, temperature in temperatures.items()
    ]
    return create_small_df(spark, rows, schemas.WEATHER_OBSERVATIONS_SCHEMA)


def collect_temperatures(clean_df) -> list[float]:
    return [
        value for _, value in collect_sorted_rows(clean_df, "ts_hour", "temperature_c")
    ]


def test_interpolation_is_positional_unless_by_time_is_set(spark):
    raw_df = make_weather_reports(
        spark, {0: None, 1: "10", 2: "-70", 9: "err", 11: "16,0", 12: "80"}
    )
    assert collect_temperatures(weather.clean_weather(raw_df)) == pytest.approx(
        [10, 10, 12, 14, 16, 16]
    )
    by_time_df = weather.clean_weather(raw_df, by_time=True)
    assert collect_temperatures(by_time_df) == pytest.approx(
        [10, 10, 10.6, 14.8, 16, 16]
    )


def test_keeps_first_report_per_hour_unless_resampled(spark):
    raw_df = make_weather_reports(spark, {0: "10", 0.5: "20"})
    columns = (
        "temperature_c",
        "humidity_pct",
        "radiation_wm2",
        "wind_kmh",
        "precipitation_mm",
    )
    assert collect_sorted_rows(weather.clean_weather(raw_df), *columns) == [
        (10, 100, 0, None, 0.5)
    ]
    assert collect_sorted_rows(
        weather.clean_weather(raw_df, resample=True), *columns
    ) == [(15, 100, 0, None, 1)]


def test_outages_up_to_one_day_are_interpolated_at_any_offset(spark):
    hours = [*range(0, 25 * 40, 25), 25 * 39 + 26]
    clean_df = weather.clean_weather(
        make_weather_reports(spark, {hour: str(hour / 25) for hour in hours})
    )
    filled_df = weather.interpolate_short_outages(clean_df)
    expected_hours = [*range(25 * 39 + 1), hours[-1]]
    assert collect_temperatures(filled_df) == pytest.approx(
        [hour / 25 for hour in expected_hours]
    )
