"""Tests for packing readings into compact rows per meter and day. All test data is synthetic."""

import random
import re
from datetime import date, datetime, timedelta
from itertools import product

import pytest

from metermill.domain import ENERGY_COLUMNS
from metermill.operators import readings
from metermill.operators.frames import create_small_df
from metermill.plans.catalog import PLANS
from metermill.plans.estate import DataStages
from metermill.sources import schemas
from tests.helpers import raw_readings, collect_sorted_rows
from tests.test_scaling import get_final_plan

BUILDINGS = [f"BLD{number:08}" for number in range(40)]
HOURS = [str(datetime(2023, 3, 1) + timedelta(hours=hour)) for hour in range(30 * 24)]
READING_COUNT = len(BUILDINGS) * len(HOURS) * len(ENERGY_COLUMNS)


def get_shuffle_write_bytes(spark) -> int:
    """Return the total shuffle bytes written by the local session so far."""
    spark_context = spark._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty(30_000)
    return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()


@pytest.fixture(scope="module")
def town_dir(spark, tmp_path_factory) -> str:
    """Write a month of hourly meter and weather data for one town and return its directory."""
    randrange = random.Random(2).randrange
    data_dir = tmp_path_factory.mktemp("town")
    tariff_period = (date(2023, 1, 1), date(2023, 12, 31))
    tables = {
        "meter_readings": [
            (building, ts, energy, f"{randrange(200) * 1.37:.2f}", "kWh")
            for ts, building, energy in product(
                HOURS, BUILDINGS, ENERGY_COLUMNS.values()
            )
        ],
        "weather_observations": [
            ("T", ts, str(randrange(20)), "60", "100", "5", "0") for ts in HOURS
        ],
        "buildings": [
            (building, "School", "ecole", "T", 100, 1990, "C", 10)
            for building in BUILDINGS
        ],
        "tariffs": [
            (*tariff_period, energy, 0.5) for energy in ENERGY_COLUMNS.values()
        ],
    }
    for name, rows in tables.items():
        df = create_small_df(spark, rows, schemas.INPUT_SCHEMAS[name])
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_packing_preserves_hourly_means_for_any_value_or_unit(spark, spread_out):
    units = ["kWh", "m3", "m³", "ÿÿÿ", "", "m", "m\0", "m ", "€", "kWh/h", None]
    two_decimal_values = ["0", "-0", "0.01", "1", "1,01", "0.29", "9999.99", "10000"]
    times = [
        "00:00:00",
        "00:59:59",
        "01:00:00",
        "02:30:00",
        "02:45:00",
        "02:50:00",
        "23:59:59",
    ]
    choice = random.Random(3).choice
    cases = product(
        units,
        units,
        [two_decimal_values, [*two_decimal_values, "1.005", "1e-9"], ["7"]],
        [1, 3, 20],
    )
    rows = [
        (
            str(meter),
            f"2023-03-26 {choice(times)}",
            "gaz",
            choice(values),
            choice(meter_units),
        )
        for meter, (*meter_units, values, count) in enumerate(cases)
        for _ in range(count)
    ]
    raw_df = raw_readings(spark, rows)
    expected = readings.hourly_means(readings.clean_readings(raw_df))
    actual = readings.clean_hourly_means(raw_df)
    assert actual.dtypes == expected.dtypes
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_buildings_and_tariffs_are_joined_before_exploding_to_hours(spark, town_dir):
    plan = get_final_plan(DataStages(spark, town_dir).features())
    hourly_plan, daily_plan = plan.split("Generate posexplode", 1)
    join_pattern = r"Join \[(building_id|energy)#"
    assert not re.search(join_pattern, hourly_plan)
    assert set(re.findall(join_pattern, daily_plan)) == {"building_id", "energy"}


@pytest.mark.parametrize(
    "name",
    [
        "load_profile",
        "seasonal_means",
        "season_pair_densities",
        "electricity_density",
    ],
)
def test_shuffle_bytes_per_reading_stay_low(spark, town_dir, name):
    bytes_before = get_shuffle_write_bytes(spark)
    assert PLANS[name](spark, town_dir).collect()
    assert 0 < (get_shuffle_write_bytes(spark) - bytes_before) / READING_COUNT < 16
