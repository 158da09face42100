"""Test threshold boundaries, analysis options and the action plan."""

from datetime import date, datetime, timedelta

import pytest

from metermill.domain import HOURS_PER_YEAR
from metermill.operators import actions, anomalies, audits, enrichment
from metermill.operators.frames import create_small_df
from metermill.sources import schemas
from tests.helpers import collect_sorted_rows

HOURLY_SCHEMA = """
    building_id string, energy string, unit string, reading_date date, hour_of_day int,
    consumption double
"""
MONDAY = datetime(2024, 1, 1)


def make_buildings(spark, **buildings: tuple[int, str]):
    rows = [
        (building_id, building_id, "ecole", "T", area, 1990, rating, 1)
        for building_id, (area, rating) in buildings.items()
    ]
    return create_small_df(spark, rows, schemas.BUILDINGS_SCHEMA)


def make_hourly_readings(spark, **consumption: list[float]):
    timestamps = (
        MONDAY + timedelta(hours=offset)
        for offset in range(max(map(len, consumption.values())))
    )
    rows = [
        (building_id, "gaz", "kWh", ts.date(), ts.hour, float(values[offset]))
        for offset, ts in enumerate(timestamps)
        for building_id, values in consumption.items()
        if offset < len(values)
    ]
    return create_small_df(spark, rows, HOURLY_SCHEMA)


def priced(spark, buildings=None, **consumption: list[float]):
    """Build consecutive hourly gas readings priced at 0.1 per unit. Buildings default to 100 m2, rated C."""
    buildings = make_buildings(
        spark, **(buildings or dict.fromkeys(consumption, (100, "C")))
    )
    tariffs_df = create_small_df(
        spark, [(date.min, date.max, "gaz", 0.1)], schemas.TARIFFS_SCHEMA
    )
    return enrichment.price_readings(
        make_hourly_readings(spark, **consumption), buildings, tariffs_df
    )


def test_zscore_of_exactly_three_is_not_a_spike(spark):
    priced_df = priced(
        spark,
        edge=[0.4, 1.0] + [0.7] * 17,
        drop=[100] * 11 + [0],
        flat=[0.1] * 30,
        single=[5],
    )
    assert collect_sorted_rows(
        anomalies.consumption_spikes(priced_df), "building_id", "zscore"
    ) == [("drop", pytest.approx(-3.175426))]
    anomaly_log_df = anomalies.anomaly_log(priced_df).filter("building_id = 'drop'")
    assert collect_sorted_rows(anomaly_log_df, "anomaly_type") == [
        ("pic_conso",),
        ("sous_conso",),
    ]


def test_exactly_three_times_peer_median_is_not_flagged(spark):
    intensity_df = enrichment.compute_energy_intensity(
        make_hourly_readings(spark, B=[9, 9, 9, 27, 28]),
        make_buildings(spark, B=(1000, "C")),
    )
    assert collect_sorted_rows(
        anomalies.filter_above_peer_median(intensity_df), "intensity"
    ) == [(0.028,)]


def test_sigma_clipping_removes_masked_outliers_up_to_max_iterations(spark):
    geometric_series = [0.0] * 12 + [0.01 * 3**step for step in range(13)]
    hourly_df = make_hourly_readings(
        spark,
        masked=[1, 2] * 20 + [50, 5000],
        ladder=geometric_series,
        flat=[0.1] * 9,
        single=[5],
    )
    baselines_df = anomalies.compute_sigma_clipped_baselines(hourly_df)
    assert collect_sorted_rows(
        baselines_df, "building_id", "kept_rows", "rounds_used"
    ) == [
        ("flat", 9, 0),
        ("ladder", 15, 10),
        ("masked", 40, 2),
        ("single", 1, 0),
    ]


def test_only_top_decile_is_shortlisted_for_high_intensity(spark):
    priced_df = priced(
        spark, **{f"B{consumption:02}": [consumption] for consumption in range(1, 12)}
    )
    shortlist_df = audits.build_audit_shortlist(audits.build_audit_scorecard(priced_df))
    assert collect_sorted_rows(shortlist_df, "building_id", "sort_position") == [
        ("B11", 1)
    ]


def test_action_plan_ranks_urgent_and_costly_buildings_first(spark):
    normal_week = [
        1.0 if hour // 24 < 5 and 6 <= hour % 24 <= 22 else 0.2 for hour in range(168)
    ]
    spiky_week = [
        400.0 if hour in range(10, 16) else 4 * value
        for hour, value in enumerate(normal_week)
    ]
    buildings = dict(
        sound=(100, "B"), always_on=(1000, "F"), spiky=(100, "A"), token=(1, "C")
    )
    priced_df = priced(
        spark,
        buildings,
        sound=normal_week,
        always_on=[50] * 168,
        spiky=spiky_week,
        token=normal_week,
    )
    plan_df = actions.build_action_plan(priced_df)
    assert collect_sorted_rows(
        plan_df, "sort_position", "building_id", "priority", "horizon", "action"
    ) == [
        (1, "spiky", "high", "immediate", "inspect_equipment"),
        (2, "spiky", "high", "renovation", "modernise_equipment"),
        (3, "token", "medium", "immediate", "measure_floor_area"),
        (4, "always_on", "low", "short_term", "adjust_heating_hours"),
        (5, "always_on", "low", "renovation", "insulate"),
        (6, "sound", "low", "none", "keep_monitoring"),
    ]
    off_hours_per_year = normal_week.count(0.2) / 168 * HOURS_PER_YEAR
    assert collect_sorted_rows(
        plan_df.filter("building_id = 'always_on'"), "action", "yearly_saving"
    ) == [
        (
            "adjust_heating_hours",
            pytest.approx(25 * 0.1 * off_hours_per_year, abs=0.01),
        ),
        ("insulate", pytest.approx((438 - 150) * 1000 * 0.1)),
    ]
