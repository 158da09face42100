"""Test the output and shuffles of threshold alert micro-batches. All readings are synthetic."""

from datetime import datetime

import pytest

from metermill.operators import lookups
from metermill.operators.frames import create_small_df
from metermill.operators.readings import valid_readings
from metermill.streaming import monitoring
from tests.helpers import raw_readings, collect_sorted_rows
from tests.test_footprint import get_shuffle_columns

LIMITS = [("A", "gaz", 10.0), (None, "gaz", 10.0)]
READINGS = [
    *[("A", "2023-01-02 07:00:00", "gaz", "11", "kWh")] * 2,
    ("A", "02/01/2023 07:00", "gaz", "11,0", None),
    ("A", "2023-01-02 07:00:00", "gaz", "12", "kWh"),
    ("A", "2023-01-02 08:00:00", "gaz", "10", "kWh"),
    ("A", "2023-01-02 09:00:00", "gaz", None, "kWh"),
    ("A", None, "gaz", "50", "kWh"),
    ("A", "2023-01-02 07:00:00", None, "50", "kWh"),
    ("B", "2023-01-02 07:00:00", "gaz", "50", "kWh"),
    (None, "2023-01-02 07:00:00", "gaz", "50", "kWh"),
]


@pytest.mark.parametrize("broadcast_bytes, whole_shuffles", [(2**20, 0), (0, 1)])
def test_deduplicates_only_readings_above_their_limit(
    spark, folder, spread_out, monkeypatch, broadcast_bytes, whole_shuffles
):
    shuffles = []
    original_write = monitoring.write_parquet

    def spy_write_parquet(df, target):
        shuffles[:] = get_shuffle_columns(df)
        return original_write(df, target)

    monkeypatch.setattr(monitoring, "write_parquet", spy_write_parquet)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", broadcast_bytes)
    limits_df = create_small_df(
        spark, LIMITS, "building_id string, energy string, alert_limit double"
    )
    job = monitoring.ThresholdAlerts(folder, limits_df)
    for batch_id, rows in enumerate([READINGS[:3], [], READINGS]):
        valid_df = valid_readings(raw_readings(spark, rows))
        job.absorb(
            valid_df.select("building_id", "energy", "ts", "consumption"), batch_id
        )

    alert_ts = datetime(2023, 1, 2, 7)
    assert collect_sorted_rows(job.result()) == [
        ("A", "gaz", alert_ts, value, 10.0) for value in (11.0, 12.0)
    ]
    unfiltered_shuffles = [
        columns
        for columns in shuffles
        if "ts" in columns and "alert_limit" not in columns
    ]
    assert len(unfiltered_shuffles) == whole_shuffles
