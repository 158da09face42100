"""Check that streaming jobs match batch results in any arrival order and recover from crashes.

The readings and partially written files are synthetic.
"""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from metermill import cli
from metermill.operators.anomalies import compute_alert_thresholds
from metermill.sources.csv_files import write_csv
from metermill.streaming.monitoring import ThresholdAlerts


def delete_last_commit(job) -> None:
    """Delete the latest checkpoint commit to simulate a crash right after writing a batch."""
    commits_dir = Path(job.folder.path, "checkpoint", "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_cli_streams_csv_files_from_inbox(spark, folder, capsys):
    (folder / "meter_readings" / "a.csv").write_text(
        'header\nB,1/1/2023 0:30,gaz,"2,75",kWh\n'
    )
    path_args = ["--data", folder.path, "--inbox", folder.path, "--out", folder.path]
    assert (
        cli.main(["stream", "hourly_means", "--format", "csv", *path_args], spark) == 0
    )
    assert "2.75" in capsys.readouterr().out
