"""Test the batch run and other commands through the CLI, using CSV inputs.

The malformed lines, partially written files and outages are simulated.
"""

import json
from pathlib import Path

import pytest

from metermill import cli
from metermill.jobs.outputs import OutputPaths
from metermill.plans.catalog import PLANS
from metermill.sources.csv_files import read_csv, write_csv
from metermill.sources.inputs import Inputs
from metermill.sources.parquet_files import read_parquet
from metermill.sources.storage import HadoopLocation
from tests.compare import SqlResults


@pytest.fixture(scope="module")
def expected(small_dir) -> SqlResults:
    return SqlResults(small_dir)


@pytest.fixture(scope="module")
def csv_dir(spark, small_dir, tmp_path_factory) -> str:
    location = HadoopLocation(spark, str(tmp_path_factory.mktemp("csv")))
    for table_name in (
        "meter_readings",
        "weather_observations",
        "buildings",
        "tariffs",
    ):
        write_csv(
            Inputs(spark, small_dir).table(table_name), location / f"{table_name}.csv"
        )
    return location.path


def test_resume_reruns_job_when_inputs_change(spark, folder):
    readings_file = folder / "meter_readings.csv"
    command = ["run", "--data", folder.path, "--out", folder.path, "--resume"]
    for row_count in (1, 2):
        readings_file.write_text(
            "header\n" + "B,2023-01-01 00:00:00,gaz,1,kWh\n" * row_count
        )
        assert cli.main([*command, "--job", "audit_raw_readings"], spark) == 0
        assert read_csv(OutputPaths(folder).raw_audit).first().total_rows == row_count


def test_job_rejects_partially_written_input(spark, folder, caplog):
    (OutputPaths(folder).enriched / "part-00000.parquet").write_text("half a file")
    command = [
        "run",
        "--data",
        folder.path,
        "--out",
        folder.path,
        "--job",
        "anomaly_log",
    ]
    assert cli.main(command, spark) == 1
    assert "unfinished" in caplog.text


def test_ingest_validates_delivery_without_merging(spark, folder):
    (folder / "late" / "a.csv").write_text("B,noon,gaz,2,kWh\nB,noon,gaz,2,5,kWh\n")
    command = ["ingest", "--delivery", (folder / "late").path, "--out", folder.path]
    assert cli.main(command, spark) == 0
    outputs = OutputPaths(folder)
    assert read_parquet(outputs.late_readings).collect() == [
        ("B", "noon", "gaz", "2", "kWh")
    ]
    assert read_parquet(outputs.quarantined_lines).first()[:3] == (
        "a.csv",
        2,
        "malformed",
    )
    assert not outputs.hourly_store.exists()


def test_inspect_profiles_file_with_unknown_schema(spark, folder, capsys):
    (folder / "new.csv").write_text("site,area\nfirst,1\nsecond,2\nthird,\n")
    assert cli.main(["--rows", "2", "inspect", (folder / "new.csv").path], spark) == 0
    stdout = capsys.readouterr().out.replace(" ", "")
    assert (
        "|second|2|" in stdout
        and "third" not in stdout
        and "|area|2|int|3|1|" in stdout
    )


def test_list_prints_every_plan_with_description(capsys):
    assert cli.main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(PLANS)
    assert all(plan.__doc__ for plan in PLANS.values())
