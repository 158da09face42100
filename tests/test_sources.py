"""Tests for reading and writing files. Malformed records and edge-case strings are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from metermill.jobs.concurrency import run_concurrently
from metermill.operators.frames import create_small_df
from metermill.plans.catalog import PLANS
from metermill.session import temporary_defaults
from metermill.sources import schemas
from metermill.sources.csv_files import read_csv, write_csv
from metermill.sources.inputs import Inputs
from metermill.sources.parquet_files import (
    repartition_for_write,
    read_parquet,
    write_parquet,
    write_partitioned,
)
from metermill.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    scratch_scope,
    materialize,
    materialize_with_cleanup,
)
from metermill.sources.storage import HadoopLocation
from tests.compare import assert_same_rows
from tests.helpers import raw_readings, collect_sorted_rows


def test_csv_round_trip_is_lossless(spark, folder):
    texts = [
        None,
        "",
        " a ",
        '"',
        '""',
        'a,"b"',
        "a\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "#é",
        "\t",
    ]
    timestamp = datetime(2023, 3, 26, 2)
    df = create_small_df(
        spark,
        [
            (text, index / 3, timestamp, date(1, 1, 1))
            for index, text in enumerate(texts)
        ],
        "text string, number double, time timestamp_ntz, day date",
    )
    write_csv(df.limit(2), folder / "table")
    assert collect_sorted_rows(write_csv(df, folder / "table")) == collect_sorted_rows(
        df
    )


@pytest.fixture(scope="module")
def with_line_breaks(spark, awkward_dir, tmp_path_factory) -> dict[str, str]:
    """Write the edge-case exports plus multiline records and return a directory per file format."""
    inputs = Inputs(spark, awkward_dir)
    root = HadoopLocation(spark, str(tmp_path_factory.mktemp("both")))
    readings = [
        ("B", "2023-01-01 00:00:00\n", "gaz", "1,5", "kWh"),
        ("B\r\n2", "2023-01-01 01:00:00", "gaz", "2", "kWh"),
        ("B", "2023-01-01 02:00:00", "gaz", 'fault:\nB,"no",signal,at,all', "kWh"),
    ]
    observation = (
        "Two\nlines",
        "2023-01-01 00:00:00",
        "1,5",
        "2",
        "3",
        "4",
        "no\nrain",
    )
    multiline_dfs = {
        "meter_readings": raw_readings(spark, readings),
        "weather_observations": create_small_df(
            spark, [observation], schemas.WEATHER_OBSERVATIONS_SCHEMA
        ),
    }
    for name, multiline_df in multiline_dfs.items():
        df = inputs.table(name).union(multiline_df)
        write_csv(df, root / "csv" / f"{name}.csv")
        write_parquet(df, root / "parquet" / f"{name}.parquet")
    return {
        file_format: (root / file_format).path for file_format in ("csv", "parquet")
    }


@pytest.mark.parametrize("name", ["audit_raw_readings", "clean_weather"])
def test_multiline_csv_results_match_parquet(spark, with_line_breaks, name):
    assert_same_rows(*(PLANS[name](spark, path) for path in with_line_breaks.values()))


@pytest.mark.parametrize("one_line_records", [False, True])
@pytest.mark.parametrize(
    "record", ["B7,t,gaz,18,10,kWh", "B7,t,gaz", 'B7,t,gaz,"1,kWh']
)
def test_malformed_record_raises(spark, tmp_path, record, one_line_records):
    (tmp_path / "meter_readings.csv").write_text(
        f'a,b,c,d,e\n{record}\nB1,t,gaz,"7,5",kWh\n'
    )
    readings_df = Inputs(spark, tmp_path, one_line_records=one_line_records).readings()
    with pytest.raises((PySparkException, Py4JJavaError), match="meter_readings.csv"):
        readings_df.select("energy").collect()


def test_single_line_csv_is_splittable_and_rejects_multiline_records(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "500"})
    csv_path = tmp_path / "meter_readings.csv"
    inputs = Inputs(spark, tmp_path, one_line_records=True)
    csv_path.write_text("a,b,c,d,e\n" + 'B1,t,gaz,"7,5",kWh\n' * 100)
    partition_ids = collect_sorted_rows(
        inputs.readings().selectExpr("spark_partition_id() AS task")
    )
    assert len(partition_ids) == 100 and len(set(partition_ids)) > 2
    csv_path.write_text('a,b,c,d,e\nB1,"t\n",gaz,1,kWh\n')
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED"):
        inputs.readings().collect()


def test_tariff_schema_mismatch_raises(spark, tmp_path):
    (tmp_path / "tariffs.csv").write_text("a,b,c,d\n2023-01-01,2023-12-31,gaz,cheap\n")
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED"):
        Inputs(spark, tmp_path).tariffs().collect()


def test_missing_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="buildings.parquet"):
        Inputs(spark, tmp_path).buildings()


def test_types_are_inferred_without_a_schema(folder):
    (folder / "file.csv").write_text("id,area,price\nB1,12,0.5\n")
    assert read_csv(folder).dtypes == [
        ("id", "string"),
        ("area", "int"),
        ("price", "double"),
    ]


def test_hot_partition_is_written_by_multiple_tasks(spark, folder, spread_out):
    df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, 0, id % 40) AS part")
    write_partitioned(
        repartition_for_write(df, ["part"], then_by=["id"]), folder, ["part"]
    )
    assert_same_rows(read_parquet(folder, df.schema), df)
    assert len(list(Path(folder.path).glob("part=0/*.parquet"))) >= 3
    assert len(list(Path(folder.path).glob("*/*.parquet"))) < 40 + 8


def test_materialized_tables_stay_in_checkpoint_dir_until_scope_exits(
    spark, folder, settings
):
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({CHECKPOINT_DIR_KEY: folder.path})
    with scratch_scope():
        run_concurrently(spark, {"other thread": lambda: materialize(spark.range(3))})
        result = materialize_with_cleanup(
            spark, lambda: materialize(spark.range(3)).filter("id > 0")
        )
        assert len(folder.names()) == 2 and collect_sorted_rows(result) == [(1,), (2,)]
    assert folder.exists() and not folder.names()


def test_temporary_defaults_respect_session_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with temporary_defaults(spark, {configured_key: "1", unset_key: "1"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "1")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
