"""Test the shuffle, per-task memory and disk footprint of jobs. All rows are synthetic."""

import gzip
import io
import re
from contextlib import redirect_stdout
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from metermill import session
from metermill.operators import anomalies, enrichment
from metermill.plans.catalog import PLANS
from metermill.plans.estate import DataStages
from metermill.sources.csv_files import write_csv
from metermill.sources.parquet_files import write_parquet
from metermill.sources.scratch import materialize
from tests.compare import assert_same_rows


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


@pytest.fixture(scope="module")
def estate(spark, awkward_dir) -> DataStages:
    return DataStages(spark, awkward_dir)


@pytest.fixture(scope="module")
def tables(estate) -> tuple[DataFrame, ...]:
    """Return the enrichment inputs: hourly readings, buildings, weather and tariffs."""
    hourly_df, weather_df = estate.staged_hourly_and_weather()
    return hourly_df, estate.buildings(), weather_df, estate.tariffs()


def test_weather_join_shuffles_hourly_rows_before_other_columns_are_added(
    tables, spread_out
):
    shuffles = [
        columns
        for columns in get_shuffle_columns(enrichment.enrich(*tables))
        if "consumption" in columns
    ]
    assert shuffles == [{*tables[0].columns, "town"}]


def test_adding_town_first_preserves_rows_with_duplicate_buildings_and_null_towns(
    tables,
):
    hourly_df, buildings_df, _, tariffs_df = tables
    no_town_df = buildings_df.drop("town")
    dirty_buildings_df = buildings_df.union(buildings_df).unionByName(
        no_town_df, allowMissingColumns=True
    )
    expected_df = enrichment.price_readings(hourly_df, dirty_buildings_df, tariffs_df)
    actual_df = enrichment.price_readings(
        enrichment.add_town(hourly_df, dirty_buildings_df),
        dirty_buildings_df,
        tariffs_df,
    )
    assert_same_rows(actual_df.select(expected_df.columns), expected_df)


def test_materialize_cleans_up_shuffle_files(spark):
    files_before = list_shuffle_files(spark)
    materialize(spark.range(100).repartition(3))
    assert list_shuffle_files(spark) <= files_before


@pytest.mark.parametrize("write", [write_parquet, write_csv])
def test_write_cleans_up_shuffle_files(spark, folder, write):
    files_before = list_shuffle_files(spark)
    write(spark.range(100).repartition(3), folder / "rows")
    assert list_shuffle_files(spark) <= files_before


def test_materialized_readings_are_shuffled_without_partial_aggregates(
    tables, spread_out
):
    enriched_df = materialize(enrichment.enrich(*tables))
    [shuffle_columns] = get_shuffle_columns(
        enrichment.build_building_hour_features(enriched_df)
    )
    assert shuffle_columns < set(enriched_df.columns)


def test_weather_join_and_daily_aggregation_share_one_shuffle(estate, spread_out):
    daily_df = (
        estate.with_weather()
        .groupBy("energy", *enrichment.TOWN_DAY_KEY)
        .avg("temperature_c")
    )
    dedup_shuffle, weather_join_shuffle = (
        columns for columns in get_shuffle_columns(daily_df) if "energy" in columns
    )
    assert "ts" in dedup_shuffle and "hour_of_day" in weather_join_shuffle


def test_anomaly_log_computes_moments_without_reading_weather(
    spark, estate, monkeypatch
):
    input_files = []
    original_attach = anomalies.attach

    def spy_attach(df, moments_df, join_keys):
        input_files.extend(moments_df.inputFiles())
        return original_attach(df, moments_df, join_keys)

    monkeypatch.setattr(anomalies, "attach", spy_attach)
    PLANS["anomaly_log"](spark, estate)
    assert input_files and not any("metermill-weather" in file for file in input_files)


def test_building_hour_features_join_weather_without_reshuffling(estate, spread_out):
    shuffles = get_shuffle_columns(estate.features())
    assert shuffles and not any(
        {"electricity", "area_m2"} & columns for columns in shuffles
    )


def test_shuffle_partitions_scale_with_input_size_unless_set_by_user(
    spark, awkward_dir, monkeypatch
):
    stages = DataStages(spark.newSession(), awkward_dir)
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    input_bytes = stages.find("meter_readings").size()

    def get_initial_partitions(bytes_per_partition: int) -> str | None:
        monkeypatch.setattr(session, "_INPUT_BYTES_PER_PARTITION", bytes_per_partition)
        stages.readings()
        return stages.spark.conf.get(conf_key, None)

    assert get_initial_partitions(1) == str(input_bytes)
    assert get_initial_partitions(input_bytes) is None
    stages.spark.conf.set(conf_key, "5")
    assert get_initial_partitions(1) == "5"


def test_town_energy_monthly_shuffles_readings_instead_of_partial_aggregates(
    spark, estate, spread_out
):
    monthly_df = PLANS["town_energy_monthly"](spark, estate)
    shuffles = [
        columns
        for columns in get_shuffle_columns(monthly_df)
        if "hour_of_day" in columns
    ]
    assert shuffles == [set(estate.hourly().columns)]


def test_duplicate_detection_uses_one_shuffle(spark, estate):
    assert len(get_shuffle_columns(PLANS["duplicate_reading_keys"](spark, estate))) == 1


def test_large_csv_is_read_in_small_splits_despite_low_parallelism(spark, folder):
    line = "B,2023-01-10 00:00:00,gaz,4,kWh\n"
    Path(folder.path, "meter_readings.csv").write_text(line * (40 * 2**20 // len(line)))
    single_core_session = spark.newSession()
    single_core_session.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    readings_df = DataStages(
        single_core_session, folder.path, one_line_records=True
    ).readings()
    assert readings_df.rdd.getNumPartitions() == 3
