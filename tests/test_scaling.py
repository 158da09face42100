"""Tests for the physical plan properties needed to scale to large, skewed data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from metermill.functions.exact import COST
from metermill.operators import anomalies, lookups, readings, weather
from metermill.operators.ordering import assign_range_slices
from metermill.plans.catalog import PLANS
from metermill.plans.estate import DataStages
from tests.compare import assert_same_rows


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def largest_partition_share(df: DataFrame, partition_col) -> float:
    sizes = [row["count"] for row in df.groupBy(partition_col).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "name",
    [
        "cleaning_funnel",
        "date_order_impact",
        "extreme_consumers",
        "top_towns_monthly",
        "consumption_spikes",
        "closure_periods",
        "weather_gap_fill",
        "seasonal_means",
    ],
)
def test_raw_tables_are_scanned_once_without_python_udfs_or_cross_joins(
    spark, awkward_dir, name
):
    plan = get_final_plan(PLANS[name](spark, awkward_dir))
    assert len(re.findall(r"FileScan parquet \[building_id#\d+,ts#", plan)) <= 1
    assert len(re.findall(r"FileScan parquet \[town#\d+,ts#", plan)) <= 1
    assert "FileScan" in plan
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)


def test_each_raw_value_is_parsed_once(spark, small_dir):
    plan = get_final_plan(DataStages(spark, small_dir).priced())
    time_pattern_count, number_pattern_count = 2, 1
    assert plan.count("RLIKE") == time_pattern_count + number_pattern_count


def test_tariffs_are_broadcast_only_below_size_threshold(
    spark, small_dir, spread_out, monkeypatch
):
    stages = DataStages(spark, small_dir)
    broadcast_df = stages.priced()
    assert get_final_plan(broadcast_df).count("BroadcastHashJoin") == 1
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 100)
    shuffled_df = stages.priced()
    assert "Broadcast" not in get_final_plan(shuffled_df)
    assert_same_rows(shuffled_df, broadcast_df)


@pytest.fixture
def flood(spark) -> DataFrame:
    """Return a year of skewed timestamps from one source, a third of which are identical."""
    minutes_expr = "if(id % 3 = 0, 0, id * 10)"
    return spark.range(52_560).selectExpr(
        f"string(timestampadd(MINUTE, {minutes_expr}, TIMESTAMP_NTZ '2023-01-01 00:00:00')) AS ts"
    )


def test_cleaning_spreads_skewed_building_across_partitions(flood, spread_out):
    fields = {"building_id": "B", "energy": "gaz", "consumption": "1", "unit": "kWh"}
    raw_df = flood.withColumns({name: lit(value) for name, value in fields.items()})
    hourly_df = readings.hourly_means(
        readings.repartition_by_building_and_day(readings.clean_readings(raw_df))
    )
    assert largest_partition_share(hourly_df, spark_partition_id()) < 0.2
    assert re.search(
        r"Exchange hashpartitioning\(ts#.*\n.*partial_min", get_final_plan(hourly_df)
    )


def test_gap_filling_spreads_skewed_town_across_partitions(flood, spread_out):
    columns = ("town", *weather.WEATHER_MEASURES)
    clean_df = weather.clean_weather(
        flood.withColumns({name: lit("1") for name in columns})
    )
    assert (
        largest_partition_share(
            clean_df.where("temperature_c > 0"), spark_partition_id()
        )
        < 0.2
    )


def test_salted_join_spreads_hot_key_across_partitions(
    spark, flood, spread_out, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    df = flood.distinct().selectExpr("ts", "length(ts) AS id")
    joined_df = lookups.salted_join(df, spark.range(100), ["id"], spread_by="ts")
    assert joined_df.count() == df.count()
    assert largest_partition_share(joined_df, spark_partition_id()) < 0.4


def test_range_slices_are_balanced_and_ordered(spark, spread_out):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS score")
    sliced_df = assign_range_slices(df, ["score", "id"])
    assert largest_partition_share(sliced_df, "slice_no") < 0.2
    slice_numbers = [row.slice_no for row in sliced_df.orderBy("score", "id").collect()]
    assert slice_numbers == sorted(slice_numbers)


def test_zscore_handles_group_of_ten_million_large_readings(spark):
    df = spark.range(10**7).selectExpr(
        "id", "'ecole' AS kind", "9999d + id % 2 AS consumption"
    )
    scored_row = anomalies.add_zscore(df, by=["kind"]).where("id = 1").first()
    assert (scored_row.building_mean, scored_row.zscore) == (
        9999.5,
        pytest.approx(1, abs=1e-6),
    )


def test_sum_is_exact_where_double_would_lose_precision(spark):
    df = spark.range(3000, numPartitions=1).selectExpr(
        "if(id < 1000, 1e10d, 0.001d) AS cost"
    )
    assert df.agg(COST.sum()).first()[0] == 1e13 + 2
