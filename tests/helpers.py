"""Test helpers for building small DataFrames and inspecting results and query plans."""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from metermill.operators.frames import create_small_df
from metermill.sources import schemas


def from_arrow(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert an Arrow table to a DataFrame, mapping naive timestamps to ``timestamp_ntz``."""
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def raw_readings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """A meter export of (building_id, ts, energy, consumption, unit) rows."""
    return create_small_df(spark, rows, schemas.METER_READINGS_SCHEMA)


def apply_column_function(
    spark: SparkSession, function: Callable[[Column], Column], values, data_type: str
) -> list:
    """Apply a column function to each value and return the results in input order."""
    input_df = create_small_df(
        spark, enumerate(values), f"place int, value {data_type}"
    )
    results = input_df.select("place", function(col("value"))).collect()
    return [result for _, result in sorted(results, key=lambda row: row[0])]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns, or all columns by default, as sorted tuples."""
    selected_columns = list(columns or df.columns)
    return [
        tuple(row)
        for row in df.select(selected_columns).orderBy(selected_columns).collect()
    ]


def count_files_read(df: DataFrame) -> int:
    """Count the files that ``df`` scans after partition pruning."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(scan.selectedPartitions().totalNumberOfFiles() for scan in scans)


def get_scanned_paths(df: DataFrame) -> list[str]:
    """Return the table path of each Parquet scan in the physical plan of ``df``."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    scans = (node for node in nodes if node.nodeName().startswith("Scan parquet"))
    return [scan.relation().location().rootPaths().mkString(",") for scan in scans]
