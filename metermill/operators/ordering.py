"""Top-k selection and row numbering without sorting a large table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, row_number, spark_partition_id

from metermill.sources.scratch import materialize

SortKeys = Sequence[Column | str]


def top_k(
    df: DataFrame, k: int, sort_keys: SortKeys, position_col: str = "sort_position"
) -> DataFrame:
    """Return the first ``k`` rows, numbered from 1. Each task emits only its local top ``k``."""
    return add_row_number_single_partition(
        df.orderBy(*sort_keys).limit(k), sort_keys, position_col
    )


def global_window() -> WindowSpec:
    """Return an unpartitioned window. It runs in one task, so use it only on bounded-size tables."""
    return Window.partitionBy()


def add_row_number_single_partition(
    df: DataFrame, sort_keys: SortKeys, position_col: str = "sort_position"
) -> DataFrame:
    """Add a 1-based row number in a single task. Use only on bounded-size tables."""
    return df.withColumn(
        position_col, row_number().over(global_window().orderBy(*sort_keys))
    )


def add_row_number(
    df: DataFrame, sort_keys: SortKeys, position_col: str = "sort_position"
) -> DataFrame:
    """Add a 1-based row number to a table of any size. ``sort_keys`` should end in a unique key."""
    sliced_df = assign_range_slices(df, sort_keys)
    preceding_rows = F.sum("count").over(global_window().orderBy("slice_no")) - col(
        "count"
    )
    offsets_df = (
        sliced_df.groupBy("slice_no")
        .count()
        .select("slice_no", preceding_rows.alias(position_col))
    )
    row_number_in_slice = row_number().over(
        Window.partitionBy("slice_no").orderBy(*sort_keys)
    )
    # Safe to broadcast: there is one offset per shuffle partition, regardless of the row count.
    return (
        sliced_df.join(broadcast(offsets_df), "slice_no")
        .withColumn(position_col, col(position_col) + row_number_in_slice)
        .drop("slice_no")
    )


def assign_range_slices(df: DataFrame, sort_keys: SortKeys) -> DataFrame:
    """Range-partition the rows into similarly sized slices and add the partition ID as ``slice_no``.

    Spark samples the range boundaries, so the result is materialized to give every downstream
    consumer the same slices.
    """
    partitioned_df = df.repartitionByRange(*sort_keys)
    return materialize(
        partitioned_df.withColumn("slice_no", spark_partition_id()), "slices"
    )


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], sort_keys: SortKeys, *, with_ties: bool = False
) -> DataFrame:
    """Return the first row per key, optionally with ties. Spark drops the rest before shuffling."""
    rank_function = F.rank() if with_ties else row_number()
    rank = rank_function.over(Window.partitionBy(*keys).orderBy(*sort_keys))
    return df.withColumn("_place", rank).filter(col("_place") == 1).drop("_place")
