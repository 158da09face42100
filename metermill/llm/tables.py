"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from metermill.session import temporary_defaults
from metermill.sources.scratch import materialize, materialize_with_cleanup

MAX_BROADCAST_QUERY_BYTES = 32 * 2**20
_INDEX_ROWS_PER_SALT = 8

# Parquet options for tables with megabyte-sized rows. A reader decodes a whole row group at once.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}
_MATERIALIZE_CONF = {
    # Once a table is materialized, its upstream shuffle files are not needed for recovery.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def stored(rows: DataFrame, label: str, *, large_rows: bool = False) -> DataFrame:
    """Write ``rows`` to the shared checkpoint directory, clean up shuffle files, and read back."""
    with temporary_defaults(rows.sparkSession, _MATERIALIZE_CONF):
        return materialize(rows, label, LARGE_ROW_WRITE_OPTIONS if large_rows else None)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``compute`` and clean up its intermediate tables and shuffles."""
    with temporary_defaults(spark, _MATERIALIZE_CONF):
        return materialize_with_cleanup(spark, compute, label)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def collect_sum(rows: DataFrame, value: Column) -> int:
    """Return the sum of ``value``, or 0 if there are no rows."""
    return rows.agg(F.sum(value)).first()[0] or 0


def merge_spans(
    spans: DataFrame, by: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Merge overlapping or adjacent half-open spans (``start``, ``end``) within each key."""
    window = Window.partitionBy(*by).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    group_start = when(
        prev_max_end.isNull() | (col("start") > prev_max_end), col("start")
    )
    return (
        spans.withColumn("opened_at", group_start)
        .withColumn("start", F.max("opened_at").over(window))
        .groupBy(*by, "start")
        .agg(F.max("end").alias("end"), *aggregations)
    )


def cross_join_query_blocks(
    index: DataFrame,
    key: str,
    queries: DataFrame,
    query_bytes: Column,
    block_bytes: int,
) -> DataFrame:
    """Cross join the index with each ``block`` of queries, held in the array column ``queries``.

    ``key`` identifies an index row, and ``query_bytes`` gives the size of a query. The queries are
    broadcast if their total size is small. Otherwise the index is salted into groups of a few rows,
    and the blocks are replicated for each salt and streamed through a sort-merge join.
    """
    total_bytes = collect_sum(queries, query_bytes)
    block_id = pmod(
        xxhash64(*queries.columns), lit(max(1, math.ceil(total_bytes / block_bytes)))
    )
    blocks_df = queries.groupBy(block_id.alias("block")).agg(
        collect_set(struct(*queries.columns)).alias("queries")
    )
    can_broadcast = total_bytes <= MAX_BROADCAST_QUERY_BYTES
    n_salts = (
        1 if can_broadcast else max(1, math.ceil(index.count() / _INDEX_ROWS_PER_SALT))
    )
    blocks_df = blocks_df.withColumn(
        "lane", explode(sequence(lit(0), lit(n_salts - 1)))
    )
    salted_df = index.withColumn("lane", pmod(F.hash(key), lit(n_salts)))
    return (
        (broadcast(blocks_df) if can_broadcast else blocks_df.hint("merge"))
        .join(salted_df, "lane")
        .drop("lane")
    )
