"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def with_pushdown_barrier(columns: Mapping[str, Column]) -> Column:
    """Wrap named columns for a ``select`` so that downstream filters do not recompute them.

    Predicate pushdown moves a filter below a projection by inlining the projected expression into
    each condition, which would parse every raw value four or five times. Filters on a generator's
    output cannot be pushed down, so this uses a generator that yields exactly one row.
    """
    return inline(array(named_struct(columns)))


def named_struct(fields: Mapping[str, object]) -> Column:
    """Build a struct from a mapping of field names to columns or literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator expression that yields one row per record of columns or literals."""
    return inline(array(*map(named_struct, records)))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as the labels a report must always show.

    The rows are passed through Arrow, so Spark knows their size and starts no Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def tagged_union(
    dfs: Mapping[object, DataFrame], tag_col: str, *, distinct: bool = False
) -> DataFrame:
    """Union all DataFrames, prepending a ``tag_col`` column with each one's key in ``dfs``.

    With ``distinct``, rows are deduplicated within each source DataFrame.
    """
    tagged = union_all(
        df.select(lit(key).alias(tag_col), "*") for key, df in dfs.items()
    )
    return tagged.distinct() if distinct else tagged


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in ``columns``. Unlike ``dropna``, this is pushed down to the scan."""
    return df.where(reduce(Column.__and__, (col(name).isNotNull() for name in columns)))


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return duplicate keys with their row count in ``copies`` and any extra ``aggregates``."""
    key_counts = df.groupBy(*keys).agg(count("*").alias("copies"), *aggregates)
    return key_counts.where(col("copies") > 1)
