"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using native Spark expressions.

A row's shard depends only on its key and the number of shards. No hash ring or lookup table is
needed, and adding a shard moves 1/(n+1) of the rows, all of them into the new shard.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from metermill.llm.tables import stored

# The multiplier of the published algorithm's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757
# A key needs about ln(n) jumps. Even with 2^31 shards, the probability of 128 is below 10^-50.
_MAX_JUMPS = 128
_LOW_32_BITS_MASK = 2**32 - 1


def jump_hash(key: Column, n_shards: int) -> Column:
    """Return the zero-based shard index for a 64-bit key."""
    if not 0 < n_shards < 2**31:
        raise ValueError(f"n_shards must be a positive 32-bit number, not {n_shards}")

    def make_state(seed: Column, shard: Column, next_shard: Column) -> Column:
        return struct(
            seed.alias("seed"), shard.alias("shard"), next_shard.alias("next_shard")
        )

    def jump(state: Column, _: Column) -> Column:
        seed = _next_seed(state["seed"])
        jump_factor = lit(float(2**31)) / (shiftrightunsigned(seed, 33) + 1)
        next_state = make_state(
            seed,
            state["next_shard"],
            ((state["next_shard"] + 1) * jump_factor).cast("long"),
        )
        return when(state["next_shard"] < n_shards, next_state).otherwise(state)

    zero = lit(0).cast("long")
    iterations = sequence(lit(1), lit(min(n_shards, _MAX_JUMPS)))
    return aggregate(iterations, make_state(key.cast("long"), zero, zero), jump)[
        "shard"
    ].cast("int")


def shard_for_key(key: Column, n_shards: int) -> Column:
    """Return the shard for a key of any type. Keys are hashed as strings, so 7 and "7" match."""
    return jump_hash(xxhash64(key.cast("string")), n_shards)


def assign_shards(
    df: DataFrame, n_shards: int, key: str = "doc_id", order: Sequence[Column] = ()
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are sorted by ``order`` and then by a row hash, which shuffles each shard
    deterministically. Large shards are numbered in parallel across multiple tasks.

    All rows are kept regardless of their text. Rows with the same key share a shard, as do rows
    with a null key; duplicate rows get distinct slots. Existing ``shard`` and ``slot`` columns are
    replaced. Empty input gives an empty result.
    """
    df = df.drop("shard", "slot")
    hashable_cols = [
        f"`{name.replace('`', '``')}`"
        for name, dtype in df.dtypes
        if "map<" not in dtype
    ]
    # File position breaks ties between exact duplicates, so they cannot skew a single partition.
    sort_keys = [
        *order,
        xxhash64(*hashable_cols),
        xxhash64(lit(0), *file_order_keys(df)),
    ]
    keyed = df.select(
        struct("*").alias("row"),
        shard_for_key(col(key), n_shards).alias("shard"),
        *(column.alias(f"order_{i}") for i, column in enumerate(sort_keys)),
    )
    sort_cols = keyed.columns[1:]
    sorted_df = keyed.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    id_cols = {"slice": spark_partition_id(), "serial": monotonically_increasing_id()}
    numbered = stored(sorted_df.select("row", "shard").withColumns(id_cols), "shards")

    partition_stats = numbered.groupBy("shard", "slice").agg(
        count("*").alias("n_rows"), F.min("serial").alias("first_serial")
    )
    n_preceding = F.sum("n_rows").over(
        Window.partitionBy("shard").orderBy("slice")
    ) - col("n_rows")
    offsets = partition_stats.select(
        "shard", "slice", (n_preceding - col("first_serial")).alias("shift")
    )
    # Safe to broadcast: range partitioning by shard gives fewer offsets than shards + partitions.
    return numbered.join(broadcast(offsets), ["shard", "slice"]).select(
        "row.*", "shard", (col("serial") + col("shift")).alias("slot")
    )


def file_order_keys(df: DataFrame) -> list[Column]:
    """Return sort keys for Parquet file order, or an empty list if ``df`` has no file metadata."""
    try:
        metadata = df.metadataColumn("_metadata")
        keys = [metadata["file_path"], metadata["row_index"]]
        df.select(*keys)
    except AnalysisException:
        return []
    # Sort by path length first, because part numbers can exceed their five-digit padding.
    return [length(keys[0]), *keys]


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with consecutive sorted slots per file."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(path, mode="errorifexists", partitionBy="shard")


def _next_seed(seed: Column) -> Column:
    """Compute ``seed * _MULTIPLIER + 1`` modulo 2^64, using 32-bit halves to avoid overflow."""
    factor_high = (_MULTIPLIER + 2**31) >> 32
    factor_low = _MULTIPLIER - (factor_high << 32)
    seed_high = shiftright(seed, 32)
    seed_low = seed.bitwiseAND(_LOW_32_BITS_MASK)
    low = seed_low * factor_low + 1
    high = seed_high * factor_low + seed_low * factor_high + shiftright(low, 32)
    return shiftleft(high, 32).bitwiseOR(low.bitwiseAND(_LOW_32_BITS_MASK))
