"""Spark configuration for performance and stability. These settings do not affect results."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STARTUP_CONF = {
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share their most expensive stages, so keep the generated code cached between jobs.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_DEFAULT_CONF = {
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join, which avoids sorting the hourly rows, when every partition of the
    # buildings or weather table fits within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Raw rows compress well and are expensive to parse, so split even small files across tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Raw rows also expand to about 25 times their Parquet size in the deduplication sort.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Shuffled hourly rows expand to at least 10 times their compressed size in a sort, so keep
    # partitions small enough to avoid spilling.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # The hourly store is partitioned by day; partition discovery does not need one task per day.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Make identical stages generate identical code regardless of their position in a plan.
    "spark.sql.codegen.useIdInClassName": "false",
    # Let rows partitioned by town and day be joined on town, day and hour without another shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}
# Once a table is written, its upstream shuffle files are no longer needed for recovery.
MATERIALIZATION_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
STREAMING_CONF = _DEFAULT_CONF | {
    # Keep state on disk, so each micro-batch reads and checkpoints only the keys it touches.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Mirrors the setting above when the library sets it, to distinguish that from a user override.
_MANAGED_INITIAL_PARTITIONS_KEY = "spark.metermill.initialPartitionNum"
_INPUT_BYTES_PER_PARTITION = 8 * 2**20


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``settings`` override the library defaults."""
    builder = SparkSession.builder.appName("metermill").config(
        map=_STARTUP_CONF | dict(settings or {})
    )
    return apply_default_conf(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_default_conf(spark: SparkSession) -> SparkSession:
    """Apply the library's default configuration without overriding values the user has set."""
    for key, value in _DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the initial shuffle partition count to the input size, unless the user has set it.

    Adaptive query execution coalesces small partitions, but does not split large ones.
    """
    if spark.conf.get(_INITIAL_PARTITIONS_KEY, None) != spark.conf.get(
        _MANAGED_INITIAL_PARTITIONS_KEY, None
    ):
        return
    target_partitions = math.ceil(input_bytes / _INPUT_BYTES_PER_PARTITION)
    needs_more_partitions = target_partitions > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    for key in (_INITIAL_PARTITIONS_KEY, _MANAGED_INITIAL_PARTITIONS_KEY):
        if needs_more_partitions:
            spark.conf.set(key, target_partitions)
        else:
            spark.conf.unset(key)


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` for the duration of the block, skipping keys that are already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
