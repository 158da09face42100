"""Read and write partitioned and unpartitioned Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from metermill.session import MATERIALIZATION_CONF, temporary_defaults
from metermill.sources.storage import SUCCESS_MARKER_OPTIONS, HadoopLocation

# Every output partition needs its own file, so even a small shuffle benefits from using all cores.
_PARTITIONED_WRITE_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}


def read_parquet(
    source: HadoopLocation, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table. An explicit schema skips the inference job and sets partition column types."""
    reader = source.spark.read
    return (reader if schema is None else reader.schema(schema)).parquet(source.path)


def write_parquet(rows: DataFrame, target: HadoopLocation) -> DataFrame:
    """Overwrite a table and return a DataFrame that reads from the written files."""
    with temporary_defaults(rows.sparkSession, MATERIALIZATION_CONF):
        rows.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            target.path, mode="overwrite"
        )
    return read_parquet(target, rows.schema)


def repartition_for_write(
    rows: DataFrame, partition_by: Sequence[str], then_by: Sequence[str]
) -> DataFrame:
    """Range-partition rows for a ``write_partitioned`` call with the same ``partition_by``.

    A small output partition then gets one file rather than one per task, and a large one is split
    on ``then_by`` across as many tasks as its size requires.
    """
    return rows.repartitionByRange(*partition_by, *then_by)


def write_partitioned(
    rows: DataFrame,
    target: HadoopLocation,
    partition_by: Sequence[str],
    *,
    sort_by: Sequence[str] = (),
    keep_other_partitions: bool = False,
) -> None:
    """Write a partitioned table, overwriting either all of it or only the partitions written."""
    writer = rows.sortWithinPartitions(*partition_by, *sort_by).write.options(
        **SUCCESS_MARKER_OPTIONS,
        partitionOverwriteMode="dynamic" if keep_other_partitions else "static",
    )
    with temporary_defaults(
        rows.sparkSession, _PARTITIONED_WRITE_CONF | MATERIALIZATION_CONF
    ):
        writer.parquet(target.path, mode="overwrite", partitionBy=list(partition_by))
