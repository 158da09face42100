"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Scratch tables survive executor loss and, unlike a cached DataFrame, give the optimizer accurate
size statistics. They are deleted when the application or their enclosing ``scratch_scope`` exits.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from metermill.session import MATERIALIZATION_CONF, temporary_defaults
from metermill.sources.storage import HadoopLocation, TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_scratch_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch", default=None
)


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create an empty temporary directory that is accessible to all executors."""
    root = HadoopLocation(spark, _checkpoint_root(spark))
    folder = root.new_temporary_folder(f"metermill-{label}-{uuid.uuid4().hex}")
    if (scoped_folders := _scoped_scratch_folders.get()) is not None:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch tables created in the block on exit. They must not be read afterwards."""
    scoped_folders: list[TemporaryFolder] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialize(
    df: DataFrame, label: str = "staged", options: Mapping[str, str] | None = None
) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and read it back, for reuse across multiple passes."""
    return materialize_with_cleanup(df.sparkSession, lambda: df, label, options)


def materialize_with_cleanup(
    spark: SparkSession,
    build_df: Callable[[], DataFrame],
    label: str = "staged",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate scratch tables it created."""
    path = (create_scratch_folder(spark, label) / "rows").path
    with scratch_scope():
        df = build_df()
        with temporary_defaults(spark, MATERIALIZATION_CONF):
            df.write.options(**options or {}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _checkpoint_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    return tempfile.gettempdir()
