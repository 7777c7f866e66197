"""Materialise intermediate results in shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from hextrail.functions.columns import get_quoted_columns
from hextrail.session import temporary_settings

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Paths of the scratch tables created in this thread's innermost ``expiring_tables`` context.
_EXPIRING_PATHS: ContextVar[list[str]] = ContextVar("expiring")


def get_scratch_root(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. On a cluster that would be a
    different folder on every machine, so there the setting is required.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="hextrail-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def new_scratch_table_path(spark: SparkSession) -> str:
    """Return a unique scratch table path, registering it for cleanup if ``expiring_tables`` is active."""
    path = new_scratch_path(spark, "table")
    _EXPIRING_PATHS.get([]).append(path)
    return path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and truncate its lineage. Use for results that are read more than once."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def stored(
    df: DataFrame, path: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to a new Parquet table, in the scratch directory by default, and read it back.

    Unlike a checkpoint, the result has accurate size statistics and supports column pruning, and
    upstream shuffle files are cleaned up immediately.
    """
    path = path or new_scratch_table_path(df.sparkSession)
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path, partitionBy=partition_by)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*get_quoted_columns(df))
    )


@contextmanager
def expiring_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, even after an error, delete the scratch tables that ``stored`` created in this context.

    Tables written to an explicit path are never deleted, so pass one for results that must outlive the context.
    """
    scratch_paths: list[str] = []
    reset_token = _EXPIRING_PATHS.set(scratch_paths)
    try:
        yield
    finally:
        _EXPIRING_PATHS.reset(reset_token)
        for path in scratch_paths:
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )
