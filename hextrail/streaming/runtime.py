"""Shared utilities for starting, resuming and backfilling streaming jobs."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hextrail.session import temporary_settings
from hextrail.sources import files
from hextrail.sources.stored_table import StoredTable
from hextrail.sources.tables import PRIMARY_KEYS, SCHEMAS, Tables

_MAX_FILES_PER_BATCH = 10_000
_MIN_BYTES_PER_SPLIT = 256 << 10
# Streaming state retains every key seen so far, so it must be stored off-heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that commits each micro-batch to ``table``, using the batch id as the version.

    By default a batch is committed unchanged. An ``on_batch`` that writes several tables must commit
    ``table`` last. Restarting a job with the same ``folder`` resumes from its checkpoint.
    """

    rows: DataFrame
    folder: str
    table: StoredTable
    on_batch: Callable[[DataFrame, int], None] | None = None
    output_mode: str = "append"

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with a trigger such as ``processingTime="1 minute"``. State is stored in RocksDB."""
        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            self._commit
        )
        with temporary_settings(self.rows.sparkSession, _ROCKSDB_STATE_SETTINGS):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/progress"
            )

    def drain(self) -> DataFrame:
        """Process all available data, stop, and return the stored table."""
        self.start(availableNow=True).awaitTermination()
        return self.table.read()

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < self.table.next_version():
            # This batch was committed before a restart. Spark must still execute it to rebuild its state.
            batch_df.write.format("noop").mode("append").save()
        elif self.on_batch:
            self.on_batch(batch_df, batch_id)
        else:
            self.table.commit(batch_id, batch_df)


def deduplicate_stream(df: DataFrame, table_name: str) -> DataFrame:
    """Deduplicate a stream by the table's primary key, no matter how late duplicates arrive.

    On a stream, ``dropDuplicates`` shuffles every duplicate of a row to one task. Duplicates within an Arrow
    batch are dropped before the shuffle, so skew from a device resending one message cannot stall the job.
    Only the key columns are sent from the JVM to the Python worker.
    """
    key_cols = PRIMARY_KEYS[table_name]

    @F.arrow_udf("boolean")
    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        indices = np.arange(len(keys))
        indexed_keys = pa.Table.from_struct_array(keys).append_column(
            "place", pa.array(indices)
        )
        return pa.array(
            np.isin(
                indices,
                indexed_keys.group_by(key_cols).aggregate([("place", "min")])[
                    "place_min"
                ],
            )
        )

    return df.filter(
        is_first_in_batch.asNondeterministic()(F.struct(*key_cols))
    ).dropDuplicates(key_cols)


def replay(tables: Tables, name: str, folder: str, n_batches: int = 3) -> DataFrame:
    """Stream a table in about ``n_batches`` micro-batches (more for very large tables) to backfill a job.

    A table with enough files is streamed in place. Otherwise it is first split into smaller files under ``folder``.
    """
    spark = tables.spark
    path = tables.path(name)
    df = tables.scan(name)
    if len(df.inputFiles()) < n_batches:
        staging_output = files.VersionedOutput(spark, f"{folder}/replay")
        if not staging_output.exists():
            splits_per_batch = math.ceil(
                files.size_in_bytes(spark, path) / n_batches / _MIN_BYTES_PER_SPLIT
            )
            n_files = n_batches * max(
                1, min(splits_per_batch, spark.sparkContext.defaultParallelism)
            )
            with staging_output.new() as staging_path:
                df.write.option(
                    "maxRecordsPerFile", math.ceil(df.count() / n_files)
                ).parquet(staging_path)
        path = staging_output.current()
        df = spark.read.schema(SCHEMAS[name]).parquet(path)
    files_per_batch = min(
        math.ceil(max(1, len(df.inputFiles())) / n_batches), _MAX_FILES_PER_BATCH
    )
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
