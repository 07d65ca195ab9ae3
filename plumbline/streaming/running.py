"""Helpers for building stream readers and writers and running streaming queries."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from plumbline.session import cached, get_shuffle_partitions
from plumbline.sources import files
from plumbline.sources.tables import table_path
from plumbline.sources.versions import VersionedTable

# Cap the micro-batch size so that a failure partway through a backlog needs little reprocessing.
BATCH_BYTES_PER_CORE = 512 << 20

# By default Spark skips files a week older than the newest, but moved or restored files keep
# their original modification times.
_MAX_FILE_AGE = "36500d"
# Deduplication state must never expire, so store it on disk rather than on the executor heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = threading.Lock()


def read_stream(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    """Stream a table's Parquet files in arrival order."""
    path = table_path(data_dir, name)
    if not files.exists(spark, path):
        raise FileNotFoundError(f"input table not found: {path}")
    # A streaming source cannot be a single file, so use a glob that matches only this path.
    pattern = f"{files.escape_glob(path[:-1])}[{path[-1]}]"
    return _build_file_reader(spark).schema(schema).parquet(pattern)


def read_file_path_stream(
    spark: SparkSession, input_dir: str, pattern: str
) -> DataFrame:
    """Stream the ``path`` of each new file matching ``pattern``, without reading its content."""
    if not files.exists(spark, input_dir):
        raise FileNotFoundError(f"input folder not found: {input_dir}")
    reader = _build_file_reader(spark).format("binaryFile")
    reader = reader.options(pathGlobFilter=pattern, recursiveFileLookup=True)
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return reader.schema(schema).load(files.escape_glob(input_dir)).select("path")


def build_checkpointed_writer(df: DataFrame, path: str) -> DataStreamWriter:
    """Build a resumable writer that stores its checkpoint next to the table at ``path``."""
    return df.writeStream.option("checkpointLocation", f"{path}.progress")


def build_append_writer(df: DataFrame, path: str) -> DataStreamWriter:
    """Build a Parquet append writer. The sink's commit log hides files from incomplete batches."""
    return build_checkpointed_writer(df, path).format("parquet").option("path", path)


def build_snapshot_writer(
    agg_df: DataFrame,
    table: VersionedTable,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Build a writer that commits a small running aggregate as a table version after each batch.

    ``transform`` is applied to the aggregate before it is written.
    """

    def write_snapshot(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize even a replayed batch, or its streaming state would not be committed.
        with cached(batch_df):
            batch_df.count()
            table.commit(transform(batch_df).coalesce(1), batch_id)
        table.retire_before(batch_id - 1)

    return (
        build_checkpointed_writer(agg_df, table.path)
        .outputMode("complete")
        .foreachBatch(write_snapshot)
    )


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query with a RocksDB state store partitioned across all cores.

    Explicit session settings take precedence, and the session config is restored afterwards.
    """
    with _query_start_lock:
        defaults = _STATE_STORE_DEFAULTS | {
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark))
        }
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    start(spark, writer.trigger(availableNow=True)).awaitTermination()


def _build_file_reader(spark: SparkSession) -> DataStreamReader:
    max_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.options(
        maxBytesPerTrigger=max_bytes, maxFileAge=_MAX_FILE_AGE
    )
