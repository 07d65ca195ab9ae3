"""Streaming ingestion of labelled CSV data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StringType, StructField, StructType

from plumbline import housing
from plumbline.plans.loading import parse_labelled
from plumbline.session import resolve_output_dir
from plumbline.sources import csv_files, files
from plumbline.sources.tables import table_path
from plumbline.streaming import inputs
from plumbline.streaming.running import (
    build_append_writer,
    run_available_now,
    build_checkpointed_writer,
    read_file_path_stream,
)

_LINEAGE_FIELDS = [
    StructField("line_id", LongType()),
    StructField("file_name", StringType()),
]
_OUTPUT_SCHEMA = StructType([*_LINEAGE_FIELDS, *housing.LABELLED_CSV_SCHEMA])
_IDS_PER_BATCH = 10**12


def build_blocks_writer(lines: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer that appends parsed lines to a table partitioned by ``outcome``.

    Valid rows go to ``outcome=kept`` and malformed lines to ``outcome=rejected``. A single commit
    covers both partitions, so each line is written exactly once.
    """
    parsed_df = csv_files.kept_and_rejected(parse_labelled(lines))
    return build_append_writer(parsed_df, path).partitionBy("outcome")


def build_csv_files_writer(
    paths_df: DataFrame, input_dir: str, path: str
) -> DataStreamWriter:
    """Build a writer that loads a stream of paths in ``input_dir`` into ``batch=<id>`` partitions.

    Files are read with the batch reader, which can number lines and split large files. A replayed
    batch overwrites its partition.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        if paths := [row.path for row in batch_df.collect()]:
            lines = csv_files.read_lines(batch_df.sparkSession, input_dir, paths)
            lines = lines.withColumn(
                "line_id", col("line_id") + batch_id * _IDS_PER_BATCH
            )
            batch_path = f"{path}/batch={batch_id}"
            csv_files.store_by_outcome(
                parse_labelled(lines), batch_path, _OUTPUT_SCHEMA.names
            )

    return build_checkpointed_writer(paths_df, path).foreachBatch(load_batch)


def stream_load_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new CSV lines, quarantine malformed ones, and return all valid rows loaded so far.

    Reads the raw lines table if it exists, and otherwise the CSV files in ``data_dir``.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/arrived_blocks"
    if files.exists(spark, table_path(data_dir, "block_csv_lines")):
        run_available_now(
            spark,
            build_blocks_writer(inputs.read_labelled_lines(spark, data_dir), path),
        )
    else:
        paths_df = read_file_path_stream(spark, data_dir, csv_files.FILE_PATTERN)
        run_available_now(spark, build_csv_files_writer(paths_df, data_dir, path))
    reader = spark.read.schema(f"{_OUTPUT_SCHEMA.toDDL()}, outcome string")
    output_df = reader.parquet(path) if files.exists(spark, path) else reader.parquet()
    return output_df.where("outcome = 'kept'").select(_OUTPUT_SCHEMA.names)
