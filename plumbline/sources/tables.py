"""Helpers for reading and writing Parquet tables and creating small result DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumbline.sources import files


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table by name. Raises `FileNotFoundError` if it does not exist."""
    path = table_path(data_dir, name)
    if not files.exists(spark, path):
        raise FileNotFoundError(f"input table not found: {path}")
    return spark.read.parquet(path)


def write_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write ``df`` to the table ``name``, overwriting any existing data, and read it back."""
    path = f"{output_dir}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to use all cores ahead of expensive per-row work.

    An input that already has at least one partition per core is not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def create_small_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side records, such as model weights or fold scores."""
    struct = StructType.fromDDL(schema)
    rows = [dict(zip(struct.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct)), struct
    )
