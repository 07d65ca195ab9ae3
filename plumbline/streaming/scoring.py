"""Streaming inference for scoring requests. The model is pinned when a stream first starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from plumbline import housing
from plumbline.operators.merge import latest_per_key
from plumbline.operators.model import Model
from plumbline.operators.scoring import predict
from plumbline.session import resolve_output_dir
from plumbline.sources.versions import UpsertTable
from plumbline.streaming import inputs
from plumbline.streaming.running import (
    build_append_writer,
    run_available_now,
    build_checkpointed_writer,
)

PREDICTIONS_SCHEMA = (
    "request_id bigint, block_id bigint, requested_at timestamp_ntz, model_id bigint, "
    "prediction double"
)
LATEST_PREDICTIONS_SCHEMA = (
    "block_id bigint, request_id bigint, requested_at timestamp_ntz, prediction double"
)

# Sort columns that determine the latest request for a block.
_REQUEST_ORDER = ("requested_at", "request_id")


def build_predictions_writer(
    requests: DataFrame, model_id: int, model: Model, path: str
) -> DataStreamWriter:
    """Build a writer that appends one prediction per ``request_id``, even if late or duplicated."""
    predictions = predict(model, requests).select(
        "request_id",
        housing.KEY,
        "requested_at",
        lit(model_id).cast("bigint").alias("model_id"),
        "prediction",
    )
    # Duplicates are rare, so scoring them is cheaper than shuffling inputs to deduplicate first.
    return build_append_writer(predictions.dropDuplicates(["request_id"]), path)


def current_values(spark: SparkSession, path: str) -> UpsertTable:
    """Return the upsert table holding the prediction for each block's latest request."""
    return UpsertTable(
        spark, path, LATEST_PREDICTIONS_SCHEMA, housing.KEY, _REQUEST_ORDER
    )


def build_latest_predictions_writer(
    requests: DataFrame, model: Model, path: str
) -> DataStreamWriter:
    """Build an upsert writer for `current_values`. An older request never replaces a newer one."""
    table = current_values(requests.sparkSession, path)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = predict(
            model, latest_per_key(batch_df, housing.KEY, _REQUEST_ORDER)
        )
        table.upsert(
            latest_df.select(housing.KEY, "request_id", "requested_at", "prediction"),
            batch_id,
        )

    return build_checkpointed_writer(
        requests.dropna(subset=[housing.KEY]), path
    ).foreachBatch(upsert_batch)


def stream_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write exactly one prediction for each new request and return all predictions so far."""
    path = f"{resolve_output_dir(spark, output_dir)}/answers"
    model_id, model = inputs.load_pinned_model(spark, data_dir, path)
    run_available_now(
        spark,
        build_predictions_writer(
            inputs.requests(spark, data_dir), model_id, model, path
        ),
    )
    return spark.read.schema(PREDICTIONS_SCHEMA).parquet(path)


def stream_latest_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the latest prediction for each block."""
    path = f"{resolve_output_dir(spark, output_dir)}/current_values"
    _, model = inputs.load_pinned_model(spark, data_dir, path)
    run_available_now(
        spark,
        build_latest_predictions_writer(inputs.requests(spark, data_dir), model, path),
    )
    return current_values(spark, path).read()
