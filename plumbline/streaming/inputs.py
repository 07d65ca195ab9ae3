"""Streaming sources with explicit schemas for the housing tables, and model version pinning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline import housing
from plumbline.operators.model import Model, ModelError
from plumbline.plans.inputs import saved_models
from plumbline.sources import files
from plumbline.sources.csv_files import LINES
from plumbline.streaming.running import read_stream

_INPUT_COLUMNS_DDL = ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in housing.UNLABELLED_CSV_SCHEMA
)

REQUESTS_SCHEMA = (
    "request_id bigint, block_id bigint, requested_at timestamp_ntz, received_at timestamp_ntz, "
    f"county_code string, {_INPUT_COLUMNS_DDL}"
)
UPDATES_SCHEMA = (
    "update_id bigint, block_id bigint, surveyed_at timestamp_ntz, received_at timestamp_ntz, "
    f"county_code string, {_INPUT_COLUMNS_DDL}, {housing.LABEL} double"
)


def read_labelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw lines of the labelled CSV files."""
    return read_stream(spark, data_dir, "block_csv_lines", LINES)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream unlabelled scoring requests, which may include late or duplicate rows."""
    return read_stream(spark, data_dir, "new_blocks", REQUESTS_SCHEMA)


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream newly labelled block updates, which may include late or duplicate rows."""
    return read_stream(spark, data_dir, "block_updates", UPDATES_SCHEMA)


def load_pinned_model(
    spark: SparkSession, data_dir: str, path: str
) -> tuple[int, Model]:
    """Return the ``(model_id, model)`` pinned to the stream that writes to ``path``.

    The first run pins the latest saved model. Restarts reuse it, so running aggregates never mix
    features or errors from different models.
    """
    registry = saved_models(spark, data_dir)
    pin_path = f"{path}.model.json"
    if (pin := files.try_read_json(spark, pin_path)) is None:
        model_id, model = registry.newest()
        files.write_json(spark, pin_path, {"model_id": model_id})
        return model_id, model
    if not (models := registry.load([pin["model_id"]])):
        raise ModelError(
            f"saved model {pin['model_id']}, which this stream uses, is gone"
        )
    return models.popitem()
