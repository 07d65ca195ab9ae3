"""Save and load trained models.

Each run is written to a new ``<family>_<timestamp>`` directory as JSON files and raw tree node
records, without pickling. ``info.json`` is written last as a commit marker and contains the other
files' checksums, so a partially written or corrupted run is never loaded as a valid model.
"""

from __future__ import annotations

import hashlib
import json
import logging
import re
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from plumbline.operators.model import Model, ModelError, require_trained
from plumbline.operators.preparation import Preparation
from plumbline.operators.trees.ensemble import TreeEnsemble
from plumbline.sources import files

logger = logging.getLogger(__name__)

STAMP_FORMAT = "%Y%m%d_%H%M%S"

_STAMP_PATTERN = re.compile(r"\d{8}_\d{6}$")
_INFO = "info.json"
_MODEL = "model.json"
_PREPARATION = "preparation.json"
_TREES = "trees.zst"
_SUBTREE_TABLE_NAME = "pieces"


@dataclass(frozen=True)
class RunInfo:
    """Metadata for a saved run. ``test_rmse`` is None if the model was not evaluated."""

    model_type: str
    training_date: str
    folder: str
    model_file: str
    preparation_file: str
    features: list[str]
    cv_rmse: float
    test_rmse: float | None
    checksums: dict[str, str]


def get_run_dir(models_dir: str, family: str, timestamp: str) -> str:
    """Return the directory that `save_model` writes a run to."""
    return f"{models_dir}/{family}_{timestamp}"


def save_model(
    spark: SparkSession,
    model: Model | None,
    models_dir: str,
    cv_rmse: float,
    test_rmse: float | None = None,
    timestamp: str | None = None,
) -> RunInfo:
    """Save a model and its fitted preprocessing without overwriting previous runs.

    A new run timestamp is generated by default. Pass ``timestamp`` to share one with a model from
    another family.
    """
    require_trained(model, "save")
    timestamp = timestamp or generate_run_stamp(
        ts for ts, _ in _runs(spark, models_dir)
    )
    run_dir = get_run_dir(models_dir, model.family, timestamp)
    model_fields = {
        "family": model.family,
        "setting": model.setting,
        "intercept": model.intercept,
        "bounds": model.bounds,
        "weights": None if model.weights is None else model.weights.tolist(),
        "gains": None if model.gains is None else model.gains.tolist(),
    }
    artifacts = {
        _MODEL: json.dumps(model_fields).encode(),
        _PREPARATION: json.dumps(model.preparation.to_record()).encode(),
    }
    if model.trees is not None:
        artifacts[_TREES] = pa.compress(model.trees.to_bytes(), "zstd", asbytes=True)
    checksums = {}
    for name, content in artifacts.items():
        files.write_bytes(spark, f"{run_dir}/{name}", content, replace=False)
        checksums[name] = hashlib.sha256(content).hexdigest()
    if model.pieces is not None:
        model.pieces.write.parquet(f"{run_dir}/{_SUBTREE_TABLE_NAME}")
        checksums[_SUBTREE_TABLE_NAME] = _compute_table_checksum(model.pieces)

    run_info = RunInfo(
        model_type=model.family,
        training_date=timestamp,
        folder=run_dir,
        model_file=f"{run_dir}/{_MODEL}",
        preparation_file=f"{run_dir}/{_PREPARATION}",
        features=model.preparation.feature_names,
        cv_rmse=cv_rmse,
        test_rmse=test_rmse,
        checksums=checksums,
    )
    files.write_json(spark, f"{run_dir}/{_INFO}", asdict(run_info))
    return run_info


def load_model(spark: SparkSession, run_dir: str) -> tuple[Model, RunInfo]:
    """Load a model and its run metadata. Raises `ModelError` if a file is missing or corrupted."""
    try:
        run_info = RunInfo(**files.read_json(spark, f"{run_dir}/{_INFO}"))

        def verify_checksum(name: str, checksum: str) -> None:
            if checksum != run_info.checksums[name]:
                raise ValueError(f"{name} has changed since it was saved")

        def read_artifact(name: str) -> bytes:
            content = files.read_bytes(spark, f"{run_dir}/{name}")
            verify_checksum(name, hashlib.sha256(content).hexdigest())
            return content

        model_fields = json.loads(read_artifact(_MODEL))
        model_fields |= {
            name: np.array(model_fields[name])
            for name in ("weights", "gains")
            if model_fields[name]
        }
        model_fields["preparation"] = Preparation.from_record(
            json.loads(read_artifact(_PREPARATION))
        )
        if _TREES in run_info.checksums:
            tree_stream = pa.input_stream(
                pa.py_buffer(read_artifact(_TREES)), compression="zstd"
            )
            model_fields["trees"] = TreeEnsemble.from_bytes(tree_stream.read())
        if _SUBTREE_TABLE_NAME in run_info.checksums:
            model_fields["pieces"] = spark.read.parquet(
                f"{run_dir}/{_SUBTREE_TABLE_NAME}"
            )
            verify_checksum(
                _SUBTREE_TABLE_NAME, _compute_table_checksum(model_fields["pieces"])
            )
        return Model(**model_fields), run_info
    except (
        OSError,
        ValueError,
        KeyError,
        TypeError,
        PySparkException,
        Py4JJavaError,
    ) as error:
        raise ModelError(f"cannot load the model in {run_dir}: {error}") from error


def try_load_model(spark: SparkSession, run_dir: str) -> tuple[Model, RunInfo] | None:
    """Call `load_model`, logging the error and returning None on failure."""
    try:
        return load_model(spark, run_dir)
    except ModelError as error:
        logger.error("%s", error)
        return None


def load_latest_model(spark: SparkSession, models_dir: str) -> tuple[Model, RunInfo]:
    """Load the latest valid run, skipping any that fail to load."""
    for _, name in sorted(_runs(spark, models_dir), reverse=True):
        if loaded := try_load_model(spark, f"{models_dir}/{name}"):
            return loaded
    raise ModelError(f"no complete saved model in {models_dir}: train one first")


def generate_run_stamp(existing_timestamps: Iterable[str]) -> str:
    """Return the current UTC timestamp, advanced if needed to a second past all existing ones."""
    run_times = [
        datetime.strptime(ts, STAMP_FORMAT)
        for ts in existing_timestamps
        if _STAMP_PATTERN.fullmatch(ts)
    ]
    lower_bounds = (run_time + timedelta(seconds=1) for run_time in run_times)
    return max([datetime.now(UTC).replace(tzinfo=None), *lower_bounds]).strftime(
        STAMP_FORMAT
    )


def _runs(spark: SparkSession, models_dir: str) -> list[tuple[str, str]]:
    """List the timestamp and directory name of every run, including incomplete ones."""
    names = files.list_names(spark, models_dir)
    return [
        (match[0], name) for name in names if (match := _STAMP_PATTERN.search(name))
    ]


def _compute_table_checksum(df: DataFrame) -> str:
    return df.selectExpr("hex(bit_xor(xxhash64(*)))").first()[0]
