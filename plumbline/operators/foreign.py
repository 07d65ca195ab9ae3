"""Inference with externally trained models that provide their own preprocessing.

The model file is size-checked, broadcast and loaded once per task. Rows are passed in Arrow
batches without a shuffle. Missing numeric values are passed as NaN.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf, struct

from plumbline.functions.columns import column, numeric_columns, require_columns
from plumbline.functions.numbers import finite
from plumbline.operators.model import ModelError
from plumbline.session import ship_package, get_size_limit
from plumbline.sources import files

try:
    from joblib import load as unpickle
except ImportError:
    from pickle import load as unpickle

MAX_MODEL_BYTES = 512 << 20

_ONNX_TYPES = {
    "tensor(float)": np.float32,
    "tensor(double)": np.float64,
    "tensor(int64)": np.int64,
    "tensor(string)": object,
}


def predict_onnx(df: DataFrame, path: str, output_col: str = "prediction") -> DataFrame:
    """Add the first output of an ONNX model as a column, matching its inputs to columns by name.

    ONNX does not support null strings, so they are passed as empty strings.
    """
    model_bc = _broadcast_file(df.sparkSession, path)
    model_inputs = _create_onnx_session(model_bc.value).get_inputs()
    if unsupported := [arg.name for arg in model_inputs if arg.type not in _ONNX_TYPES]:
        raise ModelError(
            f"unsupported type of the model input(s): {', '.join(unsupported)}"
        )
    input_specs = {
        arg.name: (_ONNX_TYPES[arg.type], (-1, 1)[: len(arg.shape)])
        for arg in model_inputs
    }

    @pandas_udf("double")
    def predict_udf(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        session = _create_onnx_session(model_bc.value)
        for batch in batches:
            batch = batch.fillna(
                {
                    name: ""
                    for name, (dtype, _) in input_specs.items()
                    if dtype is object
                }
            )
            feeds = {
                name: batch[name].astype(dtype).to_numpy().reshape(shape)
                for name, (dtype, shape) in input_specs.items()
            }
            yield pd.Series(session.run(None, feeds)[0].ravel(), dtype=np.float64)

    return df.withColumn(output_col, predict_udf(_input_struct(df, list(input_specs))))


def predict_pickled(
    df: DataFrame,
    input_cols: Sequence[str],
    model_path: str,
    preprocessor_path: str | None = None,
    output_col: str = "prediction",
) -> DataFrame:
    """Add predictions from a pickled model, applying the optional preprocessor first.

    The objects must implement scikit-learn's ``predict`` and ``transform`` respectively.
    Unpickling can execute arbitrary code, so only load trusted files.
    """
    model_bc = _broadcast_file(df.sparkSession, model_path)
    preprocessor_bc = preprocessor_path and _broadcast_file(
        df.sparkSession, preprocessor_path
    )

    @pandas_udf("double")
    def predict_udf(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        model = unpickle(io.BytesIO(model_bc.value))
        if preprocessor_bc:
            batches = map(
                unpickle(io.BytesIO(preprocessor_bc.value)).transform, batches
            )
        for features in batches:
            yield pd.Series(np.ravel(model.predict(features)), dtype=np.float64)

    return df.withColumn(output_col, predict_udf(_input_struct(df, input_cols)))


def _input_struct(df: DataFrame, input_cols: Sequence[str]) -> Column:
    require_columns(df, input_cols)
    numeric_cols = numeric_columns(df, input_cols)
    return struct(
        *(
            (finite if name in numeric_cols else column)(name).alias(name)
            for name in input_cols
        )
    )


def _broadcast_file(spark: SparkSession, path: str) -> Broadcast[bytes]:
    if not files.exists(spark, path):
        raise ModelError(f"no model at {path}")
    if files.size(spark, path) > (
        max_bytes := get_size_limit(spark, "maxModelBytes", MAX_MODEL_BYTES)
    ):
        raise ModelError(f"{path} is over {max_bytes} bytes, too large to broadcast")
    ship_package(spark)
    return spark.sparkContext.broadcast(files.read_bytes(spark, path))


def _create_onnx_session(model_bytes: bytes):
    """Create a single-threaded inference session, since Spark already runs one task per core."""
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    try:
        return onnxruntime.InferenceSession(
            model_bytes, options, providers=["CPUExecutionProvider"]
        )
    except Exception as error:
        raise ModelError(f"not a usable ONNX model: {error}") from error
