"""Spark ML integration: assemble feature vectors and score with saved pipeline models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from plumbline.functions import sql
from plumbline.functions.columns import column
from plumbline.operators.cleaning import nullify_non_finite
from plumbline.operators.model import ModelError
from plumbline.operators.preparation import Preparation
from plumbline.sources import files


def with_vector(
    df: DataFrame, preparation: Preparation, output_col: str = "features"
) -> DataFrame:
    """Add a vector column of all prepared features, with the feature names in its metadata."""
    names = preparation.feature_names
    slots_sql = ", ".join(["-1", *preparation.slot_fields])
    one_hot_indices = range(len(preparation.value_fields), len(names))
    one_hot_sql = f"transform({sql.array_literal(one_hot_indices)}, place -> if(int(place) IN ({slots_sql}), 1D, 0D))"
    values = expr(
        f"concat(array({', '.join(preparation.value_fields)}), {one_hot_sql})"
    )
    attributes = [{"idx": index, "name": name} for index, name in enumerate(names)]
    metadata = {"ml_attr": {"attrs": {"numeric": attributes}, "num_attrs": len(names)}}
    vector = array_to_vector(values).alias(output_col, metadata=metadata)
    return preparation.apply(df).select("*", vector).drop(*preparation.fields)


def predict_spark_ml(
    df: DataFrame, path: str, output_col: str = "prediction"
) -> DataFrame:
    """Add predictions from a saved `PipelineModel`. Non-finite values are passed to it as null."""
    if not files.exists(df.sparkSession, path):
        raise ModelError(f"no model at {path}")
    model = PipelineModel.load(path)
    prediction = column(model.stages[-1].getPredictionCol()).alias(output_col)
    transformed_df = model.transform(nullify_non_finite(df))
    return transformed_df.select(*map(column, df.columns), prediction)
