"""Model scoring for batch and streaming DataFrames.

Linear models are evaluated as column expressions. Trees are broadcast and evaluated on Arrow
batches. Neither requires a shuffle, unless a forest is too large to broadcast, in which case rows
are shuffled to the partitions that hold its shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, greatest, least, lit

from plumbline.functions import sql
from plumbline.operators.model import Model, ModelError, require_trained
from plumbline.operators.preparation import Preparation
from plumbline.operators.trees import tree_table
from plumbline.operators.trees.ensemble import (
    MAX_NODES,
    TreeEnsemble,
    build_feature_matrix,
)
from plumbline.session import ship_package, get_size_limit


def predict(
    model: Model | None, df: DataFrame, output_col: str = "prediction"
) -> DataFrame:
    """Add a prediction column. Each row is scored independently and the result is never null."""
    require_trained(model, "predict")
    preparation = model.preparation
    prepared_df = preparation.apply(df)
    prediction = lit(model.intercept)
    if model.weights is not None:
        prediction += weighted_sum(preparation, model.weights)
    if model.trees is not None:
        prediction += _leaf_sum(
            preparation, broadcast_trees(df.sparkSession, model.trees)
        )
    if model.pieces is not None:
        if df.isStreaming:
            raise ModelError(
                "a forest too large to broadcast scores a stream only in foreachBatch"
            )
        fields = preparation.fields
        n_features = len(preparation.feature_names)
        prepared_df = tree_table.with_leaf_sum(
            prepared_df, fields, n_features, model.pieces, "_leaf_sum"
        )
        prediction += col("_leaf_sum")
    if model.bounds is not None:
        lower_bound, upper_bound = map(lit, model.bounds)
        prediction = least(greatest(prediction, lower_bound), upper_bound)
    return prepared_df.withColumn(output_col, prediction).drop(
        *preparation.fields, "_leaf_sum"
    )


def weighted_sum(
    preparation: Preparation, weights: np.ndarray, index_expr: str = "0"
) -> Column:
    """Return the dot product of the prepared features and ``weights``.

    If ``weights`` has multiple rows, the SQL expression ``index_expr`` selects the row to use.
    """
    weights = np.atleast_2d(weights)
    terms = [
        f"{field} * {sql.array_literal(field_weights)}[{index_expr}]"
        for field, field_weights in zip(preparation.value_fields, weights.T)
    ]
    terms += [
        f"coalesce(get({sql.array_literal(weights.flat)}, {index_expr} * {weights.shape[1]} + {slot}), 0D)"
        for slot in preparation.slot_fields
    ]
    return expr(" + ".join(terms) or "0D")


def broadcast_trees(
    spark: SparkSession, trees: TreeEnsemble
) -> Broadcast[TreeEnsemble]:
    """Check the node limit, ship the scoring code to the executors and broadcast the trees."""
    if len(trees) > get_size_limit(spark, "maxTreeNodes", MAX_NODES):
        raise ModelError(f"{len(trees)} tree nodes are too many to broadcast")
    ship_package(spark)
    return spark.sparkContext.broadcast(trees)


def _leaf_sum(preparation: Preparation, trees: Broadcast[TreeEnsemble]) -> Column:
    n_features = len(preparation.feature_names)

    @arrow_udf("double")
    def leaf_sum(*fields: pa.Array) -> pa.Array:
        return pa.array(trees.value.predict(build_feature_matrix(fields, n_features)))

    return leaf_sum(*preparation.fields)
