"""Model evaluation metrics and the aggregates used by the diagnostic charts.

A *scored* DataFrame has ``actual``, ``prediction`` and ``residual`` columns.
"""

from __future__ import annotations

from collections.abc import Hashable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    lit,
    posexplode,
    row_number,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
)

from plumbline.functions.columns import column
from plumbline.functions.numbers import grid_cell, varies
from plumbline.operators.model import Model
from plumbline.operators.scoring import predict
from plumbline.session import checkpoint

# Round residuals before ranking so that floating-point error does not affect the order.
_RANKING_DECIMALS = 4


class ErrorMetrics(NamedTuple):
    """Regression metrics for one model evaluated on ``n`` rows."""

    n: int = 0
    rmse: float | None = None
    mae: float | None = None
    r2: float | None = None


def score(model: Model | None, df: DataFrame, label_col: str) -> DataFrame:
    """Add predictions and residuals to labelled rows. A positive residual is an overprediction."""
    return with_residuals(predict(model, df), label_col)


def evaluate_models(
    models: Mapping[Hashable, Model], df: DataFrame, label_col: str
) -> dict[Hashable, ErrorMetrics]:
    """Compute error metrics for each named model in a single scan of ``df``."""
    if not models:
        return {}
    output_cols = [f"_prediction_{index}" for index in range(len(models))]
    for model, output_col in zip(models.values(), output_cols):
        df = predict(model, df, output_col)
    exploded = posexplode(array(*output_cols)).alias("model_no", "prediction")
    metrics_df = error_metrics(
        with_residuals(df.select(column(label_col), exploded), label_col), "model_no"
    )
    metrics = {
        index: values
        for index, *values in metrics_df.select(
            "model_no", *ErrorMetrics._fields
        ).collect()
    }
    return {
        name: ErrorMetrics(*metrics.get(index, ())) for index, name in enumerate(models)
    }


def with_residuals(predictions_df: DataFrame, label_col: str) -> DataFrame:
    """Add ``actual`` and ``residual`` to a DataFrame that has a ``prediction`` column."""
    actual = column(label_col).cast("double")
    return predictions_df.withColumns(
        {"actual": actual, "residual": col("prediction") - actual}
    )


def error_aggregates() -> list[Column]:
    """Build aggregates ``n``, ``bias``, ``mse``, ``rmse``, ``mae``, ``label_variance`` and ``r2``.

    R2 is null when the label is constant.
    """
    residual = col("residual")
    actual = col("actual")
    mse = avg(residual * residual)
    variance = var_pop(actual) * varies(actual).cast("double")
    return [
        count("*").alias("n"),
        avg(residual).alias("bias"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        avg(F.abs(residual)).alias("mae"),
        variance.alias("label_variance"),
        (1 - try_divide(mse, variance)).alias("r2"),
    ]


def error_metrics(scored_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute `error_aggregates` overall or per group. Supports streaming DataFrames."""
    return scored_df.groupBy(*group_cols).agg(*error_aggregates())


def metrics_by_split(scored_df: DataFrame) -> DataFrame:
    """Compute `error_metrics` per ``subset`` (``train`` or ``test``), based on ``is_test``."""
    return error_metrics(scored_df, expr("if(is_test, 'test', 'train') AS subset"))


def prediction_grid(scored_df: DataFrame, bin_width: float) -> DataFrame:
    """Count rows per (actual, predicted) bin and add the endpoints of the identity line."""
    bins = grid_cell("actual", bin_width), grid_cell("prediction", bin_width)
    grid_df = checkpoint(
        scored_df.groupBy(
            bins[0].alias("actual_bin"), bins[1].alias("predicted_bin")
        ).agg(
            count("*").alias("n"),
            F.min("actual").alias("diagonal_lo"),
            F.max("actual").alias("diagonal_hi"),
        )
    )
    bounds = grid_df.agg(F.min("diagonal_lo"), F.max("diagonal_hi")).first()
    lo, hi = (lit(bound).cast("double") for bound in bounds)
    return grid_df.withColumns({"diagonal_lo": lo, "diagonal_hi": hi})


def residuals_by_prediction(scored_df: DataFrame, bin_width: float) -> DataFrame:
    """Compute residual statistics per prediction bin to show bias and heteroscedasticity."""
    return scored_df.groupBy(
        grid_cell("prediction", bin_width).alias("predicted_bin")
    ).agg(
        count("*").alias("n"),
        avg("residual").alias("mean_residual"),
        stddev_samp("residual").alias("std_residual"),
        F.min("residual").alias("min_residual"),
        F.max("residual").alias("max_residual"),
    )


def largest_errors(
    scored_df: DataFrame, group_col: str, key_col: str, top_n: int
) -> DataFrame:
    """Return the ``top_n`` rows by absolute residual per non-null group, with a ``rank`` column.

    Spark applies the limit in each task before the shuffle, so skewed groups stay cheap.
    """
    abs_residual = F.round(F.abs("residual"), _RANKING_DECIMALS)
    rank_window = Window.partitionBy(column(group_col)).orderBy(
        abs_residual.desc(), column(key_col)
    )
    return (
        scored_df.where(column(group_col).isNotNull())
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= top_n)
    )
