"""Jobs that score new rows and write the predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from plumbline import housing
from plumbline.operators import foreign
from plumbline.operators.as_of import with_next_event
from plumbline.operators.model import Model
from plumbline.operators.scoring import predict
from plumbline.operators.spark_ml import predict_spark_ml
from plumbline.operators.trees.boosting import train_boosting
from plumbline.plans.inputs import (
    TrainTestSplit,
    filter_below_cap,
    new_blocks,
    saved_models,
)
from plumbline.session import resolve_output_dir
from plumbline.sources import csv_files
from plumbline.sources.tables import read_table, spread, write_table


def score_csv(
    spark: SparkSession, model: Model | None, input_dir: str, output_dir: str
) -> DataFrame:
    """Score the unlabelled CSV lines in ``input_dir`` and quarantine malformed lines."""
    lines_df = spread(csv_files.find_lines(spark, input_dir, "new_csv_lines"))
    scored_df = predict(
        model, csv_files.parse_lines(lines_df, housing.UNLABELLED_CSV_SCHEMA)
    )
    masked_df = scored_df.withColumn(
        "prediction", expr("if(outcome = 'kept', prediction, NULL)")
    )
    output_cols = ["line_id", "file_name", "line_no", "prediction"]
    return csv_files.store_by_outcome(
        masked_df, f"{output_dir}/predictions", output_cols
    )


def predict_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict every new row with the newest complete saved model."""
    model_id, model = saved_models(spark, data_dir).newest()
    predictions_df = predict(model, new_blocks(spark, data_dir)).select(
        "request_id",
        housing.KEY,
        lit(model_id).cast("bigint").alias("model_id"),
        lit(model.family).alias("model_type"),
        "prediction",
    )
    return write_table(
        predictions_df, resolve_output_dir(spark, output_dir), "predictions"
    )


def predict_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict raw CSV lines with the newest complete saved model."""
    _, model = saved_models(spark, data_dir).newest()
    return score_csv(spark, model, data_dir, resolve_output_dir(spark, output_dir))


def train_and_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the gradient boosting model and score all new rows in the same run."""
    requests_df = new_blocks(spark, data_dir)
    model = train_boosting(
        TrainTestSplit.read(spark, data_dir).prepare(), **housing.BOOSTING_PARAMS
    )
    return _write_predictions(predict(model, requests_df), output_dir)


def backtest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each request's prediction with the actual value from its block's next survey.

    Requests and surveys with no event time fall back to ``received_at``.
    """
    model_id, model = saved_models(spark, data_dir).newest()
    predictions_df = predict(model, new_blocks(spark, data_dir)).selectExpr(
        "request_id",
        housing.KEY,
        "coalesce(requested_at, received_at) AS time",
        "prediction",
    )
    surveys_df = filter_below_cap(
        read_table(spark, data_dir, "block_updates")
    ).selectExpr(
        "update_id",
        housing.KEY,
        "coalesce(surveyed_at, received_at) AS time",
        housing.LABEL,
    )
    joined_df = with_next_event(
        predictions_df.distinct(), surveys_df, housing.KEY, "time", "update_id", "next"
    )
    return joined_df.selectExpr(
        "request_id",
        housing.KEY,
        f"{model_id}L AS model_id",
        "prediction",
        "next.update_id",
        f"next.{housing.LABEL} AS actual",
        "prediction - actual AS residual",
    )


def predict_foreign_model(
    spark: SparkSession,
    data_dir: str,
    model_path: str,
    preparation_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score all new rows with an externally trained model.

    ``model_path`` can be an ``.onnx`` graph, a trusted ``.pkl`` or ``.joblib`` file (with an
    optional preprocessor at ``preparation_path``), or a Spark ML `PipelineModel` directory.
    """
    requests_df = new_blocks(spark, data_dir)
    if model_path.endswith(".onnx"):
        scored_df = foreign.predict_onnx(requests_df, model_path)
    elif model_path.endswith((".pkl", ".joblib")):
        scored_df = foreign.predict_pickled(
            requests_df, housing.INPUTS, model_path, preparation_path
        )
    else:
        scored_df = predict_spark_ml(requests_df, model_path)
    return _write_predictions(scored_df, output_dir)


def _write_predictions(scored_df: DataFrame, output_dir: str | None) -> DataFrame:
    predictions_df = scored_df.select("request_id", housing.KEY, "prediction")
    return write_table(
        predictions_df,
        resolve_output_dir(scored_df.sparkSession, output_dir),
        "predictions",
    )
