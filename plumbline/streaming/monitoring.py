"""Streaming aggregations for input profiling, model error metrics and linear model refitting.

Each is a small aggregate over deduplicated rows, written as a full snapshot after every batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce
from pyspark.sql.streaming import DataStreamWriter

from plumbline import housing
from plumbline.operators.evaluation import error_metrics, score
from plumbline.operators.linear import solve_least_squares, terms
from plumbline.operators.model import LINEAR, Model
from plumbline.operators.moments import collect_moments, product_sums
from plumbline.operators.preparation import Preparation
from plumbline.operators.profile import profile_groups
from plumbline.plans.inputs import filter_below_cap
from plumbline.session import resolve_output_dir
from plumbline.sources.tables import create_small_df
from plumbline.sources.versions import VersionedTable
from plumbline.streaming import inputs
from plumbline.streaming.running import run_available_now, build_snapshot_writer

DAILY_PROFILE_SCHEMA = (
    "day date, column_name string, n_rows bigint, n_missing bigint, "
    "mean double, std double, min_value double, max_value double"
)
DAILY_METRICS_SCHEMA = (
    "day date, n bigint, bias double, rmse double, mae double, r2 double"
)
WEIGHTS_SCHEMA = "term string, weight double, n bigint"


def build_daily_profile_writer(requests: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer for each numeric input's null count and summary statistics by request date."""
    df = requests.select(
        "request_id", _event_date("requested_at"), *housing.NUMERIC_INPUTS
    )
    profile = profile_groups(
        df.dropDuplicates(["request_id"]), "day", housing.NUMERIC_INPUTS
    )
    return build_snapshot_writer(
        profile, VersionedTable(requests.sparkSession, path, DAILY_PROFILE_SCHEMA)
    )


def build_daily_metrics_writer(
    updates: DataFrame, model: Model, path: str
) -> DataStreamWriter:
    """Build a writer for the model's error metrics on newly labelled rows, by survey date."""
    scored_df = score(model, filter_below_cap(updates), housing.LABEL)
    df = scored_df.select("update_id", _event_date("surveyed_at"), "actual", "residual")
    metrics = error_metrics(df.dropDuplicates(["update_id"]), "day").drop(
        "mse", "label_variance"
    )
    return build_snapshot_writer(
        metrics, VersionedTable(updates.sparkSession, path, DAILY_METRICS_SCHEMA)
    )


def build_weights_writer(
    updates: DataFrame, preparation: Preparation, path: str
) -> DataStreamWriter:
    """Build a writer that maintains a least-squares fit over all rows seen so far.

    The aggregation state holds sums of products rather than individual rows.
    """
    origin = housing.LABEL_CAP / 2
    df = filter_below_cap(updates).select(
        "update_id", housing.LABEL, *preparation.inputs
    )
    sums = product_sums(
        df.dropDuplicates(["update_id"]), preparation, housing.LABEL, origin
    )

    def fit_weights(batch_df: DataFrame) -> DataFrame:
        records = []
        if (moments := collect_moments(batch_df, preparation, origin)).n:
            model = Model(LINEAR, preparation, *solve_least_squares(moments))
            records = [(*term, moments.n) for term in terms(model)]
        return create_small_df(batch_df.sparkSession, records, WEIGHTS_SCHEMA)

    return build_snapshot_writer(
        sums, VersionedTable(updates.sparkSession, path, WEIGHTS_SCHEMA), fit_weights
    )


def stream_daily_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the daily profile of scoring requests."""
    path = f"{resolve_output_dir(spark, output_dir)}/daily_profile"
    run_available_now(
        spark, build_daily_profile_writer(inputs.requests(spark, data_dir), path)
    )
    return VersionedTable(spark, path, DAILY_PROFILE_SCHEMA).read()


def stream_model_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the pinned model's daily error metrics."""
    path = f"{resolve_output_dir(spark, output_dir)}/daily_metrics"
    _, model = inputs.load_pinned_model(spark, data_dir, path)
    run_available_now(
        spark,
        build_daily_metrics_writer(inputs.read_updates(spark, data_dir), model, path),
    )
    return VersionedTable(spark, path, DAILY_METRICS_SCHEMA).read()


def stream_refit_linear(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the least-squares fit on the pinned model's features and return its weights."""
    path = f"{resolve_output_dir(spark, output_dir)}/weights"
    _, model = inputs.load_pinned_model(spark, data_dir, path)
    run_available_now(
        spark,
        build_weights_writer(
            inputs.read_updates(spark, data_dir), model.preparation, path
        ),
    )
    return VersionedTable(spark, path, WEIGHTS_SCHEMA).read()


def _event_date(event_time_col: str) -> Column:
    """Return the event date, falling back to ``received_at`` when the event time is null."""
    return coalesce(event_time_col, "received_at").cast("date").alias("day")
