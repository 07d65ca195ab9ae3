"""Jobs that fit a single model with fixed hyperparameters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from plumbline import housing
from plumbline.operators.cleaning import filter_valid_labels
from plumbline.operators.evaluation import metrics_by_split, score
from plumbline.operators.linear import (
    compare_local_models,
    terms,
    train_elastic_net,
    train_linear,
)
from plumbline.operators.model import Model
from plumbline.operators.training_set import TrainingSet
from plumbline.operators.trees.boosting import train_boosting
from plumbline.operators.trees.forest import train_forest
from plumbline.plans.inputs import TrainTestSplit
from plumbline.sources.tables import read_table, create_small_df

_LINE_ITEM_INPUTS = (
    "l_quantity",
    "l_discount",
    "l_tax",
    "l_returnflag",
    "l_linestatus",
)


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares model on the preprocessed features and return its weights."""
    return _build_weights_df(
        spark, train_linear(TrainTestSplit.read(spark, data_dir).prepare())
    )


def fit_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic net (L1 and L2 penalties) and return the weights at the exact optimum."""
    training_set = TrainTestSplit.read(spark, data_dir).prepare()
    return _build_weights_df(
        spark, train_elastic_net(training_set, **housing.ELASTIC_NET_PARAMS)
    )


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest and return its predictions on the test set."""
    split = TrainTestSplit.read(spark, data_dir)
    return _predict_test_set(
        split, train_forest(split.prepare(), **housing.FOREST_PARAMS)
    )


def fit_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees and return their predictions on the test set."""
    split = TrainTestSplit.read(spark, data_dir)
    return _predict_test_set(
        split, train_boosting(split.prepare(), **housing.BOOSTING_PARAMS)
    )


def fit_linear_with_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares model with added one-hot county features; return train and test metrics."""
    split = TrainTestSplit.read(spark, data_dir)
    model = train_linear(split.prepare(inputs=[*housing.INPUTS, housing.COUNTY]))
    return metrics_by_split(score(model, split.rows, housing.LABEL)).select(
        "subset", lit(len(model.weights)).alias("n_features"), "n", "rmse", "mae", "r2"
    )


def fit_linear_any_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "lineitem",
    label: str = "l_extendedprice",
    inputs: Sequence[str] = _LINE_ITEM_INPUTS,
) -> DataFrame:
    """Return least-squares weights for the given table, treating non-numeric inputs as categorical."""
    labelled_df = filter_valid_labels(read_table(spark, data_dir, table), label)
    return _build_weights_df(
        spark, train_linear(TrainingSet.prepare(labelled_df, label, inputs))
    )


def county_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test error of each county's elastic net with that of the global model."""
    split = TrainTestSplit.read(spark, data_dir)
    return compare_local_models(
        split.prepare(),
        split.rows,
        housing.COUNTY,
        housing.MIN_ROWS_PER_COUNTY_MODEL,
        **housing.ELASTIC_NET_PARAMS,
    )


def _build_weights_df(spark: SparkSession, model: Model) -> DataFrame:
    return create_small_df(spark, terms(model), "term string, weight double")


def _predict_test_set(split: TrainTestSplit, model: Model) -> DataFrame:
    return score(model, split.test, housing.LABEL).select(
        housing.KEY, "actual", "prediction"
    )
