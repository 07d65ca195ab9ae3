"""Jobs that split the labelled blocks into train/test sets and cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline import housing
from plumbline.functions.hashing import fold_number
from plumbline.functions.numbers import finite
from plumbline.operators.split import side_balance, split_by_key
from plumbline.operators.training_set import DEFAULT_SEED, FOLDS
from plumbline.plans.inputs import (
    TrainTestSplit,
    income_category,
    read_labelled_blocks,
    with_stratum,
)


def bin_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each block an income category. Values on a bin edge fall in the lower bin."""
    return read_labelled_blocks(spark, data_dir).select(
        housing.KEY,
        finite(housing.INCOME).alias(housing.INCOME),
        income_category().alias("income_cat"),
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 split with exact stratification by income."""
    return TrainTestSplit.read(spark, data_dir).rows.select(
        housing.KEY, "stratum", "is_test"
    )


def approx_stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an approximate 80/20 split whose assignments stay fixed as the table grows."""
    blocks_df = with_stratum(read_labelled_blocks(spark, data_dir))
    return split_by_key(blocks_df, housing.KEY, DEFAULT_SEED).select(
        housing.KEY, "stratum", "is_test"
    )


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the train and test distributions by income stratum and ocean proximity."""
    return side_balance(
        TrainTestSplit.read(spark, data_dir).rows, ["stratum", housing.PROXIMITY]
    )


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row to a cross-validation fold. All model families share the folds."""
    split = TrainTestSplit.read(spark, data_dir)
    fold_expr = fold_number(housing.KEY, split.seed, FOLDS)
    return split.train.select(housing.KEY, fold_expr.alias("fold"))
