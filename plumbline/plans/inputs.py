"""Shared job inputs: source tables, the train/test split and feature preprocessing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from plumbline import housing
from plumbline.functions.numbers import right_closed_bin
from plumbline.operators.cleaning import filter_valid_labels
from plumbline.operators.preparation import Preparation, Ratio, fit_preparation
from plumbline.operators.split import split_by_strata
from plumbline.operators.training_set import DEFAULT_SEED, TrainingSet
from plumbline.session import checkpoint
from plumbline.sources.saved_models import SavedModels
from plumbline.sources.tables import read_table


def read_labelled_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the housing blocks whose label is present and not top-coded."""
    return filter_below_cap(read_table(spark, data_dir, "housing_blocks"))


def filter_below_cap(blocks_df: DataFrame) -> DataFrame:
    """Drop rows with a missing or top-coded label from a batch or streaming DataFrame."""
    return filter_valid_labels(blocks_df, housing.LABEL, housing.LABEL_CAP)


def new_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unlabelled rows submitted for scoring."""
    return read_table(spark, data_dir, "new_blocks")


def saved_models(spark: SparkSession, data_dir: str) -> SavedModels:
    """Read the table of models saved by previous runs."""
    models_df = read_table(spark, data_dir, "saved_models")
    return SavedModels(models_df, housing.RATIOS, [housing.PROXIMITY])


def income_category() -> Column:
    """Bin income into ascending categories 1 to 5, or null if it is missing or not positive."""
    return right_closed_bin(housing.INCOME, housing.INCOME_BIN_EDGES)


def with_stratum(blocks_df: DataFrame) -> DataFrame:
    """Add a ``stratum`` column containing the income category, or 0 if the category is null."""
    return blocks_df.withColumn("stratum", coalesce(income_category(), lit(0)))


@dataclass(frozen=True)
class TrainTestSplit:
    """An 80/20 train/test split of the labelled blocks, stratified by income.

    ``rows`` contains both sets, including ``stratum`` and ``is_test``. `train` and `test` drop
    those two columns.
    """

    rows: DataFrame
    seed: int = DEFAULT_SEED

    @classmethod
    def of(cls, blocks_df: DataFrame, seed: int = DEFAULT_SEED) -> TrainTestSplit:
        """Split ``blocks_df``. Computing the cutoffs takes two or three narrow scans."""
        return cls(
            split_by_strata(with_stratum(blocks_df), housing.KEY, "stratum", seed), seed
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> TrainTestSplit:
        """Read and split the labelled blocks in ``data_dir``."""
        return cls.of(read_labelled_blocks(spark, data_dir))

    @property
    def train(self) -> DataFrame:
        return self.rows.where("NOT is_test").drop("stratum", "is_test")

    @property
    def test(self) -> DataFrame:
        return self.rows.where("is_test").drop("stratum", "is_test")

    def preparation(self) -> Preparation:
        """Fit feature preprocessing on the training set, which may be empty."""
        return fit_preparation(
            self.train, housing.LABEL, housing.INPUTS, housing.RATIOS
        )[0]

    def prepare(
        self,
        inputs: Sequence[str] = housing.INPUTS,
        ratios: Sequence[Ratio] = housing.RATIOS,
    ) -> TrainingSet:
        """Build a training set with fitted preprocessing and folds, usable by any model.

        The required columns are checkpointed so that later scans do not recompute the split.
        """
        label_col, key_col = housing.LABEL, housing.KEY
        train_df = checkpoint(self.train.select(key_col, label_col, *inputs))
        return TrainingSet.prepare(
            train_df, label_col, inputs, ratios, key_col, self.seed
        )
