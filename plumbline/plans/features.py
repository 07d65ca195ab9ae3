"""Jobs that run the full feature preprocessing pipeline or a single step of it.

All preprocessing is fitted on the training set only.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit

from plumbline import housing
from plumbline.functions import sql
from plumbline.operators import preparation
from plumbline.operators.categories import Vocabulary
from plumbline.operators.histograms import compare_histograms
from plumbline.operators.spark_ml import with_vector
from plumbline.operators.summary import RANK_ERROR
from plumbline.plans.inputs import TrainTestSplit, read_labelled_blocks, new_blocks
from plumbline.session import resolve_output_dir
from plumbline.sources import files
from plumbline.sources.tables import create_small_df, write_table


def prepare_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the train and test features, and save the fitted preprocessor for use on new data."""
    split = TrainTestSplit.read(spark, data_dir)
    preprocessor = split.preparation()
    path = f"{resolve_output_dir(spark, output_dir)}/preparation.json"
    files.write_json(spark, path, preprocessor.to_record())
    return preprocessor.apply(split.rows).selectExpr(
        housing.KEY,
        "is_test",
        f"{housing.LABEL} AS label",
        *preprocessor.readable_features(),
    )


def assemble(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the train and test features as Spark ML vectors and return them as arrays."""
    split = TrainTestSplit.read(spark, data_dir)
    df = with_vector(split.rows, split.preparation())
    df = df.selectExpr(housing.KEY, "is_test", f"{housing.LABEL} AS label", "features")
    saved_df = write_table(df, resolve_output_dir(spark, output_dir), "assembled")
    return saved_df.withColumn("features", vector_to_array("features"))


def fitted_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the features in model order with their fitted imputation and scaling parameters."""
    return create_small_df(
        spark,
        TrainTestSplit.read(spark, data_dir).preparation().feature_records(),
        "feature_index int, feature string, kind string, "
        "fill_value double, center double, spread double",
    )


def prepare_new_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for unlabelled rows using the preprocessor fitted on the training set."""
    preprocessor = TrainTestSplit.read(spark, data_dir).preparation()
    requests_df = preprocessor.apply(new_blocks(spark, data_dir))
    return requests_df.selectExpr("request_id", *preprocessor.readable_features())


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric inputs with exact training medians and count imputed values per row."""
    split = TrainTestSplit.read(spark, data_dir)
    input_cols = housing.NUMERIC_INPUTS
    n_filled_expr = " + ".join(
        f"int({sql.finite(name)} IS NULL)" for name in input_cols
    )
    df = split.rows.selectExpr(
        housing.KEY, "is_test", *input_cols, f"{n_filled_expr} AS n_filled"
    )
    return preparation.fill_missing(
        df, preparation.fit_medians(split.train, input_cols)
    )


def approx_impute_median(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute the train and test rows with approximate training medians and write the result.

    Return an imputation summary for each column.
    """
    split = TrainTestSplit.read(spark, data_dir)
    input_cols = housing.NUMERIC_INPUTS
    medians = preparation.fit_medians(split.train, input_cols, RANK_ERROR)
    missing_exprs = {name: f"{sql.finite(name)} IS NULL" for name in input_cols}
    count_exprs = [
        expr(
            f"array(count_if(NOT is_test AND NOT {is_missing}), count_if({is_missing}))"
        ).alias(name)
        for name, is_missing in missing_exprs.items()
    ]
    observation = Observation()
    df = split.rows.drop("stratum").observe(observation, *count_exprs)
    write_table(
        preparation.fill_missing(df, medians),
        resolve_output_dir(spark, output_dir),
        "filled",
    )
    return create_small_df(
        spark,
        [
            (name, n, medians[name], n_filled)
            for name, (n, n_filled) in observation.get.items()
        ],
        "column_name string, n bigint, fill_value double, n_filled bigint",
    )


def ratio_features(
    spark: SparkSession, data_dir: str, add_bedrooms_per_room: bool = True
) -> DataFrame:
    """Compute rooms per household, population per household and, optionally, bedrooms per room."""
    ratios = housing.ratios(add_bedrooms_per_room)
    blocks = preparation.add_ratios(read_labelled_blocks(spark, data_dir), ratios)
    return blocks.select(housing.KEY, *(ratio.name for ratio in ratios))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the numeric inputs using the training mean and standard deviation.

    Missing values are not imputed.
    """
    split = TrainTestSplit.read(spark, data_dir)
    input_cols = housing.NUMERIC_INPUTS
    df = split.rows.select(housing.KEY, "is_test", *input_cols)
    return preparation.apply_scales(df, preparation.fit_scales(split.train, input_cols))


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new row's one-hot county and ocean proximity indices in the training vocabulary."""
    output_cols = {housing.COUNTY: "county_slot", housing.PROXIMITY: "proximity_slot"}
    vocabulary = Vocabulary.fit(
        TrainTestSplit.read(spark, data_dir).train, list(output_cols)
    )
    return vocabulary.encode(new_blocks(spark, data_dir), output_cols).select(
        "request_id", lit(vocabulary.size).alias("n_slots"), *output_cols.values()
    )


def new_vs_train_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare new and training data on shared bins, including values outside the training range."""
    train_df = TrainTestSplit.read(spark, data_dir).train
    requests_df = new_blocks(spark, data_dir)
    return compare_histograms(train_df, requests_df, housing.NUMERIC_INPUTS)
