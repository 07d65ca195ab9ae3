"""Jobs that profile tables and compute the data for exploratory charts."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from plumbline import housing
from plumbline.functions.numbers import finite
from plumbline.operators import boxes, density, histograms, profile, relations
from plumbline.operators.cleaning import nullify_non_finite
from plumbline.operators.split import sample_by_key
from plumbline.operators.summary import RANK_ERROR, Buckets, summarize, value_buckets
from plumbline.operators.training_set import DEFAULT_SEED
from plumbline.plans.inputs import read_labelled_blocks, new_blocks
from plumbline.session import run_in_parallel, resolve_output_dir
from plumbline.sources import reports
from plumbline.sources.tables import read_table, create_small_df, write_table

Chart = Callable[[DataFrame], DataFrame]


def explore(blocks: DataFrame, output_dir: str) -> DataFrame:
    """Profile the blocks and write the exploration report."""
    profile_df = profile.full_profile(blocks, housing.LABELLED_CSV_SCHEMA.names)
    reports.write_exploration(blocks.sparkSession, output_dir, profile_df.collect())
    return profile_df


def write_charts(
    df: DataFrame, charts: Mapping[str, Chart], output_dir: str
) -> list[DataFrame]:
    """Compute the chart tables in parallel and write each to its own directory under ``figures``."""

    def write_chart(name: str) -> DataFrame:
        return write_table(charts[name](df), f"{output_dir}/figures", name)

    return run_in_parallel(
        df.sparkSession, *(partial(write_chart, name) for name in charts)
    )


def _compute_distributions(
    blocks: DataFrame, buckets: Buckets | None = None
) -> DataFrame:
    return histograms.histograms(blocks, housing.NUMERIC_COLUMNS, buckets=buckets)


def _compute_geo_density(blocks: DataFrame) -> DataFrame:
    population = coalesce(F.sum(finite("population")), lit(0.0))
    return relations.group_by_cell(
        blocks, "longitude", "latitude", housing.MAP_CELL_DEGREES
    ).agg(
        count("*").alias("n"),
        population.alias("population"),
        (population / housing.PEOPLE_PER_MARKER).alias("marker_size"),
        avg(housing.LABEL).alias("mean_value"),
    )


def _compute_correlations(blocks: DataFrame) -> DataFrame:
    return relations.correlations(blocks, housing.NUMERIC_COLUMNS)


def _fit_income_trend(blocks: DataFrame) -> DataFrame:
    return relations.trend_lines(blocks, housing.INCOME, housing.LABEL)


def _compute_label_distribution(
    blocks: DataFrame, buckets: Buckets | None = None
) -> DataFrame:
    return histograms.histogram_with_curve(blocks, housing.LABEL, buckets)


def _compute_proximity_box_stats(
    blocks: DataFrame, exact: bool = True, buckets: Buckets | None = None
) -> DataFrame:
    return boxes.box_statistics(
        blocks, housing.PROXIMITY, housing.LABEL, exact, buckets
    )


def write_exploration_charts(
    blocks: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Write the six chart tables. Three of them share value ranges computed in a single scan."""
    buckets = value_buckets(blocks, housing.NUMERIC_COLUMNS)
    charts = {
        "numeric_distributions": partial(_compute_distributions, buckets=buckets),
        "geographic_prices": _compute_geo_density,
        "correlation_matrix": _compute_correlations,
        "income_vs_price": _fit_income_trend,
        "target_distribution": partial(_compute_label_distribution, buckets=buckets),
        "ocean_proximity_boxplot": partial(
            _compute_proximity_box_stats, buckets=buckets
        ),
    }
    return dict(zip(charts, write_charts(blocks, charts, output_dir)))


def explore_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each column's type, missing counts and exact statistics, and write a text report."""
    return explore(
        read_labelled_blocks(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def chart_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all six chart tables and return the row count and sum of ``n`` for each."""
    blocks = read_labelled_blocks(spark, data_dir)
    tables = write_exploration_charts(blocks, resolve_output_dir(spark, output_dir))
    count_dfs = [
        table.selectExpr("count(*)", "coalesce(sum(n), 0)") for table in tables.values()
    ]
    totals = run_in_parallel(spark, *(count_df.first for count_df in count_dfs))
    records = [(name, *total) for name, total in zip(tables, totals)]
    return create_small_df(
        spark, records, "chart string, n_rows bigint, total_n bigint"
    )


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the model input columns that have missing values in the rows to be scored."""
    return (
        profile.missing_values(new_blocks(spark, data_dir), housing.INPUTS)
        .where("n_missing > 0")
        .drop("column_no", "n_present")
    )


def describe_numeric(
    spark: SparkSession, data_dir: str, table: str = "lineitem"
) -> DataFrame:
    """Compute exact summary statistics for every numeric column of the given table."""
    return profile.describe(read_table(spark, data_dir, table))


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics in fewer scans, with a quartile rank error below 0.1%."""
    return profile.describe(
        read_labelled_blocks(spark, data_dir), housing.NUMERIC_COLUMNS, RANK_ERROR
    )


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 50 equal-width bins for every numeric column."""
    return _compute_distributions(read_labelled_blocks(spark, data_dir))


def geo_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate population and mean house value by map grid cell."""
    return _compute_geo_density(read_labelled_blocks(spark, data_dir))


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the numeric columns using pairwise complete rows."""
    return _compute_correlations(read_labelled_blocks(spark, data_dir))


def ols_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares trend line of house value against income."""
    return _fit_income_trend(read_labelled_blocks(spark, data_dir))


def sample_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, fixed-size sample for the map and the income scatter plot."""
    plot_cols = ["longitude", "latitude", "population", housing.INCOME, housing.LABEL]
    points_df = nullify_non_finite(
        read_labelled_blocks(spark, data_dir).select(housing.KEY, *plot_cols)
    )
    seed = f"plot:{DEFAULT_SEED}"
    sample_df = sample_by_key(
        points_df.dropna(), housing.KEY, seed, housing.SCATTER_SAMPLE_SIZE
    )
    return sample_df.withColumn(
        "marker_size", col("population") / housing.PEOPLE_PER_MARKER
    )


def target_hist_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label histogram with automatic binning and a KDE curve scaled to its counts."""
    return _compute_label_distribution(read_labelled_blocks(spark, data_dir))


def kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the label's Gaussian kernel density estimate at 200 points."""
    blocks = read_labelled_blocks(spark, data_dir)
    return density.kernel_densities(blocks, summarize(blocks, [housing.LABEL])).drop(
        "column_name"
    )


def approx_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each numeric column's KDE with a truncated series expansion.

    The error is well below 1% of the column's peak density.
    """
    blocks = read_labelled_blocks(spark, data_dir)
    summaries = summarize(blocks, housing.NUMERIC_COLUMNS)
    return density.kernel_densities(blocks, summaries, order=density.FAST_ORDER)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of house value for each ocean proximity category."""
    return _compute_proximity_box_stats(read_labelled_blocks(spark, data_dir))


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `box_stats` in fewer scans, with a quartile rank error below 0.1%."""
    return _compute_proximity_box_stats(
        read_labelled_blocks(spark, data_dir), exact=False
    )


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blocks that are box plot outliers within their ocean proximity category."""
    blocks = read_labelled_blocks(spark, data_dir).select(
        housing.KEY, housing.PROXIMITY, housing.LABEL
    )
    return boxes.outliers(blocks, housing.PROXIMITY, housing.LABEL)


def county_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of house value and its trend against income for each county.

    Scales to counties of any size.
    """
    blocks = read_labelled_blocks(spark, data_dir)
    trends_df = relations.trend_lines(
        blocks, housing.INCOME, housing.LABEL, by=[housing.COUNTY]
    )
    return boxes.box_statistics(blocks, housing.COUNTY, housing.LABEL).join(
        trends_df.select(housing.COUNTY, "slope", "intercept"), housing.COUNTY, "left"
    )
