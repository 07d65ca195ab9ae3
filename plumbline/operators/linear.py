"""Least squares and elastic net regression, solved from `Moments`.

Spark ML's linear regression is not used because it scans the data for every fit, rescales the
label before regularisation, and does not specify which solution it returns when one-hot features
are collinear.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from plumbline.functions.columns import column
from plumbline.operators.model import ELASTIC_NET, LINEAR, Model
from plumbline.operators.moments import Moments, matrix_entries
from plumbline.operators.training_set import TrainingSet
from plumbline.session import ship_package, get_shuffle_partitions

# Variance below this threshold, relative to feature magnitude, is treated as floating-point error.
_RANK_TOLERANCE = 1e-12
_MAX_STEPS_PER_FEATURE = 50


class LinearFit(NamedTuple):
    """A linear fit: the intercept and one weight per feature."""

    intercept: float
    weights: np.ndarray


def solve_least_squares(moments: Moments) -> LinearFit:
    """Return the least squares fit, choosing the minimum-norm weights if it is not unique."""
    covariance, label_cov = moments.covariances()
    rms = np.sqrt(np.diag(covariance) + moments.feature_means**2)
    has_variance = np.diag(covariance) > _RANK_TOLERANCE * rms**2
    rms = rms[has_variance]
    eigvals, eigvecs = np.linalg.eigh(
        covariance[np.ix_(has_variance, has_variance)] / np.outer(rms, rms)
    )
    eigvecs /= rms[:, None]
    nonzero = eigvals > _RANK_TOLERANCE * eigvals.max(initial=1.0)

    solution = eigvecs[:, nonzero] @ (
        label_cov[has_variance] @ eigvecs[:, nonzero] / eigvals[nonzero]
    )
    null_basis, _ = np.linalg.qr(eigvecs[:, ~nonzero])
    weights = np.zeros(len(has_variance))
    weights[has_variance] = solution - null_basis @ (solution @ null_basis)
    return _fit_intercept(moments, weights)


def solve_elastic_net(moments: Moments, alpha: float, l1_ratio: float) -> LinearFit:
    """Minimise ``MSE / 2 + alpha * (l1_ratio * sum|w| + (1 - l1_ratio) * sum(w^2) / 2)``.

    The objective is quadratic once the signs of the weights are fixed, so an active-set search
    over the signs finds the exact minimum. Coordinate descent would converge slowly on the nearly
    collinear one-hot features.
    """
    if alpha <= 0 or not 0 <= l1_ratio <= 1:
        raise ValueError("alpha must be positive and l1_ratio between 0 and 1")
    covariance, label_cov = moments.covariances()
    l1_penalty = alpha * l1_ratio
    l2_penalty = max(alpha * (1 - l1_ratio), _RANK_TOLERANCE)
    hessian = covariance + l2_penalty * np.eye(len(covariance))
    tolerance = _RANK_TOLERANCE * np.abs(label_cov).max(initial=0.0)

    weights = np.linalg.solve(hessian, label_cov)
    signs = np.sign(weights)
    for _ in range(_MAX_STEPS_PER_FEATURE * (len(weights) + 1)):
        active = signs != 0
        candidate = np.zeros(len(weights))
        rhs = (label_cov - l1_penalty * signs)[active]
        candidate[active] = np.linalg.solve(hessian[np.ix_(active, active)], rhs)
        sign_flips = np.flatnonzero(candidate * signs < 0)
        if len(sign_flips):
            step_sizes = weights[sign_flips] / (
                weights[sign_flips] - candidate[sign_flips]
            )
            weights += step_sizes.min() * (candidate - weights)
            weights[sign_flips[step_sizes.argmin()]] = signs[
                sign_flips[step_sizes.argmin()]
            ] = 0
            continue
        weights = candidate
        neg_gradient = np.where(active, 0.0, label_cov - hessian @ weights)
        if np.abs(neg_gradient).max(initial=0.0) <= l1_penalty + tolerance:
            return _fit_intercept(moments, weights)
        entering_index = np.abs(neg_gradient).argmax()
        signs[entering_index] = np.sign(neg_gradient[entering_index])
    raise ArithmeticError("the elastic net did not converge")


def train_linear(dataset: TrainingSet) -> Model:
    """Train a least squares model on the full training set in a single scan."""
    return Model(LINEAR, dataset.preparation, *solve_least_squares(dataset.moments))


def train_elastic_net(dataset: TrainingSet, alpha: float, l1_ratio: float) -> Model:
    """Train an elastic net model on the full training set in a single scan."""
    params = {"alpha": alpha, "l1_ratio": l1_ratio}
    fit = solve_elastic_net(dataset.moments, **params)
    return Model(ELASTIC_NET, dataset.preparation, *fit, setting=params)


def terms(model: Model) -> list[tuple[str, float]]:
    """Return a linear model's (feature name, weight) pairs, followed by its ``intercept``."""
    weights = zip(model.preparation.feature_names, model.weights.tolist())
    return [*weights, ("intercept", model.intercept)]


def compare_local_models(
    dataset: TrainingSet,
    rows: DataFrame,
    group_col: str,
    min_rows: int,
    alpha: float,
    l1_ratio: float,
) -> DataFrame:
    """Fit an elastic net per group and compare it with the global model on the group's test rows.

    ``rows`` contains both training and test rows, flagged by ``is_test``. They are aggregated to
    moments before the shuffle, so the task that fits a group receives a few hundred values
    regardless of group size. Groups with fewer than ``min_rows`` training rows are dropped.
    """
    global_fit = solve_elastic_net(dataset.moments, alpha, l1_ratio)
    n_features = len(global_fit.weights)
    origin = dataset.moments.origin
    schema = StructType.fromDDL(
        f"_group {dict(rows.dtypes)[group_col]}, n_train bigint, n_test bigint, "
        "local_rmse double, global_rmse double"
    )

    def fit_group(entries: pa.Table) -> pa.Table:
        train, test = (
            Moments.from_entries(entries.filter(mask), n_features, origin)
            for mask in (pc.invert(entries["is_test"]), entries["is_test"])
        )
        rmses = [None, None]
        if test.n and train.n >= max(min_rows, 1):
            rmses = [
                test.rmse(*solve_elastic_net(train, alpha, l1_ratio)),
                test.rmse(*global_fit),
            ]
        rmses = [pa.array([rmse], pa.float64()) for rmse in rmses]
        return pa.table(
            [entries["_group"][:1], [train.n], [test.n], *rmses], schema.names
        )

    ship_package(rows.sparkSession)
    group_keys = ["_group", "is_test"]
    keyed_df = rows.withColumn("_group", column(group_col)).where("_group IS NOT NULL")
    return (
        matrix_entries(
            dataset.product_sums(keyed_df, group_keys), dataset.preparation, group_keys
        )
        .repartition(get_shuffle_partitions(rows.sparkSession), "_group")
        .groupBy("_group")
        .applyInArrow(fit_group, schema)
        .where(col("n_train") >= min_rows)
        .withColumnRenamed("_group", group_col)
    )


def _fit_intercept(moments: Moments, weights: np.ndarray) -> LinearFit:
    return LinearFit(
        float(moments.label_mean - moments.feature_means @ weights), weights
    )
