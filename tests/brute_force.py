"""NumPy reference implementations of the models, for datasets that fit in memory."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from plumbline import housing
from plumbline.plans.inputs_sql import SPLIT_CTES
from tests.comparing import run_sql


def load_split_blocks(data_dir: str) -> pd.DataFrame:
    query = f"WITH {SPLIT_CTES} SELECT *, ('0x' || digest[:8])::BIGINT % 5 AS fold FROM sides"
    return run_sql(query, data_dir).to_pandas()


def prepare(
    train_df: pd.DataFrame,
    df: pd.DataFrame,
    numeric_cols=housing.NUMERIC_INPUTS,
    categorical_cols=(housing.PROXIMITY,),
    ratios=housing.RATIOS,
) -> pd.DataFrame:
    def build_numeric(frame):
        imputed = frame[list(numeric_cols)].fillna(
            train_df[list(numeric_cols)].median().fillna(0)
        )
        for name, numerator, denominator in ratios:
            imputed[name] = imputed[numerator] / imputed[denominator].where(
                imputed[denominator] != 0
            )
        return imputed

    x_train = build_numeric(train_df)
    scaled = (
        (build_numeric(df) - x_train.mean()) / x_train.std(ddof=0).replace(0, 1)
    ).fillna(0)
    one_hot = {
        f"{name}_{value}": (df[name] == value).astype(float)
        for name in categorical_cols
        for value in sorted(train_df[name].dropna().unique())
    }
    return pd.concat([scaled, pd.DataFrame(one_hot)], axis=1)


@dataclass
class LinearFit:
    intercept: float
    weights: np.ndarray

    def __call__(self, features) -> np.ndarray:
        return self.intercept + np.asarray(features) @ self.weights

    def terms(self, names) -> pd.DataFrame:
        weights = [*self.weights, self.intercept]
        return pd.DataFrame({"term": [*names, "intercept"], "weight": weights})


def fit_least_squares(features, labels) -> LinearFit:
    x, y = np.asarray(features), np.asarray(labels)
    weights = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-10)[0]
    return LinearFit(y.mean() - x.mean(axis=0) @ weights, weights)


def solve_elastic_net(features, labels, alpha: float, l1_ratio: float) -> LinearFit:
    """Fit an elastic net by accelerated proximal gradient descent until the weights converge."""
    x, y = np.asarray(features), np.asarray(labels)
    centred = x - x.mean(axis=0)
    l2_penalty = alpha * (1 - l1_ratio)
    hessian = centred.T @ centred / len(y) + l2_penalty * np.eye(x.shape[1])
    cov_xy = centred.T @ y / len(y)
    step = 1 / np.linalg.norm(hessian, 2)
    momentum = (1 - np.sqrt(l2_penalty * step)) / (1 + np.sqrt(l2_penalty * step))
    weights = np.zeros(x.shape[1])
    prev_weights = np.ones(x.shape[1])
    while np.abs(weights - prev_weights).max() > 1e-13 * (1 + np.abs(weights).max()):
        lookahead = weights + momentum * (weights - prev_weights)
        updated = lookahead - step * (hessian @ lookahead - cov_xy)
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - step * alpha * l1_ratio, 0
        )
        weights, prev_weights = thresholded, weights
    return LinearFit(y.mean() - x.mean(axis=0) @ weights, weights)


def rmse(residuals) -> float:
    return float(np.sqrt(np.mean(np.square(residuals))))


def density(values, points) -> np.ndarray:
    values = np.asarray(values)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-(((np.asarray(points)[:, None] - values) / bandwidth) ** 2) / 2)
    return kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))


def fit_predict_greedy_tree(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, depth: int
) -> np.ndarray:
    """Fit a regression tree by exhaustive split search and return its in-sample predictions."""
    mean = np.average(y, weights=weights)
    best_masks, best_gain = None, 1e-9
    for feature in x.T if depth else []:
        for threshold in np.unique(feature[weights > 0])[:-1]:
            masks = feature <= threshold, feature > threshold
            gain = sum(
                (weights * (y - mean))[m].sum() ** 2 / weights[m].sum() for m in masks
            )
            if gain > best_gain:
                best_masks, best_gain = masks, gain
    predictions = np.full(len(y), mean)
    for mask in best_masks or []:
        predictions[mask] = fit_predict_greedy_tree(
            x[mask], y[mask], weights[mask], depth - 1
        )
    return predictions


def assert_near_rank(values, estimate: float, p: float) -> None:
    """Assert that ``estimate`` approximates quantile ``p`` with a rank error of at most 0.1%."""
    values = np.asarray(values)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (p + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (p - 0.001) * len(values) - 1
