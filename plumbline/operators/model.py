"""A trained model of any family, together with its feature preparation."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from plumbline.operators.preparation import Preparation
from plumbline.operators.trees.ensemble import TreeEnsemble

LINEAR = "LinearRegression"
ELASTIC_NET = "ElasticNet"
FOREST = "RandomForest"
BOOSTING = "GradientBoosting"


class ModelError(ValueError):
    """Raised when no model has been trained, or a saved model is missing or unusable."""


@dataclass(frozen=True, eq=False)
class Model:
    """A model that predicts the sum of the intercept, weighted features and one leaf per tree.

    A forest too large to broadcast is stored in the ``pieces`` DataFrame instead of ``trees`` (see
    `tree_table`). ``gains`` holds each feature's total reduction in squared error over all splits.
    Predictions are clipped to ``bounds`` to guard against floating-point drift.
    """

    family: str
    preparation: Preparation
    intercept: float
    weights: np.ndarray | None = None
    trees: TreeEnsemble | None = None
    pieces: DataFrame | None = None
    gains: np.ndarray | None = None
    bounds: tuple[float, float] | None = None
    setting: dict[str, Any] = field(default_factory=dict)


def require_trained(model: Model | None, operation: str) -> None:
    """Raise a `ModelError` naming the attempted ``operation`` if ``model`` is None."""
    if model is None:
        raise ModelError(f"cannot {operation}: no model has been trained or loaded")
