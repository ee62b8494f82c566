"""The four regressors of log payment, as Spark ML estimators with timed fits.

Defaults are the modelling job's hyperparameters. Trees use Spark's
distributed histogram training (32 bins per feature). The linear model is
solved by L-BFGS in at most ``max_iter`` iterations, since the code indicators
sum to the intercept and the normal equations have no single solution.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.ml import Estimator, Model
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame

LABEL = "log_total_paid_target"
MODEL_ORDER = ["LinearRegression", "DecisionTree", "RandomForest", "GBT"]


def linear_regression(max_iter: int = 10, reg_param: float = 0.0, features: str = "features",
                      label: str = LABEL, solver: str = "l-bfgs") -> LinearRegression:
    """Least squares with intercept, no penalty, at most ``max_iter`` iterations.

    The solver is named, since Spark's own choice changes with the number of
    features. ``normal`` is exact and suits a few independent features.
    """
    return LinearRegression(featuresCol=features, labelCol=label, maxIter=max_iter, regParam=reg_param,
                            elasticNetParam=0.0, fitIntercept=True, solver=solver)


def decision_tree(depth: int = 5, bins: int = 32, min_rows: int = 10, seed: int = 42,
                  features: str = "features", label: str = LABEL) -> DecisionTreeRegressor:
    """One variance-reduction tree with at least ``min_rows`` training rows per leaf."""
    return DecisionTreeRegressor(featuresCol=features, labelCol=label, maxDepth=depth, maxBins=bins,
                                 minInstancesPerNode=min_rows, seed=seed)


def random_forest(trees: int = 10, depth: int = 5, subsample: float = 0.3, seed: int = 42, bins: int = 32,
                  feature_subset: str = "onethird", bootstrap: bool = True,
                  features: str = "features", label: str = LABEL) -> RandomForestRegressor:
    """Mean of bootstrapped variance-split trees, a third of the features tried per split."""
    return RandomForestRegressor(featuresCol=features, labelCol=label, numTrees=trees, maxDepth=depth,
                                 maxBins=bins, subsamplingRate=subsample, seed=seed,
                                 featureSubsetStrategy=feature_subset, bootstrap=bootstrap)


def gradient_boosted_trees(rounds: int = 5, depth: int = 3, subsample: float = 0.1, step: float = 0.1,
                           seed: int = 42, bins: int = 32, features: str = "features",
                           label: str = LABEL) -> GBTRegressor:
    """Squared-loss boosting; the first tree has weight 1, later ones ``step``."""
    return GBTRegressor(featuresCol=features, labelCol=label, maxIter=rounds, maxDepth=depth, maxBins=bins,
                        subsamplingRate=subsample, stepSize=step, seed=seed, lossType="squared")


def default_estimators(features: str = "features", label: str = LABEL) -> dict[str, Estimator]:
    """The four models of the modelling job, in report order."""
    return {
        "LinearRegression": linear_regression(features=features, label=label),
        "DecisionTree": decision_tree(features=features, label=label),
        "RandomForest": random_forest(features=features, label=label),
        "GBT": gradient_boosted_trees(features=features, label=label),
    }


def fit_timed(estimator: Estimator, train: DataFrame) -> tuple[Model, float]:
    """Fit and return the model with the wall-clock seconds the fit took."""
    start = time.perf_counter()
    model = estimator.fit(train)
    return model, max(time.perf_counter() - start, 1e-9)


def fit_all(estimators: dict[str, Estimator], train: DataFrame,
            on_fit: Callable[[str, float], None] | None = None) -> tuple[dict[str, Model], dict[str, float]]:
    models, seconds = {}, {}
    for name, est in estimators.items():
        models[name], seconds[name] = fit_timed(est, train)
        if on_fit:
            on_fit(name, seconds[name])
    return models, seconds


def tree_depth(model: Model) -> int:
    """Depth of a tree, or of the deepest tree of an ensemble."""
    if hasattr(model, "trees"):
        return max(t.depth for t in model.trees)
    return model.depth


def num_trees(model: Model) -> int:
    return len(model.trees) if hasattr(model, "trees") else 1
