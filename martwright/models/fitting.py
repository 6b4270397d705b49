"""Fit iterative Spark ML estimators to convergence."""

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

MAX_ITERATIONS = 1_000


def fit_to_convergence(estimator: Estimator, train_df: DataFrame) -> Model:
    """Fit to the estimator's tolerance, raising ``RuntimeError`` if it does not converge."""
    model = estimator.setMaxIter(MAX_ITERATIONS).fit(train_df)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"{estimator.uid} has not converged after {MAX_ITERATIONS} iterations"
        )
    return model
