"""Linear blending of predictions from several models."""

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, covar_pop, expr

from ratewright.functions.vectors import sql_double

# Linear combinations of predictions with a variance below this are floating-point noise and get no weight.
_MIN_VARIANCE = 1e-14


def fit_blend(df: DataFrame, prediction_cols: Sequence[str]) -> Column:
    """Fit a least-squares blend of ``prediction_cols``, with an intercept, on ``df`` and return it as a column.

    A single aggregation computes the required means and covariances. Empty input falls back to the unweighted mean.
    """
    columns = [*prediction_cols, "rating"]
    means, covariances = df.agg(
        array(*map(avg, columns)),
        array(
            *itertools.starmap(covar_pop, itertools.product(prediction_cols, columns))
        ),
    ).first()
    intercept, weights = 0.0, np.full(len(prediction_cols), 1 / len(prediction_cols))
    if means[-1] is not None:
        cov_matrix = np.reshape(covariances, (len(prediction_cols), len(columns)))
        eigenvalues, eigenvectors = np.linalg.eigh(cov_matrix[:, :-1])
        eigenvectors = eigenvectors[:, eigenvalues > _MIN_VARIANCE]
        eigenvalues = eigenvalues[eigenvalues > _MIN_VARIANCE]
        weights = eigenvectors @ (eigenvectors.T @ cov_matrix[:, -1] / eigenvalues)
        intercept = means[-1] - weights @ means[:-1]
    terms = (
        f"{sql_double(weight)} * {name}"
        for weight, name in zip(weights, prediction_cols, strict=True)
    )
    return expr(" + ".join([sql_double(intercept), *terms]))
