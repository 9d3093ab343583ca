"""Tuning of the effect model's regularization penalty."""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from numpy.polynomial import Chebyshev, chebyshev
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, isnotnull, lit, row_number

from ratewright.functions.draws import id_columns
from ratewright.functions.vectors import get_element
from ratewright.models.effects import ITEM_AND_USER, fit_variants, rating_totals
from ratewright.models.evaluation import rmse_by_variant
from ratewright.models.folds import rmse_by_fold
from ratewright.operators.unions import union_all
from ratewright.session import run_concurrently
from ratewright.sources.scratch import (
    materialize,
    materialize_partitions,
    release_scratch_tables,
)

# Enough interpolation nodes to approximate the error curve between 0 and 10 to about twelve digits.
CURVE_NODES = 16


def penalty_grid(start: float, stop: float, step: float) -> tuple[float, ...]:
    """Return evenly spaced values from ``start`` to ``stop``, inclusive."""
    return tuple(
        float(start + step * index)
        for index in range(math.floor((stop - start) / step + 1e-9) + 1)
    )


# The default search grid: 0, 0.25, ..., 10.
PENALTY_GRID = penalty_grid(0, 10, 0.25)


def mark_best(scores: DataFrame, parameter: str) -> DataFrame:
    """Add ``is_best`` to grid search scores: true for the lowest ``rmse``, with ties going to the smaller parameter."""
    rank = row_number().over(Window.orderBy(asc_nulls_last("rmse"), parameter))
    return scores.withColumn("is_best", (rank == 1) & isnotnull("rmse"))


def rmse_by_penalty(
    train: DataFrame,
    test: DataFrame,
    keys: Sequence[str],
    penalties: Sequence[float] = PENALTY_GRID,
    features: DataFrame | None = None,
) -> DataFrame:
    """Compute the test ``rmse`` for each penalty ``lam``. The results match fitting each penalty separately."""
    scores = rmse_by_variant(fit_variants(train, keys, penalties, features), test)
    return scores.select(get_element(penalties, "variant").alias("lam"), "rmse")


def cross_validate(
    ratings: DataFrame,
    fold: Column,
    n_folds: int,
    keys: Sequence[str],
    penalties: Sequence[float] = PENALTY_GRID,
    features: DataFrame | None = None,
) -> DataFrame:
    """Run k-fold cross-validation and return the mean, minimum and maximum RMSE for each ``lam``.

    ``fold`` gives each row's zero-based fold index. Folds without scored rows are ignored.
    """
    if n_folds < 2:
        raise ValueError(f"there must be at least two folds: {n_folds}")
    columns = dict.fromkeys(
        [
            *id_columns(ratings),
            "rating",
            *(key for key in keys if key in ratings.columns),
        ]
    )
    rows = ratings.select(*columns, fold.alias("fold")).filter(
        col("fold").between(0, n_folds - 1)
    )
    if tuple(keys[:2]) == ITEM_AND_USER and len(set(keys)) == len(keys):
        scores = rmse_by_fold(rows, n_folds, keys[2:], penalties, features)
    else:
        scores = _rmse_from_separate_fits(rows, n_folds, keys, penalties, features)
    metrics = (
        avg("rmse").alias("mean_rmse"),
        F.min("rmse").alias("min_rmse"),
        F.max("rmse").alias("max_rmse"),
    )
    return scores.groupBy("lam").agg(*metrics)


def _rmse_from_separate_fits(
    ratings: DataFrame,
    n_folds: int,
    keys: Sequence[str],
    penalties: Sequence[float],
    features: DataFrame | None,
) -> DataFrame:
    """Compute each fold's RMSE with a separate fit, which supports keys in any order.

    The ratings are read once and materialized as one table per fold, so later passes don't scan rows they would
    filter out. Aggregation by the first key and hot key detection run once and are shared by all folds.
    """
    folds = materialize_partitions(ratings, "fold", range(n_folds))
    all_ratings = union_all(
        *(df.withColumn("fold", lit(index)) for index, df in enumerate(folds))
    )
    totals = materialize(rating_totals(all_ratings, ["fold", keys[0]]))

    def evaluate_fold(held_out: int) -> DataFrame:
        train = union_all(*folds[:held_out], *folds[held_out + 1 :])
        train_totals = totals.filter(f"fold != {held_out}")
        model = fit_variants(
            train,
            keys,
            penalties,
            features,
            first_totals=train_totals,
            origin=all_ratings,
        )
        scores = rmse_by_variant(model, folds[held_out], alike=True)
        return materialize(
            scores.select(get_element(penalties, "variant").alias("lam"), "rmse")
        )

    scores = run_concurrently(
        ratings.sparkSession,
        *(partial(evaluate_fold, index) for index in range(n_folds)),
    )
    release_scratch_tables(totals, *folds)
    return union_all(*scores)


def find_best_penalty(
    train: DataFrame,
    test: DataFrame,
    keys: Sequence[str],
    max_penalty: float = PENALTY_GRID[-1],
    features: DataFrame | None = None,
) -> tuple[float, float] | None:
    """Return the real-valued penalty in [0, ``max_penalty``] with the lowest test RMSE and that RMSE, or ``None``.

    The squared error is a rational function of the penalty whose poles, the negated row counts, are at or
    below -1. Over log(1 + penalty) its interpolating polynomial at Chebyshev nodes therefore converges
    geometrically. One fit with a variant per node replaces a search that would scan the ratings at each step.
    """
    log_max = math.log1p(max_penalty)
    nodes = np.expm1((chebyshev.chebpts2(CURVE_NODES) + 1) * log_max / 2)
    scores = rmse_by_penalty(train, test, keys, nodes.tolist(), features).collect()
    if scores[0]["rmse"] is None:
        return None
    penalties, rmses = np.array(scores).T
    curve = Chebyshev.fit(np.log1p(penalties), rmses**2, CURVE_NODES - 1)
    candidates = np.clip([0.0, log_max, *curve.deriv().roots().real], 0.0, log_max)
    best = candidates[np.argmin(curve(candidates))]
    return min(math.expm1(best), max_penalty), math.sqrt(max(curve(best), 0.0))
