"""Executor-side cross-validation: aggregates one group of users for every fold and penalty.

Each input row has a ``fold``, a weight ``copies``, and the arrays ``item_n`` and ``item_total``, which hold its
item's out-of-fold rating count and sum for each fold.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

USER_SCHEMA = "user_id bigint, fold int, variant int, n double, total double"
CELL_SUMS = ("n", "total", "test_n", "test_total", "test_squares")


class HotUsers(NamedTuple):
    """Users whose rows are split across groups, with their global sums indexed by user, fold and variant."""

    ids: np.ndarray
    n: np.ndarray
    total: np.ndarray


class _FoldFit(NamedTuple):
    """Per-row arrays for the fit that holds out one fold. Held-out rows have weight 0."""

    weights: np.ndarray
    centred: np.ndarray
    item_n: np.ndarray
    item_excess: np.ndarray

    def after_item(self, penalty: float) -> np.ndarray:
        return self.centred - self.item_excess / (np.maximum(self.item_n, 1) + penalty)


def _iter_fold_fits(rows: pa.RecordBatch, mus: Sequence[float]) -> Iterator[_FoldFit]:
    folds, ratings, weights = (
        rows[name].to_numpy().astype(float) for name in ("fold", "rating", "copies")
    )
    counts, totals = (
        rows[name].flatten().to_numpy().reshape(len(rows), -1).T
        for name in ("item_n", "item_total")
    )
    for fold, (mu, n, total) in enumerate(zip(mus, counts, totals, strict=True)):
        yield _FoldFit(
            weights * (folds != fold),
            ratings - mu,
            weights * n,
            weights * (total - n * mu),
        )


def _fold_variant_columns(size: int, fold: int, variant: int) -> dict[str, np.ndarray]:
    return {
        "fold": np.full(size, fold, np.int32),
        "variant": np.full(size, variant, np.int32),
    }


def user_sums(
    rows: pa.RecordBatch, mus: Sequence[float], penalties: Sequence[float]
) -> Iterator[pa.RecordBatch]:
    """Yield each user's training row count and residual sum after subtracting mu and the item effects."""
    users, user_idx = np.unique(rows["user_id"].to_numpy(), return_inverse=True)
    for fold, fit in enumerate(_iter_fold_fits(rows, mus)):
        n = np.bincount(user_idx, fit.weights)
        for variant, penalty in enumerate(penalties):
            total = np.bincount(user_idx, fit.weights * fit.after_item(penalty))
            yield pa.record_batch(
                {
                    "user_id": users,
                    **_fold_variant_columns(len(users), fold, variant),
                    "n": n,
                    "total": total,
                }
            )


def _assign_cells(
    rows: pa.RecordBatch, keys: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, dict[str, pa.Array]]:
    """Explode rows by ``copies``; return each copy's source row index and cell index, and each cell's key values."""
    row_idx = np.arange(len(rows)).repeat(rows["copies"].to_numpy())
    exploded = (
        {"genre": rows["genre_list"].flatten()}
        if "genre_list" in rows.schema.names
        else {}
    )
    key_columns = {
        key: exploded[key] if key in exploded else rows[key].take(row_idx)
        for key in keys
    }
    first_idx, cell_idx = [0], np.zeros_like(row_idx)
    for column in key_columns.values():
        codes = column.dictionary_encode("encode").indices.to_numpy()
        _, first_idx, cell_idx = np.unique(
            cell_idx * len(row_idx) + codes, return_index=True, return_inverse=True
        )
    return (
        row_idx,
        cell_idx,
        {key: column.take(first_idx) for key, column in key_columns.items()},
    )


def cell_sums(
    rows: pa.RecordBatch,
    mus: Sequence[float],
    penalties: Sequence[float],
    keys: Sequence[str],
    hot_users: HotUsers,
) -> Iterator[pa.RecordBatch]:
    """Aggregate the training and test residuals by ``keys``, after subtracting the item and user effects."""
    users, user_idx = np.unique(rows["user_id"].to_numpy(), return_inverse=True)
    _, local_idx, hot_idx = np.intersect1d(users, hot_users.ids, return_indices=True)
    row_idx, cell_idx, key_columns = _assign_cells(rows, keys)
    n_cells = cell_idx.max() + 1

    def sum_by_cell(cells: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(cells, values, n_cells).astype(float)

    for fold, fit in enumerate(_iter_fold_fits(rows, mus)):
        user_n = np.bincount(user_idx, fit.weights)
        user_n[local_idx] = hot_users.n[hot_idx, fold, 0]
        is_train = fit.weights[row_idx] > 0
        is_known = ((fit.item_n > 0) & (user_n[user_idx] > 0))[row_idx]
        train_rows = row_idx[is_train]
        train_cells = cell_idx[is_train]
        test_rows = row_idx[is_known & ~is_train]
        test_cells = cell_idx[is_known & ~is_train]
        n = sum_by_cell(train_cells)
        test_n = sum_by_cell(test_cells)
        for variant, penalty in enumerate(penalties):
            residuals = fit.after_item(penalty)
            user_total = np.bincount(user_idx, fit.weights * residuals)
            user_total[local_idx] = hot_users.total[hot_idx, fold, variant]
            residuals -= (user_total / (np.maximum(user_n, 1) + penalty))[user_idx]
            total = sum_by_cell(train_cells, residuals[train_rows])
            errors = residuals[test_rows]
            sums = (
                n,
                total,
                test_n,
                sum_by_cell(test_cells, errors),
                sum_by_cell(test_cells, errors * errors),
            )
            yield pa.record_batch(
                _fold_variant_columns(n_cells, fold, variant)
                | key_columns
                | dict(zip(CELL_SUMS, sums, strict=True))
            )
