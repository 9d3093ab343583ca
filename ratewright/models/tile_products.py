"""Executor-side code for item similarity: packing a block of item vectors and multiplying two blocks."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

BLOCK_SCHEMA = "block int, arrays array<binary>"
SCHEMA = "item_id bigint, similar_item_id bigint, n_users bigint, similarity double, rounded double"
TIE_DECIMALS = 9
# A vector with a smaller norm is only rounding noise and has no meaningful direction.
SHORTEST_VECTOR = 1e-9
# Approximate products per batch. A batch can exceed this by one item's products: at most one per other-block entry.
PRODUCTS_AT_ONCE = 2**17
_TYPES = (np.int64, np.float64, np.int64, np.int32, np.int32, np.float64, np.int32)


class Block(NamedTuple):
    """The unit vectors of a block of items. An item's slot is its index in ``ids``.

    ``busy`` is a dense matrix of items by the most active users, with NaN where unrated. All other entries are stored
    sparsely, grouped by user, with ``sizes`` entries for each of ``users``; ``by_item`` is their argsort by slot.
    """

    ids: np.ndarray
    busy: np.ndarray
    users: np.ndarray
    sizes: np.ndarray
    slots: np.ndarray
    values: np.ndarray
    by_item: np.ndarray

    @classmethod
    def unpack(cls, arrays: pa.ListScalar) -> Self:
        """Deserialize a block from the ``arrays`` produced by :func:`pack_block`."""
        ids, dense, *rest = (
            np.frombuffer(raw.as_buffer(), dtype)
            for raw, dtype in zip(arrays, _TYPES, strict=True)
        )
        return cls(ids.copy(), dense.reshape(len(ids), -1).copy(), *map(np.copy, rest))


def pack_block(
    entries: pa.Table, dense_users: Sequence[int], min_users: int
) -> pa.Table:
    """Serialize a ``block`` into one row, dropping items that can't be similar to any; return no row if none can."""
    users, items, values = (
        entries[name].to_numpy() for name in ("user_id", "item_id", "value")
    )
    ids, slots = np.unique(items, return_inverse=True)
    norms = np.sqrt(np.bincount(slots, values * values))
    is_valid = (norms >= SHORTEST_VECTOR) & (np.bincount(slots) >= min_users)
    idx = np.flatnonzero(is_valid[slots])
    idx = idx[np.argsort(users[idx])]
    users = users[idx]
    values = values[idx] / norms[slots[idx]]
    slots = np.cumsum(is_valid)[slots[idx]] - 1

    is_dense = np.isin(users, dense_users)
    dense = np.full((is_valid.sum(), len(dense_users)), np.nan)
    dense[slots[is_dense], np.searchsorted(sorted(dense_users), users[is_dense])] = (
        values[is_dense]
    )
    users = users[~is_dense]
    slots = slots[~is_dense]
    values = values[~is_dense]
    by_item = np.argsort(slots, stable=True)
    block = Block(
        ids[is_valid],
        dense,
        *np.unique(users, return_counts=True),
        slots,
        values,
        by_item
    )
    arrays = [
        array.astype(dtype).tobytes()
        for array, dtype in zip(block, _TYPES, strict=True)
    ]
    return pa.table({"block": entries["block"][:1], "arrays": [arrays]})[
        : min(len(users), 1)
    ]


def _iter_co_ratings(
    block: Block, other: Block
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of entry pairs, one from each block, that share a user, batched by the first block's items."""
    user_idx = np.minimum(
        np.searchsorted(other.users, block.users), len(other.users) - 1
    )
    n_matches = np.where(
        other.users[user_idx] == block.users, other.sizes[user_idx], 0
    ).repeat(block.sizes)
    ends = np.cumsum(other.sizes)[user_idx].repeat(block.sizes)
    entries = block.by_item[n_matches[block.by_item] > 0].astype(np.int64)
    item_starts = np.flatnonzero(np.diff(block.slots[entries], prepend=-1))
    _, batch_starts = np.unique(
        np.cumsum(n_matches[entries])[item_starts] // PRODUCTS_AT_ONCE,
        return_index=True,
    )
    for batch in np.split(entries, item_starts[batch_starts])[1:]:
        counts = n_matches[batch]
        yield batch.repeat(counts), np.arange(counts.sum()) + (
            ends[batch] - np.cumsum(counts)
        ).repeat(counts)


def top_k_in_tile(
    block: Block, other: Block, k: int, min_users: int
) -> Iterator[pa.RecordBatch]:
    """Yield similar item pairs across two blocks: a superset of each item's top ``k`` in the opposite block."""
    n_dense, other_n_dense = (
        np.isfinite(side.busy).sum(axis=1) for side in (block, other)
    )
    slot_bits = len(other.ids).bit_length()
    is_diagonal = block.ids[0] == other.ids[0]
    for left_idx, right_idx in _iter_co_ratings(block, other):
        # One sort groups the co-ratings by item pair. Only pairs that could reach min_users are multiplied.
        position_bits = len(left_idx).bit_length()
        pairs = (
            block.slots[left_idx].astype(np.int64) << slot_bits | other.slots[right_idx]
        )
        keys = np.sort(pairs << position_bits | np.arange(len(left_idx)))
        pairs = keys >> position_bits
        starts = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]])
        pairs = pairs[starts]
        counts = np.diff(starts, append=len(keys))
        slot = pairs >> slot_bits
        other_slot = pairs & 2**slot_bits - 1
        is_candidate = (
            counts + np.minimum(n_dense[slot], other_n_dense[other_slot]) >= min_users
        )
        if is_diagonal:
            is_candidate &= slot < other_slot
        positions = keys[is_candidate.repeat(counts)] & 2**position_bits - 1
        slot = slot[is_candidate]
        other_slot = other_slot[is_candidate]
        counts = counts[is_candidate]

        products = (
            block.values[left_idx[positions]] * other.values[right_idx[positions]]
        )
        dense_products = block.busy[slot] * other.busy[other_slot]
        similarity = np.add.reduceat(products, np.cumsum(counts) - counts) + np.nansum(
            dense_products, axis=1
        )
        n_users, rounded = counts + np.isfinite(dense_products).sum(
            axis=1
        ), similarity.round(TIE_DECIMALS)
        valid = np.flatnonzero((n_users >= min_users) & (rounded > 0))
        ids = (block.ids[slot], other.ids[other_slot])
        for item, similar in (ids, ids[::-1]):
            ranked = valid[np.lexsort((similar[valid], -rounded[valid], item[valid]))]
            top_k = ranked[
                np.arange(len(ranked)) - np.searchsorted(item[ranked], item[ranked]) < k
            ]
            columns = [
                array[top_k] for array in (item, similar, n_users, similarity, rounded)
            ]
            yield pa.record_batch(
                columns,
                ["item_id", "similar_item_id", "n_users", "similarity", "rounded"],
            )
