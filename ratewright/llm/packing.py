"""Pack document pieces into training sequences using best-fit decreasing vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost (the sum of its pieces' squared lengths).
Pieces are placed longest first. Among the sequences with room in all three dimensions, each piece goes to the one
whose residual capacities have the smallest weighted norm.

Pieces are hashed into blocks that are packed in parallel. Each block is a representative sample of the lengths, so it
packs about as tightly as the full dataset would. Underfilled sequences are then shuffled into new blocks and repacked.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from ratewright.operators.unions import union_all
from ratewright.sources.scratch import materialize_with_metrics

PIECES_PER_BLOCK = 8192
MAX_PASSES = 3
# A sequence is underfilled (``loose``) if more than this fraction of its token capacity is unused.
_UNDERFILL_THRESHOLD = 0.005
_PLACEMENT_SCHEMA = (
    "key bigint, length bigint, sequence_id bigint, offset bigint, loose boolean"
)


@dataclass(frozen=True)
class Capacity:
    """Per-sequence limits. ``attention`` defaults to the cost of a single piece that fills the sequence.

    :param weights: the weights of the unused token, document and attention fractions in a sequence's residual norm.
    """

    tokens: int = 1024
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.05, 0.001)

    def __post_init__(self):
        if self.limits.min() < 1 or min(self.weights) < 0:
            raise ValueError(
                f"capacities must be positive, and weights not negative: {self}"
            )

    @property
    def limits(self) -> np.ndarray:
        """The token, document and attention limits as a vector."""
        return np.array(
            [
                self.tokens,
                self.documents,
                self.tokens**2 if self.attention is None else self.attention,
            ]
        )

    @property
    def longest_piece(self) -> int:
        """The maximum piece length that fits into an empty sequence."""
        return min(self.tokens, math.isqrt(self.limits[2]))


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in order and return their zero-based sequence indices and offsets. Ties go to the lowest index."""
    limits = capacity.limits
    weights = capacity.weights / limits
    residuals = np.repeat(limits[:, None], len(lengths), axis=1)
    norms = np.zeros(len(lengths))
    sequences = np.zeros_like(lengths)
    offsets = np.zeros_like(lengths)
    n_open = 0
    for i, demand in enumerate(
        np.column_stack([lengths, np.ones_like(lengths), lengths**2])
    ):
        feasible = np.flatnonzero(
            (residuals[:, :n_open] >= demand[:, None]).all(axis=0)
        )
        best = feasible[norms[feasible].argmin()] if len(feasible) else n_open
        sequences[i], offsets[i] = best, capacity.tokens - residuals[0, best]
        residuals[:, best] -= demand
        norms[best] = weights @ residuals[:, best]
        n_open = max(n_open, best + 1)
    return sequences, offsets


def _repack(block: pa.Table, capacity: Capacity) -> pa.Table:
    """Repack a block, unless that would need more sequences. A sequence's id is the key of its first piece."""
    block = block.drop_columns("block").sort_by(
        [("length", "descending"), ("key", "ascending")]
    )
    keys = block["key"].to_numpy()
    lengths = block["length"].to_numpy()
    sequences, offsets = best_fit(lengths, capacity)
    _, first_pieces = np.unique(sequences, return_index=True)
    if len(first_pieces) > len(block["sequence_id"].unique()):
        return block
    is_underfilled = (
        np.bincount(sequences, lengths) < (1 - _UNDERFILL_THRESHOLD) * capacity.tokens
    )
    return pa.table(
        [
            keys,
            lengths,
            keys[first_pieces][sequences],
            offsets,
            is_underfilled[sequences],
        ],
        block.column_names,
    )


def pack_sequences(
    pieces: DataFrame,
    capacity: Capacity = Capacity(),
    pieces_per_block: int = PIECES_PER_BLOCK,
) -> DataFrame:
    """Pack rows by ``length``, adding each row's ``sequence_id`` and its start ``offset`` within that sequence.

    Every row is placed exactly once, including duplicates, and a null length counts as 0. Pieces of equal length are
    interchangeable. Existing ``sequence_id`` and ``offset`` columns are replaced and all others pass through. Empty
    input gives empty output. Raises ``ValueError`` if a length is negative or exceeds ``capacity.longest_piece``.
    """
    length = coalesce(col("length").cast("bigint"), lit(0)).alias("length")
    # The generated keys depend on partitioning and row order, so materialize them before they are used.
    keyed_rows, metrics = materialize_with_metrics(
        pieces.drop("sequence_id", "offset").select(
            monotonically_increasing_id().alias("key"), length, struct("*").alias("row")
        ),
        unfit=count_if(~col("length").between(0, capacity.longest_piece)),
        loose=count_if(col("length") < capacity.tokens),
    )
    if metrics["unfit"]:
        raise ValueError(
            f"{metrics['unfit']} pieces don't have a length from 0 to {capacity.longest_piece}"
        )

    singleton_exprs = (
        "key AS sequence_id",
        "0L AS offset",
        f"length < {capacity.tokens:d} AS loose",
    )
    placements = keyed_rows.selectExpr("key", "length", *singleton_exprs)
    finalized = []
    for pass_index in range(MAX_PASSES):
        n_blocks = max(math.ceil(metrics["loose"] / pieces_per_block), 1)
        blocks = placements.filter("loose").withColumn(
            "block", pmod(xxhash64(lit(pass_index), "sequence_id"), n_blocks)
        )
        finalized.append(placements.filter("NOT loose"))
        repacked = blocks.groupBy("block").applyInArrow(
            lambda block: _repack(block, capacity), _PLACEMENT_SCHEMA
        )
        placements, metrics = materialize_with_metrics(
            repacked, loose=count_if("loose")
        )
        if n_blocks == 1:
            break
    return (
        keyed_rows.select("key", "row")
        .join(union_all(*finalized, placements), "key")
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per ``sequence_id``, with the concatenated ``token_ids`` and the pieces'
    ``doc_ids`` and ``offsets``, which a trainer uses to build the attention mask. Row size is bounded by the capacity.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "token_ids"))
    ).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(array_compact(pieces.token_ids), X'', (joined, ids) -> concat(joined, ids)) AS token_ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )
