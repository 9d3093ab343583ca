"""Link all 64-bit fingerprints within a small Hamming distance, using a range join on per-segment popcounts.

Each fingerprint maps to a point with one axis per segment, whose coordinate is the number of set bits in that
segment. Flipping a bit moves the point by 1 along one axis, so the Manhattan distance between two points is a lower
bound on the Hamming distance between their fingerprints.

A single grid over all axes would have too many neighbouring cells to search, so the axes are partitioned into groups.
Points within Manhattan distance r differ in at most r groups. One grid is built for each combination of r excluded
groups, which guarantees that such points share a cell in at least one grid. Within a cell, candidate pairs within
Manhattan distance r are verified by Hamming distance. There are no false negatives.
"""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, shiftleft, shiftrightunsigned

from ratewright.operators.joins import skew_aware_join
from ratewright.sources.scratch import materialize

# Segments are two bits wide, because short segments give a tight bound.
AXES = 32
_LOW_BITS = 0x5555555555555555
# Number of axis groups per grid. Higher values give more grids with finer cells but never change the result. At
# distance 3, three groups give 20 grids with 1 in 7 million random pairs colliding; five give 56 and 1 in 330 million.
GROUPS_PER_GRID = 3
# Cells with more points are split into chunks of about this size, and each pair of chunks is searched as one tile.
POINTS_PER_CHUNK = 1024


def segment_counts(fingerprint: Column) -> Column:
    """Map a fingerprint to its point by replacing each segment with its popcount in unary: 00, 01 or 11.

    With this encoding, the Manhattan distance between two points is the number of bits in which they differ.
    """
    low, high = (
        bits.bitwiseAND(_LOW_BITS)
        for bits in (fingerprint, shiftrightunsigned(fingerprint, 1))
    )
    return low.bitwiseOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))


def grid_masks(radius: int, groups_per_grid: int = GROUPS_PER_GRID) -> list[int]:
    """Return one signed 64-bit mask per grid, selecting the axes that the grid partitions on."""
    n_groups = radius + groups_per_grid
    if not 0 <= radius < n_groups <= AXES:
        raise ValueError(
            f"{AXES} axes allow no grids of {groups_per_grid} groups at distance {radius}"
        )
    masks = (
        sum(
            0b11 << 2 * axis
            for axis in range(AXES)
            if axis % n_groups not in excluded_groups
        )
        for excluded_groups in itertools.combinations(range(n_groups), radius)
    )
    return [mask - (mask >> 63 << 64) for mask in masks]


def find_hamming_edges(
    nodes: DataFrame,
    radius: int,
    groups_per_grid: int = GROUPS_PER_GRID,
    piece_points: int = POINTS_PER_CHUNK,
) -> DataFrame:
    """Return edges ``a``, ``b`` that connect the distinct fingerprints in ``node`` within Hamming distance ``radius``.

    Each task emits a spanning forest of the pairs it finds. The connected components are the same as with all pairs,
    but a dense cluster produces one edge per point instead of one per pair.
    """
    points = nodes.select("node", segment_counts(col("node")).alias("point"))
    masks_sql = ", ".join(f"{mask}L" for mask in grid_masks(radius, groups_per_grid))
    grid_points = points.selectExpr("*", f"explode(array({masks_sql})) AS mask")
    # Hash collisions are harmless: the colliding cells are simply searched together.
    cells = grid_points.selectExpr("node", "xxhash64(mask, point & mask) AS cell")

    skewed_cells = materialize(
        cells.groupBy("cell").count().filter(col("count") > piece_points)
    )
    cells = skew_aware_join(cells, skewed_cells, "cell", count="count")
    cells = cells.selectExpr(
        "*", f"coalesce(ceil(count / {piece_points}), 1) AS pieces"
    )
    paired = cells.selectExpr(
        "*",
        "pmod(xxhash64(node), pieces) AS piece",
        "explode(sequence(0, pieces - 1)) AS other",
    )
    tiles = paired.selectExpr(
        "xxhash64(cell, least(piece, other), greatest(piece, other)) AS tile", "node"
    )
    # The spanning forest depends on row order, so sort to keep the output deterministic across task retries.
    tiles = tiles.repartition("tile").sortWithinPartitions("tile", "node")
    tiles = tiles.withColumn("point", segment_counts(col("node")))
    return tiles.mapInArrow(partial(_search_tiles, radius=radius), "a bigint, b bigint")


def _search_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Find edges in batches sorted by tile, buffering each batch's last tile since it may continue in the next."""
    buffered = np.empty((3, 0), np.uint64)
    for batch in filter(len, batches):
        rows = np.hstack(
            [
                buffered,
                np.stack([column.to_numpy() for column in batch.columns]).view(
                    np.uint64
                ),
            ]
        )
        complete_tiles, buffered = np.hsplit(rows, [np.argmax(rows[0] == rows[0, -1])])
        yield _spanning_forest_edges(*complete_tiles, radius)
    yield _spanning_forest_edges(*buffered, radius)


def _spanning_forest_edges(
    tiles: np.ndarray, nodes: np.ndarray, points: np.ndarray, radius: int
) -> pa.RecordBatch:
    roots = np.arange(len(tiles))
    remaining_in_tile = (
        np.searchsorted(tiles.view(np.int64), tiles.view(np.int64), "right") - roots - 1
    )
    left = np.flatnonzero(remaining_in_tile)
    for offset in range(1, remaining_in_tile.max(initial=0) + 1):
        left = left[remaining_in_tile[left] >= offset]
        candidates = left[
            np.bitwise_count(points[left] ^ points[left + offset]) <= radius
        ]
        verified = candidates[
            np.bitwise_count(nodes[candidates] ^ nodes[candidates + offset]) <= radius
        ]
        roots = _union_sets(roots, verified, verified + offset)
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {
            "a": nodes[non_roots].view(np.int64),
            "b": nodes[roots[non_roots]].view(np.int64),
        }
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of the given row pairs and return each row's root."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
