"""Verify candidate pairs in tiles, so that each text is shuffled once per tile instead of once per pair.

Nodes are hashed into blocks, and each pair maps to the grid cell of its two blocks. A cell with too much text for one
task, for example around a high-degree node, is split into several tiles.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count, explode, pmod, xxhash64

from ratewright.llm.edit_embedding import EditEmbedding
from ratewright.operators.joins import skew_aware_join, prefilter_by_keys
from ratewright.operators.sizing import get_shuffle_partitions
from ratewright.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)

# Approximate character budget per tile, and the fixed overhead added to each pair's text lengths.
CHARS_PER_TILE, _CHARS_PER_PAIR = 2**24, 256
# Tiles are hash partitioned, so each shuffle partition needs several to balance the load.
_MIN_TILES_PER_PARTITION = 4


def verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, embedding: EditEmbedding
) -> DataFrame:
    """Return a subset of the near-duplicate pairs ``(a, b)`` with the same connected components as the full set.

    ``texts`` has columns ``node``, ``text`` and ``outline``. Input pairs are unordered and may contain duplicates.
    """
    distinct_pairs = materialize(
        pairs.filter("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )
    tiled_pairs = assign_tiles(_prefilter_pairs(distinct_pairs, texts, embedding))
    tile_nodes = materialize(
        tiled_pairs.select("tile", explode(array("a", "b")).alias("node")).distinct()
    )
    tiled_texts = skew_aware_join(
        tile_nodes,
        prefilter_by_keys(texts.select("node", "text"), tile_nodes, "node"),
        "node",
        "inner",
        identity=["tile"],
    )
    # Tiles are small but CPU-intensive, so repartition explicitly to stop Spark from coalescing them by size.
    pairs_by_tile, texts_by_tile = (
        df.repartition(get_shuffle_partitions(df), "tile")
        for df in (tiled_pairs, tiled_texts)
    )
    cogrouped = pairs_by_tile.groupBy("tile").cogroup(texts_by_tile.groupBy("tile"))
    edges = materialize(
        cogrouped.applyInArrow(
            lambda pair_table, text_table: _verify_tile_pairs(
                pair_table, text_table, embedding
            ),
            "a long, b long",
        )
    )
    release_scratch_tables(distinct_pairs, tiled_pairs, tile_nodes)
    return edges


def _prefilter_pairs(
    pairs: DataFrame, texts: DataFrame, embedding: EditEmbedding
) -> DataFrame:
    with_sketches = pairs
    for endpoint, other_endpoint in ("ab", "ba"):
        sketches = texts.selectExpr(
            f"node AS {endpoint}", f"outline AS outline_{endpoint}"
        )
        with_sketches = skew_aware_join(
            with_sketches,
            sketches,
            endpoint,
            "inner",
            origin=pairs,
            identity=[other_endpoint],
        )
    filtered_pairs = with_sketches.filter(
        embedding.within_reach(col("outline_a"), col("outline_b"))
    )
    return filtered_pairs.selectExpr(
        "a", "b", f"{_CHARS_PER_PAIR}L + outline_a.length + outline_b.length AS chars"
    )


def assign_tiles(pairs: DataFrame, chars_per_tile: int = CHARS_PER_TILE) -> DataFrame:
    """Assign each pair ``(a, b)`` to a ``tile`` whose total ``chars`` is at most about ``chars_per_tile``."""
    pairs, metrics = materialize_with_metrics(pairs, chars=F.sum("chars"))
    # Size the grid so that cells are half full on average and only skewed ones are split.
    n_cells = 2 * (metrics["chars"] or 0) / chars_per_tile
    n_blocks = math.ceil(
        math.sqrt(
            max(n_cells, _MIN_TILES_PER_PARTITION * get_shuffle_partitions(pairs))
        )
    )
    with_cells = pairs.withColumn(
        "square",
        pmod(xxhash64("a"), n_blocks) * n_blocks + pmod(xxhash64("b"), n_blocks),
    )
    agg_exprs = count("*").alias("n_pairs"), ceil(
        F.sum("chars") / chars_per_tile
    ).alias("n_tiles")
    cell_stats = materialize(with_cells.groupBy("square").agg(*agg_exprs))
    with_stats = skew_aware_join(
        with_cells, cell_stats, "square", "inner", count="n_pairs", identity=["a", "b"]
    )
    tiled_pairs = materialize(
        with_stats.selectExpr(
            "xxhash64(square, pmod(xxhash64(a, b), n_tiles)) AS tile", "a", "b"
        )
    )
    release_scratch_tables(pairs, cell_stats)
    return tiled_pairs


def _verify_tile_pairs(
    pairs: pa.Table, texts: pa.Table, embedding: EditEmbedding
) -> pa.Table:
    """Verify a tile's pairs, using union-find to skip those that are already connected."""
    text_by_node = dict(
        zip(texts["node"].to_pylist(), texts["text"].to_pylist(), strict=True)
    )
    is_near_duplicate = embedding.near_test()
    parents = {node: node for node in text_by_node}
    edge_mask = []

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist(), strict=True):
        edge_mask.append(
            find_root(a) != find_root(b)
            and is_near_duplicate(text_by_node[a], text_by_node[b])
        )
        if edge_mask[-1]:
            parents[find_root(a)] = find_root(b)
    return pairs.select(["a", "b"]).filter(edge_mask)
