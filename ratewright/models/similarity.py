"""Find each item's top-k most similar items by exact cosine similarity of the rating residuals.

Items are hash-partitioned into blocks, and each block is materialized once with its items' full vectors. The
item-item product is split into tiles, one per pair of blocks. A task reads both blocks, computes all their pairwise
similarities and emits only each item's top k, so no products or partial sums are ever shuffled or written.

If two items must have n users in common, at least one of those users is not among the n - 1 most active. These hot
users, such as a shared account that rates everything, are therefore excluded from candidate pair generation. They
only contribute to the pairs generated by other users.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, avg, col, count, desc, expr

from ratewright.models import tile_products
from ratewright.models.effects import EffectModel
from ratewright.models.tile_products import Block, top_k_in_tile, pack_block
from ratewright.operators.ranking import first_k_per_group
from ratewright.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)

# Pickle the module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(tile_products)

# Approximate limits on items per block, entries per block and products per tile. These determine the block count.
BLOCK_ITEMS = 2**16
BLOCK_ENTRIES = 2**21
PRODUCTS_PER_TASK = 2**25
# Every item reserves one slot per hot user. Users beyond this limit generate candidate pairs as usual.
_MAX_HOT_USERS = 32


def most_similar_items(
    model: EffectModel,
    ratings: DataFrame,
    k: int = 10,
    min_common_users: int = 5,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return up to ``k`` similar items per ``item_id``, ranked by ``place``.

    A pair qualifies if its ``similarity`` is positive and ``n_users`` is at least ``min_common_users``. An item's
    vector has one entry per user who rated it: their mean rating of the item minus the prediction of ``model``.
    Similarities that are equal to nine decimal places are tied, and are ordered by ascending ``similar_item_id``.
    """
    means = ratings.groupBy("user_id", "item_id").agg(avg("rating").alias("rating"))
    residuals = model.predict(means, origin=ratings).selectExpr(
        "user_id", "item_id", "rating - prediction AS value"
    )
    residuals, sizes = materialize_with_metrics(
        residuals, n=count("*"), items=approx_count_distinct("item_id")
    )
    user_counts = residuals.groupBy("user_id").agg(count("*").alias("n"))
    user_counts, cost = materialize_with_metrics(
        user_counts, products=expr("coalesce(sum(double(n) * n), 0D)")
    )
    hot_users = dict(
        user_counts.orderBy(desc("n"), "user_id").take(
            min(min_common_users - 1, _MAX_HOT_USERS)
        )
    )
    n_tiles = (
        max(cost["products"] - sum(n * n for n in hot_users.values()), 1)
        / PRODUCTS_PER_TASK
    )
    min_blocks = (
        sizes["n"] / BLOCK_ENTRIES,
        sizes["items"] / min(block_items, BLOCK_ITEMS),
        math.sqrt(n_tiles),
    )
    blocks = materialize(
        _build_item_blocks(
            residuals, math.ceil(max(min_blocks)), list(hot_users), min_common_users
        )
    )
    release_scratch_tables(residuals, user_counts)

    def score_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(*batch.columns, strict=True):
                yield from top_k_in_tile(
                    Block.unpack(left), Block.unpack(right), k, min_common_users
                )

    right_blocks = blocks.toDF("other_block", "other_arrays").hint(
        "shuffle_replicate_nl"
    )
    block_pairs = blocks.join(right_blocks, expr("block <= other_block")).select(
        "arrays", "other_arrays"
    )
    candidates = block_pairs.mapInArrow(score_tiles, tile_products.SCHEMA)
    top_k = first_k_per_group(
        candidates, [desc("rounded"), "similar_item_id"], k, by=["item_id"]
    )
    item_col, similar_col = (
        col(name).cast(ratings.schema["item_id"].dataType)
        for name in ("item_id", "similar_item_id")
    )
    top_k = materialize(
        top_k.select(item_col, "place", similar_col, "n_users", "similarity")
    )
    release_scratch_tables(blocks)
    return top_k


def _build_item_blocks(
    residuals: DataFrame, n_blocks: int, hot_users: list[int], min_common_users: int
) -> DataFrame:
    bucketed = residuals.selectExpr(
        "*", f"int(pmod(xxhash64(item_id), {n_blocks})) AS block"
    )
    blocks = bucketed.repartitionById(n_blocks, "block").groupBy("block")
    return blocks.applyInArrow(
        lambda entries: pack_block(entries, hot_users, min_common_users),
        tile_products.BLOCK_SCHEMA,
    )
