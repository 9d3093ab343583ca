"""Recommend each user's top-k unrated items without a user-item cross join.

In an additive model, all users have the same item ranking, so it is computed once. A user's recommendations are the
first ranks missing from the items they have rated. For nearly all users these are among the top-ranked items, so
ratings of other items are shuffled only for the few heavy users who have rated almost all of the top-ranked ones.
"""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bit_count, broadcast, col, count, expr

from ratewright.models.effects import EffectModel
from ratewright.operators.joins import skew_aware_join
from ratewright.operators.ranking import (
    first_k_per_group,
    with_row_number,
    with_tie_group,
)
from ratewright.operators.sizing import with_size_statistics
from ratewright.operators.unions import union_all
from ratewright.sources.scratch import materialize, materialize_with_metrics

# Scores within this tolerance are tied, so that floating-point summation order can't affect the ranking.
TIE_TOLERANCE = 1e-12
# Number of top-ranked candidate items to consider in addition to the k requested.
SPARE_RANKS = 2**7
# Ranks are grouped into blocks, each stored as a bigint bitmask with one bit per rank.
_RANKS_PER_BLOCK = 64


def recommend(model: EffectModel, training: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` unrated training items for each user in ``training``, or fewer if not enough remain.

    ``model`` must have been fitted on ``training``. Predictions within ``TIE_TOLERANCE`` of each other are ordered
    by ascending ``item_id``.
    """
    user_term = model.term("user_id")
    users = user_term.seen().selectExpr(
        "user_id", "user_id_rows", f"{user_term.effects[0]} AS user_effect"
    )
    ranked = _rank_items(model)
    n_candidates = k + SPARE_RANKS

    # Safe to broadcast: at most n_candidates rows, regardless of catalogue size.
    candidates = with_size_statistics(ranked.filter(f"rank < {n_candidates}"))
    rated = training.join(
        broadcast(candidates.select("item_id")), "item_id", "left_semi"
    )
    rated = materialize(rated.select("user_id", "item_id").distinct())
    heavy_users = (
        rated.groupBy("user_id")
        .count()
        .filter(col("count") > SPARE_RANKS)
        .select("user_id")
    )
    heavy_users, metrics = materialize_with_metrics(heavy_users, n=count("*"))

    top_k = _select_top_unrated(users, rated, candidates, k)
    if metrics["n"]:
        heavy_user_dfs = (
            skew_aware_join(df, heavy_users, "user_id", "left_semi")
            for df in (users, training)
        )
        top_k = union_all(
            top_k,
            _select_top_unrated(*heavy_user_dfs, ranked, k).filter(
                f"rank >= {n_candidates}"
            ),
        )
    return top_k.selectExpr(
        "user_id", "int(place) AS place", "item_id", "score + user_effect AS prediction"
    )


def _select_top_unrated(
    users: DataFrame, training: DataFrame, ranked: DataFrame, k: int
) -> DataFrame:
    """Return each user's top ``k`` unrated items from ``ranked``, whose ranks must be contiguous from 0."""
    rated = skew_aware_join(
        training, ranked.select("item_id", "rank"), "item_id", "inner"
    )
    # A user with n ratings has at least k unrated ranks among the first n + k, so later ranks can be pruned.
    rated = skew_aware_join(rated, users, "user_id", "inner", origin=training).filter(
        f"rank < user_id_rows + {k}"
    )
    unrated_ranks = _first_unrated_ranks(users, rated, k)

    # Nearly all users are recommended some of the top few ranks, so those are the hot keys in this join.
    hot_ranks = users.selectExpr(f"explode(sequence(0L, {2 * k}L)) AS rank")
    return skew_aware_join(unrated_ranks, ranked, "rank", "inner", origin=hot_ranks)


def _rank_items(model: EffectModel) -> DataFrame:
    """Return each training item's ``score`` (its prediction without the user effect) and zero-based ``rank``."""
    item_model = replace(
        model, terms=tuple(term for term in model.terms if term.key != "user_id")
    )
    predictions = item_model.predict(model.term("item_id").seen().select("item_id"))
    scores = predictions.groupBy("item_id").agg(avg("prediction").alias("score"))
    ranked = with_row_number(
        with_tie_group(scores, "score", TIE_TOLERANCE, "item_id"),
        ["tie_group", "item_id"],
    )
    return with_size_statistics(
        ranked.selectExpr("item_id", "score", "pos - 1 AS rank")
    )


def _first_unrated_ranks(users: DataFrame, rated: DataFrame, k: int) -> DataFrame:
    """Return each user's first ``k`` ranks that are missing from ``rated``, numbered by ``place``.

    These ranks can only be in the first blocks, in blocks with a rated item, or in the blocks right after those.
    Only those blocks are generated, and only a user's first ``k`` blocks with an unrated rank go to a single task.
    """
    lookahead = math.ceil(k / _RANKS_PER_BLOCK)
    # Each rated item sets its bit in its own block and adds the next ``lookahead`` blocks as candidates.
    rated_bits = rated.selectExpr(
        "*", f"explode(sequence(0, {lookahead})) AS ahead"
    ).selectExpr(
        "user_id",
        "user_effect",
        f"rank div {_RANKS_PER_BLOCK} + ahead AS block",
        f"if(ahead = 0, shiftleft(1L, int(rank % {_RANKS_PER_BLOCK})), 0L) AS bit",
    )
    first_blocks = users.selectExpr(
        "user_id",
        "user_effect",
        f"explode(sequence(0L, {lookahead - 1}L)) AS block",
        "0L AS bit",
    )
    blocks = union_all(rated_bits, first_blocks).groupBy("user_id", "block")
    blocks = blocks.agg(
        expr("~bit_or(bit) AS free"), expr("max(user_effect) AS user_effect")
    )

    # ``found`` counts the user's unrated ranks in earlier blocks. Left-shifting ``free`` keeps only the bits up to
    # and including ``offset``.
    user_window = Window.partitionBy("user_id").orderBy("block")
    free_blocks = first_k_per_group(
        blocks.filter("free != 0"), ["block"], k, by=["user_id"]
    ).drop("place")
    free_blocks = free_blocks.withColumn(
        "found", F.sum(bit_count("free")).over(user_window) - bit_count("free")
    )
    return (
        free_blocks.filter(f"found < {k}")
        .selectExpr(
            "*",
            f"explode(sequence(0, least({_RANKS_PER_BLOCK}, bit_count(~free) + {k}) - 1)) AS offset",
        )
        .filter("bit_get(free, offset) = 1")
        .selectExpr(
            "user_id",
            "user_effect",
            f"block * {_RANKS_PER_BLOCK} + offset AS rank",
            f"found + bit_count(shiftleft(free, {_RANKS_PER_BLOCK - 1} - offset)) AS place",
        )
        .filter(f"place <= {k}")
    )
