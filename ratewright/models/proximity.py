"""Exact nearest neighbours by forest proximity: the fraction of trees in which two rows reach the same leaf.

Rows with identical leaves are each other's neighbours, so only singletons (rows with unique leaves) need pairwise
comparisons. Their candidates are found by blocking: the trees are split into blocks, and by the pigeonhole principle
a row that differs in fewer trees than there are blocks must match on at least one whole block, which few rows do.
Only singletons without such a close neighbour, which lie in sparse regions, are retried with more, smaller blocks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, row_number

from ratewright.operators.joins import skew_aware_join
from ratewright.operators.unions import union_all
from ratewright.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)


def nearest_neighbours(df: DataFrame, id_col: str) -> DataFrame:
    """Add each row's nearest ``neighbour_id`` and its ``proximity``, based on the ``leaves`` column.

    Ties are broken by lowest id. A row that shares no leaf with any other gets a null neighbour and proximity 0.
    """
    df = materialize(df)
    groups = materialize(
        df.groupBy("leaves").agg(
            F.min(id_col).alias("group_id"), count("*").alias("size")
        )
    )
    grouped = materialize(
        skew_aware_join(
            df, groups.drop("size"), "leaves", "inner", origin=groups, count="size"
        )
    )
    release_scratch_tables(df)

    # The row with the lowest id represents its group and is the neighbour of all the other rows in it. Only the
    # representative itself needs a different neighbour.
    is_representative = coalesce(col(id_col) == col("group_id"), lit(False))
    representatives = grouped.filter(is_representative)
    duplicates = grouped.filter(~is_representative)
    second_ids = (
        grouped.filter(f"{id_col} > group_id")
        .groupBy("group_id")
        .agg(F.min(id_col).alias("other_id"))
    )
    neighbours = union_all(
        second_ids.withColumn("share", lit(1.0)), _find_nearest_groups(groups)
    )
    matched = representatives.join(neighbours, "group_id", "left")
    return union_all(
        duplicates.selectExpr(
            *df.columns, "group_id AS neighbour_id", "1D AS proximity"
        ),
        matched.selectExpr(
            *df.columns, "other_id AS neighbour_id", "coalesce(share, 0D) AS proximity"
        ),
    )


def _find_nearest_groups(groups: DataFrame) -> DataFrame:
    """For each singleton group, find the group that shares the most leaves with it."""
    groups = groups.selectExpr(
        "group_id",
        "size",
        "transform(leaves, (leaf, tree) -> shiftleft(bigint(tree), 32) + leaf) AS nodes",
    )
    n_trees = max((len(group["nodes"]) for group in groups.take(1)), default=1)
    singletons = groups.filter("size = 1").selectExpr(
        "group_id", "nodes", "0 AS shared"
    )
    resolved, n_blocks = [], min(2, n_trees)
    while True:
        is_resolved = expr(f"shared > {n_trees - n_blocks}")
        matches, metrics = _search_blocks(
            singletons, groups, n_blocks, open=count_if(~is_resolved)
        )
        resolved.append(
            matches.filter(is_resolved).selectExpr(
                "group_id", "other_id", f"shared / {n_trees} AS share"
            )
        )
        if n_blocks == n_trees or not metrics["open"]:
            return union_all(*resolved)
        singletons = matches.filter(~is_resolved).drop("other_id")
        n_blocks = 3 * n_blocks if 6 * n_blocks <= n_trees else n_trees


def _search_blocks(
    singletons: DataFrame, groups: DataFrame, n_blocks: int, **metrics
) -> tuple[DataFrame, dict]:
    """Find each singleton's best ``other_id`` among groups matching on a whole block, and its ``shared`` leaf count."""
    block_keys = f"""explode(transform(sequence(0, {n_blocks - 1}),
        block -> xxhash64(filter(nodes, (node, tree) -> tree % {n_blocks} = block)))) AS block"""
    members = groups.selectExpr(
        block_keys, "group_id AS other_id", "nodes AS other_nodes"
    )
    block_sizes = materialize(members.groupBy("block").agg(count("*").alias("crowd")))

    # If a known match differs in only d trees, probing any d + 1 blocks is enough, so pick those with fewest members.
    size_rank = row_number().over(
        Window.partitionBy("group_id").orderBy("crowd", "block")
    )
    probes = skew_aware_join(
        singletons.selectExpr("*", block_keys),
        block_sizes,
        "block",
        "inner",
        count="crowd",
    )
    probes = probes.withColumn("place", size_rank).filter(
        "place <= size(nodes) - shared + 1 AND crowd > 1"
    )
    probes = materialize(probes.select("block", "group_id", "nodes"))

    candidates = skew_aware_join(
        members, probes, "block", "inner", unique=False
    ).filter("other_id != group_id")
    best = candidates.groupBy("group_id").agg(
        expr(
            "min(struct(-size(array_intersect(nodes, other_nodes)) AS lack, other_id)) AS best"
        )
    )
    matches = singletons.join(best, "group_id", "left")
    matches = matches.selectExpr(
        "group_id", "nodes", "best.other_id", "coalesce(-best.lack, 0) AS shared"
    )
    result = materialize_with_metrics(matches, **metrics)
    release_scratch_tables(block_sizes, probes)
    return result
