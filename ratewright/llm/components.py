"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step needs only a salted join and each node's minimum neighbour, which is partially aggregated before the
shuffle. No task collects a node's adjacency list, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from ratewright.operators.joins import skew_aware_join
from ratewright.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, return each ``node`` with its ``root``, the smallest node in its component.

    Root nodes are omitted from the result. Edges are undirected and may include duplicates and self-loops.
    """
    edges = materialize(
        input_edges.filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while True:
        # Large star: replace each edge's lower endpoint with that endpoint's minimum neighbour, if it is smaller.
        min_neighbours = materialize(
            edges.groupBy(col("high").alias("low")).agg(F.min("low").alias("lower"))
        )
        large_star_edges = skew_aware_join(edges, min_neighbours, "low").selectExpr(
            "high", "coalesce(lower, low) AS low", "lower"
        )
        is_converged = expr("count(lower) = 0 AND min(low) = max(low) AS settled")
        stars, metrics = materialize_with_metrics(
            large_star_edges.groupBy("high").agg(
                F.min("low").alias("root"), count("*").alias("degree"), is_converged
            ),
            unsettled=expr("count_if(NOT settled)"),
        )
        if not metrics["unsettled"]:
            release_scratch_tables(edges, min_neighbours)
            return stars.selectExpr("high AS node", "root")

        # Small star: connect each node and all its smaller neighbours to the smallest of them.
        joined = skew_aware_join(
            large_star_edges.drop("lower"), stars, "high", "inner", count="degree"
        )
        small_star_edges = materialize(
            joined.selectExpr(
                "if(low = root, high, low) AS high", "root AS low"
            ).distinct()
        )
        release_scratch_tables(edges, min_neighbours, stars)
        edges = small_star_edges


def label_components(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add a ``component_id`` column holding the minimum ``first_id`` in each node's component."""
    with_roots = materialize(
        nodes.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))
    )
    labels = materialize(
        with_roots.groupBy("root").agg(
            F.min("first_id").alias("component_id"), count("*").alias("n")
        )
    )
    labelled = materialize(
        skew_aware_join(with_roots, labels, "root", "inner", count="n").select(
            *nodes.columns, "component_id"
        )
    )
    release_scratch_tables(with_roots, labels)
    return labelled
