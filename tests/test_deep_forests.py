"""Tests for exact and full-depth forests, using a recursive tree and all-pairs neighbour search as references."""

import itertools
import random
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from ratewright.plans import ensembles
from ratewright.sources.tables import literal_table
from tests import sample_tables
from tests.brute_force import root_mean_square
from tests.comparing import query_rows

RATINGS_SCHEMA = "rating_id bigint, user_id bigint, item_id bigint, rating double"


def reference_split_errors(
    samples: list, feature: str, leaf_size: int = 1
) -> dict[int, Fraction]:
    """Map each candidate split threshold to the total squared error of its two child nodes."""

    def sum_squared_error(rows: list) -> Fraction:
        ratings = [row.rating for row in rows]
        return Fraction(sum(rating**2 for rating in ratings)) - Fraction(
            sum(ratings)
        ) ** 2 / len(ratings)

    samples = sorted(samples, key=lambda row: row[feature])
    return {
        (samples[i - 1][feature] + samples[i][feature])
        // 2: sum_squared_error(samples[:i])
        + sum_squared_error(samples[i:])
        for i in range(leaf_size, len(samples) - leaf_size + 1)
        if samples[i - 1][feature] < samples[i][feature]
    }


def group_nodes_by_tree(nodes_df) -> list[dict]:
    nodes = sorted(nodes_df.collect(), key=lambda node: node.tree_no)
    return [
        {node.path: node for node in tree}
        for _, tree in itertools.groupby(nodes, lambda node: node.tree_no)
    ]


def find_leaf(nodes: dict, row):
    node = nodes[""]
    while node.feature:
        node = nodes[node.path + "LR"[row[node.feature] > node.threshold]]
    return node


def brute_force_neighbours(rows, k: int) -> list[tuple]:
    rows = sorted(rows, key=lambda row: row.rating_id)
    ids = np.array([row.rating_id for row in rows])
    leaves = np.array([row.leaves for row in rows])
    out_of_bag = np.array([row.draws for row in rows]) == 0
    neighbours = []
    for i, rating_id in enumerate(ids.tolist()):
        both_oob = out_of_bag & out_of_bag[i]
        proximities = (
            (both_oob & (leaves == leaves[i])).sum(axis=1)
            / np.maximum(both_oob.sum(axis=1), 1)
            * (ids != rating_id)
        )
        top_indices = np.argsort(-proximities, stable=True)[
            : min(k, np.count_nonzero(proximities))
        ]
        neighbours.append(
            (rating_id, ids[top_indices].tolist(), proximities[top_indices].tolist())
        )
    return neighbours


@pytest.fixture(scope="module")
def extreme_ratings(spark):
    """Return ratings with int64 boundary and consecutive IDs, a user with half the rows, and a hot user-item pair."""
    rng = random.Random(7)
    ids = [
        -(2**63),
        -(2**63) + 1,
        -3,
        -2,
        0,
        5,
        10**17,
        *range(2**62, 2**62 + 9),
        2**63 - 2,
        2**63 - 1,
    ]
    pairs = [
        (rng.choice([2**62, rng.choice(ids)]), rng.choice(ids)) for _ in range(160)
    ] + [(2**62, 5)] * 80
    return literal_table(
        spark,
        [(n, *pair, rng.randint(0, 10) / 2) for n, pair in enumerate(pairs)],
        RATINGS_SCHEMA,
    )


def test_forest_is_robust_to_outlier_id(spark, medium_dir, tmp_path):
    tables = {
        name: query_rows(medium_dir, f"FROM {name}")
        for name in ("ratings", "probe_ratings")
    }
    tables["ratings"].append((-1, 10**17, 10**17, 5.0, None))
    outlier_dir = sample_tables.write(tmp_path, **tables)
    baseline_pdf, outlier_pdf = (
        ensembles.forest_fit(spark, data_dir).toPandas()
        for data_dir in (medium_dir, outlier_dir)
    )
    rmses = [
        root_mean_square(pdf.rating - pdf.prediction)
        for pdf in (baseline_pdf, outlier_pdf)
    ]
    assert (
        rmses[1] == pytest.approx(rmses[0], abs=0.005)
        and rmses[1] < 0.97 * outlier_pdf.rating.std()
    )
    assert all(
        row.importance > 0.1
        for row in ensembles.forest_importance(spark, outlier_dir).collect()
    )
