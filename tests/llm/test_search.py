"""Tests for exact top-k vector search, validated against a brute-force baseline."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from ratewright.llm import jobs, search
from ratewright.llm.jobs_sql import NEAREST_VECTORS_SQL
from ratewright.llm.search import quantize, segment_statistics, top_inner_products
from tests.comparing import assert_same_rows
from tests.llm.frames import table

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return results


def test_distance_bounds_tighten_at_finer_resolutions():
    a, b = np.random.default_rng(1).integers(-99, 99, (2, 200, 30))
    resolutions = [*search.RESOLUTIONS, (1,)]
    bounds = [
        np.linalg.norm(segment_statistics(a, res) - segment_statistics(b, res), axis=1)
        for res in resolutions
    ]
    assert (np.diff(bounds, axis=0) > -1e-9).all()
    assert bounds[-1] == pytest.approx(np.linalg.norm(a - b, axis=1))


def measure_scored_fraction(
    monkeypatch, vectors: np.ndarray, resolutions=search.RESOLUTIONS
) -> float:
    rows = pa.table({"vec_id": range(len(vectors)), "vector": list(vectors)})
    pair_counts = []
    score_fn = search._exact_scores
    monkeypatch.setattr(
        search,
        "_exact_scores",
        lambda *args: pair_counts.append(len(args[1])) or score_fn(*args),
    )
    assert len(search._search_tile(rows[:20], rows, 5, resolutions)) == 100
    return sum(pair_counts) / (20 * len(vectors))


def test_prunes_most_pairs_before_scoring(monkeypatch):
    assert (
        measure_scored_fraction(
            monkeypatch,
            np.random.default_rng(1).integers(-9, 10, (5000, 64)).cumsum(axis=1),
        )
        < 0.03
    )


def test_fine_resolution_prunes_most_pairs_of_unstructured_vectors(monkeypatch):
    vectors = np.random.default_rng(1).integers(
        -9, 10, (search.BLOCK_COMPONENTS // 64, 64)
    )
    assert (
        measure_scored_fraction(
            monkeypatch, vectors, [(16,), (4,), (2, 1, 1, 1, 1, 1, 1)]
        )
        < 0.03
    )


def test_clustered_queries_prune_most_cells_with_full_recall(spark, monkeypatch):
    monkeypatch.setattr(search, "CELL_CANDIDATES", 40)
    rng = np.random.default_rng(2)
    vectors = rng.integers(-99, 100, (12, 8)).repeat(4, axis=1)[
        rng.integers(0, 12, 2000)
    ]
    rows = list(enumerate((vectors + rng.integers(-5, 6, vectors.shape)).tolist()))
    queries = table(spark, rows[::40], SCHEMA)
    candidates = table(spark, rows, SCHEMA)
    query_cells, candidate_cells, _ = search.route_to_cells(
        queries, candidates, 5, search.RESOLUTIONS, search.BLOCK_COMPONENTS
    )
    assert (
        query_cells.select("cell").join(candidate_cells, "cell").count()
        < 0.25 * 50 * 2000
    )
    assert_same_rows(
        top_inner_products(queries, candidates, 5),
        brute_force_top_k(rows[::40], rows, 5),
    )


@pytest.mark.parametrize("width", [1, 7, 64, 700])
@pytest.mark.parametrize("largest", [10**3, 10**6, 10**8])
def test_rounding_error_does_not_drop_near_tied_candidates(width, largest):
    rng = np.random.default_rng(width)
    vectors = np.tile(rng.integers(-largest, largest, width), (300, 1))
    vectors[:, -1] = rng.integers(-9, 10, len(vectors))
    rows = pa.table({"vec_id": range(len(vectors)), "vector": vectors.tolist()})
    actual = search._search_tile(rows[:5], rows, 5, search.RESOLUTIONS).to_pylist()
    records = list(enumerate(vectors.tolist()))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(records[:5], records, 5)
    ]
    assert [tuple(row.values()) for row in actual] == expected


@pytest.mark.parametrize("largest", [1, 200, 10**8])
def test_multi_block_search_handles_ties_and_duplicate_vectors(spark, largest):
    vectors = np.random.default_rng(largest).integers(-largest, largest + 1, (900, 21))
    vectors[::3] = vectors[0]
    rows = list(zip(range(-450, 450), vectors.tolist(), strict=True))
    result_df = top_inner_products(
        table(spark, rows[::7], SCHEMA),
        table(spark, rows, SCHEMA),
        5,
        block_components=2000,
    )
    assert_same_rows(result_df, brute_force_top_k(rows[::7], rows, 5))


def test_handles_edge_case_vectors(spark):
    valid_rows = [(1, [1, 2, 3]), (2, [-4]), (3, []), (4, [0, 0, 5]), (4, [0, 0, 5])]
    df = table(spark, [*valid_rows, (5, None), (6, [1, None]), (None, [9])], SCHEMA)
    assert_same_rows(
        top_inner_products(df.filter("vec_id != 4"), df, 9),
        brute_force_top_k(valid_rows[:3], valid_rows, 9),
    )
    assert top_inner_products(df, df.limit(0), 3).collect() == []
    assert top_inner_products(df.limit(0), df, 3).collect() == []
    overflow_df = table(
        spark, [(1, [2**62]), (2, [2**62]), (3, [-(2**62)]), (4, [1])], SCHEMA
    )
    scores = (
        top_inner_products(overflow_df.filter("vec_id = 1"), overflow_df, 3)
        .orderBy("rank")
        .collect()
    )
    assert [row.score for row in scores] == [2**63 - 1, 2**62, -(2**63)]


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    vectors = [[0.5, -0.001], [float("nan")], [float("-inf")], [None], None]
    df = table(spark, enumerate(vectors), "n int, embedding array<float>").orderBy("n")
    assert [row[0] for row in df.select(quantize("embedding", 256)).collect()] == [
        [128, -1],
        None,
        None,
        None,
        None,
    ]


def test_nearest_vectors_job_matches_reference_sql(spark, medium_dir):
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW embeddings AS FROM '{medium_dir}/embeddings.parquet'")
    assert_same_rows(
        jobs.nearest_vectors(spark, medium_dir),
        conn.execute(NEAREST_VECTORS_SQL).fetchall(),
    )
