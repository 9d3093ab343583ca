"""Tests for SimHash deduplication, validated against reference fingerprints and an all-pairs comparison."""

import itertools
import random

import pytest
import xxhash
from pyspark.sql.functions import col, xxhash64

from ratewright.llm import jobs
from ratewright.llm.components import connected_components
from ratewright.llm.popcount_grid import (
    AXES,
    grid_masks,
    find_hamming_edges,
    segment_counts,
)
from ratewright.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from ratewright.llm.tables import read_table
from ratewright.sources.tables import literal_table
from tests.llm.frames import (
    collect_by_doc_id,
    brute_force_components,
    documents,
    extra_columns_unchanged,
    prose,
    table,
)


def reference_simhash(text: str | None) -> int:
    normalized = "".join(
        c.lower() if "A" <= c <= "Z" else " " if "\t" <= c <= "\r" else c
        for c in text or ""
    )
    words = [word for word in normalized.split(" ") if word]
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def test_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "one TWO",
        "É\u00a0b\x1cc d\x0be\tf",
        "a b c d",
        prose(random.Random(1), 70_000),
    ]
    assert collect_by_doc_id(documents(spark, texts), simhash()) == [
        signed(reference_simhash(text)) for text in texts
    ]


def test_grid_points_encode_segment_popcounts(spark):
    points_df = (
        spark.range(50)
        .select(xxhash64("id").alias("node"))
        .select("node", segment_counts(col("node")))
    )
    for (a, point_a), (b, point_b) in itertools.pairwise(points_df.collect()):
        counts_a, counts_b = (
            [(node >> 2 * axis & 3).bit_count() for axis in range(AXES)]
            for node in (a, b)
        )
        manhattan = sum(abs(x - y) for x, y in zip(counts_a, counts_b, strict=True))
        assert hamming_distance(point_a, point_b) == manhattan <= hamming_distance(a, b)


@pytest.mark.parametrize("groups_per_grid", [1, 3, 5])
def test_every_axis_triple_is_excluded_by_some_grid_mask(groups_per_grid):
    masks = grid_masks(3, groups_per_grid)
    for axes in itertools.combinations(range(AXES), 3):
        assert any(not mask & sum(3 << 2 * axis for axis in axes) for mask in masks)


@pytest.mark.parametrize(("radius", "groups_per_grid"), [(3, 1), (3, 3), (6, 1)])
def test_hamming_edges_preserve_components_with_skewed_cell(
    spark, no_broadcasts, radius, groups_per_grid
):
    rng = random.Random(radius)

    def flip_random_bits(node: int, bits, n: int) -> int:
        return node ^ sum(1 << bit for bit in rng.sample(bits, n))

    nodes = [rng.getrandbits(64) for _ in range(100)]
    for _ in range(500):
        nodes.append(
            flip_random_bits(rng.choice(nodes), range(64), radius + rng.randint(0, 1))
        )
    nodes = {
        *map(
            signed,
            nodes
            + [
                flip_random_bits(nodes[0], range(14), rng.randint(0, 5))
                for _ in range(600)
            ],
        )
    }
    nodes_df = literal_table(spark, ([node] for node in nodes), "node bigint")
    edges = find_hamming_edges(
        nodes_df, radius, groups_per_grid, piece_points=16
    ).collect()
    expected_edges = [
        pair
        for pair in itertools.combinations(nodes, 2)
        if hamming_distance(*pair) <= radius
    ]
    assert brute_force_components(nodes, edges) == brute_force_components(
        nodes, expected_edges
    )


def test_connected_components_handles_chains_stars_and_duplicate_edges(spark):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(100, 400)),
        (50, 50),
        (60, 61),
        (61, 60),
    ]
    actual = connected_components(
        literal_table(spark, edges, "a bigint, b bigint")
    ).collect()
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_keeps_one_document_per_near_duplicate_group(spark, either_join):
    rng = random.Random(2)
    long_text = prose(rng, 4000)
    other_text = prose(rng, 300)
    rows = [
        (7, long_text),
        (3, f"{long_text} more"),
        (4, other_text),
        (4, other_text),
        (None, "no id"),
        (9, None),
        (8, ""),
    ]
    rows += [(doc_id, "A hot text") for doc_id in range(100, 600)]
    deduped_df = drop_near_duplicates(table(spark, rows, "doc_id bigint, text string"))
    assert collect_by_doc_id(deduped_df, "text") == [
        f"{long_text} more",
        other_text,
        "",
        "A hot text",
    ]
    assert extra_columns_unchanged(deduped_df)


def test_rows_sharing_a_doc_id_are_deduplicated_within_their_own_groups(spark):
    rng = random.Random(3)
    a, b, c, d = (prose(rng, 200) for _ in range(4))
    rows = [(1, a), (5, a), (5, b), (9, b), (6, c), (6, c.upper()), (6, d)]
    deduped_df = drop_near_duplicates(table(spark, rows, "doc_id bigint, text string"))
    assert sorted(row[:2] for row in deduped_df.collect()) == [
        (1, a),
        (5, b),
        (6, c.upper()),
        (6, d),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_simhash_groups_job_matches_brute_force(spark, small_dir):
    hashes = {
        row.doc_id: reference_simhash(row.text)
        for row in read_table(spark, small_dir, "documents").collect()
    }
    edges = [
        (a, b)
        for a, b in itertools.combinations(hashes, 2)
        if hamming_distance(hashes[a], hashes[b]) <= 3
    ]
    expected = [
        (doc_id, f"{hashes[doc_id]:016x}", root)
        for doc_id, root in brute_force_components(hashes, edges).items()
    ]
    assert edges and sorted(
        map(tuple, jobs.simhash_groups(spark, small_dir).collect())
    ) == sorted(expected)
