"""Test edit fingerprints against a reference random walk, and near-duplicate detection on edited synthetic texts."""

import itertools
import random
import statistics
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewright.llm import edit_embedding
from ratewright.llm.edit_classes import cluster_near_duplicates
from ratewright.llm.edit_embedding import EditEmbedding, edit_distance, outline
from ratewright.llm.edit_tiles import assign_tiles
from tests.llm.frames import (
    collect_by_doc_id,
    brute_force_components,
    documents,
    prose,
    table,
)


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "#", "#" + text[pos]]) + text[pos + 1 :]
    return text


def make_near_duplicate(rng: random.Random, text: str, n_edits: int) -> str:
    """Build a near-duplicate by deleting, replacing and inserting words, using at most `n_edits` character edits."""
    words = text.split()
    for pos in rng.sample(range(len(words)), len(words)):
        replacement = rng.choice(["", prose(rng, 1), f"{words[pos]} {prose(rng, 1)}"])
        cost = (
            reference_edit_distance(words[pos], replacement) + (not replacement)
            if n_edits
            else 1
        )
        if cost <= n_edits:
            words[pos], n_edits = replacement, n_edits - cost
    return " ".join(filter(None, words))


def reference_edit_distance(left: str, right: str) -> int:
    columns = np.arange(len(right) + 1)
    right_chars = np.array(list(right), "U1")
    row = columns
    for char in left:
        row = np.append(
            row[0] + 1, np.minimum(row[:-1] + (right_chars != char), row[1:] + 1)
        )
        row = np.minimum.accumulate(row - columns) + columns
    return int(row[-1])


def reference_walk(text: str, moves: list[bytes]) -> list[int]:
    """Return the symbol emitted at each step of a random walk over `text`."""
    output, pos = [], 0
    while pos < len(text):
        output.append(ord(text[pos]) % 251)
        pos += moves[(len(output) - 1) % len(moves)][output[-1]]
    return output


def walk_agreement_rate(text: str, other: str, walks: list[list[bytes]]) -> float:
    """Return the fraction of all steps, not just the sampled ones, at which the walks over two texts agree."""
    steps = (
        itertools.zip_longest(reference_walk(text, moves), reference_walk(other, moves))
        for moves in walks
    )
    return statistics.fmean(a == b for a, b in itertools.chain.from_iterable(steps))


@settings(max_examples=500, deadline=None, database=None)
@given(st.text("abé", max_size=14), st.text("abé", max_size=14), st.integers(0, 9))
def test_bounded_edit_distance_matches_full_dp_table(left, right, limit):
    row = list(range(len(right) + 1))
    for a in left:
        prev_row, row = row, [row[0] + 1]
        for column, b in enumerate(right):
            row.append(
                min(prev_row[column] + (a != b), prev_row[column + 1] + 1, row[-1] + 1)
            )
    assert edit_distance(left, right, limit) == (row[-1] if row[-1] <= limit else None)


@pytest.mark.parametrize("block_columns", [1, 7, 256])
def test_large_edit_distances_are_exact_up_to_limit(monkeypatch, block_columns):
    monkeypatch.setattr(edit_embedding, "_BLOCK_COLUMNS", block_columns)
    rng = random.Random(5)
    for _ in range(15):
        # Synthetic text, deliberately corrupted.
        text = prose(rng, rng.randint(30, 150)) + "é😀"
        for other in (
            "",
            text[40:] + text[:40],
            text[30:],
            edited(rng, text, 60),
            prose(rng, 100),
        ):
            distance = reference_edit_distance(text, other)
            actual = [
                edit_distance(text, other, distance + slack)
                for slack in (-1, 0, 1, 100)
            ]
            assert actual == [None, distance, distance, distance]


def test_long_texts_allow_up_to_ten_percent_edits(spark):
    rng = random.Random(6)
    embedding = EditEmbedding()
    rows = []
    expected = []
    for length in (4_000, 30_000):
        text = prose(rng, length)[:length]
        for n_edits in (length // 100, length // 20, length // 10, length // 10 + 1):
            # Synthetic corruption. The text contains no "#", so each substitution costs exactly one edit.
            positions = set(rng.sample(range(length), n_edits))
            rows.append(
                (
                    len(rows),
                    text,
                    "".join(
                        "#" if pos in positions else char
                        for pos, char in enumerate(text)
                    ),
                )
            )
            expected.append(n_edits if n_edits <= length // 10 else None)
    docs = table(spark, rows, "doc_id int, text string, other string")
    assert collect_by_doc_id(docs, embedding.verify("text", "other")) == expected
    prefilter_results = collect_by_doc_id(
        docs, embedding.within_reach(outline("text"), outline("other"))
    )
    assert all(
        passed
        for passed, n_edits in zip(prefilter_results, expected, strict=True)
        if n_edits
    )


def test_outline_prefilter_threshold_scales_with_text_length(spark):
    rng = random.Random(7)
    text = prose(rng, 2_000)[:10_000]
    rows = [
        (0, text, text[:9_000]),
        (1, text, text[:8_999]),
        (2, text[:200], text[200:400]),
    ]
    docs = table(spark, rows, "doc_id int, text string, other string")
    assert collect_by_doc_id(
        docs, EditEmbedding().within_reach(outline("text"), outline("other"))
    ) == [True, False, False]


def test_fingerprints_match_sampled_reference_walks(spark):
    rng, embedding = random.Random(1), EditEmbedding()
    texts = [
        None,
        "",
        "😀",
        "same",
        "same",
        prose(rng, 20_000),
        *(prose(rng, n) for n in range(1, 120)),
    ]
    embedder = edit_embedding._RandomWalkEmbedder(embedding)
    for text, actual in zip(
        texts,
        collect_by_doc_id(documents(spark, texts), embedding.fingerprint()),
        strict=True,
    ):
        header = bytes(actual.fingerprint[:20])
        samples = bytes(actual.fingerprint[20:])
        assert int.from_bytes(header[:4]) == len(text or "")
        assert header[12:].lstrip(b"\xff") == bytes(
            ord(char) % 251 for char in (text or "")[-8:]
        )
        for walk_index, moves in enumerate(embedder._moves_by_walk):
            output = reference_walk(text or "", moves)
            expected = bytes(
                output[step] for step in embedder._steps if step < len(output)
            )
            assert samples[walk_index :: embedding.walks].rstrip(b"\xff") == expected


def test_edits_near_end_of_long_texts_reduce_similarity(spark):
    rng, rows = random.Random(10), []
    for doc_id in range(20):
        # Synthetic text, deliberately corrupted.
        text = prose(rng, 2_000 + 100 * doc_id)
        n_chars = len(text) // 50
        pos = len(text) * 9 // 10
        variants = [
            text[:-n_chars] + "#" * n_chars,
            text[:pos] + "#" * n_chars + text[pos + n_chars :],
        ]
        rows.append(
            (
                doc_id,
                text,
                *variants,
                text + "#",
                text[:-1] + "#",
                text[:pos] + "#" + text[pos + 1 :],
            )
        )
    columns = ["text", "ending", "passage", "longer", "last", "single"]
    docs = table(
        spark, rows, "doc_id int, " + ", ".join(f"{name} string" for name in columns)
    )
    for row in collect_by_doc_id(docs, EditEmbedding().compare(*columns)):
        assert all(
            result.fingerprint != row.fingerprint and 0.85 < result.likeness < 1
            for result in row.others
        )
        assert all(result.likeness < 0.995 for result in row.others[:2])


def test_similarity_decreases_with_edits_and_only_near_duplicates_pass_verification(
    spark,
):
    rng = random.Random(2)
    texts = [prose(rng, 500) for _ in range(100)]
    rows = [
        (
            doc_id,
            text,
            edited(rng, text, 4),
            text[: len(text) // 2] + other[: len(text) // 2],
            other,
        )
        for doc_id, (text, other) in enumerate(itertools.pairwise(texts))
    ]
    docs = table(
        spark, rows, "doc_id int, text string, close string, half string, other string"
    )
    comparisons = collect_by_doc_id(
        docs, EditEmbedding().compare("text", "text", "close", "half", "other")
    )
    same, close, half, other = zip(*(row.others for row in comparisons), strict=True)
    means = [
        statistics.mean(result.likeness for result in results)
        for results in (same, close, half, other)
    ]
    assert means[0] == 1 > means[1] > 0.85 and 0.6 > means[2] > 0.45
    assert {result.edits for result in same} == {0} and {
        result.edits for result in half + other
    } == {None}
    assert statistics.mean(result.edits in range(1, 5) for result in close) > 0.95
    assert not any(result.candidate for result in other)

    walks = edit_embedding._RandomWalkEmbedder(EditEmbedding())._moves_by_walk
    exact_rates = [
        [walk_agreement_rate(text, variant, walks) for variant in variants]
        for _, text, *variants in rows
    ]
    errors = (
        np.array(
            [[result.likeness for result in row.others[1:]] for row in comparisons]
        )
        - exact_rates
    )
    assert np.abs(errors.mean(axis=0)).max() < 0.005 and errors.std(axis=0).max() < 0.02


def test_outline_prefilter_keeps_near_duplicates_and_rejects_partial_overlaps(spark):
    rng = random.Random(4)
    embedding = EditEmbedding(max_edits=32)
    texts = [prose(rng, n_words) for n_words in (*range(3, 150), 20_000)]
    near_pairs = [
        (text, edited(rng, text, min(len(text) // 10, embedding.max_edits)))
        for text in texts
    ]
    near_pairs += [(None, ""), ("😀", "😀")]
    distant_pairs = [
        tuple(texts[-2] + prose(rng, 200)[:400] for _ in range(2)) for _ in range(50)
    ]
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(near_pairs + distant_pairs)]
    docs = table(spark, rows, "doc_id int, text string, other string")
    docs = docs.select(
        "doc_id", outline("text").alias("one"), outline("other").alias("other")
    )
    prefilter_results = collect_by_doc_id(
        docs, embedding.within_reach(docs["one"], docs["other"])
    )
    assert prefilter_results == [True] * len(near_pairs) + [False] * len(distant_pairs)


def test_clusters_match_brute_force_verification_of_lsh_candidates(spark, either_join):
    rng = random.Random(3)
    embedding = EditEmbedding(max_edits=4, bands_per_walk=2)
    originals = [prose(rng, 80) for _ in range(8)]
    texts = [
        None,
        "",
        *originals,
        *originals[:1] * 50,
        *(edited(rng, originals[1], 1) for _ in range(60)),
    ]
    texts += [edited(rng, text, n) for text in originals for n in (2, 3, 4, 9)]
    docs = documents(spark, texts)
    bands = [set(row.bands) for row in collect_by_doc_id(docs, embedding.fingerprint())]
    pairs = itertools.combinations(range(len(texts)), 2)
    candidates = [(a, b) for a, b in pairs if bands[a] & bands[b]]
    edges = [
        (a, b)
        for a, b in candidates
        if edit_distance(texts[a] or "", texts[b] or "", 4) is not None
    ]
    assert collect_by_doc_id(
        cluster_near_duplicates(docs, embedding), "class_id"
    ) == list(brute_force_components(range(len(texts)), edges).values())


@pytest.mark.parametrize("n_words", [12, 60, 500, 4_000])
def test_detects_near_duplicates_with_word_edits_at_every_length(spark, n_words):
    rng = random.Random(8)
    texts = [prose(rng, n_words) for _ in range(40)]
    rows = [
        (doc_id, text, make_near_duplicate(rng, text, len(text) // 10))
        for doc_id, text in enumerate(texts)
    ]
    docs = table(spark, rows, "doc_id int, text string, copy string")
    comparisons = collect_by_doc_id(docs, EditEmbedding().compare("text", "copy"))
    assert (
        statistics.mean(row.others[0].edits is not None for row in comparisons) >= 0.9
    )


def pairs_share_lsh_band(pairs: list[tuple[str, str]]) -> list[bool]:
    embedder = edit_embedding._RandomWalkEmbedder(EditEmbedding())
    bands = [
        set(text_bands)
        for _, text_bands in embedder.describe(
            [[text] for pair in pairs for text in pair]
        )
    ]
    return [
        bool(left & right) for left, right in zip(bands[::2], bands[1::2], strict=True)
    ]


@pytest.mark.parametrize("n_words", [4, 15, 60, 250, 1_000, 4_000])
def test_near_duplicates_with_ten_percent_edits_share_lsh_band_at_every_length(n_words):
    rng = random.Random(11)
    # Synthetic text, deliberately corrupted.
    texts = [prose(rng, n_words) for _ in range(200)]
    assert (
        statistics.mean(
            pairs_share_lsh_band(
                [(text, edited(rng, text, len(text) // 10)) for text in texts]
            )
        )
        >= 0.9
    )


@pytest.mark.parametrize("words_before", [0, 100, 200])
def test_texts_with_one_third_overlap_are_rarely_lsh_candidates(words_before):
    rng = random.Random(12)
    passage = prose(rng, 100)
    texts = [
        " ".join([prose(rng, words_before), passage, prose(rng, 200 - words_before)])
        for _ in range(200)
    ]
    assert statistics.mean(pairs_share_lsh_band(list(itertools.pairwise(texts)))) < 0.02


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("abcé😀", min_size=20, max_size=120), st.integers(0, 14), st.integers())
def test_ngram_count_filter_has_no_false_negatives(text, n_edits, seed):
    other = edited(random.Random(seed), text, n_edits)
    is_near_duplicate = EditEmbedding().near_test()
    expected = reference_edit_distance(text, other) <= max(len(text), len(other)) // 10
    assert is_near_duplicate(text, other) == is_near_duplicate(other, text) == expected


@pytest.mark.parametrize("n_words", [20, 200, 1_000])
def test_ngram_count_filter_skips_edit_distance_for_unrelated_texts(
    monkeypatch, n_words
):
    monkeypatch.setattr(
        edit_embedding,
        "edit_distance",
        lambda *_: pytest.fail("the distance was worked out"),
    )
    rng = random.Random(13)
    is_near_duplicate = EditEmbedding().near_test()
    texts = [prose(rng, 2 * n_words)[: 5 * n_words] for _ in range(10)]
    assert not any(
        itertools.starmap(is_near_duplicate, itertools.combinations(texts, 2))
    )


def test_clusters_reach_ninety_percent_recall_without_false_positives(spark):
    rng = random.Random(14)
    # Synthetic text, deliberately corrupted up to and beyond the edit threshold.
    originals = [
        prose(rng, n_words) for n_words in (5, 20, 80, 320, 900) for _ in range(10)
    ]
    texts = [
        edited(rng, text, len(text) * percent // 100)
        for text in originals
        for percent in (0, 3, 10, 14)
    ]
    edges = [
        (a, b)
        for (a, left), (b, right) in itertools.combinations(enumerate(texts), 2)
        if edit_distance(left, right, max(len(left), len(right)) // 10) is not None
    ]
    expected = brute_force_components(range(len(texts)), edges)
    actual = collect_by_doc_id(
        cluster_near_duplicates(documents(spark, texts)), "class_id"
    )
    assert all(
        expected[doc_id] == expected[class_id] for doc_id, class_id in enumerate(actual)
    )
    for _, same_length_edges in itertools.groupby(edges, lambda edge: edge[0] // 40):
        assert (
            statistics.mean(actual[a] == actual[b] for a, b in same_length_edges) >= 0.9
        )


def test_clusters_by_text_with_null_and_duplicate_ids(spark):
    original = "a short sample text"
    near_duplicate = "a short simple text"
    unrelated = "something else entirely"
    rows = [
        (3, original),
        (3, original),
        (None, near_duplicate),
        (5, near_duplicate),
        (5, unrelated),
        (9, unrelated),
        (None, "alone"),
        (7, None),
        (8, ""),
    ]
    actual = cluster_near_duplicates(
        table(spark, rows, "doc_id bigint, text string")
    ).collect()
    expected = [
        (3, 3),
        (3, 3),
        (None, 3),
        (5, 3),
        (5, 5),
        (9, 5),
        (None, None),
        (7, 7),
        (8, 7),
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_high_degree_node_pairs_are_split_into_bounded_tiles(spark, either_join):
    pairs = spark.range(1, 30_001).selectExpr(
        "id AS a", "if(id % 3 = 0, 0, id - 1) AS b", "100L AS chars"
    )
    sizes = [
        row["count"]
        for row in assign_tiles(pairs, chars_per_tile=10_000)
        .groupBy("tile")
        .count()
        .collect()
    ]
    assert sum(sizes) == 30_000 and max(sizes) < 150


def test_long_texts_with_word_edits_or_added_prefix_share_cluster(spark):
    rng = random.Random(9)
    originals = [prose(rng, n_words) for n_words in (800, 800, 5_000)]
    near_duplicates = [
        make_near_duplicate(rng, text, len(text) // 20) for text in originals
    ]
    near_duplicates += [prose(rng, 60) + text for text in originals]
    assert (
        collect_by_doc_id(
            cluster_near_duplicates(documents(spark, originals + near_duplicates)),
            "class_id",
        )
        == [0, 1, 2] * 3
    )


def test_compare_checks_bands_and_edit_distance_for_every_column(spark):
    docs = table(
        spark,
        [(0, "a short sample text", "a short simple text")],
        "doc_id int, text string, copy string",
    )
    [row] = collect_by_doc_id(docs, EditEmbedding().compare("text", "copy", "copy"))
    first, second = row.others
    assert first == second and first[2:] == (True, 1)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
