"""Tests for collocation mining, checked against brute-force n-gram counts."""

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from ratewright.llm import jobs
from ratewright.llm.collocations import (
    PhraseSettings,
    cohesion_sql,
    collocations,
    count_phrases,
)
from ratewright.llm.jobs_sql import PHRASE_COLLOCATIONS_SQL
from ratewright.llm.word_windows import bucket_windows, count_repeated_prefixes
from tests.comparing import assert_same_rows
from tests.llm.frames import get_physical_plan, table

SCHEMA = "doc_id bigint, lang string, text string"


def count_ngrams(rows, max_words: int) -> Counter:
    counts = Counter()
    for _, lang, text in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for size in range(max_words + 1):
                starts = range(len(words) - max(size, 1) + 1)
                counts.update(
                    ("und" if lang is None else lang, *words[start : start + size])
                    for start in starts
                )
    return counts


def brute_force_collocations(rows, settings: PhraseSettings) -> list[tuple]:
    counts = count_ngrams(rows, settings.max_words)
    candidates = {
        key: freq
        for key, freq in counts.items()
        if len(key) > 2 and freq >= settings.min_count
    }
    scored = []
    for (lang, *words), freq in candidates.items():
        phrase = " ".join(words)
        enclosing_freqs = (
            other_freq
            for (other_lang, *other_words), other_freq in candidates.items()
            if other_lang == lang
            and other_words != words
            and f" {phrase} " in f" {' '.join(other_words)} "
        )
        if all(
            100 * other_freq < settings.nested_percent * freq
            for other_freq in enclosing_freqs
        ):
            splits = [
                (counts[lang, *words[:i]], counts[lang, *words[i:]])
                for i in range(1, len(words))
            ]
            score, _, head, tail = min(
                (10**6 * freq * freq // (h * t), i, h, t)
                for i, (h, t) in enumerate(splits)
            )
            scored.append((lang, -score, -freq, phrase, head, tail))
    ranks, ranked = Counter(), []
    for lang, score, freq, phrase, head, tail in sorted(scored):
        ranks[lang] += 1
        ranked.append(
            (lang, ranks[lang], phrase, -freq, head, tail, counts[lang,], -score)
        )
    return [row for row in ranked if row[1] <= settings.per_lang]


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    rng = random.Random(11)
    words = "the The a of É é 😀 ｚ x y \0 ha".split(" ") + [
        "new york city",
        "ad hoc",
        "ha ha ha",
        "",
    ]
    separators = [" "] * 20 + ["\t", "  ", ". ", ",", "\n", "\r\n", "\v", "?!"]

    def make_text(n_words: int) -> str:
        return "".join(
            rng.choice([*words, f"w{rng.randrange(500)}"]) + rng.choice(separators)
            for _ in range(n_words)
        )

    rows = [
        (doc_id, rng.choice(["en", "en", "d e", "", "und", None]), make_text(40))
        for doc_id in range(400)
    ]
    return [
        *rows,
        *rows[:30],
        (None, "en", make_text(20_000)),
        (1, None, None),
        (2, "fr", ""),
        (3, "fr", " .. alone"),
    ]


@pytest.mark.parametrize(
    "settings", [PhraseSettings(), PhraseSettings(4, 3, 80, 25), PhraseSettings(2, 6)]
)
def test_phrases_match_brute_force(spark, odd_rows, settings):
    expected = brute_force_collocations(odd_rows, settings)
    assert len(expected) > 50
    assert_same_rows(collocations(table(spark, odd_rows, SCHEMA), settings), expected)


def test_salted_prefixes_and_shuffle_joins_preserve_results(
    spark, odd_rows, no_broadcasts, monkeypatch
):
    monkeypatch.setattr("ratewright.llm.collocations.WINDOWS_PER_BUCKET", 300)
    monkeypatch.setattr("ratewright.llm.collocations.HOT_KEY_SAMPLE", 0.5)
    assert_same_rows(
        collocations(table(spark, odd_rows, SCHEMA)),
        brute_force_collocations(odd_rows, PhraseSettings()),
    )


def test_single_rollup_counts_all_ngram_lengths(spark, odd_rows):
    counts = count_phrases(table(spark, odd_rows, SCHEMA), 3, 1)
    assert get_physical_plan(counts).count(
        "Expand"
    ) == 1 and "Generate" not in get_physical_plan(counts)
    assert {(row.lang, *row.words): row.f for row in counts.collect()} == count_ngrams(
        odd_rows, 3
    )


def test_hot_bigram_windows_are_spread_across_buckets():
    text = ".".join(f"of the w{i}" for i in range(4000))
    batches = [pa.record_batch({"lang": [b"en"], "text": [text.encode()]})]
    [repeated] = count_repeated_prefixes(batches, 3)

    def max_bucket_size(hot_keys: np.ndarray) -> int:
        [blocks] = bucket_windows(batches, 3, hot_keys, 40)
        return max(len(counts) // 4 for counts in blocks["counts"].to_pylist())

    assert (
        max_bucket_size(repeated["hash"].to_numpy()) < 400
        and max_bucket_size(np.array([], np.int64)) > 4000
    )


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [
        (10**15, 10**15, 10**15 + 1),
        (3 * 10**15, 9 * 10**15, 4 * 10**15),
        (10, 10**15, 10**15),
        (7, 7, 7),
    ]
    scores = table(spark, counts, "a bigint, l bigint, r bigint").selectExpr(
        "a", cohesion_sql("a", "l", "r")
    )
    assert_same_rows(
        scores,
        [(freq, 10**6 * freq * freq // (head * tail)) for freq, head, tail in counts],
    )


@pytest.mark.parametrize("rows", [[], [(None, None, None), (1, "en", "")]])
def test_input_without_words_returns_no_phrases(spark, rows):
    assert collocations(table(spark, rows, SCHEMA)).collect() == []


def test_job_matches_reference_sql(spark, small_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_dir}/documents.parquet").create_view("documents")
    assert_same_rows(
        jobs.phrase_collocations(spark, small_dir),
        connection.sql(PHRASE_COLLOCATIONS_SQL).fetchall(),
    )
