"""Collocation mining from a single count of maximum-length word windows.

Every word starts one window of the maximum phrase length, padded at the end of its text segment. A shorter phrase
occurs once for each window it is a prefix of, so a ``ROLLUP`` over the word columns yields counts for all phrase
lengths, as well as the total word count. Shorter n-grams are never generated from the text.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit

from ratewright.llm.frames import to_utf8
from ratewright.llm.word_windows import (
    BLOCK_SCHEMA,
    bucket_windows,
    merge_windows,
    count_repeated_prefixes,
)
from ratewright.operators.joins import skew_aware_join
from ratewright.operators.ranking import with_row_number
from ratewright.operators.salting import HOT_KEY_SAMPLE
from ratewright.operators.sizing import get_shuffle_partitions
from ratewright.sources.scratch import materialize, release_scratch_tables

UNKNOWN_LANG = "und"
# Score of a phrase whose parts occur only within that phrase.
MAX_SCORE = 1_000_000
# Target bucket size. A hot prefix, one that would fill a quarter of a bucket, is further partitioned by its next word.
WINDOWS_PER_BUCKET = 2**18
MAX_HOT_PREFIXES = 2**20
# Buckets are hashed to shuffle partitions, so each partition needs several to keep the load balanced.
_MIN_BUCKETS_PER_PARTITION = 4


@dataclass(frozen=True)
class PhraseSettings:
    """Thresholds for candidate phrases and the number of results per language.

    :param nested_percent: drop a candidate if a single longer candidate containing it accounts for at least this
        percentage of its occurrences.
    """

    max_words: int = 3
    min_count: int = 10
    nested_percent: int = 50
    per_lang: int = 2000

    def __post_init__(self):
        if self.max_words < 2 or min(self.min_count, self.per_lang) < 1:
            raise ValueError(
                f"phrases need two words or more, and the limits must be positive: {self}"
            )


def count_phrases(docs: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """Return ``lang``, ``words`` and frequency ``f`` for phrases occurring at least ``min_count`` times in a language.

    ASCII letters are lowercased. Phrases have up to ``max_words`` words, may overlap, and never span punctuation or
    line breaks. The empty phrase holds the language's total word count.
    """
    texts = docs.select(
        to_utf8(coalesce("lang", lit(UNKNOWN_LANG))).alias("lang"),
        to_utf8().alias("text"),
    )
    hot_prefixes, n_buckets = _plan_buckets(texts, max_words)
    hot_bc = docs.sparkSession.sparkContext.broadcast(hot_prefixes)
    word_cols = [f"word_{index}" for index in range(max_words)]
    schema = ", ".join(
        ["lang binary", *(f"{name} binary" for name in word_cols), "n bigint"]
    )

    blocks = texts.mapInArrow(
        lambda batches: bucket_windows(batches, max_words, hot_bc.value, n_buckets),
        BLOCK_SCHEMA,
    )
    windows = blocks.groupBy("bucket").applyInArrow(
        lambda bucket: merge_windows(bucket, hot_bc.value, min_count), schema
    )

    prefix_counts = windows.rollup("lang", *word_cols).agg(F.sum("n").alias("f"))
    is_unpadded = " AND ".join(f"NOT length({name}) <=> 0" for name in word_cols)
    return prefix_counts.filter(
        f"lang IS NOT NULL AND {is_unpadded} AND f >= {min_count:d}"
    ).selectExpr(
        "string(lang) AS lang",
        f"CAST(array_compact(array({', '.join(word_cols)})) AS array<string>) AS words",
        "f",
    )


def _plan_buckets(texts: DataFrame, window_size: int) -> tuple[np.ndarray, int]:
    """Return the hot prefix hashes and the bucket count. Sampling affects only partitioning, never the results."""
    sample = texts.sample(HOT_KEY_SAMPLE, seed=0)
    counts = sample.mapInArrow(
        lambda batches: count_repeated_prefixes(batches, window_size),
        "hash bigint, n bigint",
    )
    loads = counts.groupBy("hash").agg(
        (F.sum("n") / (HOT_KEY_SAMPLE * WINDOWS_PER_BUCKET)).alias("buckets")
    )
    hot_prefixes = (
        loads.filter("buckets > 0.25")
        .orderBy(desc("buckets"), "hash")
        .limit(MAX_HOT_PREFIXES)
        .toArrow()
    )
    min_buckets = _MIN_BUCKETS_PER_PARTITION * get_shuffle_partitions(texts)
    return hot_prefixes["hash"].to_numpy(), int(
        hot_prefixes["buckets"].to_numpy().max(initial=min_buckets)
    )


def collocations(
    docs: DataFrame, settings: PhraseSettings = PhraseSettings()
) -> DataFrame:
    """Return the top-scoring multi-word phrases per language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is the phrase frequency from :func:`count_phrases`, and ``n`` is the language's total word count. For a
    split of the phrase, ``l`` and ``r`` are the frequencies of the left and right parts, and the score is
    ``a * a / (l * r)`` in integer millionths. The lowest-scoring split is used, with ties going to the earliest.
    Phrases are ranked by descending score, then descending ``a``, then phrase.

    A null ``lang`` becomes ``und``. Null and empty texts contribute no words, long texts are not truncated, and
    duplicate rows are each counted. Other columns are ignored, and empty input produces no rows.
    """
    counts = materialize(count_phrases(docs, settings.max_words, settings.min_count))
    totals = materialize(counts.filter("size(words) = 0").selectExpr("lang", "f AS n"))
    candidates = counts.filter("size(words) > 1").withColumnRenamed("f", "a")
    splits = materialize(_explode_splits(_drop_nested_phrases(candidates, settings)))
    scored = materialize(_find_weakest_splits(splits, counts))
    ranked = with_row_number(
        scored, [desc("score"), desc("a"), "phrase"], by=["lang"], name="rank"
    )
    release_scratch_tables(counts, splits, scored)
    top_phrases = skew_aware_join(
        ranked.filter(col("rank") <= settings.per_lang), totals, "lang", "inner"
    )
    return top_phrases.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _drop_nested_phrases(candidates: DataFrame, settings: PhraseSettings) -> DataFrame:
    subphrases_sql = """flatten(transform(sequence(2, size(words) - 1),
        n -> transform(sequence(1, size(words) - n + 1), first -> slice(words, first, n))))"""
    subphrases = candidates.filter("size(words) > 2").selectExpr(
        "lang", f"explode({subphrases_sql}) AS words", "a"
    )
    max_parent_counts = subphrases.groupBy("lang", "words").agg(
        F.max("a").alias("around")
    )
    joined = candidates.join(max_parent_counts, ["lang", "words"], "left")
    return joined.filter(
        f"around IS NULL OR 100 * around < {settings.nested_percent:d} * a"
    ).drop("around")


def _explode_splits(candidates: DataFrame) -> DataFrame:
    return candidates.selectExpr(
        "*", "explode(sequence(1, size(words) - 1)) AS cut"
    ).selectExpr(
        "lang",
        "array_join(words, ' ') AS phrase",
        "a",
        "cut",
        "array_prepend(slice(words, 1, cut), lang) AS head",
        "array_prepend(slice(words, cut + 1, size(words)), lang) AS tail",
    )


def _find_weakest_splits(splits: DataFrame, counts: DataFrame) -> DataFrame:
    joined = splits
    for join_key, count_col in {"head": "l", "tail": "r"}.items():
        part_counts = counts.selectExpr(
            f"array_prepend(words, lang) AS {join_key}", f"f AS {count_col}"
        )
        joined = skew_aware_join(
            joined, part_counts, join_key, "inner", origin=splits, identity=["phrase"]
        )
    weakest_split = expr(
        f"min(struct({cohesion_sql('a', 'l', 'r')} AS score, cut, l, r)) AS weakest"
    )
    return (
        joined.groupBy("lang", "phrase", "a")
        .agg(weakest_split)
        .select("lang", "phrase", "a", "weakest.*")
    )


def cohesion_sql(phrase_freq: str, head_freq: str, tail_freq: str) -> str:
    """Return SQL for a split's cohesion score. The result is exact for frequencies of up to 16 digits."""
    phrase_freq, head_freq, tail_freq = (
        f"CAST({freq} AS decimal(16))" for freq in (phrase_freq, head_freq, tail_freq)
    )
    return (
        f"({MAX_SCORE} * {phrase_freq} * {phrase_freq}) div ({head_freq} * {tail_freq})"
    )
