"""Group spelling variants in a vocabulary: rare words at edit distance 1 from a much more frequent word.

Pairs at edit distance 1 are the paths of the vocabulary's minimal acceptor, composed with a single-edit transducer
and with itself. The full acceptor is never built on one machine. Each initial state is keyed by a length, a prefix
and a suffix, and accepts the infixes of the words that have those affixes and are of that length or one longer. Each
task builds and composes the acceptor for its own initial states. A single edit leaves one half of an infix unchanged,
so an oversized state can be split into states keyed on the first half and on the second half without losing a pair.
"""

import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    when,
)

from ratewright.llm.automata import Acceptor
from ratewright.llm.frames import ascii_lower
from ratewright.operators.joins import skew_aware_join
from ratewright.operators.sizing import get_shuffle_partitions
from ratewright.operators.unions import union_all
from ratewright.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)

# Word characters: the ASCII letters and the upper quarter of Latin-1.
LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH, MIN_COUNT = 6, 5
# Minimum ratio of a preferred form's count to its variant's count.
DOMINANCE_RATIO = 5
WORDS_PER_STATE = 2**11
# States are bucketed into acceptors of about this many words. Each task gets several acceptors to balance the load.
_WORDS_PER_ACCEPTOR = 2**16
_FEWEST_ACCEPTORS_PER_TASK = 8


def word_occurrences(
    docs: DataFrame, min_length: int = MIN_LENGTH, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, ASCII-lowercased.

    Null and empty texts produce no rows, long texts are not truncated, and other columns are ignored.
    """
    matches = regexp_extract_all("text", lit(f"{letters}{{{min_length:d},}}+"), 0)
    is_ascii = octet_length("word") == F.length("word")
    words = docs.select("doc_id", explode(matches).alias("word"))
    return words.withColumn(
        "word", when(is_ascii, lower("word")).otherwise(ascii_lower(col("word")))
    )


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Build the vocabulary: each ``word`` that meets the minimum length and count, with its row count ``n``."""
    counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    return counts.filter((F.length("word") >= min_length) & (col("n") >= min_count))


def near_pairs(
    vocabulary: DataFrame, words_per_state: int = WORDS_PER_STATE
) -> DataFrame:
    """Return the distinct ``word``, ``other`` pairs that differ by one inserted, deleted or substituted code point."""
    lengths_sql = "explode(array(length(word), length(word) - 1)) AS length"
    entries = vocabulary.filter("word IS NOT NULL").selectExpr(
        "word", lengths_sql, "0 AS head", "0 AS tail"
    )
    state_key = expr("xxhash64(length, head, left(word, head), right(word, tail))")
    # Infixes of one or two letters can't be split further, but the alphabet size bounds their number.
    infix_length = "(length - head - tail)"
    split_sql = f"""inline(array(struct(head + int({infix_length} div 2) AS head, tail),
        struct(head, tail + int(({infix_length} + 1) div 2) AS tail)))"""

    finalized, n_entries = [], 0
    while True:
        entries, metrics = materialize_with_metrics(
            entries.withColumn("state", state_key), n=count("*")
        )
        sizes = (
            entries.filter(f"{infix_length} > 1")
            .groupBy("state")
            .agg(count("*").alias("size"))
        )
        oversized, oversized_metrics = materialize_with_metrics(
            sizes.filter(col("size") > words_per_state), n=F.sum("size")
        )
        n_entries += metrics["n"] - (oversized_metrics["n"] or 0)
        if not oversized_metrics["n"]:
            break
        finalized.append(
            skew_aware_join(
                entries,
                oversized,
                "state",
                "left_anti",
                count="size",
                identity=["word"],
            )
        )
        entries = skew_aware_join(
            entries, oversized, "state", "left_semi", count="size", identity=["word"]
        )
        entries = entries.selectExpr("word", "length", split_sql)

    n_tasks = get_shuffle_partitions(vocabulary)
    n_acceptors = max(
        _FEWEST_ACCEPTORS_PER_TASK * n_tasks, math.ceil(n_entries / _WORDS_PER_ACCEPTOR)
    )
    bucketed = (
        union_all(*finalized, entries)
        .withColumn("acceptor", pmod("state", n_acceptors))
        .drop("state")
    )
    # This stage is CPU-heavy for its input size, so fix the partition count to stop Spark from coalescing partitions.
    acceptors = bucketed.repartition(n_tasks, "acceptor").groupBy("acceptor")
    return acceptors.applyInArrow(
        _find_single_edit_pairs, "word string, other string"
    ).distinct()


def _find_single_edit_pairs(entries: pa.Table) -> pa.Table:
    infixes_by_state = defaultdict(set)
    columns = (entries[name].to_pylist() for name in ("word", "length", "head", "tail"))
    for word, length, head, tail in zip(*columns, strict=True):
        end = len(word) - tail
        infixes_by_state[word[:head], length - head - tail, word[end:]].add(
            word[head:end]
        )

    acceptor, words, others = Acceptor(), [], []
    for (prefix, length, suffix), infix_set in infixes_by_state.items():
        if len(infix_set) > 1:
            infixes = sorted(infix_set)
            for source, target in acceptor.near_pairs(acceptor.add(infixes)):
                if len(infixes[source]) == length:
                    words.append(prefix + infixes[source] + suffix)
                    others.append(prefix + infixes[target] + suffix)
    return pa.table(
        {"word": pa.array(words, pa.string()), "other": pa.array(others, pa.string())}
    )


def group_spellings(
    vocabulary: DataFrame,
    dominance_ratio: int = DOMINANCE_RATIO,
    words_per_state: int = WORDS_PER_STATE,
) -> DataFrame:
    """Group a vocabulary of ``word`` and count ``n`` by spelling, returning ``word, form, root, n, n_near, form_n``.

    ``n_near`` is the number of neighbours at edit distance 1. The most frequent neighbour (the lexicographically
    smallest on a tie) is the word's preferred ``form`` if its count ``form_n`` is at least ``dominance_ratio`` times
    the word's; otherwise both are null. Following ``form`` transitively gives the ``root``, which identifies the group.

    Counts of duplicate words are summed. Null words and rows without a positive count are dropped. Words may be
    empty or of any length. Other columns are ignored, and empty input returns no rows.
    """
    if dominance_ratio < 2:
        raise ValueError(
            f"a form must be at least twice as common as its variants: {dominance_ratio}"
        )
    word_counts = (
        vocabulary.filter("word IS NOT NULL AND n > 0")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    words = materialize(word_counts)
    symmetric_sql = (
        "inline(array(struct(word, other), struct(other AS word, word AS other)))"
    )
    pairs = (
        near_pairs(words, words_per_state)
        .selectExpr(symmetric_sql)
        .join(words.toDF("other", "other_n"), "other")
    )
    neighbour_stats = pairs.groupBy("word").agg(
        count("*").alias("n_near"), expr("min((-other_n AS lack, other)) AS best")
    )
    is_dominant = f"-best.lack >= {dominance_ratio:d} * n"
    with_forms = words.join(neighbour_stats, "word", "left").selectExpr(
        "word",
        f"if({is_dominant}, best.other, NULL) AS form",
        "n",
        "coalesce(n_near, 0) AS n_near",
        f"if({is_dominant}, -best.lack, NULL) AS form_n",
    )
    with_forms = materialize(with_forms)
    release_scratch_tables(words)
    with_roots = with_forms.join(
        _resolve_roots(with_forms.filter("form IS NOT NULL")), "word", "left"
    )
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _resolve_roots(variants: DataFrame) -> DataFrame:
    """Resolve roots by pointer jumping. Counts grow geometrically along a chain, so six iterations always suffice."""
    roots = variants.selectExpr("word", "form AS root")
    while True:
        joined = skew_aware_join(
            roots,
            roots.selectExpr("word AS root", "root AS further"),
            "root",
            identity=["word"],
        )
        joined, metrics = materialize_with_metrics(joined, moved=count("further"))
        roots = joined.selectExpr("word", "coalesce(further, root) AS root")
        if not metrics["moved"]:
            return roots
