"""Near-duplicate detection with SimHash, grouping documents whose fingerprints are within a small Hamming distance."""

import itertools
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, expr, struct

from ratewright.llm.components import connected_components, label_components
from ratewright.llm.frames import map_values, to_utf8
from ratewright.llm.popcount_grid import GROUPS_PER_GRID, find_hamming_edges
from ratewright.operators.joins import skew_aware_join
from ratewright.operators.ranking import first_k_per_group
from ratewright.operators.unions import union_all
from ratewright.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16


def simhash(text: str | Column = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash fingerprint of the full text as a ``bigint``.

    ASCII letters are lowercased and the text is split on ASCII whitespace. Each shingle of ``shingle_words``
    consecutive words is joined with spaces and hashed with XXH64; a shorter text forms a single shingle. A fingerprint
    bit is set if it is set in more than half of the hashes. A text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word: {shingle_words}")
    return map_values(
        to_utf8(text),
        lambda: partial(_fingerprint, shingle_words=shingle_words),
        "bigint",
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[start:] for start in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, shingles), itertools.repeat(HASH_SEED)
    )
    votes = np.zeros(64, np.int64)
    while packed := b"".join(itertools.islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(votes > 0), "big", signed=True)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    groups_per_grid: int = GROUPS_PER_GRID,
) -> DataFrame:
    """Return one row per input row, with its ``doc_id``, ``fingerprint`` and the ``component_id`` of its group.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component is identified by its
    smallest ``doc_id``, which is null only if all its ids are null. Null, empty and blank texts have fingerprint 0,
    which is linked like any other. Identical fingerprints are deduplicated before the search. Above a billion distinct
    fingerprints, the search is faster with ``groups_per_grid`` set to 4 or 5. Other columns are ignored, and empty
    input produces empty output.
    """
    fingerprints, nodes = _fingerprints(docs, shingle_words)
    labelled = label_components(
        nodes,
        connected_components(find_hamming_edges(nodes, max_distance, groups_per_grid)),
    )
    release_scratch_tables(nodes)
    grouped = skew_aware_join(fingerprints, labelled, "node", "inner", count="copies")
    return grouped.selectExpr("doc_id", "node AS fingerprint", "component_id")


def _fingerprints(docs: DataFrame, shingle_words: int) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint as ``node``, and the distinct fingerprints with ``first_id`` and ``copies``."""
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("node"))
    )
    nodes = fingerprints.groupBy("node").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    return fingerprints, materialize(nodes)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    groups_per_grid: int = GROUPS_PER_GRID,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each of the :func:`near_duplicate_groups`, with all its columns.

    Rows with a null id are always dropped. Rows that share an id are each evaluated in their own group, where ties are
    broken by smallest fingerprint and then smallest text. Texts are shuffled only if there are too many dropped or
    duplicate ids to broadcast.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    fingerprints, nodes = _fingerprints(docs, shingle_words)
    roots = nodes.join(
        connected_components(find_hamming_edges(nodes, max_distance, groups_per_grid)),
        "node",
        "left",
    )
    canonical = roots.groupBy(coalesce("root", "node")).agg(
        expr("min(struct(first_id AS doc_id, node)) AS winner")
    )

    ids = union_all(fingerprints, canonical.select("winner.doc_id")).groupBy("doc_id")
    ids = ids.agg(
        expr("count(*) > count(node) AS stays"), expr("count(node) > 1 AS repeats")
    )
    flagged_ids, metrics = materialize_with_metrics(
        ids.filter("repeats OR NOT stays"), unclear=count_if("stays")
    )

    rows = docs.select("doc_id", struct("*").alias("row"))
    deduplicated = skew_aware_join(
        rows, flagged_ids.select("doc_id"), "doc_id", "left_anti"
    )
    if metrics["unclear"]:
        dupes = skew_aware_join(
            rows,
            materialize(flagged_ids.filter("stays").select("doc_id")),
            "doc_id",
            "left_semi",
        )
        join_key = struct("doc_id", simhash("row.text", shingle_words).alias("node"))
        keyed_dupes = materialize(dupes.withColumn("winner", join_key))
        matched = skew_aware_join(
            keyed_dupes, materialize(canonical.select("winner")), "winner", "left_semi"
        )
        deduplicated = union_all(
            deduplicated, first_k_per_group(matched, ["row.text"], 1, by=["winner"])
        )
    release_scratch_tables(fingerprints, nodes)
    return deduplicated.select("row.*")
