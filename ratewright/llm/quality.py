"""Classify text quality by comparing compressed sizes under two Zstandard dictionaries.

One dictionary is trained on text labelled good and the other on text labelled bad. A text's margin is the number of
bytes the good dictionary saves over the bad one, per byte of text. Platt scaling converts the margin to the
probability that the text is good. It is fitted on out-of-fold margins from cross-validation.
"""

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    length,
    pmod,
    struct,
    when,
    xxhash64,
)

from ratewright.llm.calibration import Calibration, fit_calibration
from ratewright.llm.frames import map_values, to_utf8
from ratewright.operators.unions import union_all
from ratewright.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)

# Minimum score to classify a document as good. Dropping good text costs more than keeping a little bad text.
THRESHOLD = 0.3
# Texts are compressed in blocks of this size so that a long text cannot act as its own dictionary.
BLOCK_BYTES = 4096
COMPRESSION_LEVEL = 3
# Short texts have noisy margins, so each margin is smoothed with a prior of this many bytes at the mean margin.
PRIOR_BYTES = 64
CALIBRATION_FOLDS = 4
# Size of each dictionary training sample, and the minimum number of samples the trainer requires.
_SAMPLE_BYTES = 1024
_MIN_SAMPLES = 16


@dataclass(frozen=True)
class Dictionaries:
    """Zstandard dictionaries trained on good and bad text."""

    good: bytes
    bad: bytes

    def saving(self, text: Column) -> Column:
        """Return the bytes the good dictionary saves over the bad one on the full ``text``, a binary column."""
        return map_values(text, self._measurer, "bigint")

    def _measurer(self) -> Callable[[bytes], int]:
        good_codec, bad_codec = (
            zstandard.ZstdCompressor(
                COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(data),
                write_dict_id=False,
            )
            for data in (self.good, self.bad)
        )

        def count_saved_bytes(text: bytes) -> int:
            return sum(
                len(bad_codec.compress(block)) - len(good_codec.compress(block))
                for block in _split_bytes(text)
            )

        return count_saved_bytes


@dataclass(frozen=True)
class QualityModel:
    """The two dictionaries, their mean margin on the labelled text, and the margin-to-probability calibration."""

    dictionaries: Dictionaries
    typical_margin: float
    calibration: Calibration

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add a ``score`` from 0 to 1 and ``predicted``, which is 1 if the score is at least ``threshold``, else 0.

        The score depends only on the full ``text``, so identical texts score the same. Null and empty texts are scored
        with a margin of 0. Existing columns with the output names are overwritten. Empty input produces empty output.
        """
        size = length(to_utf8())
        margin = _smoothed_margin(
            self.dictionaries.saving(to_utf8()), size, self.typical_margin
        )
        scored = docs.withColumn("score", when(size > 0, margin).otherwise(0.0))
        scored = scored.withColumn("score", expr(self.calibration.probability("score")))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that :meth:`score` classifies as good, with all their columns unchanged."""
        scored = self.score(docs.select("text", struct("*").alias("row")), threshold)
        return scored.filter("predicted = 1").select("row.*")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_label: int = 2500,
    dictionary_bytes: int = 256 * 1024,
) -> QualityModel:
    """Train on the documents whose ``quality`` in ``labels`` is 0 or 1. Other labels and null ids are ignored.

    :param docs_per_label: maximum number of ids per label, sampled by hash. Their full texts are collected to the
        driver to train the dictionaries. Duplicate ids and texts count once.

    If either label has fewer than two texts, the model falls back to scoring every text at the rate of good labels.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .selectExpr("doc_id", "int(quality) AS quality")
        .distinct()
    )
    valid_labels, metrics = materialize_with_metrics(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"),
        bad=expr("count_if(quality = 0)"),
        good=expr("count_if(quality = 1)"),
    )
    n_labelled = (metrics["bad"], metrics["good"])
    sample = _sample_labelled_texts(docs, valid_labels, docs_per_label)
    sample_rows = sorted(sample.select("digest", "quality", "fold", "text").collect())
    n_sampled = Counter(row.quality for row in sample_rows)

    def train_dicts(holdout_fold: int | None = None) -> Dictionaries:
        train_rows = [row for row in sample_rows if row.fold != holdout_fold]
        good, bad = (
            b"\n".join(row.text for row in train_rows if row.quality == label)
            for label in (1, 0)
        )
        return Dictionaries(
            _train_dictionary(good, dictionary_bytes),
            _train_dictionary(bad, dictionary_bytes),
        )

    if min(n_sampled[0], n_sampled[1]) < 2:
        mean_margin = 0.0
        calibration = Calibration(
            0.0, math.log((n_labelled[1] + 1) / (n_labelled[0] + 1))
        )
    else:
        folds = (
            sample.filter(col("fold") == fold).withColumn(
                "saved", train_dicts(fold).saving(col("text"))
            )
            for fold in range(CALIBRATION_FOLDS)
        )
        out_of_fold = union_all(*folds).select("quality", "saved", length("text"))
        label, saved, size = np.array(sorted(out_of_fold.collect())).T
        # Reweight to the original class distribution, since sampling caps rare and common labels at the same count.
        weights = np.array(
            [n_labelled[quality] / n_sampled[quality] for quality in (0, 1)]
        )[label]
        mean_margin = float(weights @ saved / (weights @ size))
        calibration = fit_calibration(
            _smoothed_margin(saved, size, mean_margin), label, weights
        )
    release_scratch_tables(valid_labels, sample)
    return QualityModel(train_dicts(), mean_margin, calibration)


def _smoothed_margin(
    saved: Column | np.ndarray, size: Column | np.ndarray, prior: float
) -> Column | np.ndarray:
    return (saved + prior * PRIOR_BYTES) / (size + PRIOR_BYTES)


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    strata = (
        labels.filter(col("quality") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_docs)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", to_utf8().alias("text")).join(
        broadcast(union_all(*strata)), "doc_id"
    )
    texts = texts.groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
    texts = (
        texts.select("quality", "text")
        .distinct()
        .withColumn("digest", xxhash64("text"))
    )
    return materialize(texts.withColumn("fold", pmod("digest", CALIBRATION_FOLDS)))


def _split_bytes(data: bytes, size: int = BLOCK_BYTES) -> list[bytes]:
    return [data[start : start + size] for start in range(0, len(data), size)]


def _train_dictionary(text: bytes, size: int) -> bytes:
    """Train a Zstandard dictionary, repeating the text if it is too short for the trainer."""
    text += b"\n"
    samples = _split_bytes(
        text * math.ceil(_MIN_SAMPLES * _SAMPLE_BYTES / len(text)), _SAMPLE_BYTES
    )
    return zstandard.train_dictionary(
        size, samples, k=256, d=8, split_point=1.0, level=COMPRESSION_LEVEL
    ).as_bytes()
