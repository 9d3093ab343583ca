"""Test the compression-based quality classifier and its calibration on held-out documents. Junk texts are synthetic."""

import random

import numpy as np
import pytest
import zstandard
from pyspark.sql.functions import col, expr, struct

from ratewright.llm import jobs
from ratewright.llm.calibration import fit_calibration
from ratewright.llm.quality import fit_quality_model
from ratewright.llm.tables import read_table
from tests.llm.frames import (
    collect_by_doc_id,
    documents,
    extra_columns_unchanged,
    get_physical_plan,
    prose,
    table,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk(draws: random.Random, n_words: int) -> str:
    return "!! $$$ ".join(prose(draws, n_words).upper().split())


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [(prose if doc_id % 3 else junk)(rng, 150) for doc_id in range(240)] + [
        None
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(240)] + [
        (1, 1),
        (240, None),
        (None, 1),
        (999, 0),
    ]
    return fit_quality_model(
        documents(spark, texts), table(spark, labels, LABELS_SCHEMA), docs_per_label=100
    )


def test_calibration_recovers_logistic_curve():
    rng = np.random.default_rng(1)
    margins = rng.normal(0, 0.05, 20_000)
    fitted = fit_calibration(
        margins, rng.random(len(margins)) < 1 / (1 + np.exp(-(40 * margins + 1)))
    )
    assert (fitted.slope, fitted.offset) == pytest.approx((40, 1), rel=0.05)


def test_scores_full_text_without_truncation(spark, model):
    rng = random.Random(2)
    good, bad = prose(rng, 900), junk(rng, 900)
    texts = [
        good,
        good,
        bad,
        good + junk(rng, 100_000),
        bad + prose(rng, 100_000),
        None,
        "",
    ]
    scored_df = model.score(documents(spark, texts))
    scores, predicted = zip(
        *collect_by_doc_id(scored_df, struct("score", "predicted")), strict=True
    )
    assert predicted[:5] == (1, 1, 0, 0, 1) and predicted == tuple(
        int(score >= 0.3) for score in scores
    )
    assert scores[0] == scores[1] and 0 < scores[5] == scores[6] < 1
    assert extra_columns_unchanged(scored_df, "score")


def test_scores_match_reference_zstd_dictionary_compression(spark, model):
    rng = random.Random(4)
    texts = [
        "é",
        *(prose(rng, n_words) + junk(rng, n_words // 3) for n_words in (5, 100, 3000)),
    ]

    def compressed_size(text: bytes, dictionary: bytes) -> int:
        compressor = zstandard.ZstdCompressor(
            3, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
        )
        return sum(
            len(compressor.compress(text[start : start + 4096]))
            for start in range(0, len(text), 4096)
        )

    def reference_score(text: bytes) -> float:
        bytes_saved = compressed_size(text, model.dictionaries.bad) - compressed_size(
            text, model.dictionaries.good
        )
        margin = (bytes_saved + 64 * model.typical_margin) / (len(text) + 64)
        return 1 / (
            1 + np.exp(-model.calibration.slope * margin - model.calibration.offset)
        )

    assert collect_by_doc_id(
        model.score(documents(spark, texts)), "score"
    ) == pytest.approx([reference_score(t.encode()) for t in texts])


def test_training_includes_suffixes_of_long_texts(spark):
    rng = random.Random(5)
    labels = table(spark, [(doc_id, doc_id % 2) for doc_id in range(6)], LABELS_SCHEMA)
    suffixes = [rng.randbytes(200).hex() for _ in range(6)]
    model = fit_quality_model(
        documents(spark, [prose(rng, 5000) + suffix * 3 for suffix in suffixes]), labels
    )
    bytes_saved = collect_by_doc_id(
        documents(spark, suffixes),
        model.dictionaries.saving(col("text").cast("binary")),
    )
    assert np.median(bytes_saved[::2]) < -100 and np.median(bytes_saved[1::2]) > 100


def test_filter_compresses_once_and_leaves_rows_unchanged(spark, model):
    rng = random.Random(3)
    docs = documents(spark, [prose(rng, 200), junk(rng, 200)])
    filtered_df = model.keep_good(docs)
    assert get_physical_plan(filtered_df).count("apply(") == 1
    assert filtered_df.collect() == docs.filter("doc_id = 0").collect()
    assert model.keep_good(docs.limit(0)).collect() == []


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_score_is_constant_when_a_label_class_is_missing(spark, labels, expected):
    docs = documents(spark, ["a", "", None])
    scored_df = fit_quality_model(docs, table(spark, labels, LABELS_SCHEMA)).score(docs)
    assert collect_by_doc_id(scored_df, "score") == pytest.approx([expected] * 3)


def test_job_is_accurate_and_calibrated_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out_df = jobs.quality_scores(spark, data_dir).filter("held_out")
    labelled_df = held_out_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    accuracy, recall, brier_score = labelled_df.selectExpr(
        "avg(int(predicted = quality))",
        "avg(if(quality = 1, predicted, NULL))",
        "avg(pow(score - quality, 2))",
    ).first()
    assert accuracy > 0.95 and recall > 0.98 and brier_score < 0.04


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    docs, labels = (
        read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    flipped_label = expr(
        "if(crc32(binary(string(doc_id))) % 5 = 0, 1 - quality, quality)"
    )
    labels.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert jobs.train_quality_classifier(
        docs.repartition(3), str(tmp_path)
    ) == jobs.train_quality_classifier(docs, small_dir)
