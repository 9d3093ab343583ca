"""Tests for each stage of the corpus pipeline. The injected addresses and low-quality texts are synthetic."""

import os
import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import col, sha2
from tokenizers import Tokenizer

import corpus_pipeline
from ratewright.llm.jobs import TOKENIZER_FILE
from ratewright.llm.tables import SCHEMAS, read_table
from ratewright.sources.scratch import materialize
from tests.llm.frames import extra_columns_unchanged, table


def test_each_stage_transforms_previous_stage_output(spark, medium_dir):
    base_df = read_table(spark, medium_dir, "documents")
    high_quality_df = base_df.join(
        read_table(spark, medium_dir, "labels").filter("quality = 1"),
        "doc_id",
        "left_semi",
    )
    clean_texts = {
        row.doc_id: row.text
        for row in high_quality_df.filter(
            "n_chars > 1500 AND text NOT RLIKE '[0-9@]'"
        ).collect()
    }
    first, second, third, *_ = sorted(set(clean_texts.values()), key=len)
    long_text = "\n".join(clean_texts.values())
    injected = {
        -1: f"{first} ann@example.org {second}",
        -2: long_text,
        -3: f"{long_text} the",
        -4: "!! ".join(third.upper().split()),
        -5: None,
        -6: "",
        None: third,
    }
    rows = [
        *base_df.collect(),
        *((doc_id, text, None, None, None) for doc_id, text in injected.items()),
    ]
    docs = source_df = table(spark, rows + rows[-len(injected) :], SCHEMAS["documents"])

    results = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, medium_dir))
        assert docs.dtypes == source_df.dtypes and extra_columns_unchanged(docs)
        results[name] = docs.collect()
    filtered, deduplicated, redacted, mixed = (
        {row.doc_id: row.text for row in stage_rows} for stage_rows in results.values()
    )

    assert {*clean_texts, -1, -2, -3} <= set(filtered) and -4 not in filtered
    assert (
        -3 in deduplicated
        and -2 not in deduplicated
        and len(set(deduplicated.values())) == len(results["near_duplicates"])
    )
    assert (
        redacted.keys() == deduplicated.keys()
        and redacted[-1] == f"{first} [EMAIL] {second}"
    )
    assert all(
        redacted[doc_id] == clean_texts[doc_id]
        for doc_id in clean_texts.keys() & redacted.keys()
    )
    assert all(
        row.n_chars == len(row.text)
        for row in results["personal_data"]
        if row.text is not None
    )
    sample_counts = Counter(row.doc_id for row in results["mixing"])
    assert mixed.items() < redacted.items() and set(sample_counts.values()) == {1, 2}

    tokens_df = corpus_pipeline.encode_tokens(spark, docs, medium_dir)
    valid_checksum_df = tokens_df.filter(sha2("token_ids", 256) == col("ids_sha256"))
    assert (
        Counter(row.doc_id for row in valid_checksum_df.select("doc_id").collect())
        == sample_counts
    )


def test_end_to_end_run_tokenizes_high_quality_deduplicated_documents(
    spark, medium_dir
):
    texts = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    quality = dict(
        read_table(spark, medium_dir, "labels").select("doc_id", "quality").collect()
    )
    encoded = {
        row.doc_id: row.token_ids
        for row in corpus_pipeline.run(spark, medium_dir).collect()
    }
    assert len({texts[doc_id] for doc_id in encoded}) == len(encoded) > len(texts) / 2
    assert (
        np.mean([quality[doc_id] for doc_id in encoded.keys() & quality.keys()]) > 0.97
    )

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    tokenizer.no_truncation()
    unredacted = [
        doc_id for doc_id in encoded if not re.search("[0-9@=]", texts[doc_id])
    ]
    expected = tokenizer.encode_batch(
        [texts[doc_id] for doc_id in unredacted], add_special_tokens=False
    )
    assert [
        np.frombuffer(encoded[doc_id], "<u4").tolist() for doc_id in unredacted
    ] == [encoding.ids for encoding in expected]
    assert len(unredacted) > 100


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    for name in ("documents", "labels"):
        table(spark, [], SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
