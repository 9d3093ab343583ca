"""Test document chunking against the tokenizers library, and sequence packing against a reference best-fit."""

import itertools
import math
import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratewright.llm import jobs
from ratewright.llm.packing import Capacity, best_fit, pack_sequences
from ratewright.llm.pieces import tokenize_into_pieces
from ratewright.llm.tables import read_table
from tests.comparing import assert_same_rows
from tests.llm.frames import documents, extra_columns_unchanged, prose, table


def tokenizer_path(name: str = jobs.PACKING_TOKENIZER_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def split_with_reference_tokenizer(rows, path: str, max_length: int) -> list[tuple]:
    tokenizer, pieces = Tokenizer.from_file(path), []
    tokenizer.no_truncation()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        boundaries = [
            0,
            *range(len(ids) % max_length or max_length, len(ids) + 1, max_length),
        ]
        for piece_index, (start, end) in enumerate(itertools.pairwise(boundaries)):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    np.array(ids[start:end], "<u4").tobytes(),
                )
            )
    return pieces


def reference_best_fit(lengths, capacity: Capacity) -> list[list[int]]:
    def residual(sequence: list[int]) -> np.ndarray:
        return capacity.limits - [
            sum(sequence),
            len(sequence),
            sum(length**2 for length in sequence),
        ]

    sequences = []
    for length in lengths:
        if feasible := [
            sequence
            for sequence in sequences
            if min(residual([*sequence, length])) >= 0
        ]:
            min(
                feasible,
                key=lambda sequence: (capacity.weights / capacity.limits)
                @ residual(sequence),
            ).append(length)
        else:
            sequences.append([length])
    return sequences


def validate_packed_sequences(rows, capacity: Capacity) -> list[list[int]]:
    """Assert that pieces are contiguous and within all three capacity limits; return the piece lengths per sequence."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length or 0)
    for lengths in sequences.values():
        assert (
            capacity.limits
            >= [sum(lengths), len(lengths), sum(length**2 for length in lengths)]
        ).all()
    return list(sequences.values())


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER_FILE, jobs.TOKENIZER_FILE])
def test_piece_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(12)
    fragments = [
        *"aB7é字😀 \n\t.,!?' \u0085\x1c",
        "  ",
        "'s",
        "'ll",
        "...",
        "the",
        "<|endoftext|>",
        "\r\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(600)]
    texts += [
        None,
        "",
        " ",
        prose(rng, 20_000),
        "x" * 5000,
        "a" + " a" * 6,
        "a" + " a" * 7,
        "a" + " a" * 14,
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, "no id")]
    pieces = tokenize_into_pieces(
        table(spark, rows, "doc_id bigint, text string"), tokenizer_path(name), 2, 8
    )
    assert_same_rows(
        pieces, split_with_reference_tokenizer(rows, tokenizer_path(name), 8)
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 16), max_size=30),
    st.sampled_from(
        [
            Capacity(32),
            Capacity(32, 2),
            Capacity(32, 4, 256, (1, 1, 1)),
            Capacity(16, 8, 256, (0, 0, 1)),
        ]
    ),
)
def test_best_fit_matches_reference_implementation(lengths, capacity):
    sequence_ids, offsets = best_fit(np.array(lengths, np.int64), capacity)
    packed = defaultdict(list)
    for length, sequence_id, offset in zip(lengths, sequence_ids, offsets, strict=True):
        assert offset == sum(packed[sequence_id])
        packed[sequence_id].append(length)
    assert list(packed.values()) == reference_best_fit(lengths, capacity)


def test_weights_select_among_feasible_sequences():
    lengths = np.array([8, 3, 3, 1])
    assert best_fit(lengths, Capacity(10, 4, weights=(1, 0, 0)))[0].tolist() == [
        0,
        1,
        1,
        0,
    ]
    assert best_fit(lengths, Capacity(10, 4, weights=(0, 1, 0)))[0].tolist() == [
        0,
        1,
        1,
        1,
    ]


@pytest.mark.parametrize(
    "capacity", [Capacity(100), Capacity(128, documents=4, attention=100**2)]
)
def test_blockwise_packing_is_nearly_as_efficient_as_global_packing(spark, capacity):
    rng = random.Random(3)
    lengths = [min(100, math.ceil(rng.expovariate(1 / 30))) for _ in range(600)] + [
        35
    ] * 300
    rows = [
        *((i if i < 600 else None, length) for i, length in enumerate(lengths)),
        (1, None),
        (2, 0),
    ]
    pieces = table(spark, rows, "doc_id bigint, length int").selectExpr(
        "*", "'old' AS offset"
    )
    packed = pack_sequences(pieces, capacity, pieces_per_block=150)
    assert extra_columns_unchanged(packed)
    assert_same_rows(packed.select("doc_id", "length"), rows)
    n_baseline_sequences = (
        best_fit(np.array(sorted(lengths, reverse=True)), capacity)[0].max() + 1
    )
    assert (
        len(validate_packed_sequences(packed.collect(), capacity))
        <= 1.02 * n_baseline_sequences
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 0 to 9"):
        pack_sequences(table(spark, [(10,)], "length int"), Capacity(16, attention=99))


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_sequences(
            tokenize_into_pieces(documents(spark, []), tokenizer_path(), 2, 1024)
        ).collect()
        == []
    )


def test_jobs_pack_every_token_exactly_once(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    expected = split_with_reference_tokenizer(docs, tokenizer_path(), 1024)
    packed = jobs.packed_pieces(spark, small_dir).collect()
    assert_same_rows(
        [row[:5] for row in packed],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected],
    )
    n_tokens = sum(piece[3] for piece in expected)
    assert len(
        validate_packed_sequences(packed, jobs.SEQUENCE_CAPACITY)
    ) <= 1.02 * math.ceil(n_tokens / 1024)

    unpacked = [
        (doc_id, row.token_ids[4 * start : 4 * end])
        for row in jobs.training_sequences(spark, small_dir).collect()
        for doc_id, (start, end) in zip(
            row.doc_ids, itertools.pairwise([*row.offsets, 1024]), strict=True
        )
    ]
    assert_same_rows(unpacked, [(piece[0], piece[4]) for piece in expected])
