"""Tests for looking up each document's neighbour by ID, checked against a sorted list."""

import random

import pytest

from ratewright.llm.neighbours import with_next_text
from tests.comparing import assert_same_rows
from tests.llm.frames import prose, table


@pytest.mark.parametrize("n_docs", [0, 1, 900])
def test_neighbours_match_sorted_list_with_null_and_duplicate_ids(spark, n_docs):
    rng = random.Random(n_docs)
    rows = [
        (rng.randrange(-300, 300), rng.choice([None, "", prose(rng, 3)]))
        for _ in range(n_docs)
    ]
    null_id_rows = [(None, "x" * 100_000), (None, "y")][:n_docs]
    sorted_rows = sorted((doc_id, text or "") for doc_id, text in rows)
    expected = [(*row, sorted_rows[i - 1][1]) for i, row in enumerate(sorted_rows)] + [
        (*row, "") for row in null_id_rows
    ]
    assert_same_rows(
        with_next_text(table(spark, rows + null_id_rows, "doc_id bigint, text string")),
        expected,
    )
