"""Tests for the shuffle volume of candidate pair verification."""

from ratewright.llm.edit_embedding import EditEmbedding, outline
from ratewright.llm.edit_tiles import verify_candidate_pairs
from ratewright.operators import joins
from ratewright.sources.scratch import materialize
from tests.shuffles import N_RATINGS, measure_shuffle_bytes_per_rating


def test_unpaired_texts_are_not_shuffled(spark):
    # Synthetic texts of 12,800 pseudorandom hex digits. Nodes 2k and 2k + 1 have the same text.
    text_expr = "array_join(transform(sequence(1, 200), part -> sha2(concat(id div 2, ':', part), 256)), '') AS text"

    def run_verification(session) -> None:
        texts = materialize(
            session.range(200)
            .selectExpr("id AS node", text_expr)
            .withColumn("outline", outline())
        )
        pairs = session.range(2).selectExpr("id AS a", "id + 1 AS b")
        assert verify_candidate_pairs(pairs, texts, EditEmbedding()).collect() == [
            (1, 0)
        ]

    assert (
        measure_shuffle_bytes_per_rating(spark, run_verification) * N_RATINGS
        < 0.25 * 200 * 12_800
    )


def test_undersized_key_prefilter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(joins, "SIEVE_BITS", 256)
    retained_ids = {
        row.id
        for row in joins.prefilter_by_keys(
            spark.range(-500, 500), spark.range(-500, 500, 5), "id"
        ).collect()
    }
    assert set(range(-500, 500, 5)) < retained_ids and len(retained_ids) < 800
