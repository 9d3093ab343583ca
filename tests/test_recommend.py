"""Tests for recommendations within and beyond the top-ranked items, and for their shuffle volume."""

import pytest

from ratewright.models.effects import fit_effects
from ratewright.models.recommend import recommend
from ratewright.sources.scratch import materialize
from ratewright.sources.tables import literal_table
from tests.shuffles import N_RATINGS, measure_shuffle_bytes_per_rating


def test_recommends_next_best_items_when_top_items_are_already_rated(spark):
    n_items = 300
    n_rated = (1, 127, 128, 129, 135, 138, 200, 295, 300)
    ratings = [(user, item, 5 - item / 100) for user in n_rated for item in range(user)]
    train_df = literal_table(
        spark, ratings * 2, "user_id bigint, item_id bigint, rating double"
    )
    actual = sorted(recommend(fit_effects(train_df, penalty=0), train_df).collect())
    expected = [
        (user, offset + 1, user + offset)
        for user in n_rated
        for offset in range(min(10, n_items - user))
    ]
    assert [row[:3] for row in actual] == expected
    assert [row.prediction for row in actual] == pytest.approx(
        [5 - item / 100 for *_, item in expected]
    )


def test_ratings_of_low_ranked_items_are_not_shuffled(spark):
    id_exprs = ("xxhash64(id % 1009) AS user_id", "xxhash64(id % 4001) AS item_id")
    fit_outputs = []

    def fit_model(session):
        train_df = materialize(
            session.range(10 * N_RATINGS).selectExpr(
                *id_exprs, "pmod(hash(id), 11) / 2 AS rating"
            )
        )
        fit_outputs.extend([fit_effects(train_df), train_df])

    measure_shuffle_bytes_per_rating(spark, fit_model)
    model, train_df = fit_outputs
    single_shuffle_bytes = measure_shuffle_bytes_per_rating(
        spark, lambda _: train_df.repartition("item_id").toArrow()
    )
    assert (
        measure_shuffle_bytes_per_rating(
            spark, lambda _: recommend(model, train_df).collect()
        )
        < 0.75 * single_shuffle_bytes
    )
