"""Tests for the shuffle volume of the nearest-neighbour search."""

from ratewright.models.proximity import nearest_neighbours
from tests.shuffles import N_RATINGS, measure_shuffle_bytes_per_rating


def test_rows_with_identical_leaves_are_shuffled_only_once(spark):
    def build_df(session):
        leaves_expr = (
            "transform(sequence(1, 20), tree -> hash(id % 50, tree) & 255) AS leaves"
        )
        return session.range(0, N_RATINGS, 1, 2).selectExpr(
            "xxhash64(id) AS id", "xxhash64(-id) AS user_id", leaves_expr
        )

    single_shuffle_bytes = measure_shuffle_bytes_per_rating(
        spark, lambda session: build_df(session).repartition("leaves").toArrow()
    )
    assert (
        measure_shuffle_bytes_per_rating(
            spark, lambda session: nearest_neighbours(build_df(session), "id").toArrow()
        )
        < 1.6 * single_shuffle_bytes
    )
