"""Tests for the shuffle volume of the item similarity search."""

from ratewright.models.effects import fit_effects
from ratewright.models.similarity import most_similar_items
from ratewright.sources.tables import read_valid_ratings
from tests.shuffles import measure_shuffle_bytes_per_rating, write_ratings


def test_user_ratings_are_not_shuffled_per_item_block_pair(spark, tmp_path):
    data_dir = write_ratings(tmp_path, n_users=2000, n_items=2000)

    def run_similarity_search(session) -> None:
        ratings_df = read_valid_ratings(session, data_dir)
        most_similar_items(
            fit_effects(ratings_df), ratings_df, block_items=100
        ).collect()

    assert measure_shuffle_bytes_per_rating(spark, run_similarity_search) < 130
