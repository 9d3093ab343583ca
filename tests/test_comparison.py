"""Tests for the shuffle volume of model comparison, excluding the cost of fitting the effects."""

from ratewright.models.effects import ITEM_AND_USER, fit_variants
from ratewright.models.evaluation import rmse_by_variant
from ratewright.models.tuning import PENALTY_GRID
from ratewright.sources.tables import read_valid_ratings, read_table
from tests.shuffles import measure_shuffle_bytes_per_rating, write_ratings


def test_scoring_one_variant_does_not_shuffle_effects_of_other_variants(
    spark, tmp_path
):
    data_dir = write_ratings(tmp_path, n_users=5000)
    fit_outputs = []

    def fit(session):
        fit_outputs.append(
            fit_variants(
                read_valid_ratings(session, data_dir), ITEM_AND_USER, PENALTY_GRID
            )
        )
        fit_outputs.append(read_valid_ratings(session, data_dir, "probe_ratings"))

    measure_shuffle_bytes_per_rating(spark, fit)
    model, test_df = fit_outputs
    all_variants_bytes = measure_shuffle_bytes_per_rating(
        spark, lambda _: rmse_by_variant(model, test_df).collect()
    )
    assert (
        measure_shuffle_bytes_per_rating(
            spark, lambda _: rmse_by_variant(model.variant(3), test_df).collect()
        )
        < 0.25 * all_variants_bytes
    )
