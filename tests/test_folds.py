"""Tests that cross-validation errors match those from fitting each fold separately."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from ratewright.models.tuning import cross_validate
from ratewright.sources.tables import read_valid_ratings
from tests.brute_force import Effects, load_ratings_pdf
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("keys", [("item_id", "user_id"), ("user_id", "item_id")])
def test_cross_validation_matches_per_fold_fits_with_hot_users_across_groups(
    spark, small_dir, monkeypatch, keys
):
    monkeypatch.setattr("ratewright.models.folds.GROUP_ROWS", 500)
    pdf, expected = load_ratings_pdf(small_dir), []
    folds = [pdf[pdf.rating_id % 2 == fold] for fold in range(2)]
    for penalty in (0.0, 2.5):
        rmses = [
            Effects(train, keys, penalty).sweep().rmse(test)
            for train, test in (folds, folds[::-1])
        ]
        expected.append((penalty, float(np.mean(rmses)), min(rmses), max(rmses)))
    actual = cross_validate(
        read_valid_ratings(spark, small_dir), col("rating_id") % 2, 2, keys, (0.0, 2.5)
    )
    assert_same_rows(actual, expected)
