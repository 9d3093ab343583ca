"""Tests for fitting, tuning, saving and applying effect models."""

import math

import numpy as np
import pytest

from ratewright.models import backtest
from ratewright.models.effects import ITEM_AND_USER, PENALTY, fit_effects
from ratewright.models.evaluation import rmse_by_variant
from ratewright.models.joint import fit_jointly
from ratewright.models.recommend import recommend
from ratewright.models.tuning import PENALTY_GRID, mark_best, penalty_grid
from ratewright.plans import evaluation, evaluation_sql, fitting
from ratewright.plans._shared import read_item_features
from ratewright.sources.scratch import materialize
from ratewright.sources.tables import literal_table, read_valid_ratings, read_table
from tests import sample_tables
from tests.brute_force import Effects, load_genre_ratings_pdf, load_ratings_pdf
from tests.comparing import assert_matches_sql, assert_same_rows

# Expected effects for the worked example at penalties 0 and 1, computed by hand as exact fractions.
EXPECTED_EFFECTS = {
    ("mu", None): (7 / 2, 7 / 2),
    ("item", "10"): (1.0, 4 / 5),
    ("item", "20"): (-1 / 4, -1 / 6),
    ("item", "30"): (-7 / 4, -7 / 6),
    ("user", "1"): (1 / 4, 4 / 15),
    ("user", "2"): (-1 / 4, -7 / 30),
    ("user", "3"): (0.0, -2 / 9),
    ("genre", "A"): (1 / 16, -31 / 450),
    ("genre", "B"): (-1 / 16, 7 / 225),
    ("year", "1995"): (-1 / 48, 241 / 3150),
    ("year", "2001"): (1 / 16, -43 / 225),
}
EXPECTED_STAGE_RMSES = (
    [0.661438, 0.530330, 0.433013, 0.419263, 0.391977],
    [0.661438, 0.282351, 0.089581, 0.086738, 0.166110],
)


def add_rating_ids(ratings):
    return [(rating_id, *rating, None) for rating_id, rating in enumerate(ratings)]


@pytest.mark.parametrize(
    "keys",
    [
        ["user_id", "item_id", "release_year", "genre"],
        ["genre", "release_year", "user_id", "item_id"],
        ["item_id", "genre", "user_id", "release_year"],
        ["item_id", "user_id", "release_year"],
        ["item_id", "genre"],
        ["user_id", "genre"],
    ],
    ids="-".join,
)
def test_fit_matches_brute_force_for_any_key_order(spark, odd_dir, keys):
    model = fit_effects(
        read_valid_ratings(spark, odd_dir),
        keys,
        2.0,
        read_item_features(spark, odd_dir),
    )
    train_pdf = load_genre_ratings_pdf(odd_dir)
    expected = Effects(train_pdf, keys, 2.0).sweep().rmse(train_pdf)
    assert_same_rows(
        rmse_by_variant(model, read_valid_ratings(spark, odd_dir)),
        [(0, len(train_pdf), expected)],
    )


@pytest.mark.parametrize(
    ("keys", "penalty"),
    [
        (ITEM_AND_USER, -1),
        (ITEM_AND_USER, math.nan),
        ([], 1),
        (["item_id", "item_id"], 1),
    ],
)
def test_rejects_invalid_keys_or_penalty(spark, odd_dir, keys, penalty):
    with pytest.raises(ValueError):
        fit_effects(read_valid_ratings(spark, odd_dir), keys, penalty)


def test_penalty_grid_includes_endpoint():
    assert penalty_grid(0, 0.3, 0.1) == pytest.approx((0, 0.1, 0.2, 0.3))
    assert (len(PENALTY_GRID), PENALTY_GRID[15], PENALTY_GRID[-1]) == (41, 3.75, 10)


def test_mark_best_breaks_ties_by_smallest_parameter(spark):
    scores_df = literal_table(
        spark,
        [(3.0, 0.5), (0.0, None), (2.0, 0.5), (1.0, 0.6)],
        "lam double, rmse double",
    )
    assert_same_rows(mark_best(scores_df, "lam").where("is_best"), [(2.0, 0.5, True)])


def test_joint_fit_converges_with_skewed_user_item_pair(
    spark, small_dir, tmp_path, either_join
):
    ratings = list(
        load_ratings_pdf(small_dir).drop(columns="rating_id").itertuples(index=False)
    )
    data_dir = sample_tables.write(
        tmp_path, ratings=add_rating_ids([*ratings, *[(*ratings[0][:2], 0.5)] * 2200])
    )
    result_pdf = fitting.backfit_effects(spark, data_dir).toPandas()

    model = Effects(load_ratings_pdf(data_dir), ITEM_AND_USER, PENALTY)
    terms = {
        f"{term}_id": pdf.set_index("key_id").sort_index()
        for term, pdf in result_pdf.groupby("term")
    }
    model.effects = {key: pdf.effect for key, pdf in terms.items()}
    for key, pdf in terms.items():
        assert pdf.n_rows.to_dict() == model.train[key].value_counts().to_dict()
        assert (model.best_effect(key) - pdf.effect).abs().max() < 0.001


def test_joint_fit_raises_when_not_converged(spark, odd_dir):
    with pytest.raises(RuntimeError, match="after 1 steps"):
        fit_jointly(read_valid_ratings(spark, odd_dir), tolerance=1e-12, most_steps=1)


def test_backtest_matches_reference_sql_when_years_are_batched(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(backtest, "YEARS_PER_FIT", 3)
    assert_matches_sql(
        evaluation.yearly_backtest(spark, odd_dir),
        odd_dir,
        evaluation_sql.YEARLY_BACKTEST_SQL,
    )


@pytest.mark.parametrize("k", [10, 70])
def test_recommend_returns_top_k_unrated_items(spark, k):
    rng = np.random.default_rng(4)
    rated_fractions = [1, 0.99, 0.9, 0.5, 0.02]
    rated_items = {
        user: np.flatnonzero(rng.random(300) < fraction)
        for user, fraction in enumerate(rated_fractions)
    }
    rated_items |= {5: range(128), 6: range(64, 300), 7: [0, 0, 0]}
    rows = [
        (user, int(item), 5 - int(item) // 32 / 2)
        for user, items in rated_items.items()
        for item in items
    ]
    ratings_df = literal_table(
        spark, rows, "user_id bigint, item_id bigint, rating double"
    )

    reference = Effects(ratings_df.toPandas(), ITEM_AND_USER, 0.0).sweep()
    items = sorted(
        reference.effects["item_id"].items(),
        key=lambda item: (-round(item[1], 12), item[0]),
    )
    expected = [
        (user, rank, item, float(reference.mu + effect + user_effect))
        for user, user_effect in reference.effects["user_id"].items()
        for rank, (item, effect) in enumerate(
            [entry for entry in items if entry[0] not in rated_items[user]][:k], 1
        )
    ]
    assert_same_rows(
        recommend(fit_effects(ratings_df, penalty=0), ratings_df, k), expected
    )


def test_predictions_within_tie_tolerance_are_ordered_by_item_id(spark):
    rating_by_item = {
        10: 4.0000000000004,
        20: 4.0000000000006,
        30: 4.0000000000030,
        5: 3.9999999999980,
    }
    rows = [(1, item, rating) for item, rating in rating_by_item.items()] + [
        (2, 99, 1.0)
    ]
    ratings_df = literal_table(
        spark, rows, "user_id bigint, item_id bigint, rating double"
    )
    result_df = (
        recommend(fit_effects(ratings_df, penalty=0), ratings_df)
        .where("user_id = 2")
        .orderBy("place")
    )
    assert [row.item_id for row in result_df.collect()] == [30, 10, 20, 5]
