"""Tests for random forests, proximity, latent factors and blending, using held-out RMSE and brute-force references."""

import numpy as np
import pytest

from ratewright.models.blend import fit_blend
from ratewright.models.effects import ITEM_AND_USER, PENALTY
from ratewright.models.proximity import nearest_neighbours
from ratewright.plans import ensembles
from ratewright.sources.store import Store
from ratewright.sources.tables import literal_table
from tests import sample_tables
from tests.brute_force import Effects, load_ratings_pdf, root_mean_square
from tests.comparing import assert_same_rows, query_rows


@pytest.fixture(scope="module")
def base(medium_dir):
    return Effects(load_ratings_pdf(medium_dir), ITEM_AND_USER, PENALTY).sweep()


@pytest.fixture(scope="module")
def test_rows(medium_dir, base):
    """Return the scorable test ratings with predictions from the item and user effects model."""
    pdf = base.scorable(load_ratings_pdf(medium_dir, "probe_ratings"))
    return pdf.assign(base_prediction=base.predict(pdf))


def validate_predictions(result_df, test_rows):
    """Assert the result has the scorable rows and one finite prediction per user-item pair; return it in pandas."""
    pdf = result_df.toPandas()
    input_pdf = pdf.drop(columns="prediction")
    assert_same_rows(
        input_pdf.itertuples(index=False),
        test_rows[input_pdf.columns].itertuples(index=False),
    )
    assert np.isfinite(pdf.prediction).all()
    assert pdf.groupby(["user_id", "item_id"]).prediction.nunique().max() == 1
    return pdf


def brute_force_nearest_neighbour(rows) -> list[tuple]:
    ids, leaves = map(
        np.array, zip(*sorted((row.rating_id, row.leaves) for row in rows), strict=True)
    )
    proximities = (leaves[:, None] == leaves[None, :]).mean(axis=2)
    np.fill_diagonal(proximities, 0)
    neighbour_ids = [
        int(ids[row.argmax()]) if row.any() else None for row in proximities
    ]
    return list(zip(ids.tolist(), neighbour_ids, proximities.max(axis=1), strict=True))


def test_forest_rmse_by_depth_is_compared_with_mean_baseline(
    spark, medium_dir, base, test_rows
):
    scores = ensembles.forest_predict_rmse(spark, medium_dir).collect()
    baseline = root_mean_square(test_rows.rating - base.mu)
    assert_same_rows(
        [row[:3] for row in scores],
        [(depth, len(test_rows), baseline) for depth in (2, 4, 8)],
    )
    assert all(row.rmse <= 1.02 * baseline for row in scores)
    [best_rmse] = [row.rmse for row in scores if row.is_best]
    assert best_rmse == min(row.rmse for row in scores) < baseline


def test_forest_fits_step_function_and_ranks_its_feature_highest(spark, tmp_path):
    ratings = [
        (n, n * 7919 % 101, 2**40 + n % 50, 1.0 if n % 50 < 20 else 4.5, None)
        for n in range(3000)
    ]
    data_dir = sample_tables.write(
        tmp_path, ratings=ratings, probe_ratings=ratings[:200]
    )
    first, second = sorted(ensembles.forest_importance(spark, data_dir).collect())
    assert (first.feature, second.feature) == ("item_id", "user_id")
    assert (
        first.importance > 0.9
        and first.importance + second.importance == pytest.approx(1)
    )
    pdf = ensembles.forest_fit(spark, data_dir).toPandas()
    assert root_mean_square(pdf.rating - pdf.prediction) < 0.5


def test_node_stats_and_out_of_bag_predictions_match_bootstrap_samples(
    spark, small_dir, tmp_path
):
    pdf = ensembles.forest_out_of_bag(spark, small_dir, output=str(tmp_path)).toPandas()
    node_rows = ensembles.forest_error_reduction(
        spark, small_dir, output=str(tmp_path)
    ).collect()
    nodes = {(node.tree_no - 1, node.path): node for node in node_rows}
    draws = np.stack(pdf.draws)
    leaves = np.stack(pdf.leaves)
    ratings = pdf.rating.to_numpy()
    assert (draws == 0).mean(axis=0) == pytest.approx(
        1 / np.e, abs=3 / np.sqrt(len(pdf))
    )
    predictions = np.zeros(draws.shape)
    reductions = {"item_id": 0.0, "user_id": 0.0}

    def check_subtree(tree: int, path: str, mask: np.ndarray) -> float:
        node = nodes.pop((tree, path))
        weights = draws[:, tree] * mask
        assert (node.n_draws, node.mean_rating) == (
            weights.sum(),
            pytest.approx(np.average(ratings, weights=weights)),
        )
        node_sse = weights @ (ratings - node.mean_rating) ** 2
        if node.feature is None:
            assert (
                node[4:] == (None,) * 4
                and (mask == (leaves[:, tree] == leaves[mask.argmax(), tree])).all()
            )
            predictions[mask, tree] = node.mean_rating
        else:
            left = pdf[node.feature].to_numpy() <= node.threshold
            child_sse = check_subtree(tree, f"{path}L", mask & left) + check_subtree(
                tree, f"{path}R", mask & ~left
            )
            assert node.reduction == pytest.approx(node_sse - child_sse)
            reductions[node.feature] += node.reduction / 20
        return node_sse

    for tree in range(20):
        check_subtree(tree, "", np.ones(len(pdf), bool))
    assert not nodes
    expected = np.ma.masked_array(predictions, draws > 0).mean(axis=1)
    assert pdf.oob_prediction.to_numpy() == pytest.approx(
        expected.filled(np.nan), nan_ok=True
    )

    store = Store(spark, str(tmp_path))
    oob_rmse = root_mean_square(ratings - expected)
    assert oob_rmse < ratings.std()
    assert_same_rows(
        store.latest("out_of_bag_score"), [(int(expected.count()), oob_rmse)]
    )
    assert_same_rows(store.latest("feature_reductions"), reductions.items())
    assert_same_rows(
        {(node.feature, node.feature_reduction) for node in node_rows if node.feature},
        reductions.items(),
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_forest_neighbours_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = ensembles.forest_proximity(spark, data_dir).collect()
    expected_keys = query_rows(
        data_dir, "SELECT rating_id, user_id, item_id FROM audit_ratings"
    )
    assert_same_rows([row[:3] for row in rows], expected_keys)
    assert {len(row.leaves) for row in rows} == {20}
    assert_same_rows(
        [(row.rating_id, row.neighbour_id, row.proximity) for row in rows],
        brute_force_nearest_neighbour(rows),
    )


def test_neighbours_among_arbitrary_leaves_match_brute_force(spark, no_broadcasts):
    leaves = [
        *np.random.default_rng(5).integers(0, [3, 3, 9, 20, 40], (200, 5)).tolist(),
        *[[1] * 5] * 100,
        [99] * 5,
    ]
    df = literal_table(
        spark, enumerate(leaves, -50), "rating_id bigint, leaves array<int>"
    )
    assert_same_rows(
        nearest_neighbours(df, "rating_id").drop("leaves"),
        brute_force_nearest_neighbour(df.collect()),
    )


def test_forest_on_effects_has_rmse_close_to_effects_model(
    spark, medium_dir, test_rows
):
    pdf = validate_predictions(
        ensembles.forest_on_effects(spark, medium_dir), test_rows
    )
    assert pdf.prediction.between(0, 5).all()
    assert root_mean_square(pdf.rating - pdf.prediction) < 1.05 * root_mean_square(
        pdf.rating - pdf.base_prediction
    )


def test_latent_factors_improve_on_effects_model(
    spark, medium_dir, test_rows, either_join
):
    pdf = validate_predictions(
        ensembles.residual_factor_model(spark, medium_dir), test_rows
    )
    assert root_mean_square(pdf.rating - pdf.prediction) < 0.95 * root_mean_square(
        pdf.rating - pdf.base_prediction
    )


@pytest.fixture(scope="module")
def hot_pair_dir(medium_dir, tmp_path_factory) -> str:
    """Write a skewed copy of the generated ratings, with every third rating reassigned to one user-item pair."""
    skewed_keys_sql = (
        "if(rating_id % 3 = 0, 2000000000, user_id), if(rating_id % 3 = 0, 1, item_id)"
    )
    tables = {
        name: query_rows(
            medium_dir,
            f"SELECT rating_id, {skewed_keys_sql}, rating, rated_at FROM {name}",
        )
        for name in ("ratings", "probe_ratings")
    }
    return sample_tables.write(tmp_path_factory.mktemp("hot_pair"), **tables)


def test_forest_is_robust_to_hot_user_item_pair(spark, hot_pair_dir, base):
    pdf = ensembles.forest_fit(spark, hot_pair_dir).toPandas()
    assert root_mean_square(pdf.rating - pdf.prediction) < root_mean_square(
        pdf.rating - base.mu
    )


def test_latent_factors_are_robust_to_hot_user_item_pair(spark, hot_pair_dir):
    pdf = ensembles.residual_factor_model(spark, hot_pair_dir).toPandas()
    assert root_mean_square(pdf.rating - pdf.prediction) < 0.98 * root_mean_square(
        pdf.rating - pdf.base_prediction
    )


def test_blend_matches_least_squares_fit_on_test_ratings(
    spark, medium_dir, base, test_rows
):
    pdf = ensembles.blend_models(spark, medium_dir).toPandas()
    is_test = pdf.source == "probe_ratings"
    columns = ["rating_id", "rating", "base_prediction"]
    assert_same_rows(
        pdf[is_test][columns].itertuples(index=False),
        test_rows[columns].itertuples(index=False),
    )
    validation_pdf = base.scorable(load_ratings_pdf(medium_dir, "audit_ratings"))
    assert sorted(pdf[~is_test].rating_id) == sorted(validation_pdf.rating_id)

    design_matrix = pdf[["base_prediction", "forest_prediction"]].assign(intercept=1.0)
    weights, *_ = np.linalg.lstsq(design_matrix[is_test], pdf.rating[is_test])
    assert pdf.prediction.to_numpy() == pytest.approx(design_matrix @ weights, abs=1e-9)


def test_blend_handles_constant_and_collinear_predictions(spark):
    df = spark.range(10).selectExpr(
        "id / 3 AS first", "id / 3 AS copy", "3.3D AS constant", "1 + id / 5 AS rating"
    )
    blended_df = df.select(fit_blend(df, ["first", "copy", "constant"]))
    assert_same_rows(blended_df, df.select("rating"))


@pytest.mark.parametrize(
    "job",
    [
        ensembles.forest_fit,
        ensembles.forest_proximity,
        ensembles.forest_out_of_bag,
        ensembles.forest_error_reduction,
        ensembles.forest_on_effects,
        ensembles.residual_factor_model,
        ensembles.blend_models,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_empty_input_selects_no_best_depth(spark, empty_dir):
    expected = [(depth, 0, None, None, False) for depth in (2, 4, 8)]
    assert_same_rows(ensembles.forest_predict_rmse(spark, empty_dir), expected)
