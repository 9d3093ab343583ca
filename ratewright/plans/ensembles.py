"""Jobs for the models that go beyond additive effects: random forests, latent factors and blends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    lit,
    map_from_arrays,
    struct,
)

from ratewright.functions.metrics import rmse
from ratewright.functions.vectors import sql_double
from ratewright.models.blend import fit_blend
from ratewright.models.effects import fit_effects
from ratewright.models.factors import fit_factors
from ratewright.models.forest import (
    FOREST_LABEL,
    ID_FEATURES,
    fit_forest,
    fit_forest_into,
)
from ratewright.models.proximity import nearest_neighbours
from ratewright.models.trees import MAX_DEPTH, TREES, ForestSettings
from ratewright.models.tuning import mark_best
from ratewright.operators.splits import KnownKeys
from ratewright.operators.unions import union_labelled
from ratewright.plans._shared import read_test_ratings
from ratewright.session import run_concurrently
from ratewright.sources.scratch import materialize
from ratewright.sources.store import Store
from ratewright.sources.tables import literal_table, read_valid_ratings, read_table


def _read_test_without_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_test_ratings(spark, data_dir).drop("rated_at")


def _downcast_leaf_ids(df: DataFrame) -> DataFrame:
    """Cast leaf ids to 32-bit integers, which is sufficient up to a tree depth of 30."""
    return df.withColumn("leaves", col("leaves").cast("array<int>"))


def forest_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = 1,
    output: str | None = None,
) -> DataFrame:
    """Fit a forest on the user and item ids of all ratings, save it, and predict with the saved model.

    Only test ratings with a known user and item are scored.
    """
    train_df = read_valid_ratings(spark, data_dir)
    settings = ForestSettings(trees, max_depth, seed)
    with Store(spark, output).commit(FOREST_LABEL) as commit:
        saved_forest, known_keys = run_concurrently(
            spark,
            lambda: fit_forest_into(commit, train_df, settings),
            lambda: KnownKeys.of(train_df),
        )
    return saved_forest.predict(
        known_keys.keep(_read_test_without_timestamp(spark, data_dir))
    )


def forest_predict_rmse(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = TREES,
    depths: Sequence[int] = (2, 4, 8),
    seed: int = 1,
) -> DataFrame:
    """Compare the test RMSE of one forest pruned to several depths against the global mean baseline."""
    train_df = read_valid_ratings(spark, data_dir)
    forest, known_keys, [mean_rating] = run_concurrently(
        spark,
        lambda: fit_forest(
            train_df, ID_FEATURES, ForestSettings(trees, max(depths), seed)
        ),
        lambda: KnownKeys.of(train_df),
        train_df.agg(avg("rating")).first,
    )
    scored_df = known_keys.keep(_read_test_without_timestamp(spark, data_dir))
    for depth in depths:
        scored_df = forest.pruned(depth).predict(scored_df, f"depth_{depth}")
    rmse_by_depth = (
        struct(lit(depth).alias("max_depth"), rmse(f"depth_{depth}").alias("rmse"))
        for depth in depths
    )
    metrics_df = scored_df.agg(
        count("*").alias("scored_rows"),
        rmse(sql_double(mean_rating)).alias("baseline_rmse"),
        array(*rmse_by_depth).alias("by_depth"),
    )
    depth_metrics_df = metrics_df.select("*", inline("by_depth")).select(
        "max_depth", "scored_rows", "baseline_rmse", "rmse"
    )
    return mark_best(depth_metrics_df, "max_depth")


def forest_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = 1,
) -> DataFrame:
    """Fit a forest on all ratings and rank its features by importance.

    Importance is a feature's share of the total error reduction, or null if the forest reduces no error.
    """
    settings = ForestSettings(trees, max_depth, seed)
    importances = fit_forest(
        read_valid_ratings(spark, data_dir), ID_FEATURES, settings
    ).importances()
    ranked_features = enumerate(
        sorted(importances, key=lambda feature: -(importances[feature] or 0)), 1
    )
    rows = [(rank, feature, importances[feature]) for rank, feature in ranked_features]
    return literal_table(spark, rows, "place int, feature string, importance double")


def forest_error_reduction(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = 1,
    output: str | None = None,
) -> DataFrame:
    """Fit a forest on all ratings and list every node with the squared error reduction of its split.

    A node's ``path`` has an L or an R for each ancestor split. ``feature_reduction`` is the total reduction from all
    splits on that feature, averaged over the trees. Both features' values are stored as ``feature_reductions``.
    """
    forest = fit_forest(
        read_valid_ratings(spark, data_dir),
        ID_FEATURES,
        ForestSettings(trees, max_depth, seed),
    )
    reductions = forest.reductions()
    reductions_df = literal_table(
        spark, reductions.items(), "feature string, feature_reduction double"
    )
    Store(spark, output).publish("feature_reductions", reductions_df)
    feature_reduction = map_from_arrays(
        lit(list(reductions)), lit(list(reductions.values()))
    )[col("feature")]
    output_cols = {
        "threshold": col("threshold").cast("double"),
        "feature_reduction": feature_reduction,
    }
    return forest.listing().withColumns(output_cols).drop("node_no")


def forest_out_of_bag(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = 1,
    output: str | None = None,
) -> DataFrame:
    """Validate the forest without a holdout set, predicting each rating with the trees that did not sample it.

    The predictions are stored as ``out_of_bag``, and their overall RMSE as ``out_of_bag_score``.
    """
    train_df = read_valid_ratings(spark, data_dir).drop("rated_at")
    forest = fit_forest(train_df, ID_FEATURES, ForestSettings(trees, max_depth, seed))
    with Store(spark, output).commit("out_of_bag") as commit:
        oob_df = commit.write(
            "out_of_bag", _downcast_leaf_ids(forest.out_of_bag(train_df))
        )
        scored_df = oob_df.filter("oob_prediction IS NOT NULL")
        metrics_df = scored_df.agg(
            count("*").alias("scored_rows"), rmse("oob_prediction").alias("rmse")
        )
        commit.write("out_of_bag_score", metrics_df)
    return oob_df


def forest_proximity(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = 1,
) -> DataFrame:
    """Find each validation rating's nearest neighbour: the one that shares its leaf in the most trees."""
    validation_df = read_table(spark, data_dir, "audit_ratings").select(
        "rating_id", "user_id", "item_id"
    )
    forest = fit_forest(
        read_valid_ratings(spark, data_dir),
        ID_FEATURES,
        ForestSettings(trees, max_depth, seed),
    )
    return nearest_neighbours(
        _downcast_leaf_ids(forest.with_leaves(validation_df)), "rating_id"
    )


def forest_on_effects(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = 1,
) -> DataFrame:
    """Predict the test ratings with a forest trained on item and user effects and counts instead of raw ids."""
    train_df = read_valid_ratings(spark, data_dir)
    test_df = _read_test_without_timestamp(spark, data_dir)
    effect_model = fit_effects(train_df)
    features = {
        f"{term.key}_value": expr(term.effects[0]) for term in effect_model.terms
    }
    features |= {
        f"{term.key}_count": col(f"{term.key}_rows") for term in effect_model.terms
    }

    def with_effect_features(df: DataFrame) -> DataFrame:
        return (
            effect_model.predict(df)
            .withColumnRenamed("prediction", "base_prediction")
            .withColumns(features)
        )

    forest = fit_forest(
        with_effect_features(train_df),
        list(features),
        ForestSettings(trees, max_depth, seed),
        ["rating_id"],
    )
    return forest.predict(with_effect_features(test_df)).select(
        *test_df.columns, "base_prediction", "prediction"
    )


def residual_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit latent factors to the residuals of the item and user effects, and predict the test ratings with both."""
    train_df = read_valid_ratings(spark, data_dir)
    return fit_factors(train_df, fit_effects(train_df)).predict(
        _read_test_without_timestamp(spark, data_dir)
    )


def blend_models(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = 1,
) -> DataFrame:
    """Blend the effect model and the forest with weights fitted on the test set; predict both test and validation."""
    train_df = read_valid_ratings(spark, data_dir)
    settings = ForestSettings(trees, max_depth, seed)
    effect_model, forest = run_concurrently(
        spark,
        lambda: fit_effects(train_df),
        lambda: fit_forest(train_df, ID_FEATURES, settings),
    )
    holdout_dfs = {
        name: read_valid_ratings(spark, data_dir, name)
        for name in ("probe_ratings", "audit_ratings")
    }
    predictions_df = effect_model.predict(
        union_labelled("source", **holdout_dfs)
    ).withColumnRenamed("prediction", "base_prediction")

    prediction_cols = ["base_prediction", "forest_prediction"]
    predictions_df = materialize(
        forest.predict(predictions_df, "forest_prediction").select(
            "source", "rating_id", "rating", *prediction_cols
        )
    )
    return predictions_df.withColumn(
        "prediction",
        fit_blend(predictions_df.filter("source = 'probe_ratings'"), prediction_cols),
    )
