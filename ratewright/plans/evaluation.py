"""Model evaluation jobs: holdout metrics, confidence intervals and error analysis."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

from ratewright.functions.catalogue import release_year
from ratewright.functions.draws import portable_random_order
from ratewright.functions.metrics import rmse
from ratewright.functions.ratings import RATING_SCALE
from ratewright.functions.vectors import sql_double
from ratewright.models.backtest import backtest_by_year
from ratewright.models.effects import (
    FOUR_EFFECTS,
    ITEM_AND_USER,
    PENALTY,
    EffectModel,
    fit_effects,
    fit_variants,
)
from ratewright.models.evaluation import bootstrap_rmse, rmse_by_variant
from ratewright.operators.features import explode_genres
from ratewright.operators.joins import skew_aware_join
from ratewright.operators.ranking import first_k_per_group
from ratewright.operators.sampling import with_stratified_sample
from ratewright.operators.sketches import estimate_quantiles
from ratewright.operators.splits import TEST_SHARE, holdout_split
from ratewright.plans._shared import (
    fit_four_effect_model,
    read_item_features,
    read_test_ratings,
    read_validation_ratings,
)
from ratewright.sources.scratch import materialize, release_scratch_tables
from ratewright.sources.store import Store
from ratewright.sources.tables import read_valid_ratings, read_table


def _evaluate_final_model(model: EffectModel, validation_df: DataFrame) -> DataFrame:
    train_stats_exprs = [
        f"{sql_double(model.mu)} AS mu",
        f"{model.n_rows}L AS train_rows",
    ]
    return rmse_by_variant(model, validation_df).selectExpr(
        *train_stats_exprs, "scored_rows", "rmse"
    )


def final_holdout_rmse(
    spark: SparkSession,
    data_dir: str,
    *,
    penalty: float = PENALTY,
    output: str | None = None,
) -> DataFrame:
    """Fit the final four-effect model on historical ratings and publish its validation RMSE."""
    metrics_df = _evaluate_final_model(
        fit_four_effect_model(spark, data_dir, penalty),
        read_validation_ratings(spark, data_dir),
    )
    return Store(spark, output).publish("final_score", metrics_df)


def reproducible_holdout_rmse(
    spark: SparkSession, data_dir: str, *, holdout_seed: int = 1, split_seed: int = 2
) -> DataFrame:
    """Compute the final validation RMSE from historical ratings only, using splits reproducible in any engine.

    Holds out 10% of the ratings, explodes the rest by genre, and trains on 80% of the exploded rows.
    """
    ratings_df = read_valid_ratings(spark, data_dir).drop("rated_at")
    split_df = holdout_split(
        ratings_df,
        portable_random_order(holdout_seed, "rating_id"),
        catalogue=read_item_features(spark, data_dir),
    )
    split_df = materialize(split_df.drop("band", "drawn"))
    exploded_df = explode_genres(split_df)

    dev_df = with_stratified_sample(
        exploded_df.filter("split = 'dev'"),
        TEST_SHARE,
        portable_random_order(split_seed, "rating_id", "genre_pos"),
    )
    train_df = materialize(
        dev_df.filter("NOT drawn").select("rating_id", "rating", *FOUR_EFFECTS)
    )
    metrics_df = materialize(
        _evaluate_final_model(
            fit_effects(train_df, FOUR_EFFECTS),
            exploded_df.filter("split = 'validation'"),
        )
    )
    release_scratch_tables(split_df, train_df)
    return metrics_df


def split_leakage(spark: SparkSession, data_dir: str, *, seed: int = 2) -> DataFrame:
    """Measure how much data leakage understates the test RMSE when splitting after exploding by genre.

    A test row is flagged as ``leaked`` if the same rating is in the training set under another genre. Only rows
    without leakage reflect performance on unseen ratings.
    """
    ratings_df = read_valid_ratings(spark, data_dir).drop("rated_at")
    enriched_df = materialize(
        skew_aware_join(ratings_df, read_item_features(spark, data_dir), "item_id")
    )
    split_df = with_stratified_sample(
        explode_genres(enriched_df),
        TEST_SHARE,
        portable_random_order(seed, "rating_id", "genre_pos"),
    )
    split_df = materialize(
        split_df.select("rating_id", "rating", *FOUR_EFFECTS, "drawn")
    )
    train_df = split_df.filter("NOT drawn")
    test_df = split_df.filter("drawn")
    train_ids_df = train_df.selectExpr("rating_id", "true AS leaked").distinct()
    predictions_df = fit_effects(train_df, FOUR_EFFECTS).predict(test_df)
    predictions_df = skew_aware_join(
        predictions_df, train_ids_df, "rating_id", null_safe=True, origin=test_df
    ).fillna(False, ["leaked"])
    metrics_df = materialize(
        predictions_df.groupBy("leaked").agg(
            F.count("*").alias("scored_rows"), rmse().alias("rmse")
        )
    )
    release_scratch_tables(enriched_df, split_df)
    return metrics_df


def yearly_backtest(
    spark: SparkSession, data_dir: str, *, penalty: float = PENALTY
) -> DataFrame:
    """Backtest the item and user model, evaluating each year after training on all prior years."""
    return backtest_by_year(read_valid_ratings(spark, data_dir), penalty)


def rmse_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final model's validation RMSE and MAE per genre, along with the global-mean baseline RMSE."""
    model = fit_four_effect_model(spark, data_dir, PENALTY)
    predictions_df = model.predict(read_validation_ratings(spark, data_dir))
    return predictions_df.groupBy("genre").agg(
        F.count("*").alias("scored_rows"),
        rmse().alias("rmse"),
        expr("avg(abs(rating - prediction)) AS mae"),
        rmse(model.prediction(n_effects=0)).alias("baseline_rmse"),
    )


def rmse_by_support(
    spark: SparkSession, data_dir: str, *, penalty: float = PENALTY
) -> DataFrame:
    """Compare test RMSE with and without regularization, binned by the item's and user's training rating counts."""

    def floor_to_power_of_ten(count: str) -> Column:
        return expr(f"bigint(rpad('1', length(string({count})), '0'))")

    model = fit_variants(
        read_valid_ratings(spark, data_dir), ITEM_AND_USER, [0.0, penalty]
    )
    test_with_effects_df = model.join_effects(
        read_test_ratings(spark, data_dir), known_only=True
    )
    support_bins = (
        floor_to_power_of_ten(f"{entity}_id_rows").alias(f"{entity}_support")
        for entity in ("item", "user")
    )
    return test_with_effects_df.groupBy(*support_bins).agg(
        F.count("*").alias("scored_rows"),
        rmse(model.prediction(0)).alias("plain_rmse"),
        rmse(model.prediction(1)).alias("shrunken_rmse"),
    )


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the final model's predictions with actual validation ratings, binned by nearest predicted half star.

    ``clamped_rmse`` is the RMSE after clamping predictions to the rating scale.
    """
    predictions_df = fit_four_effect_model(spark, data_dir, PENALTY).predict(
        read_validation_ratings(spark, data_dir)
    )
    min_rating, max_rating = map(sql_double, RATING_SCALE)
    return predictions_df.groupBy(
        expr("floor(2 * prediction + 0.5D) / 2 AS stars")
    ).agg(
        F.count("*").alias("scored_rows"),
        avg("prediction").alias("mean_prediction"),
        avg("rating").alias("mean_rating"),
        rmse().alias("rmse"),
        rmse(f"least(greatest(prediction, {min_rating}), {max_rating})").alias(
            "clamped_rmse"
        ),
    )


def largest_errors(
    spark: SparkSession, data_dir: str, *, count: int = 100
) -> DataFrame:
    """Return the validation ratings with the largest absolute error, averaging final model predictions over genres."""
    predictions_df = fit_four_effect_model(spark, data_dir, PENALTY).predict(
        read_validation_ratings(spark, data_dir)
    )
    per_rating = predictions_df.groupBy("rating_id", "user_id", "item_id", "rating")
    per_rating = per_rating.agg(avg("prediction").alias("prediction"))
    # Round so that errors differing only by floating-point summation order are treated as ties.
    order_by = [expr("round(abs(rating - prediction), 9)").desc(), "rating_id"]
    return first_k_per_group(per_rating, order_by, count).select(
        "place", *per_rating.columns
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 absolute validation error of the item and user model per release decade."""
    validation_df = read_validation_ratings(spark, data_dir)
    predictions_df = fit_effects(read_valid_ratings(spark, data_dir)).predict(
        validation_df
    )
    decade = (release_year() - release_year() % 10).alias("decade")
    item_decades_df = read_table(spark, data_dir, "movies").select("item_id", decade)
    joined_df = skew_aware_join(
        predictions_df, item_decades_df, "item_id", origin=validation_df
    )
    quantiles_df = estimate_quantiles(
        joined_df,
        ["decade"],
        "abs(rating - prediction)",
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
    )
    return quantiles_df.withColumnRenamed("n_rows", "scored_rows")


def rmse_confidence_interval(
    spark: SparkSession, data_dir: str, *, seed: int = 1
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the validation RMSE of the item and user model."""
    model = fit_effects(read_valid_ratings(spark, data_dir))
    return bootstrap_rmse(
        model.predict(read_validation_ratings(spark, data_dir)), "rating_id", seed
    )
