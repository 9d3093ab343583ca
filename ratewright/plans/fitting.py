"""Jobs that fit effect models on historical ratings, save them and refresh them incrementally."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from ratewright.functions.times import epoch_seconds
from ratewright.models.effects import (
    FOUR_EFFECTS,
    ITEM_AND_USER,
    PENALTY,
    EffectModel,
    fit_effects,
    fit_variants,
)
from ratewright.models.joint import fit_jointly
from ratewright.models.saved import (
    PAIR_TOTALS,
    effect_listing,
    load_model,
    refresh_model,
    save_model,
    start_model,
)
from ratewright.models.stored_training import staged_residuals, write_training
from ratewright.models.terms import term_name
from ratewright.operators.unions import union_labelled
from ratewright.plans._shared import read_item_features
from ratewright.sources.store import Store
from ratewright.sources.tables import read_valid_ratings, read_table


def _union_id_effects(model: EffectModel, *effect_aliases: str) -> DataFrame:
    """Union the item and user effects, with one column per model variant, named by ``effect_aliases``."""
    effects_by_term = {
        term_name(term.key): term.table.selectExpr(
            f"{term.key} AS key_id",
            f"{term.key}_rows AS n_rows",
            *(
                f"{effect} AS {alias}"
                for effect, alias in zip(term.effects, effect_aliases, strict=True)
            ),
        )
        for term in model.terms
    }
    return union_labelled("term", **effects_by_term)


def fit_regularized_effects(
    spark: SparkSession,
    data_dir: str,
    *,
    penalty: float = PENALTY,
    keys: Sequence[str] = FOUR_EFFECTS,
    output: str | None = None,
) -> DataFrame:
    """Fit regularized effects for ``keys`` in order, save the model, and return the reloaded model's effects."""
    store = Store(spark, output)
    save_model(
        store,
        fit_effects(
            read_valid_ratings(spark, data_dir),
            keys,
            penalty,
            read_item_features(spark, data_dir),
        ),
    )
    return effect_listing(load_model(store))


def store_training_residuals(
    spark: SparkSession,
    data_dir: str,
    *,
    penalty: float = PENALTY,
    output: str | None = None,
) -> DataFrame:
    """Save the model with its training ratings, bucketed by user, and publish each row's residual after each effect.

    The ``residuals`` table is computed from the stored tables and can serve as the target for a downstream model.
    """
    store = Store(spark, output)
    features_df = read_item_features(spark, data_dir)
    ratings_df = read_valid_ratings(spark, data_dir).drop("rated_at")
    with store.commit("training") as commit:
        write_training(
            commit,
            fit_effects(ratings_df, FOUR_EFFECTS, penalty, features_df),
            ratings_df,
            features_df,
        )
    residual_cols = (f"after_{term_name(key)}" for key in FOUR_EFFECTS)
    residuals_df = staged_residuals(commit).select(
        "rating_id", "genre_pos", "user_id", "item_id", "rating", *residual_cols
    )
    return store.publish("residuals", residuals_df)


def effect_shrinkage(
    spark: SparkSession, data_dir: str, *, penalty: float = PENALTY
) -> DataFrame:
    """Compare the unregularized and regularized effect of each item and user to show the impact of the penalty."""
    model = fit_variants(
        read_valid_ratings(spark, data_dir), ITEM_AND_USER, [0.0, penalty]
    )
    return _union_id_effects(model, "plain_effect", "shrunken_effect")


def backfit_effects(
    spark: SparkSession, data_dir: str, *, penalty: float = PENALTY
) -> DataFrame:
    """Fit the item and user effects jointly until convergence, so the result is independent of fitting order."""
    return _union_id_effects(
        fit_jointly(read_valid_ratings(spark, data_dir).drop("rated_at"), penalty),
        "effect",
    )


def refresh_effects(
    spark: SparkSession, data_dir: str, *, batches: int = 2, output: str | None = None
) -> DataFrame:
    """Refresh the saved model from the feed in ``batches`` equal arrival-time intervals, and return its effects."""
    store = Store(spark, output)
    features_df = read_item_features(spark, data_dir)
    if not store.holds(PAIR_TOTALS):
        start_model(
            store,
            read_valid_ratings(spark, data_dir),
            FOUR_EFFECTS,
            PENALTY,
            features_df,
        )

    feed_df = read_table(spark, data_dir, "rating_feed")
    arrival_ts = epoch_seconds(col("received_at"))
    min_ts, max_ts = feed_df.agg(F.min(arrival_ts), F.max(arrival_ts)).first()
    if min_ts is not None:
        batch_id_col = floor((arrival_ts - min_ts) / (max_ts - min_ts + 1) * batches)
        for batch_id in range(batches):
            refresh_model(store, feed_df.filter(batch_id_col == batch_id), features_df)
    return effect_listing(load_model(store))
