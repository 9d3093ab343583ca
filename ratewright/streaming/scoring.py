"""Streaming jobs for model serving and monitoring. Models are fitted on historical ratings before the first run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from ratewright.functions.metrics import rmse
from ratewright.models.effects import (
    FOUR_EFFECTS,
    ITEM_AND_USER,
    EffectModel,
    fit_effects,
)
from ratewright.models.saved import load_model, save_model
from ratewright.operators.features import item_features
from ratewright.operators.splits import KnownKeys
from ratewright.sources.store import Store
from ratewright.sources.tables import read_valid_ratings, read_table
from ratewright.streaming._feeds import read_request_stream, read_valid_event_stream
from ratewright.streaming.sinks import append_rows, upsert_rows


def _load_or_fit_model(
    store: Store,
    label: str,
    train_df: DataFrame,
    keys: Sequence[str],
    features: DataFrame | None = None,
) -> EffectModel:
    """Load the saved model, fitting and saving it on the first run so a resumed stream scores with the same model."""
    if store.find(label) is None:
        save_model(store, fit_effects(train_df, keys, features=features), label)
    return load_model(store, features, label)


def stream_score_requests(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Score each prediction request exactly once using item and user effects. Unseen IDs have an effect of 0."""
    store = Store(spark, output)
    model = _load_or_fit_model(
        store, "answers_model", read_valid_ratings(spark, data_dir), ITEM_AND_USER
    )
    static_requests = read_table(spark, data_dir, "score_requests")
    predictions = model.predict(
        read_request_stream(spark, data_dir), known_only=False, origin=static_requests
    ).selectExpr(
        "request_id",
        "user_id",
        "item_id",
        "user_id_rows IS NOT NULL AS user_known",
        "item_id_rows IS NOT NULL AS item_known",
        "prediction",
    )
    return append_rows(predictions, store, "answers")


def stream_daily_rmse(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Monitor the final model's daily RMSE on the rating feed to detect when it needs retraining."""
    store = Store(spark, output)
    features = item_features(read_table(spark, data_dir, "movies"))
    model = _load_or_fit_model(
        store,
        "daily_rmse_model",
        read_valid_ratings(spark, data_dir),
        FOUR_EFFECTS,
        features,
    )
    predictions = model.predict(
        read_valid_event_stream(spark, data_dir),
        origin=read_table(spark, data_dir, "rating_feed"),
    )
    by_day = predictions.groupBy(expr("date(received_at) AS received_on"))
    daily_metrics = by_day.agg(count("*").alias("scored_rows"), rmse().alias("rmse"))
    return upsert_rows(daily_metrics, store, "daily_rmse", ["received_on"])


def stream_cold_keys(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Track cold-start users and items: those in the rating feed but absent from the historical training data."""
    known_keys = KnownKeys.of(read_valid_ratings(spark, data_dir))
    events = known_keys.flag(
        read_valid_event_stream(spark, data_dir),
        origin=read_table(spark, data_dir, "rating_feed"),
    )
    keys = events.selectExpr(
        "received_at",
        "stack(2, 'user', user_id, user_known, 'item', item_id, item_known) AS (term, key_id, known)",
    )
    cold_keys = (
        keys.filter("NOT known")
        .groupBy("term", "key_id")
        .agg(
            expr("count(*) AS n_events"),
            expr("min(received_at) AS first_received_at"),
            expr("max(received_at) AS last_received_at"),
        )
    )
    return upsert_rows(cold_keys, Store(spark, output), "cold_keys", ["term", "key_id"])
