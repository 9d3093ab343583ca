"""Streaming jobs that incrementally maintain aggregate tables over the rating feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ratewright.functions.vectors import sql_double
from ratewright.models.effects import PENALTY, rating_totals, summed
from ratewright.operators.features import join_and_explode_genres
from ratewright.operators.unions import union_all
from ratewright.sources.keyed import KeyedTable
from ratewright.sources.scratch import materialize_with_metrics, release_scratch_tables
from ratewright.sources.store import Commit, Store
from ratewright.sources.tables import read_table
from ratewright.streaming._feeds import read_valid_event_stream
from ratewright.streaming.sinks import run_available_now, upsert_rows

_ITEM_SUMS_TABLE = "item_sums"


def stream_genre_daily(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute the rating count and mean per genre and day. Late events are assigned to their ``rated_at`` date."""
    movies = read_table(spark, data_dir, "movies")
    static_feed = read_table(spark, data_dir, "rating_feed")
    genre_ratings = join_and_explode_genres(
        read_valid_event_stream(spark, data_dir), movies, origin=static_feed
    )
    genre_ratings = genre_ratings.groupBy(expr("date(rated_at) AS rated_on"), "genre")
    daily_stats = genre_ratings.agg(
        expr("count(*) AS n_ratings"), expr("avg(rating) AS mean_rating")
    )
    return upsert_rows(
        daily_stats, Store(spark, output), "genre_daily", ["rated_on", "genre"]
    )


def stream_item_effects(
    spark: SparkSession,
    data_dir: str,
    *,
    penalty: float = PENALTY,
    output: str | None = None,
) -> DataFrame:
    """Maintain each item's rating count, mean and regularized effect from the rating feed.

    Any new rating shifts the global mean and therefore every effect. Each micro-batch writes only the global totals
    and the sums for the items it contains; :func:`current_item_effects` derives the effects at read time.
    """
    store = Store(spark, output)
    run_available_now(
        read_valid_event_stream(spark, data_dir),
        store,
        _ITEM_SUMS_TABLE,
        "append",
        partial(_update_item_sums, store),
    )
    return current_item_effects(store, penalty)


def current_item_effects(store: Store, penalty: float = PENALTY) -> DataFrame:
    """Return the result of :func:`stream_item_effects` as of the latest committed micro-batch."""
    n, total = _get_global_totals(store)
    effect_expr = f"(total - n * {sql_double(total / max(n, 1))}) / (n + {sql_double(penalty)}) AS effect"
    items = KeyedTable(store, _ITEM_SUMS_TABLE, ["item_id"]).read()
    return items.selectExpr(
        "item_id", "n AS n_ratings", "total / n AS mean_rating", effect_expr
    )


def _get_global_totals(store: Store) -> tuple[int, float]:
    latest_commit = next(store.newest_first(_ITEM_SUMS_TABLE), None)
    return (
        (latest_commit.details["n"], latest_commit.details["total"])
        if latest_commit
        else (0, 0.0)
    )


def _update_item_sums(store: Store, commit: Commit, batch: DataFrame) -> None:
    batch_sums, metrics = materialize_with_metrics(
        rating_totals(batch, ["item_id"]), n=F.sum("n"), total=F.sum("total")
    )
    KeyedTable(store, _ITEM_SUMS_TABLE, ["item_id"]).merge(
        batch_sums, partial(summed, keys=["item_id"]), commit
    )
    n, total = _get_global_totals(store)
    commit.details.update(
        n=n + (metrics["n"] or 0), total=total + (metrics["total"] or 0)
    )
    release_scratch_tables(batch_sums)


def stream_current_item_means(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain each item's mean rating, using only the latest rating from each user."""
    by_user_item = read_valid_event_stream(spark, data_dir).groupBy(
        "user_id", "item_id"
    )
    latest_rating = expr("max(struct(rated_at, event_id, rating)).rating AS rating")
    latest_df = by_user_item.agg(latest_rating, expr("count(*) AS n_events"))

    store = Store(spark, output)
    pairs = KeyedTable(store, "latest_ratings", ["user_id", "item_id"])
    items = KeyedTable(store, "current_item_means", ["item_id"])
    run_available_now(
        latest_df,
        store,
        "current_item_means",
        "update",
        partial(_write_current_means, pairs, items),
    )
    return items.read().select("item_id", "n_users", "mean_rating", "n_replaced")


def _write_current_means(
    pairs: KeyedTable, items: KeyedTable, commit: Commit, batch: DataFrame
) -> None:
    """Update item totals by adding the new values of changed user-item pairs and retracting their previous values."""

    def compute_deltas(df: DataFrame, sign: str) -> DataFrame:
        delta_exprs = [
            f"{sign}1L AS n_users",
            f"{sign}rating AS total",
            f"{sign}(n_events - 1) AS n_replaced",
        ]
        return df.selectExpr("item_id", *delta_exprs)

    changed_pairs = pairs.upsert(commit, batch)
    dfs = [compute_deltas(changed_pairs, "+")]
    if pairs.exists():
        dfs += [
            compute_deltas(pairs.matching(changed_pairs), "-"),
            items.matching(changed_pairs),
        ]
    sum_exprs = (F.sum(name).alias(name) for name in ("n_users", "total", "n_replaced"))
    totals = union_all(*dfs).groupBy("item_id").agg(*sum_exprs)
    items.upsert(commit, totals.withColumn("mean_rating", expr("total / n_users")))
