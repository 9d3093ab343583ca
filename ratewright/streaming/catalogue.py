"""Streaming jobs that process the catalogue's change feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr

from ratewright.operators.as_of import join_version_as_of
from ratewright.operators.joins import skew_aware_join
from ratewright.operators.merges import CurrentCatalogue
from ratewright.operators.unions import union_all
from ratewright.sources.keyed import KeyedTable
from ratewright.sources.scratch import (
    materialize,
    materialize_partitions,
    materialize_with_metrics,
    release_scratch_tables,
)
from ratewright.sources.store import Commit, Store
from ratewright.sources.tables import read_table, stream_table
from ratewright.streaming.sinks import run_available_now

_EVENT_COLUMNS = ("event_id", "user_id", "item_id", "rating", "received_at")
# Ordering columns for an item's updates. The update that sorts highest takes precedence.
_VERSION_COLUMNS = ("changed_at", "update_id", "withdrawn", "title", "genres")
_HISTORY_TABLE = "catalogue_history"
_EVENTS_AS_OF_TABLE = "events_as_of"
# Both tables are sorted by item bucket on write, and the events table then by day. Including these columns in the keys
# enables predicate pushdown, so a micro-batch can use file statistics to skip unaffected data.
_BUCKET_EXPR = "int(pmod(xxhash64(item_id), 4096)) AS bucket"
_DAY_EXPR = "unix_date(date(received_at)) AS day"
_HISTORY_KEY = ("bucket", "update_id")
_JOINED_KEY = ("bucket", "day", "event_id")


def stream_movie_updates(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge streamed inserts, updates and withdrawals into the stored catalogue, regardless of arrival order.

    Other jobs can read it at any time through :class:`~ratewright.operators.merges.CurrentCatalogue`. The stream
    is stateless because applying an update is idempotent.
    """
    store = Store(spark, output)
    catalogue = CurrentCatalogue(store)
    catalogue.start_from(read_table(spark, data_dir, "movies"))
    updates = stream_table(spark, data_dir, "movie_updates")
    run_available_now(
        updates,
        store,
        "movie_updates",
        "append",
        lambda commit, batch: catalogue.merge(batch, commit),
    )
    return catalogue.read()


def stream_catalogue_as_of(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Enrich each rating event with its movie's title and genres as of ``received_at``.

    ``update_id`` identifies the latest update at that time, and ``status`` is ``updated`` or ``withdrawn``. With no
    such update, ``status`` is ``original``, or ``unknown`` if the item is not in the catalogue. A late-arriving update
    rewrites only the stored events it applies to.
    """
    events = stream_table(spark, data_dir, "rating_feed").selectExpr(
        *_EVENT_COLUMNS, "0 AS is_update"
    )
    updates = stream_table(spark, data_dir, "movie_updates").selectExpr(
        "*", "1 AS is_update"
    )
    store = Store(spark, output)
    write_batch = partial(
        _write_as_of_join, store, read_table(spark, data_dir, "movies")
    )
    run_available_now(
        union_all(events, updates), store, _EVENTS_AS_OF_TABLE, "append", write_batch
    )
    return (
        KeyedTable(store, _EVENTS_AS_OF_TABLE, _JOINED_KEY).read().drop("bucket", "day")
    )


def _write_as_of_join(
    store: Store, movies: DataFrame, commit: Commit, batch: DataFrame
) -> None:
    events_table = KeyedTable(store, _EVENTS_AS_OF_TABLE, _JOINED_KEY)
    history_table = KeyedTable(store, _HISTORY_TABLE, _HISTORY_KEY)
    events, updates = materialize_partitions(batch.distinct(), "is_update", [0, 1])
    history = history_table.upsert(
        commit,
        _range_partition_and_sort(
            updates.selectExpr("item_id", *_VERSION_COLUMNS, _BUCKET_EXPR), _HISTORY_KEY
        ),
    )
    history = (
        union_all(history_table.read(), history) if history_table.exists() else history
    )

    pending = events.selectExpr(
        *_EVENT_COLUMNS, "false AS stored", "bigint(NULL) AS update_id"
    )
    if events_table.exists() and not updates.isEmpty():
        affected = _find_affected_events(updates, events_table.read()).join(
            events.select("event_id"), "event_id", "left_anti"
        )
        pending = materialize(
            union_all(
                pending,
                affected.selectExpr(*_EVENT_COLUMNS, "true AS stored", "update_id"),
            )
        )

    items = pending.selectExpr("item_id", _BUCKET_EXPR).distinct()
    items, metrics = materialize_with_metrics(items, buckets=collect_set("bucket"))
    history = skew_aware_join(
        history.filter(col("bucket").isin(metrics["buckets"])),
        items,
        "item_id",
        "left_semi",
    )
    versions = history.selectExpr(
        "item_id",
        "changed_at AS since",
        f"struct({', '.join(_VERSION_COLUMNS)}) AS version",
    )
    versioned = join_version_as_of(pending, versions, "item_id", "received_at")
    changed = versioned.filter("NOT (stored AND update_id <=> version.update_id)")
    originals = movies.selectExpr("item_id", "struct(title, genres) AS original")
    enriched = materialize(
        _resolve_catalogue_columns(
            skew_aware_join(changed, originals, "item_id", origin=pending)
        )
    )
    events_table.upsert(
        commit,
        _range_partition_and_sort(
            enriched.selectExpr("*", _BUCKET_EXPR, _DAY_EXPR), _JOINED_KEY
        ),
    )
    release_scratch_tables(events, pending, items, enriched)


def _range_partition_and_sort(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    return df.repartitionByRange(*key).sortWithinPartitions(*key)


def _find_affected_events(updates: DataFrame, events: DataFrame) -> DataFrame:
    """Return the stored events received at or after their item's earliest change in ``updates``."""
    earliest_changes, metrics = materialize_with_metrics(
        updates.groupBy("item_id")
        .agg(F.min("changed_at").alias("earliest"))
        .selectExpr("*", _BUCKET_EXPR),
        buckets=collect_set("bucket"),
        day=expr("unix_date(date(min(earliest)))"),
    )
    candidates = events.filter(
        col("bucket").isin(metrics["buckets"]) & (col("day") >= metrics["day"])
    )
    return skew_aware_join(
        candidates, earliest_changes.drop("bucket"), "item_id", "inner"
    ).filter("received_at >= earliest")


def _resolve_catalogue_columns(events: DataFrame) -> DataFrame:
    return events.selectExpr(
        *_EVENT_COLUMNS,
        "version.update_id",
        *(
            f"CASE WHEN version IS NULL THEN original.{name} WHEN NOT version.withdrawn THEN version.{name} END {name}"
            for name in ("title", "genres")
        ),
        """CASE WHEN version.withdrawn THEN 'withdrawn' WHEN version IS NOT NULL THEN 'updated'
                WHEN original IS NOT NULL THEN 'original' ELSE 'unknown' END AS status""",
    )
