"""Streaming jobs that incrementally ingest new input into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ratewright.functions.ratings import rating_status
from ratewright.operators.joins import skew_aware_join
from ratewright.operators.unions import union_all
from ratewright.sources.archives import (
    RATINGS_MEMBER,
    extract_member_lines,
    summarize_members,
    unpack,
)
from ratewright.sources.store import Commit, Store
from ratewright.sources.tables import read_table, stream_table
from ratewright.sources.text import RATING_COLUMNS, parse_rating_lines
from ratewright.streaming._feeds import read_event_stream
from ratewright.streaming.sinks import cached, run_available_now


def stream_ingest_feed(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate feed events, enrich them with title and genres, and append to the ratings or quarantine table."""
    movies = read_table(spark, data_dir, "movies")
    static_feed = read_table(spark, data_dir, "rating_feed")
    events = skew_aware_join(
        read_event_stream(spark, data_dir).drop("received_at"),
        movies,
        "item_id",
        origin=static_feed,
    )
    store = Store(spark, output)
    run_available_now(
        events.withColumn("status", rating_status()),
        store,
        "feed",
        "append",
        _write_events,
    )
    return union_all(store.appended("feed_ratings"), store.appended("feed_quarantine"))


def _write_events(commit: Commit, batch: DataFrame) -> None:
    with cached(batch) as events:
        commit.write("feed_ratings", events.filter("status = 'ok'"))
        commit.write("feed_quarantine", events.filter("status != 'ok'"))


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Extract zipped exports as they arrive, append their valid ratings exactly once, and return the manifest."""
    unpacked = unpack(
        stream_table(spark, data_dir, "rating_archives"), [RATINGS_MEMBER]
    )
    store = Store(spark, output)
    run_available_now(unpacked, store, "archives", "append", _write_archives)
    return store.appended("archive_manifest")


def _write_archives(commit: Commit, batch: DataFrame) -> None:
    with cached(batch) as unpacked:
        valid_df = parse_rating_lines(extract_member_lines(unpacked)).filter(
            "reason IS NULL"
        )
        ratings = commit.write(
            "archive_ratings", valid_df.select("archive_id", "line_no", *RATING_COLUMNS)
        )
        load_stats = ratings.groupBy("archive_id").agg(
            expr("count(*) AS loaded"), expr("avg(rating) AS mean_rating")
        )
        manifest = (
            summarize_members(unpacked)
            .join(load_stats, "archive_id", "left")
            .fillna(0, ["n_lines", "loaded"])
        )
        readable_expr = "status IN ('ok', 'empty') AS readable"
        rejected_expr = "n_lines - loaded AS rejected"
        commit.write(
            "archive_manifest",
            manifest.selectExpr(
                "archive_id", readable_expr, "loaded", rejected_expr, "mean_rating"
            ),
        )
