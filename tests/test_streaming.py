"""Tests that streaming results are independent of micro-batch boundaries and of where a job fails and restarts."""

import random
import re
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ratewright.operators.merges import CurrentCatalogue
from ratewright.plans.loading import merge_movie_updates
from ratewright.sources.keyed import KeyedTable
from ratewright.sources.store import Store
from ratewright.sources.tables import SCHEMAS, literal_table
from ratewright.streaming import (
    aggregates,
    aggregates_sql,
    catalogue,
    ingest,
    ingest_sql,
    scoring,
    scoring_sql,
)
from ratewright.streaming.catalogue_sql import STREAM_CATALOGUE_AS_OF_SQL
from tests import sample_tables
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.stopping import fail_after_commit, fail_before_commit

STREAMING_CASES = [
    (ingest.stream_ingest_feed, "rating_feed", ingest_sql.STREAM_INGEST_FEED_SQL),
    (
        aggregates.stream_genre_daily,
        "rating_feed",
        aggregates_sql.STREAM_GENRE_DAILY_SQL,
    ),
    (
        aggregates.stream_item_effects,
        "rating_feed",
        aggregates_sql.STREAM_ITEM_EFFECTS_SQL,
    ),
    (
        aggregates.stream_current_item_means,
        "rating_feed",
        aggregates_sql.STREAM_CURRENT_ITEM_MEANS_SQL,
    ),
    (scoring.stream_daily_rmse, "rating_feed", scoring_sql.STREAM_DAILY_RMSE_SQL),
    (scoring.stream_cold_keys, "rating_feed", scoring_sql.STREAM_COLD_KEYS_SQL),
    (
        scoring.stream_score_requests,
        "score_requests",
        scoring_sql.STREAM_SCORE_REQUESTS_SQL,
    ),
]


def run_with_injected_failures(
    spark, job, stream_names: str, data_dir: Path, expected_initial_count: int = 0
):
    """Stream shuffled edge-case rows in three files per table, failing the job once before and once after a commit."""
    tables = sample_tables.make_edge_case_tables()
    stream_tables = {name: tables.pop(name) for name in stream_names.split()}
    for name, static_rows in tables.items():
        pq.write_table(
            sample_tables.to_arrow_table(name, static_rows),
            data_dir / f"{name}.parquet",
        )
    for name, rows in stream_tables.items():
        random.Random(6).shuffle(rows)
        (data_dir / f"{name}.parquet").mkdir()

    def run_job(new_part: int | None = None):
        if new_part is not None:
            for name, rows in stream_tables.items():
                part = sample_tables.to_arrow_table(name, rows[new_part::3])
                pq.write_table(
                    part, data_dir / f"{name}.parquet" / f"part-{new_part}.parquet"
                )
        return job(spark, str(data_dir), output=str(data_dir / "output"))

    assert run_job().count() == expected_initial_count
    with fail_before_commit():
        run_job(new_part=0)
    assert not run_job().isEmpty()
    with fail_after_commit():
        run_job(new_part=1)
    return run_job(new_part=2)


@pytest.mark.parametrize(
    ("job", "streamed", "sql"),
    STREAMING_CASES,
    ids=[job.__name__ for job, _, _ in STREAMING_CASES],
)
def test_events_are_processed_exactly_once(
    spark, odd_dir, tmp_path, job, streamed, sql
):
    assert_matches_sql(
        run_with_injected_failures(spark, job, streamed, tmp_path), odd_dir, sql
    )


def test_archives_are_ingested_exactly_once(spark, odd_dir, tmp_path):
    manifest_df = run_with_injected_failures(
        spark, ingest.stream_archive_ingest, "rating_archives", tmp_path
    )
    assert_same_rows(manifest_df, ingest.stream_archive_ingest(spark, odd_dir))


def test_streaming_catalogue_matches_batch_merge(spark, odd_dir, tmp_path):
    n_movies = len(sample_tables.make_edge_case_tables()["movies"])
    streamed_df = run_with_injected_failures(
        spark, catalogue.stream_movie_updates, "movie_updates", tmp_path, n_movies
    )
    assert_same_rows(streamed_df, merge_movie_updates(spark, odd_dir))
    assert_same_rows(
        CurrentCatalogue(Store(spark, str(tmp_path / "output"))).read(), streamed_df
    )


def test_as_of_join_is_independent_of_arrival_order(spark, odd_dir, tmp_path):
    joined_df = run_with_injected_failures(
        spark, catalogue.stream_catalogue_as_of, "rating_feed movie_updates", tmp_path
    )
    assert_matches_sql(joined_df, odd_dir, STREAM_CATALOGUE_AS_OF_SQL)


def write_input_file(
    data_dir: Path, table_name: str, part_index: int, rows: list[tuple]
) -> None:
    (data_dir / f"{table_name}.parquet").mkdir(exist_ok=True)
    pq.write_table(
        sample_tables.to_arrow_table(table_name, rows),
        data_dir / f"{table_name}.parquet" / f"part-{part_index}.parquet",
    )


def test_late_update_rewrites_only_affected_events(spark, tmp_path):
    def timestamp_at(seconds: int) -> datetime:
        return datetime(2025, 1, 1) + timedelta(seconds=seconds)

    output = str(tmp_path / "output")
    write_input_file(tmp_path, "movies", 0, [(7, "First", "A")])
    write_input_file(
        tmp_path,
        "rating_feed",
        0,
        [
            (second, 1, 7, 3.0, None, timestamp_at(second))
            for second in (9, 10, 500, 900)
        ],
    )
    write_input_file(
        tmp_path, "movie_updates", 0, [(1, 7, "Gone", "B", True, timestamp_at(600))]
    )
    catalogue.stream_catalogue_as_of(spark, str(tmp_path), output=output)
    write_input_file(
        tmp_path,
        "movie_updates",
        1,
        [
            (3, 7, "Third", None, False, timestamp_at(10)),
            (2, 7, "Second", "C", False, timestamp_at(10)),
        ],
    )
    assert_same_rows(
        catalogue.stream_catalogue_as_of(spark, str(tmp_path), output=output).select(
            "event_id", "title", "status"
        ),
        [
            (9, "First", "original"),
            (10, "Third", "updated"),
            (500, "Third", "updated"),
            (900, None, "withdrawn"),
        ],
    )
    assert_same_rows(
        Store(spark, output).latest("events_as_of").select("event_id"), [(10,), (500,)]
    )


def test_affected_events_scan_pushes_down_bucket_and_day_filters(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    update_time = datetime(1970, 1, 11)
    events_table = KeyedTable(store, "events", catalogue._JOINED_KEY)
    for event_id, item_id in enumerate([7, 7, 8]):
        event_rows = [
            (
                event_id,
                1,
                item_id,
                3.0,
                None,
                update_time + timedelta(days=event_id - 1),
            )
        ]
        with store.commit("events") as commit:
            event_df = literal_table(spark, event_rows, SCHEMAS["rating_feed"])
            events_table.upsert(
                commit,
                event_df.selectExpr("*", catalogue._BUCKET_EXPR, catalogue._DAY_EXPR),
            )
    update_df = literal_table(
        spark, [(1, 7, None, None, True, update_time)], SCHEMAS["movie_updates"]
    )
    affected_df = catalogue._find_affected_events(update_df, events_table.read())
    assert [row.event_id for row in affected_df.collect()] == [1]
    plan = spark._jvm.PythonSQLUtils.explainString(
        affected_df._jdf.queryExecution(), "formatted"
    )
    pushed_filters = re.findall(r"PushedFilters: (.*)\nReadSchema: .*event_id", plan)
    assert {
        "EqualTo(bucket" in filters and "GreaterThanOrEqual(day,10)" in filters
        for filters in pushed_filters
    } == {True}


def test_batch_upserts_only_changed_items_but_updates_all_effects(spark, tmp_path):
    output = str(tmp_path / "output")
    for part_index, ratings in enumerate([{1: 5.0, 2: 3.0}, {2: 1.0}]):
        events = [
            (
                10 * part_index + item_id,
                1,
                item_id,
                rating,
                None,
                sample_tables.START_TIME,
            )
            for item_id, rating in ratings.items()
        ]
        write_input_file(tmp_path, "rating_feed", part_index, events)
        effects_df = aggregates.stream_item_effects(
            spark, str(tmp_path), penalty=1.0, output=output
        )
    assert_same_rows(effects_df, [(1, 1, 5.0, 1.0), (2, 2, 2.0, -2 / 3)])
    assert_same_rows(Store(spark, output).latest("item_sums").select("item_id"), [(2,)])


def test_missing_feed_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="rating_feed"):
        aggregates.stream_item_effects(spark, str(tmp_path))
