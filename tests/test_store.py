"""Tests for table storage: atomic commits, upserts and scratch tables."""

import threading
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from ratewright.sources import keyed, scratch
from ratewright.sources.keyed import KeyedTable
from ratewright.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
    new_scratch_path,
)
from ratewright.sources.store import Store
from ratewright.sources.tables import literal_table
from tests.comparing import assert_same_rows
from tests.stopping import fail_before_commit


def test_uncommitted_writes_are_not_visible(spark, tmp_path):
    Store(spark, str(tmp_path)).publish("numbers", spark.range(2))
    with fail_before_commit():
        Store(spark, str(tmp_path)).publish("numbers", spark.range(10, 20))
    assert_same_rows(Store(spark, str(tmp_path)).latest("numbers"), [(0,), (1,)])

    Store(spark, str(tmp_path)).publish("numbers", spark.range(5, 6))
    assert_same_rows(Store(spark, str(tmp_path)).latest("numbers"), [(5,)])
    assert_same_rows(
        Store(spark, str(tmp_path)).appended("numbers"), [(0,), (1,), (5,)]
    )


def test_publish_does_not_modify_unrelated_files(spark, tmp_path):
    (tmp_path / "numbers").write_text("someone else's file")
    Store(spark, str(tmp_path)).publish("numbers", spark.range(1))
    assert (tmp_path / "numbers").read_text() == "someone else's file"


def test_partitioned_table_preserves_column_order_even_when_empty(spark):
    df = literal_table(spark, [("dev", 1), ("validation", 2)], "split string, n bigint")
    store = Store(spark)
    assert_same_rows(store.publish("sets", df, partition_by="split"), df)
    empty_df = store.publish("sets", df.limit(0), partition_by="split")
    assert (empty_df.columns, empty_df.count()) == (["split", "n"], 0)


def test_latest_does_not_read_older_commit_markers(spark, tmp_path):
    for num_rows in (1, 2):
        Store(spark, str(tmp_path)).publish("numbers", spark.range(num_rows))
    # Deliberately corrupt the older commit marker so that parsing it would fail.
    (tmp_path / "000001-numbers" / "_COMMITTED").write_text("{")
    assert Store(spark, str(tmp_path)).latest("numbers").count() == 2


def test_missing_table_error_includes_table_name(spark):
    with pytest.raises(LookupError, match="'absent'"):
        Store(spark).latest("absent")


def test_upserts_match_dict_updates_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "UPSERTS_PER_SNAPSHOT", 2)
    expected = {}
    for version, keys in enumerate(
        [["a", None, "b"], ["a"], [None, "a", "c"], ["d"], [], [None, "b"]]
    ):
        store = Store(spark, str(tmp_path))
        table = KeyedTable(store, "versions", ["key"])
        expected |= dict.fromkeys(keys, version)
        with store.commit("change") as commit:
            table.upsert(
                commit,
                literal_table(
                    spark, [(key, version) for key in keys], "key string, version int"
                ),
            )
        assert_same_rows(table.read(), expected.items())
    assert store.holds("versions_snapshot")


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_metrics_are_computed_from_table_when_observation_times_out(spark, monkeypatch):
    assert materialize_with_metrics(spark.range(4), total=F.sum("id"))[1] == {
        "total": 6
    }
    original_observe = type(spark.range(0)).observe

    def observe_unexecuted_plan(df, *args):
        original_observe(df, *args)
        return df

    monkeypatch.setattr(scratch, "OBSERVATION_WAIT_SECONDS", 0.01)
    monkeypatch.setattr(type(spark.range(0)), "observe", observe_unexecuted_plan)
    initial_thread_count = threading.active_count()
    assert materialize_with_metrics(spark.range(4), total=F.sum("id"))[1] == {
        "total": 6
    }
    assert threading.active_count() <= initial_thread_count


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    scratch_df = materialize(spark.range(3))
    published_df = Store(spark, str(tmp_path)).publish("numbers", spark.range(3))
    release_scratch_tables(scratch_df, published_df, scratch_df)
    assert not any(
        Path(urlparse(file).path).exists() for file in scratch_df.inputFiles()
    )
    assert published_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context))
