"""Tests for tables that share a bucket layout and the colocated joins between them."""

import pytest
from pyspark.sql.functions import spark_partition_id

from ratewright.models.stored_training import ROWS_TABLE, USERS_TABLE, staged_residuals
from ratewright.operators.colocation import BucketLayout, colocated_join
from ratewright.plans import fitting
from ratewright.sources.store import Store
from tests.comparing import assert_same_rows
from tests.test_query_plans import get_executed_plan


def test_colocated_join_across_commits_avoids_shuffle_and_hot_key_skew(
    spark, no_broadcasts, tmp_path
):
    df = spark.range(6000).selectExpr("id", "if(id % 3 = 0, 7, id % 500) AS user_id")
    with Store(spark, str(tmp_path)).commit("rows") as commit:
        BucketLayout.plan(df, "user_id").write_rows(commit, "rows", df)

    reopened_store = Store(spark, str(tmp_path))
    table_ref = (reopened_store.find("rows"), "rows")
    users_df = spark.range(400).selectExpr("id AS user_id", "-id AS value")
    with reopened_store.commit("users") as commit:
        BucketLayout.of(*table_ref).write_lookup(commit, "alike", users_df)
        BucketLayout.plan(users_df, "user_id").write_lookup(commit, "unlike", users_df)
    joined_df = colocated_join(table_ref, (commit, "alike"))
    assert "Exchange" not in get_executed_plan(joined_df)
    assert_same_rows(
        joined_df,
        [(user, n, -user if user < 400 else None) for n, user in df.collect()],
    )
    assert (
        max(n for _, n in joined_df.groupBy(spark_partition_id()).count().collect())
        < 1400
    )
    assert not spark.catalog.listTables()
    with pytest.raises(ValueError, match="not divided alike"):
        colocated_join(table_ref, (commit, "unlike"))


def test_stored_ratings_join_user_effects_without_shuffle(
    spark, odd_dir, no_broadcasts, tmp_path
):
    output = str(tmp_path / "Ann's results")
    first_run, second_run = (
        fitting.store_training_residuals(spark, odd_dir, output=output).collect()
        for _ in range(2)
    )
    assert_same_rows(second_run, first_run)
    commit = Store(spark, output).find("training")
    assert "Exchange" not in get_executed_plan(
        colocated_join((commit, ROWS_TABLE), (commit, USERS_TABLE))
    )
    assert "hashpartitioning(user_id" not in get_executed_plan(staged_residuals(commit))
    for user in commit.read("user_id_effects").collect():
        assert sum(
            row.after_user for row in first_run if row.user_id == user.user_id
        ) == pytest.approx(3.75 * user.effect)


def test_stored_ratings_exclude_item_feature_columns(spark, odd_dir, tmp_path):
    fitting.store_training_residuals(spark, odd_dir, output=str(tmp_path))
    stored_df = Store(spark, str(tmp_path)).latest(ROWS_TABLE)
    assert stored_df.columns == ["rating_id", "user_id", "item_id", "rating", "_salt"]
