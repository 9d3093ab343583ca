"""Tests for query plan properties that affect performance at scale."""

import re

import pytest

from ratewright.functions.draws import fast_random_order
from ratewright.operators.joins import IterativeLookup, skew_aware_join
from ratewright.operators.sampling import with_stratified_sample
from ratewright.operators.splits import TEST_SHARE
from ratewright.plans import evaluation, exploration
from ratewright.sources.tables import read_valid_ratings, read_table
from ratewright.sources.text import parse_rating_lines


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )


def test_lookup_table_is_broadcast_only_within_threshold(spark, odd_dir, request):
    ratings_df = read_valid_ratings(spark, odd_dir)
    movies_df = read_table(spark, odd_dir, "movies")
    assert "BroadcastHashJoin" in get_executed_plan(
        skew_aware_join(ratings_df, movies_df, "item_id")
    )
    request.getfixturevalue("no_broadcasts")
    assert "Broadcast" not in get_executed_plan(
        skew_aware_join(ratings_df, movies_df, "item_id")
    )


def test_iterative_lookup_shuffles_input_once_and_unpersists_it(
    spark, odd_dir, no_broadcasts
):
    movies_df = read_table(spark, odd_dir, "movies")
    with IterativeLookup(read_valid_ratings(spark, odd_dir)) as lookup:
        lookup.join(movies_df, "item_id").collect()
        second_join_plan = get_executed_plan(lookup.join(movies_df, "item_id"))
    assert second_join_plan.count("ENSURE_REQUIREMENTS") == 1
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_stratified_sample_does_not_shuffle(spark, small_dir):
    sampled_df = with_stratified_sample(
        read_valid_ratings(spark, small_dir),
        TEST_SHARE,
        fast_random_order(1, "test", "rating_id"),
    )
    assert "Exchange" not in get_executed_plan(sampled_df)


def test_chart_query_prunes_columns_and_pushes_down_filter(spark, small_dir):
    plan = get_executed_plan(exploration.rating_by_year(spark, small_dir))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "item_id:bigint,rating:double",
        "item_id:bigint,title:string",
    }
    assert "GreaterThanOrEqual(rating,0.0)" in plan


def test_filtering_parsed_lines_evaluates_split_once(spark, small_dir):
    valid_df = parse_rating_lines(read_table(spark, small_dir, "rating_lines")).filter(
        "reason IS NULL"
    )
    assert get_executed_plan(valid_df).count("split(") == 1


def test_top_k_limit_is_applied_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(exploration.top_k_with_ties(spark, small_dir)),
    )
    assert "TakeOrderedAndProject" in get_executed_plan(
        evaluation.largest_errors(spark, small_dir)
    )


def test_leakage_check_avoids_window_over_all_rows(spark, odd_dir, monkeypatch):
    plans = []
    real_materialize = evaluation.materialize

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return real_materialize(df)

    monkeypatch.setattr(evaluation, "materialize", materialize_spy)
    assert {
        row.leaked for row in evaluation.split_leakage(spark, odd_dir).collect()
    } == {False, True}
    assert not any("windowspecdefinition(rating_id" in plan for plan in plans)
