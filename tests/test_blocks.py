"""Tests for block-partitioned lookups: join correctness and shuffle volume during model fitting."""

import pytest
from ratewright.models.effects import FOUR_EFFECTS, fit_effects
from ratewright.models.joint import fit_jointly
from ratewright.operators.blocks import BlockPartitionedLookup
from ratewright.plans import evaluation
from ratewright.plans._shared import read_item_features
from ratewright.sources.tables import read_valid_ratings
from tests.comparing import assert_same_rows
from tests.shuffles import measure_shuffle_bytes_per_rating, write_ratings


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_ratings(tmp_path_factory.mktemp("ratings"))


def test_block_join_distributes_hot_key_pair_and_matches_regular_join(
    spark, no_broadcasts
):
    key_exprs = (
        "if(id % 2 = 0, 3, nullif(id % 97, 5)) AS user_id",
        "if(id % 2 = 0, 4, nullif(id % 31, 6)) AS item_id",
    )
    df = spark.range(3000).selectExpr("id", *key_exprs)
    users_df = spark.range(90).selectExpr("int(id) AS user_id", "id * 2 AS of_user")
    items_df = spark.range(2, 40).selectExpr("id AS item_id", "id * 3 AS of_item")
    expected_df = df.join(users_df, "user_id").join(items_df, "item_id")
    with BlockPartitionedLookup(df, "user_id", "item_id", ["id"]) as blocks:
        joined = (
            blocks.join(user_id=users_df, item_id=items_df)
            .select(*expected_df.columns, "_block")
            .collect()
        )
    assert_same_rows([row[:-1] for row in joined], expected_df)
    assert (
        len({row[-1] for row in joined if row.user_id == 3})
        == spark.sparkContext.defaultParallelism
    )
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_joint_fit_shuffles_few_partial_sums_per_key(spark, data_dir):
    assert (
        measure_shuffle_bytes_per_rating(
            spark,
            lambda session: fit_jointly(
                read_valid_ratings(session, data_dir), tolerance=0.1
            ),
        )
        < 20
    )


def test_four_effects_fit_shuffles_ratings_once(spark, data_dir):
    def fit(session) -> None:
        fit_effects(
            read_valid_ratings(session, data_dir),
            FOUR_EFFECTS,
            features=read_item_features(session, data_dir),
        )

    assert measure_shuffle_bytes_per_rating(spark, fit) < 17


def test_backtest_shuffles_ratings_once(spark, data_dir):
    assert (
        measure_shuffle_bytes_per_rating(
            spark, lambda session: evaluation.yearly_backtest(session, data_dir)
        )
        < 20
    )
