"""Tests for the core operators against brute-force references, on data with hot keys, ties and nulls."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, spark_partition_id
from ratewright.functions.times import epoch_seconds, from_epoch_seconds
from ratewright.operators.charts import activity_histogram
from ratewright.operators.features import parse_catalogue
from ratewright.operators.joins import skew_aware_join, null_safe_anti_join
from ratewright.operators.profile import missing_check, profile_columns
from ratewright.operators.quantiles import compute_distributions, median_by_key
from ratewright.operators.ranking import top_k_per_group, with_row_number
from ratewright.operators.salting import SaltingPlan, plan_salting
from ratewright.plans.exploration import user_rating_stats
from ratewright.sources.tables import literal_table
from tests import sample_tables
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    ("title", "year", "rest"),
    [
        ("Alpha (1995)", 1995, "Alpha "),
        ("Beta (Alt) (2001)", 2001, "Beta (Alt) "),
        ("2001: Gamma (1968)", 1968, "2001: Gamma "),
        ("Delta /1987/", 1987, "Delta "),
        ("(0042)", 42, ""),
        *(
            (title, None, title)
            for title in [
                "No Year",
                "Eta (95)",
                "Zeta (1995) ",
                "A (1995)\n",
                "(１９９５)",
                "",
                None,
            ]
        ),
    ],
)
def test_parse_catalogue_extracts_year_from_title(spark, title, year, rest):
    movies_df = literal_table(spark, [(title, "A||A")], "title string, genres string")
    assert_same_rows(parse_catalogue(movies_df), [(rest, year, ["A", "", "A"])])


def test_epoch_seconds_round_trip_in_dst_gap(spark):
    timestamps_df = spark.range(1_520_735_400, 1_520_735_401).select(
        from_epoch_seconds(col("id")).alias("at")
    )
    round_trip_df = timestamps_df.select("at", epoch_seconds(col("at")))
    assert_same_rows(round_trip_df, [(datetime(2018, 3, 11, 2, 30), 1_520_735_400.0)])


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_matches_plain_join(spark, no_broadcasts, how, null_safe):
    df = spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 500 END AS key"
    )
    lookup_rows = [
        (7, "hot"),
        (7, "hot again"),
        (None, "null"),
        *((key, "cold") for key in range(8, 300)),
    ]
    lookup_df = literal_table(spark, lookup_rows, "key int, label string")
    salted_df = skew_aware_join(df, lookup_df, "key", how, null_safe=null_safe)
    plain_df = df.join(
        lookup_df,
        df.key.eqNullSafe(lookup_df.key) if null_safe else df.key == lookup_df.key,
        how,
    )
    assert_same_rows(salted_df, plain_df.drop(lookup_df.key))


def test_salted_join_spreads_hot_key_across_partitions(
    spark, no_broadcasts, no_coalescing
):
    df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = skew_aware_join(
        df, spark.range(90_000).selectExpr("id AS key", "-id AS value"), "key"
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 2 * statistics.mean(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_spreads_high_fanout_key_across_partitions(
    spark, no_broadcasts, no_coalescing, how
):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 2, 1, nullif(id, 4)) AS key")
    lookup_df = spark.range(4000).selectExpr(
        "id AS line", "if(id % 3 = 0, 0, if(id < 3000, id, NULL)) AS key"
    )
    rows = (
        skew_aware_join(df, lookup_df, "key", how, unique=False)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert_same_rows(
        [row[:3] for row in rows],
        df.join(lookup_df, "key", how).select("id", "key", "line"),
    )
    assert len({row.task for row in rows if row.key == 0}) > 3


def test_rows_without_id_column_are_salted_by_input_partition(spark):
    df = spark.range(30_000, numPartitions=12).selectExpr(
        "0L AS key", "id / 7 AS value"
    )
    assert plan_salting(df, "key").salt(df).select("_salt").distinct().count() > 5


def test_median_refinement_salts_hot_user(spark, no_broadcasts, tmp_path, monkeypatch):
    ratings = [(i, 1, i % 7, i / 4000, None) for i in range(20_001)]
    salted_dfs, real_salt = [], SaltingPlan.salt
    monkeypatch.setattr(
        SaltingPlan,
        "salt",
        lambda *args: salted_dfs.append(real_salt(*args)) or real_salt(*args),
    )
    assert (
        user_rating_stats(spark, sample_tables.write(tmp_path, ratings=ratings))
        .first()
        .median_rating
        == 2.5
    )
    assert (
        min(
            df.select("_salt").distinct().count()
            for df in salted_dfs
            if "value" in df.columns
        )
        > 20
    )


def test_anti_join_distinguishes_null_from_nan_and_keeps_duplicates(spark):
    schema = "user_id bigint, rating double"
    left_df = literal_table(
        spark,
        [(1, None), (1, math.nan), (2, None), (2, None), (None, 0.0), (3, 1.0)],
        schema,
    )
    right_df = literal_table(
        spark, [(1, None), (1, math.nan), (2, math.nan), (None, -0.0)], schema
    )
    assert_same_rows(
        null_safe_anti_join(left_df, right_df), [(2, None), (2, None), (3, 1.0)]
    )


def test_row_numbers_are_consecutive_across_partitions(spark, no_coalescing):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", None, str(rng.randrange(50))]), rng.random())
        for _ in range(3000)
    ]
    group_counts, expected = Counter(), []
    for group, value in sorted(rows, key=lambda row: -row[1]):
        group_counts[group] += 1
        expected.append((group, value, group_counts[group]))
    df = literal_table(spark, rows, "name string, value double")
    assert_same_rows(with_row_number(df, [desc("value")], by=["name"]), expected)


def test_top_k_keeps_ties(spark):
    counts_df = literal_table(spark, [(5,), (4,), (4,), (1,)], "n bigint")
    assert_same_rows(top_k_per_group(counts_df, "n", 2), [(5, 1), (4, 2), (4, 2)])


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.floats(allow_nan=False) | st.sampled_from([0.0, 0.5, 1e-320]),
        min_size=1,
        max_size=12,
    ),
    st.data(),
)
def test_value_at_rank_is_exact_for_arbitrary_doubles(spark, values, data):
    rank = data.draw(st.integers(0, len(values) - 1))
    df = literal_table(
        spark, [(0, value) for value in values], "series int, value double"
    )
    assert (
        compute_distributions(df, {0: (0.0, 1.0)}, lambda *_: [rank])[0].value_at(rank)
        == sorted(values)[rank]
    )


def test_quartiles_are_exact_with_outliers_and_hot_value(spark):
    rng = np.random.default_rng(2)
    values = np.concatenate(
        [rng.normal(0, 1e-6, 6001), np.full(3000, 1e-7), [1e15, -1e12, 3.0]]
    )
    df = literal_table(
        spark, [(value,) for value in [*values.tolist(), None, math.nan]], "x double"
    )
    profile_df = profile_columns(df)
    assert list(profile_df.select("q1", "median", "q3").first()) == pytest.approx(
        np.quantile(values, [0.25, 0.5, 0.75]), rel=1e-12, abs=0
    )
    assert_same_rows(missing_check(profile_df), [(2, True)])


def test_quartiles_interpolate(spark):
    profile_df = profile_columns(spark.range(1, 5))
    assert_same_rows(
        profile_df, [("id", 1, "bigint", 4, 0, 1.0, 1.75, 2.5, 2.5, 3.25, 4.0)]
    )
    assert_same_rows(missing_check(profile_df), [(0, False)])


def test_profiles_table_without_numeric_columns(spark):
    profile_df = profile_columns(literal_table(spark, [("",), (None,)], "title string"))
    assert_same_rows(profile_df, [("title", 1, "string", 2, 1, *[None] * 6)])


def test_medians_are_exact_for_hot_key_with_continuous_values(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice([0, rng.randrange(40)]), rng.gauss(3, rng.choice([1e-9, 3])))
        for _ in range(5000)
    ]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    medians_df = median_by_key(
        literal_table(spark, rows, "key bigint, x double"), "key", "x", (0.0, 5.0)
    )
    assert_same_rows(
        medians_df,
        [(key, statistics.median(values)) for key, values in groups.items()],
        tolerance=1e-15,
    )


def test_histogram_of_equal_counts_has_single_bin(spark):
    df = spark.range(12).selectExpr("id % 4 AS item_id")
    assert_same_rows(activity_histogram(df, "item_id", "n_items"), [(0, 3.0, 3.0, 4)])


def test_histogram_assigns_boundary_count_to_lower_bin(spark):
    df = spark.range(19).selectExpr(
        "CASE WHEN id < 1 THEN 1 WHEN id < 3 THEN 2 ELSE 3 END AS item_id"
    )
    expected = [(0, 0.5, 2.0, 2), (1, 2.0, 8.0, 0), (2, 8.0, 32.0, 1)]
    assert_same_rows(activity_histogram(df, "item_id", "n_items", bins=3), expected)
