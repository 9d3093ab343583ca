"""Tests for sampling and splitting: exact sizes, independence from partitioning, and cold-start users and items."""

import math
from fractions import Fraction

import pytest
from pyspark.sql.functions import count, count_if, expr

from ratewright.functions.draws import (
    RandomOrder,
    fast_random_order,
    portable_random_order,
)
from ratewright.operators.sampling import (
    RatingBand,
    compute_rating_bands,
    sample_rows,
    with_stratified_sample,
)
from ratewright.plans import splitting, splitting_sql
from ratewright.plans.common_sql import (
    assign_bands_sql,
    join_movies_sql,
    valid_ratings_sql,
    explode_genres_sql,
)
from ratewright.sources.store import Store
from ratewright.sources.tables import literal_table, read_valid_ratings
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    query_pandas,
    query_rows,
)

VALID_RATINGS_SQL = valid_ratings_sql("ratings")


def make_ratings_df(spark, values):
    return literal_table(
        spark, enumerate(map(float, values)), "rating_id bigint, rating double"
    )


def has_known_user_and_item(pdf, train_pdf):
    return pdf.user_id.isin(train_pdf.user_id) & pdf.item_id.isin(train_pdf.item_id)


def assert_stratum_sample_sizes(pdf, is_sampled, denominator: int) -> None:
    for _, stratum in is_sampled.groupby(pdf.band):
        assert stratum.sum() == math.ceil(len(stratum) / denominator)


@pytest.mark.parametrize(
    ("values", "bands"),
    [
        ([3] * 11, [RatingBand(1, 3, 3, 11)]),
        ([1, 1, 1, 1, 5], [RatingBand(1, 1, 5, 5)]),
        (
            [0, 4],
            [
                RatingBand(1, 0, 1, 1),
                RatingBand(2, 1, 2, 0),
                RatingBand(3, 2, 3, 0),
                RatingBand(4, 3, 4, 1),
            ],
        ),
        ([], []),
    ],
)
def test_rating_bands_are_bounded_by_distinct_quartiles(spark, values, bands):
    df = make_ratings_df(spark, values)
    assert compute_rating_bands(df) == bands
    sampled_df = with_stratified_sample(
        df, Fraction(1, 10), fast_random_order(1, "test", "rating_id")
    ).where("drawn")
    assert sampled_df.count() == sum(math.ceil(band.size / 10) for band in bands)


def test_stratum_sample_sizes_are_exact_for_continuous_ratings(spark):
    df = spark.range(10_001).selectExpr(
        "id AS rating_id", "5 * pow(id / 10000, 4) AS rating"
    )
    flagged_df = with_stratified_sample(
        df, Fraction(1, 10), portable_random_order(1, "rating_id")
    )
    counts_df = flagged_df.groupBy("band").agg(count("*"), count_if("drawn"))
    assert_same_rows(
        counts_df, [(1, 2501, 251), (2, 2500, 250), (3, 2500, 250), (4, 2500, 250)]
    )


@pytest.mark.parametrize("size", [0, 1, 25, 37, 100, 500])
def test_sample_rows_uses_tiebreaker_for_equal_random_values(spark, size):
    order_with_ties = RandomOrder("id % 4 / 4", ("string(id)", "id"))
    expected = sorted(range(100), key=lambda row_id: (row_id % 4, str(row_id)))[:size]
    assert_same_rows(
        sample_rows(spark.range(100), size, order_with_ties),
        [(row_id,) for row_id in expected],
    )


@pytest.mark.parametrize("population", [0, 1000, 50_000])
def test_inaccurate_population_estimate_does_not_change_sample(spark, population):
    df = spark.range(3000)
    order = fast_random_order(1, "test", "id")
    assert_same_rows(
        sample_rows(df, 40, order, population),
        df.orderBy(expr(order.fraction)).limit(40),
    )


def test_sample_smaller_than_table_matches_sql(spark, medium_dir):
    assert_matches_sql(
        splitting.sample_n(spark, medium_dir), medium_dir, splitting_sql.SAMPLE_N_SQL
    )


def test_sample_depends_on_seed_but_not_partitioning(spark, small_dir):
    def collect_sampled_ids(df, seed):
        sampled_df = with_stratified_sample(
            df, Fraction(1, 5), fast_random_order(seed, "test", "rating_id")
        ).where("drawn")
        return {row.rating_id for row in sampled_df.collect()}

    ratings_df = read_valid_ratings(spark, small_dir)
    baseline_ids = collect_sampled_ids(ratings_df, 1)
    assert (
        collect_sampled_ids(
            ratings_df.repartition(5, "item_id").sortWithinPartitions("user_id"), 1
        )
        == baseline_ids
    )
    assert len(collect_sampled_ids(ratings_df, 2) & baseline_ids) / len(
        baseline_ids
    ) == pytest.approx(0.2, abs=0.05)


def test_holdout_preserves_all_rows_and_moves_cold_start_rows_to_dev(
    spark, any_dir, tmp_path
):
    result_df = splitting.holdout_with_return(spark, any_dir, output=str(tmp_path))
    expected = query_rows(
        any_dir,
        f"SELECT * EXCLUDE (release_year, edges) FROM {assign_bands_sql(join_movies_sql(VALID_RATINGS_SQL))}",
    )
    assert_same_rows(result_df.drop("drawn", "split"), expected)
    assert_same_rows(Store(spark, str(tmp_path)).latest("holdout"), result_df)

    pdf = result_df.toPandas().astype({"drawn": bool})
    assert_stratum_sample_sizes(pdf, pdf.drawn, 10)
    scorable_mask = pdf.drawn & has_known_user_and_item(pdf, pdf[~pdf.drawn])
    assert list(pdf.split) == [
        "validation" if is_scorable else "dev" for is_scorable in scorable_mask
    ]


def test_split_after_genre_explode_drops_cold_start_rows(spark, any_dir):
    result_df = splitting.split_with_drop(spark, any_dir)
    columns = "rating_id, genre_pos, user_id, item_id, rating, genre"
    queries = (
        f"SELECT '{name}', {columns} FROM {explode_genres_sql(valid_ratings_sql(name))}"
        for name in ("ratings", "audit_ratings")
    )
    assert_same_rows(
        result_df.drop("split"), query_rows(any_dir, " UNION ALL ".join(queries))
    )

    pdf = result_df.toPandas()
    train_pdf = pdf[pdf.split == "train"]
    holdout_pdf = pdf[pdf.split != "train"]
    assert set(train_pdf.source) <= {"ratings"}
    split_if_scorable = holdout_pdf.source.map(
        {"ratings": "test", "audit_ratings": "validation"}
    )
    assert list(holdout_pdf.split) == list(
        split_if_scorable.where(
            has_known_user_and_item(holdout_pdf, train_pdf), "dropped"
        )
    )

    bands_pdf = query_pandas(
        any_dir,
        f"SELECT rating_id, genre_pos, band FROM {assign_bands_sql(explode_genres_sql(VALID_RATINGS_SQL))}",
    )
    ratings_pdf = pdf[pdf.source == "ratings"].merge(bands_pdf)
    assert_stratum_sample_sizes(ratings_pdf, ratings_pdf.split != "train", 5)


def test_split_is_unchanged_when_catalogue_is_not_broadcast(spark, any_dir, request):
    expected = splitting.split_with_drop(spark, any_dir).collect()
    request.getfixturevalue("no_broadcasts")
    assert_same_rows(splitting.split_with_drop(spark, any_dir), expected)


def test_split_before_explode_assigns_each_rating_to_one_split(spark, any_dir):
    result_df = splitting.split_before_explode(spark, any_dir)
    columns = "rating_id, genre_pos, user_id, item_id, rating, genre"
    assert_same_rows(
        result_df.drop("split"),
        query_rows(
            any_dir, f"SELECT {columns} FROM {explode_genres_sql(VALID_RATINGS_SQL)}"
        ),
    )

    pdf = result_df.drop("genre", "genre_pos").distinct().toPandas()
    assert pdf.rating_id.is_unique
    pdf = pdf.merge(
        query_pandas(
            any_dir,
            f"SELECT rating_id, band FROM {assign_bands_sql(VALID_RATINGS_SQL)}",
        )
    )
    assert_stratum_sample_sizes(pdf, pdf.split != "train", 5)
    train_pdf = pdf[pdf.split == "train"]
    holdout_pdf = pdf[pdf.split != "train"]
    assert list(holdout_pdf.split) == [
        "test" if is_known else "dropped"
        for is_known in has_known_user_and_item(holdout_pdf, train_pdf)
    ]


def test_edge_case_tables_produce_cold_start_holdout_rows(spark, odd_dir):
    assert (
        not splitting.holdout_with_return(spark, odd_dir)
        .where("drawn AND split = 'dev'")
        .isEmpty()
    )
    assert (
        not splitting.split_before_explode(spark, odd_dir)
        .where("split = 'dropped'")
        .isEmpty()
    )
