"""Jobs that shuffle, sample and split the ratings. Results are deterministic for a given seed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratewright.functions.draws import digest, fast_random_order, portable_random_order
from ratewright.operators.features import join_and_explode_genres
from ratewright.operators.genre_split import split_genre_rows
from ratewright.operators.ranking import with_row_number_by_digest
from ratewright.operators.sampling import (
    compute_rating_bands,
    sample_rows,
    with_stratified_sample,
)
from ratewright.operators.splits import (
    TEST_SHARE,
    VALIDATION_SHARE,
    KnownKeys,
    holdout_split,
    train_test_split,
)
from ratewright.operators.unions import union_labelled
from ratewright.plans._shared import read_validation_ratings
from ratewright.sources.store import Store
from ratewright.sources.tables import literal_table, read_valid_ratings, read_table

_SPLIT_COLUMNS = (
    "rating_id",
    "genre_pos",
    "user_id",
    "item_id",
    "rating",
    "genre",
    "split",
)


def seeded_order(spark: SparkSession, data_dir: str, *, seed: int = 1) -> DataFrame:
    """Order all ratings by a seeded MD5 hash (``draw``), so any engine can reproduce the shuffle."""
    hashed_df = read_table(spark, data_dir, "ratings").selectExpr(
        "rating_id", f"{digest(seed, 'rating_id')} AS draw"
    )
    return with_row_number_by_digest(hashed_df, "draw", "rating_id")


def sample_n(
    spark: SparkSession, data_dir: str, *, size: int = 10_000, seed: int = 3
) -> DataFrame:
    """Sample exactly ``size`` ratings, reproducibly in any engine. Smaller samples are subsets of larger ones."""
    return sample_rows(
        read_table(spark, data_dir, "ratings"),
        size,
        portable_random_order(seed, "rating_id"),
    )


def rating_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-empty rating band with its bounds, row count and quotas for 10% and 20% stratified samples."""
    bands = [
        (
            band.number,
            band.lower,
            band.upper,
            band.size,
            band.quota(VALIDATION_SHARE),
            band.quota(TEST_SHARE),
        )
        for band in compute_rating_bands(read_valid_ratings(spark, data_dir))
        if band.size
    ]
    schema = "band int, lower_edge double, upper_edge double, n_rows bigint, quota_10 bigint, quota_20 bigint"
    return literal_table(spark, bands, schema)


def stratified_split(spark: SparkSession, data_dir: str, *, seed: int = 1) -> DataFrame:
    """Label exactly 20% of each rating band ``test`` and the rest ``train``, reproducibly in any engine."""
    ratings = read_valid_ratings(spark, data_dir).drop("rated_at")
    flagged_df = with_stratified_sample(
        ratings, TEST_SHARE, portable_random_order(seed, "rating_id")
    )
    return flagged_df.selectExpr(
        *ratings.columns, "band", "if(drawn, 'test', 'train') AS split"
    )


def holdout_with_return(
    spark: SparkSession, data_dir: str, *, seed: int = 1, output: str | None = None
) -> DataFrame:
    """Hold out a stratified 10% as ``validation``, reassigning rows with an unseen user or item to ``dev``.

    The result is written to the ``holdout`` Parquet table, partitioned by ``split``.
    """
    ratings = read_valid_ratings(spark, data_dir)
    movies = read_table(spark, data_dir, "movies")
    split_df = holdout_split(
        ratings, fast_random_order(seed, "validation", "rating_id"), catalogue=movies
    )
    split_df = split_df.select(
        *ratings.columns, "title", "genres", "band", "drawn", "split"
    )
    return Store(spark, output).publish("holdout", split_df, partition_by="split")


def return_cold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign the cold-start rows of an external validation set to ``dev``, so the remaining rows can be scored."""
    ratings = read_valid_ratings(spark, data_dir)
    audit_ratings = read_validation_ratings(spark, data_dir)
    return union_labelled(
        "source",
        ratings=ratings.withColumn("split", lit("dev")),
        audit_ratings=KnownKeys.of(ratings).assign(
            audit_ratings, "validation", otherwise="dev"
        ),
    )


def split_with_drop(
    spark: SparkSession, data_dir: str, *, seed: int = 1, output: str | None = None
) -> DataFrame:
    """Split the per-genre rows 80/20, labelling test and validation rows ``dropped`` if train lacks their user or item.

    ``train``, ``test`` and ``validation`` are written as separate partitions of the ``split`` Parquet table.
    Exploded rows of one rating can leak across train and test. :func:`split_before_explode` avoids that.
    """
    ratings, audit_ratings = (
        read_valid_ratings(spark, data_dir, name)
        .drop("rated_at")
        .withColumn("source", lit(name))
        for name in ("ratings", "audit_ratings")
    )
    random_order = fast_random_order(seed, "test", "rating_id", "genre_pos")
    split_df = split_genre_rows(
        ratings, audit_ratings, read_table(spark, data_dir, "movies"), random_order
    )
    return Store(spark, output).publish(
        "split", split_df.select("source", *_SPLIT_COLUMNS), partition_by="split"
    )


def split_before_explode(
    spark: SparkSession, data_dir: str, *, seed: int = 1
) -> DataFrame:
    """Split the ratings 80/20 before exploding genres, so no rating appears in both train and test."""
    ratings = read_valid_ratings(spark, data_dir)
    split_df = train_test_split(ratings, fast_random_order(seed, "test", "rating_id"))
    return join_and_explode_genres(
        split_df, read_table(spark, data_dir, "movies"), origin=ratings
    ).select(*_SPLIT_COLUMNS)
