"""Jobs that profile the input tables and run data quality checks before model fitting."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ratewright.functions.ratings import is_missing
from ratewright.operators.charts import item_totals
from ratewright.operators.features import join_and_explode_genres
from ratewright.operators.joins import skew_aware_join
from ratewright.operators.profile import check_ratings, missing_check, profile_columns
from ratewright.operators.sketches import (
    estimate_distinct,
    estimate_heavy_hitters,
    estimate_profile,
)
from ratewright.operators.splits import KnownKeys
from ratewright.operators.unions import cross_join_single_rows, union_labelled
from ratewright.session import run_concurrently
from ratewright.sources.store import Store
from ratewright.sources.tables import read_valid_ratings, read_table
from ratewright.sources.text import RATING_COLUMNS


def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the ratings joined with the catalogue, with exact quartiles for numeric columns."""
    ratings_df = read_table(spark, data_dir, "ratings")
    item_totals_df = item_totals(ratings_df, read_table(spark, data_dir, "movies"))
    return profile_columns(
        ratings_df.select(*RATING_COLUMNS),
        item_totals_df.select("title", "genres", "n_ratings"),
    )


def approx_profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric rating columns in a single scan, with approximate quartiles."""
    return estimate_profile(
        read_table(spark, data_dir, "ratings").select(*RATING_COLUMNS)
    )


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users, items, user-item pairs, titles and genre lists, and compute the rating matrix density."""
    ratings_df = read_table(spark, data_dir, "ratings")
    per_item_df = ratings_df.groupBy("item_id").agg(
        expr("count(*) AS n"), expr("count(DISTINCT user_id) AS pairs")
    )
    # Wrap columns in a struct so that count(DISTINCT ...) counts null as a value.
    item_summary_df = per_item_df.join(
        read_table(spark, data_dir, "movies"), "item_id", "left"
    ).selectExpr(
        "coalesce(sum(n), 0) AS n_rows",
        "count(*) AS n_items",
        "coalesce(sum(pairs), 0) AS n_pairs",
        "count(DISTINCT struct(title)) AS n_titles",
        "count(DISTINCT struct(genres)) AS n_genre_lists",
    )
    counts_df = cross_join_single_rows(
        item_summary_df, ratings_df.selectExpr("count(DISTINCT user_id) AS n_users")
    )
    density_expr = "try_divide(n_pairs, double(n_users) * n_items) AS density"
    return counts_df.selectExpr(
        "n_rows",
        "n_users",
        "n_items",
        "n_pairs",
        "n_titles",
        "n_genre_lists",
        density_expr,
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and item counts, overall and per genre."""
    ratings_df = read_table(spark, data_dir, "ratings")
    cols_by_alias = {"n_users": "user_id", "n_items": "item_id"}
    return union_labelled(
        "scope",
        genre=estimate_distinct(
            join_and_explode_genres(ratings_df, read_table(spark, data_dir, "movies")),
            ["genre"],
            cols_by_alias,
        ),
        all=estimate_distinct(ratings_df, [], cols_by_alias),
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, *, count: int = 20
) -> DataFrame:
    """Find the most active users and most-rated items, with a count error of at most 0.05% of the total row count."""
    ratings_df = read_table(spark, data_dir, "ratings")
    top_users_df, top_items_df = run_concurrently(
        spark,
        lambda: estimate_heavy_hitters(ratings_df, "user_id", count),
        lambda: estimate_heavy_hitters(ratings_df, "item_id", count),
    )
    return union_labelled("term", user=top_users_df, item=top_items_df)


def missing_values(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write and return the joined ratings with null or NaN values, and write a flag indicating whether any exist."""
    ratings_df = read_table(spark, data_dir, "ratings")
    movies_df = read_table(spark, data_dir, "movies")

    def build_missing_flags(df: DataFrame, *col_names: str) -> list[Column]:
        return [
            is_missing(df.schema[col_name]).alias(f"{col_name}_missing")
            for col_name in col_names
        ]

    flags_df = ratings_df.select(
        "rating_id", "item_id", *build_missing_flags(ratings_df, "rating", "rated_at")
    )
    flags_df = skew_aware_join(
        flags_df,
        movies_df.select("item_id", *build_missing_flags(movies_df, "title", "genres")),
        "item_id",
    )
    # Items with no catalogue match are missing both title and genres.
    flags_df = flags_df.drop("item_id").fillna(True)
    flags_df = flags_df.withColumn(
        "n_missing", expr(" + ".join(f"int({flag})" for flag in flags_df.columns[1:]))
    )
    with Store(spark, output).commit("missing_values") as commit:
        incomplete_df = commit.write(
            "incomplete_ratings", flags_df.filter("n_missing > 0")
        )
        commit.write("missing_check", missing_check(incomplete_df))
    return incomplete_df


def rating_checks(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish violation counts per rating table for each data quality rule the models rely on."""
    movies_df = read_table(spark, data_dir, "movies")
    checks_by_table = {
        table_name: check_ratings(read_table(spark, data_dir, table_name), movies_df)
        for table_name in ("ratings", "probe_ratings", "audit_ratings")
    }
    return Store(spark, output).publish(
        "rating_checks", union_labelled("source", **checks_by_table)
    )


def cold_start_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the share of rows in each scoring dataset whose user or item is absent from the training data."""
    scoring_df = union_labelled(
        "source",
        probe_ratings=read_table(spark, data_dir, "probe_ratings"),
        audit_ratings=read_table(spark, data_dir, "audit_ratings"),
        score_requests=read_table(spark, data_dir, "score_requests")
        .drop("requested_at")
        .distinct(),
    )
    grouped = (
        KnownKeys.of(read_valid_ratings(spark, data_dir))
        .flag(scoring_df)
        .groupBy("source", "user_known", "item_known")
    )
    counts_df = grouped.agg(
        expr("count(*) AS n_rows"),
        expr("count(DISTINCT user_id) AS n_users"),
        expr("count(DISTINCT item_id) AS n_items"),
    )
    return counts_df.withColumn(
        "share", col("n_rows") / F.sum("n_rows").over(Window.partitionBy("source"))
    )
