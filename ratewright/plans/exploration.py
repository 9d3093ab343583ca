"""Exploratory analysis jobs: rating distributions by item, user, genre, release year and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, avg, expr

from ratewright.functions.catalogue import genre_list, release_year
from ratewright.functions.ratings import RATING_SCALE, is_rating_in_range
from ratewright.models.effects import PENALTY, fit_effects
from ratewright.operators.charts import (
    activity_histogram,
    item_totals,
    top_genres_by_rating_count,
    yearly_means,
    yearly_trend,
)
from ratewright.operators.features import (
    explode_genres,
    join_and_explode_genres,
    parse_catalogue,
)
from ratewright.operators.loess import fit_loess_by_series
from ratewright.operators.long_loess import with_loess_fit
from ratewright.operators.quantiles import median_by_key
from ratewright.operators.ranking import (
    first_k_per_group,
    top_k_per_group,
    with_count_rank,
)
from ratewright.operators.report import read_summary_metrics, write_report
from ratewright.operators.splines import KNOTS, with_spline_fit
from ratewright.session import run_concurrently
from ratewright.sources.scratch import materialize
from ratewright.sources.store import Store
from ratewright.sources.tables import read_valid_ratings, read_table


def _all_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_totals(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )


def _valid_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_totals(
        read_valid_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
    )


def _read_dated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_valid_ratings(spark, data_dir)
        .filter("rated_at IS NOT NULL")
        .selectExpr("*", "date(rated_at) AS rated_on")
    )


def exploration_report(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the profile of the valid ratings and all chart tables, and return the summary metrics."""
    with Store(spark, output).commit("exploration") as commit:
        write_report(
            commit,
            read_valid_ratings(spark, data_dir),
            _valid_item_totals(spark, data_dir),
        )
    return read_summary_metrics(commit)


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating statistics per item, including items that are unrated or missing from the catalogue."""
    ratings_df = read_table(spark, data_dir, "ratings").withColumn(
        "counts", is_rating_in_range()
    )
    stats_df = ratings_df.groupBy("item_id").agg(
        expr("count(*) AS n_rows"),
        expr("count_if(counts) AS n_ratings"),
        expr("count(DISTINCT if(counts, user_id, NULL)) AS n_users"),
        expr("avg(if(counts, rating, NULL)) AS mean_rating"),
        expr("stddev_samp(if(counts, rating, NULL)) AS sd_rating"),
    )
    titles_df = read_table(spark, data_dir, "movies").select("item_id", "title")
    return titles_df.join(stats_df, "item_id", "full").fillna(
        0, ["n_rows", "n_ratings", "n_users"]
    )


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating statistics per user: counts, mean, exact median and rank by rating count."""
    ratings_df = read_valid_ratings(spark, data_dir)
    stats_df = ratings_df.groupBy("user_id").agg(
        expr("count(*) AS n_ratings"),
        expr("count(DISTINCT item_id) AS n_items"),
        expr("avg(rating) AS mean_rating"),
    )
    ranked_df, medians_df = run_concurrently(
        spark,
        lambda: with_count_rank(materialize(stats_df), "n_ratings", "activity_rank"),
        lambda: median_by_key(
            ratings_df, "user_id", "rating", RATING_SCALE, ["rating_id"]
        ),
    )
    return ranked_df.join(medians_df, "user_id").selectExpr(
        *stats_df.columns, "median AS median_rating", "activity_rank"
    )


def item_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of rating counts per item, using 15 log-scale bins."""
    return activity_histogram(
        read_table(spark, data_dir, "ratings"), "item_id", "n_items"
    )


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of rating counts per user, using 15 log-scale bins."""
    return activity_histogram(
        read_table(spark, data_dir, "ratings"), "user_id", "n_users"
    )


def top_genres(spark: SparkSession, data_dir: str, *, count: int = 10) -> DataFrame:
    """Return the most-rated genres, including ties, with their rank and bar chart position."""
    return top_genres_by_rating_count(_all_item_totals(spark, data_dir), count)


def top_k_with_ties(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the most-rated items per release year, including ties. Items with a null year form one group."""
    items_df = _all_item_totals(spark, data_dir).withColumn(
        "release_year", release_year()
    )
    items_df = items_df.select("item_id", "title", "release_year", "n_ratings")
    return top_k_per_group(items_df, "n_ratings", count, by=["release_year"])


def rating_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per release year. Each rating counts once, however many genres its item has."""
    return yearly_means(parse_catalogue(_valid_item_totals(spark, data_dir)))


def rating_trend_loess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a LOESS curve to the mean rating by release year, with a 95% confidence band."""
    return yearly_trend(rating_by_year(spark, data_dir))


def genre_trend_loess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a LOESS curve to the mean rating by release year for each genre with enough years of data."""
    yearly_means_df = yearly_means(
        explode_genres(parse_catalogue(_valid_item_totals(spark, data_dir))),
        by=["genre"],
    )
    return fit_loess_by_series(
        yearly_means_df, "release_year", "mean_rating", by=["genre"]
    ).withColumnRenamed("n_points", "n_years")


def daily_trend_loess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a LOESS curve to the daily mean rating over all days with ratings, with a 95% confidence band."""
    grouped_by_day = _read_dated_ratings(spark, data_dir).groupBy("rated_on")
    daily_means_df = grouped_by_day.agg(
        F.count("*").alias("n_ratings"), avg("rating").alias("mean_rating")
    )
    return with_loess_fit(daily_means_df, "unix_date(rated_on)", "mean_rating")


def genre_daily_spline(
    spark: SparkSession, data_dir: str, *, knots: int = KNOTS
) -> DataFrame:
    """Fit a spline to each genre's daily mean rating, with cross-validated smoothing and a 95% confidence band."""
    exploded_df = join_and_explode_genres(
        _read_dated_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
    )
    daily_means_df = exploded_df.groupBy("genre", "rated_on").agg(
        avg("rating").alias("mean_rating")
    )
    return with_spline_fit(
        daily_means_df, "unix_date(rated_on)", "mean_rating", ["genre"], knots
    )


def best_items_per_genre(
    spark: SparkSession, data_dir: str, *, count: int = 10, penalty: float = PENALTY
) -> DataFrame:
    """Rank each genre's top items by mean rating, shrunk towards the global mean to reduce small-sample noise."""
    model = fit_effects(read_valid_ratings(spark, data_dir), ["item_id"], penalty)
    item_effects_df = model.term("item_id").table
    scores_df = item_effects_df.selectExpr(
        "item_id", "item_id_rows AS n_ratings", f"{model.prediction()} AS score"
    )
    genres_df = read_table(spark, data_dir, "movies").select(
        "item_id", array_distinct(genre_list()).alias("genre_list")
    )
    # Round so that scores differing only by floating-point summation order are treated as ties.
    order_by = [F.round("score", 9).desc(), "item_id"]
    top_items_df = first_k_per_group(
        explode_genres(scores_df.join(genres_df, "item_id", "left")),
        order_by,
        count,
        by=["genre"],
    )
    return top_items_df.select("genre", "place", "item_id", "n_ratings", "score")
