"""Jobs that join ratings with the catalogue and other rating tables, and prepare the model input."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.operators.features import model_rows, parse_catalogue
from ratewright.operators.joins import skew_aware_join, null_safe_anti_join
from ratewright.operators.ranking import first_k_per_group
from ratewright.operators.splits import KnownKeys
from ratewright.sources.scratch import materialize
from ratewright.sources.store import Store
from ratewright.sources.tables import read_valid_ratings, read_table
from ratewright.sources.text import RATING_COLUMNS

_MODEL_COLUMNS = (*RATING_COLUMNS, "title", "genre", "release_year")


def join_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join title and genres onto the ratings. ``in_catalogue`` is false for items missing from the catalogue."""
    movies_df = read_table(spark, data_dir, "movies").selectExpr(
        "*", "true AS in_catalogue"
    )
    return skew_aware_join(
        read_table(spark, data_dir, "ratings"), movies_df, "item_id"
    ).fillna(False, "in_catalogue")


def extract_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each catalogue title into title and release year, and parse the genres into an array."""
    return parse_catalogue(read_table(spark, data_dir, "movies"))


def build_model_rows(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish the model input: one row per valid rating and genre, with separate title and release year columns."""
    model_input_df = model_rows(
        read_valid_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
    )
    return Store(spark, output).publish(
        "model_rows", model_input_df.select("rating_id", "genre_pos", *_MODEL_COLUMNS)
    )


def head_rows(spark: SparkSession, data_dir: str, *, count: int = 6) -> DataFrame:
    """Preview the first ``count`` rows of the model input, in arrival order."""
    # Each rating produces at least one row, so it is safe to apply the limit before exploding by genre.
    first_ratings_df = materialize(
        read_valid_ratings(spark, data_dir).orderBy("rating_id").limit(count)
    )
    model_input_df = model_rows(
        first_ratings_df,
        read_table(spark, data_dir, "movies").join(
            first_ratings_df, "item_id", "left_semi"
        ),
    )
    return first_k_per_group(
        model_input_df, ["rating_id", "genre_pos"], count, name="pos"
    ).select("pos", "rating_id", *_MODEL_COLUMNS)


def semi_join_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test ratings whose user and item each appear in the historical ratings."""
    return KnownKeys.of(read_table(spark, data_dir, "ratings")).keep(
        read_table(spark, data_dir, "probe_ratings")
    )


def anti_join_natural(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows that match no historical rating on user, item, rating and timestamp."""
    return null_safe_anti_join(
        read_table(spark, data_dir, "rating_feed"),
        read_table(spark, data_dir, "ratings"),
    )
