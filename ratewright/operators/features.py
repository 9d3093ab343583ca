"""Enrich ratings with the title, genres and release year from the catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, expr, posexplode_outer

from ratewright.functions.catalogue import genre_list, release_year, title_without_year
from ratewright.operators.joins import skew_aware_join


def parse_catalogue(rows: DataFrame) -> DataFrame:
    """Move the year from ``title`` into ``release_year``, and parse ``genres`` into ``genre_list``."""
    parsed = {
        "title": title_without_year(),
        "release_year": release_year(),
        "genre_list": genre_list(),
    }
    return rows.withColumns(parsed).drop("genres")


def item_features(movies: DataFrame) -> DataFrame:
    """Return the item features the models use: ``item_id``, ``release_year``, ``genre_list`` and ``n_genres``."""
    parsed = parse_catalogue(movies)
    return parsed.select(
        "item_id",
        "release_year",
        "genre_list",
        array_size("genre_list").alias("n_genres"),
    )


def explode_genres(rows: DataFrame) -> DataFrame:
    """Explode ``genre_list`` into one row per ``genre``, with its 1-based position in ``genre_pos``.

    Rows without a list are kept, with a null genre.
    """
    exploded = rows.select(
        "*", posexplode_outer("genre_list").alias("genre_pos", "genre")
    )
    return exploded.withColumn("genre_pos", expr("coalesce(genre_pos, 0) + 1")).drop(
        "genre_list"
    )


def model_rows(
    ratings: DataFrame, movies: DataFrame, origin: DataFrame | None = None
) -> DataFrame:
    """Return one row per rating and genre, with the title and release year in separate columns.

    The text is parsed once per item, before the join. ``origin`` is passed to ``skew_aware_join``.
    """
    return explode_genres(
        skew_aware_join(ratings, parse_catalogue(movies), "item_id", origin=origin)
    )


def join_and_explode_genres(
    ratings: DataFrame, movies: DataFrame, origin: DataFrame | None = None
) -> DataFrame:
    """Return one row per rating and genre, for callers that need neither the title nor the year."""
    genres = movies.select("item_id", genre_list().alias("genre_list"))
    return explode_genres(skew_aware_join(ratings, genres, "item_id", origin=origin))
