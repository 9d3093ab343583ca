"""Jobs that validate and ingest exports, and merge updates into the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.operators.loads import (
    find_invalid_rating_lines,
    load_archives,
    load_new_files,
    load_text_files,
)
from ratewright.operators.merges import CurrentCatalogue, CurrentRatings
from ratewright.sources.archives import (
    EXPORT_FOLDER,
    RATINGS_MEMBER,
    export_member_names,
    extract_member_lines,
    summarize_members,
    read_archives,
    unpack,
)
from ratewright.sources.store import Store
from ratewright.sources.tables import read_table
from ratewright.sources.text import RATING_COLUMNS


def check_archives(
    spark: SparkSession, data_dir: str, *, export_folder: str = EXPORT_FOLDER
) -> DataFrame:
    """Report the presence, readability and size of the two expected files in each archive."""
    return summarize_members(
        unpack(
            read_archives(spark, data_dir),
            export_member_names(export_folder),
            with_text=False,
        )
    )


def scan_archive_member(
    spark: SparkSession, data_dir: str, *, member: str = RATINGS_MEMBER
) -> DataFrame:
    """Read ``member`` from each archive as numbered lines. Unreadable members produce no rows."""
    return extract_member_lines(unpack(read_archives(spark, data_dir), [member])).drop(
        "member"
    )


def ingest_archives(
    spark: SparkSession,
    data_dir: str,
    *,
    export_folder: str = EXPORT_FOLDER,
    output: str | None = None,
) -> DataFrame:
    """Ingest zipped exports into one ratings table with titles and genres, quarantining invalid records."""
    with Store(spark, output).commit("ingest") as commit:
        joined_df = load_archives(commit, read_archives(spark, data_dir), export_folder)
    return joined_df.select("archive_id", *RATING_COLUMNS, "title", "genres")


def ingest_text_files(
    spark: SparkSession,
    data_dir: str,
    *,
    ratings_folder: str | None = None,
    movies_folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Ingest ``::``-delimited text files into one ratings table with titles and genres, quarantining invalid records.

    The input folders default to ``ratings`` and ``movies`` under ``data_dir``.
    """
    input_folders = (
        ratings_folder or f"{data_dir}/ratings",
        movies_folder or f"{data_dir}/movies",
    )
    with Store(spark, output).commit("ingest") as commit:
        return load_text_files(commit, *input_folders)


def quarantine_rating_lines(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine invalid rating lines, recording each one's line number and first validation error."""
    invalid_lines_df = find_invalid_rating_lines(
        read_table(spark, data_dir, "rating_lines")
    )
    return Store(spark, output).publish("quarantined_lines", invalid_lines_df)


def load_rating_files(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load rating files idempotently, skipping those already loaded, and return the manifest of all loads."""
    return load_new_files(
        Store(spark, output), read_table(spark, data_dir, "rating_lines")
    )


def merge_rating_feed(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the live feed into the stored table of the latest rating per user and item."""
    current_ratings = CurrentRatings(Store(spark, output))
    current_ratings.start_from(read_table(spark, data_dir, "ratings"))
    current_ratings.merge(read_table(spark, data_dir, "rating_feed"))
    return current_ratings.read()


def merge_movie_updates(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the stored catalogue, recomputing release years."""
    catalogue = CurrentCatalogue(Store(spark, output))
    catalogue.start_from(read_table(spark, data_dir, "movies"))
    catalogue.merge(read_table(spark, data_dir, "movie_updates"))
    return catalogue.read()
