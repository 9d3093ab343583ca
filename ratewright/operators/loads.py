"""Load exports into stored rating tables, quarantining and counting invalid input."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    when,
)

from ratewright.operators.joins import skew_aware_join
from ratewright.operators.ranking import with_row_number
from ratewright.operators.sizing import with_size_statistics
from ratewright.operators.unions import union_all, union_labelled
from ratewright.session import run_concurrently
from ratewright.sources.archives import (
    EXPORT_FOLDER,
    Archives,
    export_member_names,
    extract_lines_and_statuses,
    unpack,
)
from ratewright.sources.scratch import materialize, release_scratch_tables
from ratewright.sources.store import Commit, Store
from ratewright.sources.text import (
    MOVIE_COLUMNS,
    RATING_COLUMNS,
    parse_movie_lines,
    parse_rating_lines,
    read_lines,
)

# Composite key of the joined table: the source rating line and the source movie line.
JOINED_ROW_IDS = ("archive_id", "line_no", "movie_archive_id", "movie_line_no")
_SOURCE_LINE_COLUMNS = ("archive_id", "member", "line_no", "line")


def load_archives(
    commit: Commit, archives: Archives, export_folder: str = EXPORT_FOLDER
) -> DataFrame:
    """Unpack and parse the archives once, and write ``movies``, ``joined_ratings`` and ``quarantine``.

    Ratings are left-joined on ``item_id`` to the movie lines of all archives, giving one row per match, or one row
    with null title and genres if there is none. Unreadable archive members and invalid lines are quarantined.
    Returns the joined ratings, read back from storage.
    """
    members = export_member_names(export_folder)
    is_rating_line, is_movie_line = (
        (col("member") == member) & isnull("status") for member in members
    )
    is_valid_rating_line = is_rating_line & isnull("reason")
    parsed = parse_rating_lines(extract_lines_and_statuses(unpack(archives, members)))
    # Nearly all lines are valid ratings, whose raw text is not needed after parsing.
    parsed = materialize(
        parsed.withColumn("line", when(~is_valid_rating_line, col("line")))
    )
    movie_lines = parse_movie_lines(
        parsed.filter(is_movie_line).select(*_SOURCE_LINE_COLUMNS)
    )

    def write_joined() -> DataFrame:
        line_ids = ["archive_id AS movie_archive_id", "line_no AS movie_line_no"]
        movies = commit.write(
            "movies",
            movie_lines.filter("item_id IS NOT NULL").selectExpr(
                *MOVIE_COLUMNS, *line_ids
            ),
        )
        ratings = parsed.filter(is_valid_rating_line).select(
            "archive_id", "line_no", *RATING_COLUMNS
        )
        return commit.write(
            "joined_ratings", skew_aware_join(ratings, movies, "item_id", unique=False)
        )

    def write_quarantine() -> DataFrame:
        invalid_records = union_all(
            parsed.filter(is_rating_line & ~is_valid_rating_line).select(
                *_SOURCE_LINE_COLUMNS, "reason"
            ),
            movie_lines.filter("item_id IS NULL").selectExpr(
                *_SOURCE_LINE_COLUMNS, "'item_id' AS reason"
            ),
            parsed.filter("status NOT IN ('ok', 'empty')").selectExpr(
                *_SOURCE_LINE_COLUMNS, "status AS reason"
            ),
        )
        return commit.write("quarantine", invalid_records)

    joined, _ = run_concurrently(commit.spark, write_joined, write_quarantine)
    release_scratch_tables(parsed)
    return joined


def load_text_files(commit: Commit, ratings_path: str, movies_path: str) -> DataFrame:
    """Parse two folders of text exports, and write ``movies``, ``joined_ratings`` and ``quarantine``.

    The join is the same as in :func:`load_archives`. Each invalid line is quarantined with its file name and first
    validation error. Returns the joined ratings, read back from storage.
    """
    parsed = parse_rating_lines(read_lines(commit.spark, ratings_path))
    parsed = materialize(
        parsed.withColumn("line", when(isnotnull("reason"), col("line")))
    )
    movie_lines = parse_movie_lines(read_lines(commit.spark, movies_path))
    # Lines may be exact duplicates. These surrogate IDs, stable once written, distinguish them for salting.
    movies_with_ids = movie_lines.select(
        *MOVIE_COLUMNS, monotonically_increasing_id().alias("movie_line")
    )
    movies = commit.write("movies", movies_with_ids.filter("item_id IS NOT NULL"))

    valid_ratings = parsed.filter("reason IS NULL").selectExpr(
        *RATING_COLUMNS, "_metadata.row_index AS rating_line"
    )
    joined = skew_aware_join(valid_ratings, movies, "item_id", unique=False).drop(
        "rating_line", "movie_line"
    )
    joined = commit.write("joined_ratings", joined)
    invalid_lines = union_labelled(
        "kind",
        rating=parsed.filter("reason IS NOT NULL").select(
            "file_name", "line", "reason"
        ),
        movie=movie_lines.filter("item_id IS NULL").selectExpr(
            "file_name", "line", "'item_id' AS reason"
        ),
    )
    commit.write("quarantine", invalid_lines)
    release_scratch_tables(parsed)
    return joined


def find_invalid_rating_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that fail validation, with their ``reason`` and their ``line_no`` within their file."""
    invalid_lines = (
        parse_rating_lines(lines)
        .filter("reason IS NOT NULL")
        .select("line_id", "line", "reason")
    )
    # Every line has to be numbered, but its text can be left out of the shuffle.
    numbered = with_row_number(
        lines.select("line_id", "file_name"),
        ["line_id"],
        by=["file_name"],
        name="line_no",
    )
    return skew_aware_join(
        numbered, with_size_statistics(invalid_lines), "line_id", "inner", origin=lines
    )


def load_new_files(store: Store, lines: DataFrame) -> DataFrame:
    """Append the valid lines of each file not yet in the ``manifest`` to ``ratings``, and return the full manifest.

    ``lines`` has the columns ``file_name`` and ``line``, and must not contain partial files. Ratings and manifest
    are committed atomically, so after an interruption a file is either both loaded and listed, or neither.
    """
    if store.holds("manifest"):
        lines = skew_aware_join(
            lines,
            with_size_statistics(store.appended("manifest").select("file_name")),
            "file_name",
            "left_anti",
        )
        if lines.isEmpty():
            return store.appended("manifest")

    with store.commit("load") as commit:
        valid_ratings = (
            parse_rating_lines(lines)
            .filter("reason IS NULL")
            .select("file_name", *RATING_COLUMNS)
        )
        load_stats = (
            commit.write("ratings", valid_ratings)
            .groupBy("file_name")
            .agg(
                expr("count(*) AS loaded"),
                expr("avg(rating) AS mean_rating"),
                expr("min(rated_at) AS first_rated_at"),
                expr("max(rated_at) AS last_rated_at"),
            )
        )
        line_counts = lines.groupBy("file_name").agg(expr("count(*) AS n_lines"))
        manifest = line_counts.join(load_stats, "file_name", "left").fillna(0, "loaded")
        count_exprs = ["file_name", "n_lines", "loaded", "n_lines - loaded AS rejected"]
        commit.write(
            "manifest",
            manifest.selectExpr(
                *count_exprs, "mean_rating", "first_rated_at", "last_rated_at"
            ),
        )
    return store.appended("manifest")
