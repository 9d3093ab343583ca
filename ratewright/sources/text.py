"""Headerless text exports: ``user::item::rating::epoch seconds`` and ``item::title::genres``.

Quotes are ordinary characters and bad lines are told apart by their fault, which rules out the CSV reader.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline,
    isnull,
    lit,
    size,
    split,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StructType

from ratewright.functions.lines import (
    FIELD_SEPARATOR,
    parse_id,
    parse_rating,
    parse_time,
)
from ratewright.functions.ratings import is_rating_in_range
from ratewright.sources.tables import MOVIE_SCHEMA, RATING_SCHEMA

RATING_COLUMNS = ("user_id", "item_id", "rating", "rated_at")
MOVIE_COLUMNS = ("item_id", "title", "genres")


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read every ``line`` of the text files under ``path``, with its ``file_name``.

    Lines are split on ``line_sep`` if given, and otherwise on LF, CRLF or CR.
    """
    return spark.read.text(path, lineSep=line_sep).selectExpr(
        "_metadata.file_name", "value AS line"
    )


def read_rating_files(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read each four-field line as a typed row. Unparseable values become null; out-of-range ratings are kept."""
    parsed_df = _with_rating_fields(read_lines(spark, path, line_sep), signed=True)
    return parsed_df.filter("has_four_fields").to(StructType.fromDDL(RATING_SCHEMA))


def read_movie_files(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read each line as a typed row, using :func:`parse_movie_lines`."""
    return parse_movie_lines(read_lines(spark, path, line_sep)).to(
        StructType.fromDDL(MOVIE_SCHEMA)
    )


def parse_rating_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line`` into four typed columns and add ``reason``: its first validation error, or null if valid."""
    reason = (
        when(trim("line") == "", "blank")
        .when(~col("has_four_fields"), "field_count")
        .when(isnull("user_id"), "user_id")
        .when(isnull("item_id"), "item_id")
        .when(isnull("rating") | ~is_rating_in_range(), "rating")
        .when(isnull("rated_at"), "rated_at")
    )
    return (
        _with_rating_fields(lines_df, signed=False)
        .withColumn("reason", reason)
        .drop("has_four_fields")
    )


def parse_movie_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``item_id`` (null if unparseable), ``title`` and ``genres`` by splitting on the first two separators.

    Text fields are kept verbatim and default to an empty string when missing.
    """
    fields = split("line", FIELD_SEPARATOR, len(MOVIE_COLUMNS))
    title, genres = (coalesce(get(fields, index), lit("")) for index in (1, 2))
    return lines_df.withColumns(
        {"item_id": parse_id(fields[0]), "title": title, "genres": genres}
    )


def _with_rating_fields(lines_df: DataFrame, signed: bool) -> DataFrame:
    user_id, item_id, rating, rated_at = (
        get("fields", index) for index in range(len(RATING_COLUMNS))
    )
    record = struct(
        (size("fields") == len(RATING_COLUMNS)).alias("has_four_fields"),
        parse_id(user_id).alias("user_id"),
        parse_id(item_id).alias("item_id"),
        parse_rating(rating, signed).alias("rating"),
        parse_time(rated_at).alias("rated_at"),
    )
    # The inline generator blocks predicate pushdown, which would make each filter split and parse the line again.
    fields_df = lines_df.withColumn("fields", split("line", FIELD_SEPARATOR))
    return fields_df.select(*lines_df.columns, inline(array(record)))
