"""Field parsers for ``::``-delimited export lines. Malformed fields parse as null."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from ratewright.functions.times import from_epoch_seconds

FIELD_SEPARATOR = "::"

# Patterns for ids, ratings and timestamps in epoch seconds. The parsers allow leading and trailing spaces.
ID_PATTERN = "[0-9]{1,18}"
RATING_PATTERN = r"[0-9]+(\.[0-9]+)?"
TIMESTAMP_PATTERN = "[0-9]{1,10}"


def _parse(field: Column, pattern: str, data_type: str) -> Column:
    return when(field.rlike(rf"\A *{pattern} *\z"), field.cast(data_type))


def parse_id(field: Column) -> Column:
    """Parse a user or item id."""
    return _parse(field, ID_PATTERN, "bigint")


def parse_rating(field: Column, signed: bool) -> Column:
    """Parse a rating without checking its range. A leading minus sign is accepted only if ``signed`` is true."""
    return _parse(field, f"-?{RATING_PATTERN}" if signed else RATING_PATTERN, "double")


def parse_time(field: Column) -> Column:
    """Parse epoch seconds as a UTC ``timestamp_ntz``."""
    return from_epoch_seconds(_parse(field, TIMESTAMP_PATTERN, "bigint"))
