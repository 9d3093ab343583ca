"""Parse the release year and genres from the catalogue's ``title`` and ``genres`` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, split

# Titles end with a year suffix such as "(1995)" or "/1995/"; genres are delimited by "|".
YEAR_SUFFIX_PATTERN = "[(/][0-9]{4}[)/]"
GENRE_SEPARATOR = r"\|"

# The suffix is six characters long, so matching only the last six anchors the regex and keeps its cost constant.
_HAS_YEAR_SUFFIX = f"right(title, 6) RLIKE '{YEAR_SUFFIX_PATTERN}'"


def release_year() -> Column:
    """Extract the year from the title's suffix, or return null if there is none."""
    return expr(f"if({_HAS_YEAR_SUFFIX}, int(substring(title, -5, 4)), NULL)")


def title_without_year() -> Column:
    """Strip the year suffix from the title. Whitespace before the suffix is preserved."""
    return expr(f"if({_HAS_YEAR_SUFFIX}, left(title, length(title) - 6), title)")


def genre_list() -> Column:
    """Split ``genres`` into an array of unmodified values, preserving order, empties and duplicates. Null stays null."""
    return split("genres", GENRE_SEPARATOR)
