"""Rating validation and missing-value checks."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnan, isnotnull, isnull, when
from pyspark.sql.types import DoubleType, FloatType, StructField

# Minimum and maximum star rating, inclusive.
RATING_SCALE = (0.0, 5.0)


def is_rating_in_range() -> Column:
    """Return true where ``rating`` is within ``RATING_SCALE``. Null and NaN never pass."""
    return col("rating").between(*RATING_SCALE)


def is_valid_rating() -> Column:
    """Return true for rows usable in training: both ids are non-null and the rating is in range."""
    return isnotnull("user_id") & isnotnull("item_id") & is_rating_in_range()


def rating_status() -> Column:
    """Return ``'ok'`` for a valid row, otherwise the code of its first validation failure."""
    return (
        when(isnull("user_id"), "no_user")
        .when(isnull("item_id"), "no_item")
        .when(isnull("rating") | isnan("rating"), "no_rating")
        .when(~is_rating_in_range(), "off_scale")
        .otherwise("ok")
    )


def is_missing(field: StructField) -> Column:
    """Return true where the column is null or NaN. Empty strings do not count as missing."""
    if isinstance(field.dataType, DoubleType | FloatType):
        return isnull(field.name) | isnan(field.name)
    return isnull(field.name)
