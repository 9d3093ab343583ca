"""Conversions between epoch seconds and UTC timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert integer epoch seconds to a ``timestamp_ntz``."""
    return expr(_EPOCH) + seconds.cast("interval second")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to epoch seconds, including the fractional part."""
    return (timestamp - expr(_EPOCH)).cast("decimal(20, 6)").cast("double")
