"""Deduplicated input streams.

Duplicates can arrive arbitrarily late, so no watermark is set and every ID is retained in state. On a cluster, use
the RocksDB state store to keep that state on disk, as ``build_session`` does.
"""

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.ratings import is_valid_rating
from ratewright.sources.tables import stream_table


def read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rating feed, deduplicated by ``event_id``."""
    return stream_table(spark, data_dir, "rating_feed").dropDuplicates(["event_id"])


def read_valid_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events with non-null user and item IDs and an in-range rating, deduplicated by ``event_id``."""
    return (
        stream_table(spark, data_dir, "rating_feed")
        .filter(is_valid_rating())
        .dropDuplicates(["event_id"])
    )


def read_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream prediction requests, deduplicated by ``request_id``."""
    return (
        stream_table(spark, data_dir, "score_requests")
        .drop("requested_at")
        .dropDuplicates(["request_id"])
    )
