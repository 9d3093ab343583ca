"""Schemas and readers for the input tables, each a file or folder of files at ``<folder>/<name>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratewright.functions.ratings import is_rating_in_range
from ratewright.sources.folders import HadoopFolder

RATING_SCHEMA = "user_id bigint, item_id bigint, rating double, rated_at timestamp_ntz"
MOVIE_SCHEMA = "item_id bigint, title string, genres string"
LINE_SCHEMA = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "ratings": f"rating_id bigint, {RATING_SCHEMA}",
    "probe_ratings": f"rating_id bigint, {RATING_SCHEMA}",
    "audit_ratings": f"rating_id bigint, {RATING_SCHEMA}",
    "movies": MOVIE_SCHEMA,
    "rating_feed": f"event_id bigint, {RATING_SCHEMA}, received_at timestamp_ntz",
    "movie_updates": f"update_id bigint, {MOVIE_SCHEMA}, withdrawn boolean, changed_at timestamp_ntz",
    "score_requests": "request_id bigint, user_id bigint, item_id bigint, requested_at timestamp_ntz",
    "rating_lines": LINE_SCHEMA,
    "movie_lines": LINE_SCHEMA,
    "rating_archives": "archive_id bigint, file_name string, content binary",
}

# Approximate input bytes per core in each micro-batch when a stream processes a backlog.
MICRO_BATCH_BYTES_PER_CORE = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_valid_ratings(
    spark: SparkSession, data_dir: str, name: str = "ratings"
) -> DataFrame:
    """Read a ratings table, keeping only rows whose rating is in the valid range."""
    return read_table(spark, data_dir, name).where(is_rating_in_range())


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a streaming file source."""
    if not HadoopFolder(spark, data_dir).has_any(f"{name}.parquet"):
        raise FileNotFoundError(f"{data_dir}/{name}.parquet")
    batch_bytes = MICRO_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file source accepts a single file only as a glob; the braces form a glob that matches just this name.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def table_digest(df: DataFrame) -> str:
    """Return a checksum of the table's values, independent of row order and location."""
    count_and_hash = df.selectExpr(
        "count(*)", "sum(CAST(xxhash64(*) AS decimal(38)))"
    ).first()
    return ":".join(map(str, count_and_hash))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, preserving their order. Uses Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)
