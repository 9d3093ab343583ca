"""Row numbering and ranking that avoid moving all rows, or all rows of a group, into a single partition."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    substring,
)

from ratewright.operators.joins import skew_aware_join
from ratewright.operators.sizing import with_size_statistics, get_shuffle_partitions
from ratewright.sources.scratch import materialize

RANGES_PER_PARTITION = 8


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str | Column],
    by: Sequence[str] = (),
    name: str = "pos",
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by ``order_by``, which must have no ties.

    The rows are range-partitioned and sorted. A row's number is its position within its partition plus the
    group's row count in the preceding partitions, so a large group is numbered in parallel.
    """
    partitioned = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    # Both IDs depend on the physical partitioning, so materialize them before they are used.
    indexed = materialize(
        partitioned.select(
            "*",
            struct(spark_partition_id().alias("number"), *by).alias("_range"),
            monotonically_increasing_id().alias("_index"),
        )
    )
    sizes = indexed.groupBy("_range").agg(
        count("*").alias("size"), F.min("_index").alias("start")
    )
    running_window = Window.partitionBy(*(f"_range.{column}" for column in by)).orderBy(
        "_range.number"
    )
    offsets = sizes.select(
        "_range",
        (F.sum("size").over(running_window) - expr("size + start - 1")).alias("_shift"),
    )
    joined = skew_aware_join(indexed, with_size_statistics(offsets), "_range", "inner")
    return joined.select(*df.columns, expr("_index + _shift").alias(name))


def with_tie_group(
    df: DataFrame, measure: str, tolerance: float, row_id: str
) -> DataFrame:
    """Add a 1-based ``tie_group`` by descending ``measure``. A drop of more than ``tolerance`` starts a new group."""
    numbered = with_row_number(df, [desc(measure), row_id], name="_place")
    previous = numbered.selectExpr("_place + 1 AS _place", f"{measure} AS _before")
    is_tied = coalesce(col("_before") - col(measure) <= tolerance, lit(False))
    flagged = numbered.join(previous, "_place", "left").withColumn("_ties", is_tied)
    # The group number is the running count of rows that are not tied with the previous row.
    counted = with_row_number(flagged, ["_place"], by=["_ties"], name="_count")
    return counted.select(
        *df.columns, expr("if(_ties, _place - _count, _count) AS tie_group")
    )


def with_row_number_by_digest(
    df: DataFrame, digest: str, tie_break: str, name: str = "pos"
) -> DataFrame:
    """Like :func:`with_row_number`, but ordered by a hexadecimal digest and without materializing the rows.

    Digests are uniformly distributed, so their prefixes give evenly sized ranges, several per shuffle partition.
    """
    prefix_length = math.ceil(
        math.log(RANGES_PER_PARTITION * get_shuffle_partitions(df), 16)
    )
    bucketed = df.withColumn("_range", substring(digest, 1, prefix_length))
    sizes = bucketed.groupBy("_range").agg(count("*").alias("size"))
    offsets = sizes.selectExpr(
        "_range", "sum(size) OVER (ORDER BY _range) - size AS _shift"
    )
    indexed = bucketed.withColumn(
        "_index",
        F.row_number().over(Window.partitionBy("_range").orderBy(digest, tie_break)),
    )
    return indexed.join(offsets, "_range").select(
        *df.columns, expr("_index + _shift").alias(name)
    )


def top_k_per_group(
    df: DataFrame, measure: str, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows per group by ``measure``, including ties, with their rank in ``place``.

    Spark applies the limit within each input partition before the shuffle.
    """
    rank = F.rank().over(Window.partitionBy(*by).orderBy(desc(measure)))
    return df.withColumn("place", rank).filter(col("place") <= k)


def first_k_per_group(
    df: DataFrame,
    order_by: Sequence[str | Column],
    k: int,
    by: Sequence[str] = (),
    name: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows per group, numbered from 1. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(col(name) <= k)


def with_count_rank(df: DataFrame, count_column: str, name: str) -> DataFrame:
    """Add each row's rank by descending ``count_column``: 1 plus the number of rows with a larger count.

    Only the distinct counts are ranked. Counts that sum to n have fewer than sqrt(2n) distinct values.
    """
    frequencies = df.groupBy(count_column).agg(count("*").alias("size"))
    running_total = F.sum("size").over(Window.orderBy(desc(count_column)))
    ranks = frequencies.select(
        count_column, (running_total - col("size") + 1).alias(name)
    )
    return skew_aware_join(df, with_size_statistics(ranks), count_column)
