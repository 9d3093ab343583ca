"""Table size estimates for choosing a join strategy."""

from pyspark.sql import DataFrame

from ratewright.sources.scratch import materialize

# This much compressed data expands to a hash table of roughly 100 MB.
_HASH_JOIN_BYTES_PER_TASK = 16 * 2**20


def estimate_size_in_bytes(table: DataFrame) -> int:
    """Return the optimiser's size estimate for the table, derived from file sizes. Does not trigger a Spark job."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = table.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_in_bytes(table) <= sql_conf.autoBroadcastJoinThreshold()


def get_shuffle_partitions(table: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the table's session."""
    return int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_hash_join(table: DataFrame) -> bool:
    """Return whether each shuffle partition of the table fits in a task's memory, assuming unique join keys."""
    return estimate_size_in_bytes(
        table
    ) <= _HASH_JOIN_BYTES_PER_TASK * get_shuffle_partitions(table)


def with_size_statistics(table: DataFrame) -> DataFrame:
    """Return the table with size statistics that are reliable enough for join planning.

    Spark estimates an aggregate or a join to be about as large as its input, or larger. Unless that estimate
    is already within the broadcast threshold, the table is materialised to obtain its actual size.
    """
    return table if fits_broadcast(table) else materialize(table)
