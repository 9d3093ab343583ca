"""Joins between a large, skewed table and a lookup table with one or a few rows per key."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, isnotnull

from ratewright.functions.draws import id_columns
from ratewright.operators.salting import SaltingPlan, plan_salting
from ratewright.operators.sizing import (
    fits_broadcast,
    fits_hash_join,
    with_size_statistics,
    get_shuffle_partitions,
)

# Size of the prefilter bitmap (a single-hash Bloom filter), regardless of the number of keys.
SIEVE_BITS = 2**26


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    *,
    null_safe: bool = False,
    unique: bool = True,
    origin: DataFrame | None = None,
    count: str | None = None,
    identity: Sequence[str] = (),
) -> DataFrame:
    """Join ``rows`` with ``table`` on ``key`` without sending all rows of a hot key to one task.

    A table within the broadcast threshold is broadcast. Otherwise both sides are shuffled, with the rows of each
    hot key salted over several partitions and the table's rows for that key replicated to each. A shuffle hash join
    is used when the table is small enough, which avoids sorting the rows.

    :param how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    :param null_safe: let a null key match a null key.
    :param unique: false if the table may have many rows per key, which rules out a shuffle hash join. The table's
        own hot keys are then salted too, and the matching ``rows`` are replicated for each salt value.
    :param origin: the DataFrame to scan for hot keys instead of ``rows``: the source of a chain of joins, so that
        detection doesn't execute the chain, or for a stream the data already ingested.
    :param count: a column of ``origin``, or else of ``table``, with precomputed row counts per key, to skip the scan.
    :param identity: columns or expressions that distinguish rows with the same key; see :meth:`SaltingPlan.salt`.
    """
    if fits_broadcast(table):
        return _join(rows, broadcast(table), key, how, null_safe)
    use_hash_join = unique and fits_hash_join(table)
    skew_source = (
        origin
        if origin is not None and key in origin.columns
        else table if count else rows
    )
    if not unique and how in ("left", "inner"):
        rows, table = _salt_join_inputs(
            rows, table if null_safe else table.filter(isnotnull(key)), key
        )
    if (
        not skew_source.isStreaming
        and (salting := plan_salting(skew_source, key, count)).pieces
    ):
        rows = salting.salt(rows, identity)
        table = salting.copy(table)
    return _join(
        rows,
        table.hint("shuffle_hash") if use_hash_join else table,
        key,
        how,
        null_safe,
    )


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs in ``keys_df``, plus some false positives. The key types must match.

    Use before a join to keep most unmatched rows out of its shuffle. No row is shuffled; only a bitmap is broadcast.
    """
    bit_index = f"pmod(xxhash64({key}), {SIEVE_BITS})"
    word = f"{bit_index} div 64"
    bit = f"int({bit_index} % 64)"
    bitmap = keys_df.groupBy(expr(f"{word} AS _word")).agg(
        expr(f"bit_or(shiftleft(1L, {bit})) AS _bits")
    )
    return rows.join(
        broadcast(bitmap),
        expr(f"{word} = _word AND bit_get(_bits, {bit}) = 1"),
        "left_semi",
    )


class IterativeLookup(AbstractContextManager):
    """Repeated inner lookup joins against the same rows, as in an iterative fit.

    When the tables are too large to broadcast, the rows are repartitioned only once per join key and stay cached
    until the context exits. Subsequent joins shuffle only the tables.
    """

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._by_key: dict[str, tuple[SaltingPlan, DataFrame]] = {}

    def join(self, table: DataFrame, key: str) -> DataFrame:
        """Inner join the rows with ``table`` on ``key``."""
        if fits_broadcast(table):
            return skew_aware_join(self._rows, table, key, "inner")
        if key not in self._by_key:
            salting = plan_salting(self._rows, key)
            salted = salting.salt(self._rows)
            self._by_key[key] = (
                salting,
                salted.repartition(
                    get_shuffle_partitions(salted), key, "_salt"
                ).persist(),
            )
        salting, rows = self._by_key[key]
        replicated = salting.copy(table)
        return _join(
            rows,
            replicated.hint("shuffle_hash") if fits_hash_join(table) else replicated,
            key,
            "inner",
        )

    def __exit__(self, *exc_info) -> None:
        for _, rows in self._by_key.values():
            rows.unpersist()


def _salt_join_inputs(
    rows: DataFrame, table: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Salt the table's hot keys, and replicate each row for every salt value of its key."""
    plan = plan_salting(table.groupBy(key).count(), key, "count")
    if not plan.pieces:
        return rows, table
    replicated = (
        plan.copy(rows)
        .withColumnRenamed("_copy", "_wanted_part")
        .withColumn("_parts", expr(plan.sql))
    )
    return replicated, plan.salt(table).withColumnRenamed("_salt", "_part")


def _join(
    rows: DataFrame, table: DataFrame, key: str, how: str, null_safe: bool = False
) -> DataFrame:
    condition = f"{key} <=> _key" if null_safe else f"{key} = _key"
    if "_salt" in rows.columns:
        condition += " AND _salt = _copy"
    if "_part" in table.columns:
        condition += " AND _wanted_part = _part"
    joined = rows.join(table.withColumnRenamed(key, "_key"), expr(condition), how)
    if "_part" in table.columns:
        # A salted key always has matches, so drop unmatched replicas from salt values that happen to be empty.
        joined = joined.filter("_part IS NOT NULL OR _parts = 1")
    return joined.drop("_key", "_salt", "_copy", "_part", "_wanted_part", "_parts")


def null_safe_anti_join(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Return the rows with no match in ``other`` on all shared columns. Nulls compare equal; duplicates are kept.

    ``other`` is first prefiltered by the hashes of ``rows``. Those are small enough to broadcast for a sizeable batch,
    which is then checked against a long history without shuffling that history.
    """
    join_key = (
        f"struct({', '.join(name for name in rows.columns if name in other.columns)})"
    )
    hashes = with_size_statistics(
        rows.selectExpr(f"xxhash64({join_key}) AS _hash").distinct()
    )
    candidates = skew_aware_join(
        other.selectExpr("*", f"xxhash64({join_key}) AS _hash"),
        hashes,
        "_hash",
        "left_semi",
    )
    existing_keys = with_size_statistics(
        candidates.selectExpr(f"{join_key} AS _shared").distinct()
    )
    # Exact duplicates have the same ids, so the salt can only distinguish them by input partition.
    keyed = rows.selectExpr("*", f"{join_key} AS _shared")
    identity = [*id_columns(rows), "spark_partition_id()"]
    return skew_aware_join(
        keyed, existing_keys, "_shared", "left_anti", identity=identity
    ).select(*rows.columns)
