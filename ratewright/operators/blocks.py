"""Block-partitioned joins: shuffle the rows once into a few large blocks, then route both keys' lookup tables to them.

A regular join shuffles the rows once per key, and partial aggregation afterwards barely helps, as few rows in a
partition share the other key. Here each lookup row and each partial sum is shuffled once per block that uses its key.
"""

import threading
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import replace
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from ratewright.functions.draws import id_columns
from ratewright.operators.joins import skew_aware_join
from ratewright.operators.salting import SaltingPlan, plan_salting
from ratewright.operators.sizing import (
    fits_broadcast,
    get_shuffle_partitions,
    estimate_size_in_bytes,
)

# Target compressed block size, with at least one block per core. Tasks stream blocks rather than hold them in memory.
BLOCK_BYTES = 256 * 2**20
# Maximum compressed size per task of the partition key's table for a hash join. Larger tables use a sort-merge join.
_HASH_JOIN_MAX_BYTES = 64 * 2**20


class BlockPartitionedLookup(AbstractContextManager):
    """Inner lookup joins on two keys. Rows are partitioned by ``partition_key``, with hot keys salted over all blocks.

    The rows are partitioned the first time a table is too large to broadcast, and stay cached until the context exits.

    :param columns: SQL expressions for the columns to retain besides the two keys.
    :param origin: a table of the same size and with the same hot keys, if ``rows`` is derived from joins.
    """

    def __init__(
        self,
        rows: DataFrame,
        partition_key: str,
        other: str,
        columns: Sequence[str],
        origin: DataFrame | None = None,
    ):
        self._rows = rows
        self._home = partition_key
        self._other = other
        self._columns = [partition_key, other, *columns]
        self._origin = rows if origin is None else origin
        self._laid_out: DataFrame | None = None
        self._cached: list[DataFrame] = []
        self._lock = threading.Lock()

    def join(self, **tables: DataFrame) -> DataFrame:
        """Inner join the rows with the lookup tables. Pass each table under the name of its join key."""
        # Lock so that concurrent jobs share one partitioned DataFrame instead of each building their own.
        with self._lock:
            return self._join(tables)

    def _join(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        if self._laid_out is None and not all(map(fits_broadcast, tables.values())):
            self._laid_out = self._lay_out()
        rows = self._laid_out
        if rows is None:
            rows = self._rows.selectExpr(
                *dict.fromkeys([*self._columns, *id_columns(self._rows)])
            )
        # Join on the other key first, while the rows are still sorted by it.
        for key in sorted(tables, key=[self._other, self._home].index):
            if fits_broadcast(tables[key]):
                rows = skew_aware_join(rows, tables[key], key, "inner")
            else:
                replicated = self._copies(tables[key], key).withColumnsRenamed(
                    {key: "_key", "_block": "_target"}
                )
                rows = rows.join(
                    replicated, expr(f"{key} = _key AND _block = _target")
                ).drop("_key", "_target")
        return rows

    def keep(self, joined: DataFrame, *columns: str) -> DataFrame:
        """Cache and return these columns derived from a :meth:`join`, and use the result for subsequent joins."""
        self._columns = [self._home, self._other, *columns]
        id_cols = [
            name
            for name in (*id_columns(self._rows), "_block")
            if name in joined.columns
        ]
        self._rows = self._cache(
            joined.select(*dict.fromkeys([*self._columns, *id_cols]))
        )
        self._laid_out = self._rows if "_block" in id_cols else None
        return self._rows

    def is_spread(self) -> Column | None:
        """Return a predicate for hot partition keys, whose rows span several blocks, or ``None`` if there are none."""
        return expr(f"{self._salting.sql} > 1") if self._salting.pieces else None

    def __exit__(self, *exc_info) -> None:
        for rows in reversed(self._cached):
            rows.unpersist()

    @cached_property
    def _count(self) -> int:
        count_by_size = min(
            estimate_size_in_bytes(self._origin) // BLOCK_BYTES,
            get_shuffle_partitions(self._origin),
        )
        return max(
            count_by_size, self._origin.sparkSession.sparkContext.defaultParallelism
        )

    @cached_property
    def _salting(self) -> SaltingPlan:
        # A block is larger than a shuffle partition, so the hot key threshold scales up by the same ratio.
        plan = plan_salting(self._origin, self._home)
        threshold = get_shuffle_partitions(self._origin) / self._count
        return replace(
            plan,
            pieces={
                key: self._count
                for key, n_salts in plan.pieces.items()
                if n_salts > threshold
            },
        )

    @cached_property
    def _wanted(self) -> DataFrame:
        """The routing table that maps each value of the other key to the blocks containing it."""
        routing = self._laid_out.select(self._other, "_block").distinct()
        return self._cache(
            routing.repartition(self._count, self._other).sortWithinPartitions(
                self._other
            )
        )

    def _lay_out(self) -> DataFrame:
        salt_cols = [
            name
            for name in (self._other, *id_columns(self._rows), "_block")
            if name in self._rows.columns
        ]
        salted = self._salting.salt(self._rows, salt_cols).selectExpr(
            *self._columns, self._block("_salt")
        )
        return self._cache(
            salted.repartitionById(self._count, "_block").sortWithinPartitions(
                self._other, "_block"
            )
        )

    def _block(self, salt_col: str) -> str:
        return f"int((pmod(xxhash64(string({self._home})), {self._count}) + {salt_col}) % {self._count}) AS _block"

    def _copies(self, table: DataFrame, key: str) -> DataFrame:
        if key == self._other:
            replicated = self._wanted.join(table.hint("merge"), key)
            return replicated.repartitionById(self._count, "_block").hint("merge")
        replicated = self._salting.copy(table).selectExpr(
            "* EXCEPT (_copy)", self._block("_copy")
        )
        use_hash_join = (
            estimate_size_in_bytes(table) <= _HASH_JOIN_MAX_BYTES * self._count
        )
        return replicated.repartitionById(self._count, "_block").hint(
            "shuffle_hash" if use_hash_join else "merge"
        )

    def _cache(self, rows: DataFrame) -> DataFrame:
        # Spark shares a cache among identical plans. A unique plan keeps one fit from unpersisting another's blocks.
        self._cached.append(rows.filter(lit(uuid4().hex).isNotNull()).persist())
        return self._cached[-1]
