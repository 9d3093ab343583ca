"""Detect hot keys that would skew a shuffle, and salt them to spread their rows across partitions."""

import math
import threading
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, xxhash64

from ratewright.functions.draws import id_columns
from ratewright.operators.sizing import get_shuffle_partitions

# Fraction of rows sampled to detect hot keys. The sample only affects partitioning, never the result.
HOT_KEY_SAMPLE = 0.02
# Hot keys are split into salt buckets, sized so that about this many fill an average shuffle partition.
SALT_BUCKETS_PER_PARTITION = 8
# Fewer rows than this don't justify a separate salt bucket.
MIN_SALT_BUCKET_ROWS = 8
# Any further key has under 0.1% of the rows and is left to the skew handling of adaptive query execution.
MAX_HOT_KEYS = 1000


@dataclass(frozen=True)
class SaltingPlan:
    """The number of salt buckets for each hot value of a key. Values of any type are identified by their hash."""

    key: str
    key_type: str
    pieces: dict[int, int]

    def salt(self, rows: DataFrame, identity: Sequence[str] = ()) -> DataFrame:
        """Add ``_salt``, the row's salt bucket. It is deterministic, so a retried task assigns the same bucket.

        ``identity`` lists SQL expressions that distinguish rows with the same key. It defaults to the other ID
        columns or, if there are none, to the input partition ID.
        """
        identity = (
            identity
            or [name for name in id_columns(rows) if name != self.key]
            or ["spark_partition_id()"]
        )
        row_hash = f"xxhash64({', '.join([self.key, *identity])})"
        return rows.selectExpr("*", f"int(pmod({row_hash}, {self.sql})) AS _salt")

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt bucket of its key, with the bucket number in ``_copy``."""
        return df.selectExpr("*", f"explode(sequence(0, {self.sql} - 1)) AS _copy")

    @property
    def sql(self) -> str:
        """SQL expression for the number of salt buckets of a row's key."""
        if not self.pieces:
            return "1"
        # Cast first, because equal values of different types hash differently.
        key_hash = f"xxhash64(CAST({self.key} AS {self.key_type}))"
        hashes = ", ".join(f"{hash_value}L" for hash_value in self.pieces)
        entries = ", ".join(
            f"{hash_value}L, {n_buckets}"
            for hash_value, n_buckets in self.pieces.items()
        )
        return f"if({key_hash} IN ({hashes}), map({entries})[{key_hash}], 1)"


def plan_salting(rows: DataFrame, key: str, count: str | None = None) -> SaltingPlan:
    """Build a salting plan for the hot values of ``key``. It is cached, since most tables are joined more than once.

    If per-key counts are already available, pass that table and the name of its ``count`` column to skip sampling.
    """
    with _get_hot_key_lock(rows, key):
        return _find_hot_keys(rows, key, count)


@lru_cache(maxsize=64)
def _get_hot_key_lock(rows: DataFrame, key: str) -> AbstractContextManager:
    """Return the lock for this DataFrame and key, so that concurrent jobs run hot key detection only once."""
    return threading.Lock()


@lru_cache(maxsize=64)
def _find_hot_keys(rows: DataFrame, key: str, count: str | None) -> SaltingPlan:
    key_hash = xxhash64(key).alias("hash")
    if count is None:
        weighted = rows.select(key_hash, lit(1).alias("n")).sample(
            HOT_KEY_SAMPLE, seed=0
        )
    else:
        weighted = rows.select(key_hash, col(count).alias("n")).filter("n > 0")
    totals = weighted.rollup("hash").agg(F.sum("n").alias("n"))
    key_counts = dict(totals.orderBy(desc("n"), "hash").take(MAX_HOT_KEYS + 1))
    total_rows = key_counts.pop(None, 0)
    total_buckets = SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(rows)
    bucket_size = max(
        total_rows / total_buckets,
        MIN_SALT_BUCKET_ROWS * (1 if count else HOT_KEY_SAMPLE),
    )
    buckets_by_hash = {h: math.ceil(n / bucket_size) for h, n in key_counts.items()}
    return SaltingPlan(
        key,
        rows.schema[key].dataType.simpleString(),
        {h: n for h, n in buckets_by_hash.items() if n > 1},
    )
