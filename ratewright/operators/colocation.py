"""Stored tables that share a bucket layout, so they can be joined without a shuffle.

Tables are bucketed by the join key and a salt. A hot key's rows are spread over many buckets, and a lookup table
replicates its row for that key to each of them. The store has no metastore to track bucketing, so the layout is
saved in the commit's details and registered with the Spark catalog whenever a table is read.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratewright.operators.salting import SaltingPlan, plan_salting
from ratewright.operators.sizing import get_shuffle_partitions
from ratewright.sources.folders import HadoopFolder
from ratewright.sources.store import Commit


@dataclass(frozen=True)
class BucketLayout:
    """Describes how rows are assigned to ``n_buckets`` buckets by a salted key."""

    salting: SaltingPlan
    n_buckets: int

    @classmethod
    def plan(cls, rows: DataFrame, key: str, count_col: str | None = None) -> Self:
        """Plan a layout with one bucket per shuffle partition. ``count_col`` is passed to ``plan_salting``."""
        return cls(plan_salting(rows, key, count_col), get_shuffle_partitions(rows))

    @classmethod
    def of(cls, commit: Commit, name: str) -> Self:
        """Load the layout that a commit's table was written with."""
        key, key_type, salt_counts, n_buckets = commit.details["layouts"][name]
        return cls(SaltingPlan(key, key_type, dict(salt_counts)), n_buckets)

    @property
    def keys(self) -> list[str]:
        """The bucketing columns."""
        return [self.salting.key, "_salt"]

    def write_rows(
        self, commit: Commit, name: str, rows: DataFrame, salt_cols: Sequence[str] = ()
    ) -> None:
        """Write a table with any number of rows per key. ``salt_cols`` is passed to :meth:`SaltingPlan.salt`."""
        self._write(commit, name, self.salting.salt(rows, salt_cols))

    def write_lookup(self, commit: Commit, name: str, table: DataFrame) -> None:
        """Write a lookup table with one row per key, to be joined with rows in this layout."""
        self._write(
            commit, name, self.salting.copy(table).withColumnRenamed("_copy", "_salt")
        )

    def _write(self, commit: Commit, name: str, rows: DataFrame) -> None:
        # Align partitions with buckets so that each bucket is written as one file.
        writer = rows.repartition(self.n_buckets, *self.keys).write.bucketBy(
            self.n_buckets, *self.keys
        )
        with _temp_table_name(commit.spark) as temp_table:
            writer.sortBy(*self.keys).saveAsTable(
                temp_table, "parquet", path=_table_uri(commit, name)
            )
        salting = self.salting
        metadata = [
            salting.key,
            salting.key_type,
            list(salting.pieces.items()),
            self.n_buckets,
        ]
        commit.schemas[name], commit.details.setdefault("layouts", {})[name] = (
            rows.schema.jsonValue(),
            metadata,
        )


def read_bucketed(commit: Commit, name: str) -> DataFrame:
    """Read a table written by a :class:`BucketLayout`, registering its bucketing with Spark."""
    layout = BucketLayout.of(commit, name)
    columns = StructType.fromJson(commit.schemas[name]).toNullable().toDDL()
    keys = ", ".join(layout.keys)
    location = _table_uri(commit, name).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(commit.spark) as temp_table:
        commit.spark.sql(
            f"CREATE TABLE {temp_table} ({columns}) USING parquet LOCATION '{location}'"
            f" CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {layout.n_buckets} BUCKETS"
        )
        return commit.spark.table(temp_table)


def colocated_join(
    rows_ref: tuple[Commit, str], lookup_ref: tuple[Commit, str], how: str = "left"
) -> DataFrame:
    """Run a bucketed join of stored rows with a stored lookup table, each identified by its commit and name."""
    layout = BucketLayout.of(*rows_ref)
    if layout != BucketLayout.of(*lookup_ref):
        raise ValueError(f"{rows_ref[1]} and {lookup_ref[1]} are not divided alike")
    return (
        read_bucketed(*rows_ref)
        .join(read_bucketed(*lookup_ref), layout.keys, how)
        .drop("_salt")
    )


def _table_uri(commit: Commit, name: str) -> str:
    return HadoopFolder(commit.spark, f"{commit.path}/{name}").uri()


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Dropping an external table keeps its files."""
    temp_table = f"ratewright_{uuid4().hex}"
    try:
        yield temp_table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {temp_table}")
