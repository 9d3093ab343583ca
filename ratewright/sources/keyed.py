"""A persisted table with one current row per key, updated through upserts."""

from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, lit, row_number

from ratewright.sources.store import Commit, Store, read_from_commits

# Each upsert slows down reads, so compact the table into a new snapshot after this many.
UPSERTS_PER_SNAPSHOT = 16


class KeyedTable:
    """A merge-on-read table stored as a snapshot plus later upserts, so small changes write small files.

    The first upsert serves as the initial snapshot. Key comparisons are null-safe.
    """

    def __init__(self, store: Store, name: str, key: Sequence[str]):
        self._store = store
        self._name = name
        self._snapshot_name = f"{name}_snapshot"
        self._key = list(key)

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self._store.holds(self._name)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        base_commit, *upsert_commits = self._since_snapshot()
        snapshot_df = base_commit.read(
            self._snapshot_name
            if self._snapshot_name in base_commit.schemas
            else self._name
        )
        if not upsert_commits:
            return snapshot_df.drop("_commit")
        changes_df = read_from_commits(upsert_commits, self._name)
        if len(upsert_commits) > 1:
            latest_window = Window.partitionBy(*self._key).orderBy(desc("_commit"))
            changes_df = changes_df.withColumn(
                "_age", row_number().over(latest_window)
            ).filter("_age = 1")
        return self._overlay(
            snapshot_df.drop("_commit"), changes_df.drop("_commit", "_age")
        )

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the current rows whose keys appear in ``rows``."""
        return self._join_keys(
            self.read(), rows.select(*self._key).distinct(), "left_semi"
        )

    def upsert(self, commit: Commit, changes_df: DataFrame) -> DataFrame:
        """Write ``changes_df``, which must have unique keys, to ``commit`` and return it as read back from storage.

        The changes replace existing rows with the same keys once the commit completes.
        """
        written_df = commit.write(
            self._name, changes_df.withColumn("_commit", lit(commit.number))
        ).drop("_commit")
        if self.exists() and len(self._since_snapshot()) > UPSERTS_PER_SNAPSHOT:
            commit.write(self._snapshot_name, self._overlay(self.read(), written_df))
        return written_df

    def merge(
        self,
        source_df: DataFrame,
        resolve: Callable[[DataFrame], DataFrame],
        commit: Commit | None = None,
    ) -> None:
        """Union ``source_df`` with the existing rows that share its keys, apply ``resolve`` and upsert the result.

        ``resolve`` must reduce its input to one row per key. Other existing rows are not rewritten. The changes are
        added to ``commit`` if given, and otherwise written in a new commit.
        """
        candidates_df = (
            self.matching(source_df).unionByName(source_df)
            if self.exists()
            else source_df
        )
        with (
            self._store.commit(self._name) if commit is None else nullcontext(commit)
        ) as active_commit:
            self.upsert(active_commit, resolve(candidates_df))

    def _since_snapshot(self) -> list[Commit]:
        recent_commits = []
        for commit in self._store.newest_first(self._name):
            recent_commits.append(commit)
            if self._snapshot_name in commit.schemas:
                return recent_commits[::-1]
        return self._store.history(self._name)

    def _overlay(self, rows: DataFrame, changes_df: DataFrame) -> DataFrame:
        return self._join_keys(rows, changes_df, "left_anti").unionByName(changes_df)

    def _join_keys(self, rows: DataFrame, other: DataFrame, how: str) -> DataFrame:
        keys_df = other.selectExpr(*(f"{name} AS _{name}" for name in self._key))
        return rows.join(
            keys_df,
            expr(" AND ".join(f"{name} <=> _{name}" for name in self._key)),
            how,
        )
