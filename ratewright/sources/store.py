"""Store results as Parquet tables with atomic commits.

Every write goes to a new numbered folder, ``<store>/000007-<label>/<table>``, and becomes visible only once that
folder contains its commit marker. Nothing is overwritten or deleted, so a failed job leaves earlier tables
usable, and a rerun neither loses nor duplicates rows. A store supports only one writer at a time.
"""

import itertools
import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratewright.sources.folders import HadoopFolder
from ratewright.sources.scratch import new_scratch_path

COMMIT_MARKER = "_COMMITTED"
_COMMIT_FOLDER_PATTERN = re.compile(r"(?P<number>[0-9]+)-(?P<label>.+)")


@dataclass
class Commit:
    """A set of tables written together, with JSON-serializable metadata in ``details``."""

    spark: SparkSession
    path: str
    number: int
    label: str
    schemas: dict[str, dict] = field(default_factory=dict)
    details: dict = field(default_factory=dict)

    def write(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a table and return it as read back from storage. Each partition is a separate Parquet folder."""
        rows.write.parquet(f"{self.path}/{name}", partitionBy=partition_by)
        self.schemas[name] = rows.schema.jsonValue()
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """Read a table from this commit."""
        return read_from_commits([self], name)


def read_from_commits(commits: list[Commit], name: str) -> DataFrame:
    """Read the union of a table's rows across ``commits``, using the last commit's schema."""
    schema = StructType.fromJson(commits[-1].schemas[name])
    paths = [f"{commit.path}/{name}" for commit in commits]
    return commits[-1].spark.read.schema(schema).parquet(*paths).select(*schema.names)


class Store:
    """A log of the commits present when the store was opened, plus those made through this instance.

    Commit markers are read lazily, newest first, so finding the latest tables doesn't require reading the full history.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self._folder = HadoopFolder(spark, path or new_scratch_path(spark))
        self.path = self._folder.path
        matches = filter(
            None, map(_COMMIT_FOLDER_PATTERN.fullmatch, self._folder.names())
        )
        self._started = [
            (int(match["number"]), match["label"], match[0]) for match in matches
        ]
        self._numbers = itertools.count(
            1 + max((number for number, _, _ in self._started), default=0)
        )
        self._opened: dict[str, Commit | None] = {}

    def _open(self, number: int, label: str, folder: str) -> Commit | None:
        if folder not in self._opened:
            marker_json = self._folder.read_text(f"{folder}/{COMMIT_MARKER}")
            commit_args = (f"{self.path}/{folder}", number, label)
            self._opened[folder] = (
                Commit(self.spark, *commit_args, **json.loads(marker_json))
                if marker_json
                else None
            )
        return self._opened[folder]

    def _finished(self, label: str | None = None) -> Iterator[Commit]:
        entries = sorted(
            (entry for entry in self._started if label in (None, entry[1])),
            reverse=True,
        )
        return filter(None, itertools.starmap(self._open, entries))

    @contextmanager
    def commit(self, label: str) -> Iterator[Commit]:
        """Start a commit. Its tables become visible once the ``with`` block exits without an error."""
        number = next(self._numbers)
        folder = f"{number:06d}-{label}"
        commit = Commit(self.spark, f"{self.path}/{folder}", number, label)
        yield commit
        metadata = {"schemas": commit.schemas, "details": commit.details}
        self._folder.write_text(f"{folder}/{COMMIT_MARKER}", json.dumps(metadata))
        self._opened[folder] = commit
        self._started.append((number, label, folder))

    def publish(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Commit a new version of one table and return it as read back from storage."""
        with self.commit(name) as commit:
            return commit.write(name, rows, partition_by)

    def find(self, label: str) -> Commit | None:
        """Return the latest commit with this label, or ``None`` if there is none."""
        return next(self._finished(label), None)

    def newest_first(self, name: str) -> Iterator[Commit]:
        """Iterate over the commits that contain the table, newest first."""
        return (commit for commit in self._finished() if name in commit.schemas)

    def holds(self, name: str) -> bool:
        """Return whether any commit contains the table."""
        return any(self.newest_first(name))

    def _require(self, name: str) -> None:
        if not self.holds(name):
            raise LookupError(f"{self.path} holds no table named {name!r}")

    def history(self, name: str) -> list[Commit]:
        """Return the commits that contain the table, oldest first. Raise ``LookupError`` if there are none."""
        self._require(name)
        return list(self.newest_first(name))[::-1]

    def latest(self, name: str) -> DataFrame:
        """Read the latest version of a table that each commit fully replaces."""
        self._require(name)
        return next(self.newest_first(name)).read(name)

    def appended(self, name: str) -> DataFrame:
        """Read an append-only table as the union of its rows across all commits."""
        return read_from_commits(self.history(name), name)
