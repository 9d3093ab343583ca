"""A Spark data source that reads members from zip files of any size.

    spark.dataSource.register(ZipMembers)
    spark.read.format("zip_members").option("members", '["export/ratings.dat"]').load("hdfs:///exports")

Each task seeks to the zip central directory and streams one member, so archives are never loaded into memory and only
requested members are fetched. Large files get one partition per member; small files are packed into shared partitions.
"""

import json
import posixpath
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ratewright.sources import unzip

# URI schemes that refer to the same file system in both Hadoop and Arrow.
SCHEMES = ("file", "hdfs", "viewfs", "s3", "gs")
SCHEMA = unzip.SCHEMA.set(0, pa.field("file_name", pa.string()))
# Target partition size when packing small files, and the estimated cost of opening a file, both in bytes.
PARTITION_BYTES = 64 * 2**20
_OPENING_BYTES = 2**16


class UnreadableFileError(Exception):
    """Raised on a file system error. The archive may still be valid, so the task must fail and be retried."""


class _SeekableFile:
    """File wrapper that re-raises read errors as ``UnreadableFileError`` to distinguish them from corruption."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self.seek = file.seek
        self.tell = file.tell
        self.seekable = file.seekable

    def read(self, size: int | None = None) -> bytes:
        remaining = max(self._file.size() - self._file.tell(), 0)
        try:
            return self._file.read(
                remaining if size is None or size < 0 else min(size, remaining)
            )
        except OSError as error:
            raise UnreadableFileError(error) from error


@dataclass
class _ZipPartition(InputPartition):
    member: str
    paths: list[str]


class _ZipReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self._uri = (
            quote(options["path"], safe="/:@")
            if ":/" in options["path"]
            else options["path"]
        )
        self._members = json.loads(options["members"])
        self._with_text = options.get("text", "true") == "true"
        self._fewest_partitions = int(options.get("minPartitions", "1"))

    def partitions(self) -> list[_ZipPartition]:
        filesystem, directory = fs.FileSystem.from_uri(self._uri)
        file_infos = filesystem.get_file_info(fs.FileSelector(directory))
        costs = {
            info.path: info.size + _OPENING_BYTES
            for info in file_infos
            if info.is_file and info.extension == "zip"
        }
        target_bytes = min(
            PARTITION_BYTES, sum(costs.values()) / self._fewest_partitions
        )
        groups, group_bytes = [[]], 0
        for path in sorted(costs, key=lambda path: (-costs[path], path)):
            if group_bytes >= target_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(path)
            group_bytes += costs[path]
        return [
            _ZipPartition(member, paths) for paths in groups for member in self._members
        ]

    def read(self, partition: _ZipPartition) -> Iterator[pa.RecordBatch]:
        return unzip.iter_record_batches(self._rows(partition), SCHEMA)

    def _rows(self, partition: _ZipPartition) -> Iterator[dict]:
        filesystem, _ = fs.FileSystem.from_uri(self._uri)
        for path in partition.paths:
            with filesystem.open_input_file(path) as file:
                archive_key = {"file_name": posixpath.basename(path)}
                yield from unzip.iter_member_rows(
                    archive_key,
                    _SeekableFile(file),
                    [partition.member],
                    self._with_text,
                )


class ZipMembers(DataSource):
    """Read each ``*.zip`` in a directory, producing a status row per requested member and a row per text block.

    Options: ``members`` (JSON list of member names), ``text`` (false to return only status rows), ``minPartitions``.
    """

    @classmethod
    def name(cls) -> str:
        """Return the format name."""
        return "zip_members"

    def schema(self) -> StructType:
        """Return the fixed output schema."""
        return from_arrow_schema(SCHEMA)

    def reader(self, schema: StructType) -> DataSourceReader:
        """Return the reader that plans and reads the input partitions."""
        return _ZipReader(self.options)
