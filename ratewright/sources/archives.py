"""Read zipped exports from a folder or a table of ``archive_id`` and ``content``. Corrupt archives never fail a job."""

import json
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from ratewright.sources import unzip, zip_source
from ratewright.sources.folders import HadoopFolder
from ratewright.sources.tables import read_table, table_digest

# Layout of an export inside an archive: one folder containing two files.
EXPORT_FOLDER = "export"
RATINGS_FILE = "ratings.dat"
MOVIES_FILE = "movies.dat"
RATINGS_MEMBER = f"{EXPORT_FOLDER}/{RATINGS_FILE}"
MOVIES_MEMBER = f"{EXPORT_FOLDER}/{MOVIES_FILE}"

# Use the file stem as the archive ID if it is a plain integer; otherwise hash the file name.
_ARCHIVE_ID_EXPR = r"""coalesce(try_cast(regexp_extract(file_name, '^(0|-?[1-9][0-9]*)[.]zip$') AS bigint),
    xxhash64(file_name)) AS archive_id"""

# Pickle these modules by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(unzip)
cloudpickle.register_pickle_by_value(zip_source)


class ArchiveFolder(NamedTuple):
    """A folder of zip files of any size, which tasks read in place."""

    spark: SparkSession
    uri: str

    def unzip(self, members: Sequence[str], with_text: bool) -> DataFrame:
        """Read the given members through the zip data source and add each file's ``archive_id``."""
        self.spark.dataSource.register(zip_source.ZipMembers)
        options = {
            "members": json.dumps(members),
            "minPartitions": self.spark.sparkContext.defaultParallelism,
        }
        members_df = self.spark.read.load(
            self.uri, zip_source.ZipMembers.name(), text=with_text, **options
        )
        return members_df.selectExpr(_ARCHIVE_ID_EXPR, "* EXCEPT (file_name)")


Archives = DataFrame | ArchiveFolder


def export_member_names(folder: str) -> tuple[str, str]:
    """Return the ratings and movies member names for an export stored under ``folder`` in an archive."""
    return f"{folder}/{RATINGS_FILE}", f"{folder}/{MOVIES_FILE}"


def read_archives(spark: SparkSession, data_dir: str) -> Archives:
    """Read the ``rating_archives`` table, falling back to the zip files in ``data_dir`` if the table is missing."""
    folder = HadoopFolder(spark, data_dir)
    if not folder.has_any("rating_archives.parquet") and folder.has_any("*.zip"):
        is_seekable = folder.uri().partition(":")[0] in zip_source.SCHEMES
        return (
            ArchiveFolder(spark, folder.uri())
            if is_seekable
            else read_archive_files(spark, data_dir)
        )
    return read_table(spark, data_dir, "rating_archives")


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Load the zip files under ``path`` (up to 2 GB each) as a DataFrame. Works on any file system Spark supports."""
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path)
    )
    return files_df.select("_metadata.file_name", "content").selectExpr(
        _ARCHIVE_ID_EXPR, "*"
    )


def archives_digest(archives: Archives, members: Sequence[str]) -> str:
    """Return a checksum covering the archive IDs and given members, independent of archive order and location."""
    if isinstance(archives, ArchiveFolder):
        return table_digest(archives.unzip(members, with_text=False))
    return table_digest(archives.select("archive_id", "content"))


def unpack(
    archives: Archives, members: Sequence[str], with_text: bool = True
) -> DataFrame:
    """Extract the given members from every archive, for :func:`summarize_members` and :func:`extract_member_lines`.

    Each member must be decompressed by a single task. Its text is then repartitioned in blocks, so downstream
    processing of a large archive runs in parallel.
    """
    if isinstance(archives, ArchiveFolder):
        unpacked_df = archives.unzip(members, with_text)
    else:
        unzip_fn = partial(unzip.unzip, members=tuple(members), with_text=with_text)
        unpacked_df = archives.select("archive_id", "content").mapInArrow(
            unzip_fn, from_arrow_schema(unzip.SCHEMA)
        )
    return (
        unpacked_df.repartition("archive_id", "member", "first_line_no")
        if with_text
        else unpacked_df
    )


def summarize_members(unpacked_df: DataFrame) -> DataFrame:
    """Return one row per archive and member, with its uncompressed size in ``n_bytes`` and ``n_lines``.

    ``status`` is ``bad_archive``, ``missing``, ``damaged``, ``empty`` or ``ok``.
    """
    return unpacked_df.where("status IS NOT NULL").select(
        "archive_id", "member", "status", "n_bytes", "n_lines"
    )


def extract_lines_and_statuses(unpacked_df: DataFrame) -> DataFrame:
    """Return one row per line of each intact member, plus one ``status``-only row for every member."""
    lines_df = unpacked_df.selectExpr(
        "*", r"posexplode_outer(split(text, '\n')) AS (offset, line)"
    )
    return lines_df.selectExpr(
        "archive_id", "member", "status", "first_line_no + offset AS line_no", "line"
    )


def extract_member_lines(unpacked_df: DataFrame) -> DataFrame:
    """Return every ``line`` of the intact members with its 1-based ``line_no``."""
    return (
        extract_lines_and_statuses(unpacked_df).where("status IS NULL").drop("status")
    )
