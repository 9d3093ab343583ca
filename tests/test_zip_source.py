"""Tests for reading members from directories of zip files. The corrupt archives are synthetic test data."""

import json
import zipfile

import pyarrow.parquet as pq
import pytest

from ratewright.plans import loading
from ratewright.sources import unzip, zip_source
from ratewright.sources.archives import (
    MOVIES_MEMBER,
    RATINGS_MEMBER,
    ArchiveFolder,
    archives_digest,
    read_archives,
)
from tests import sample_tables
from tests.comparing import assert_same_rows
from tests.test_loading import read_member_lines, read_archive_members


def test_zip_files_yield_same_statuses_and_lines_as_archive_table(
    spark, odd_dir, tmp_path
):
    zip_dir = tmp_path / "zipped 100% #1"
    zip_dir.mkdir()
    for row in pq.read_table(f"{odd_dir}/rating_archives.parquet").to_pylist():
        (zip_dir / f"{row['archive_id']}.zip").write_bytes(row["content"] or b"")
    assert isinstance(read_archives(spark, str(zip_dir)), ArchiveFolder)
    expected_statuses = [
        (*member_key, status)
        for member_key, (status, _) in read_archive_members(odd_dir).items()
    ]
    assert_same_rows(
        loading.check_archives(spark, str(zip_dir)).drop("n_bytes", "n_lines"),
        expected_statuses,
    )
    assert_same_rows(
        loading.scan_archive_member(spark, str(zip_dir)),
        read_member_lines(odd_dir, RATINGS_MEMBER),
    )


def test_seeks_to_member_at_five_gib_offset(spark, tmp_path):
    # Seeking past the end creates a sparse file, so the gap before the member uses no disk space.
    with open(tmp_path / "7.zip", "wb") as file:
        file.seek(5 * 2**30)
        with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as archive:
            archive.writestr(RATINGS_MEMBER, "first\r\nlast")
    assert_same_rows(
        loading.scan_archive_member(spark, str(tmp_path)),
        [(7, 1, "first"), (7, 2, "last")],
    )


def test_partitions_by_member_and_coalesces_small_files(tmp_path):
    for name, size in {"large": 2**30, "a": 10, "b": 10}.items():
        with open(tmp_path / f"{name}.zip", "wb") as file:
            file.truncate(size)
    members = [RATINGS_MEMBER, MOVIES_MEMBER]
    source = zip_source.ZipMembers(
        {"path": str(tmp_path), "members": json.dumps(members)}
    )
    actual = [
        (partition.member, len(partition.paths))
        for partition in source.reader(source.schema()).partitions()
    ]
    assert actual == [(member, n_files) for n_files in (1, 2) for member in members]


def test_filesystem_error_is_not_treated_as_corrupt_archive():
    class FailingFile:
        seek = tell = seekable = staticmethod(lambda *args: 0)

        def size(self):
            return 1000

        def read(self, size):
            raise OSError("connection reset")

    with pytest.raises(zip_source.UnreadableFileError):
        list(
            unzip.iter_member_rows(
                {}, zip_source._SeekableFile(FailingFile()), [RATINGS_MEMBER], True
            )
        )


def test_directory_digest_changes_with_member_content(spark, tmp_path):
    def write_and_digest(line: bytes) -> str:
        (tmp_path / "export.zip").write_bytes(
            sample_tables.zipped({RATINGS_MEMBER: line})
        )
        return archives_digest(read_archives(spark, str(tmp_path)), [RATINGS_MEMBER])

    assert write_and_digest(b"1::2::3::4") != write_and_digest(b"1::2::5::4")
