"""Tests for reading text files and archives, idempotent loads, and upserts into stored tables."""

import io
import re
import statistics
import zipfile
from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from ratewright.operators.loads import load_new_files
from ratewright.operators.merges import CurrentCatalogue, CurrentRatings
from ratewright.plans import loading, loading_sql
from ratewright.sources import archives, text
from ratewright.sources.archives import MOVIES_MEMBER, RATINGS_MEMBER
from ratewright.sources.store import Store
from ratewright.sources.tables import read_table
from ratewright.streaming.ingest import stream_archive_ingest
from tests import sample_tables
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.stopping import fail_before_commit

EPOCH = datetime(1970, 1, 1)


def read_archive_members(
    data_dir: str,
) -> dict[tuple[int, str], tuple[str, bytes | None]]:
    """Return the status and full contents of the ratings and movies members of every archive."""
    members = {}
    for row in pq.read_table(f"{data_dir}/rating_archives.parquet").to_pylist():
        for name in (RATINGS_MEMBER, MOVIES_MEMBER):
            status, content = "bad_archive", None
            if zipfile.is_zipfile(io.BytesIO(row["content"])):
                try:
                    content = zipfile.ZipFile(io.BytesIO(row["content"])).read(name)
                    status = "ok" if content else "empty"
                except KeyError:
                    status = "missing"
                except zipfile.BadZipFile:
                    status = "damaged"
            members[row["archive_id"], name] = (status, content)
    return members


def read_member_lines(data_dir: str, member: str) -> list[tuple[int, int, str]]:
    return [
        (archive_id, line_no, line.decode(errors="replace"))
        for (archive_id, name), (_, content) in read_archive_members(data_dir).items()
        if name == member
        for line_no, line in enumerate((content or b"").splitlines(), 1)
    ]


def parse_valid_rating(line: str) -> tuple | None:
    match = re.fullmatch(
        r" *(\d{1,18}) *:: *(\d{1,18}) *:: *(\d+(?:\.\d+)?) *:: *(\d{1,10}) *",
        line,
        re.ASCII,
    )
    if match and float(match[3]) <= 5:
        return (
            int(match[1]),
            int(match[2]),
            float(match[3]),
            EPOCH + timedelta(seconds=int(match[4])),
        )
    return None


def test_check_archives_reports_member_status_and_size(spark, any_dir):
    expected = [
        (
            *member_key,
            status,
            *(
                (None, None)
                if content is None
                else (len(content), len(content.splitlines()))
            ),
        )
        for member_key, (status, content) in read_archive_members(any_dir).items()
    ]
    assert_same_rows(loading.check_archives(spark, any_dir), expected)


def test_edge_case_archives_cover_every_status(odd_dir):
    statuses = {status for status, _ in read_archive_members(odd_dir).values()}
    assert statuses == {"bad_archive", "missing", "damaged", "empty", "ok"}


def test_scan_archive_member_returns_numbered_lines(spark, any_dir):
    assert_same_rows(
        loading.scan_archive_member(spark, any_dir),
        read_member_lines(any_dir, RATINGS_MEMBER),
    )


def test_zip_files_round_trip_across_many_blocks(spark, tmp_path):
    lines = [f"{i}é" * (i % 7) for i in range(30_000)] + ["x" * 50_000, "last"]
    content = "".join(
        line + ("\r\n", "\n", "\r")[i % 3] for i, line in enumerate(lines)
    ).encode()
    (tmp_path / "large.zip").write_bytes(sample_tables.zipped({"lines.txt": content}))
    (tmp_path / "notes.txt").write_text("not an archive")
    unpacked_df = archives.unpack(
        archives.read_archive_files(spark, str(tmp_path)), ["lines.txt"]
    )
    assert_same_rows(
        archives.extract_member_lines(unpacked_df).select("line_no", "line"),
        enumerate(lines, 1),
    )
    assert_same_rows(
        archives.summarize_members(unpacked_df).select("n_bytes", "n_lines"),
        [(len(content), len(lines))],
    )


def test_ingest_joins_across_archives_and_is_idempotent(spark, any_dir, tmp_path):
    movies, n_bad_lines = defaultdict(list), 0
    for _, _, line in read_member_lines(any_dir, MOVIES_MEMBER):
        item_id, title, genres = (*line.split("::", 2), "", "")[:3]
        if re.fullmatch(r" *\d{1,18} *", item_id, re.ASCII):
            movies[int(item_id)].append((title, genres))
        else:
            n_bad_lines += 1
    expected = []
    for archive_id, _, line in read_member_lines(any_dir, RATINGS_MEMBER):
        if rating := parse_valid_rating(line):
            expected += [
                (archive_id, *rating, *movie)
                for movie in movies.get(rating[1], [(None, None)])
            ]
        else:
            n_bad_lines += 1

    for _ in range(2):
        assert_same_rows(
            loading.ingest_archives(spark, any_dir, output=str(tmp_path)), expected
        )
    n_unreadable = sum(
        content is None for _, content in read_archive_members(any_dir).values()
    )
    assert (
        Store(spark, str(tmp_path)).latest("quarantine").count()
        == n_bad_lines + n_unreadable
    )


def test_ingests_zip_directory_with_custom_export_folder(spark, tmp_path):
    members = {
        "2024/ratings.dat": b"1::10::4.5::60\n",
        "2024/movies.dat": b"10::Alpha (1995)::A|B\n",
    }
    (tmp_path / "download.zip").write_bytes(sample_tables.zipped(members))
    joined_df = loading.ingest_archives(
        spark, str(tmp_path), export_folder="2024"
    ).drop("archive_id")
    assert_same_rows(
        joined_df, [(1, 10, 4.5, datetime(1970, 1, 1, 0, 1), "Alpha (1995)", "A|B")]
    )


def test_streaming_ingest_records_archives_in_manifest(spark, any_dir, tmp_path):
    parsed = defaultdict(list)
    for archive_id, _, line in read_member_lines(any_dir, RATINGS_MEMBER):
        parsed[archive_id].append(parse_valid_rating(line))
    expected = []
    for (archive_id, name), (_, content) in read_archive_members(any_dir).items():
        if name == RATINGS_MEMBER:
            values = [rating[2] for rating in parsed[archive_id] if rating]
            mean = statistics.fmean(values) if values else None
            expected.append(
                (
                    archive_id,
                    content is not None,
                    len(values),
                    parsed[archive_id].count(None),
                    mean,
                )
            )

    assert_same_rows(
        stream_archive_ingest(spark, any_dir, output=str(tmp_path)), expected
    )
    stored_df = (
        Store(spark, str(tmp_path))
        .appended("archive_ratings")
        .select(*text.RATING_COLUMNS)
    )
    assert_same_rows(
        stored_df,
        [rating for ratings in parsed.values() for rating in ratings if rating],
    )


def test_read_rating_files_keeps_rows_with_unparseable_fields(spark, tmp_path):
    # These lines are synthetic, and most are deliberately malformed.
    lines = [
        "1::2::3.5::60",
        " 007 :: 8 :: -1 :: 0 ",
        "x::::3,5::1e3",
        "1::2::99::9999999999",
    ]
    lines += ["1::2::3", "", "1::2::3::4::"]
    (tmp_path / "a.dat").write_text("\r\n".join(lines))
    (tmp_path / "b.dat").write_text(f"{lines[0]}\n")
    assert_same_rows(
        text.read_rating_files(spark, str(tmp_path)),
        [
            *[(1, 2, 3.5, datetime(1970, 1, 1, 0, 1))] * 2,
            (7, 8, -1.0, EPOCH),
            (None, None, None, None),
            (1, 2, 99.0, datetime(2286, 11, 20, 17, 46, 39)),
        ],
    )


def test_read_movie_files_preserves_titles_verbatim(spark, tmp_path):
    lines = [
        '1::"Quoted" Start: A, B (1999)::A|b ',
        "2::a::b::c",
        " 3 ::a",
        "",
        "x:::y::",
    ]
    (tmp_path / "movies.dat").write_text("\n".join(lines))
    assert_same_rows(
        text.read_movie_files(spark, str(tmp_path)),
        [
            (1, '"Quoted" Start: A, B (1999)', "A|b "),
            (2, "a", "b::c"),
            (3, "a", ""),
            (None, "", ""),
            (None, ":y", ""),
        ],
    )


def test_files_load_exactly_once_across_failures_and_reruns(spark, odd_dir, tmp_path):
    lines_df = read_table(spark, odd_dir, "rating_lines")
    load_new_files(Store(spark, str(tmp_path)), lines_df.filter("file_name = 'a.dat'"))
    with fail_before_commit():
        load_new_files(Store(spark, str(tmp_path)), lines_df)
    for _ in range(2):
        manifest_df = load_new_files(Store(spark, str(tmp_path)), lines_df)
        assert_matches_sql(manifest_df, odd_dir, loading_sql.LOAD_RATING_FILES_SQL)
    expected = [
        (name, *parse_valid_rating(line))
        for _, name, line in lines_df.collect()
        if parse_valid_rating(line)
    ]
    assert_same_rows(Store(spark, str(tmp_path)).appended("ratings"), expected)


def test_ratings_merge_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    feed_df = read_table(spark, odd_dir, "rating_feed")
    for batch_df in (
        feed_df.filter("event_id >= 100"),
        feed_df.filter("event_id < 130"),
        feed_df,
    ):
        current_ratings = CurrentRatings(Store(spark, str(tmp_path)))
        current_ratings.start_from(read_table(spark, odd_dir, "ratings"))
        current_ratings.merge(batch_df)
    assert_matches_sql(
        current_ratings.read(), odd_dir, loading_sql.MERGE_RATING_FEED_SQL
    )


def test_late_catalogue_updates_do_not_overwrite_newer_ones(spark, odd_dir, tmp_path):
    updates_df = read_table(spark, odd_dir, "movie_updates")
    for day in (12, 11, 11):
        catalogue = CurrentCatalogue(Store(spark, str(tmp_path)))
        catalogue.start_from(read_table(spark, odd_dir, "movies"))
        catalogue.merge(updates_df.filter(f"day(changed_at) = {day}"))
    assert_matches_sql(catalogue.read(), odd_dir, loading_sql.MERGE_MOVIE_UPDATES_SQL)
