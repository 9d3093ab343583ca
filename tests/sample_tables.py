"""Small input tables for tests. All data is synthetic, including the malformed lines and corrupt archives."""

import io
import math
import random
import zipfile
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ratewright.sources.archives import MOVIES_MEMBER, RATINGS_MEMBER
from ratewright.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

HOT_USER_ID = 2**40
# This local time does not exist in the test time zone: it falls in the DST spring-forward gap.
START_TIME = datetime(2018, 3, 11, 2, 30)
TITLES = [
    "Alpha (1995)",
    "Beta (Alt) (2001)",
    "2001: Gamma (1968)",
    "Delta /1987/",
    "Mixed (1987/",
    "(0042)",
    '"Quoted" Start: A, B (1999)',
    "Ünïcode 🎬 (2010)",
    "a::b\t(2011)",
    "No Year",
    "Eta (95)",
    "Zeta (1995) ",
    "Line End (1995)\n",
    "Wide (１９９５)",
    "",
    None,
]
GENRES = [
    "A",
    "A|B",
    "B|A",
    "B|C|D",
    "a",
    " A",
    "A||B",
    "A|A",
    "|",
    "",
    None,
    "É|Z|🎬|ｚ",
    "|".join("EFGHIJKLMN"),
]
# Synthetic test data: one line per type of malformed input.
BAD_RATING_LINES = [
    "",
    "   ",
    "\t",
    "user::item::rating::time",
    "1::2::3",
    "1::2::3::4::",
    "1:::2::3::4",
    "::2::3::4",
    "1::1234567890123456789::3::4",
    "１::2::3::4",
    "1::2::NA::4",
    "1::2::3,5::4",
    "1::2::-1::4",
    "1::2::5.5::4",
    "1::2::3.::4",
    "1::2::3::12345678901",
    "1::2::3::4\t",
    '"1"::2::3::4',
]


def to_arrow_table(name: str, rows) -> pa.Table:
    """Convert rows to an Arrow table using the schema of the named input table."""
    fields = [field.split() for field in SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write(output_dir: Path, **tables) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def zipped(members: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED) -> bytes:
    """Build an in-memory zip archive containing the given members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate all ten tables, skewed so that one user and one item each have about a third of the ratings."""
    rng = random.Random(7)
    titles = [*TITLES, *(f"Film ({1950 + 3 * i})" for i in range(20))]
    movies = [
        (item, title, GENRES[item % len(GENRES)]) for item, title in enumerate(titles)
    ] + [(99, "Unrated", "Q")]
    ratings = [(3 * i - 20, *_random_rating(rng, ids=40)) for i in range(600)]
    ratings += [(5000 + i, 100 + i, 100 + i % 2, 4.0, START_TIME) for i in range(80)]
    feed = [_with_null_ids(rng, _random_rating(rng)) for _ in range(200)] + [
        row[1:] for row in ratings[:60]
    ]
    request_pairs = [
        _with_null_ids(rng, _random_rating(rng))[:2] for _ in range(80)
    ] + [(1, 99)]
    rating_lines = _make_rating_lines(rng)
    movie_lines = _make_movie_lines(movies)
    file_lines = [
        (rng.choice(["a.dat", "A.dat", "b c.dat"]), line) for line in rating_lines
    ] + [("all bad.dat", "")]
    archives = _make_archives(rating_lines, movie_lines)
    return {
        "ratings": ratings,
        "probe_ratings": [(i, *_random_rating(rng)) for i in range(150)],
        "audit_ratings": [(i, *_random_rating(rng)) for i in range(150)]
        + [(900, 1, 99, 3.0, None)],
        "movies": movies,
        "rating_feed": _add_ids_and_duplicates(
            rng, [(*row, _random_arrival_time(rng)) for row in feed]
        ),
        "movie_updates": _add_ids_and_duplicates(
            rng, [_random_movie_update(rng) for _ in range(50)]
        ),
        "score_requests": _add_ids_and_duplicates(
            rng, [(*pair, _random_arrival_time(rng)) for pair in request_pairs]
        ),
        "rating_lines": [(7 * i, *row) for i, row in enumerate(file_lines)],
        "movie_lines": [(i, "movies.dat", line) for i, line in enumerate(movie_lines)],
        "rating_archives": [
            (i, f"{i}.zip", content) for i, content in enumerate(archives)
        ],
    }


def _random_rating(rng: random.Random, ids: int = 45) -> tuple:
    user_id = HOT_USER_ID if rng.random() < 0.38 else rng.randrange(-2, ids)
    item_id = 1 if rng.random() < 0.38 else rng.randrange(ids)
    rating = (item_id % 5 + user_id % 3 + rng.randrange(5)) / 2
    if rng.random() < 0.15:
        rating = rng.choice([None, math.nan, -1.0, 5.5, 0.0, 3.3, 3.3001, 3.3002])
    rated_at = (
        None
        if rng.random() < 0.1
        else START_TIME + timedelta(days=200 * rng.randrange(8))
    )
    return user_id, item_id, rating, rated_at


def _with_null_ids(rng: random.Random, rating: tuple) -> tuple:
    return *(None if rng.random() < 0.05 else key for key in rating[:2]), *rating[2:]


def _random_arrival_time(rng: random.Random) -> datetime:
    return datetime(2025, 1, 1) + timedelta(hours=rng.randrange(96))


def _add_ids_and_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Prepend sequential IDs, then append 20% duplicate rows to simulate redelivery."""
    rows_with_ids = [(i, *row) for i, row in enumerate(rows)]
    return rows_with_ids + rng.choices(rows_with_ids, k=len(rows) // 5)


def _random_movie_update(rng: random.Random) -> tuple:
    changed_at = START_TIME + timedelta(days=rng.randrange(2))
    return (
        rng.randrange(20, 50),
        rng.choice(TITLES),
        rng.choice(GENRES),
        rng.random() < 0.25,
        changed_at,
    )


def _make_rating_lines(rng: random.Random) -> list[str]:
    lines = [
        f"{rng.randrange(30)}::{rng.randrange(40)}::{rng.randrange(11) / 2:g}::{n}"
        for n in range(500)
    ]
    lines += [
        *BAD_RATING_LINES,
        " 007 :: 8 :: 05.0 :: 9999999999 ",
        "1::2::3::4",
        "1::2::3::4",
    ]
    rng.shuffle(lines)
    return lines


def _make_movie_lines(movies: list[tuple]) -> list[str]:
    lines = [
        f"{item}::{title or ''}::{genres or ''}".replace("\n", "")
        for item, title, genres in movies
    ]
    return [
        *lines,
        "",
        "item::title::genres",
        "1::Twice (1990)::X",
        "2::Short",
        " 3 ",
        "4::a::b::c",
        lines[5],
    ]


def _make_archives(
    rating_lines: list[str], movie_lines: list[str]
) -> list[bytes | None]:
    """Build three valid export archives, followed by deliberately corrupted ones."""

    def build_export(part: int, line_sep: str, suffix: str) -> bytes:
        ratings, movies = (
            (line_sep.join(lines[part::3]) + suffix).encode()
            for lines in (rating_lines, movie_lines)
        )
        return zipped(
            {
                MOVIES_MEMBER: movies,
                f"backup/{RATINGS_MEMBER}": b"9::9::1::9",
                RATINGS_MEMBER: ratings,
            }
        )

    uncompressed = zipped(
        {RATINGS_MEMBER: b"1::1::4::77\n", MOVIES_MEMBER: b"38::Saved (1980)::A"},
        zipfile.ZIP_STORED,
    )
    return [
        build_export(0, "\n", "\n"),
        build_export(1, "\r\n", ""),
        build_export(2, "\r", "\r\n\n"),
        None,
        b"",
        b"not a zip",
        build_export(0, "\n", "\n")[:-30],
        uncompressed.replace(b"1::1::4::77", b"1::1::5::77"),
        zipped({RATINGS_MEMBER: b"", MOVIES_MEMBER: b"\n"}),
        zipped({RATINGS_MEMBER.upper(): b"1::1::4::77"}),
        zipped(
            {
                RATINGS_MEMBER: b"\xff\xfe\x0b\xc2\x85\n2::39::4::77",
                MOVIES_MEMBER: b"39::Caf\xe9 (1970)::B",
            }
        ),
    ]
