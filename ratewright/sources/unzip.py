"""Executor-side helpers for reading zip archives, since Spark has no built-in zip reader."""

import io
import itertools
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa

SCHEMA = pa.schema(
    [
        ("archive_id", pa.int64()),
        ("member", pa.string()),
        ("status", pa.string()),
        ("n_bytes", pa.int64()),
        ("n_lines", pa.int64()),
        ("checksum", pa.int64()),
        ("first_line_no", pa.int64()),
        ("text", pa.string()),
    ]
)

# Read members in blocks of roughly this many characters, so memory use is independent of member size.
BLOCK_CHARACTERS = 16_384
BLOCKS_PER_BATCH = 512
# Validate members in chunks of this many bytes. A member that fits in one chunk is decompressed only once.
CHUNK_BYTES = 32 * 2**20

# Exceptions the standard library raises for corrupt zip data.
_CORRUPTION = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _iter_text_blocks(stream: BinaryIO) -> Iterator[str]:
    """Yield blocks of complete lines, with line endings normalized to LF and the trailing newline removed."""
    with io.TextIOWrapper(stream, encoding="utf-8", errors="replace") as reader:
        while block := reader.read(BLOCK_CHARACTERS) + reader.readline():
            yield block.removesuffix("\n")


def _open(file: BinaryIO) -> zipfile.ZipFile | None:
    try:
        return zipfile.ZipFile(file)
    except _CORRUPTION:
        return None


def _validate_member(
    archive: zipfile.ZipFile | None, member: str
) -> tuple[dict, bytes]:
    """Return a member's validation result and last chunk. Verifying the checksum requires reading the whole member."""
    if archive is None:
        return {"status": "bad_archive"}, b""
    if member not in archive.namelist():
        return {"status": "missing"}, b""
    n_bytes, n_lines, last_chunk = 0, 0, b""
    try:
        with archive.open(member) as stream:
            while chunk := stream.read(CHUNK_BYTES):
                n_lines += (
                    chunk.count(b"\n")
                    + chunk.count(b"\r")
                    - (last_chunk[-1:] + chunk).count(b"\r\n")
                )
                n_bytes, last_chunk = n_bytes + len(chunk), chunk
    except _CORRUPTION:
        return {"status": "damaged"}, b""
    n_lines += last_chunk[-1:] not in (b"", b"\n", b"\r")
    stats = {
        "n_bytes": n_bytes,
        "n_lines": n_lines,
        "checksum": archive.getinfo(member).CRC,
    }
    return {"status": "ok" if n_lines else "empty"} | stats, last_chunk


def iter_member_rows(
    archive_key: dict, file: BinaryIO, members: Sequence[str], with_text: bool
) -> Iterator[dict]:
    """Yield a status row for each requested member, followed by one row per text block if ``with_text`` is set."""
    archive = _open(file)
    for member in members:
        member_key = archive_key | {"member": member}
        result, last_chunk = _validate_member(archive, member)
        yield member_key | result
        if with_text and result["status"] == "ok":
            line_no = 1
            for block in _iter_text_blocks(
                io.BytesIO(last_chunk)
                if len(last_chunk) == result["n_bytes"]
                else archive.open(member)
            ):
                yield member_key | {"first_line_no": line_no, "text": block}
                line_no += block.count("\n") + 1


def iter_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches of at most ``BLOCKS_PER_BATCH`` rows."""
    while chunk := list(itertools.islice(rows, BLOCKS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def unzip(
    batches: Iterable[pa.RecordBatch], members: Sequence[str], with_text: bool
) -> Iterator[pa.RecordBatch]:
    """Apply :func:`iter_member_rows` to each archive in the binary ``content`` column."""
    rows = (
        row
        for batch in batches
        for archive_id, content in zip(
            batch["archive_id"], batch["content"], strict=True
        )
        for row in iter_member_rows(
            {"archive_id": archive_id.as_py()},
            io.BytesIO(content.as_py()),
            members,
            with_text,
        )
    )
    return iter_record_batches(rows, SCHEMA)
