"""Executor-side steps of phrase counting: build sliding windows over words and aggregate identical windows.

A window is a word and the words that follow it, padded with empty words at the end of a text segment. Windows are
shuffled in packed blocks, one per language and bucket, which take a fraction of the space of individual rows.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ratewright.llm.frames import build_byte_mask, to_binary_array, slice_by_bytes

BLOCK_SCHEMA = "bucket bigint, lang binary, words binary, counts binary"

# Segment delimiters, which a phrase can't cross, and word separators within a segment.
PIECE_ENDS, SPACES = b".,;:!?\n\v\f\r", b" \t"
# Approximate amount of text that a task processes at a time.
_CHUNK_BYTES = 2 * 2**20
_PADDING = 0
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Windows:
    """Dictionary-encoded windows and their ``counts``. Row 0 of ``ids`` indexes ``langs``; the rest index ``words``."""

    langs: pa.Array
    words: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_texts(cls, langs: pa.Array, texts: pa.Array, width: int) -> Self:
        """Build one window starting at each word of the texts."""
        data = np.frombuffer(
            b"\n".join([b"", *texts.to_pylist(), b""]).lower(), np.uint8
        )
        in_word = ~build_byte_mask(PIECE_ENDS + SPACES)[data]
        before_start, last_byte = np.flatnonzero(np.diff(in_word)).reshape(-1, 2).T
        words, word_ids = _dictionary_encode(
            to_binary_array(
                data[in_word], np.r_[0, np.cumsum(last_byte - before_start)]
            )
        )
        segment_ids = np.searchsorted(
            np.flatnonzero(build_byte_mask(PIECE_ENDS)[data]), last_byte
        )
        text_ids = np.searchsorted(
            np.cumsum(pc.binary_length(texts).to_numpy() + 1), last_byte
        )

        def lead(offset: int) -> np.ndarray:
            shifted = np.full_like(word_ids, _PADDING)
            n_valid = len(word_ids[offset:])
            np.copyto(
                shifted[:n_valid],
                word_ids[offset:],
                where=segment_ids[offset:] == segment_ids[:n_valid],
            )
            return shifted

        langs, lang_ids = _dictionary_encode(langs)
        return cls(
            langs,
            words,
            np.stack([lang_ids[text_ids], *map(lead, range(width))]),
            np.ones(len(word_ids), np.int64),
        )

    @classmethod
    def of_blocks(cls, blocks: pa.Table) -> Self:
        """Unpack the windows packed by :meth:`blocks`."""
        counts = [
            np.frombuffer(packed, np.int32) for packed in blocks["counts"].to_pylist()
        ]
        langs, lang_ids = _dictionary_encode(blocks["lang"].combine_chunks())
        words, word_ids = _dictionary_encode(
            pc.list_flatten(pc.split_pattern(blocks["words"], " ")).combine_chunks()
        )
        lang_ids = lang_ids.repeat(list(map(len, counts)))
        return cls(
            langs,
            words,
            np.vstack([lang_ids, word_ids.reshape(len(lang_ids), -1).T]),
            np.concatenate(counts),
        )

    def blocks(self, bucket_ids: np.ndarray) -> pa.RecordBatch:
        """Pack the windows into one block per bucket and language, clustered by first word for better compression."""
        block_ids, _ = pd.factorize(bucket_ids * len(self.langs) + self.ids[0])
        order = np.argsort(block_ids * len(self.words) + self.ids[1])
        offsets = np.r_[0, np.cumsum(np.bincount(block_ids))]
        first_indices = order[offsets[:-1]]
        width = len(self.ids) - 1
        words = pa.ListArray.from_arrays(
            offsets * width, self.words.take(self.ids[1:, order].T.ravel())
        )
        columns = {
            "bucket": bucket_ids[first_indices],
            "lang": self.langs.take(self.ids[0, first_indices]),
            "words": pc.binary_join(words, b" "),
            "counts": to_binary_array(self.counts[order].astype(np.int32), offsets),
        }
        return pa.record_batch(columns)

    def prefixes(self) -> Iterator[np.ndarray]:
        """Yield the prefix ids for each prefix length from one word up. Ids are equal exactly when the prefixes are."""
        prefix_ids = self.ids[0].astype(np.int64)
        for word_ids in self.ids[1:]:
            prefix_ids, _ = pd.factorize(prefix_ids * len(self.words) + word_ids)
            yield prefix_ids

    def prefix_hashes(self) -> np.ndarray:
        """Like :meth:`prefixes`, but return a matrix of hashes that are consistent across tasks."""
        word_hashes = _hash_values(self.words)
        hashes = [_hash_values(self.langs)[self.ids[0]]]
        for word_ids in self.ids[1:]:
            hashes.append((hashes[-1] ^ word_hashes[word_ids]) * _HASH_MULTIPLIER >> 1)
        return np.stack(hashes[1:]).view(np.int64)

    def merged(self) -> Self:
        """Deduplicate the windows, summing their counts."""
        *_, window_ids = self.prefixes()
        counts = np.bincount(window_ids, self.counts).astype(np.int64)
        ids = np.empty((len(self.ids), len(counts)), self.ids.dtype)
        ids[:, window_ids] = self.ids
        return replace(self, ids=ids, counts=counts)


def _dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values, with the padding value first, and each input value's index into them."""
    encoded = pa.concat_arrays(
        [pa.array([b""]), values.cast(pa.binary())]
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()[1:]


def _hash_values(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh64_intdigest, values.to_pylist()), np.uint64, len(values)
    )


def _spans_multiple_buckets(hashes: np.ndarray, hot_hashes: np.ndarray) -> np.ndarray:
    """Flag the prefixes whose windows span multiple buckets: hot prefixes whose shorter prefixes are all hot too."""
    is_hot = pc.is_in(hashes.ravel(), pa.array(hot_hashes)).to_numpy(
        zero_copy_only=False
    )
    return np.logical_and.accumulate(is_hot.reshape(hashes.shape))


def _count_windows(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[Windows]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], _CHUNK_BYTES):
            windows = Windows.of_texts(
                batch["lang"][chunk], batch["text"][chunk], width
            )
            if len(windows.counts):
                yield windows.merged()


def count_repeated_prefixes(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``hash`` and count ``n`` of each prefix repeated in a chunk. Hash -1 holds the chunk's window count."""
    for windows in _count_windows(batches, width):
        counts = (
            pd.Series(np.tile(windows.counts, width))
            .groupby(windows.prefix_hashes().ravel(), sort=False)
            .sum()
        )
        repeated = counts[counts > 1]
        yield pa.record_batch(
            {
                "hash": np.r_[-1, repeated.index],
                "n": np.r_[windows.counts.sum(), repeated],
            }
        )


def bucket_windows(
    batches: Iterable[pa.RecordBatch],
    width: int,
    hot_hashes: np.ndarray,
    n_buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Count the windows in the texts, and bucket each by its shortest prefix that isn't in ``hot_hashes``."""
    for windows in _count_windows(batches, width):
        hashes = windows.prefix_hashes()
        key_depths = _spans_multiple_buckets(hashes[:-1], hot_hashes).sum(axis=0)
        yield windows.blocks(hashes[key_depths, np.arange(len(key_depths))] % n_buckets)


def merge_windows(blocks: pa.Table, hot_hashes: np.ndarray, min_count: int) -> pa.Table:
    """Aggregate a bucket's windows, padding each from the word at which its prefix count drops below ``min_count``.

    No frequent phrase extends into the pruned suffix, and the window still counts towards all its shorter prefixes.
    """
    windows = Windows.of_blocks(blocks)
    is_frequent = [
        np.bincount(prefix_ids, windows.counts)[prefix_ids] >= min_count
        for prefix_ids in windows.prefixes()
    ]
    windows.ids[1:][
        ~(_spans_multiple_buckets(windows.prefix_hashes(), hot_hashes) | is_frequent)
    ] = _PADDING
    merged = windows.merged()
    lang_ids, *word_ids_by_pos = merged.ids
    columns = {
        f"word_{pos}": merged.words.take(word_ids)
        for pos, word_ids in enumerate(word_ids_by_pos)
    }
    return pa.table(
        {"lang": merged.langs.take(lang_ids), **columns, "n": merged.counts}
    )
