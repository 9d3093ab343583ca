"""Document fingerprints that embed edit distance into Hamming distance (Chakraborty, Goldenberg and Koucky, 2016).

A random walk scans a text from the start. At each step it emits the current character, and a random bit that depends
only on the step and that character decides whether it advances. All texts share these bits. An edit misaligns two
walks, but they then drift randomly until they realign, so their outputs differ in few positions.

A fingerprint samples the output of a few walks at fixed, geometrically spaced steps, so it covers a text of any
length. A header holds the text's length, digest and trailing symbols, so changes between or after the samples are
also detected. LSH bands over the samples generate candidate pairs, which are verified by edit distance.

After many edits or one long insertion, two walks rarely realign. Additional bands therefore use MinHash over character
n-grams, which selects the same n-grams even when edits shift them. The n-grams in a band come from widely separated
segments of the text, so texts with only one passage in common rarely share a band.
"""

import functools
import hashlib
import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    floor,
    greatest,
    least,
    lit,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ratewright.llm.frames import map_values, text_of

# A character's symbol is its code point modulo this prime. A walk past the end of its text stays on the _END sentinel.
_SYMBOLS, _END = 251, 255
# Period of the random bit sequence, in steps.
_PERIOD = 4096
# The gap between sampled steps grows as a fraction of the step index, and much more slowly beyond _WIDE_GAP.
_GAP_DIVISOR = 16
_WIDE_GAP = 16
_WIDE_GAP_DIVISOR = 128
# The fingerprint header holds a checksum (the text's length and digest), followed by the text's trailing symbols.
_LENGTH_BYTES = 4
_DIGEST_BYTES = 8
_LAST_SYMBOLS = 8
_SEAL_BYTES = _LENGTH_BYTES + _DIGEST_BYTES
_HEAD_BYTES = _SEAL_BYTES + _LAST_SYMBOLS
# Bands are computed per length class, and classes grow by this factor. Near duplicates differ in at most _MAX_SHARE
# of their characters, so they fall in the same or adjacent classes.
_CLASS_FACTOR, _MAX_SHARE = 1.25, 0.1
# Below this many walks, a scalar loop is faster than the vectorized path.
_FEW_WALKS = 48
# An outline hashes n-grams of this size into 2**_OUTLINE_BITS bins. An edit removes at most n and adds at most n.
_RUN_CHARS, _OUTLINE_BITS = 4, 10
# Approximate entropy of prose, in bits per character.
_BITS_PER_CHAR = 3
_GOLDEN_RATIO = 0x9E3779B1
# The MinHash n-gram size grows by one every _CLASSES_PER_CHAR length classes, since long texts share short n-grams by
# chance. It is capped because too few longer n-grams would survive the edits allowed between near duplicates.
_CLASSES_PER_CHAR, _LONGEST_RUN = 3, 11
# N-grams are sampled from 2**_PART_BITS equal segments of a text.
_PART_BITS = 3
# The diagonal algorithm is fastest up to _FEW_EDITS edits. Beyond that, use bit vectors in blocks of _BLOCK_COLUMNS.
_FEW_EDITS, _BLOCK_COLUMNS = 16, 256


@dataclass(frozen=True)
class EditEmbedding:
    """Settings for fingerprinting and comparing texts. Comparable fingerprints need the same ``walks`` and ``seed``.

    Two texts are near duplicates if their Levenshtein distance is at most 10% of the longer text's length;
    ``max_edits`` can tighten this threshold. Null is treated as the empty string, and identical texts have identical
    fingerprints. Texts are never truncated, and fingerprint size is logarithmic in text length. A fingerprint exposes
    some of the text's characters, so it is as sensitive as the text itself.
    """

    walks: int = 3
    bands_per_walk: int = 8
    band_samples: int = 10
    max_edits: int | None = None
    seed: int = 1
    run_bands: int = 88
    band_runs: int = 2

    def fingerprint(self, text: str | Column = "text") -> Column:
        """Return a struct of the text's ``fingerprint`` and the hashes of its LSH ``bands``."""
        return self._apply(
            _RandomWalkEmbedder.describe,
            [text],
            "struct<fingerprint: binary, bands: array<bigint>>",
        )

    def compare(self, text: str | Column, *others: str | Column) -> Column:
        """Return a struct of the text's ``fingerprint`` and, in ``others``, its comparison with each other text.

        Each comparison holds the other text's ``fingerprint``; ``likeness``, a similarity from 0 to 1 that estimates
        the fraction of steps at which the walks agree; ``candidate``, whether the texts share a band; and ``edits``,
        their edit distance, which is null unless they are candidates and are verified as near duplicates.
        """
        comparison_schema = "struct<fingerprint: binary, likeness: double, candidate: boolean, edits: int>"
        result_schema = (
            f"struct<fingerprint: binary, others: array<{comparison_schema}>>"
        )
        return self._apply(_RandomWalkEmbedder.compare, [text, *others], result_schema)

    def verify(self, text: str | Column, other: str | Column) -> Column:
        """Return the edit distance between two texts if they are near duplicates, otherwise null."""
        return self._apply(_RandomWalkEmbedder.verify, [text, other], "int")

    def allowed_edits(self, length: int) -> int:
        """Return the maximum edit distance between near duplicates, given the ``length`` of the longer text."""
        limit = int(_MAX_SHARE * length)
        return limit if self.max_edits is None else min(limit, self.max_edits)

    def near_test(self) -> Callable[[str, str], bool]:
        """Return a near-duplicate predicate for tasks that compare the same texts repeatedly.

        It caches each text's character and n-gram counts, using larger n-grams and more bins for longer texts. The
        counts give a lower bound on the distance (Ukkonen, 1992), which cheaply rejects most unrelated texts.
        """
        cached_counts = functools.cache(_ngram_counts)

        def is_near_duplicate(text: str, other: str) -> bool:
            length = max(len(text), len(other), 1)
            limit = self.allowed_edits(length)
            ngram_bits = length.bit_length() + 1
            for ngram_size, bits in (
                (1, _OUTLINE_BITS),
                (math.ceil(ngram_bits / _BITS_PER_CHAR), ngram_bits),
            ):
                if (
                    _count_unmatched_ngrams(
                        cached_counts(text, ngram_size, bits),
                        cached_counts(other, ngram_size, bits),
                    )
                    > ngram_size * limit
                ):
                    return False
            return edit_distance(text, other, limit) is not None

        return is_near_duplicate

    def within_reach(self, sketch: Column, other: Column) -> Column:
        """Return false if two :func:`outline` sketches prove that their texts are not near duplicates.

        Uses only native Spark expressions. When more than about 60 edits are allowed, the parity check has no effect
        and only the length difference can reject a pair.
        """
        limit = floor(_MAX_SHARE * greatest(sketch["length"], other["length"]))
        if self.max_edits is not None:
            limit = least(limit, lit(self.max_edits))
        word_indices = range(2**_OUTLINE_BITS // 64)
        hamming_distance = sum(
            bit_count(sketch["parities"][i].bitwiseXOR(other["parities"][i]))
            for i in word_indices
        )
        return (F.abs(sketch["length"] - other["length"]) <= limit) & (
            hamming_distance <= 2 * _RUN_CHARS * limit
        )

    def _apply(
        self, method: Callable, texts: Sequence[str | Column], data_type: str
    ) -> Column:
        spark_type = DataType.fromDDL(data_type)
        arrow_type = to_arrow_type(spark_type)

        @arrow_udf(spark_type)
        def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            embedder = _RandomWalkEmbedder(self)
            for batch in batches:
                yield pa.array(method(embedder, batch.to_pylist()), arrow_type)

        return apply(array(*map(text_of, texts)))


def outline(text: str | Column = "text") -> Column:
    """Return a sketch of the text: its ``length`` and the ``parities`` of its n-gram counts per hash bin."""
    parities = map_values(text_of(text), lambda: _ngram_parity_bits, "array<bigint>")
    return struct(F.length(text_of(text)).alias("length"), parities.alias("parities"))


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _ngram_hashes(text: str, run_chars: int) -> np.ndarray:
    code_points = _code_points(text)
    hashes = np.zeros(max(len(text) - run_chars + 1, 0), np.uint32)
    for start in range(run_chars):
        hashes = (hashes + code_points[start : start + len(hashes)]) * _GOLDEN_RATIO
    return hashes


def _prefix_hashes(segment_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Prefix each hash with its segment id in the most significant bits."""
    return segment_ids << 32 - _PART_BITS | hashes >> _PART_BITS


def _band_hashes(samples: np.ndarray, kind: int, multipliers: np.ndarray) -> list[int]:
    return (
        (samples * multipliers[:, 1:]).sum(axis=1) + kind * multipliers[:, 0]
    ).tolist()


def _ngram_counts(text: str, run_chars: int, bits: int) -> np.ndarray:
    """Count the text's character n-grams in 2**bits hash bins, using the narrowest signed dtype."""
    counts = np.bincount(_ngram_hashes(text, run_chars) >> 32 - bits, minlength=2**bits)
    return counts.astype(np.min_scalar_type(-1 - counts.max()))


def _count_unmatched_ngrams(counts: np.ndarray, other_counts: np.ndarray) -> int:
    """Count the longer text's n-grams that have no match in the other. One edit removes at most n of them."""
    count_diff = counts - other_counts
    return (np.abs(count_diff).sum() + abs(count_diff.sum())) // 2


def _ngram_parity_bits(text: str) -> np.ndarray:
    return np.packbits(_ngram_counts(text, _RUN_CHARS, _OUTLINE_BITS) % 2).view(
        np.int64
    )


def _build_header(text: str) -> np.ndarray:
    checksum = (
        len(text).to_bytes(_LENGTH_BYTES)
        + hashlib.sha256(text.encode()).digest()[:_DIGEST_BYTES]
    )
    suffix = bytes(ord(character) % _SYMBOLS for character in text[-_LAST_SYMBOLS:])
    return np.frombuffer(
        checksum + suffix.rjust(_LAST_SYMBOLS, bytes([_END])), np.uint8
    )


class _RandomWalkEmbedder:
    """Holds the shared random tables and processes batches of rows, where each row is a list of texts."""

    def __init__(self, config: EditEmbedding):
        self._settings = config
        bits = np.unpackbits(
            self._random("moves", _PERIOD * config.walks * 32, np.uint8)
        )
        self._moves = bits.reshape(_PERIOD, config.walks, 256)
        self._moves[:, :, _END] = 0
        self._moves_by_walk = [
            [bytes(row) for row in self._moves[:, walk]] for walk in range(config.walks)
        ]
        steps = [0]
        while steps[-1] < 2**36:
            steps.append(
                steps[-1]
                + min(
                    1 + steps[-1] // _GAP_DIVISOR,
                    _WIDE_GAP + steps[-1] // _WIDE_GAP_DIVISOR,
                )
            )
        self._steps = steps
        self._weights = np.append(
            [1] * _LAST_SYMBOLS, np.repeat(np.diff(steps), config.walks)
        )
        self._band_places: dict[int, np.ndarray] = {}
        shape = (config.walks * config.bands_per_walk, config.band_samples + 1)
        self._multipliers = self._random("hashes", math.prod(shape), "<i8").reshape(
            shape
        )
        shape = (config.run_bands, config.band_runs + 1)
        self._run_multipliers = self._random(
            "run hashes", math.prod(shape), "<i8"
        ).reshape(shape)
        shape = (config.run_bands, config.band_runs)
        band_index, ngram_index = np.indices(shape, np.uint32)
        segment_ids = (
            band_index + (ngram_index << _PART_BITS) // config.band_runs
        ) % 2**_PART_BITS
        self._run_marks = _prefix_hashes(
            segment_ids, self._random("runs", math.prod(shape), "<u4").reshape(shape)
        )

    def _random(self, stream_name: str, size: int, dtype) -> np.ndarray:
        stream = hashlib.shake_128(f"{self._settings.seed}:{stream_name}".encode())
        return np.frombuffer(stream.digest(size * np.dtype(dtype).itemsize), dtype)

    def describe(self, rows: list[list[str]]) -> list[tuple]:
        fingerprints = self._fingerprints(rows)
        return [
            (fingerprints[text].tobytes(), self._bands(fingerprints[text], text))
            for [text] in rows
        ]

    def compare(self, rows: list[list[str]]) -> list[tuple]:
        fingerprints = self._fingerprints(rows)
        cached_bands = functools.lru_cache(
            lambda text: self._bands(fingerprints[text], text)
        )
        results = []
        for text, *others in rows:
            comparisons = []
            for other in others:
                is_candidate = not set(cached_bands(text)).isdisjoint(
                    cached_bands(other)
                )
                distance = self._edits(text, other) if is_candidate else None
                similarity = self._likeness(fingerprints[text], fingerprints[other])
                comparisons.append(
                    (fingerprints[other].tobytes(), similarity, is_candidate, distance)
                )
            results.append((fingerprints[text].tobytes(), comparisons))
        return results

    def verify(self, rows: list[list[str]]) -> list[int | None]:
        return list(itertools.starmap(self._edits, rows))

    def _edits(self, text: str, other: str) -> int | None:
        return edit_distance(
            text, other, self._settings.allowed_edits(max(len(text), len(other)))
        )

    def _fingerprints(self, rows: list[list[str]]) -> dict[str, np.ndarray]:
        """Map each distinct text to its header plus its walk samples, up to the first sample after all walks end."""
        texts = list(dict.fromkeys(itertools.chain.from_iterable(rows)))
        n_walks = self._settings.walks
        offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        symbols = np.full(offsets[-1], _END, np.uint8)
        for start, text in zip(offsets, texts, strict=False):
            symbols[start : start + len(text)] = _code_points(text) % _SYMBOLS

        active_walks = np.arange(len(texts) * n_walks)
        positions = np.repeat(offsets[:-1], n_walks)
        # Only rows reached by some walk are written, so the rest use no physical memory.
        samples = np.empty((len(self._steps), len(active_walks)), np.uint8)
        sample_counts = np.zeros(len(active_walks), int)
        for sample, step_bounds in zip(
            samples, itertools.pairwise(self._steps), strict=False
        ):
            sample.fill(_END)
            sample[active_walks] = symbols[positions]
            sample_counts[active_walks] += 1
            is_active = sample[active_walks] != _END
            active_walks = active_walks[is_active]
            positions = positions[is_active]
            if not len(active_walks):
                break
            self._advance(
                symbols, positions, active_walks % n_walks, range(*step_bounds)
            )

        samples_by_text = samples.reshape(len(samples), len(texts), n_walks).swapaxes(
            0, 1
        )
        lengths = sample_counts.reshape(len(texts), n_walks).max(axis=1)
        return {
            text: np.append(_build_header(text), text_samples[:n])
            for text, text_samples, n in zip(
                texts, samples_by_text, lengths, strict=True
            )
        }

    def _advance(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        walk_ids: np.ndarray,
        steps: range,
    ) -> None:
        if len(positions) >= _FEW_WALKS:
            offsets = walk_ids * 256
            for step in steps:
                positions += self._moves[step % _PERIOD].take(
                    symbols.take(positions) + offsets
                )
            return
        symbol_view = memoryview(symbols)
        first_step = steps.start % _PERIOD
        for i, (position, walk_id) in enumerate(
            zip(positions.tolist(), walk_ids, strict=True)
        ):
            for moves in itertools.islice(
                itertools.cycle(self._moves_by_walk[walk_id]),
                first_step,
                first_step + len(steps),
            ):
                position += moves[symbol_view[position]]
            positions[i] = position

    def _likeness(self, fingerprint: np.ndarray, other: np.ndarray) -> float:
        """Estimate the fraction of matching steps. The checksum and each trailing symbol count as one step each."""
        checksums_differ = (
            fingerprint[:_SEAL_BYTES].tobytes() != other[:_SEAL_BYTES].tobytes()
        )
        shorter, longer = sorted(
            (fingerprint[_SEAL_BYTES:], other[_SEAL_BYTES:]), key=len
        )
        shorter = shorter.take(np.arange(len(longer)), mode="clip")
        weights = self._weights[: len(longer)]
        total_steps = weights @ (np.minimum(shorter, longer) != _END)
        return 1 - (weights @ (shorter != longer) + checksums_differ) / (
            total_steps + 1
        )

    def _bands(self, fingerprint: np.ndarray, text: str) -> list[int]:
        """Return the text's band hashes for its length class and the class below."""
        text_class = int(math.log(len(text) + 1, _CLASS_FACTOR))
        hashes = []
        length_classes = text_class, text_class - 1
        for length_class in length_classes:
            symbols = fingerprint[_HEAD_BYTES:].take(
                self._places_of_bands(length_class), mode="clip"
            )
            hashes += _band_hashes(symbols, length_class + 2, self._multipliers)
        for ngram_size in sorted(
            {min(max(c // _CLASSES_PER_CHAR, 2), _LONGEST_RUN) for c in length_classes}
        ):
            hashes += _band_hashes(
                self._sampled_runs(text, ngram_size), ngram_size, self._run_multipliers
            )
        return hashes

    def _sampled_runs(self, text: str, run_chars: int) -> np.ndarray:
        """Return the next n-gram hash at or after each random pivot. Matches reflect n-gram overlap in its segment."""
        hashes = _ngram_hashes(text.ljust(run_chars), run_chars)
        segment_ids = ((np.arange(len(hashes)) << _PART_BITS) // len(hashes)).astype(
            np.uint32
        )
        hashes = np.sort(
            _prefix_hashes(segment_ids, (hashes ^ hashes >> 15) * _GOLDEN_RATIO)
        )
        return hashes.take(hashes.searchsorted(self._run_marks), mode="wrap")

    def _places_of_bands(self, length_class: int) -> np.ndarray:
        """Return each band's sample indices, spread evenly over a walk of about two steps per character."""
        if length_class not in self._band_places:
            n_walks, (n_bands, _) = self._settings.walks, self._multipliers.shape
            n_samples = self._settings.band_samples
            jitter = (
                self._random(
                    f"bands {length_class}", n_bands * n_samples, "<u2"
                ).reshape(n_bands, -1)
                / 2**16
            )
            fractions = (np.arange(n_samples) + jitter) / n_samples
            sample_indices = (
                np.searchsorted(
                    self._steps, fractions * 2 * _CLASS_FACTOR**length_class, "right"
                )
                - 1
            )
            self._band_places[length_class] = (
                sample_indices * n_walks + np.arange(n_bands)[:, None] % n_walks
            )
        return self._band_places[length_class]


def edit_distance(text: str, other: str, limit: int) -> int | None:
    """Return the Levenshtein distance, or None above ``limit``. Tries lower limits first so close texts are cheap."""
    shorter, longer = sorted((text, other), key=len)
    # A common prefix or suffix needs no edits. Each pass strips the common prefix and reverses the remainder.
    for _ in range(2):
        prefix_length = _extend_match(shorter, longer, 0, 0, len(shorter))
        shorter = shorter[prefix_length:][::-1]
        longer = longer[prefix_length:][::-1]
    current_limit = min(limit, _FEW_EDITS)
    distance = _diagonal_edit_distance(shorter, longer, current_limit)
    while distance is None and current_limit < limit:
        current_limit = min(limit, 4 * max(current_limit, _BLOCK_COLUMNS))
        distance = _myers_edit_distance(shorter, longer, current_limit)
    return distance


def _myers_edit_distance(shorter: str, longer: str, limit: int) -> int | None:
    """Compute the distance up to ``limit`` with Myers' bit-vector algorithm (1999), banded to the reachable rows.

    A column of the DP matrix is stored as its value in row ``top``, plus bit vectors of the +1 and -1 deltas below it.
    """
    distance = length_diff = len(longer) - len(shorter)
    if length_diff > limit:
        return None
    code_points = _code_points(longer)
    band_margin = (limit - length_diff) // 2
    top = bottom = top_score = vertical_pos = vertical_neg = 0
    for start in range(0, len(shorter), _BLOCK_COLUMNS):
        block, n_dropped = (
            shorter[start : start + _BLOCK_COLUMNS],
            max(start - band_margin, 0) - top,
        )
        top = top + n_dropped
        top_score = (
            top_score
            + _net_vertical_delta(vertical_pos, vertical_neg, n_dropped)
            + len(block)
        )
        n_retained = bottom - top
        bottom = min(start + len(block) + length_diff + band_margin, len(longer))
        row_mask, window = (1 << bottom - top) - 1, code_points[top:bottom]
        vertical_pos = (vertical_pos >> n_dropped) | (
            row_mask >> n_retained << n_retained
        )
        vertical_neg = vertical_neg >> n_dropped
        match_masks = {
            character: int.from_bytes(
                np.packbits(window == ord(character), bitorder="little").tobytes(),
                "little",
            )
            for character in set(block)
        }
        for match_mask in map(match_masks.get, block):
            diagonal_zero = (
                (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
                | match_mask
                | vertical_neg
            )
            horizontal_pos = (
                vertical_neg | ((diagonal_zero | vertical_pos) ^ row_mask)
            ) << 1 | 1
            vertical_pos = (
                (vertical_pos & diagonal_zero) << 1
                | ((diagonal_zero | horizontal_pos) ^ row_mask)
            ) & row_mask
            vertical_neg = horizontal_pos & diagonal_zero & row_mask
        # Values never decrease along a diagonal, and this one ends at the final distance, so it is safe to exit early.
        distance = top_score + _net_vertical_delta(
            vertical_pos, vertical_neg, start + len(block) + length_diff - top
        )
        if distance > limit:
            return None
    return distance


def _net_vertical_delta(vertical_pos: int, vertical_neg: int, n_rows: int) -> int:
    row_mask = (1 << n_rows) - 1
    return (vertical_pos & row_mask).bit_count() - (vertical_neg & row_mask).bit_count()


def _diagonal_edit_distance(text: str, other: str, limit: int) -> int | None:
    """Compute the distance up to ``limit`` by tracking the furthest row reached on each diagonal per edit count."""
    target_diagonal = len(other) - len(text)
    frontier = {0: -1}
    for edits in range(limit + 1):
        previous, frontier = frontier, {}
        remaining_edits = limit - edits
        for diagonal in range(
            max(-edits, -len(text), target_diagonal - remaining_edits),
            min(edits, len(other), target_diagonal + remaining_edits) + 1,
        ):
            row = max(
                previous.get(diagonal, -2) + 1,
                previous.get(diagonal + 1, -2) + 1,
                previous.get(diagonal - 1, -2),
            )
            end = min(len(text), len(other) - diagonal)
            frontier[diagonal] = _extend_match(
                text, other, min(row, end), diagonal, end
            )
        if frontier.get(target_diagonal) == len(text):
            return edits
    return None


def _extend_match(text: str, other: str, row: int, diagonal: int, end: int) -> int:
    stride = 1
    while stride and row < end:
        stop = min(row + stride, end)
        if text[row:stop] == other[row + diagonal : stop + diagonal]:
            row, stride = stop, stride * 2
        else:
            stride //= 2
    return row
