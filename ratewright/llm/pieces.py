"""Tokenize documents with any ``tokenizer.json`` and split their token ids into pieces that fit into a sequence.

All ids come from the ``tokenizers`` library. If a tokenizer is known to encode words independently, words are
deduplicated first, so each distinct word is tokenized once and its ids are reused for all other occurrences.
"""

import itertools
import json
from collections.abc import Iterator
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, posexplode_outer
from tokenizers import Tokenizer

from ratewright.llm.bpe import ID_BYTES, token_count
from ratewright.llm.frames import (
    build_byte_mask,
    to_binary_array,
    slice_by_bytes,
    to_utf8,
)

# Limits for each worker's token id cache: the number of words, and the length of a word in bytes.
MAX_CACHE_SIZE = 1_000_000
_MAX_CACHED_WORD_LENGTH = 32
_CHUNK_BYTES = 4 * 2**20
_WORDS_PER_CALL = 256
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which the byte-level pre-tokenizer always splits, regardless of context."""
    prev_bytes, next_bytes = data[:-1], data[1:]
    at_space = (
        build_byte_mask(_VISIBLE_ASCII)[prev_bytes]
        & build_byte_mask(b" \n")[next_bytes]
    )
    at_punctuation = (
        build_byte_mask(ascii_letters.encode())[prev_bytes]
        & build_byte_mask(b".,;:!?")[next_bytes]
    )
    return np.flatnonzero(at_space | at_punctuation) + 1


def _encodes_words_independently(config: dict) -> bool:
    required_pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    has_cross_word_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or len(
            _find_word_boundaries(np.frombuffer(token["content"].encode(), np.uint8))
        )
        for token in config["added_tokens"]
    )
    is_plain = config["normalizer"] is None and not config["model"].get("dropout")
    return (
        is_plain
        and required_pre_tokenizer.items() <= (config["pre_tokenizer"] or {}).items()
        and not has_cross_word_tokens
    )


class _Encoder:
    """Per-worker tokenizer and word cache that encodes batches of texts into packed token ids."""

    def __init__(self, definition: str):
        self._by_words = _encodes_words_independently(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
        text_offsets = np.r_[0, np.cumsum(pc.binary_length(texts).to_numpy())]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._by_words:
            is_boundary[_find_word_boundaries(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids = pa.array(self._look_up(words.dictionary.to_pylist()), pa.binary()).take(
            words.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(np.searchsorted(boundaries, text_offsets), ids),
            b"",
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        results = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(results) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch_indices = cache_misses[start : start + _WORDS_PER_CALL]
            for i, ids in zip(
                batch_indices, self._ask([words[i] for i in batch_indices]), strict=True
            ):
                results[i] = ids
                if (
                    len(self._known) < MAX_CACHE_SIZE
                    and len(words[i]) <= _MAX_CACHED_WORD_LENGTH
                ):
                    self._known[words[i]] = ids
        return results

    def _ask(self, words: list[bytes]) -> list[bytes]:
        texts = [word.decode(errors="replace") for word in words]
        encoded = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        packed = np.array(encoded.ids, "<u4").tobytes()
        offsets = (
            np.searchsorted(encoded.word_ids, np.arange(len(words) + 1)) * ID_BYTES
        )
        return [
            packed[start:end] for start, end in itertools.pairwise(offsets.tolist())
        ]


def _split_token_ids(ids: bytes, max_length: int) -> list[tuple[int, bytes]]:
    boundaries = [0, *reversed(range(len(ids), 0, -max_length * ID_BYTES))]
    return [
        (start // ID_BYTES, ids[start:end])
        for start, end in itertools.pairwise(boundaries)
    ]


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str | Path, eos_id: int, max_length: int
) -> DataFrame:
    """Return one row per document piece: ``doc_id``, zero-based ``piece``, ``start``, ``length`` and ``token_ids``.

    Each document is encoded as its text's token ids followed by ``eos_id``, packed as little-endian uint32 values.
    Only documents longer than ``max_length`` tokens are split. The first piece holds the remainder and all others are
    full, so the end of the document has the most context. Null or empty text yields only ``eos_id``. Every row gets its
    own pieces, even if its id is null or duplicated. Other columns are ignored, and empty input gives empty output.
    """
    if max_length < 1:
        raise ValueError(f"a piece needs room for a token: {max_length}")
    # Workers reuse broadcast values across tasks, so an encoder stored in this dict is reused as well.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")
    pieces_type = pa.list_(pa.struct({"start": pa.int64(), "token_ids": pa.binary()}))

    @arrow_udf("array<struct<start: bigint, token_ids: binary>>")
    def tokenize_and_split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = _Encoder(worker_state["definition"])
        for texts in batches:
            for chunk in slice_by_bytes(texts, _CHUNK_BYTES):
                encoded = worker_state["encoder"].encode(texts[chunk]).to_pylist()
                yield pa.array(
                    [_split_token_ids(ids + eos_bytes, max_length) for ids in encoded],
                    pieces_type,
                )

    pieces = docs.select(
        "doc_id", posexplode_outer(tokenize_and_split(to_utf8())).alias("piece", "cut")
    )
    return pieces.select(
        "doc_id",
        "piece",
        "cut.start",
        token_count("cut.token_ids").alias("length"),
        "cut.token_ids",
    )
