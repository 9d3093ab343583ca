"""Encode text to token ids and decode it with a byte-level BPE tokenizer loaded from ``tokenizer.json``.

The file's normalizer and pre-tokenizer define word boundaries. Words are encoded by
:class:`~ratewright.llm.merges.MergeTable`. Decoding gathers bytes from a single buffer of all token texts using an
offset table. Ids are packed as little-endian unsigned 32-bit integers, the format that training reads.
No shuffle is required.
"""

import itertools
import json
import re
import struct
from collections.abc import Callable
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, length, lit

from ratewright.llm.frames import map_values, to_utf8
from ratewright.llm.merges import MergeTable
from ratewright.llm.words import (
    from_byte_characters,
    to_byte_characters,
    build_word_splitter,
)

ID_BYTES = 4
# Limits for each worker's cache of encoded words: number of entries and word length.
MAX_CACHE_SIZE = 250_000
_MAX_CACHED_KEY_LENGTH = 64


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _BoundedCache(dict):
    """Memoize a function. When full, evict the newest half of the entries, since frequent keys tend to appear early."""

    def __init__(self, function: Callable):
        super().__init__()
        self._function = function

    def __missing__(self, key):
        value = self._function(key)
        if len(key) <= _MAX_CACHED_KEY_LENGTH:
            if len(self) >= MAX_CACHE_SIZE:
                oldest_entries = dict(
                    itertools.islice(self.items(), MAX_CACHE_SIZE // 2)
                )
                self.clear()
                self.update(oldest_entries)
            self[key] = value
        return value


def _build_encoder(config: dict) -> Callable[[bytes], bytes]:
    """Build a function that encodes UTF-8 text to packed token ids."""
    model = config["model"]
    split_words = build_word_splitter(config)
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merge_table = MergeTable(model["vocab"], merges, model["end_of_word_suffix"] or "")
    encode_word = _BoundedCache(
        lambda word: _pack_ids(merge_table.encode(to_byte_characters(word)))
    ).__getitem__

    added_tokens = {
        token["content"]: _pack_ids([token["id"]]) for token in config["added_tokens"]
    }
    longest_first = sorted(added_tokens, key=len, reverse=True)
    split_on_added_tokens = re.compile(
        f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
    ).split

    def encode(text: bytes) -> bytes:
        packed: list[bytes] = []
        for part in split_on_added_tokens(text.decode(errors="replace")):
            packed += (
                [added_tokens[part]]
                if part in added_tokens
                else map(encode_word, split_words(part))
            )
        return b"".join(packed)

    return encode


class _Codec:
    """Worker-side encoder and decoder built from a tokenizer definition."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        self._encode = _build_encoder(config)

        self._separator, to_bytes = (
            (b" ", str.encode)
            if config["decoder"] is None
            else (b"", from_byte_characters)
        )
        texts = {token_id: to_bytes(text) for text, token_id in model["vocab"].items()}
        texts |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        # Ids beyond the vocabulary are clipped to an extra, empty sentinel entry.
        entries = [
            self._separator + texts[token_id] if token_id in texts else b""
            for token_id in range(max(texts) + 2)
        ]
        self._texts = np.frombuffer(b"".join(entries), np.uint8)
        self._sizes = np.array(list(map(len, entries)))
        self._ends = np.cumsum(self._sizes)

    def encode(self, text: bytes) -> bytes:
        return self._encode(text)

    def decode(self, packed: bytes) -> str:
        ids = np.frombuffer(packed, "<u4")
        sizes = self._sizes.take(ids, mode="clip")
        byte_indices = np.repeat(
            self._ends.take(ids, mode="clip") - np.cumsum(sizes), sizes
        )
        byte_indices += np.arange(len(byte_indices))
        return (
            self._texts[byte_indices[len(self._separator) :]]
            .tobytes()
            .decode(errors="replace")
        )

    def round_trip(self, text: bytes) -> tuple[bytes, str]:
        packed = self.encode(text)
        return packed, self.decode(packed)


class BpeTokenizer:
    """Column functions for encoding and decoding that match the ``tokenizers`` library's output for the same file.

    There is no truncation or padding at any text length, and no special tokens are added. A special token's text
    within a document is encoded as that token. Null is treated as an empty text or id list, and encoding is
    deterministic. The file is read on the driver, so executors don't need access to it.
    """

    def __init__(self, spark: SparkSession, path: str | Path):
        definition = Path(path).read_text(encoding="utf-8")
        _check_supported(json.loads(definition))
        # Workers reuse broadcast values across tasks, so a codec stored in this dict is built once per worker.
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, text: str | Column = "text") -> Column:
        """Encode text to packed token ids."""
        return self._apply(_Codec.encode, to_utf8(text), "binary")

    def decode(self, token_ids: str | Column = "token_ids") -> Column:
        """Decode packed token ids to text, including special tokens. Unknown ids are skipped."""
        return self._apply(_Codec.decode, coalesce(token_ids, lit(b"")), "string")

    def round_trip(self, text: str | Column = "text") -> Column:
        """Encode and decode text in one pass, returning a struct of ``token_ids`` and ``decoded``."""
        return self._apply(
            _Codec.round_trip,
            to_utf8(text),
            "struct<token_ids: binary, decoded: string>",
        )

    def _apply(self, method: Callable, values: Column, data_type: str) -> Column:
        broadcast = self._shared

        def build_mapper() -> Callable:
            worker_state = broadcast.value
            if "codec" not in worker_state:
                worker_state["codec"] = _Codec(worker_state["definition"])
            # A mixture emits a document's epochs consecutively, so a single-entry cache covers all repeats.
            return lru_cache(maxsize=1)(partial(method, worker_state["codec"]))

        return map_values(values, build_mapper, data_type)


def token_count(token_ids: str | Column = "token_ids") -> Column:
    """Return the number of token ids in a packed value."""
    return (length(token_ids) / ID_BYTES).cast("bigint")


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    decoder = config["decoder"]
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    checks = {
        "its model is not BPE": model.get("type") != "BPE",
        "it is not byte-level": all(step.get("type") != "ByteLevel" for step in steps),
        "it alters the merges": any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "its decoder is not byte-level": decoder is not None
        and decoder["type"] != "ByteLevel",
        "its added tokens are not matched literally": any(
            token[option]
            for token in config["added_tokens"]
            for option in (
                "single_word",
                "lstrip",
                "rstrip",
                *["normalized"] * bool(config["normalizer"]),
            )
        ),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"unsupported tokenizer: {'; '.join(errors)}")
