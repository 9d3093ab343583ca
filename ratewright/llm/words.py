"""Normalise and pre-tokenise text into words as configured in a tokenizer file."""

import json
import re
from collections.abc import Callable
from functools import lru_cache

import regex
from tokenizers import Tokenizer

# Plain characters are Latin letters and common punctuation. They never compose and are stable across Unicode versions.
_PLAIN, _SPACE = "!-~¡-ſ‐-‧€", r" \t-\r"
_PLAIN_TEXT_PATTERN = re.compile(f"[{_PLAIN}{_SPACE}]*+")
# A whitespace-delimited run with a non-plain character. Short runs are cached, up to the entry count and length below.
_NON_PLAIN_RUN_PATTERN = re.compile(f"(?<![^{_SPACE}])([{_PLAIN}]*+[^{_SPACE}]++)")
_REMEMBERED_STRETCHES = 2**16
_LONGEST_REMEMBERED = 32
_LOWERCASE = {"type": "Lowercase"}
# Normaliser steps that leave the words of plain text unchanged.
_NOOP_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to code points starting at U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_BYTE_OF_CHARACTER = dict(enumerate(_UNPRINTABLE, 256))
_CHARACTER_OF_BYTE = [
    256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte
    for byte in range(256)
]


def to_byte_characters(text: str) -> str:
    """Encode text in the alphabet of a byte-level vocabulary."""
    return text.encode().decode("latin-1").translate(_CHARACTER_OF_BYTE)


def from_byte_characters(written: str) -> bytes:
    """Decode the characters of a byte-level vocabulary back to raw bytes."""
    return written.translate(_BYTE_OF_CHARACTER).encode("latin-1")


def build_word_splitter(config: dict) -> Callable[[str], list[str]]:
    """Build a function that applies the tokenizer config's normaliser and pre-tokeniser.

    It delegates to the ``tokenizers`` library, since the result depends on that library's Unicode version. Plain text
    has no such dependency, so a fast path applies the same steps directly and is several times faster.
    """
    config_without_vocab = config | {
        "model": config["model"] | {"vocab": {}, "merges": []},
        "added_tokens": [],
    }
    tokenizer = Tokenizer.from_str(json.dumps(config_without_vocab))
    normalize = (
        str if tokenizer.normalizer is None else tokenizer.normalizer.normalize_str
    )
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    split_plain = _build_plain_splitter(config)

    def split_with_tokenizer(text: str) -> list[str]:
        return [
            from_byte_characters(word).decode()
            for word, _ in pre_tokenize(normalize(text))
        ]

    split_cached = lru_cache(_REMEMBERED_STRETCHES)(split_with_tokenizer)

    def split(text: str) -> list[str]:
        first, *parts = (
            [text]
            if _PLAIN_TEXT_PATTERN.fullmatch(text)
            else _NON_PLAIN_RUN_PATTERN.split(text)
        )
        words = split_plain(first)
        for non_plain, plain in zip(parts[::2], parts[1::2], strict=True):
            words += (
                split_cached(non_plain)
                if len(non_plain) <= _LONGEST_REMEMBERED
                else split_with_tokenizer(non_plain)
            )
            words += split_plain(plain)
        return words

    return split if split_plain else split_with_tokenizer


def _build_plain_splitter(config: dict) -> Callable[[str], list[str]] | None:
    """Build the fast path for plain text, or return ``None`` if the tokenizer config doesn't support it.

    The tokenizer must extract regex matches, use only known normaliser steps and have an end-of-word suffix. Such a
    tokenizer discards whitespace, so whitespace-delimited runs can be split independently.
    """
    match config:
        case {
            "model": {"end_of_word_suffix": suffix},
            "normalizer": {"normalizers": steps},
            "pre_tokenizer": {
                "pretokenizers": [
                    {
                        "type": "Split",
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
        } if suffix and all(step in (_LOWERCASE, *_NOOP_NORMALIZERS) for step in steps):
            normalize = str.lower if _LOWERCASE in steps else str
            word_regex = regex.compile(pattern)
            return (
                None
                if word_regex.groups
                else lambda text: word_regex.findall(normalize(text), concurrent=False)
            )
    return None
