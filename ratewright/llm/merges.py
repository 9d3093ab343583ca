"""Exact linear-time byte-pair encoding (BPE) of a word, using greedy longest match with backtracking.

A token sequence equals the result of applying the merges in rank order if and only if every adjacent pair is
compatible, meaning that encoding the pair's text alone yields the same two tokens. The encoder therefore takes the
longest token at each position, falls back to shorter ones while the token is incompatible with its predecessor, and
backtracks when none is valid. Only one valid sequence can end at a position, so dead ends are never retried.
"""

import math
from array import array
from collections.abc import Iterable, Mapping, Sequence

import ahocorasick

# If the vocabulary uses an end-of-word suffix, a word's last character is a distinct symbol. Its code point is
# shifted by this offset, past the 256 characters that represent bytes.
_WORD_END_SHIFT = 0x200
_NO_TOKEN = -1
# Size (a prime) of the direct-mapped pair compatibility cache. On a collision, the new pair evicts the old one.
_TABLE_SLOTS = 524_287


class MergeTable:
    """A vocabulary's BPE merges, indexed for encoding."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Iterable[Sequence[str]],
        end_of_word_suffix: str = "",
    ):
        vocab_size = max(vocabulary.values()) + 1
        self._marks_ends = bool(end_of_word_suffix)
        self._rank, self._left, self._right, self._shorter = (
            array("i", [_NO_TOKEN]) * vocab_size for _ in range(4)
        )
        self._length = array("i", [0]) * vocab_size
        # A pair's key is ``left * vocab_size + right``. Its cache entry is ``2 * key``, plus 1 if it is compatible.
        self._pair_rank: dict[int, int] = {}
        self._pair_table = array("q", [-1]) * _TABLE_SLOTS

        token_texts = {
            token: text for text, token in vocabulary.items() if len(text) == 1
        }
        if end_of_word_suffix:
            token_texts |= {
                vocabulary[text + end_of_word_suffix]: self._spell(text)
                for text in token_texts.values()
            }
        self._alphabet = frozenset(token_texts.values())
        for rank, (left, right) in enumerate(merges):
            pair, token = (vocabulary[left], vocabulary[right]), vocabulary[
                left + right
            ]
            if token in token_texts or not all(part in token_texts for part in pair):
                raise ValueError(
                    f"each token must be made once, from earlier ones: {left!r} + {right!r}"
                )
            token_texts[token] = token_texts[pair[0]] + token_texts[pair[1]]
            self._left[token], self._right[token] = pair
            self._rank[token] = self._pair_rank[pair[0] * vocab_size + pair[1]] = rank

        # A token whose own text encodes to something else is unreachable, so exclude it from matching.
        for token, token_text in token_texts.items():
            left = self._left[token]
            right = self._right[token]
            rank = self._rank[token]
            if rank < 0 or (
                self._length[left]
                and self._length[right]
                and self.compatible(left, right, rank)
            ):
                self._length[token] = len(token_text)
        self._reach = max(self._length)

        # Each automaton state stores the longest token that is a prefix of the state's text.
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token in sorted(
            filter(self._length.__getitem__, token_texts), key=self._length.__getitem__
        ):
            token_text = token_texts[token]
            prefix_token = _NO_TOKEN
            for end in range(1, len(token_text)):
                prefix_token = self._matcher.get(token_text[:end], prefix_token)
                self._matcher.add_word(token_text[:end], prefix_token)
            self._matcher.add_word(token_text, token)
            self._shorter[token] = prefix_token
        self._matcher.make_automaton()

    def _spell(self, word: str) -> str:
        return (
            word[:-1] + chr(ord(word[-1]) + _WORD_END_SHIFT)
            if self._marks_ends and word
            else word
        )

    def compatible(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return whether no merge with a rank below ``rank_limit`` would cross the boundary between two tokens.

        Undoes the merges that produced both tokens in reverse order. Each step exposes an earlier boundary pair,
        which must not take priority over the merge just undone. On equal ranks, the leftmost merge applies first.
        """
        ranks = self._rank
        while self._pair_rank.get(left * len(ranks) + right, math.inf) >= rank_limit:
            if ranks[left] > ranks[right]:
                rank_limit, left = ranks[left], self._right[left]
            elif ranks[right] >= 0:
                rank_limit = ranks[right] + 1
                right = self._left[right]
            else:
                return True
        return False

    def encode(self, word: str) -> list[int]:
        """Encode a word into token ids. The word must use only characters from the vocabulary."""
        symbols = self._spell(word)
        lengths = self._length
        prefix_tokens = self._shorter
        pair_cache = self._pair_table
        n_symbols = len(symbols)
        vocab_size = len(lengths)
        longest_matches = self._matcher.iter_long
        if not self._alphabet.issuperset(symbols):
            raise ValueError(f"the vocabulary lacks a character of {word!r}")

        tokens: list[int] = []
        dead_ends: set[int] = set()
        position, token = 0, None
        while position < n_symbols:
            if token is None:
                _, token = next(
                    longest_matches(symbols[position : position + self._reach])
                )
            if token == _NO_TOKEN:
                dead_ends.add(position)
                position -= lengths[tokens[-1]]
                token = prefix_tokens[tokens.pop()]
                continue
            end = position + lengths[token]
            is_valid = end not in dead_ends
            if is_valid and tokens:
                pair_key = tokens[-1] * vocab_size + token
                entry = pair_cache[pair_key % _TABLE_SLOTS]
                if entry >> 1 != pair_key:
                    entry = pair_cache[pair_key % _TABLE_SLOTS] = (
                        2 * pair_key + self.compatible(tokens[-1], token)
                    )
                is_valid = entry & 1
            if is_valid:
                tokens.append(token)
                position, token = end, None
            else:
                token = prefix_tokens[token]
        return tokens
