"""Minimal finite-state acceptors for word sets, and their composition with a single-edit transducer."""

import os.path
from collections.abc import Iterator, KeysView, Sequence
from dataclasses import dataclass, field

# Transducer states before and after the edit. Immediately after an insertion, the state is the inserted character.
UNEDITED, EDITED = "unedited", "edited"
EPSILON = ""


def single_edit_transitions(
    state: str, input_chars: KeysView[str], output_chars: KeysView[str]
) -> Iterator[tuple[str, str, str]]:
    """Yield the transducer's ``(input, output, next_state)`` arcs from ``state`` over the given characters.

    The transducer accepts after one edit. Each word pair at edit distance 1 has exactly one path, because it inserts
    but never deletes, only substitutes a character with a greater one, and only extends a run of identical characters
    at the end of the run.
    """
    for char in input_chars & output_chars:
        if char != state:
            yield char, char, UNEDITED if state == UNEDITED else EDITED
    if state == UNEDITED:
        for out_char in output_chars:
            yield EPSILON, out_char, out_char
            yield from (
                (in_char, out_char, EDITED)
                for in_char in input_chars
                if in_char < out_char
            )


@dataclass(slots=True)
class _PendingState:
    """An unregistered state on the most recent word's path. Later words may still add arcs to it."""

    final: bool = False
    arcs: list[tuple[str, int]] = field(default_factory=list)


class Acceptor:
    """A minimal deterministic acceptor with one initial state per word set (Daciuk et al., 2000).

    Each arc stores its target and an offset: the number of words accepted from its source state that sort before
    those reached through the arc. The offsets along a word's path sum to its index in the sorted set.
    """

    def __init__(self):
        self.final: list[bool] = []
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self._n_words: list[int] = []
        self._register: dict[tuple, int] = {}

    def add(self, words: Sequence[str]) -> int:
        """Add a word set and return its initial state. ``words`` must be distinct and sorted in ascending order."""
        path, prev_word = [_PendingState()], ""
        for word in words:
            prefix_len = len(os.path.commonprefix([prev_word, word]))
            self._finish(path, prev_word[prefix_len:])
            path += [_PendingState() for _ in word[prefix_len:]]
            path[-1].final, prev_word = True, word
        self._finish(path, prev_word)
        return self._registered(path[0])

    def _finish(self, path: list[_PendingState], suffix: str) -> None:
        for char in reversed(suffix):
            target = self._registered(path.pop())
            path[-1].arcs.append((char, target))

    def _registered(self, state: _PendingState) -> int:
        """Return the id of the canonical state that accepts the same suffixes, registering it if it is new."""
        state_id = self._register.setdefault((state.final, *state.arcs), len(self.arcs))
        if state_id == len(self.arcs):
            arcs, n_words = {}, int(state.final)
            for char, target in state.arcs:
                arcs[char] = target, n_words
                n_words += self._n_words[target]
            self.final.append(state.final)
            self.arcs.append(arcs)
            self._n_words.append(n_words)
        return state_id

    def near_pairs(self, initial_state: int) -> Iterator[tuple[int, int]]:
        """Yield the indices of each word pair at edit distance 1.

        Composes the acceptor, :func:`single_edit_transitions` and the acceptor again. The composition is expanded
        lazily, so only edits that follow the paths of actual words are explored.
        """
        stack = [(initial_state, UNEDITED, initial_state, 0, 0)]
        while stack:
            in_state, edit_state, out_state, in_index, out_index = stack.pop()
            if (
                edit_state != UNEDITED
                and self.final[in_state]
                and self.final[out_state]
            ):
                yield in_index, out_index
            in_arcs = self.arcs[in_state]
            out_arcs = self.arcs[out_state]
            for in_char, out_char, next_edit in single_edit_transitions(
                edit_state, in_arcs.keys(), out_arcs.keys()
            ):
                next_in, in_offset = in_arcs.get(in_char, (in_state, 0))
                next_out, out_offset = out_arcs[out_char]
                stack.append(
                    (
                        next_in,
                        next_edit,
                        next_out,
                        in_index + in_offset,
                        out_index + out_offset,
                    )
                )
