"""A minimal acyclic finite-state transducer from byte strings to token id lists, as flat arrays.

Ids are emitted as early as possible on a word's path, and equivalent states are merged, so words
share suffixes as well as prefixes (Mihov and Maurel, 2001). The arrays need no deserialization,
which lets all workers on a machine memory-map the same file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ridgebeam.llm import text

MAX_WORD_BYTES = 64
_END_OF_WORD = 256
_LABEL_BITS = 9


@dataclass(frozen=True)
class Lexicon:
    """A transducer whose arcs each have a key ``state << 9 | byte``, target and ``outputs`` range.

    Keys are sorted. Label 256 marks the end of a word, and the last state is the initial state.
    """

    keys: np.ndarray
    targets: np.ndarray
    output_offsets: np.ndarray
    outputs: np.ndarray

    @classmethod
    def compile(cls, entries: Mapping[bytes, Sequence[int]]) -> Lexicon:
        """Build a transducer that maps words of up to ``MAX_WORD_BYTES`` bytes to token ids."""
        words = sorted(entries)
        ids = [tuple(entries[word]) for word in words]
        prefix_lengths = [_common_prefix_length(*pair) for pair in pairwise(ids)]
        states: dict[tuple, int] = {(): 0}

        def build_state(start: int, end: int, depth: int, n_emitted: int) -> int:
            """Return the state after the ``depth``-byte prefix shared by ``words[start:end]``."""
            arcs = []
            while start < end:
                next_byte = words[start][depth : depth + 1]
                stop = start + 1
                while stop < end and words[stop][depth : depth + 1] == next_byte:
                    stop += 1
                n_common = min(
                    prefix_lengths[start : stop - 1], default=len(ids[start])
                )
                target = (
                    build_state(start, stop, depth + 1, n_common) if next_byte else 0
                )
                arcs.append(
                    (
                        next_byte[0] if next_byte else _END_OF_WORD,
                        target,
                        ids[start][n_emitted:n_common],
                    )
                )
                start = stop
            return states.setdefault(tuple(sorted(arcs)), len(states))

        build_state(0, len(words), 0, 0)
        arcs = [
            (state, *arc) for state_arcs, state in states.items() for arc in state_arcs
        ]
        return cls(
            np.array(
                [state << _LABEL_BITS | label for state, label, _, _ in arcs], np.int64
            ),
            np.array([arc[2] for arc in arcs], np.int32),
            text.counts_to_offsets(np.array([len(arc[3]) for arc in arcs], np.int64)),
            np.array([token for arc in arcs for token in arc[3]], np.int32),
        )

    @property
    def n_states(self) -> int:
        return int(self.keys[-1] >> _LABEL_BITS) + 1 if len(self.keys) else 1

    def lookup(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of known words, the word index of each of their token ids, and the ids.

        Traversal is vectorized: all words advance one arc per step. Each word's ids are returned
        in order, but interleaved with those of other words.
        """
        data, offsets = text.buffers(words)
        labels = np.insert(data.astype(np.int64), offsets[1:], _END_OF_WORD)
        is_known = np.zeros(len(words), bool)
        active_words = np.arange(len(words) if len(self.keys) else 0)
        position = offsets[active_words] + active_words
        state = np.full(len(active_words), self.n_states - 1)
        steps = [(active_words[:0], active_words[:0])]
        while len(active_words):
            key = state << _LABEL_BITS | labels[position]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            has_arc = self.keys[arc] == key
            steps.append((active_words[has_arc], arc[has_arc]))
            at_end = labels[position] == _END_OF_WORD
            is_known[active_words[has_arc & at_end]] = True
            is_active = has_arc & ~at_end
            active_words = active_words[is_active]
            position = position[is_active] + 1
            state = self.targets[arc[is_active]].astype(np.int64)
        word_indices, arcs = map(np.concatenate, zip(*steps))
        starts = self.output_offsets[arcs]
        counts = (self.output_offsets[arcs + 1] - starts) * is_known[word_indices]
        return (
            is_known,
            np.repeat(word_indices, counts),
            self.outputs[text.ranges(starts, counts)],
        )


def _common_prefix_length(left: tuple, right: tuple) -> int:
    mismatches = (idx for idx, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))
