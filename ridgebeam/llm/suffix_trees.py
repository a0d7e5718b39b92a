"""Word-level sparse suffix trees, built from the rows of a single task.

Every window of words has an anchor: the start of its minimizer, the seed (a short word n-gram)
with the smallest hash. Identical windows have their anchors at the same offset, so indexing only
the suffixes that start at anchors finds every repeat. Each suffix record contains:

    ``words``  the text of all windows with this anchor, each word followed by one space
    ``id``, ``start``, ``length``  the document id, and the offset and count of those words
    ``lead``   the number of words before the anchor

Hashes are only used to select anchors and groups. Words are compared by their bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ridgebeam.llm import text

SEED_WORDS = 4
_POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Anchors:
    """Anchor ``word[i]`` is shared by ``windows[i]`` consecutive windows starting at ``start[i]``."""

    word: np.ndarray
    start: np.ndarray
    windows: np.ndarray

    @classmethod
    def find(cls, words: text.Words, hashes: np.ndarray, window: int) -> Anchors:
        seed_length = get_seed_length(window)
        seed_hashes = text.hash_ngrams(hashes, seed_length)
        minimizers = seed_hashes & ~_POSITION_MASK | np.arange(
            len(seed_hashes), dtype=np.uint64
        )
        width = 1
        while step := min(width, window - seed_length + 1 - width):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width += step
        starts = words.window_starts(window)
        anchors = (minimizers[starts] & _POSITION_MASK).astype(np.int64)
        run_starts = text.find_run_starts(anchors)
        return cls(
            anchors[run_starts],
            starts[run_starts],
            np.diff(run_starts, append=len(starts)),
        )

    def prefixes(self, hashes: np.ndarray, max_length: int) -> list[np.ndarray]:
        """Return hashes of the first 1, 2, ... ``max_length`` words of every suffix."""
        levels = [hashes[self.word]]
        for depth in range(1, max_length):
            levels.append(
                text.splitmix64(
                    levels[-1] * text.ODD_MULTIPLIER + hashes[self.word + depth]
                )
            )
        return levels

    def records(self, ids: np.ndarray, words: text.Words, window: int) -> pa.Table:
        doc_idx = words.text_of(self.start)
        length = self.windows + window - 1
        starts, ends = words.offsets[self.start], words.offsets[self.start + length]
        data = words.data[starts[0] : ends[-1]].tobytes()
        starts, ends = (starts - starts[0]).tolist(), (ends - starts[0]).tolist()
        suffix_bytes = [data[start:end] for start, end in zip(starts, ends)]
        return pa.table(
            {
                "id": ids[doc_idx],
                "start": (self.start - words.first[doc_idx]).astype(np.int32),
                "length": length.astype(np.int16),
                "lead": (self.word - self.start).astype(np.int16),
                "words": pa.array(suffix_bytes, pa.binary()),
            }
        )

    def __getitem__(self, index: np.ndarray | slice) -> Anchors:
        return Anchors(self.word[index], self.start[index], self.windows[index])


@dataclass(frozen=True)
class Subtree:
    """A compressed trie stored as depth-first leaf ranks and a longest common prefix (LCP) array.

    Leaf ``i`` is at ``rank[i]``. ``branch[r]`` is the depth in words of the lowest common ancestor
    of the leaves at ranks ``r - 1`` and ``r``.
    """

    rank: np.ndarray
    branch: np.ndarray

    @classmethod
    def build(cls, paths: np.ndarray) -> Subtree:
        """Build a trie from the rows of ``paths``, which hold positive symbols padded with zeros."""
        order = np.argsort(paths.view(f"S{paths.shape[1] * paths.itemsize}").ravel())
        paths = paths[order]
        lcp = np.zeros(len(order) + 1, np.int64)
        lcp[1:-1] = ((paths[1:] != paths[:-1]) | (paths[1:] == 0)).argmax(axis=1)
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        return cls(rank, lcp)

    def parent_depths(self) -> np.ndarray:
        """Return the depth of each leaf's parent node."""
        return np.maximum(self.branch[:-1], self.branch[1:])[self.rank]

    def nodes_at(self, depth: int, leaves: np.ndarray) -> np.ndarray:
        """Return an id for the shallowest node at least ``depth`` deep on the path to each leaf."""
        return np.cumsum(self.branch < depth)[self.rank[leaves]]


def get_seed_length(window: int) -> int:
    return min(SEED_WORDS, window)


def later_repeats(suffixes: pa.Table, window: int) -> pa.Table:
    """Return ``(id, start, end)`` spans for the windows in ``suffixes`` that also occur earlier.

    An internal node at least one seed length deep is a right-maximal repeat. A second tree, built
    from the reversed words preceding its leaves, extends the match to the left. Leaves share a
    window when their common prefix lengths in the two trees sum to at least the window size.
    """
    data, offsets = text.buffers(suffixes["words"].combine_chunks())
    word_offsets = np.concatenate(([0], np.flatnonzero(data == text.SPACE) + 1))
    symbols = (
        text.to_binary_array(data, word_offsets).dictionary_encode().indices.to_numpy()
        + 1
    )
    ids, start, length, lead = (
        suffixes[name].to_numpy().astype(np.int64)
        for name in ("id", "start", "length", "lead")
    )
    anchor = np.searchsorted(word_offsets, offsets[:-1]) + lead
    forward_tree = Subtree.build(_build_paths(symbols, anchor, length - lead, 1))

    candidates = np.flatnonzero(forward_tree.parent_depths() >= get_seed_length(window))
    candidates = candidates[np.lexsort(((start + lead)[candidates], ids[candidates]))]
    ids, anchor_pos, lead, tail = (
        ids[candidates],
        (start + lead)[candidates],
        lead[candidates],
        (length - lead)[candidates],
    )
    reverse_tree = Subtree.build(
        _build_paths(symbols, anchor[candidates] - 1, lead, -1)
    )

    # All windows of a suffix overlap, so its duplicate windows merge into a single span.
    left, right = np.zeros((2, len(candidates)), np.int64)
    for left_length in range(window - get_seed_length(window) + 1):
        leaves = np.flatnonzero((lead >= left_length) & (tail >= window - left_length))
        nodes = forward_tree.nodes_at(window - left_length, candidates[leaves]) << 32
        nodes |= reverse_tree.nodes_at(left_length, leaves)
        _, first_idx, node_idx = np.unique(
            nodes, return_index=True, return_inverse=True
        )
        earliest = leaves[first_idx][node_idx]
        duplicates = leaves[
            (ids[leaves] != ids[earliest])
            | (anchor_pos[leaves] != anchor_pos[earliest])
        ]
        left[duplicates] = left_length
        right[duplicates] = np.maximum(right[duplicates], window - left_length)
    return pa.table(
        {"id": ids, "start": anchor_pos - left, "end": anchor_pos + right}
    ).filter(right > 0)


def _build_paths(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, step: int
) -> np.ndarray:
    paths = np.zeros((len(starts), lengths.max(initial=0) + 1), np.int32)
    for depth in range(paths.shape[1] - 1):
        paths[:, depth] = symbols.take(starts + step * depth, mode="clip") * (
            depth < lengths
        )
    return paths
