"""64-bit SimHash of sliding windows, and multi-index search by Hamming distance."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from ridgebeam.llm import text

# These limits keep a window's per-bit vote total from overflowing its 16-bit lane.
MAX_WEIGHT = 7
MAX_WINDOW_WORDS = 4096

_BLOCKS = 4
_BLOCK_BITS = 16
_LANE_ONES = np.uint64(0x0001000100010001)
_LANE_SIGNS = _LANE_ONES << np.uint64(15)


def compute_window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, window_sizes: Iterable[int]
) -> dict[int, np.ndarray]:
    """Return the fingerprint of every sliding window, keyed by window size.

    Each bit is a weighted majority vote over the word hashes. Prefix sums make the cost per window
    independent of its size, and each 64-bit sum packs the votes for four bits.
    """
    fingerprints_by_size = {
        size: np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
        for size in window_sizes
    }
    weights = weights.astype(np.uint64)
    doubled_weights = weights << 1
    lane_weights = weights * _LANE_ONES
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    for bit in range(16):
        np.cumsum(
            (hashes >> bit & _LANE_ONES) * doubled_weights - lane_weights,
            out=prefix_sums[1:],
        )
        biased_sums = prefix_sums + (_LANE_SIGNS - _LANE_ONES)
        for size, fingerprints in fingerprints_by_size.items():
            votes = biased_sums[size:] - prefix_sums[:-size]
            votes &= _LANE_SIGNS
            votes >>= 15 - bit
            fingerprints |= votes
    return fingerprints_by_size


class HammingIndex:
    """Index for finding all fingerprints within a Hamming radius (Norouzi et al., 2012).

    Fingerprints that differ in at most ``radius`` bits differ in at most ``radius // 4`` bits in
    one of their four blocks. Each block has a lookup table that indexes an entry under every value
    within that distance.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        if not 0 <= radius < 3 * _BLOCKS:
            raise ValueError(f"the radius must be 0 to {3 * _BLOCKS - 1} bits")
        self.fingerprints = fingerprints
        self.radius = radius
        block_values = np.arange(1 << _BLOCK_BITS)
        flip_masks = block_values[np.bitwise_count(block_values) <= radius // _BLOCKS]
        self.tables = []
        for block in range(_BLOCKS):
            keys = (_extract_block(fingerprints, block)[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=len(block_values))
            entries = (np.argsort(keys) // len(flip_masks)).astype(np.int32)
            self.tables.append(
                (counts > 0, text.counts_to_offsets(counts).astype(np.int32), entries)
            )

    def within_radius(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and entry indices of all matches. A pair may appear once per block."""
        matches = []
        for block, (occupied, offsets, entries) in enumerate(self.tables):
            keys = _extract_block(queries, block)
            query_idx = np.flatnonzero(occupied[keys])
            starts = offsets[keys[query_idx]]
            counts = offsets[keys[query_idx] + 1] - starts
            query_idx = np.repeat(query_idx, counts)
            entry_idx = entries[text.ranges(starts, counts)]
            is_match = (
                np.bitwise_count(queries[query_idx] ^ self.fingerprints[entry_idx])
                <= self.radius
            )
            matches.append((query_idx[is_match], entry_idx[is_match]))
        query_idx, entry_idx = map(np.concatenate, zip(*matches))
        return query_idx, entry_idx


def _extract_block(fingerprints: np.ndarray, block: int) -> np.ndarray:
    return fingerprints.view(np.uint16)[block::_BLOCKS].astype(np.intp)
