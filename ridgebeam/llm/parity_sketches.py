"""Build and compare shingle sets and their parity sketches within a single task.

Each shingle flips the sketch bit indexed by its hash. Shared shingles cancel when two sketches
are XORed, so their Hamming distance is at most the size of the symmetric difference. The full
sketch has 2**64 bits and is stored as a sorted list of set bits. It is partitioned into blocks
for the pigeonhole join, and folded into a dense bit vector for Hamming distance filtering.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridgebeam.llm import text

# Sets smaller than 2 ** (MIN_BAND + 1) share one band, whose blocks are fine-grained enough to
# distinguish a short text's unique content from its boilerplate.
MIN_BAND = 8
_FOLDED_BITS_PER_SHINGLE = 4


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = text.Words.between_blanks(pc.ascii_lower(texts))
    hashes, word_counts = words.hashes(), words.counts
    ngrams = np.concatenate(
        (text.hash_ngrams(hashes, shingle_size), np.zeros(shingle_size, np.uint64))
    )
    for length in range(1, shingle_size):
        starts = words.first[:-1][word_counts == length]
        short_text_hashes = hashes[(starts[:, None] + np.arange(length)).ravel()]
        ngrams[starts] = text.hash_ngrams(short_text_hashes, length)[::length]
    shingle_counts = np.where(
        word_counts >= shingle_size, word_counts - shingle_size + 1, word_counts > 0
    )
    shingles = ngrams[text.ranges(words.first[:-1], shingle_counts)]
    return text.deduplicate_lists(shingles, text.counts_to_offsets(shingle_counts))


@dataclass(frozen=True)
class SimilarityThreshold:
    """Minimum Jaccard similarity, in ``percent``, for sets of ``words``-word shingles to match."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 60 <= self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must be 60 to 100 percent"
            )

    def max_difference(
        self, left_size: np.ndarray, right_size: np.ndarray
    ) -> np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes still match."""
        return (left_size + right_size) * (100 - self.percent) // (100 + self.percent)

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)

    @property
    def extra_block_bits(self) -> int:
        """Extra block index bits needed for non-zero blocks to outnumber those that can differ.

        Band ``b`` has ``2 ** (b + extra_block_bits)`` blocks.
        """
        min_fill_ratio = 1.25 * (100 - self.percent) / self.percent
        bits = 0
        while -math.expm1(-(load := 2.0 ** (1 - bits))) / load < min_fill_ratio:
            bits += 1
        return bits


def build_sketch_blocks(
    ids: np.ndarray, texts: pa.Array, similarity: SimilarityThreshold
) -> pa.Table:
    """Return one ``(key, id, band, spare)`` record per non-zero block of each text's sketch.

    Band ``b`` covers set sizes from ``2 ** b`` up to ``2 ** (b + 1)``. A pair is compared in the
    band of its smaller set, so a set near its band's lower bound is also emitted to the band below.
    In the band where they are compared, a set shares more than ``spare`` of its records with any
    matching set, so any ``spare`` records can safely be pruned.
    """
    shingles, offsets = build_shingle_sets(texts, similarity.words)
    sizes = np.diff(offsets)
    primary_band = _get_size_band(sizes)
    lower_band = _get_size_band(-(-sizes * similarity.percent // 100))
    band_assignments = (
        (sizes > 0, primary_band, sizes * 100 // similarity.percent),
        (lower_band < primary_band, lower_band, (2 << lower_band) - 1),
    )
    tables = []
    for in_band, band, max_match_size in band_assignments:
        doc_idx = np.repeat(np.flatnonzero(in_band), sizes[in_band])
        band_shingles = shingles[np.repeat(in_band, sizes)]
        shift = (64 - band - similarity.extra_block_bits).astype(np.uint64)
        starts = text.find_run_starts(doc_idx, band_shingles >> shift[doc_idx])
        parity = np.bitwise_xor.reduceat(text.splitmix64(band_shingles), starts)
        doc_idx = doc_idx[starts]
        block_counts = np.bincount(doc_idx, minlength=len(sizes))
        spare_blocks = (
            block_counts - similarity.max_difference(sizes, max_match_size) - 1
        )
        # A sketch with too few non-zero blocks may share only all-zero blocks with a matching set.
        sparse_idx = np.flatnonzero(in_band & (spare_blocks < 0))
        doc_idx = np.concatenate((doc_idx, sparse_idx))
        parity = np.concatenate((parity, np.zeros(len(sparse_idx), np.uint64)))
        columns = {
            "key": text.splitmix64(parity + band.astype(np.uint64)[doc_idx]),
            "id": ids[doc_idx],
            "band": band.astype(np.int8)[doc_idx],
            "spare": np.maximum(spare_blocks, 0).astype(np.int32)[doc_idx],
        }
        tables.append(pa.table(columns))
    return pa.concat_tables(tables)


def build_folded_sketches(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return equal-width dense sketches, with one row of 64-bit words per set."""
    width = 64 * -(-_FOLDED_BITS_PER_SHINGLE * max(map(len, sets)) // 64)
    flip_counts = (
        np.bincount((shingles % width).astype(np.intp), minlength=width)
        for shingles in sets
    )
    return np.stack([np.packbits(count & 1) for count in flip_counts]).view(np.uint64)


def merge_linked(
    sets: Sequence[np.ndarray],
    labels: np.ndarray,
    num_probes: int,
    similarity: SimilarityThreshold,
) -> np.ndarray:
    """Merge the clusters of matching sets and return each set's minimum cluster label.

    The first ``num_probes`` sets are compared with all later ones. Sets that already share a label
    are skipped, so a cluster of near-duplicates takes one comparison per member. Exact
    intersections are computed only for pairs that pass the sketch filter.
    """
    labels = labels.copy()
    sizes = np.array([len(shingles) for shingles in sets])
    sketches = build_folded_sketches(sets)
    for probe in range(min(num_probes, len(sets) - 1)):
        candidates = probe + np.flatnonzero(labels[probe:] != labels[probe])
        for candidate in _filter_candidates(
            probe, candidates, sizes, sketches, similarity
        ):
            min_label, max_label = sorted((labels[probe], labels[candidate]))
            if min_label != max_label and similarity.links(
                sets[probe], sets[candidate]
            ):
                labels[labels == max_label] = min_label
    return labels


def count_linked(
    sets: Sequence[np.ndarray],
    copy_counts: np.ndarray,
    other_buckets: Sequence[np.ndarray],
    num_left: int | None,
    similarity: SimilarityThreshold,
) -> np.ndarray:
    """For each set, sum the ``copy_counts`` of the sets it matches.

    The first ``num_left`` sets are compared with the rest; if it is None, all pairs are compared.
    A pair that shares a bucket in ``other_buckets`` is counted in that bucket and skipped here.
    """
    shingle_overlap = _OverlapCounter(sets)
    bucket_overlap = _OverlapCounter(other_buckets)
    sizes = shingle_overlap.sizes
    sketches = build_folded_sketches(sets)
    counts = np.zeros(len(sets), np.int64)
    for probe in range(len(sets) if num_left is None else num_left):
        candidates = np.arange(probe + 1 if num_left is None else num_left, len(sets))
        candidates = _filter_candidates(probe, candidates, sizes, sketches, similarity)
        candidates = candidates[bucket_overlap.shared(probe, candidates) == 0]
        differences = (
            sizes[probe]
            + sizes[candidates]
            - 2 * shingle_overlap.shared(probe, candidates)
        )
        matches = candidates[
            differences <= similarity.max_difference(sizes[probe], sizes[candidates])
        ]
        counts[probe] += copy_counts[matches].sum()
        counts[matches] += copy_counts[probe]
    return counts


def _filter_candidates(
    probe: int,
    candidates: np.ndarray,
    sizes: np.ndarray,
    sketches: np.ndarray,
    similarity: SimilarityThreshold,
) -> np.ndarray:
    """Return the candidates that pass both the size filter and the Hamming distance filter."""
    max_difference = similarity.max_difference(sizes[probe], sizes[candidates])
    size_mask = np.abs(sizes[candidates] - sizes[probe]) <= max_difference
    candidates = candidates[size_mask]
    distances = np.bitwise_count(sketches[candidates] ^ sketches[probe]).sum(
        axis=1, dtype=np.int64
    )
    return candidates[distances <= max_difference[size_mask]]


class _OverlapCounter:
    """Compute intersection sizes between one set and many others in a vectorized pass."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self.sizes = np.array([len(values) for values in sets])
        self._first = text.counts_to_offsets(self.sizes)
        distinct, self._codes = np.unique(np.concatenate(sets), return_inverse=True)
        self._holder = np.full(len(distinct), -1, np.int32)

    def shared(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        self._holder[self._codes[self._first[probe] : self._first[probe + 1]]] = probe
        candidate_codes = self._codes[
            text.ranges(self._first[candidates], self.sizes[candidates])
        ]
        cumulative_hits = text.counts_to_offsets(self._holder[candidate_codes] == probe)
        return np.diff(cumulative_hits[text.counts_to_offsets(self.sizes[candidates])])


def _get_size_band(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(np.frexp(sizes)[1].astype(np.int64) - 1, MIN_BAND)
