"""Vectorized word tokenization and hashing for batches of texts, using flat NumPy arrays."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SPACE = 0x20
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_NON_ALNUM_TO_SPACE = bytes(
    b if b >= 0x80 or chr(b).isalnum() else SPACE for b in range(256)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def fill_null_texts(texts: pa.Array) -> pa.LargeStringArray:
    """Cast to ``large_string`` and replace nulls with empty strings."""
    return texts.cast(pa.large_string()).fill_null("")


def iter_row_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES, per_row: int = 64
) -> Iterator[slice]:
    """Yield slices of whole rows of about ``target_bytes``, adding ``per_row`` overhead per row."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + per_row
    starts = find_run_starts((np.cumsum(sizes) - sizes) // target_bytes)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their ``text`` column to keep intermediate arrays small."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_row_slices(batch["text"], target_bytes)
    )


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array from bytes and offsets. The inverse of :func:`buffers`."""
    arrow_buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, arrow_buffers)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + count - 1``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from the previous row, including index 0."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute an order-sensitive hash of each window of ``ngram_size`` consecutive values."""
    count = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:count].copy()
    for shift in range(1, ngram_size):
        ngram_hashes *= ODD_MULTIPLIER
        ngram_hashes += hashes[shift : shift + count]
    return splitmix64(ngram_hashes)


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words.

    Word ``i`` is ``data[offsets[i]:offsets[i + 1]]``, including one trailing space. Text ``t``
    contains the words from ``first[t]`` up to, but not including, ``first[t + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray

    @classmethod
    def between_blanks(cls, texts: pa.Array) -> Words:
        """Tokenize on ASCII whitespace (space, tab, LF, VT, FF and CR) without normalizing."""
        data, offsets = _to_space_terminated_buffers(texts)
        return cls._split(_translate_bytes(data, _WHITESPACE_TO_SPACE), offsets)

    @classmethod
    def folded(cls, texts: pa.Array) -> Words:
        """Case-fold and tokenize, treating ASCII, Latin-1 and general punctuation as spaces."""
        lowercased = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
        data, offsets = _to_space_terminated_buffers(lowercased)
        normalized = _translate_bytes(data, _NON_ALNUM_TO_SPACE).copy()
        # In UTF-8, U+0080 to U+00BF start with C2, and U+2000 to U+203F with E2 80.
        latin1 = np.flatnonzero(data == 0xC2)
        general = np.flatnonzero(data == 0xE2)
        general = general[data[general + 1] == 0x80]
        normalized[
            np.concatenate((latin1, latin1 + 1, general, general + 1, general + 2))
        ] = SPACE
        return cls._split(normalized, offsets)

    @classmethod
    def _split(cls, data: np.ndarray, text_offsets: np.ndarray) -> Words:
        keep_mask = data != SPACE
        word_ends = np.flatnonzero(keep_mask[:-1] > keep_mask[1:]) + 1
        keep_mask[word_ends] = True
        data = data[keep_mask]
        offsets = np.concatenate(([0], np.flatnonzero(data == SPACE) + 1))
        return cls(data, offsets, np.searchsorted(word_ends, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, word_indices, "right") - 1

    def window_starts(self, ngram_size: int) -> np.ndarray:
        """Return the starting word index of each n-gram that lies within a single text."""
        return ranges(self.first[:-1], np.maximum(self.counts - ngram_size + 1, 0))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, processing eight bytes at a time."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        starts = self.offsets[:-1]
        lengths = np.diff(self.offsets)
        hashes = splitmix64(
            uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending] + ODD_MULTIPLIER + chunk)
            pending = pending[remaining > 8]
        for word_index in pending:
            word_bytes = self.data[starts[word_index] : self.offsets[word_index + 1]]
            hashes[word_index] = int.from_bytes(
                hashlib.blake2b(word_bytes, digest_size=8).digest()
            )
        return hashes


def deduplicate_lists(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each list in place and return the deduplicated lists with their new offsets."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    unique_indices = np.flatnonzero(is_run_start[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


def _to_space_terminated_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    empty, space = (pa.scalar(value, pa.large_string()) for value in ("", " "))
    return buffers(pc.binary_join_element_wise(fill_null_texts(texts), empty, space))


def _translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)
