"""Byte-level BPE vocabulary: pre-tokenization, BPE merges and decoding of token ids."""

from __future__ import annotations

import base64
import heapq
import json
import re
from dataclasses import dataclass, replace
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, pre_tokenizers

from ridgebeam.llm import text

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
_NO_MERGE = np.iinfo(np.int32).max
_LONG_WORD_BYTES = 64


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's vocabulary and merge rules, stored as flat arrays.

    ``pairs`` holds sorted ``left << 32 | right`` keys, each with a rank and a merged token id.
    The bytes of token ``i`` are ``spellings[offsets[i]:offsets[i + 1]]``. A word that exactly
    matches a token in ``whole_ids`` is encoded as that token without applying any merges.
    """

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    spellings: np.ndarray
    offsets: np.ndarray
    special_ids: np.ndarray
    whole_ids: np.ndarray
    classes: np.ndarray

    @classmethod
    def from_json(cls, content: bytes) -> Vocabulary:
        """Parse a ``tokenizers`` JSON file, raising ``ValueError`` for unsupported settings."""
        spec = json.loads(content)
        _check_supported(spec)
        ids = spec["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        token_bytes = {
            i: token.translate(to_byte).encode("latin-1") for token, i in ids.items()
        }
        special_tokens = {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        merge_pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        merges = [
            (ids[a], ids[b], rank, ids[a + b])
            for rank, (a, b) in enumerate(merge_pairs)
        ]
        return cls._of(
            [ids[char] for char in alphabet], merges, token_bytes, special_tokens
        )

    @classmethod
    def from_ranks(cls, content: bytes) -> Vocabulary:
        """Parse a ``tiktoken`` rank file built for the pattern used by :meth:`split`.

        Any two tokens whose concatenation is also a token are merged, lowest id first. A word that
        exactly matches a token gets its id even if the merges would not produce that token.
        """
        lines = filter(None, map(bytes.split, content.splitlines()))
        ids = {base64.b64decode(token): int(rank) for token, rank in lines}
        merges = [
            (ids[token[:split_at]], ids[token[split_at:]], rank, rank)
            for token, rank in ids.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ids and token[split_at:] in ids
        ]
        token_bytes = {rank: token for token, rank in ids.items() if token}
        vocabulary = cls._of(
            [ids[bytes([byte])] for byte in range(256)], merges, token_bytes, {}
        )
        token_ids = np.array(list(token_bytes))
        subword_counts = np.bincount(
            vocabulary.merge(vocabulary.words_of(token_ids))[0]
        )
        return replace(vocabulary, whole_ids=token_ids[subword_counts > 1])

    @classmethod
    def _of(
        cls,
        byte_ids: list[int],
        merges: list[tuple[int, int, int, int]],
        token_bytes: dict[int, bytes],
        special_tokens: dict[int, bytes],
    ) -> Vocabulary:
        """Build a vocabulary from merge rules given as ``(left_id, right_id, rank, merged_id)``."""
        # Append a sentinel larger than any real pair so that binary searches stay in bounds.
        left, right, ranks, merged_ids = np.array(
            [*sorted(merges), (1 << 30, 0, 0, 0)]
        ).T
        token_bytes = token_bytes | special_tokens
        special_ids = np.array(
            sorted(special_tokens, key=lambda i: -len(special_tokens[i])), np.int64
        )
        return cls(
            np.array(byte_ids, np.int64),
            left << 32 | right,
            ranks.astype(np.int32),
            merged_ids.astype(np.int32),
            *text.buffers(
                pa.array([token_bytes.get(i, b"") for i in range(max(token_bytes) + 1)])
            ),
            special_ids=special_ids,
            whole_ids=special_ids,
            classes=_build_character_classes(),
        )

    def words_of(self, ids: np.ndarray) -> pa.Array:
        return text.to_binary_array(self.spellings, self.offsets).take(ids)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        r"""Pre-tokenize texts, returning all words as bytes and each text's first word index.

        Each special token becomes a separate word. The remaining text is split by the pattern
        ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
        """
        data, offsets = text.buffers(text.fill_null_texts(texts))
        raw = data.tobytes()
        special_spans = self._special_spans(raw, offsets)
        segment_bounds = np.unique(np.concatenate((offsets, special_spans.ravel())))
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        code_points = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        classes = self.classes.take(code_points, mode="clip")

        is_start = np.zeros(len(code_points) + 1, bool)
        is_start[np.searchsorted(char_offsets, segment_bounds)] = True
        # Split off the last whitespace character before a word; a space becomes the word's prefix.
        is_last_whitespace = (
            (classes[:-1] == _BLANK) & (classes[1:] != _BLANK) & ~is_start[1:-1]
        )
        is_start[1:-1] |= (classes[:-1] != classes[1:]) & (
            code_points[:-1] != text.SPACE
        )
        is_start[:-2] |= is_last_whitespace
        word_bounds = np.zeros(len(data) + 1, bool)
        word_bounds[char_offsets[np.flatnonzero(is_start)]] = True

        for pos in np.flatnonzero(data == ord("'")).tolist():
            segment_end = segment_bounds[segment_bounds.searchsorted(pos, "right")]
            if word_bounds[pos] and (
                match := _CONTRACTION.match(raw, pos, segment_end)
            ):
                word_bounds[pos + 1], word_bounds[match.end()] = False, True
        for start, end in special_spans:
            word_bounds[start + 1 : end] = False
        word_bounds = np.flatnonzero(word_bounds)
        return text.to_binary_array(data, word_bounds), np.searchsorted(
            word_bounds, offsets
        )

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply exact BPE to non-empty words, returning the word index and id of each token.

        Short words are vectorized, each applying its lowest-ranked merge per iteration. Long words
        are merged individually using a heap.
        """
        data, offsets = text.buffers(words)
        lengths = np.diff(offsets)
        whole_idx = (
            pc.index_in(words, self.words_of(self.whole_ids)).fill_null(-1).to_numpy()
        )
        results = [
            (np.flatnonzero(whole_idx >= 0), self.whole_ids[whole_idx[whole_idx >= 0]])
        ]
        for i in np.flatnonzero((whole_idx < 0) & (lengths > _LONG_WORD_BYTES)):
            ids = self._merge_long(
                self.byte_ids[data[offsets[i] : offsets[i + 1]]].tolist()
            )
            results.append((np.full(len(ids), i), np.array(ids)))

        is_short = (whole_idx < 0) & (lengths <= _LONG_WORD_BYTES)
        word_idx = np.repeat(np.flatnonzero(is_short), lengths[is_short])
        ids = self.byte_ids[data[np.repeat(is_short, lengths)]]
        ranks, merged_ids = np.zeros((2, len(ids)), np.int64)
        is_stale = np.ones(len(ids), bool)
        while len(ids):
            positions = np.flatnonzero(is_stale[:-1])
            keys = ids[positions] << 32 | ids[positions + 1]
            pair_idx = np.searchsorted(self.pairs, keys)
            ranks[positions] = np.where(
                self.pairs[pair_idx] == keys, self.ranks[pair_idx], _NO_MERGE
            )
            merged_ids[positions] = self.merged[pair_idx]
            starts = text.find_run_starts(word_idx)
            ranks[starts - 1] = _NO_MERGE
            best_merges = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), starts)
            is_active = np.repeat(
                best_merges >> 32 != _NO_MERGE, np.diff(starts, append=len(ids))
            )
            results.append((word_idx[~is_active], ids[~is_active]))
            positions = best_merges[best_merges >> 32 != _NO_MERGE] & 0xFFFFFFFF
            ids[positions], is_active[positions + 1] = merged_ids[positions], False
            is_stale = np.zeros(len(ids), bool)
            is_stale[positions] = is_stale[positions - 1] = True
            active_idx, state = np.flatnonzero(is_active), (
                word_idx,
                ids,
                ranks,
                merged_ids,
                is_stale,
            )
            word_idx, ids, ranks, merged_ids, is_stale = (
                values[active_idx] for values in state
            )
        word_idx, ids = map(np.concatenate, zip(*results))
        return word_idx, ids.astype(np.int32)

    def spell(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_bytes = text.to_binary_array(
            self.spellings, np.append(self.offsets, self.offsets[-1])
        )
        unknown_id = len(token_bytes) - 1
        tokens = token_bytes.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        data, offsets = text.buffers(tokens)
        bounds = offsets[
            text.counts_to_offsets(id_lists.value_lengths().fill_null(0))
        ].tolist()
        texts = [
            str(data[start:end], "utf-8", "replace") for start, end in pairwise(bounds)
        ]
        return pa.array(texts, pa.string())

    def _special_spans(self, raw: bytes, offsets: np.ndarray) -> np.ndarray:
        tokens = [
            token
            for token in self.words_of(self.special_ids).to_pylist()
            if token in raw
        ]
        pattern = re.compile(b"|".join(map(re.escape, tokens)))
        text_bounds = pairwise(offsets.tolist()) if tokens else ()
        spans = [
            match.span()
            for bounds in text_bounds
            for match in pattern.finditer(raw, *bounds)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _merge_long(self, ids: list[int]) -> list[int]:
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(left: int) -> None:
            if left >= 0 and next_pos[left] < len(ids):
                key = ids[left] << 32 | ids[next_pos[left]]
                if self.pairs[pair_idx := self.pairs.searchsorted(key)] == key:
                    heapq.heappush(
                        heap, (int(self.ranks[pair_idx]), left, key, pair_idx)
                    )

        for pos in range(len(ids)):
            push_candidate(pos)
        while heap:
            _, left, key, pair_idx = heapq.heappop(heap)
            if (right := next_pos[left]) < len(ids) and ids[left] << 32 | ids[
                right
            ] == key:
                ids[left], ids[right] = int(self.merged[pair_idx]), -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return [token_id for token_id in ids if token_id >= 0]


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    flags = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, options))
        or any(token.get(flag) for token in spec["added_tokens"] for flag in flags)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _build_byte_alphabet() -> list[str]:
    """Return the byte-to-character mapping used in tokenizer files.

    Visible Latin-1 characters map to themselves; other bytes map to code points from U+0100 up.
    """
    visible_bytes = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    placeholders = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in visible_bytes else next(placeholders))
        for byte in range(256)
    ]


@cache
def _build_character_classes() -> np.ndarray:
    """Return each code point's character class, using the Unicode version of ``tokenizers``.

    Only the first four planes are covered, as the rest contain no letters, numbers or whitespace.
    """
    classes = np.full(4 << 16, _OTHER, np.uint8)
    codes = np.arange(len(classes), dtype=np.uint32)
    all_chars = codes[(codes < 0xD800) | (codes > 0xDFFF)].tobytes().decode("utf-32-le")
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_BLANK, r"\s"),
    ):
        runs = pre_tokenizers.Split(
            Regex(f"[^{pattern}]+"), "removed"
        ).pre_tokenize_str(all_chars)
        matched_chars = "".join(run for run, _ in runs)
        classes[np.frombuffer(matched_chars.encode("utf-32-le"), np.uint32)] = (
            char_class
        )
    return classes
