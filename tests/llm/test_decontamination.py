"""Tests for SimHash windows and indexing against brute force, and for benchmark item detection."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ridgebeam.llm.decontamination import (
    ItemIndex,
    MatchCriteria,
    detect_contamination,
    drop_contaminated,
    find_matches,
    compute_word_weights,
)
from ridgebeam.llm.simhash import (
    MAX_WINDOW_WORDS,
    MAX_WEIGHT,
    HammingIndex,
    compute_window_fingerprints,
)
from ridgebeam.llm.text import Words
from ridgebeam.runtime import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_documents_with_ids,
    make_random_words,
)
from tests.support import assert_same_rows


def create_benchmark_df(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string")


def brute_force_best_passages(texts, items, weights, criteria=MatchCriteria()):
    """Find the best passage per text and item by comparing shingle sets at every alignment."""
    vocabulary = sorted({word for words in texts + items for word in words})
    buckets = Words.folded(pa.array(vocabulary)).hashes() % len(weights)
    word_weights = dict(zip(vocabulary, weights[buckets].tolist()))
    shingle_size = criteria.shingle_words

    def get_shingles(words):
        return {
            tuple(words[i : i + shingle_size])
            for i in range(len(words) - shingle_size + 1)
        }

    def sum_weights(shingles):
        return sum(word_weights[word] for shingle in shingles for word in shingle)

    best_matches = []
    for doc_id, words in enumerate(texts):
        for item_id, item in enumerate(items):
            if (item_shingles := get_shingles(item)).isdisjoint(get_shingles(words)):
                continue
            passages = []
            for start in range(1 - len(item), len(words)):
                shingles = get_shingles(words[max(start, 0) : start + len(item)])
                similarity = sum_weights(shingles & item_shingles) / max(
                    sum_weights(shingles), sum_weights(item_shingles)
                )
                passages.append((doc_id, item_id, max(start, 0), similarity))
            best_matches.append(max(passages, key=lambda passage: passage[3]))
    return [match for match in best_matches if match[3] >= criteria.similarity]


@pytest.mark.parametrize("size", [1, 7, 50, MAX_WINDOW_WORDS])
def test_fingerprints_match_weighted_majority_vote(size):
    rng = np.random.default_rng(size)
    hashes = rng.integers(0, 2**64, size + 40, np.uint64)
    weights = rng.integers(1, MAX_WEIGHT + 1, len(hashes))
    hashes[:size], weights[:size] = hashes[0], MAX_WEIGHT
    bits = np.arange(64, dtype=np.uint64)
    votes = np.where(hashes[:, None] >> bits & 1, 1, -1) * weights[:, None]
    expected = [
        ((votes[i : i + size].sum(axis=0) > 0) << bits).sum() for i in range(41)
    ]
    assert (
        compute_window_fingerprints(hashes, weights, [size])[size].tolist() == expected
    )


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = Random(radius)
    fingerprints = np.array([rng.getrandbits(64) for _ in range(200)], np.uint64)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 14)) for n in range(3000)
    ]
    queries = np.resize(fingerprints, len(flip_masks)) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert set(zip(*HammingIndex(fingerprints, radius).within_radius(queries))) == set(
        zip(*expected)
    )


@pytest.mark.parametrize("index_bytes", [1 << 20, 25_000], ids=["one index", "several"])
def test_finds_every_quoted_item_at_correct_offset(spark, index_bytes):
    rng = Random(5)
    items = [make_random_words(rng, length) for length in (*range(5, 70), 300, 5000)]
    starts = [rng.choice((0, 1, 40, 3000)) for _ in items]
    contaminated = [
        make_random_words(rng, s) + item + make_random_words(rng, s % 7)
        for s, item in zip(starts, items)
    ]
    clean = [rng.sample(item, len(item)) for item in items[10:]]
    clean += [item[: len(item) // 2] + make_random_words(rng, 50) for item in items]
    docs_df = make_documents(
        spark, [" ".join(words) for words in contaminated + clean] + EDGE_CASE_TEXTS
    )
    benchmark_df = create_benchmark_df(spark, enumerate(map(" ".join, items)))
    matches_df = find_matches(docs_df, benchmark_df, index_bytes=index_bytes)
    assert_same_rows(matches_df, [(i, i, start, 1.0) for i, start in enumerate(starts)])


def test_detection_tolerates_case_punctuation_and_small_edits(spark):
    rng = Random(6)
    items = [make_random_words(rng, 60) + ["Straße"] for _ in range(30)]
    reformatted = ["“" + ",\n".join(items[0]).upper() + "”!"]
    edited = [
        " ".join([*make_random_words(rng, 9), *item[:30], "new", *item[31:]])
        for item in items
    ]
    benchmark_df = create_benchmark_df(spark, enumerate(map(" ".join, items)))
    reformatted_score, *edited_scores = collect_by_id(
        detect_contamination(make_documents(spark, reformatted + edited), benchmark_df),
        "similarity",
    )
    assert reformatted_score == 1
    assert sum(0.8 < similarity < 1 for similarity in edited_scores) >= 28


def test_truncated_and_edited_quotes_match_brute_force(spark):
    rng = Random(7)
    items = [make_random_words(rng, length) for length in range(15, 75, 2)]
    texts = []
    # Synthetic quotes, deliberately truncated and corrupted for this test.
    for item in items:
        truncated_length = len(item) * 5 // 6
        edit_pos = rng.randrange(len(item) - 3)
        quotes = [item[:truncated_length], item[-truncated_length:]]
        for n_removed, n_added in ((1, 1), (3, 3), (2, 0), (0, 2)):
            quotes.append(
                item[:edit_pos]
                + make_random_words(rng, n_added)
                + item[edit_pos + n_removed :]
            )
        for quote in quotes:
            prefix, suffix = (
                make_random_words(rng, rng.choice((0, 2, 30))) for _ in range(2)
            )
            texts.append(prefix + quote + suffix)
    benchmark_df = create_benchmark_df(spark, enumerate(map(" ".join, items)))
    matches_df = find_matches(
        make_documents(spark, [" ".join(words) for words in texts]), benchmark_df
    )
    expected = brute_force_best_passages(
        texts, items, compute_word_weights(benchmark_df)
    )
    assert len(texts) / 2 < len(expected) < len(texts)
    assert matches_df.count() == len(expected)
    assert_same_rows(matches_df, expected)


@pytest.mark.parametrize(
    ("size", "similarity"), [(5, 0.75), (2, 0.5), (3, 1.0), (1, 0.9)]
)
def test_shared_prefixes_and_repeated_shingles_match_brute_force(size, similarity):
    rng = Random(size)
    criteria = MatchCriteria(shingle_words=size, similarity=similarity)
    shared_prefix = make_random_words(rng, 20)
    items = [
        shared_prefix + make_random_words(rng, length) for length in (0, 1, 3, 8, 20)
    ]
    items += [
        make_random_words(rng, length, 3) for length in (0, 2, 5, 6, 9, 14, 30)
    ] + [items[3]]
    texts = [make_random_words(rng, length, 3) for length in (0, 1, 4, 7, 40, 200)]
    texts += [
        item[2:] + make_random_words(rng, gap, 3) + item[:-1]
        for item in items
        for gap in (0, 60)
    ]
    texts += items
    weights = np.random.default_rng(size).integers(1, MAX_WEIGHT + 1, 1 << 20, np.uint8)
    benchmark_table = pa.table(
        {"id": range(len(items)), "text": [" ".join(words) for words in items]}
    )
    matches = ItemIndex(benchmark_table, weights, criteria).search(
        pa.array(map(" ".join, texts))
    )
    assert sorted(matches) == brute_force_best_passages(texts, items, weights, criteria)


def test_handles_edge_case_items_duplicate_rows_and_null_ids(spark):
    item = "which of these is the largest"
    benchmark_df = create_benchmark_df(
        spark, [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "is")]
    )
    docs_df = make_documents_with_ids(
        spark, [(1, item), (1, item), (None, item), (2, "is"), (3, None)]
    )
    expected = [(doc_id, True, 2, 1.0) for doc_id in (1, 1, None)] + [
        (doc_id, False, 0, 0.0) for doc_id in (2, 3)
    ]
    assert_same_rows(detect_contamination(docs_df, benchmark_df), expected)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert (clean_df.columns, collect_by_id(clean_df, "text")) == (
        docs_df.columns,
        ["is", None],
    )
    assert drop_contaminated(docs_df, create_benchmark_df(spark, [])).count() == 5
