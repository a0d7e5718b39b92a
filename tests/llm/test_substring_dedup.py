"""Tests for suffix-tree deduplication, checked against a brute-force sliding window."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from ridgebeam.llm import packets
from ridgebeam.llm.substring_dedup import remove_repeated_spans, find_repeated_spans
from ridgebeam.llm.suffix_trees import Subtree
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_documents_with_ids,
    make_random_words,
    words_of,
)
from tests.support import assert_same_rows


def brute_force_dedup(texts, window):
    seen, results = set(), []
    for words in map(words_of, texts):
        removed_indices = set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_indices.update(range(start, start + window))
            seen.add(ngram)
        remaining_words = (
            word for index, word in enumerate(words) if index not in removed_indices
        )
        results.append((len(words), len(removed_indices), " ".join(remaining_words)))
    return results


def generate_corpus():
    """Generate repeats near the window size, shared boilerplate, and periodic and binary texts."""
    rng = Random(3)
    source = make_random_words(rng, 300)
    boilerplate = make_random_words(rng, 9)
    word_lists = [
        source,
        source,
        ["so"] * 70,
        ["tick", "tock"] * 30,
        make_random_words(rng, 30_000, 2),
    ]
    for length in (18, 19, 20, 21, 22, 40, 90) * 12:
        start = rng.randrange(200)
        prefix, suffix = (make_random_words(rng, rng.randrange(25)) for _ in range(2))
        word_lists.append(
            prefix
            + source[start : start + length]
            + suffix
            + boilerplate
            + make_random_words(rng, 12)
        )
    texts = [
        rng.choice((" ", "\n", " \t ")).join(words) for words in word_lists
    ] + EDGE_CASE_TEXTS
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("window", [20, 3])
def test_removal_matches_brute_force(spark, window):
    texts = generate_corpus()
    deduplicated_df = remove_repeated_spans(make_documents(spark, texts), window)
    assert collect_by_id(
        deduplicated_df, "n_words", "n_removed", "text"
    ) == brute_force_dedup(texts, window)


def test_removal_matches_brute_force_with_small_groups_and_skewed_prefixes(
    spark, monkeypatch
):
    monkeypatch.setattr(packets, "FAN_OUT", 8)
    monkeypatch.setattr("ridgebeam.runtime.BROADCAST_ROWS", 0)
    texts = generate_corpus()
    deduplicated_df = remove_repeated_spans(
        make_documents(spark, texts), group_bytes=8000
    )
    assert collect_by_id(
        deduplicated_df, "n_words", "n_removed", "text"
    ) == brute_force_dedup(texts, 20)


def test_spans_are_maximal(spark):
    words = make_random_words(Random(4), 100)
    texts = [" ".join(words), " ".join(["x", *words[5:60], "y", *words[70:95]])]
    assert_same_rows(
        find_repeated_spans(make_documents(spark, texts)), [(1, 1, 56), (1, 57, 82)]
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [(5, "a b c"), (5, "a b c"), (6, "a b c d"), (6, "a b c d"), (None, "a b c")]
    expected = [(5, 3, 0, "a b c")] * 2 + [(6, 4, 3, "d")] * 2 + [(None, 3, 0, "a b c")]
    assert_same_rows(
        remove_repeated_spans(make_documents_with_ids(spark, rows), 3), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_documents(spark, [])).count() == 0


def test_subtree_branches_where_paths_diverge():
    paths = [[1, 2, 3, 0], [4, 0, 0, 0], [1, 2, 5, 0], [1, 6, 0, 0]]
    tree = Subtree.build(np.array(paths, np.int32))
    assert tree.parent_depths().tolist() == [2, 0, 2, 1]
    assert [len(set(tree.nodes_at(depth, np.arange(4)))) for depth in range(4)] == [
        1,
        2,
        3,
        4,
    ]


def test_keep_layout_preserves_whitespace_around_removed_spans(spark):
    original_text = "  a b\nc\n\n\tx y z\n"
    texts = [original_text, "Tïtle\n\n a  b c\n  own\n\tlines\nx y z ", "a b c", None]
    deduplicated_df = remove_repeated_spans(
        make_documents(spark, texts), window=3, keep_layout=True
    )
    expected = [(original_text, 0), ("Tïtle\n\n own\n\tlines\n", 6), ("", 3), ("", 0)]
    assert collect_by_id(deduplicated_df, "text", "n_removed") == expected
