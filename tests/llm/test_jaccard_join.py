"""Tests for the parity-sketch Jaccard join, checked against an all-pairs comparison."""

from __future__ import annotations

import string
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ridgebeam.llm import jaccard_join, packets, tables
from ridgebeam.llm.components import find_component_roots
from ridgebeam.llm.jaccard_join import drop_near_duplicates, find_similarity_components
from ridgebeam.llm.parity_sketches import (
    SimilarityThreshold,
    build_folded_sketches,
    build_shingle_sets,
    build_sketch_blocks,
)
from ridgebeam.runtime import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_documents_with_ids,
    make_random_words,
    words_of,
)
from tests.support import assert_same_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, size=5):
    words = words_of((text or "").translate(ASCII_LOWERCASE_TABLE))
    starts = range(max(len(words) - size + 1, 1) if words else 0)
    return {tuple(words[start : start + size]) for start in starts}


def brute_force_clusters(texts, similarity):
    shingle_sets = [shingles(text, similarity.words) for text in texts]
    roots = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= similarity.percent * len(left | right):
            min_root, max_root = sorted((roots[i], roots[j]))
            roots = [min_root if root == max_root else root for root in roots]
    return list(zip(map(len, shingle_sets), roots))


def apply_random_edits(rng, words, n_edits):
    edited_words = list(words)
    for index in rng.sample(range(len(words)), min(n_edits, len(words))):
        edited_words[index] = f"edit{rng.getrandbits(30)}"
    return edited_words


def generate_corpus():
    """Generate texts covering threshold and size-band boundaries, transitive matches and boilerplate."""
    rng, word_lists = Random(1), []
    for length in (5, 7, 8, 12, 30, 100, 400, 516, 600, 688, 1030, 1300):
        base = make_random_words(rng, length)
        threshold_length = (length - 4) * 3 // 4 + 4
        word_lists += [
            base,
            base[:threshold_length],
            base[-(threshold_length - 1) :],
            apply_random_edits(rng, base, length // 36),
        ]
        word_lists += [
            apply_random_edits(rng, base, length // 30),
            base + make_random_words(rng, (length - 4) // 3),
        ]
    chain_words = make_random_words(rng, 400)
    word_lists += [chain_words[start : start + 60] for start in range(0, 340, 7)]
    boilerplate = make_random_words(rng, 50)
    template = make_random_words(rng, 90)
    word_lists += [
        make_random_words(rng, rng.randrange(9, 30)) + boilerplate for _ in range(40)
    ]
    word_lists += [template] + [
        apply_random_edits(rng, template, rng.choice((1, 2, 3))) for _ in range(60)
    ]
    texts = [" ".join(words) for words in word_lists] + 2 * EDGE_CASE_TEXTS
    texts += ["A b\tC", "a B  c\n", "É b c", "é b c", "so " * 300, "so " * 5, "so " * 4]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity", [SimilarityThreshold(), SimilarityThreshold(2, 60)]
)
def test_components_match_brute_force(spark, similarity):
    texts = generate_corpus()
    components_df = find_similarity_components(make_documents(spark, texts), similarity)
    assert collect_by_id(
        components_df, "n_shingles", "component_id"
    ) == brute_force_clusters(texts, similarity)


def test_components_match_brute_force_when_all_groups_are_split(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SHINGLES_PER_PIECE", 1500)
    monkeypatch.setattr(jaccard_join, "SHINGLES_PER_GROUP", 2000)
    monkeypatch.setattr(packets, "FAN_OUT", 5)
    monkeypatch.setattr(tables, "HOT_GROUP_ROWS", 3)
    monkeypatch.setattr(tables, "HOT_GROUPS", 4)
    monkeypatch.setattr("ridgebeam.runtime.BROADCAST_ROWS", 0)
    texts = generate_corpus()
    components_df = find_similarity_components(make_documents(spark, texts))
    assert collect_by_id(
        components_df, "n_shingles", "component_id"
    ) == brute_force_clusters(texts, SimilarityThreshold())


@pytest.mark.parametrize(
    "piece", [jaccard_join.SHINGLES_PER_PIECE, 1500], ids=["whole", "divided"]
)
def test_link_counts_match_brute_force(spark, monkeypatch, piece):
    monkeypatch.setattr(jaccard_join, "SHINGLES_PER_PIECE", piece)
    texts = generate_corpus() + generate_corpus()[:40]
    shingle_sets = [shingles(text) for text in texts]
    link_counts = [
        sum(4 * len(a & b) >= 3 * len(a | b) for b in shingle_sets) - 1 if a else 0
        for a in shingle_sets
    ]
    expected = [
        (doc_id, *row, link_counts[doc_id])
        for doc_id, row in enumerate(brute_force_clusters(texts, SimilarityThreshold()))
    ]
    docs_df = make_documents_with_ids(
        spark, [*enumerate(texts), *enumerate(texts[:60]), (None, "a b c")]
    )
    components_df = find_similarity_components(docs_df, count_links=True)
    assert_same_rows(components_df, [*expected, *expected[:60], (None, 1, None, 0)])


def test_link_counts_handle_empty_input(spark):
    components_df = find_similarity_components(
        make_documents(spark, []), count_links=True
    )
    assert (components_df.columns[-1], components_df.collect()) == ("n_links", [])


def test_sketches_lower_bound_symmetric_difference_and_meet_min_block_overlap():
    texts = [text for text in generate_corpus() if words_of(text)]
    shingle_sets = [shingles(text) for text in texts]
    shingle_hashes, offsets = build_shingle_sets(pa.array(texts), 5)
    sketches = build_folded_sketches(np.split(shingle_hashes, offsets[1:-1]))
    blocks = build_sketch_blocks(
        np.arange(len(texts)), pa.array(texts), SimilarityThreshold()
    ).to_pandas()
    spare_by_doc = {
        doc_id: dict(zip(rows.key, rows.spare)) for doc_id, rows in blocks.groupby("id")
    }
    for i, j in combinations(range(len(texts)), 2):
        if 4 * len(shingle_sets[i] & shingle_sets[j]) >= 3 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            assert np.bitwise_count(sketches[i] ^ sketches[j]).sum() <= len(
                shingle_sets[i] ^ shingle_sets[j]
            )
            shared_keys = spare_by_doc[i].keys() & spare_by_doc[j].keys()
            assert len(shared_keys) > min(
                max(spare_by_doc[i][key], spare_by_doc[j][key]) for key in shared_keys
            )


def test_handles_duplicate_rows_and_null_ids(spark):
    docs_df = make_documents_with_ids(
        spark,
        [(7, "a b"), (7, "a b"), (-3, "A B"), (None, "a b"), (9, None), (9, None)],
    )
    expected = [
        (7, 1, -3),
        (7, 1, -3),
        (-3, 1, -3),
        (None, 1, None),
        (9, 0, 9),
        (9, 0, 9),
    ]
    assert_same_rows(find_similarity_components(docs_df), expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id"), [(-3,), (None,), (9,), (9,)])


def test_long_shuffled_path_forms_one_connected_component(spark):
    nodes = Random(2).sample(range(1000), 40)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    roots_df = find_component_roots(
        create_small_dataframe(spark, edges, "id long, root long")
    )
    assert dict(roots_df.collect()) == dict.fromkeys(
        set(nodes) - {min(nodes)}, min(nodes)
    )


def test_rejects_threshold_below_supported_range():
    with pytest.raises(ValueError, match="60 to 100"):
        SimilarityThreshold(percent=30)


def test_frequency_join_only_includes_blocks_in_hot_buckets(spark, monkeypatch):
    join_row_counts = []

    def spy_join_groups(df, groups, key):
        join_row_counts.append(df.count())
        return tables.join_groups(df, groups, key)

    monkeypatch.setattr(jaccard_join, "join_groups", spy_join_groups)
    tables.configure_python_tasks(spark)
    n_hot_rows = tables.HOT_GROUP_ROWS + 1
    texts = (
        [f"pair {i // 2}" for i in range(60)] + ["everywhere"] * n_hot_rows + ["alone"]
    )
    docs_df = create_small_dataframe(
        spark, enumerate(texts), "id long, text string"
    ).coalesce(1)
    shared_blocks_df = jaccard_join._find_shared_blocks(
        docs_df, len(texts), SimilarityThreshold()
    )
    assert join_row_counts == [n_hot_rows]
    assert_same_rows(
        shared_blocks_df.select("id", "frequency"),
        enumerate([2] * 60 + [n_hot_rows] * n_hot_rows),
    )
