"""Tests for model persistence, scoring and explainability using a small hand-built model."""

from __future__ import annotations

import math
import weakref
from dataclasses import replace
from functools import cache
from itertools import permutations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ridgebeam.boosting import shapley
from ridgebeam.boosting.forest import NODE_SCHEMA, Forest
from ridgebeam.boosting.objectives import CrossEntropy
from ridgebeam.boosting.settings import Settings
from ridgebeam.model import Model
from ridgebeam.operators import importance, scoring
from ridgebeam.runtime import create_small_dataframe
from ridgebeam.sources import models
from ridgebeam.sources.models import ModelRegistry
from tests.support import INF, NAN, assert_same_rows, plan_of

FEATURES = [
    (0, "x", "x", None, 10.0, 30.0),
    (1, "z", "z", None, 5.0, 5.0),
    (2, "k_a", "k", "a", None, None),
    (3, "k_unknown", "k", "unknown", None, None),
]
NODES = [
    (0, 0, 0, 0.5, 7, 3, None, 60.0, 10.0),
    (0, 7, 0, 0.0, 1, 2, None, 20.0, 6.0),
    (0, 1, None, None, None, None, 1.0, None, 2.0),
    (0, 2, None, None, None, None, 2.0, None, 4.0),
    (0, 3, None, None, None, None, 3.0, None, 4.0),
    (1, 0, 2, 0.5, 1, 2, None, 50.0, 10.0),
    (1, 1, 3, 0.5, 3, 4, None, 10.0, 4.0),
    (1, 2, None, None, None, None, 10.0, None, 6.0),
    (1, 3, None, None, None, None, 20.0, None, 3.0),
    (1, 4, None, None, None, None, 30.0, None, 1.0),
]
SINGLE_LEAF_NODES = [(0, 0, None, None, None, None, 4.0, None, 10.0)]
ROWS = [
    (1, 20.0, "a", 8.0),
    (2, 19.9, "A", 4.0),
    (3, INF, None, NAN),
    (4, None, "unknown", None),
]


def build_forest(nodes):
    table = pa.Table.from_pylist(
        [dict(zip(NODE_SCHEMA.names, node)) for node in nodes], NODE_SCHEMA
    )
    return Forest.of(table, base_score=0.5)


@pytest.fixture(scope="module")
def model(spark):
    schema = (
        "slot int, feature_name string, source_column string, category string, "
        "min_value double, max_value double"
    )
    features_df = create_small_dataframe(spark, FEATURES, schema)
    return Model(Settings(n_trees=2, reg_alpha=3), build_forest(NODES), features_df)


@pytest.fixture(scope="module")
def rows(spark):
    return create_small_dataframe(
        spark, ROWS, "id int, x double, k string, price double"
    )


def test_rows_go_left_only_when_strictly_below_threshold(model, rows):
    scored_df = scoring.predict(rows, model).select("id", "prediction")
    assert_same_rows(scored_df, [(1, 13.5), (2, 22.5), (3, 31.5), (4, 31.5)])


def test_scoring_prunes_unused_columns(model, rows, store):
    stored_df = store.write("rows", rows.selectExpr("*", "1 AS z"))
    plan = plan_of(scoring.predict(stored_df, model).select("prediction"))
    assert "Exchange" not in plan
    assert "ReadSchema: struct<x:double,k:string>" in plan


def test_scoring_error_lists_missing_columns(model, rows):
    with pytest.raises(ValueError, match="lacks these columns: k"):
        scoring.predict(rows.drop("k"), model)


def test_staged_and_multi_model_predictions(model, rows):
    first_row_df = rows.filter("id = 1")
    assert_same_rows(scoring.predict_staged(first_row_df, model), [(1, 3.5), (2, 13.5)])
    leaf_model = replace(model, forest=build_forest(SINGLE_LEAF_NODES), model_id=9)
    assert_same_rows(
        scoring.predict_with_each_model(first_row_df, [model, leaf_model]),
        [(0, 13.5), (9, 4.5)],
    )
    assert scoring.predict(first_row_df, leaf_model).first().prediction == 4.5


def test_node_statistics_roll_up_to_ancestors(model, rows):
    stats_df = scoring.compute_node_statistics(rows, model, "price").filter(
        "tree_no = 0"
    )
    assert_same_rows(
        stats_df.select("node_no", "row_count", "mean_label"),
        [(0, 4, 6.0), (7, 3, 4.0), (1, 2, None), (2, 1, 4.0), (3, 1, 8.0)],
    )


def test_scoring_does_not_retain_input_batch(model):
    matrix = np.zeros((3, 10))
    matrix_ref = weakref.ref(matrix)
    model.forest.predict(matrix)
    del matrix
    assert matrix_ref() is None


def test_cycle_in_tree_raises_error():
    with pytest.raises(ValueError, match="cycle"):
        build_forest([(0, 0, 0, 0.5, 0, 0, None, 1.0, 1.0)]).predict(np.zeros((1, 2)))


def test_registry_round_trips_every_model_version(model, rows, store):
    registry = ModelRegistry(store)
    classifier = replace(model, forest=replace(model.forest, objective=CrossEntropy(2)))
    assert [
        registry.save(version, "same name").model_id for version in (model, classifier)
    ] == [1, 2]
    assert registry.tables().newest().model_id == 2
    for model_id, original in ((1, model), (2, classifier)):
        loaded = registry.load(model_id)
        assert (loaded.settings, loaded.forest) == (original.settings, original.forest)
        assert_same_rows(scoring.predict(rows, loaded), scoring.predict(rows, original))


def test_model_loading_is_batched_by_node_limit(model, store, monkeypatch):
    registry = ModelRegistry(store)
    for _ in range(3):
        registry.save(model, "copy")
    monkeypatch.setattr(models, "MAX_LOADED_NODES", 25)
    tables = registry.tables()
    assert [len(tables.load(group)) for group in tables.in_loadable_groups()] == [2, 1]
    monkeypatch.setattr(models, "MAX_LOADED_NODES", 5)
    forests = [
        loaded.forest
        for group in tables.in_loadable_groups()
        for loaded in tables.load(group)
    ]
    assert forests == [model.forest] * 3


def test_importance_is_mean_gain_not_total_gain(model):
    tables = model.feature_table(), model.node_table()
    importance_df = importance.compute_gain_importance(*tables).select(
        "feature_name", "importance"
    )
    assert_same_rows(
        importance_df, [("x", 0.4), ("z", 0.0), ("k_a", 0.5), ("k_unknown", 0.1)]
    )
    assert_same_rows(
        importance.rank_source_columns(*tables),
        [(0, "k", 2, 0.6, 1), (0, "x", 1, 0.4, 2), (0, "z", 1, 0.0, 3)],
    )
    assert_same_rows(
        importance.select_important_features(*tables).select("slot"), [(0,), (2,)]
    )
    by_type_df = (
        importance.compute_importance_by_type(*tables)
        .filter("slot < 2")
        .select("kind", "score")
    )
    expected = {
        "weight": 2,
        "gain": 40,
        "cover": 8,
        "total_gain": 80,
        "total_cover": 16,
    }
    assert dict(by_type_df.collect()) == expected


def test_model_without_splits_selects_all_features(model):
    leaf_model = replace(model, forest=build_forest(SINGLE_LEAF_NODES))
    selected_df = importance.select_important_features(
        leaf_model.feature_table(), leaf_model.node_table()
    )
    assert_same_rows(
        selected_df.select("slot", "importance"), [(slot, 0.0) for slot in range(4)]
    )


def test_paths_and_raw_thresholds(model):
    nodes_df = importance.with_feature_metadata(
        model.feature_table(), importance.with_paths(model.node_table())
    )
    assert_same_rows(
        nodes_df.filter("tree_no = 0").select(
            "node_no", "parent_no", "branch_path", "raw_threshold"
        ),
        [
            (0, None, "", 20.0),
            (7, 0, "L", 10.0),
            (1, 7, "LL", None),
            (2, 7, "LR", None),
            (3, 0, "R", None),
        ],
    )


def generate_tree_with_nulls(seed, depth):
    """Generate a random full binary tree over six feature slots, with a few nulls injected."""
    rng, nodes = Random(seed), []
    for node_no in range(2 ** (depth + 1) - 1):
        split = rng.randrange(6), rng.random(), 2 * node_no + 1, 2 * node_no + 2, None
        fields = split if node_no < 2**depth - 1 else (None,) * 4 + (rng.gauss(),)
        with_nulls = (
            None if node_no and rng.random() < 0.03 else field for field in fields
        )
        nodes.append(
            (0, node_no, *with_nulls, None, float(rng.randrange(30) + (node_no == 0)))
        )
    return nodes


@pytest.mark.parametrize("depth", [3, 5, 10])
def test_level_wise_traversal_matches_row_wise_traversal(depth):
    nodes = generate_tree_with_nulls(depth, depth)
    values = np.random.default_rng(0).random((6, 500))

    def traverse(row, node_no=0):
        _, _, slot, threshold, left, right, leaf_value, *_ = nodes[node_no]
        child = (
            left if None not in (slot, threshold) and row[slot] < threshold else right
        )
        return (leaf_value or 0) if child is None else traverse(row, child)

    forest = build_forest(nodes)
    assert forest.predict(values[forest.slots])[0].tolist() == [
        0.5 + traverse(row) for row in values.T
    ]


@pytest.mark.parametrize("n_rows", [2, 40])
def test_shapley_values_match_average_over_all_permutations(n_rows):
    nodes = generate_tree_with_nulls(1, 7)
    values = np.random.default_rng(1).random((6, n_rows))
    players = [0, 1, 1, 2, 3, 3]

    @cache
    def coalition_value(row, coalition, node_no=0):
        if node_no is None:
            return 0
        _, _, slot, threshold, left, right, leaf_value, _, cover = nodes[node_no]
        if slot is None:
            return coalition_value(row, coalition, right) + (leaf_value or 0)
        if players[slot] in coalition:
            goes_left = threshold is not None and values[slot, row] < threshold
            return coalition_value(row, coalition, left if goes_left else right)
        children = (child for child in (left, right) if child and cover)
        return sum(
            coalition_value(row, coalition, child) * nodes[child][-1] / cover
            for child in children
        )

    expected = np.zeros((4, n_rows))
    for order in permutations(range(4)):
        for index, player in enumerate(order):
            before, after = frozenset(order[:index]), frozenset(order[: index + 1])
            expected[player] += [
                coalition_value(row, after) - coalition_value(row, before)
                for row in range(n_rows)
            ]
    forest = build_forest(nodes)
    actual = shapley.compute_shapley_values(forest, players, values)
    assert actual == pytest.approx(expected / math.factorial(4))
    assert shapley.compute_base_value(forest) == pytest.approx(
        0.5 + coalition_value(0, frozenset())
    )


def test_each_row_is_scored_only_by_its_assigned_model(model, rows):
    leaf_model = replace(model, forest=build_forest(SINGLE_LEAF_NODES))
    scored_df = scoring.predict_with_assigned_model(
        rows.selectExpr("*", "id % 2 AS own"), [model, leaf_model], "own"
    )
    assert_same_rows(
        scored_df.select("id", "prediction"), [(1, 4.5), (2, 22.5), (3, 4.5), (4, 31.5)]
    )
    assert "Generate" not in plan_of(scored_df)


def test_scoring_applies_saved_power_transform_and_returns_null_outside_domain(
    spark, model, store
):
    features_df = model.features.selectExpr(
        "*", "IF(category IS NULL, 2D, NULL) AS power"
    )
    registry = ModelRegistry(store)
    loaded = registry.load(
        registry.save(replace(model, features=features_df), "powered").model_id
    )
    rows = [
        (1, 5.0, 0.0),
        (2, 6.0, None),
        (3, 1e300, 0.0),
        (4, -1.0, 0.0),
        (5, 6.0, -3.0),
    ]
    df = create_small_dataframe(spark, rows, "id int, x double, z double").selectExpr(
        "*", "'a' AS k"
    )
    expected = [(1, 12.5), (2, 13.5), (3, 13.5), (4, None), (5, None)]
    assert_same_rows(scoring.predict(df, loaded).select("id", "prediction"), expected)
