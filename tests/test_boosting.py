"""Test the distributed trainer against hand-computed cases and a brute-force reference."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest

from ridgebeam.boosting import blocks, branches, histograms, state
from ridgebeam.boosting.bins import Bins
from ridgebeam.boosting.blocks import TrainingSet
from ridgebeam.boosting.booster import Booster, train
from ridgebeam.boosting.limbs import LimbLayout
from ridgebeam.boosting.objectives import CrossEntropy
from ridgebeam.boosting.settings import FULL_GRID, FitSpec, Settings, expand_grid
from ridgebeam.operators.scoring import predict_vectors
from ridgebeam.runtime import create_small_dataframe
from tests.support import INF, NAN

REGULARISED_SETTINGS = Settings(
    n_trees=3, max_depth=4, learning_rate=0.4, reg_alpha=0.7, reg_lambda=0.5
)


def create_examples_df(spark, matrix, labels, folds=None):
    folds = np.zeros(len(labels), int) if folds is None else folds
    rows = [
        (i, float(label), int(fold), np.flatnonzero(row), row[row != 0])
        for i, (row, label, fold) in enumerate(
            zip(np.asarray(matrix, float), labels, folds)
        )
    ]
    schema = "id int, label double, fold_no int, slots array<int>, feature_values array<double>"
    return create_small_dataframe(spark, rows, schema)


def predict_matrix(forest, matrix):
    return forest.predict(matrix[:, forest.slots].T.copy())


@pytest.fixture(scope="module")
def sample():
    """Return a feature matrix and its labels.

    Covers negative, zero, repeated, constant, huge and indicator columns, plus an all-zero row.
    """
    rng = np.random.default_rng(7)
    matrix = np.column_stack(
        [
            rng.integers(-12, 13, 150),
            rng.integers(0, 25, 150) / 8,
            np.full(150, 3.0),
            rng.random(150) < 0.3,
            -rng.integers(0, 4, 150),
            (rng.random(150) < 0.1) * 1.7976931348623157e308,
            np.zeros(150),
        ]
    )
    matrix[0] = 0
    signal = (
        np.abs(matrix[:, 0] + 4) + 6 * matrix[:, 3] * matrix[:, 1] + 3 * matrix[:, 4]
    )
    return matrix, signal + 9 * (matrix[:, 5] > 0) + rng.normal(size=150)


def brute_force_tree(matrix, gradient, hessian, settings, depth=0):
    """Return one tree's per-row predictions, using an exhaustive split search at each node."""

    def soft_threshold_gradient(mask):
        gradient_sum = math.fsum(gradient[mask])
        return np.sign(gradient_sum) * max(abs(gradient_sum) - settings.reg_alpha, 0)

    def score(mask):
        return soft_threshold_gradient(mask) ** 2 / (
            hessian[mask].sum() + settings.reg_lambda
        )

    all_rows = np.ones(len(matrix), bool)
    best_left_mask = None
    best_gain = settings.min_split_gain
    for column in matrix.T if depth < settings.max_depth else ():
        for threshold in np.unique(column)[:-1]:
            left_mask = column <= threshold
            gain = score(left_mask) + score(~left_mask) - score(all_rows)
            min_hessian_sum = min(hessian[left_mask].sum(), hessian[~left_mask].sum())
            if gain > best_gain + 1e-9 and min_hessian_sum >= settings.min_child_weight:
                best_left_mask, best_gain = left_mask, gain
    leaf_value = (
        -settings.learning_rate
        * soft_threshold_gradient(all_rows)
        / (hessian.sum() + settings.reg_lambda)
    )
    predictions = np.full(len(matrix), leaf_value)
    for child_mask in (
        () if best_left_mask is None else (best_left_mask, ~best_left_mask)
    ):
        child_data = matrix[child_mask], gradient[child_mask], hessian[child_mask]
        predictions[child_mask] = brute_force_tree(*child_data, settings, depth + 1)
    return predictions


def brute_force_regression(matrix, labels, settings):
    prediction = np.full(len(labels), settings.base_score)
    for _ in range(settings.n_trees):
        prediction += brute_force_tree(
            matrix, prediction - labels, np.ones(len(labels)), settings
        )
    return prediction


def test_stumps_match_regularisation_formulas(spark):
    examples_df = create_examples_df(
        spark, [[1], [2], [3], [4], [5], [6]], [1, 2, 3, 10, 11, 12]
    )
    expected = {
        (0, 0): (121.5, 0.75, 5.25),
        (0, 1): (67.982143, 0.5625, 3.9375),
        (1, 1): (60.625, 0.4375, 3.8125),
    }
    fits = [
        FitSpec(Settings(1, 1, 0.5, reg_alpha, reg_lambda))
        for reg_alpha, reg_lambda in expected
    ]
    with TrainingSet(examples_df) as data, Booster(data, fits) as booster:
        booster.boost(1)
        for i, values in enumerate(expected.values()):
            root, left, right = booster.forest(i).nodes.to_pylist()
            assert (root["threshold"], root["cover"], left["cover"]) == (3.5, 6, 3)
            assert (
                root["gain"],
                left["leaf_value"],
                right["leaf_value"],
            ) == pytest.approx(values)


@pytest.mark.parametrize("max_bins", [64, None], ids=["binned", "exact"])
@pytest.mark.parametrize(
    "settings",
    [
        REGULARISED_SETTINGS,
        replace(
            REGULARISED_SETTINGS, min_split_gain=25, min_child_weight=9, reg_lambda=0
        ),
    ],
)
def test_regression_matches_brute_force(spark, sample, settings, max_bins):
    matrix, labels = sample
    forest = train(
        create_examples_df(spark, matrix, labels), settings, max_bins=max_bins
    )
    expected = brute_force_regression(matrix, labels, settings)
    assert predict_matrix(forest, matrix)[0] == pytest.approx(expected, abs=1e-7)


def test_exact_search_handles_features_spanning_multiple_ranges(spark, monkeypatch):
    monkeypatch.setattr("ridgebeam.boosting.bins._VALUES_PER_RANGE", 80)
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(400, 2)) * (rng.random((400, 2)) < 0.9)
    labels = np.sin(3 * matrix[:, 0]) + np.abs(matrix[:, 1]) + rng.normal(size=400) / 10
    settings = Settings(n_trees=2, max_depth=4, learning_rate=0.5)
    with TrainingSet(create_examples_df(spark, matrix, labels), None) as data:
        assert len(data.boundaries) >= 7
        with Booster(data, [FitSpec(settings)]) as booster:
            booster.boost(2)
            predicted = predict_matrix(booster.forest(0), matrix)[0]
    assert predicted == pytest.approx(
        brute_force_regression(matrix, labels, settings), abs=1e-7
    )


def test_split_ties_break_by_lowest_slot_and_threshold(spark):
    matrix = [[1, 1], [2, 2], [3, 3], [4, 4]]
    settings = Settings(n_trees=1, max_depth=1, base_score=0, reg_lambda=0)
    for max_bins in (64, None):
        forest = train(
            create_examples_df(spark, matrix, [9, 0, 0, 9]), settings, max_bins=max_bins
        )
        root, left, _ = forest.nodes.to_pylist()
        assert (root["slot"], left["cover"]) == (0, 1)


@pytest.mark.parametrize("n_classes", [2, 3])
def test_classifier_matches_brute_force(spark, sample, n_classes):
    matrix, labels = sample
    classes = np.argsort(np.argsort(labels)) * n_classes // len(labels)
    settings = Settings(n_trees=3, max_depth=3, learning_rate=0.3)
    forest = train(
        create_examples_df(spark, matrix, classes), settings, CrossEntropy(n_classes)
    )

    margins = np.zeros((n_classes, len(labels)))
    for _ in range(settings.n_trees):
        probs = np.exp(margins) / np.exp(margins).sum(axis=0)
        for target in [1] if n_classes == 2 else range(n_classes):
            hessian = (1 if n_classes == 2 else 2) * probs[target] * (1 - probs[target])
            gradient = probs[target] - (classes == target)
            margins[target] += brute_force_tree(matrix, gradient, hessian, settings)
    expected = np.exp(margins) / np.exp(margins).sum(axis=0)
    assert predict_matrix(forest, matrix) == pytest.approx(expected, abs=1e-7)


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {(blocks, "_MOST_PARTITION_ROWS"): 1},
        {(branches, "CELLS_WORTH_A_SHUFFLE"): 0, (branches, "_LOT_ROWS"): 20},
        {(branches, "CELLS_WORTH_A_SHUFFLE"): 0, (branches, "BRANCH_ROWS"): 40},
        {(histograms, "MAX_COLLECTED_CELLS"): 0, (histograms, "_CELLS_PER_PASS"): 200},
        {(histograms, "MAX_COLLECTED_CELLS"): 120},
        {(state, "BLOCK_ROWS"): 2**20},
        {(state, "_CACHE_COST_PER_TASK"): 0, (state, "_CACHES_PER_CHECKPOINT"): 2},
    ],
    ids=[
        "reordered",
        "unshuffled",
        "all branches",
        "some branches",
        "tiny passes by slot range",
        "lower levels by slot range",
        "narrow limbs",
        "checkpoints",
    ],
)
def test_trees_are_independent_of_partitioning_and_execution_strategy(
    spark, sample, monkeypatch, limits
):
    examples_df = create_examples_df(spark, *sample)
    expected = train(examples_df, REGULARISED_SETTINGS).nodes
    for (module, name), value in limits.items():
        monkeypatch.setattr(module, name, value)
    assert (
        train(
            examples_df.repartition(5).sortWithinPartitions("label"),
            REGULARISED_SETTINGS,
        ).nodes
        == expected
    )


def test_training_recovers_from_full_cache_eviction(spark, sample, monkeypatch):
    examples_df = create_examples_df(spark, *sample)
    expected = train(examples_df, REGULARISED_SETTINGS).nodes
    monkeypatch.setattr(state, "_CACHE_COST_PER_TASK", 0)
    with TrainingSet(examples_df) as data, Booster(
        data, [FitSpec(REGULARISED_SETTINGS)]
    ) as booster:
        booster.boost(2)
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        booster.boost(1)
        assert booster.forest(0).nodes == expected


def test_batched_fits_match_independent_fits(spark, sample):
    matrix, labels = sample
    folds = np.arange(len(labels)) % 3
    fits = [
        FitSpec(REGULARISED_SETTINGS, 0),
        FitSpec(replace(REGULARISED_SETTINGS, max_depth=1), 1),
        FitSpec(REGULARISED_SETTINGS),
    ]
    examples_df = create_examples_df(spark, matrix, labels, folds)
    with TrainingSet(examples_df) as data, Booster(data, fits) as booster:
        booster.boost(3)
        train_losses, holdout_losses = booster.mean_losses()
        for i, fit in enumerate(fits):
            train_mask = folds != fit.holdout
            predicted = predict_matrix(booster.forest(i), matrix)[0]
            expected = brute_force_regression(
                matrix[train_mask], labels[train_mask], fit.settings
            )
            assert predicted[train_mask] == pytest.approx(expected, abs=1e-7)
            squared_errors = (predicted - labels) ** 2
            holdout_mse = (
                NAN if train_mask.all() else squared_errors[~train_mask].mean()
            )
            assert train_losses[-1, i] == pytest.approx(
                squared_errors[train_mask].mean()
            )
            assert holdout_losses[-1, i] == pytest.approx(holdout_mse, nan_ok=True)
    assert (np.diff(train_losses, axis=0) <= 0).all()


def test_holdout_labels_do_not_leak_into_training(spark, sample):
    matrix, labels = sample
    folds = np.arange(len(labels)) % 3
    node_tables = []
    for label_variant in (labels, np.where(folds == 0, 1e15, labels)):
        with TrainingSet(
            create_examples_df(spark, matrix, label_variant, folds)
        ) as data:
            with Booster(data, [FitSpec(REGULARISED_SETTINGS, 0)]) as booster:
                booster.boost(2)
                node_tables.append(booster.forest(0).nodes)
    assert node_tables[0] == node_tables[1]


@pytest.mark.parametrize("max_bins", [64, None], ids=["binned", "exact"])
def test_aggregates_across_blocks_and_partitions(spark, monkeypatch, max_bins):
    monkeypatch.setattr(state, "_FAN_IN", 2)
    examples_df = spark.range(300_000).selectExpr(
        "IF(id % 4 = 0, 10D, 2D) AS label",
        "IF(id = 1, sequence(0, 99), array(0, 1)) AS slots",
        "IF(id = 1, array_repeat(1D, 100), array(id % 4D, id % 1001D)) AS feature_values",
    )
    settings = Settings(
        n_trees=1, max_depth=1, learning_rate=1, reg_lambda=0, base_score=0
    )
    nodes = train(examples_df, settings, max_bins=max_bins).nodes
    assert nodes["cover"].to_pylist() == [300_000, 75_000, 225_000]
    assert nodes["leaf_value"].to_pylist() == [None, 10, 2]


def test_bins_and_split_are_independent_of_feature_count(spark):
    results = []
    for n_indicators in (60_000, 140_000):
        examples_df = spark.range(150_000).selectExpr(
            "IF(id % 1000 < 333, 10D, 2D) AS label",
            f"array(0, 1 + int(id % {n_indicators})) AS slots",
            "array(1D + id % 1000, 1D) AS feature_values",
        )
        with TrainingSet(examples_df) as data, Booster(
            data, [FitSpec(Settings(1, 1))]
        ) as booster:
            booster.boost(1)
            assert len(data.bins) == 64 + n_indicators
            results.append((data.bins.low[:64].tolist(), booster.forest(0).nodes))
    assert results[0] == results[1]
    assert results[0][1]["slot"].to_pylist() == [0, None, None]


def test_close_values_get_separate_bins(spark):
    months = np.arange(202401, 202413).repeat(3)
    matrix = np.column_stack([months, 1 + (months % 4) * 2.0**-52])
    examples_df = create_examples_df(spark, matrix, 10 * (months > 202407))
    assert Bins.fit(examples_df).slot.tolist() == [0] * 12 + [1] * 4
    assert train(examples_df, Settings(1, 1)).nodes["threshold"][0].as_py() == 202407.5


@pytest.mark.parametrize("max_bins", [64, None], ids=["binned", "exact"])
@pytest.mark.parametrize("outlier", [1e17, 1e150])
def test_outlier_label_does_not_cause_precision_loss(spark, sample, outlier, max_bins):
    matrix = np.vstack([sample[0], np.full(7, 99.0)])
    labels = np.append(sample[1], outlier)
    forest = train(
        create_examples_df(spark, matrix, labels),
        REGULARISED_SETTINGS,
        max_bins=max_bins,
    )
    expected = brute_force_regression(matrix, labels, REGULARISED_SETTINGS)
    assert predict_matrix(forest, matrix)[0] == pytest.approx(
        expected, rel=1e-12, abs=1e-12
    )


@pytest.mark.parametrize("rows", [10, 10**11, 10**15])
def test_limb_sums_stay_exact_as_row_count_grows(rows):
    layout = LimbLayout.needed(120, 0, blocks.BLOCK_ROWS, rows)
    gradients = np.array([2.0**119, -(2.0**53) + 1, 3.0, -(2.0**119), 2.0**53 - 1])
    limbs = layout.split([gradients]).astype(np.int64)
    assert int(abs(limbs).max()) * rows < 2**63
    assert layout.join(np.append(limbs.sum(axis=1), 5)[:, None]) == ([3], [5])


@pytest.mark.parametrize("max_bins", [64, None], ids=["binned", "exact"])
def test_each_tree_trains_on_an_independent_subsample(spark, sample, max_bins):
    matrix, labels = sample
    examples_df = create_examples_df(spark, matrix, labels).withColumnRenamed(
        "id", "row_key"
    )
    keys = examples_df.selectExpr("xxhash64(row_key)").toArrow()[0].to_numpy()
    settings = Settings(
        3, 0, learning_rate=1, reg_lambda=0, base_score=0, subsample=0.5, seed=9
    )
    nodes = train(examples_df.repartition(3), settings, max_bins=max_bins).nodes
    masks = [state.compute_subsample_mask(keys, 0.5, 9, step) for step in range(3)]
    assert nodes["cover"].to_pylist() == [mask.sum() for mask in masks]
    assert np.cumsum(nodes["leaf_value"]) == pytest.approx(
        [labels[mask].mean() for mask in masks]
    )
    assert 55 < (masks[0] != masks[1]).sum() < 95
    assert 55 < (masks[0] != state.compute_subsample_mask(keys, 0.5, 10, 0)).sum() < 95


def test_caching_margins_does_not_duplicate_features(spark, monkeypatch):
    monkeypatch.setattr(state, "_CACHE_COST_PER_TASK", 0)
    monkeypatch.setattr(state, "_CACHE_COST_PER_ROW", 0)

    def get_cached_bytes():
        return sum(
            info.memSize() for info in spark.sparkContext._jsc.sc().getRDDStorageInfo()
        )

    examples_df = spark.range(20_000).selectExpr(
        "sin(id) AS label",
        "sequence(0, 99) AS slots",
        "transform(sequence(2, 101), n -> 1D + id % n) AS feature_values",
    )
    with TrainingSet(examples_df) as data, Booster(
        data, [FitSpec(REGULARISED_SETTINGS)]
    ) as booster:
        feature_bytes = get_cached_bytes()
        booster.boost(3)
        assert (
            0
            < get_cached_bytes() - feature_bytes
            < 2.2 * 8 * data.count
            < feature_bytes / 10
        )


def test_continuous_values_get_bounded_equal_frequency_bins(spark):
    examples_df = spark.range(1, 20_001).selectExpr(
        "array(0, 1) AS slots",
        "array(sqrt(id), IF(id % 3 = 0, -1D / id, 5D)) AS feature_values",
    )
    bins = Bins.fit(examples_df, 16)
    assert bins.slot.tolist() == [0] * 16 + [1] * 17
    rows_per_bin = np.diff(bins.low[:16] ** 2)
    assert rows_per_bin == pytest.approx(np.full(15, 1250), rel=0.02)


def test_explicit_and_implicit_zeros_are_equivalent(spark):
    schema = "label double, slots array<int>, feature_values array<double>"
    rows = [(1.0, [0], [0.0]), (1.0, [], []), (5.0, [0, 1], [2.0, 0.0])]
    examples_df = create_small_dataframe(spark, rows, schema)
    forest = train(examples_df, Settings(n_trees=1, learning_rate=1, reg_lambda=0))
    assert all(
        row.prediction == row.label
        for row in predict_vectors(examples_df, forest).collect()
    )


@pytest.mark.parametrize("max_bins", [64, None], ids=["binned", "exact"])
@pytest.mark.parametrize("labels", [[], [4.0], [3.0, 5.0]])
def test_unsplittable_data_produces_single_leaf_trees(spark, labels, max_bins):
    examples_df = create_examples_df(spark, np.zeros((len(labels), 1)), labels)
    settings = Settings(n_trees=2, learning_rate=1, reg_lambda=0, base_score=0)
    leaves = (
        train(examples_df, settings, max_bins=max_bins).nodes["leaf_value"].to_pylist()
    )
    assert leaves == [4 if labels else 0, 0]


def test_rejects_invalid_input(spark):
    with pytest.raises(ValueError, match="labels must be finite"):
        train(create_examples_df(spark, [[1], [2]], [1, NAN]), REGULARISED_SETTINGS)
    with pytest.raises(ValueError, match="feature values must be finite"):
        train(create_examples_df(spark, [[1], [INF]], [1, 2]), REGULARISED_SETTINGS)
    with pytest.raises(ValueError, match="class labels"):
        train(
            create_examples_df(spark, [[1], [2]], [0, 2]),
            REGULARISED_SETTINGS,
            CrossEntropy(2),
        )
    with pytest.raises(ValueError, match="reg_lambda"):
        Settings(reg_lambda=-1)


def test_training_does_not_leak_cached_rdds(spark, sample, monkeypatch):
    monkeypatch.setattr(state, "_CACHE_COST_PER_TASK", 0)
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    train(create_examples_df(spark, *sample), REGULARISED_SETTINGS)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids


def test_expand_grid_varies_last_parameter_fastest():
    candidates = expand_grid(FULL_GRID)
    assert len(candidates) == 216
    assert candidates[1] == Settings(50, 3, 0.5, 0.1, 0.5)
    assert candidates[134] == Settings(100, 3, 0.1, 1, 1)
