"""Check invariants and holdout accuracy for queries that have no SQL equivalent."""

from __future__ import annotations

import math
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ridgebeam.housing import HOMES
from ridgebeam.queries.catalog import QUERIES
from ridgebeam.queries.statements import load_statement
from ridgebeam.sources.models import ModelRegistry
from ridgebeam.sources.store import OUTPUT_DIR_CONF, Store
from tests.support import run_sql


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Yield the output store for the queries run in this module."""
    store = Store(spark, str(tmp_path_factory.mktemp("outputs")))
    spark.conf.set(OUTPUT_DIR_CONF, store.path)
    yield store
    spark.conf.unset(OUTPUT_DIR_CONF)


@pytest.fixture(scope="module")
def run(spark, data_dir, outputs):
    return cache(
        lambda name, input_dir=data_dir: QUERIES[name](spark, input_dir)
        .toArrow()
        .to_pandas()
    )


@pytest.fixture
def with_cell(data_dir, tmp_path):
    """Return a factory for a directory whose homes table has one outlier, at ``home_id``."""

    def inject_outlier(home_id, column, value):
        table = pq.read_table(Path(data_dir) / "homes.parquet")
        values = pc.if_else(pc.equal(table["home_id"], home_id), value, table[column])
        table = table.set_column(table.column_names.index(column), column, values)
        pq.write_table(table, tmp_path / "homes.parquet")
        return str(tmp_path)

    return inject_outlier


@pytest.fixture(scope="module")
def homes(data_dir):
    """Return all homes with missing features imputed, indexed by ``home_id``."""
    prices_sql = "SELECT home_id, sale_price FROM homes"
    imputed_sql = (
        f"FROM ({load_statement('fill_missing')}) JOIN ({prices_sql}) USING (home_id)"
    )
    return run_sql(imputed_sql, data_dir).to_pandas().set_index("home_id").sort_index()


@pytest.fixture(scope="module")
def priced(homes):
    return homes[np.isfinite(homes.sale_price)]


def r2(actual, predicted):
    return 1 - np.mean((actual - predicted) ** 2) / np.var(actual)


def box_cox_1p(values, power):
    return ((values + 1) ** power - 1) / power


def held_out(result):
    test_set = result[result.split_name == "test"]
    assert len(test_set) == math.ceil(len(result) / 5)
    return test_set


@pytest.mark.parametrize("name", ["boosted_fit", "regularized_boosted_fit"])
def test_regressors_meet_r2_threshold(run, priced, name):
    result = run(name)
    assert sorted(result.home_id) == list(priced.index)
    test_set = held_out(result)
    assert r2(test_set.sale_price, test_set.prediction) > 0.7


@pytest.mark.parametrize("price", [200_000.0, 1e17])
def test_exact_boosting_matches_sort_based_reference(run, priced, with_cell, price):
    input_dir = with_cell(priced.index[0], "sale_price", price)
    priced = priced.assign(sale_price=[price, *priced.sale_price[1:]])
    one_hot = pd.get_dummies(priced[list(HOMES.categorical)])
    matrix = np.hstack([priced[list(HOMES.numeric)], one_hot]).astype(float)
    errors = 0.5 - priced.sale_price.to_numpy()

    def split_into_leaves(rows, depth):
        order = np.argsort(matrix[rows], axis=0, kind="stable")
        values = np.take_along_axis(matrix[rows], order, 0)
        total = errors[rows].sum()
        left_sum = errors[rows][order].cumsum(axis=0)[:-1]
        n_left = np.arange(1, len(rows))[:, None]
        score = left_sum**2 / (n_left + 1) + (total - left_sum) ** 2 / (
            len(rows) - n_left + 1
        )
        score = np.where(values[:-1] < values[1:], score, 0).T
        if depth == 5 or score.max(initial=0) <= total**2 / (len(rows) + 1):
            return [rows]
        column, split_index = np.argwhere(score >= score.max() * (1 - 1e-13))[0]
        goes_left = matrix[rows, column] <= values[split_index, column]
        return split_into_leaves(rows[goes_left], depth + 1) + split_into_leaves(
            rows[~goes_left], depth + 1
        )

    for tree in (
        run("exact_split_boosting", input_dir).sort_values("tree_no").itertuples()
    ):
        leaves = split_into_leaves(np.arange(len(matrix)), 0)
        for rows in leaves:
            errors[rows] -= 0.3 * errors[rows].sum() / (len(rows) + 1)
        assert tree.n_leaves == len(leaves)
        assert tree.rmse == pytest.approx(np.sqrt(np.mean(errors**2)), rel=1e-9)
    assert tree.tree_no == 19


def test_tree_table_reproduces_covers_and_prices(run, priced):
    nodes = run("fitted_tree_table").set_index(["tree_no", "node_no"])
    prediction = pd.Series(0.0, priced.index)
    queue = [(tree_no, 0, priced) for tree_no in range(20)]
    for tree_no, node_no, rows in queue:
        node = nodes.loc[tree_no, node_no]
        assert node.cover == len(rows) > 0
        if node.source_column is None:
            prediction[rows.index] += node.leaf_value
            continue
        values = rows[node.source_column]
        goes_left = (
            values if node.category is None else values == node.category
        ) < node.threshold
        queue.append((tree_no, int(node.left_no), rows[goes_left]))
        queue.append((tree_no, int(node.right_no), rows[~goes_left]))
        assert node.gain > 0
    assert len(queue) == len(nodes)
    assert r2(priced.sale_price, prediction) > 0.9


def test_cross_validation_uses_consecutive_folds(run, priced, outputs):
    folds = run("cross_validate").sort_values("fold_no")
    prices_by_fold = np.array_split(priced.sale_price.to_numpy(), 3)
    assert list(folds.n_test) == [len(prices) for prices in prices_by_fold]
    assert set(folds.n_train + folds.n_test) == {len(priced)}
    assert list(folds.price_variance) == pytest.approx(
        [prices.var() for prices in prices_by_fold]
    )
    assert list(folds.r2) == pytest.approx(
        list(1 - folds.rmse**2 / folds.price_variance)
    )
    assert folds.r2.min() > 0.7
    out_of_fold = (
        outputs.child("cross_validate")
        .read("out_of_fold")
        .toPandas()
        .sort_values("home_id")
    )
    assert (
        list(out_of_fold.home_id) == list(priced.index)
        and out_of_fold.fold_no.is_monotonic_increasing
    )
    scores = [
        r2(fold.sale_price, fold.prediction)
        for _, fold in out_of_fold.groupby("fold_no")
    ]
    assert scores == pytest.approx(list(folds.r2))


def test_early_stopping_triggers_after_ten_rounds_without_improvement(run, priced):
    curve = run("cv_early_stopping").sort_values("round_no")
    [best_round] = curve.round_no[curve.is_best]
    assert best_round == curve.test_rmse.argmin() + 1
    assert list(curve.round_no) == list(range(1, min(best_round + 10, 50) + 1))
    assert curve.train_rmse.is_monotonic_decreasing
    assert curve.test_rmse.min() < 0.65 * priced.sale_price.std()


def test_quality_and_living_area_rank_among_top_features(run):
    ranked = (
        run("fitted_source_importance")
        .sort_values("rank_no")
        .set_index("source_column")
    )
    assert sorted(ranked.index) == sorted(HOMES.features)
    assert ranked.importance.sum() == pytest.approx(1)
    assert {"overall_qual", "gr_liv_area"} <= set(ranked.index[:5])
    assert ranked.importance["three_ssn_porch"] == 0


def test_refit_uses_latest_model_settings(run, data_dir):
    [latest_model] = run_sql(
        "FROM saved_models ORDER BY saved_at DESC LIMIT 1", data_dir
    ).to_pylist()
    ranked = run("refit_saved_model").sort_values("rank_no")
    assert set(ranked.from_model_id) == {latest_model["model_id"]}
    assert ranked.split_count.is_monotonic_decreasing
    assert ranked.split_count.sum() <= latest_model["n_trees"] * (
        2 ** latest_model["max_depth"] - 1
    )
    assert {"overall_qual", "gr_liv_area"} <= set(ranked.source_column[:5])


def test_refit_on_selected_features_meets_r2_threshold(run, outputs):
    variants = run("select_and_refit").set_index("variant")
    assert variants.n_features["selected"] < variants.n_features["all"] / 2
    assert variants.test_r2.min() > 0.7
    selected = outputs.child("select_and_refit").read("kept_features").toPandas()
    assert len(selected) == variants.n_features["selected"] and "gr_liv_area" in set(
        selected.feature_name
    )


def test_classifier_predicts_above_median_prices(run, priced):
    result = run("boosted_classifier").set_index("home_id").sort_index()
    median = np.sort(priced.sale_price)[math.ceil(len(priced) / 2) - 1]
    assert list(result.true_class) == list(priced.sale_price > median)
    assert list(result.predicted_class) == list(result.probability > 0.5)
    test_set = held_out(result)
    assert (test_set.true_class == test_set.predicted_class).mean() > 0.75


def test_multiclass_predicts_price_quartiles(run):
    result = run("boosted_multiclass")
    probabilities = np.stack(result.probabilities)
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert list(result.predicted_class) == list(probabilities.argmax(axis=1))
    test_set = held_out(result)
    assert (test_set.true_class == test_set.predicted_class).mean() > 0.48


def test_reloaded_model_reproduces_listing_predictions(run, data_dir):
    result = run("save_reload_and_score")
    assert result.listing_id.is_unique
    assert list(result.prediction) == list(result.prediction_before_save)
    closings = result.merge(
        run_sql(load_statement("stream_pair_closings"), data_dir).to_pandas()
    )
    assert closings.prediction.corr(closings.sale_price) > 0.8


def test_sparse_text_model_meets_r2_threshold(spark, data_root):
    result = (
        QUERIES["sparse_text_fit"](spark, str(data_root / "sf0.01"))
        .toArrow()
        .to_pandas()
    )
    assert r2(result.label, result.prediction) > 0.7


def test_wide_table_has_one_uniquely_named_column_per_feature(run, homes):
    wide = run("wide_feature_table")
    names = run("clean_feature_names").sort_values("slot")
    assert list(wide.columns) == [
        "home_id",
        *wide.columns[1 : len(names) + 1],
        "sale_price",
    ]
    assert wide.columns.str.lower().is_unique
    assert names.unique_name.str.lower().is_unique
    one_hot = pd.get_dummies(homes[list(HOMES.categorical)])
    assert list(names.raw_name) == [*HOMES.numeric, *one_hot.columns]
    encoded = wide.sort_values("home_id").iloc[:, len(HOMES.numeric) + 1 : -1]
    assert (encoded.to_numpy() == one_hot.to_numpy()).all()


def test_box_cox_preserves_zeros_and_order(run, homes, outputs):
    result = run("box_cox_transform").set_index("home_id")
    lambdas_df = outputs.child("box_cox_transform").read("lambdas")
    lambdas = dict(lambdas_df.select("source_column", "fitted_lambda").collect())
    for name in HOMES.numeric:
        original = homes[name].sort_values()
        transformed = result[name][original.index]
        if original.nunique() == 1 or original.min() <= -1:
            assert transformed.isna().all() and lambdas[name] is None
        else:
            assert transformed.is_monotonic_increasing
            assert list(transformed == 0) == list(original == 0)
            assert list(transformed) == pytest.approx(
                list(box_cox_1p(original, lambdas[name]))
            )


def test_feature_importance_is_robust_to_single_sentinel_value(run, priced, with_cell):
    ranked = run(
        "fitted_source_importance",
        with_cell(priced.index[0], "gr_liv_area", -99_999_999),
    )
    assert ranked.set_index("source_column").rank_no["gr_liv_area"] <= 5


def test_saved_trees_match_regularized_fit(run, outputs):
    n_train = (run("regularized_boosted_fit").split_name == "train").sum()
    nodes = outputs.child("regularized_boosted_fit").read("nodes").toPandas()
    leaves = nodes.dropna(subset="leaf_value")
    assert list(leaves.groupby("tree_no").cover.sum()) == [n_train] * 100
    mean_prediction = (
        run("regularized_boosted_fit").query("split_name == 'train'").prediction.mean()
    )
    assert 0.5 + leaves.leaf_value @ leaves.cover / n_train == pytest.approx(
        mean_prediction
    )


def test_holdout_metrics_match_boosted_fit_predictions(run):
    metrics = run("holdout_evaluation").set_index("split_name")
    for split_name, rows in run("boosted_fit").groupby("split_name"):
        residuals = rows.sale_price - rows.prediction
        fit_scores = rows.sale_price.corr(rows.prediction), r2(
            rows.sale_price, rows.prediction
        )
        expected = (
            len(rows),
            *fit_scores,
            np.mean(residuals**2) ** 0.5,
            residuals.abs().mean(),
        )
        assert tuple(metrics.loc[split_name]) == pytest.approx(expected)


def test_end_to_end_pipeline_meets_r2_threshold(run, data_root):
    metrics = run("raw_csv_to_model", str(data_root / "sf0.01")).set_index("split_name")
    assert metrics.r2["test"] > 0.7


def test_exported_dense_and_sparse_models_meet_r2_threshold(run, data_root):
    test_set = held_out(run("train_inspect_export", str(data_root / "sf0.01")))
    assert (
        r2(test_set.label, test_set.dense_prediction)
        == r2(test_set.label, test_set.sparse_prediction)
        > 0.7
    )


def test_full_grid_search_meets_score_thresholds(run, data_root):
    report = run("tune_and_evaluate", str(data_root / "sf0.01"))
    [best] = report[report.is_best].itertuples()
    assert len(report) == 216 and best.mean_r2 == report.mean_r2.max()
    assert best.mean_r2 > 0.7 and best.test_r > 0.85


def test_model_trained_on_feature_files_scores_sparse_text(run, data_root):
    scored = run("score_encoded_files", str(data_root / "sf0.01"))
    is_train = (scored.source_table == "feature_lines") & scored.label.notna()
    assert list(scored.prediction_before_save.notna()) == list(is_train)
    assert list(scored.prediction[is_train]) == list(
        scored.prediction_before_save[is_train]
    )
    sparse = scored[scored.source_table == "sparse_lines"]
    assert r2(sparse.label, sparse.prediction) > 0.65


def test_listings_are_transformed_with_training_lambdas(run, data_dir, outputs):
    scored = run("box_cox_model").set_index("listing_id").sort_index()
    listings = pq.read_table(Path(data_dir) / "listings.parquet").to_pandas()
    latest = listings.sort_values("revision").drop_duplicates("listing_id", keep="last")
    features = (
        latest.set_index("listing_id").sort_index()[list(HOMES.numeric)].astype(float)
    )
    features = features.where(np.isfinite(features), 0)
    for fit in (
        outputs.child("box_cox_model").read("lambdas").where("status = 'ok'").collect()
    ):
        features[fit.source_column] = box_cox_1p(
            features[fit.source_column], fit.fitted_lambda
        )
    assert np.stack(scored.numeric_values) == pytest.approx(features.to_numpy())
    closings = run_sql(load_statement("stream_pair_closings"), data_dir).to_pandas()
    assert scored.prediction.corr(closings.set_index("listing_id").sale_price) > 0.8


def test_seed_affects_results_only_with_subsampling(run):
    report = (
        run("subsampled_boosting")
        .set_index(["subsample", "seed", "fold_no"])
        .sort_index()
    )
    for (subsample, _, _), fit in report.iterrows():
        assert len(fit.tree_rows) == 20 and fit.r2 > 0.5
        assert abs(
            fit.tree_rows - subsample * fit.n_train
        ).max() <= 3 * fit.n_train**0.5 * (subsample < 1)
        assert 0.99 * fit.n_train < fit.n_ever_drawn <= fit.n_train
    assert (report.r2[1.0, 42] == report.r2[1.0, 123]).all()
    assert (report.r2[0.5, 42] != report.r2[0.5, 123]).all()


def test_retrained_model_is_evaluated_on_latest_closings(
    run, data_dir, priced, outputs
):
    result = run("retrain_and_promote")
    dates_sql = "SELECT DISTINCT closing_id, closed_at FROM closings WHERE closed_at IS NOT NULL"
    joined_sql = f"FROM ({load_statement('stream_pair_closings')}) JOIN ({dates_sql}) USING (closing_id)"
    closings = run_sql(
        f"{joined_sql} ORDER BY closed_at, listing_id", data_dir
    ).to_pandas()
    n_test = math.ceil(len(closings) / 5)
    assert sorted(result.listing_id) == sorted(closings.listing_id[-n_test:])
    assert set(result.n_train) == {len(priced) + len(closings) - n_test}
    saved_scores = result.merge(run("score_listings"))
    assert list(saved_scores.saved_prediction) == list(saved_scores.prediction)
    saved_r2, new_r2 = (
        r2(result.sale_price, result[f"{variant}_prediction"])
        for variant in ("saved", "new")
    )
    assert set(result.promoted) == {new_r2 > saved_r2} and new_r2 > 0.5
    assert ModelRegistry(outputs.child("retrain_and_promote")).is_empty() == (
        new_r2 <= saved_r2
    )
