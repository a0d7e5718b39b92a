"""End-to-end job tests on real files, run through the CLI where a command exists.

All sales data is synthetic, including the malformed lines.
"""

from __future__ import annotations

import json
import os
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from ridgebeam import cli
from ridgebeam.boosting.booster import train
from ridgebeam.boosting.settings import Settings
from ridgebeam.housing import HOMES
from ridgebeam.operators.splitting import assign_random_folds
from ridgebeam.plans import modelling, promotion, workflow
from ridgebeam.roles import Roles
from ridgebeam.sources import sales_csv
from ridgebeam.sources.lines import read_lines
from ridgebeam.sources.models import ModelRegistry
from ridgebeam.sources.store import Store
from ridgebeam.streaming.ingest import SalesIngest
from tests.support import assert_same_rows

COLUMNS = ("id", "area", "kind", "price")
LAYOUT = sales_csv.Layout(COLUMNS, Roles("id", ("area",), ("kind",), "price"))
LAYOUT_OPTION = "--layout", json.dumps(
    {"columns": COLUMNS, "key": "id", "numeric": ["area"], "categorical": ["kind"]}
)
HEADER = "Id,Area,Kind,Price"
GRID = {"learning_rate": [0.01, 0.7], "max_depth": [3], "n_trees": [1, 5]}
GRID_OPTION = "--grid", json.dumps(GRID)
SETTINGS_OPTION = "--settings", json.dumps(
    {"n_trees": 4, "max_depth": 3, "learning_rate": 0.8}
)


def run_cli(*args):
    cli.main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def sales_folder(spark, tmp_path_factory):
    """Write 300 priced sales, one unpriced sale and one malformed line across two CSV files."""
    rng = np.random.default_rng(2)
    premiums = {"flat": 0, '"house, (old)"': 60, "NA": 20}
    areas = rng.integers(30, 130, 300)
    kinds = rng.choice(list(premiums), 300)
    lines = [
        f"{i},{area},{kind},{2 * area + premiums[kind] + rng.integers(5)}"
        for i, (area, kind) in enumerate(zip(areas, kinds))
    ]
    folder = tmp_path_factory.mktemp("sales")
    (folder / "a.csv").write_text("\n".join([HEADER, *lines[:200], "300,50,flat,NA"]))
    (folder / "b.csv").write_text(
        "\n".join([HEADER, "301,fifty,flat,100", *lines[200:]])
    )
    return folder


@pytest.fixture(scope="module")
def feature_folder(spark, sales_folder, tmp_path_factory):
    output_folder = tmp_path_factory.mktemp("prepared")
    run_cli("prepare", sales_folder, output_folder, *LAYOUT_OPTION)
    return Store(spark, Store(spark, str(output_folder)).latest("prepared")).latest(
        "feature_table"
    )


@pytest.fixture(scope="module")
def sales_table(spark, sales_folder, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("table") / "sales")
    sales_df = sales_csv.scan(read_lines(spark, str(sales_folder)), LAYOUT)
    sales_df.select(*COLUMNS).write.parquet(path)
    return path


def test_prepared_files_are_plain_csv_with_an_unnamed_index(feature_folder):
    pdf = pd.concat(pd.read_csv(path) for path in Path(feature_folder).glob("part-*"))
    indicator_cols = ["kind_flat", "kind_house, (old)", "kind_unknown"]
    assert list(pdf.columns) == ["Unnamed: 0", "area", *indicator_cols, "price"]
    assert (len(pdf), pdf.price.count(), pdf.area.min(), pdf.area.max()) == (
        301,
        300,
        0,
        1,
    )
    assert set(pdf[indicator_cols].sum(axis=1)) == {1}


def test_dense_and_sparse_exports_train_the_same_model(feature_folder, store):
    run_cli("train", feature_folder, store.path, *SETTINGS_OPTION)
    predictions = store.read("predictions").collect()
    assert len(predictions) == 300
    assert all(row.dense_prediction == row.sparse_prediction for row in predictions)
    assert [row.r2 > 0.9 for row in store.read("test_metrics").collect()] == [
        True,
        True,
    ]
    assert store.read("importances").select("model_id", "kind").distinct().count() == 10

    sparse_folder = store.latest("sparse_text")
    retrain_store = store.child("again")
    run_cli(
        "train-sparse",
        f"{sparse_folder}/train",
        f"{sparse_folder}/test",
        retrain_store.path,
        "--width",
        4,
        *SETTINGS_OPTION,
    )
    expected_df = (
        store.read("predictions")
        .where("split_name = 'test'")
        .select("label", "dense_prediction")
    )
    assert_same_rows(
        retrain_store.read("predictions").select("label", "prediction"), expected_df
    )


def test_separate_commands_fit_refit_and_score(sales_table, store):
    run_cli("fit", sales_table, store.path, *LAYOUT_OPTION, *SETTINGS_OPTION)
    run_cli("refit", sales_table, store.path, *LAYOUT_OPTION)
    model, refit_model = map(ModelRegistry(store).load, (1, 2))
    assert (model.settings, model.forest) == (refit_model.settings, refit_model.forest)
    run_cli("score", sales_table, store.path, store.path, "--keep", "id,price")
    scored_df = store.read("scored")
    assert scored_df.columns == ["id", "price", "model_id", "prediction"]
    assert scored_df.where("model_id = 2").count() == 301
    assert scored_df.dropna().corr("price", "prediction") > 0.95


def test_ingest_processes_only_new_files(tmp_path, store):
    landing_folder = tmp_path / "landing"
    landing_folder.mkdir()
    for name in ("b.csv", "a.csv"):
        (landing_folder / name).write_text(f"{HEADER}\n1,5,same,9\n\n")
        os.utime(landing_folder / name, (86_400, 86_400))
        run_cli("ingest", landing_folder, store.path, *LAYOUT_OPTION)
    job = SalesIngest(store, LAYOUT)
    sales = job.sales().collect()
    assert len({row.line_id for row in sales}) == 2
    actual = {(row.line_no, row.kind, str(row.landed_at)) for row in sales}
    assert actual == {(1, "same", "1970-01-02 00:00:00")}
    assert_same_rows(
        job.quarantine().select("line_no", "line_text"), [(2, ""), (2, "")]
    )


def test_queries_run_by_name(spark, data_dir, tmp_path):
    run_cli("query", "missing_profile", data_dir, "--save-to", tmp_path / "report")
    assert spark.read.parquet(str(tmp_path / "report")).count() == 82


@pytest.mark.parametrize(
    "grid", ['{"depth": [3]}', '{"max_depth": []}', '{"max_depth": [-1]}']
)
def test_invalid_grid_exits_with_error_message(capsys, grid):
    with pytest.raises(SystemExit):
        run_cli("workflow", "in", "out", "--grid", grid)
    assert "depth" in capsys.readouterr().err


def test_tuning_report_reflects_holdout_options_and_grid_keys(feature_folder, store):
    grid = json.dumps({"n_trees": [2], "min_child_weight": [1, 80], "subsample": [0.5]})
    test_id_sets = []
    for seed in (1, 2):
        run_store = store.child(f"seed-{seed}")
        options = {"test_share": 0.3, "seed": seed, "n_folds": 2}
        flags = "--grid", grid, "--validation", json.dumps(options)
        run_cli(
            "tune",
            feature_folder,
            run_store.path,
            run_store.child("history").path,
            *flags,
        )
        test_df = run_store.read("predictions").where("split_name = 'test'")
        test_id_sets.append({row.line_id for row in test_df.collect()})
    assert test_id_sets[0] != test_id_sets[1]
    report_df = run_store.read("candidate_report").select(
        "min_child_weight", "subsample", "n_test"
    )
    assert_same_rows(report_df, [(1.0, 0.5, 90), (80.0, 0.5, 90)])
    assert run_store.child("fold_scores").read("from-000000").count() == 2 * 2


def test_score_files_supports_both_formats_and_rejects_feature_mismatch(
    feature_folder, tmp_path, store
):
    run_cli("train", feature_folder, store.path, *SETTINGS_OPTION)
    predictions_df = store.read("predictions")
    sparse_folder = store.latest("sparse_text") + "/test"
    output_store = store.child("output")
    inputs = (feature_folder, "features", "true"), (
        sparse_folder,
        "sparse",
        "split_name = 'test'",
    )
    for folder, file_format, predicate in inputs:
        run_cli("score-files", store.path, folder, file_format, output_store.path)
        expected_df = predictions_df.where(predicate).select(
            "label", "dense_prediction"
        )
        assert_same_rows(
            output_store.read("scored").select("label", "prediction").dropna(),
            expected_df,
        )

    for header, expected_error in (
        (",area,y", "has 1 features"),
        (",area,a,b,c,y", "'a' in slot 1"),
    ):
        (tmp_path / "other.csv").write_text(header)
        with pytest.raises(ValueError, match=expected_error):
            run_cli(
                "score-files",
                store.path,
                tmp_path / "other.csv",
                "features",
                output_store.path,
            )
    with pytest.raises(ValueError, match="has 9 features, but the model has 4"):
        run_cli(
            "score-files",
            store.path,
            sparse_folder,
            "sparse",
            output_store.path,
            "--width",
            9,
        )


def test_better_model_is_promoted_exactly_once_after_interruption(
    spark, data_dir, store, monkeypatch
):
    paths = [f"{data_dir}/{name}.parquet" for name in ("homes", "listings", "closings")]
    homes_df, *feed_dfs = map(spark.read.parquet, paths)
    model = modelling.fit_labelled(homes_df, HOMES, Settings(1, 1))
    registry = ModelRegistry(store)
    first_store = store.child("first")
    registry.save(
        replace(model, settings=Settings(2, 2, learning_rate=1)), "undertrained"
    )

    def interrupt_before_write(self, name, build):
        build()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "write_once", interrupt_before_write)
        promotion.retrain_and_promote(
            homes_df, *feed_dfs, registry.tables(), first_store, registry
        )
    for output_store, should_promote in (
        (first_store, True),
        (first_store, True),
        (store.child("second"), False),
    ):
        run_cli("retrain", *paths, store.path, output_store.path)
        assert output_store.read("decision").first().promoted == should_promote
        assert [record.model_id for record in registry.tables().records()] == [1, 2]
