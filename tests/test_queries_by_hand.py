"""Check queries on a small synthetic dataset against hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ridgebeam.queries.catalog import QUERIES
from ridgebeam.sources.store import OUTPUT_DIR_CONF
from tests.support import INF, NAN, assert_same_rows

JANUARY = datetime(2024, 1, 31)
FEBRUARY = datetime(2024, 2, 1)
# Table name -> (populated columns, rows). All other columns are null.
TABLES = {
    "homes": (
        "home_id gr_liv_area lot_frontage neighborhood year_built sale_price",
        [
            (1, 10, NAN, "north", 1990, 100.0),
            (2, 20, INF, "north", None, 200.0),
            (3, 30, 5.5, None, 2001, 300.0),
            (4, None, None, "south", 2001, NAN),
        ],
    ),
    "listings": (
        "listing_id revision gr_liv_area",
        [(1, 1, 99), (1, 2, 10), (1, 2, 10), (2, 1, 30), (3, 1, 30), (4, 1, 20)],
    ),
    "closings": (
        "closing_id listing_id sale_price closed_at received_at",
        [
            (9, 1, 999.0, FEBRUARY, JANUARY),
            (5, 1, 130.0, JANUARY, FEBRUARY),
            (6, 2, 260.0, JANUARY, FEBRUARY),
            (7, 3, 300.0, FEBRUARY, FEBRUARY),
            (8, 77, 50.0, JANUARY, JANUARY),
            (4, None, 50.0, JANUARY, JANUARY),
        ],
    ),
    "estimates": (
        "home_id run_id attempt split_name prediction",
        [
            (1, 1, 1, "test", 500.0),
            (1, 1, 2, "test", 90.0),
            (2, 1, 1, "test", 210.0),
            (3, 1, 1, "test", 250.0),
            (4, 1, 1, "test", 1.0),
            (1, 2, 1, None, 104.0),
            (2, 2, 1, "test", 200.0),
            (2, 2, 2, "test", INF),
            (99, 2, 1, "test", 5.0),
        ],
    ),
    "class_scores": (
        "score_id classifier true_class scores",
        [
            (1, "a", 0, [0.5, 0.5, 0.0]),
            (2, "a", 1, [0.9, 0.1, 0.0]),
            (3, "a", 1, [0.1, 0.8, NAN]),
            (4, "a", 2, [0.7, 0.1, 0.2]),
            (5, "a", None, [1.0, 0.0, 0.0]),
            (6, "a", 0, []),
        ],
    ),
    "saved_models": (
        "model_id saved_at base_score",
        [(1, FEBRUARY, 100.0), (2, JANUARY, 0.0)],
    ),
    "model_features": (
        "model_id slot feature_name source_column category min_value max_value",
        [
            (1, 0, "area", "gr_liv_area", None, 10.0, 30.0),
            (2, 0, "area", "gr_liv_area", None, 0.0, 1.0),
            (2, 1, "north", "neighborhood", "north", None, None),
            (2, 2, "south", "neighborhood", "south", None, None),
        ],
    ),
    "model_nodes": (
        "model_id tree_no node_no slot threshold left_no right_no leaf_value gain cover",
        [
            (1, 0, 0, 0, 0.75, 1, 2, None, 8.0, 4.0),
            (1, 0, 1, None, None, None, None, 0.0, None, 3.0),
            (1, 0, 2, None, None, None, None, 200.0, None, 1.0),
            (2, 0, 0, 0, 0.5, None, None, None, 2.0, 4.0),
            (2, 1, 0, 1, 0.5, None, None, None, 6.0, 4.0),
            (2, 2, 0, 1, 0.5, None, None, None, None, 2.0),
            (2, 3, 0, 2, 0.5, None, None, None, None, 4.0),
        ],
    ),
}
# Query name -> (filter condition, selected columns, expected rows).
EXPECTED = {
    "cast_by_role": (
        "home_id IN (1, 4)",
        "home_id gr_liv_area lot_frontage year_built",
        [(1, 10.0, NAN, "1990"), (4, None, None, "2001")],
    ),
    "fill_missing": (
        "true",
        "home_id gr_liv_area lot_frontage neighborhood year_built",
        [
            (1, 10.0, 0.0, "north", "1990"),
            (2, 20.0, 0.0, "north", "unknown"),
            (3, 30.0, 5.5, "unknown", "2001"),
            (4, 0.0, 0.0, "south", "2001"),
        ],
    ),
    "missing_profile": (
        "column_name IN ('home_id', 'lot_frontage', 'sale_price', 'alley')",
        "column_name row_count missing_count has_missing",
        [
            ("home_id", 4, 0, False),
            ("lot_frontage", 4, 2, True),
            ("sale_price", 4, 1, True),
            ("alley", 4, 4, True),
        ],
    ),
    "shape_profile": (
        "column_name IN ('home_id', 'lot_frontage', 'year_built', 'alley')",
        "column_name data_type column_role row_count encoded_width",
        [
            ("home_id", "bigint", "key", 4, 0),
            ("lot_frontage", "double", "numeric", 4, 1),
            ("year_built", "int", "categorical", 4, 3),
            ("alley", "string", "categorical", 4, 1),
        ],
    ),
    "feature_price_correlation": (
        "source_column IN ('gr_liv_area', 'neighborhood', 'alley')",
        "source_column category pearson_r",
        [
            ("gr_liv_area", None, 1.0),
            ("neighborhood", "north", -(0.75**0.5)),
            ("neighborhood", "unknown", 0.75**0.5),
            ("alley", "unknown", None),
        ],
    ),
    "combine_features_and_labels": (
        "true",
        "listing_id found_in revision gr_liv_area closing_id sale_price",
        [
            (1, "both", 2, 10, 5, 130.0),
            (2, "both", 1, 30, 6, 260.0),
            (3, "both", 1, 30, 7, 300.0),
            (4, "features", 1, 20, None, None),
            (77, "label", None, None, 8, 50.0),
        ],
    ),
    "closed_listing_error_by_month": (
        "true",
        "month_start n mean_price mean_prediction mae rmse",
        [
            (date(2024, 1, 1), 2, 195.0, 200.0, 35.0, 1250**0.5),
            (date(2024, 2, 1), 1, 300.0, 300.0, 0.0, 0.0),
        ],
    ),
    "pair_predictions": (
        "true",
        "run_id home_id attempt split_name residual",
        [
            (1, 1, 2, "test", 10.0),
            (1, 2, 1, "test", -10.0),
            (1, 3, 1, "test", 50.0),
            (2, 1, 1, "unknown", -4.0),
        ],
    ),
    "largest_errors": (
        "true",
        "run_id rank_no home_id neighborhood abs_error",
        [(1, 1, 3, None, 50.0), (1, 2, 1, "north", 10.0), (1, 3, 2, "north", 10.0)],
    ),
    "classification_metrics": (
        "true",
        "class_no true_count predicted_count correct_count class_precision accuracy",
        [(0, 1, 3, 1, 1 / 3, 0.5), (1, 2, 1, 1, 1.0, 0.5), (2, 1, 0, 0, 0.0, 0.5)],
    ),
    "rank_features": (
        "true",
        "model_id rank_no feature_name split_count",
        [(1, 1, "area", 1), (2, 1, "north", 2), (2, 2, "area", 1), (2, 3, "south", 1)],
    ),
    "importance_by_kind": (
        "slot > 0 AND kind LIKE '%gain'",
        "slot kind score",
        [
            (1, "gain", 6.0),
            (1, "total_gain", 12.0),
            (2, "gain", 0.0),
            (2, "total_gain", 0.0),
        ],
    ),
    "importance_across_runs": (
        "true",
        "source_column n_models n_using mean_importance sd_importance max_importance",
        [
            ("gr_liv_area", 2, 2, 0.625, 0.375, 1.0),
            ("neighborhood", 2, 1, 0.375, 0.375, 0.75),
        ],
    ),
    "explain_listing_prices": (
        "listing_id < 3",
        "listing_id source_column contribution baseline prediction",
        [
            (1, "gr_liv_area", -50.0, 150.0, 100.0),
            (2, "gr_liv_area", 150.0, 150.0, 300.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(data_dir, tmp_path_factory):
    path = tmp_path_factory.mktemp("by-hand")
    for name, (columns, rows) in TABLES.items():
        source_schema = pq.read_schema(f"{data_dir}/{name}.parquet")
        schema = pa.schema(field.with_nullable(True) for field in source_schema)
        table = pa.Table.from_pylist(
            [dict(zip(columns.split(), row)) for row in rows], schema
        )
        pq.write_table(table, path / f"{name}.parquet")
    return str(path)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, folder, name):
    condition, columns, expected = EXPECTED[name]
    assert_same_rows(
        QUERIES[name](spark, folder).filter(condition).select(*columns.split()),
        expected,
    )


def test_pairing_report_counts_unmatched_estimates(spark, folder, store, configure):
    configure({OUTPUT_DIR_CONF: store.path})
    QUERIES["pair_predictions"](spark, folder)
    report_df = store.child("pair_predictions").read("pairing_report")
    assert_same_rows(report_df, [(1, 3, 1), (2, 1, 2)])
