"""Check that every query with a reference DuckDB statement returns the same result."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ridgebeam.queries.catalog import QUERIES
from ridgebeam.queries.statements import load_statement, list_statement_names
from tests.support import assert_same_rows, assert_same_table, run_sql

# Table name -> (key columns, other non-nullable columns).
KEY_AND_REQUIRED_COLUMNS = {
    "homes": (["home_id"], []),
    "listings": (["listing_id", "revision"], ["changed_at", "received_at"]),
    "closings": (["closing_id"], ["received_at"]),
    "estimates": (["home_id", "run_id", "attempt"], ["scored_at"]),
    "class_scores": (["score_id"], ["classifier"]),
    "model_features": (["model_id", "slot"], ["feature_name", "source_column"]),
    "model_nodes": (["model_id", "tree_no", "node_no"], ["cover"]),
}
FEED_TABLES = ("listings", "closings", "estimates")
UNCHANGED_TABLES = ("csv_lines", "feature_lines", "sparse_lines", "saved_models")


def inject_nulls(table, key_columns, required_columns):
    key_hashes = pd.util.hash_pandas_object(
        table.select(key_columns).to_pandas(), index=False
    ).to_numpy()
    for index, field in enumerate(table.schema):
        if field.name not in key_columns + required_columns:
            with_nulls = pc.if_else(
                key_hashes % 41 == index % 41, pa.scalar(None, field.type), table[index]
            )
            table = table.set_column(index, field, with_nulls)
    return table


@pytest.fixture(scope="module")
def rough_dir(data_dir, tmp_path_factory):
    """Return a directory of dirty sample tables: shuffled into two files each, with nulls injected
    into nullable columns, and with duplicates of one row making up a third of each feed table.
    """
    output_dir = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(0)
    for name in (*KEY_AND_REQUIRED_COLUMNS, *UNCHANGED_TABLES):
        table = pq.read_table(Path(data_dir) / f"{name}.parquet")
        if name in KEY_AND_REQUIRED_COLUMNS:
            table = inject_nulls(table, *KEY_AND_REQUIRED_COLUMNS[name])
        duplicate_indices = [3] * (table.num_rows // 2) if name in FEED_TABLES else []
        shuffled_indices = rng.permutation([*range(table.num_rows), *duplicate_indices])
        (output_dir / f"{name}.parquet").mkdir()
        for part, indices in enumerate(np.array_split(shuffled_indices, 2)):
            pq.write_table(
                table.take(indices),
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(output_dir)


@pytest.mark.parametrize("name", list_statement_names())
def test_query_matches_reference_sql(spark, rough_dir, name):
    expected = run_sql(load_statement(name), rough_dir)
    assert expected.num_rows > 0
    assert_same_table(QUERIES[name](spark, rough_dir), expected)


@pytest.mark.parametrize("other", [[(1, 2.001)], [(1, None)], [(1, 2.0)] * 2, []])
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 2.0)], other)
