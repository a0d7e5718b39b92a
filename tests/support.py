"""Test helpers for comparing tables and building small input DataFrames."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ridgebeam.runtime import create_small_dataframe
from ridgebeam.sources.lines import LINES_SCHEMA

NAN, INF = math.nan, math.inf


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return connection.sql(statement).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return sorted(map(tuple, table), key=_row_sort_key)


def assert_same_rows(actual: Any, expected: Any) -> None:
    """Assert that the rows match in any order, counting duplicates and allowing float tolerance."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or _close(got, wanted), f"{got} != {wanted}"


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, data types and rows."""
    actual_table = actual.toArrow()
    assert _normalize_schema(actual_table) == _normalize_schema(expected)
    assert_same_rows(actual_table, expected)


def plan_of(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def create_lines_df(
    spark: SparkSession, texts: Sequence[str], file_no: int = 0, day: int = 1
) -> DataFrame:
    """Create a DataFrame of numbered lines for one file, with IDs starting at ``1000 * file_no``."""
    rows = [
        (
            1000 * file_no + line_no,
            f"file-{file_no}",
            line_no,
            text,
            datetime(2024, 1, day),
        )
        for line_no, text in enumerate(texts)
    ]
    return create_small_dataframe(spark, rows, LINES_SCHEMA)


def _normalize_schema(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [
        (name, pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype)
        for name, dtype in zip(table.schema.names, table.schema.types)
    ]


def _row_sort_key(row: tuple) -> tuple[list[str], list[str]]:
    exact_key = [
        repr(value) for value in row if not isinstance(value, float | list | None)
    ]
    return exact_key, [
        f"{value + 0:.6g}" if isinstance(value, float) else repr(value) for value in row
    ]


def _close(got: Any, wanted: Any) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=2e-9)
    return got == wanted
