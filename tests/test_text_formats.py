"""Tests for text file readers and writers. All malformed lines are synthetic test data."""

from __future__ import annotations

import csv
import gzip
import io
import itertools
import re
import sys

import pytest

from ridgebeam.functions import text
from ridgebeam.roles import Roles
from ridgebeam.runtime import create_small_dataframe
from ridgebeam.sources import sales_csv
from ridgebeam.sources.lines import read_lines_per_path, read_lines
from tests.support import assert_same_rows, create_lines_df, plan_of

LAYOUT = sales_csv.Layout(
    ("id", "area", "kind", "note", "price"), Roles("id", ("area",), ("kind",), "price")
)
HEADER = "Id,Area,Kind,Note,Price"
VECTOR_SCHEMA = (
    "id bigint, label double, slots array<int>, feature_values array<double>"
)
VECTORS = [
    (1, 5.0, [0, 2], [1.5, 2.0]),
    (-2, 0.1 + 0.2, [3], [1.0]),
    (3, -1e300, [], []),
    (4, 0.0, [0, 1, 2, 3], [5e-324, -sys.float_info.max, 1 / 3, 1e21]),
]


def evaluate_expression(spark, build_expr, inputs):
    df = create_small_dataframe(
        spark, enumerate(inputs), "no int, x string"
    ).repartition(1)
    return [
        value for _, value in sorted(df.selectExpr("no", build_expr("x")).collect())
    ]


def test_numbers_are_parsed_strictly(spark):
    valid = {"-3": -3, ".5": 0.5, "2.": 2, "+1.2e4": 12000, "1E-400": 0, "007": 7}
    invalid = ["", " 1", "1 ", "1\n", "1d", "1f", "0x1p3", "1e", ".", "-", "1_0", "٣"]
    invalid += ["inf", "1e999", "NaN"]
    assert evaluate_expression(spark, text.number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_integers_are_parsed_strictly(spark):
    valid = {"+5": 5, "-9223372036854775808": -(2**63), "0" * 30 + "1": 1}
    invalid = ["", "1.0", "1e3", " 1", "9223372036854775808"]
    assert evaluate_expression(spark, text.integer, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_csv_fields_match_strict_parser_on_all_short_lines(spark):
    def parse_strict_csv(line):
        fields = next(csv.reader(io.StringIO(line)), [""])
        quoting_variants = (
            [
                '"' + field.replace('"', '""') + '"',
                *([] if set(field) & set(',"') else [field]),
            ]
            for field in fields
        )
        return (
            fields
            if line in map(",".join, itertools.product(*quoting_variants))
            else None
        )

    lines = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product('a,"\\', repeat=length)
    ]
    assert evaluate_expression(spark, text.csv_fields, lines) == list(
        map(parse_strict_csv, lines)
    )


def test_very_long_quoted_fields_are_not_truncated(spark):
    field = 'a "b", ' * 50_000
    line = '1,"' + field.replace('"', '""') + '"' + ",x" * 20_000
    assert evaluate_expression(spark, text.csv_fields, [line]) == [
        ["1", field, *["x"] * 20_000]
    ]


def test_sales_lines_are_parsed_or_quarantined(spark, store):
    lines = [
        HEADER,
        '1,"2.5", a ,"x, ""y""",NA',
        '+2,,None,"NA",1e3',
        "",
        "3;1;a;b;2",
        '4,1,a"b,c,2',
        "5,1,a,b,2,",
        HEADER,
        "NA,big,a,b,2",
        "6,big,a,b,dear",
        "7,1,a,b, 2",
    ]
    lines_df = create_lines_df(spark, lines).union(
        create_lines_df(spark, [HEADER], file_no=1)
    )
    sales_df = sales_csv.load(lines_df, store, LAYOUT)
    assert_same_rows(
        sales_df.select(*LAYOUT.columns),
        [(1, 2.5, " a ", 'x, "y"', None), (2, None, "None", None, 1e3)],
    )
    expected_errors = [("shape", None, None)] * 4
    expected_errors += [("id", "id", "Id"), ("id", "id", "NA")]
    expected_errors += [("number", "area", "big"), ("number", "price", " 2")]
    assert_same_rows(
        store.read("quarantine").select(
            "line_text", "reason", "bad_column", "bad_text"
        ),
        [(line, *error) for line, error in zip(lines[3:], expected_errors)],
    )
    assert_same_rows(store.read("line_counts"), [("file-0", 2, 8), ("file-1", 0, 0)])


def test_layout_rejects_missing_and_reserved_columns():
    with pytest.raises(ValueError, match="lacks these columns: price"):
        sales_csv.Layout(LAYOUT.columns[:-1], LAYOUT.roles)
    with pytest.raises(ValueError, match="use others: reason"):
        sales_csv.Layout((*LAYOUT.columns, "Reason"), LAYOUT.roles)


def test_each_sales_line_is_split_once(spark, store):
    lines_df = store.write("lines", create_lines_df(spark, [HEADER]))
    assert (
        plan_of(sales_csv.scan(lines_df, LAYOUT).filter("price > 0")).count("split(")
        == 1
    )


def test_schema_is_inferred_from_all_values(spark):
    lines = [
        "a,b,c,d",
        "1,1,1,NA",
        "2,2.5,x,",
        "a,b,c,d",
        "cut",
        ",99999999999999999999,3,nan",
    ]
    lines_df = create_lines_df(spark, lines).union(
        create_lines_df(spark, ["A,B,C,D"] * 2, file_no=1)
    )
    assert_same_rows(
        sales_csv.infer_schema(lines_df),
        [
            (0, "a", 1, 2, 0, 0, "bigint"),
            (1, "b", 0, 1, 2, 0, "double"),
            (2, "c", 0, 2, 0, 1, "string"),
            (3, "d", 3, 0, 0, 0, "double"),
        ],
    )
    assert_same_rows(
        sales_csv.scan_inferred(lines_df),
        [(1, 1, 1.0, "1", None), (2, 2, 2.5, "x", None), (5, None, 1e20, "3", None)],
    )


def test_lines_are_numbered_across_file_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": 2000})
    lines = ["" if i % 50 == 7 else f"line {i}" for i in range(1000)]
    (tmp_path / "b.txt").write_text("\n".join(lines) + "\n")
    (tmp_path / "a.txt.gz").write_bytes(gzip.compress(b"first\r\nsecond"))
    rows = sorted(read_lines(spark, str(tmp_path)).collect())
    assert [(row.line_no, row.line_text) for row in rows] == [
        *enumerate(["first", "second"]),
        *enumerate(lines),
    ]
    assert len({row.line_id for row in rows}) == 1002


def test_line_numbering_does_not_copy_or_shuffle_text(
    spark, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr("ridgebeam.runtime.BROADCAST_ROWS", 0)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    for name in "ab":
        (tmp_path / name).write_text("\n".join(f"{name}{i}" for i in range(30)))
    dir_df, file_df = read_lines_per_path(spark, str(tmp_path), str(tmp_path / "b"))
    assert "FileScan text" in plan_of(dir_df) and not re.search(
        "Exchange|Join", plan_of(dir_df)
    )
    assert_same_rows(
        dir_df.filter("line_no = 22").select("line_text"), [("a22",), ("b22",)]
    )
    assert dir_df.filter("line_text = 'b9'").first().line_no == 9
    assert dir_df.union(file_df).select("line_id").distinct().count() == 90
