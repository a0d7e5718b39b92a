"""Raw CSV ingestion: validation against a declared layout, and schema inference."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgebeam.functions import sql, text
from ridgebeam.housing import HOME_COLUMNS, HOMES
from ridgebeam.roles import Roles
from ridgebeam.runtime import create_small_dataframe
from ridgebeam.sources.lines import (
    Header,
    accepted,
    get_data_lines,
    detect_header,
    quarantine_invalid_lines,
    with_fields,
)
from ridgebeam.sources.store import Store

# Tokens parsed as null (exact match). "None" is a valid category, e.g. "no veneer".
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")
ERROR_DETAIL_COLUMNS = ("bad_column", "bad_text")
_LINE_COLUMNS = {
    *("line_id", "file_name", "line_no", "line_text", "landed_at"),
    *("reason", *ERROR_DETAIL_COLUMNS),
}
_FIELDS_SCHEMA = "field_no int, header_name string"
_MISSING_TOKENS_SQL = f"({', '.join(map(sql.text, MISSING_TOKENS))})"


@dataclass(frozen=True)
class Layout:
    """A file's ordered column names and their roles. Fields match by position, not header name."""

    columns: tuple[str, ...]
    roles: Roles

    def __post_init__(self) -> None:
        required = {self.roles.key, *self.roles.features, self.roles.label}
        if missing := sorted(required - set(self.columns)):
            raise ValueError(f"the layout lacks these columns: {', '.join(missing)}")
        if reserved := sorted(_LINE_COLUMNS & {name.lower() for name in self.columns}):
            raise ValueError(
                f"these names describe lines, so use others: {', '.join(reserved)}"
            )

    @property
    def numbers(self) -> list[str]:
        return [
            name
            for name in self.columns
            if self.roles.role_of(name) in ("numeric", "label")
        ]


SALES_LAYOUT = Layout(HOME_COLUMNS, HOMES)


def parse(lines: DataFrame, layout: Layout = SALES_LAYOUT) -> DataFrame:
    """Parse data lines into typed columns, or set ``reason``, ``bad_column`` and ``bad_text``.

    The key is cast to bigint, and numeric features and the label to double; other fields stay raw
    strings. ``reason`` is the first failed check: 'shape' (quoting or field count), 'id' or 'number'.
    """
    input_columns = [sql.quoted(name) for name in lines.columns]
    strings_expr = (
        f"transform(_fields, field -> IF(field IN {_MISSING_TOKENS_SQL}, NULL, field))"
    )
    validated_df = _with_validation_columns(
        lines.filter("line_no > 0"), layout
    ).selectExpr(
        *input_columns,
        """CASE WHEN _fields IS NULL THEN 'shape' WHEN _key IS NULL THEN 'id'
            WHEN _bad IS NOT NULL THEN 'number' END AS reason""",
        f"IF(_fields IS NULL, NULL, {sql.name_at(layout.columns, '_bad')}) AS bad_column",
        "_fields[_bad] AS bad_text",
        "IF(_bad IS NULL, _key, NULL) AS _key",
        "IF(_bad IS NULL, _numbers, NULL) AS _numbers",
        f"IF(_bad IS NULL, {strings_expr}, NULL) AS _texts",
    )
    column_exprs = {name: f"_texts[{idx}]" for idx, name in enumerate(layout.columns)}
    column_exprs |= {
        name: f"_numbers[{idx}]" for idx, name in enumerate(layout.numbers)
    }
    column_exprs[layout.roles.key] = "_key"
    typed_columns = (
        f"{expr} AS {sql.quoted(name)}" for name, expr in column_exprs.items()
    )
    return validated_df.selectExpr(
        *input_columns, "reason", *ERROR_DETAIL_COLUMNS, *typed_columns
    )


def _with_validation_columns(lines: DataFrame, layout: Layout) -> DataFrame:
    """Add ``_fields``, ``_key``, ``_numbers`` and ``_bad``, the index of the first invalid field."""
    key_idx = layout.columns.index(layout.roles.key)
    numeric_indices = sql.array(
        (str(layout.columns.index(name)) for name in layout.numbers), "int"
    )
    numbers_expr = (
        f"transform({numeric_indices}, place -> {text.number('_fields[place]')})"
    )
    is_invalid = f"_numbers[no] IS NULL AND _fields[place] NOT IN {_MISSING_TOKENS_SQL}"
    first_invalid_idx = (
        f"get(filter({numeric_indices}, (place, no) -> {is_invalid}), 0)"
    )
    return (
        with_fields(lines, len(layout.columns))
        .withColumn("_key", F.expr(text.integer(f"_fields[{key_idx}]")))
        .withColumn("_numbers", F.expr(sql.evaluate_once(numbers_expr)))
        .withColumn("_bad", F.expr(f"IF(_key IS NULL, {key_idx}, {first_invalid_idx})"))
    )


def scan(lines: DataFrame, layout: Layout = SALES_LAYOUT) -> DataFrame:
    """Return the valid lines as typed rows. Use :func:`load` to also quarantine invalid lines."""
    return accepted(parse(lines, layout), *ERROR_DETAIL_COLUMNS)


def load(lines: DataFrame, store: Store, layout: Layout = SALES_LAYOUT) -> DataFrame:
    """Parse, store and return the valid lines. Also writes 'quarantine' and, last, 'line_counts'."""
    sales = quarantine_invalid_lines(parse(lines, layout), store, *ERROR_DETAIL_COLUMNS)
    _write_line_counts(lines, store)
    return sales


def validate(
    lines: DataFrame, store: Store, layout: Layout = SALES_LAYOUT
) -> DataFrame:
    """Write 'quarantine' and 'line_counts' without storing sales; return the quarantined lines."""
    quarantine_invalid_lines(
        parse(lines, layout).drop(*layout.columns), store, *ERROR_DETAIL_COLUMNS
    )
    _write_line_counts(lines, store)
    return store.read("quarantine")


def read_loaded(store: Store) -> DataFrame | None:
    """Return the stored output of :func:`load`, or ``None`` if no load has completed."""
    return (
        accepted(store.read("parsed"), *ERROR_DETAIL_COLUMNS)
        if store.has("line_counts")
        else None
    )


def _write_line_counts(lines: DataFrame, store: Store) -> None:
    validation_results = store.read("parsed").selectExpr(
        "file_name", "reason IS NULL AS accepted"
    )
    # Include header rows so that files with no data lines appear with zero counts.
    headers = lines.filter("line_no = 0").select("file_name")
    counts = (
        validation_results.unionByName(headers, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.expr("count_if(accepted) AS accepted_count"),
            F.expr("count_if(NOT accepted) AS rejected_count"),
        )
    )
    store.write("line_counts", counts)


def infer_schema(lines: DataFrame) -> DataFrame:
    """Count each field's values by type across all files and infer its narrowest data type."""
    header = detect_header(lines)
    type_code_expr = f"""CASE WHEN field IN {_MISSING_TOKENS_SQL} THEN 0
        WHEN {text.integer("field")} IS NOT NULL THEN 1
        WHEN {text.number("field")} IS NOT NULL THEN 2 ELSE 3 END"""
    count_columns = ("missing_count", "integer_count", "decimal_count", "text_count")
    counts = (
        _split_data_lines(header, lines)
        .selectExpr("posexplode(_fields) AS (field_no, field)")
        .selectExpr("field_no", f"{type_code_expr} AS kind")
        .groupBy("field_no")
        .agg(
            *(
                F.expr(f"count_if(kind = {code}) AS {name}")
                for code, name in enumerate(count_columns)
            )
        )
    )
    inferred_type_expr = """CASE WHEN text_count > 0 THEN 'string'
        WHEN integer_count > 0 AND decimal_count = 0 THEN 'bigint' ELSE 'double' END"""
    return (
        create_small_dataframe(
            lines.sparkSession, enumerate(header.fields), _FIELDS_SCHEMA
        )
        .join(counts, "field_no", "left")
        .fillna(0, list(count_columns))
        .withColumn("inferred_type", F.expr(inferred_type_expr))
    )


def scan_inferred(lines: DataFrame) -> DataFrame:
    """Parse files of unknown layout into ``line_id`` and the header's columns, with inferred types."""
    columns = []
    for field in sorted(infer_schema(lines).collect()):
        raw_value = f"_fields[{field.field_no}]"
        name = sql.quoted(field.header_name or f"_c{field.field_no}")
        value_or_null = f"IF({raw_value} IN {_MISSING_TOKENS_SQL}, NULL, {raw_value})"
        columns.append(f"CAST({value_or_null} AS {field.inferred_type}) AS {name}")
    return _split_data_lines(detect_header(lines), lines).selectExpr(
        "line_id", *columns
    )


def _split_data_lines(header: Header, lines: DataFrame) -> DataFrame:
    """Split data lines into ``_fields``, dropping repeated headers and field count mismatches."""
    data_lines = get_data_lines(lines, header).filter("NOT repeats_header")
    return with_fields(data_lines, len(header.fields)).filter("_fields IS NOT NULL")
