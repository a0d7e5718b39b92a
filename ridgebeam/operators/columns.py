"""Select, cast, fill, rename and unpivot columns. Only name deduplication needs a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ridgebeam.functions import sql, text, values
from ridgebeam.roles import Roles, require_columns
from ridgebeam.runtime import create_small_dataframe


def select_by_role(df: DataFrame, roles: Roles) -> DataFrame:
    """Select only the key, feature and label columns, in that order."""
    columns = [roles.key, *roles.features, roles.label]
    require_columns(df, columns)
    return df.selectExpr(*map(sql.quoted, columns))


def cast_by_role(df: DataFrame, roles: Roles) -> DataFrame:
    """Cast numeric features and the label to double, and all other non-key columns to string."""
    type_by_role = {
        "numeric": "double",
        "label": "double",
        "categorical": "string",
        "ignored": "string",
    }
    return replace_columns(
        df,
        {
            name: f"CAST({sql.quoted(name)} AS {type_by_role[roles.role_of(name)]})"
            for name in df.columns
            if name != roles.key
        },
    )


def fill_missing(df: DataFrame, roles: Roles) -> DataFrame:
    """Impute features for model input: non-finite numbers as 0 and null categories as 'unknown'."""
    numeric_exprs = {
        name: values.finite_or_zero(sql.quoted(name)) for name in roles.numeric
    }
    categorical_exprs = {
        name: values.level(sql.quoted(name)) for name in roles.categorical
    }
    return replace_columns(df, numeric_exprs | categorical_exprs)


def replace_non_finite(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace null and NaN with 0. Clamp infinities to the double range so they stay extreme."""
    return replace_columns(
        df, {name: values.clamp_to_finite(sql.quoted(name)) for name in columns}
    )


def filter_labelled(df: DataFrame, label_col: str) -> DataFrame:
    """Keep only the rows with a finite label."""
    return df.filter(values.is_finite(sql.quoted(label_col)))


def replace_columns(df: DataFrame, expressions: dict[str, str]) -> DataFrame:
    """Replace columns with SQL expressions, preserving column order."""
    require_columns(df, expressions)
    select_exprs = (
        (
            f"{expressions[name]} AS {sql.quoted(name)}"
            if name in expressions
            else sql.quoted(name)
        )
        for name in df.columns
    )
    return df.selectExpr(*select_exprs)


def with_unique_names(names_df: DataFrame) -> DataFrame:
    """Add ``clean_name`` and ``unique_name`` to a DataFrame of ``slot`` and ``raw_name``.

    When sanitised names collide (case-insensitively, as in Spark), all but the lowest slot get
    their slot as a suffix. The separator has more '#' characters than any name contains, so the
    suffix cannot cause a new collision.
    """
    sanitised_df = names_df.withColumn(
        "clean_name", expr(text.sanitize_feature_name("raw_name"))
    )
    max_hash_count = (
        sanitised_df.selectExpr("max(regexp_count(clean_name, '#'))").first()[0] or 0
    )
    is_first = "slot = min(slot) OVER (PARTITION BY lower(clean_name))"
    suffixed_expr = (
        f"concat(clean_name, repeat('#', {max_hash_count + 1}), CAST(slot AS string))"
    )
    return sanitised_df.withColumn(
        "unique_name", expr(f"IF({is_first}, clean_name, {suffixed_expr})")
    )


def clean_column_names(df: DataFrame) -> DataFrame:
    """Rename all columns to sanitised, unique names."""
    names_df = create_small_dataframe(
        df.sparkSession, enumerate(df.columns), "slot int, raw_name string"
    )
    return df.toDF(
        *(row.unique_name for row in sorted(with_unique_names(names_df).collect()))
    )


def unpivot(
    df: DataFrame, value_exprs: Sequence[str], value_type: str, *id_cols: str
) -> DataFrame:
    """Unpivot expressions into rows of ``id_cols``, a zero-based ``column_no`` and ``cell``."""
    # Build the array first so that the generator runs on a narrow projection. A non-outer generator
    # would make Spark build each array a second time to check its size.
    generator = "posexplode_outer" if value_exprs else "posexplode"
    array_df = df.selectExpr(
        *id_cols, f"{sql.array(value_exprs, value_type)} AS _cells"
    )
    return array_df.selectExpr(*id_cols, f"{generator}(_cells) AS (column_no, cell)")


def unpivot_numeric(df: DataFrame, roles: Roles, *id_cols: str) -> DataFrame:
    """Unpivot numeric columns to ``column_no`` and ``value``, filling non-finite values with 0."""
    numeric_exprs = [f"double({sql.quoted(name)})" for name in roles.numeric]
    unpivoted_df = unpivot(df, numeric_exprs, "double", *id_cols)
    return unpivoted_df.selectExpr(
        *id_cols, "column_no", f"{values.finite_or_zero('cell')} AS value"
    )


def unpivot_categorical(df: DataFrame, roles: Roles, *id_cols: str) -> DataFrame:
    """Unpivot categorical columns to ``column_no`` (index among all features) and ``category``."""
    categorical_exprs = [f"string({sql.quoted(name)})" for name in roles.categorical]
    return unpivot(df, categorical_exprs, "string", *id_cols).selectExpr(
        *id_cols,
        f"column_no + {len(roles.numeric)} AS column_no",
        f"{values.level('cell')} AS category",
    )
