"""Column profiling. Each report scans its columns once and shuffles only partial aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, hll_sketch_estimate, hll_union_agg

from ridgebeam.functions import sql, values
from ridgebeam.operators.columns import unpivot_numeric
from ridgebeam.operators.encoding import Encoder, count_levels
from ridgebeam.roles import Roles
from ridgebeam.runtime import broadcast_if_small, checkpoint, create_small_dataframe

# 2**14 HLL registers give a standard error of 0.8 percent, and exact counts at low cardinality.
_SKETCH_BITS = 14
_SKETCH_MERGE_GROUPS = 256


def missing_profile(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Count null or NaN values per column, overall or per group. Supports streaming input."""
    columns = df.columns if columns is None else columns
    dtypes = dict(df.dtypes)
    counts = (
        f"count_if({values.is_missing(sql.quoted(name), dtypes[name])})"
        for name in columns
    )
    return (
        df.groupBy(*by)
        .agg(
            count("*").alias("row_count"),
            expr(sql.array(counts, "bigint")).alias("missing"),
        )
        .selectExpr(
            *by, "row_count", "posexplode(missing) AS (column_no, missing_count)"
        )
        .selectExpr(
            *by,
            f"{sql.name_at(columns, 'column_no')} AS column_name",
            "row_count",
            "missing_count",
            "missing_count > 0 AS has_missing",
        )
    )


def shape_profile(df: DataFrame, roles: Roles) -> DataFrame:
    """Return each column's position, data type, role and number of encoded features."""
    schema_df = create_small_dataframe(
        df.sparkSession,
        [
            (name, i, dtype, roles.role_of(name))
            for i, (name, dtype) in enumerate(df.dtypes)
        ],
        "column_name string, column_no int, data_type string, column_role string",
    )
    level_counts = (
        count_levels(df, roles)
        .groupBy(expr(sql.name_at(roles.features, "column_no")).alias("column_name"))
        .agg(count("*").alias("n_levels"))
    )
    return schema_df.join(level_counts, "column_name", "left").selectExpr(
        *schema_df.columns,
        f"{df.count()}L AS row_count",
        "coalesce(n_levels, CAST(column_role = 'numeric' AS bigint)) AS encoded_width",
    )


def approx_level_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact non-missing count and approximate distinct count.

    Sketches are merged in two stages, so no task receives one from every input partition.
    """
    hash_exprs, agg_exprs = [], []
    for i, (name, dtype) in enumerate(df.dtypes):
        is_missing = values.is_missing(sql.quoted(name), dtype)
        # Hash the values first: HLL sketches support few types and ignore empty strings.
        hash_exprs.append(
            f"IF({is_missing}, NULL, xxhash64({sql.quoted(name)})) AS hash{i}"
        )
        sketch = f"hll_sketch_agg(hash{i}, {_SKETCH_BITS})"
        agg_exprs.append(f"struct({sql.text(name)}, count(hash{i}), {sketch})")
    struct_type = "struct<column_name: string, present: bigint, sketch: binary>"
    counts = (
        df.selectExpr(
            f"spark_partition_id() % {_SKETCH_MERGE_GROUPS} AS merge_group", *hash_exprs
        )
        .groupBy("merge_group")
        .agg(expr(sql.array(agg_exprs, struct_type)).alias("cells"))
        .selectExpr("inline(cells)")
        .groupBy("column_name")
        .agg(
            F.sum("present").alias("present_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )
    names_df = create_small_dataframe(
        df.sparkSession, zip(df.columns), "column_name string"
    )
    return names_df.join(counts, "column_name", "left").fillna(0)


def encoder_coverage(df: DataFrame, encoder: Encoder) -> DataFrame:
    """Count rows outside the encoder's range or with an unseen level, per feature column."""
    roles = encoder.roles
    source_col = expr(sql.name_at(roles.features, "column_no")).alias("source_column")
    lower_bounds, upper_bounds = (
        sql.array(
            (sql.double(bounds[i]) for bounds in encoder.ranges.values()), "double"
        )
        for i in (0, 1)
    )
    numeric_stats = (
        unpivot_numeric(df, roles)
        .groupBy("column_no")
        .agg(
            count("*").alias("n_rows"),
            expr(f"count_if(value < {lower_bounds}[column_no]) AS below_count"),
            expr(f"count_if(value > {upper_bounds}[column_no]) AS above_count"),
        )
        .select(source_col, "n_rows", "below_count", "above_count")
    )
    vocabulary = encoder.feature_map.select("source_column", "category", "slot")
    categorical_stats = (
        count_levels(df, roles)
        .select(source_col, "category", "row_count")
        .join(
            broadcast_if_small(vocabulary, encoder.width),
            ["source_column", "category"],
            "left",
        )
        .groupBy("source_column")
        .agg(
            F.sum("row_count").alias("n_rows"),
            expr("sum(row_count) FILTER (WHERE slot IS NULL) AS unseen_count"),
            expr(
                "min_by(category, (-row_count, category)) FILTER (WHERE slot IS NULL) AS top_unseen"
            ),
        )
    )
    names_df = create_small_dataframe(
        df.sparkSession, zip(roles.features), "source_column string"
    )
    coverage_df = numeric_stats.unionByName(categorical_stats, allowMissingColumns=True)
    return names_df.join(coverage_df, "source_column", "left").fillna(0)


def profile_slots(vectors: DataFrame, width: int, by: str) -> DataFrame:
    """Compute sparse vector statistics per group and slot, treating absent entries as 0."""
    # Append a sentinel entry in slot -1 to every row, so the same aggregation also counts rows.
    entries = "arrays_zip(array_append(slots, -1), array_append(feature_values, 0D))"
    slot_stats = (
        vectors.selectExpr(by, f"inline({entries}) AS (slot, value)")
        .groupBy(by, "slot")
        .agg(
            count("*").alias("non_zero"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("value").alias("total"),
        )
    )
    slot_stats = checkpoint(slot_stats)
    all_slots = slot_stats.filter("slot = -1").selectExpr(
        by, "non_zero AS n_rows", f"explode(sequence(0, {width - 1})) AS slot"
    )
    return (
        all_slots.join(slot_stats, [by, "slot"], "left")
        .fillna(0, ["non_zero", "total"])
        .selectExpr(
            by,
            "slot",
            "n_rows",
            "non_zero",
            "IF(non_zero < n_rows, least(low, 0D), low) AS min_value",
            "IF(non_zero < n_rows, greatest(high, 0D), high) AS max_value",
            "total / n_rows AS mean_value",
        )
    )
