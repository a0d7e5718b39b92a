"""Reshape sparse vectors stored as the parallel arrays ``slots`` and ``feature_values``."""

from __future__ import annotations

from collections.abc import Iterable
from math import ceil

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from ridgebeam.functions import sql
from ridgebeam.runtime import broadcast_if_small

_CELLS_PER_TASK = 2**26


def collect_dense_features(features: DataFrame) -> list[Row]:
    """Collect a feature table to the driver, sorted by ``slot``, for building dense outputs.

    The list's size depends only on the output's width, not on its row count.
    """
    return sorted(features.collect(), key=lambda feature: feature.slot)


def to_wide_format(
    vectors: DataFrame, features: DataFrame, key: str, label: str
) -> DataFrame:
    """Return the key, one column per slot named by its ``feature_name``, and the label.

    Downstream cost grows with the number of cells, including zeros, which input file sizes don't
    reflect. Large tables are therefore repartitioned to limit the number of cells per task.
    """
    feature_names = [
        feature.feature_name for feature in collect_dense_features(features)
    ]
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_cells = 0 if vectors.isStreaming else vectors.count() * len(feature_names)
    if n_cells > _CELLS_PER_TASK:
        n_partitions = ceil(n_cells / parallelism / _CELLS_PER_TASK) * parallelism
        vectors = vectors.repartition(
            n_partitions, sql.quoted(key), "slots", "feature_values"
        )
    zero_padding = "array_repeat(0D, slot - coalesce(get(slots, at - 1), -1) - 1)"
    padded_value = f"concat({zero_padding}, array(feature_values[at]))"
    dense = sql.evaluate_once(
        f"flatten(transform(slots, (slot, at) -> {padded_value}))"
    )
    slot_exprs = (
        f"coalesce(get(_dense, {slot}), 0D) AS _{slot}"
        for slot in range(len(feature_names))
    )
    return (
        vectors.selectExpr(sql.quoted(key), f"{dense} AS _dense", sql.quoted(label))
        .selectExpr(sql.quoted(key), *slot_exprs, sql.quoted(label))
        .toDF(key, *feature_names, label)
    )


def to_long_format(
    vectors: DataFrame, features: DataFrame, width: int, *keep: str
) -> DataFrame:
    """Return one row per non-zero entry, with ``slot``, ``feature_name`` and ``feature_value``."""
    entries = "inline(arrays_zip(slots, feature_values)) AS (slot, feature_value)"
    names_df = broadcast_if_small(features.select("slot", "feature_name"), width)
    return vectors.selectExpr(*keep, entries).join(names_df, "slot")


def keep_slots(vectors: DataFrame, slots: Iterable[int]) -> DataFrame:
    """Zero out all slots except the given ones, without renumbering them."""
    in_clause = f"IN ({', '.join(map(str, [-1, *slots]))})"
    return vectors.withColumns(
        {
            "feature_values": expr(
                f"filter(feature_values, (value, at) -> slots[at] {in_clause})"
            ),
            "slots": expr(f"filter(slots, slot -> slot {in_clause})"),
        }
    )
