"""Feature importances and tree inspection, from the ``model_features`` and ``model_nodes`` tables.

Functions accept any number of models. Each window partition holds only one model's used slots or
source columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from ridgebeam.functions import sql

# Importance types, defined as aggregates over a slot's split nodes. Null gains are imputed with the
# mean of the slot's non-null gains, or with 0 if there are none.
IMPORTANCE_TYPES = {
    "weight": "double(count(*))",
    "gain": "coalesce(avg(gain), 0D)",
    "cover": "avg(cover)",
    "total_gain": "coalesce(sum(gain) * try_divide(count(*), count(gain)), 0D)",
    "total_cover": "sum(cover)",
}
_SLOT_KEY = ["model_id", "slot"]


def compute_split_statistics(nodes_df: DataFrame) -> DataFrame:
    """Aggregate split nodes by model and slot, with one column per importance type."""
    grouped_splits = nodes_df.filter("slot IS NOT NULL").groupBy(*_SLOT_KEY)
    return grouped_splits.agg(
        *(F.expr(expr).alias(name) for name, expr in IMPORTANCE_TYPES.items())
    )


def compute_importance_by_type(
    features_df: DataFrame, nodes_df: DataFrame
) -> DataFrame:
    """Return the unnormalised ``score`` for each used slot and importance type (``kind``)."""
    stack_args = ", ".join(f"{sql.text(name)}, {name}" for name in IMPORTANCE_TYPES)
    stats_df = features_df.join(compute_split_statistics(nodes_df), _SLOT_KEY)
    return stats_df.selectExpr(
        *_SLOT_KEY,
        "feature_name",
        f"stack({len(IMPORTANCE_TYPES)}, {stack_args}) AS (kind, score)",
    )


def compute_gain_importance(features_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Add ``mean_gain`` and ``importance`` (gain normalised per model); 0 for unused features."""
    importance_expr = (
        "try_divide(gain, sum(gain) OVER (PARTITION BY model_id)) AS importance"
    )
    gains_df = compute_split_statistics(nodes_df).selectExpr(
        *_SLOT_KEY, "gain AS mean_gain", importance_expr
    )
    return features_df.join(gains_df, _SLOT_KEY, "left").fillna(
        0, ["mean_gain", "importance"]
    )


def select_important_features(features_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Keep features with mean gain at or above the model average, or all if it has no splits."""
    importance_df = compute_gain_importance(features_df, nodes_df)
    # Cap at the max, as floating-point error can push the average of equal values above them.
    thresholds_df = importance_df.groupBy("model_id").agg(
        F.expr("least(avg(mean_gain), max(mean_gain)) AS _bar")
    )
    return (
        importance_df.join(thresholds_df, "model_id")
        .filter("mean_gain >= _bar")
        .drop("_bar")
    )


def rank_source_columns(features_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Rank source columns within each model by their summed gain importance."""
    order_by = "round(importance, 9) DESC, source_column"
    return (
        compute_gain_importance(features_df, nodes_df)
        .groupBy("model_id", "source_column")
        .agg(
            count("*").cast("int").alias("n_slots"),
            F.sum("importance").alias("importance"),
        )
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY model_id ORDER BY {order_by}) AS rank_no",
        )
    )


def rank_by_split_count(
    features_df: DataFrame,
    nodes_df: DataFrame,
    ties: tuple[str, ...] = ("feature_name", "slot"),
) -> DataFrame:
    """Rank each model's used features by ``split_count``, with ``ties`` as tie-breaker columns."""
    counts_df = compute_split_statistics(nodes_df).selectExpr(
        *_SLOT_KEY, "bigint(weight) AS split_count"
    )
    rank_expr = f"row_number() OVER (PARTITION BY model_id ORDER BY split_count DESC, {', '.join(ties)})"
    return features_df.join(counts_df, _SLOT_KEY).withColumn(
        "rank_no", F.expr(rank_expr)
    )


def summarise_across_models(
    features_df: DataFrame, nodes_df: DataFrame, n_models: int
) -> DataFrame:
    """Summarise each source column's importance across models, using 0 where a model lacks it."""
    coverage_expr = f"(count(*) / {n_models})"
    variance_expr = f"{coverage_expr} * (var_pop(importance) + (1 - {coverage_expr}) * pow(avg(importance), 2))"
    return (
        rank_source_columns(features_df, nodes_df)
        .groupBy("source_column")
        .agg(
            F.expr(f"{n_models}L AS n_models"),
            F.expr("count_if(importance > 0) AS n_using"),
            F.expr(f"sum(importance) / {n_models} AS mean_importance"),
            F.expr(f"sqrt({variance_expr}) AS sd_importance"),
            F.max("importance").alias("max_importance"),
        )
    )


def with_feature_metadata(features_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Add ``source_column``, ``category`` and, for numeric splits, unscaled ``raw_threshold``."""
    scale_expr = "IF(max_value = min_value, 1D, max_value - min_value)"
    raw_threshold_expr = f"IF(category IS NULL, min_value + threshold * {scale_expr}, NULL) AS raw_threshold"
    joined_df = nodes_df.join(features_df, _SLOT_KEY, "left")
    return joined_df.selectExpr(
        *nodes_df.columns, "source_column", "category", raw_threshold_expr
    )


def with_paths(nodes_df: DataFrame) -> DataFrame:
    """Add ``parent_no``, ``depth`` and ``branch_path``, the 'L' and 'R' steps from the root.

    Depth and path are null for nodes that are unreachable from the root due to corrupt links.
    """
    parent_maps_df = (
        nodes_df.selectExpr(
            "model_id",
            "tree_no",
            "node_no AS parent_no",
            "stack(2, left_no, 'L', right_no, 'R') AS (node_no, step)",
        )
        .filter("node_no IS NOT NULL")
        .groupBy("model_id", "tree_no")
        .agg(
            F.expr("map_from_entries(collect_list((node_no, (parent_no, step)))) AS up")
        )
    )
    # The edge count bounds the path length; iterations after reaching the root are no-ops.
    step_expr = (
        "(up[walk.at].parent_no AS at, concat(up[walk.at].step, walk.path) AS path)"
    )
    traversal_expr = f"""aggregate(map_keys(up), (child AS at, '' AS path),
        (walk, unused) -> IF(walk.at > 0, {step_expr}, walk))"""
    paths_df = parent_maps_df.selectExpr(
        "model_id",
        "tree_no",
        f"""inline(transform(map_keys(up), child ->
            (child AS node_no, up[child].parent_no AS parent_no, {traversal_expr}.path AS branch_path)))""",
    )
    return (
        nodes_df.join(paths_df, ["model_id", "tree_no", "node_no"], "left")
        .withColumn("branch_path", F.expr("IF(node_no = 0, '', branch_path)"))
        .withColumn("depth", length("branch_path"))
    )
