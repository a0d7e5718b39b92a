"""Exact ranks and order statistics that never sort a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc_nulls_last,
    monotonically_increasing_id,
    row_number,
    struct,
)

from ridgebeam.functions import sql
from ridgebeam.runtime import BROADCAST_ROWS, checkpoint

BUCKETS = 4096
# monotonically_increasing_id() stores the row position in these low bits, below the partition ID.
_POSITION_BITS = 33
_MAX_UNRESOLVED_ROWS_EXPR = "max(IF(low < high, inside, 0))"


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_no``.

    Spark applies the limit in every map task before the shuffle (WindowGroupLimit, for limits
    up to 1,000), so a hot key shuffles only ``limit`` rows per task.
    """
    rank = row_number().over(
        Window.partitionBy(*map(sql.quoted, keys)).orderBy(*order_by)
    )
    return df.withColumn("rank_no", rank).filter(f"rank_no <= {limit}")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key by ``order_by``, nulls lowest. Tied rows must be identical."""
    newest_first = [desc_nulls_last(sql.quoted(name)) for name in order_by]
    return top_per_group(df, keys, newest_first, 1).drop("rank_no")


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add 0-based row numbers by a unique ordering; return the DataFrame and its row count.

    Rows are range-partitioned, sorted and numbered within partitions. Only partition sizes are
    collected. The checkpoint fixes the range boundaries, which could otherwise change on retry.
    """
    sorted_df = df.orderBy(*map(sql.quoted, order_by))
    indexed_df = checkpoint(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = (
        f"CAST(shiftright({sql.quoted(output_col)}, {_POSITION_BITS}) AS int)"
    )
    sizes = dict(indexed_df.groupBy(F.expr(partition_id)).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)),
    ]
    offset = f"{sql.array(map(str, offsets), 'bigint')}[{partition_id}]"
    position = f"({sql.quoted(output_col)} & {2**_POSITION_BITS - 1})"
    return (
        indexed_df.withColumn(output_col, F.expr(f"{offset} + {position}")),
        offsets[-1],
    )


@dataclass(frozen=True)
class Extent:
    """The count and inclusive bounds of a set of values."""

    count: int
    low: float | int | None
    high: float | int | None


def compute_extent(df: DataFrame, expr: str) -> Extent:
    return Extent(
        *df.selectExpr(f"count({expr})", f"min({expr})", f"max({expr})").first()
    )


def _build_bucket_columns(buckets: int) -> list[Column]:
    """Build order-preserving grouping columns that split ``low..high`` into about ``buckets`` bins.

    A range with few rows, or too narrow to split in double precision, is grouped by value instead.
    Halving before subtracting avoids overflow on very wide ranges.
    """
    half_span = "(high / 2 - low / 2)"
    should_split = f"(inside > {buckets} AND {half_span} > 0)"
    bucket = (
        f"IF({should_split}, floor((value / 2 - low / 2) / {half_span} * {buckets}), 0)"
    )
    return [
        F.expr(bucket).alias("part"),
        F.expr(f"IF({should_split}, low, value)").alias("point"),
    ]


def values_at_ranks(
    df: DataFrame,
    expr: str,
    ranks: Sequence[int],
    extent: Extent,
    buckets: int = BUCKETS,
) -> list[float | int]:
    """Return the exact values at 1-based ``ranks`` of a finite numeric expression with this extent.

    Each pass counts rows per bucket and narrows every rank's range to the bucket that contains it.
    Only bucket counts are shuffled and collected: a trillion uniformly distributed values take
    four passes.
    """
    values_df = df.selectExpr(f"{expr} AS value")
    to_literal = sql.double if isinstance(extent.low, float) else "{}L".format
    targets = [(rank, extent) for rank in ranks]
    while ranges := list({span for _, span in targets if span.low != span.high}):
        range_structs = ", ".join(
            f"({i} AS range_no, {span.count}L AS inside, "
            f"{to_literal(span.low)} AS low, {to_literal(span.high)} AS high)"
            for i, span in enumerate(ranges)
        )
        bucket_stats = (
            values_df.selectExpr("value", f"inline(array({range_structs}))")
            .filter("value >= low AND value <= high")
            .groupBy("range_no", *_build_bucket_columns(buckets))
            .agg(*_build_extent_aggregates())
            .drop("part", "point")
            .collect()
        )
        buckets_by_range = {span: [] for span in ranges}
        for range_no, *stats in sorted(bucket_stats, key=lambda row: row[2]):
            buckets_by_range[ranges[range_no]].append(Extent(*stats))
        targets = [
            _holder(rank, buckets_by_range.get(span, [span])) for rank, span in targets
        ]
    return [span.low for _, span in targets]


def _holder(rank: int, bucket_extents: Sequence[Extent]) -> tuple[int, Extent]:
    """Find the bucket that contains ``rank``; return the rank within it and its extent."""
    for extent in bucket_extents:
        if rank <= extent.count:
            return rank, extent
        rank -= extent.count
    raise ValueError("the rank exceeds the number of values; did the input change?")


def grouped_median(
    df: DataFrame,
    keys: Sequence[str],
    expr: str,
    output_col: str,
    extra_aggs: Mapping[str, str] | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Compute the exact median of a finite double per group; even counts average the middle two.

    Narrows ranges like :func:`values_at_ranks`, but keeps them in a DataFrame, since there may be
    many groups. A window processes at most about ``buckets`` counts per group, regardless of group
    size. ``df`` is scanned several times, so it should be materialised or cheap to recompute.
    ``extra_aggs`` maps aliases to additional aggregates, which are computed in the first pass.
    """
    key = struct(*map(sql.quoted, keys)).alias("_key")
    values_df = df.select(key, F.expr(expr).alias("value"))
    extras = struct(
        *(F.expr(agg).alias(alias) for alias, agg in (extra_aggs or {}).items())
    )
    groups = checkpoint(
        df.groupBy(key).agg(*_build_extent_aggregates(expr), extras.alias("extras"))
    )
    n_groups, n_rows, max_unresolved = groups.selectExpr(
        "count(*)", "sum(inside)", _MAX_UNRESOLVED_ROWS_EXPR
    ).first()

    def join_targets(targets: DataFrame) -> DataFrame:
        if 2 * n_groups <= BROADCAST_ROWS:
            return values_df.join(broadcast(targets), "_key")
        # Only a few groups can be this large. Broadcast their targets to avoid a skewed shuffle.
        hot_keys = broadcast(
            groups.filter(f"inside > {2 * n_rows // BROADCAST_ROWS}").select("_key")
        )
        skewed_df = values_df.join(
            broadcast(targets.join(hot_keys, "_key", "semi")), "_key"
        )
        return skewed_df.unionByName(
            values_df.join(hot_keys, "_key", "anti").join(targets, "_key")
        )

    median_ranks = (
        "posexplode(sequence((inside + 1) div 2, inside div 2 + 1)) AS (side, rank)"
    )
    targets = groups.selectExpr("_key", "inside", "low", "high", median_ranks)
    while n_groups and max_unresolved > buckets:
        targets = checkpoint(_narrow_ranges(join_targets(targets), buckets))
        [max_unresolved] = targets.selectExpr(_MAX_UNRESOLVED_ROWS_EXPR).first()
    resolved = _narrow_ranges(join_targets(targets), buckets)
    medians = resolved.groupBy("_key").agg(
        F.expr("min(low) / 2 + max(low) / 2").alias(output_col)
    )
    return groups.join(medians, "_key").select("_key.*", "extras.*", output_col)


def _narrow_ranges(values_with_targets: DataFrame, buckets: int) -> DataFrame:
    """Narrow each target's range to the bucket that contains its rank."""
    rank_offset = "sum(inside) OVER (PARTITION BY _key, side ORDER BY low) - inside"
    return (
        values_with_targets.filter("value >= low AND value <= high")
        .groupBy("_key", "side", "rank", *_build_bucket_columns(buckets))
        .agg(*_build_extent_aggregates())
        .selectExpr(
            "_key", "inside", "low", "high", "side", f"rank - ({rank_offset}) AS rank"
        )
        .filter("rank >= 1 AND rank <= inside")
    )


def _build_extent_aggregates(expr: str = "value") -> list[Column]:
    aggregates = "count(*) AS inside", f"min({expr}) AS low", f"max({expr}) AS high"
    return [F.expr(aggregate) for aggregate in aggregates]
