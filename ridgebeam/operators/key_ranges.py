"""Look up a batch of keys in a large table, using range predicate pushdown to skip data."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ridgebeam.functions import sql
from ridgebeam.operators.ranking import Extent, compute_extent
from ridgebeam.runtime import broadcast_if_small

MAX_RANGES = 64
_BUCKETS = 4096


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, max_ranges: int = MAX_RANGES
) -> DataFrame:
    """Semi-join ``df`` with ``keys_df``, whose first column must be an integer.

    That column is covered by at most ``max_ranges`` range predicates, which exclude its widest gaps
    and are pushed down to the scan. On files sorted by it, a few late-arriving keys read only a few
    pages instead of the full history. Small key sets are broadcast to avoid shuffling ``df``. Null
    keys never match.
    """
    keys_df, leading_col = keys_df.dropna().distinct(), sql.quoted(keys_df.columns[0])
    extent = compute_extent(keys_df, leading_col)
    ranges = (
        _compute_covering_ranges(keys_df, leading_col, extent, max_ranges)
        if extent.count
        else []
    )
    range_predicate = " OR ".join(
        f"{leading_col} >= {low}L AND {leading_col} <= {high}L" for low, high in ranges
    )
    lookup_df = broadcast_if_small(keys_df, extent.count)
    return df.filter(range_predicate or "false").join(
        lookup_df, keys_df.columns, "semi"
    )


def _compute_covering_ranges(
    keys_df: DataFrame, key_col: str, extent: Extent, max_ranges: int
) -> list[tuple[int, int]]:
    bucket_width = (extent.high - extent.low) // _BUCKETS + 1
    buckets_df = keys_df.groupBy(expr(f"{key_col} div {bucket_width}L")).agg(
        F.min(key_col), F.max(key_col)
    )
    _, min_keys, max_keys = zip(*sorted(buckets_df.collect()))
    gaps = {
        idx: min_keys[idx] - max_keys[idx - 1] - 1 for idx in range(1, len(min_keys))
    }
    split_candidates = [idx for idx, gap in gaps.items() if gap >= bucket_width]
    split_points = sorted(
        sorted(split_candidates, key=gaps.get, reverse=True)[: max_ranges - 1]
    )
    return [
        (min_keys[start], max_keys[end - 1])
        for start, end in pairwise([0, *split_points, len(min_keys)])
    ]
