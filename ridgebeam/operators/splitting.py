"""Holdout splits and folds that depend only on keys, never on row order or partitioning.

Exact-size splits first find the cutoff values by counting. Assigning rows is then a projection,
so the table itself is never shuffled or sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ridgebeam.functions import sql
from ridgebeam.operators.ranking import (
    compute_extent,
    values_at_ranks,
    with_row_numbers,
)

TEST_FRACTION = 0.2
SEED = 42
N_FOLDS = 3
IS_TRAIN = "split_name = 'train'"
IS_TEST = "split_name = 'test'"
_STABLE_BUCKETS = 10_000


@dataclass(frozen=True)
class Validation:
    """Settings for a job's train/test split and cross-validation folds."""

    test_share: float = TEST_FRACTION
    seed: int = SEED
    n_folds: int = N_FOLDS

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1 or self.n_folds < 2:
            raise ValueError(
                "test_share must lie between 0 and 1, and n_folds be at least 2"
            )

    def split(self, df: DataFrame, key: str) -> DataFrame:
        return exact_split(df, key, self.test_share, self.seed)

    def folds(self, df: DataFrame, key: str) -> DataFrame:
        return assign_random_folds(df, key, self.n_folds, self.seed)


def exact_split(
    df: DataFrame, key: str, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split_name``, assigning exactly ``test_share`` of the rows (rounded up) to 'test'."""
    if not 0 < test_share < 1:
        raise ValueError("test_share must lie strictly between 0 and 1")
    key_hash = _seeded_hash_expr(df, key, "split", seed)
    extent = compute_extent(df, key_hash)
    n_test = ceil(extent.count * Fraction(str(test_share)))
    [cutoff] = values_at_ranks(df, key_hash, [n_test], extent)
    return df.withColumn(
        "split_name", F.expr(f"IF({key_hash} <= {cutoff or 0}L, 'test', 'train')")
    )


def stable_split(
    df: DataFrame, key: str, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a hash-based ``bucket_no`` and ``split_name`` that stay the same as the table grows."""
    digest = f"md5(concat('{seed}:', CAST({sql.quoted(key)} AS string)))"
    bucket_expr = (
        f"CAST(conv(substr({digest}, 1, 8), 16, 10) AS bigint) % {_STABLE_BUCKETS}"
    )
    split_expr = (
        f"IF(bucket_no < {round(test_share * _STABLE_BUCKETS)}, 'test', 'train')"
    )
    return df.withColumn("bucket_no", F.expr(bucket_expr).cast("int")).withColumn(
        "split_name", F.expr(split_expr)
    )


def assign_consecutive_folds(df: DataFrame, key: str, n_folds: int) -> DataFrame:
    """Add ``fold_no`` for contiguous folds of near-equal size in key order, larger folds first."""
    return _assign_folds(df, _integer_key_expr(df, key), n_folds)


def assign_random_folds(
    df: DataFrame, key: str, n_folds: int, seed: int = SEED
) -> DataFrame:
    """Add ``fold_no`` for near-equal random folds, independent of any split with the same seed."""
    return _assign_folds(df, _seeded_hash_expr(df, key, "folds", seed), n_folds)


def assign_folds_with_row_numbers(df: DataFrame, key: str, n_folds: int) -> DataFrame:
    """Like :func:`assign_consecutive_folds`, but also add ``row_no``, which requires a sort."""
    numbered_df, n_rows = with_row_numbers(df, [key], "row_no")
    cutoffs = [
        f"{boundary - 1}L" for boundary in _compute_fold_boundaries(n_rows, n_folds)
    ]
    return numbered_df.withColumn(
        "fold_no", F.expr(_bucket_index_expr("row_no", cutoffs))
    )


def assign_quantile_bins(
    df: DataFrame, input_col: str, n_bins: int, output_col: str
) -> DataFrame:
    """Add a 0-based bin index for a finite column: the count of exact quantile cutoffs exceeded."""
    expr = f"CAST({sql.quoted(input_col)} AS double)"
    extent = compute_extent(df, expr)
    ranks = [ceil(Fraction(extent.count * i, n_bins)) for i in range(1, n_bins)]
    cutoffs = [
        sql.double(cutoff or 0) for cutoff in values_at_ranks(df, expr, ranks, extent)
    ]
    return df.withColumn(output_col, F.expr(_bucket_index_expr(expr, cutoffs)))


def _assign_folds(df: DataFrame, order_expr: str, n_folds: int) -> DataFrame:
    extent = compute_extent(df, order_expr)
    boundaries = values_at_ranks(
        df, order_expr, _compute_fold_boundaries(extent.count, n_folds), extent
    )
    cutoffs = [f"{boundary or 0}L" for boundary in boundaries]
    return df.withColumn("fold_no", F.expr(_bucket_index_expr(order_expr, cutoffs)))


def _compute_fold_boundaries(n_rows: int, n_folds: int) -> list[int]:
    """Return the rank of the last row in each fold, excluding the final fold."""
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    fold_size, remainder = divmod(n_rows, n_folds)
    return list(
        accumulate(fold_size + (fold < remainder) for fold in range(n_folds - 1))
    )


def _bucket_index_expr(expr: str, cutoffs: Sequence[str]) -> str:
    return " + ".join(f"CAST({expr} > {cutoff} AS int)" for cutoff in cutoffs)


def _integer_key_expr(df: DataFrame, key: str) -> str:
    if not isinstance(df.schema[key].dataType, IntegralType):
        raise TypeError(
            f"exact splits need a unique integer key, but {key} is no integer"
        )
    return f"CAST({sql.quoted(key)} AS bigint)"


def _seeded_hash_expr(df: DataFrame, key: str, salt: str, seed: int) -> str:
    """Build a seeded, collision-free key hash: xxHash64 is one-to-one on a 64-bit integer."""
    return f"xxhash64('{salt}:{seed}', {_integer_key_expr(df, key)})"
