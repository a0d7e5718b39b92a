"""Training rows, binned and packed into blocks for vectorized processing."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.serializers import CPickleSerializer
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from ridgebeam.boosting.bins import MAX_BINS, Bins, pairs, compute_range_boundaries
from ridgebeam.boosting.bundles import MAX_CODES, Bundles, bundle_cells
from ridgebeam.boosting.growth import mark_run_starts
from ridgebeam.functions import values
from ridgebeam.operators.ranking import Extent
from ridgebeam.runtime import checkpoint, ship_library

BLOCK_ROWS = 2**15
_MIN_PARTITION_ROWS = 2**10
_MOST_PARTITION_ROWS = 2**19
# Approximate lower bound on the ratio of a row's size as a vector to its size in a block.
_VECTOR_WEIGHT = 4
# Batch size for packing rows. Keeps the intermediate arrays smaller than the block.
_SLICE_ROWS = 2**11
_PACKED_BLOCK_SCHEMA = "block binary, slots array<int>, feature_values array<double>, row_counts array<int>"


@dataclass(frozen=True)
class Block:
    """A batch of up to ``BLOCK_ROWS`` binned rows.

    Column ``i`` of ``cells`` holds the bin indices of row ``i``'s non-zero values, padded with
    ``len(bins)``. When all blocks share the same bins, ``bins`` is None and the cells are bundled
    if that saves enough space.
    """

    bins: Bins | None
    cells: np.ndarray | Bundles
    label: np.ndarray
    fold: np.ndarray
    key: np.ndarray


@dataclass(frozen=True)
class FoldLabelStats(Extent):
    """Count, range, population variance and smallest non-zero magnitude of one fold's labels."""

    variance: float
    finest: float | None


class TreeRouter:
    """Routes binned rows through trees whose nodes have ``slot``, ``threshold`` and ``left``."""

    def __init__(self, nodes: np.ndarray, bins: Bins) -> None:
        self._is_split = nodes["left"] >= 0
        split_idx = np.flatnonzero(self._is_split)
        threshold = nodes["threshold"][split_idx]
        self._first, self._span = np.zeros(
            (2, len(nodes)), np.min_scalar_type(len(bins))
        )
        self._first[split_idx], self._span[split_idx] = bins.beyond(
            nodes["slot"][split_idx], threshold
        )
        # Two entries per node: the child on the zero side of the threshold, then the other child.
        self._next = np.arange(len(nodes)).repeat(2)
        self._next[2 * split_idx] = nodes["left"][split_idx] + (threshold <= 0)
        self._next[2 * split_idx + 1] = nodes["left"][split_idx] + (threshold > 0)

    def descend(
        self, cells: np.ndarray | Bundles, start: int | np.ndarray
    ) -> np.ndarray:
        """Return the leaf each row reaches from ``start``. Bundled rows must share a start node."""
        if isinstance(cells, Bundles):
            return self._descend_by_code(cells, start)
        node_idx = start
        while self._is_split.take(node_idx).any():
            # Unsigned subtraction wraps, so one comparison tests both ends of the range.
            in_range = (cells - self._first.take(node_idx)).min(
                axis=0
            ) < self._span.take(node_idx)
            node_idx = self._next.take(2 * node_idx + in_range)
        return node_idx if np.ndim(node_idx) else np.full(cells.shape[1], node_idx)

    def _descend_by_code(self, bundles: Bundles, root: int) -> np.ndarray:
        """Route bundled rows, evaluating splits per code so each row reads one code per level."""
        codes = bundles.codes
        rows = np.arange(bundles.codes.shape[1])
        level, pos = np.array([root]), np.zeros_like(rows)
        while self._is_split.take(level).any():
            bundle, in_range = bundles.holding(self._first[level], self._span[level])
            level, inverse = np.unique(
                self._next.reshape(-1, 2)[level].ravel(), return_inverse=True
            )
            next_pos = np.where(in_range, inverse[1::2, None], inverse[::2, None])
            if len(bundle) == 1:
                pos = next_pos.take(codes[bundle[0]])
            else:
                pos = next_pos.take(
                    pos * MAX_CODES + codes.take((bundle * len(rows)).take(pos) + rows)
                )
        return level.take(pos)


class TrainingSet:
    """Examples with ``label``, ``slots`` and ``feature_values``, binned, cached and checkpointed.

    The optional ``fold_no`` column assigns rows to folds. The optional ``row_key`` column is the
    subsampling key; without it, identical rows are sampled together. With ``max_bins=None`` every
    distinct value is a split candidate: ``bins`` is None, and ``boundaries`` range-partitions the
    values across tasks.

    Labels are scanned first, followed by a single pass over the feature vectors. Vectors are packed
    on the fly and never stored, and rows per task are bounded regardless of input partitioning.

    Blocks are stored in an RDD because training runs hundreds of short per-partition NumPy passes,
    and a DataFrame would add planning and conversion overhead to each. Use as a context manager.
    """

    def __init__(self, examples: DataFrame, max_bins: int | None = MAX_BINS) -> None:
        self.spark = examples.sparkSession
        ship_library(self.spark)
        fold_expr = "fold_no" if "fold_no" in examples.columns else "0 AS fold_no"
        key_expr = (
            "row_key"
            if "row_key" in examples.columns
            else "label, slots, feature_values"
        )
        projected_df = examples.selectExpr(
            "double(label) AS label",
            fold_expr,
            f"xxhash64({key_expr}) AS row_key",
            "slots",
            "feature_values",
        )
        self.labels = _compute_fold_label_stats(projected_df)
        cores = self.spark.sparkContext.defaultParallelism
        active_cores = max(2, min(cores, ceil(self.count / _MIN_PARTITION_ROWS)))
        task_waves = self.count / cores / _MOST_PARTITION_ROWS
        n_tasks = ceil(task_waves) * cores
        # Repartition by row if there would be too few blocks to balance the load across cores.
        is_small = task_waves * _VECTOR_WEIGHT <= 1
        partitioned_df = (
            projected_df.repartition(active_cores)
            if is_small
            else projected_df.coalesce(n_tasks)
        )
        packed_df = checkpoint(
            partitioned_df.mapInArrow(_pack_batches, _PACKED_BLOCK_SCHEMA)
        )

        self.bins = None if max_bins is None else Bins.fit(packed_df, max_bins)
        self.boundaries = (
            compute_range_boundaries(packed_df, active_cores)
            if max_bins is None
            else None
        )
        # The broadcast takes 20 bytes per bin, so it scales with feature count, not row count.
        self.shared_bins = bins = self.spark.sparkContext.broadcast(self.bins)
        indexed_df = packed_df.select(
            "block", monotonically_increasing_id().alias("block_no")
        )
        balanced_df = (
            indexed_df
            if is_small
            else indexed_df.repartitionByRange(n_tasks, "block_no")
        )
        self.blocks: RDD[Block] = kept(
            balanced_df.rdd.map(lambda row: _bin_block(row.block, bins.value))
        )
        # Predictions are matched to rows by position, which recomputing the shuffle could change.
        self.blocks.checkpoint()
        self.blocks.count()

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.blocks.unpersist()
        self.shared_bins.unpersist()

    @property
    def count(self) -> int:
        return sum(stats.count for stats in self.labels.values())

    def folds_outside(self, holdout: int) -> list[FoldLabelStats]:
        """Return label statistics for the training folds, i.e. all except ``holdout``."""
        return [stats for fold, stats in self.labels.items() if fold != holdout]


def kept[T](rdd: RDD[T]) -> RDD[T]:
    """Persist a per-block RDD unbatched, so two such RDDs can be zipped without reserializing."""
    return rdd._reserialize(CPickleSerializer()).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )


def _compute_fold_label_stats(examples: DataFrame) -> dict[int, FoldLabelStats]:
    stats_expr = (
        "count(*), min(label), max(label), var_pop(label), min(nullif(abs(label), 0))"
    )
    folds = (
        examples.groupBy("fold_no")
        .agg(
            expr(f"count(*) - count_if({values.is_finite('label')})").alias("bad"),
            expr(f"struct({stats_expr})").alias("labels"),
        )
        .collect()
    )
    if n_invalid := sum(fold.bad for fold in folds):
        raise ValueError(f"labels must be finite, but {n_invalid} aren't")
    return {fold.fold_no: FoldLabelStats(*fold.labels) for fold in folds}


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches):
        # Pack unusually long rows separately, so that padding at most doubles a block's size.
        while chunk.num_rows:
            lengths = pc.list_value_length(chunk["slots"]).to_numpy()
            is_short = lengths <= 2 * lengths.mean()
            yield _pack_block(chunk if is_short.all() else chunk.filter(is_short))
            chunk = chunk.filter(~is_short)


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        table = pa.Table.from_batches([*buffer, batch])
        while table.num_rows >= BLOCK_ROWS:
            yield table.slice(0, BLOCK_ROWS)
            table = table.slice(BLOCK_ROWS)
        buffer = table.to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)


class _EncodedEntries(NamedTuple):
    """A dictionary-encoded batch: distinct (slot, value) pairs, entry indices and row lengths."""

    distinct: np.ndarray
    places: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _EncodedEntries:
        slot = batch["slots"].flatten().to_numpy().astype(np.int64)
        encoded_values = batch["feature_values"].flatten().dictionary_encode()
        keys = pa.array(
            slot << 32 | encoded_values.indices.to_numpy()
        ).dictionary_encode()
        slot, value_idx = np.divmod(keys.dictionary.to_numpy(), 2**32)
        distinct = pairs(slot, encoded_values.dictionary.to_numpy()[value_idx])
        indices = keys.indices.to_numpy().astype(np.min_scalar_type(len(distinct)))
        return cls(distinct, indices, batch["slots"].value_lengths().to_numpy())


def _pack_block(table: pa.Table) -> pa.RecordBatch:
    """Return a compressed, dictionary-encoded block and the row count of each distinct value."""
    parts = [_EncodedEntries.of(batch) for batch in table.to_batches(_SLICE_ROWS)]
    distinct = np.sort(np.concatenate([part.distinct for part in parts]))
    distinct = distinct[mark_run_starts(distinct) & (distinct.imag != 0)]
    max_len = max(part.lengths.max(initial=1) for part in parts)
    cells = np.full(
        (max_len, table.num_rows), len(distinct), np.min_scalar_type(len(distinct))
    )
    counts = np.zeros(len(distinct) + 1, np.int32)
    start = 0
    for keys, indices, lengths in parts:
        entries = np.where(
            keys.imag != 0, np.searchsorted(distinct, keys), len(distinct)
        )[indices]
        cells.T[start : start + len(lengths)][
            np.arange(max_len) < lengths[:, None]
        ] = entries
        counts += np.bincount(entries, minlength=len(counts))
        start += len(lengths)

    row_metadata = [table[name].to_numpy() for name in ("label", "fold_no", "row_key")]
    payload = pickle.dumps((distinct, cells, row_metadata))
    block = pickle.dumps((pa.compress(payload, "zstd", asbytes=True), len(payload)))
    value_counts = distinct.real.astype(np.int32), distinct.imag.copy(), counts[:-1]
    arrays = [
        pa.ListArray.from_arrays([0, len(distinct)], column) for column in value_counts
    ]
    return pa.record_batch(
        [[block], *arrays], ["block", "slots", "feature_values", "row_counts"]
    )


def _bin_block(block: bytes, bins: Bins | None) -> Block:
    distinct, cells, row_metadata = pickle.loads(
        pa.decompress(*pickle.loads(block), "zstd")
    )
    if bins is None:
        return Block(Bins.of_every_value(distinct), cells, *row_metadata)
    bin_idx = np.append(
        bins.find(distinct.real.astype(np.int32), distinct.imag), len(bins)
    )
    cells = bin_idx.astype(np.min_scalar_type(len(bins)))[cells]
    return Block(None, bundle_cells(cells, bins), *row_metadata)
