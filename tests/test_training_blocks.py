"""Tests that packing rows into blocks bounds task size without changing the trained trees."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from ridgebeam.boosting import blocks
from ridgebeam.boosting.bins import Bins
from ridgebeam.boosting.blocks import TrainingSet
from ridgebeam.boosting.booster import Booster, train
from ridgebeam.boosting.settings import FitSpec, Settings


@pytest.mark.parametrize("max_bins", [8, None], ids=["binned", "exact"])
def test_large_partition_is_split_into_bounded_partitions(spark, monkeypatch, max_bins):
    training_df = spark.range(6 * blocks.BLOCK_ROWS, numPartitions=1).selectExpr(
        "double(id % 7 * (id % 3)) AS label",
        "array(0, 1) AS slots",
        "array(id % 7 - 3D, double(id % 3 * (id % 50))) AS feature_values",
    )
    settings = Settings(n_trees=1, max_depth=2)
    expected = train(training_df, settings, max_bins=max_bins).nodes
    rows_per_core = 3 * blocks.BLOCK_ROWS // spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        blocks, "_MOST_PARTITION_ROWS", min(rows_per_core, blocks.BLOCK_ROWS)
    )
    with TrainingSet(training_df, max_bins) as dataset, Booster(
        dataset, [FitSpec(settings)]
    ) as booster:
        partition_sizes = (
            dataset.blocks.map(lambda block: len(block.label)).glom().map(sum).collect()
        )
        assert (max(partition_sizes), sum(partition_sizes)) == (
            blocks.BLOCK_ROWS,
            dataset.count,
        )
        booster.boost(1)
        assert booster.forest(0).nodes == expected
    if max_bins:
        assert dataset.bins.low.tolist() == Bins.fit(training_df, max_bins).low.tolist()


def test_packing_peak_memory_is_below_input_size():
    n_features = 70
    matrix = (
        np.random.default_rng(1)
        .integers(0, 40, (blocks.BLOCK_ROWS, n_features))
        .astype(float)
    )
    offsets = np.arange(len(matrix) + 1) * n_features
    slots = np.tile(np.arange(n_features), len(matrix))
    columns = {
        "slots": pa.ListArray.from_arrays(offsets, slots.astype(np.int32)),
        "feature_values": pa.ListArray.from_arrays(offsets, matrix.ravel()),
        **dict.fromkeys(("label", "fold_no", "row_key"), np.arange(len(matrix))),
    }
    table = pa.table(columns)
    tracemalloc.start()
    try:
        [packed_batch] = blocks._pack_batches(iter(table.to_batches(10_000)))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < table.nbytes
    block = blocks._bin_block(packed_batch["block"][0].as_py(), None)
    assert (np.append(block.bins.low, 0)[block.cells.T] == matrix).all()
