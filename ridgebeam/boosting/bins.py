"""Quantile binning of each feature slot's non-zero values to generate split candidates."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ridgebeam.runtime import checkpoint

MAX_BINS = 64
_VALUES_PER_RANGE = 2**18
_SAMPLES_PER_RANGE = 32
_PARTITION_KEYS = ["slot", "positive", "part"]


def pairs(slot: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Pack (slot, value) into complex numbers, which NumPy sorts and searches lexicographically."""
    packed = np.empty(len(slot), complex)
    packed.real, packed.imag = slot, value
    return packed


def compute_range_boundaries(examples: DataFrame, min_ranges: int) -> np.ndarray:
    """Return boundaries that partition the distinct (slot, value) pairs into task-sized ranges.

    As usual for range partitioning, they come from a small sample. They never affect the trees.
    """
    distinct_df = checkpoint(_get_value_counts(examples).drop("n").distinct())
    count = distinct_df.count()
    n_ranges = max(min_ranges, count // _VALUES_PER_RANGE)
    sample = distinct_df.sample(
        min(1.0, n_ranges * _SAMPLES_PER_RANGE / max(count, 1)), 0
    ).toArrow()
    sorted_pairs = np.sort(pairs(sample["slot"].to_numpy(), sample["value"].to_numpy()))
    upper_ranges = np.array_split(sorted_pairs, n_ranges)[1:]
    return np.array([part[0] for part in upper_ranges if len(part)], complex)


def _get_value_counts(examples: DataFrame) -> DataFrame:
    """Explode non-zero entries into ``slot``, ``value`` and ``n``, the entry's row count."""
    counts_expr = (
        "row_counts"
        if "row_counts" in examples.columns
        else "array_repeat(1, size(slots))"
    )
    explode_expr = (
        f"inline(arrays_zip(slots, feature_values, {counts_expr})) AS (slot, value, n)"
    )
    return examples.selectExpr(explode_expr).filter("value != 0")


@dataclass(frozen=True)
class Bins:
    """Value ranges ``low..high``, sorted by slot and value. No bin contains zero."""

    slot: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def __post_init__(self) -> None:
        if not (np.isfinite(self.low).all() and np.isfinite(self.high).all()):
            raise ValueError("feature values must be finite")

    def __len__(self) -> int:
        return len(self.slot)

    @classmethod
    def fit(cls, examples: DataFrame, max_bins: int = MAX_BINS) -> Bins:
        """Compute at most ``max_bins`` exact quantile bins per slot and sign.

        With ``max_bins`` or fewer distinct values, each gets its own bin regardless of spacing.
        A slot's bins are independent of other slots and of partitioning. Ranks are computed within
        range partitions and offset by the preceding partitions' counts, so no task has to hold all
        values of a slot. The optional ``row_counts`` array column gives each entry's row count.
        """
        counts_df = (
            _get_value_counts(examples)
            .groupBy("slot", "value")
            .agg(F.sum("n").alias("n"))
        )
        partitioned_df = counts_df.repartitionByRange("slot", "value")
        # Checkpoint so that a retry cannot change the partition boundaries.
        counts_df = checkpoint(
            partitioned_df.selectExpr(
                "*", "value > 0 AS positive", "spark_partition_id() AS part"
            )
        )
        total_window = "OVER (PARTITION BY slot, positive)"
        cumulative_window = "OVER (PARTITION BY slot, positive ORDER BY part)"
        offsets_df = (
            counts_df.groupBy(*_PARTITION_KEYS)
            .agg(F.sum("n").alias("n"), F.count("*").alias("kinds"))
            .selectExpr(
                *_PARTITION_KEYS,
                f"sum(n) {cumulative_window} - n AS n_before",
                f"sum(n) {total_window} AS n_all",
                f"sum(kinds) {cumulative_window} - kinds AS kinds_before",
                f"sum(kinds) {total_window} AS kinds_all",
            )
        )
        rank_window = f"OVER (PARTITION BY {', '.join(_PARTITION_KEYS)} ORDER BY value)"
        bin_expr = f"""IF(kinds_all <= {max_bins},
            kinds_before + row_number() {rank_window},
            (n_before + sum(n) {rank_window} - n div 2 - 1) * {max_bins} div n_all)"""
        table = (
            counts_df.join(offsets_df, _PARTITION_KEYS)
            .withColumn("bin_no", expr(bin_expr))
            .groupBy("slot", "positive", "bin_no")
            .agg(F.min("value").alias("low"), F.max("value").alias("high"))
            .toArrow()
            .sort_by([("slot", "ascending"), ("low", "ascending")])
        )
        return cls(*(table[name].to_numpy() for name in ("slot", "low", "high")))

    @classmethod
    def of_every_value(cls, distinct_pairs: np.ndarray) -> Bins:
        """Create one bin per value from sorted, distinct :func:`pairs`."""
        values = distinct_pairs.imag.copy()
        return cls(distinct_pairs.real.astype(np.int32), values, values)

    def find(self, slot: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Return each value's bin index. Single-bin slots, such as indicators, skip the search."""
        slot_offsets = np.searchsorted(self.slot, np.arange(slot.max(initial=0) + 2))
        bin_idx = slot_offsets[slot]
        multi_bin_idx = np.flatnonzero(np.diff(slot_offsets)[slot] > 1)
        search_keys = pairs(slot[multi_bin_idx], value[multi_bin_idx])
        bin_idx[multi_bin_idx] = np.searchsorted(self._starts, search_keys, "right") - 1
        return bin_idx

    @cached_property
    def thresholds(self) -> np.ndarray:
        """Split threshold per bin: halfway to the next bin towards zero, or to zero if none."""
        same_slot = self.slot[1:] == self.slot[:-1]
        prev_high, next_low = np.zeros((2, len(self)))
        prev_high[1:] = np.maximum(self.high[:-1], 0) * same_slot
        next_low[:-1] = np.minimum(self.low[1:], 0) * same_slot
        lower = np.where(self.low > 0, prev_high, self.high)
        upper = np.where(self.low > 0, self.low, next_low)
        midpoint = lower / 2 + upper / 2
        return np.where(midpoint > lower, midpoint, upper)

    def beyond(
        self, slot: np.ndarray, threshold: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first bin and bin count on the side of each threshold that excludes zero."""
        split_idx = np.searchsorted(self._starts, pairs(slot, threshold))
        start = np.where(
            threshold > 0, split_idx, np.searchsorted(self.slot, slot, "left")
        )
        end = np.where(
            threshold > 0, np.searchsorted(self.slot, slot, "right"), split_idx
        )
        return start, end - start

    def slot_ranges(self, max_ranges: int) -> list[int]:
        """Return the bin offsets of at most ``max_ranges`` balanced, slot-aligned ranges."""
        boundary_slots = (
            self.slot[np.arange(max_ranges) * len(self) // max_ranges]
            if len(self)
            else []
        )
        return [
            0,
            *sorted({*np.searchsorted(self.slot, boundary_slots).tolist()} - {0}),
            len(self),
        ]

    @cached_property
    def _starts(self) -> np.ndarray:
        return pairs(self.slot, self.low)
