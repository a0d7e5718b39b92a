"""Incremental error metrics for runs whose predictions are still being logged."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, shiftright
from pyspark.sql.streaming import StreamingQuery

from ridgebeam.operators.key_ranges import filter_by_keys
from ridgebeam.operators.pairing import IS_VALID_PAIR, priced_estimates
from ridgebeam.sources.keyed_table import KeyedTable
from ridgebeam.sources.store import Store
from ridgebeam.streaming import runner

_SHARD_KEY = ["shard", "run_id"]
_PAIRS_SCHEMA = (
    "run_id bigint, shard bigint, home_id bigint, attempt int, split_name string, "
    "prediction double, sale_price double"
)
_SUMS_SCHEMA = (
    "run_id bigint, shard bigint, "
    "splits array<struct<split_name: string, n: bigint, absolute: double, squared: double>>"
)


@dataclass(frozen=True)
class RunMetrics:
    """Maintains ``n``, ``mae`` and ``rmse`` per run and split, using each home's highest attempt.

    A later attempt must retract the earlier error. Subtracting it would accumulate floating-point
    error, and one extreme outlier would permanently corrupt a sum. Sums are therefore stored per
    shard of ``2**shard_bits`` home IDs, and each batch recomputes only the affected shards.
    Prediction/price pairs are sorted by shard so the scan can skip other shards' Parquet pages.
    """

    store: Store
    shard_bits: int = 16

    def start(
        self, estimates: DataFrame, homes: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        def apply_batch(batch_df: DataFrame, batch_no: int) -> None:
            pairs_df = priced_estimates(
                batch_df, filter_by_keys(homes, batch_df.select("home_id"))
            )
            sharded_df = pairs_df.withColumn(
                "shard", shiftright("home_id", self.shard_bits)
            )
            changes_df = self._pairs().upsert(
                sharded_df.sortWithinPartitions(_SHARD_KEY), distinct_keys=True
            )
            runner.update(self._sums(), self._recomputed_shards(changes_df), batch_no)
            self.store.write("metrics", self._totals())

        return runner.start(estimates, self.store, apply_batch, every=every)

    def read(self) -> DataFrame:
        return (
            self.store.read("metrics") if self.store.has("metrics") else self._totals()
        )

    def _recomputed_shards(self, changes_df: DataFrame) -> DataFrame:
        return (
            filter_by_keys(self._pairs().read(), changes_df.select(*_SHARD_KEY))
            .withColumn(
                "error", expr(f"IF({IS_VALID_PAIR}, sale_price - prediction, NULL)")
            )
            .groupBy(*_SHARD_KEY, "split_name")
            .agg(
                count("error").alias("n"),
                expr("sum(abs(error)) AS absolute"),
                expr("sum(error * error) AS squared"),
            )
            # Emit one row per shard so the upsert replaces all its splits, even those now empty.
            .groupBy(*_SHARD_KEY)
            .agg(expr("collect_list((split_name, n, absolute, squared)) AS splits"))
        )

    def _totals(self) -> DataFrame:
        return (
            self._sums()
            .read()
            .selectExpr("run_id", "inline(splits)")
            .filter("n > 0")
            .groupBy("run_id", "split_name")
            .agg(
                F.sum("n").alias("n"),
                expr("sum(absolute) / sum(n) AS mae"),
                expr("sqrt(sum(squared) / sum(n)) AS rmse"),
            )
        )

    def _pairs(self) -> KeyedTable:
        return KeyedTable(
            self.store, "pairs", _PAIRS_SCHEMA, (*_SHARD_KEY, "home_id"), ("attempt",)
        )

    def _sums(self) -> KeyedTable:
        return runner.create_upsert_table(self.store, "sums", _SUMS_SCHEMA, *_SHARD_KEY)
