"""Helpers for running streaming queries with checkpoints stored alongside their output."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf, struct
from pyspark.sql.streaming import StreamingQuery

from ridgebeam.sources.keyed_table import KeyedTable
from ridgebeam.sources.store import Store

_STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start(
    stream: DataFrame,
    store: Store,
    apply_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a query with trigger interval ``every``, or ``availableNow`` by default.

    ``apply_batch`` must be idempotent because Spark replays the batch after a failure. No job drops
    late rows, so none has a watermark and state grows with the number of keys. State is therefore
    stored off-heap in RocksDB, unless the session configures a state store provider.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(apply_batch)
        .option("checkpointLocation", f"{store.path}/progress")
        .trigger(**trigger)
    )
    conf = stream.sparkSession.conf
    if conf.get(_STATE_PROVIDER_CONF, None) is not None:
        return writer.start()
    conf.set(_STATE_PROVIDER_CONF, _ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        conf.unset(_STATE_PROVIDER_CONF)


def deduplicate_stream(stream: DataFrame, key: list[str]) -> DataFrame:
    """Deduplicate a stream by key, regardless of how often or how late duplicates arrive.

    Streaming deduplication has no map-side combine. Deduplicating within each Arrow batch before
    the shuffle prevents a heavily duplicated key from causing skew.
    """

    @pandas_udf("boolean")
    def is_first_occurrence(keys: pd.DataFrame) -> pd.Series:
        return ~keys.duplicated()

    return stream.where(
        is_first_occurrence.asNondeterministic()(struct(*key))
    ).dropDuplicates(key)


def create_upsert_table(store: Store, name: str, ddl: str, *key: str) -> KeyedTable:
    """Create a table that keeps the row from the latest batch for each key."""
    return KeyedTable(store, name, f"{ddl}, batch_no bigint", key, ("batch_no",))


def update(table: KeyedTable, rows: DataFrame, batch_no: int) -> None:
    table.upsert(rows.selectExpr("*", f"{batch_no}L AS batch_no"), distinct_keys=True)


def start_upsert_stream(
    aggregated_df: DataFrame, table: KeyedTable, every: str | None
) -> StreamingQuery:
    """Run a streaming aggregation, upserting only the rows that each batch changes."""
    return start(aggregated_df, table.store, partial(update, table), "update", every)
