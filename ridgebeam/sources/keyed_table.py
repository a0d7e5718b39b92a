"""Merge-on-read upserts for plain Parquet: append deltas and read the latest row per key."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct

from ridgebeam.functions import sql
from ridgebeam.operators.ranking import latest_per_key
from ridgebeam.runtime import BROADCAST_ROWS, create_small_dataframe
from ridgebeam.sources import files
from ridgebeam.sources.store import Store

_SNAPSHOT_SUFFIX = "-whole"
# Marks a compacted delta containing all changes since the base snapshot.
_DELTA_SUFFIX = "-changes"


@dataclass(frozen=True)
class KeyedTable:
    """A stored table deduplicated on ``key``, keeping the highest row by ``order`` (nulls lowest).

    This makes upserts idempotent and order-independent. Each upsert writes only its own rows, as a
    delta. Deltas are compacted once there are more than ``compact_after`` live folders. The base
    snapshot is included once the deltas reach its size, so small deltas neither accumulate nor
    force a rewrite of a large table. Concurrent writers are not supported.
    """

    store: Store
    name: str
    ddl: str
    key: tuple[str, ...]
    order: tuple[str, ...]
    compact_after: int = 16

    def exists(self) -> bool:
        return self.store.has(self.name)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have unique keys."""
        with self.store.publish(self.name, _SNAPSHOT_SUFFIX) as folder:
            df.write.parquet(folder)

    def upsert(self, df: DataFrame, distinct_keys: bool = False) -> DataFrame:
        """Upsert ``df`` and return a scan of the written delta, with one row per key.

        Set ``distinct_keys`` if the keys are already unique to skip the deduplication shuffle.
        """
        delta_df = df if distinct_keys else latest_per_key(df, self.key, self.order)
        written_df = self.store.write(self.name, delta_df)
        if len(folders := self._live_folders()) > self.compact_after:
            self._compact(folders)
        return written_df

    def read(self) -> DataFrame:
        """Return the current rows. Filters and semi-joins on the key push down to the Parquet scans.

        When the deltas are small, their keys are broadcast so that unchanged rows avoid a shuffle.
        """
        return self._current(self._live_folders())

    def _compact(self, folders: list[str]) -> None:
        base_size, *delta_sizes = (
            files.size(self.store.spark, folder) for folder in folders
        )
        keep_base = len(delta_sizes) > 1 and base_size > sum(delta_sizes)
        suffix, input_folders = (
            (_DELTA_SUFFIX, folders[1:]) if keep_base else (_SNAPSHOT_SUFFIX, folders)
        )
        df = self.store.spark.read.schema(self.ddl).parquet(*input_folders)
        with self.store.publish(self.name, suffix) as folder:
            latest_per_key(df, self.key, self.order).write.parquet(folder)

    def _current(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_small_dataframe(self.store.spark, [], self.ddl)
        read_parquet = self.store.spark.read.schema(self.ddl).parquet
        base_df = read_parquet(folders[0])
        if len(folders) == 1:
            return base_df
        delta_df = read_parquet(*folders[1:])
        if delta_df.count() > BROADCAST_ROWS:
            return latest_per_key(base_df.union(delta_df), self.key, self.order)
        join_key = struct(*map(sql.quoted, self.key))
        changed_keys = broadcast(delta_df.select(join_key.alias("_key")))
        matched_df, unmatched_df = (
            base_df.join(changed_keys, join_key == col("_key"), how)
            for how in ("semi", "anti")
        )
        return unmatched_df.union(
            latest_per_key(matched_df.union(delta_df), self.key, self.order)
        )

    def _live_folders(self) -> list[str]:
        live_folders = []
        for folder in self.store.versions(self.name):
            if folder.endswith(_SNAPSHOT_SUFFIX):
                live_folders = []
            elif folder.endswith(_DELTA_SUFFIX):
                live_folders = live_folders[:1]
            live_folders.append(folder)
        return live_folders
