"""Exactly-once streaming ingestion of raw sales files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ridgebeam.runtime import cached, create_small_dataframe
from ridgebeam.sources import sales_csv
from ridgebeam.sources.lines import (
    LINES_SCHEMA,
    accepted,
    number_lines,
    rejected,
    stream_text,
)
from ridgebeam.sources.sales_csv import ERROR_DETAIL_COLUMNS, SALES_LAYOUT, Layout
from ridgebeam.sources.store import Store
from ridgebeam.streaming import runner

_OUTPUTS = {"sales": accepted, "quarantine": rejected}


@dataclass(frozen=True)
class SalesIngest:
    """Appends valid lines to 'sales' as typed records and all other data lines to 'quarantine'.

    The query is stateless. Each batch is written once under its batch ID, so replays are idempotent.
    """

    store: Store
    layout: Layout = SALES_LAYOUT

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Ingest a stream of numbered lines."""
        return runner.start(lines, self.store, self._append, every=every)

    def start_on_folder(self, folder: str, every: str | None = None) -> StreamingQuery:
        """Ingest text files from a landing directory. Each must appear atomically, e.g. by rename."""
        file_count_store = self.store.child("files_seen")

        def number_and_append(batch_df: DataFrame, batch_no: int) -> None:
            n_previous_files = (
                file_count_store.read_json(_format_batch_name(batch_no - 1))
                if batch_no
                else 0
            )
            lines, n_files = number_lines(batch_df, n_previous_files)
            self._append(lines, batch_no)
            file_count_store.write_json(
                _format_batch_name(batch_no), n_previous_files + n_files
            )

        text_stream = stream_text(self.store.spark, folder)
        return runner.start(text_stream, self.store, number_and_append, every=every)

    def sales(self) -> DataFrame:
        return self._read("sales")

    def quarantine(self) -> DataFrame:
        return self._read("quarantine")

    def _append(self, lines: DataFrame, batch_no: int) -> None:
        with cached(sales_csv.parse(lines, self.layout)) as parsed_df:
            for name, select_rows in _OUTPUTS.items():
                output_store = self.store.child(name)
                if not output_store.has(_format_batch_name(batch_no)):
                    output_store.write(
                        _format_batch_name(batch_no),
                        select_rows(parsed_df, *ERROR_DETAIL_COLUMNS),
                    )

    def _read(self, name: str) -> DataFrame:
        empty_df = sales_csv.parse(
            create_small_dataframe(self.store.spark, [], LINES_SCHEMA), self.layout
        )
        schema = _OUTPUTS[name](empty_df, *ERROR_DETAIL_COLUMNS).schema
        return self.store.child(name).read_all(schema.toDDL())


def _format_batch_name(batch_no: int) -> str:
    return f"batch-{batch_no:010d}"
