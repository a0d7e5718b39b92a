"""Streaming tests covering out-of-order rows, duplicates, micro-batches and crash recovery."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from ridgebeam import cli
from ridgebeam.housing import CLOSINGS_SCHEMA, ESTIMATES_SCHEMA, LISTINGS_SCHEMA
from ridgebeam.queries.statements import load_statement
from ridgebeam.runtime import create_small_dataframe
from ridgebeam.sources.lines import LINES_SCHEMA
from ridgebeam.sources.models import ModelRegistry, ModelTables
from ridgebeam.sources.tables import read_table, stream_table
from ridgebeam.streaming import runner
from ridgebeam.streaming.listings import (
    ClosedListings,
    EncoderStatistics,
    ListingPrices,
    MissingValueMonitor,
)
from ridgebeam.streaming.run_metrics import RunMetrics
from tests.support import NAN, assert_same_rows, assert_same_table, run_sql

SCHEMAS = {
    "listings": LISTINGS_SCHEMA,
    "closings": CLOSINGS_SCHEMA,
    "estimates": ESTIMATES_SCHEMA,
    "csv_lines": LINES_SCHEMA,
}


@dataclass
class FileStreamSources:
    """Test helper that writes Parquet files to source directories and reads them as streams."""

    spark: SparkSession
    folder: Path
    data_dir: str
    monkeypatch: pytest.MonkeyPatch

    def stream(self, name):
        return stream_table(self.spark, str(self.folder), name, SCHEMAS[name])

    def deliver(self, name, table):
        source_dir = self.folder / f"{name}.parquet"
        source_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table, source_dir / f"part-{len(list(source_dir.iterdir()))}.parquet"
        )

    def replay(self, start_query, *table_names, with_duplicates=True):
        """Replay sample tables as two batches of randomly ordered rows. The second batch fails once
        after writing its output but before committing its checkpoint, so it is applied twice.
        """
        for batch_index in range(2):
            for name in table_names:
                table = pq.read_table(Path(self.data_dir) / f"{name}.parquet")
                permutation = np.random.default_rng(1).permutation(table.num_rows)
                row_indices = np.array_split(permutation, 2)[batch_index]
                self.deliver(
                    name,
                    table.take([*row_indices, *permutation[: 30 * with_duplicates]]),
                )
            if batch_index:
                with self.monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(runner, "start", inject_crash(runner.start))
                    start_query().awaitTermination()
            start_query().awaitTermination()

    def expected(self, name):
        return run_sql(load_statement(name), self.data_dir)


def inject_crash(start_query):
    def start_and_crash(stream, store, apply_batch, *args, **kwargs):
        def apply_and_crash(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            raise InterruptedError

        return start_query(stream, store, apply_and_crash, *args, **kwargs)

    return start_and_crash


@pytest.fixture
def feeds(spark, tmp_path, data_dir, monkeypatch, configure):
    configure({"spark.sql.shuffle.partitions": 2})
    return FileStreamSources(spark, tmp_path / "feeds", data_dir, monkeypatch)


def test_missing_value_monitor_counts_each_revision_once(feeds, store):
    job = MissingValueMonitor(store)
    feeds.replay(lambda: job.start(feeds.stream("listings")), "listings")
    assert_same_table(job.read(), feeds.expected("stream_missing_profile"))
    assert "RocksDB" in Path(store.path, "progress", "offsets", "0").read_text()
    assert "RocksDB" not in store.spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_encoder_statistics_produce_valid_encoder(feeds, store):
    job = EncoderStatistics(store)
    feeds.replay(lambda: job.start(feeds.stream("listings")), "listings")
    expected = feeds.expected("stream_encoder_statistics")
    assert_same_table(job.read(), expected)
    assert job.encoder().width == expected.num_rows


def test_closings_join_in_any_arrival_order_and_corrections_retract_matches(
    spark, feeds, store
):
    job = ClosedListings(store)

    def start_query():
        return job.start(feeds.stream("listings"), feeds.stream("closings"))

    feeds.replay(start_query, "listings", "closings")
    expected = feeds.expected("stream_pair_closings")
    assert_same_table(job.read().select(expected.column_names), expected)

    correction = (1, expected["listing_id"][0].as_py(), NAN, None, datetime(2100, 1, 1))
    feeds.deliver(
        "closings",
        create_small_dataframe(spark, [correction], CLOSINGS_SCHEMA).toArrow(),
    )
    start_query().awaitTermination()
    assert_same_table(job.read().select(expected.column_names), expected.slice(1))


def test_run_metrics_match_batch_result(spark, feeds, store, data_dir):
    job = RunMetrics(store, shard_bits=2)
    homes_df = read_table(spark, data_dir, "homes")
    feeds.replay(lambda: job.start(feeds.stream("estimates"), homes_df), "estimates")
    assert_same_table(job.read(), feeds.expected("stream_run_metrics"))


def test_later_attempt_replaces_outlier_without_precision_loss(spark, feeds, store):
    job, now = RunMetrics(store), datetime(2024, 1, 1)
    homes_df = spark.range(1, 4).selectExpr("id AS home_id", "10D * id AS sale_price")
    batches = [
        [
            (1, 7, 1, "test", 1e300, now),
            (2, 7, 1, "test", 23.0, now),
            (3, 7, 1, None, 5.0, now),
        ],
        [],
        [(1, 7, 2, "test", 13.0, now), (3, 7, 2, "train", NAN, now)],
    ]
    for batch in batches:
        feeds.deliver(
            "estimates",
            create_small_dataframe(spark, batch, ESTIMATES_SCHEMA).toArrow(),
        )
        job.start(feeds.stream("estimates"), homes_df).awaitTermination()
    assert_same_rows(job.read(), [(7, "test", 2, 3.0, 3.0)])


def test_restarted_price_stream_keeps_original_model(spark, data_dir, feeds, store):
    model_tables = ModelTables.read(spark, data_dir)
    registry = ModelRegistry(store.child("saved"))
    listings = pq.read_table(Path(data_dir) / "listings.parquet")
    older_model_id, newer_model_id = (
        record.model_id for record in model_tables.records()[-2:]
    )
    source_dir = str(feeds.folder / "listings.parquet")
    for model_id, batch in (
        (older_model_id, listings[:100]),
        (newer_model_id, listings[100:]),
    ):
        registry.adopt(model_tables, model_id)
        feeds.deliver("listings", batch)
        cli.main(["stream-prices", source_dir, registry.store.path, store.path])
    expected = [(older_model_id, len(listings["listing_id"].unique()))]
    assert_same_rows(ListingPrices(store).read().groupBy("model_id").count(), expected)


@pytest.mark.parametrize(
    ("command", "tables", "output"),
    [
        ("stream-missing", ["listings"], "profile"),
        ("stream-encoders", ["listings"], "statistics"),
        ("stream-closings", ["listings", "closings"], "closed_listings"),
        ("stream-metrics", ["estimates", "homes"], "metrics"),
    ],
)
def test_stream_command_resumes_from_checkpoint_on_rerun(
    feeds, store, command, tables, output
):
    for _ in range(2):
        cli.main(
            [
                command,
                *(f"{feeds.data_dir}/{name}.parquet" for name in tables),
                store.path,
            ]
        )
    assert len(store.versions(output)) == 1 and not store.read(output).isEmpty()
