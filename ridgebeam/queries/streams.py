"""Streaming jobs, each run until it has processed all available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridgebeam.housing import CLOSINGS_SCHEMA, ESTIMATES_SCHEMA, LISTINGS_SCHEMA
from ridgebeam.sources.lines import LINES_SCHEMA
from ridgebeam.sources.models import ModelTables
from ridgebeam.sources.store import Store
from ridgebeam.sources.tables import read_table, stream_table
from ridgebeam.streaming.ingest import SalesIngest
from ridgebeam.streaming.listings import (
    ClosedListings,
    EncoderStatistics,
    ListingPrices,
    MissingValueMonitor,
)
from ridgebeam.streaming.run_metrics import RunMetrics


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw sales lines as they arrive; return every data line with an ``accepted`` flag."""
    job = SalesIngest(Store.for_job(spark, "stream_csv_ingest"))
    job.start(
        stream_table(spark, data_dir, "csv_lines", LINES_SCHEMA)
    ).awaitTermination()
    accepted = job.sales().selectExpr(
        "line_id",
        "file_name",
        "true AS accepted",
        "home_id",
        "neighborhood",
        "sale_price",
    )
    rejected = job.quarantine().selectExpr("line_id", "file_name", "false AS accepted")
    return accepted.unionByName(rejected, allowMissingColumns=True)


def stream_score_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each listing's predicted price as its revisions arrive."""
    job = ListingPrices(Store.for_job(spark, "stream_score_listings"))
    model = ModelTables.read(spark, data_dir).newest()
    job.start(_stream_listings(spark, data_dir), model).awaitTermination()
    return job.read()


def stream_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor missing values in the listings stream, per column and month."""
    job = MissingValueMonitor(Store.for_job(spark, "stream_missing_profile"))
    job.start(_stream_listings(spark, data_dir)).awaitTermination()
    return job.read()


def stream_encoder_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the listings stream's feature map, so refitting avoids a full rescan."""
    job = EncoderStatistics(Store.for_job(spark, "stream_encoder_statistics"))
    job.start(_stream_listings(spark, data_dir)).awaitTermination()
    return job.read()


def stream_pair_closings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build a labelled training table from the listings and closings streams."""
    job = ClosedListings(Store.for_job(spark, "stream_pair_closings"))
    closings = stream_table(spark, data_dir, "closings", CLOSINGS_SCHEMA)
    job.start(_stream_listings(spark, data_dir), closings).awaitTermination()
    return job.read().select(
        "listing_id",
        "revision",
        "neighborhood",
        "gr_liv_area",
        "closing_id",
        "sale_price",
    )


def stream_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each run's error metrics as its predictions are logged."""
    job = RunMetrics(Store.for_job(spark, "stream_run_metrics"))
    estimates = stream_table(spark, data_dir, "estimates", ESTIMATES_SCHEMA)
    job.start(estimates, read_table(spark, data_dir, "homes")).awaitTermination()
    return job.read()


def _stream_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "listings", LISTINGS_SCHEMA)
