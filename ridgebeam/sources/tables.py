"""Readers for tables stored at ``<folder>/<name>.parquet``, as a single file or a directory."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from ridgebeam.runtime import tune_for_wide_rows
from ridgebeam.sources import files


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    tune_for_wide_rows(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, ddl: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream with an explicit schema, processing files as they arrive."""
    return stream_files(spark, f"{folder}/{name}.parquet", ddl, files_per_batch)


def stream_files(
    spark: SparkSession, path: str, ddl: str, files_per_batch: int = 1000
) -> DataFrame:
    """Like :func:`stream_table`, but for a Parquet file or directory at any path."""
    tune_for_wide_rows(spark)
    if files.is_file(spark, path):
        # The file source accepts a directory or a glob pattern, but not a plain file path.
        parent_dir, file_name = posixpath.split(path)
        path = posixpath.join(parent_dir, f"{{{file_name}}}")
    return (
        spark.readStream.schema(ddl)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
