"""Spark session configuration and runtime utilities shared by all jobs."""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridgebeam.sources import files

BROADCAST_ROWS = 200_000
_SALT_BUCKETS = 4096
# File scans don't use a split size smaller than this.
_SMALL_BYTES_PER_CORE = 4 * 2**20
_HUGE_METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"
_MAX_JIT_METHOD_BYTES = 8000
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def session_builder() -> SparkSession.Builder:
    """Return a session builder with the recommended settings; none is required for correctness."""
    return (
        SparkSession.builder.appName("ridgebeam")
        .config("spark.ui.enabled", "false")
        .config(_HUGE_METHOD_LIMIT_CONF, _MAX_JIT_METHOD_BYTES)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def tune_for_wide_rows(spark: SparkSession) -> None:
    """Cap generated methods at the JIT size limit, unless the session already sets a limit.

    The JVM doesn't JIT-compile methods over 8,000 bytes. Whole-stage codegen over 80 columns exceeds
    that and runs several times slower. With this limit, Spark runs the operators separately instead.
    """
    if spark.conf.get(_HUGE_METHOD_LIMIT_CONF, None) is None:
        spark.conf.set(_HUGE_METHOD_LIMIT_CONF, _MAX_JIT_METHOD_BYTES)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors can reach."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if not sc.master.startswith("local"):
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="ridgebeam-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the Python workers, once per application."""
    sc = spark.sparkContext
    if sc in _shipped_contexts:
        return
    package_dir = Path(__file__).parent
    # A package imported from an archive was already distributed with --py-files.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = new_scratch_folder(spark, package_dir.name) + ".zip"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
    _shipped_contexts.add(sc)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Scanning a few small files gives low parallelism. Inputs that use every core aren't shuffled.
    """
    if rows.isStreaming:
        return rows
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        rows.repartition(parallelism)
        if estimated_bytes < parallelism * _SMALL_BYTES_PER_CORE
        else rows
    )


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table of up to ``BROADCAST_ROWS`` rows; larger ones shuffle."""
    return broadcast(rows) if row_count <= BROADCAST_ROWS else rows


def hint_sort_merge_join(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a table that grows with the input.

    Spark estimates a projection of a wide, highly compressed table as a fraction of its file size.
    That can be 30x too low, causing the driver to collect millions of rows for a broadcast join.
    """
    return rows.hint("merge")


def join_lookup_table(
    rows: DataFrame,
    lookup_df: DataFrame,
    lookup_count: int,
    join_keys: list[str],
    salt_expr: str,
    how: str,
) -> DataFrame:
    """Join a narrow lookup table of ``lookup_count`` rows, one per key, handling skew in ``rows``.

    Above the broadcast threshold, ``rows`` is salted by a hash of ``salt_expr``, and each lookup row
    is replicated only for the salt values that occur with its key.
    """
    if lookup_count <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), join_keys, how)
    salted_df = rows.withColumn(
        "_salt", expr(f"pmod(xxhash64({salt_expr}), {_SALT_BUCKETS})")
    )
    salted_lookup_df = (
        salted_df.select(*join_keys, "_salt").distinct().join(lookup_df, join_keys)
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "_salt"], how).drop("_salt")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame of fitted statistics or model data, sent to the JVM in one Arrow batch."""
    schema = StructType.fromDDL(ddl)
    columns = list(zip(*rows)) or [()] * len(schema)
    table = pa.table(
        [list(column) for column in columns], schema=to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)
