"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, desc, explode, greatest, lit

from ridgebeam.functions.sql import quoted
from ridgebeam.runtime import broadcast_if_small, new_scratch_folder, ship_library

HOT_GROUP_ROWS = 100
HOT_GROUPS = 100_000
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure_python_tasks(spark: SparkSession) -> None:
    """Ship this package to executors and limit the Arrow batch size unless already configured."""
    ship_library(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "8m")


def column(name: str) -> Column:
    """Return the column with this exact name, escaping dots and backticks."""
    return col(quoted(name))


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(
        column(id_column).cast("long").alias("id"),
        column(text_column).cast("string").alias("text"),
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields, overwriting columns of the same name."""
    temp_column = "_" * max(map(len, df.columns)) + "fields"
    struct_df = df.withColumn(temp_column, explode(array(struct)))
    field_names = struct_df.schema[temp_column].dataType.names
    return struct_df.withColumns(
        {name: struct_df[temp_column][name] for name in field_names}
    ).drop(temp_column)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so it survives executor loss.

    Shuffle file cleanup is enabled during the write, since those files are never read again.
    """
    spark = df.sparkSession
    path = new_scratch_folder(spark, label)
    original_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_setting)
    return spark.read.schema(df.schema).parquet(path)


def hash_sample_filter(key: Column, sample_size: int, count: Column) -> Column:
    """Build a filter for the ``sample_size`` smallest of ``count`` 64-bit hashes, oversampled ~2x.

    Without this prefilter, every task would send its smallest hashes to the final sampling task.
    """
    return key / 2.0**64 + 0.5 <= (2 * sample_size + 50) / greatest(count, lit(1))


def count_and_broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and broadcast it if small to avoid a shuffle join."""
    return broadcast_if_small(df, df.count())


def exclude_ids(docs: DataFrame, ids: DataFrame, id_column: str) -> DataFrame:
    """Anti-join ``docs`` to the materialized single-column table ``ids`` with null-safe equality."""
    excluded_ids = count_and_broadcast_if_small(ids.toDF("id")).alias("unwanted")
    join_condition = col("kept." + quoted(id_column)).eqNullSafe(col("unwanted.id"))
    return docs.alias("kept").join(excluded_ids, join_condition, "left_anti")


def join_groups(df: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Skew-join ``df`` to a narrow table with one row per key and its row count in ``members``.

    The ``HOT_GROUPS`` largest groups use a broadcast join, so their rows are not shuffled. Any other
    group has at most ``1 / HOT_GROUPS`` of all rows, or ``HOT_GROUP_ROWS`` rows.
    ``df`` is scanned twice and should be materialized.
    """
    large_groups = groups.filter(col("members") > HOT_GROUP_ROWS)
    hot_groups = broadcast(large_groups.orderBy(desc("members"), key).limit(HOT_GROUPS))
    return df.join(hot_groups, key).unionByName(
        df.join(hot_groups, key, "left_anti").join(groups, key)
    )


def with_group_aggregates(
    df: DataFrame, key: str, at_least: int = 1, **aggregates: Column
) -> DataFrame:
    """Add group size (``members``) and aggregates, dropping groups smaller than ``at_least``.

    Unlike a window function, this never shuffles all rows of a hot key to a single task.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    groups = df.groupBy(key).agg(F.count("*").alias("members"), *agg_exprs)
    return join_groups(df, groups.filter(col("members") >= at_least), key)
