"""Tests that converting vectors to wide format partitions the data by output size."""

from __future__ import annotations

from pyspark.sql.functions import spark_partition_id

from ridgebeam.operators import vectors
from ridgebeam.runtime import create_small_dataframe
from tests.support import assert_same_rows


def test_to_wide_format_splits_input_into_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(vectors, "_CELLS_PER_TASK", 600)
    vectors_df = spark.range(4000, numPartitions=1).selectExpr(
        "IF(id % 2 = 0, id, NULL) AS key",
        "array(int(id % 3)) AS slots",
        "array(id + 1D) AS feature_values",
        "1D AS label",
    )
    feature_names_df = create_small_dataframe(
        spark, enumerate("abc"), "slot int, feature_name string"
    )
    wide_df = vectors.to_wide_format(vectors_df, feature_names_df, "key", "label")
    partition_sizes = dict(wide_df.groupBy(spark_partition_id()).count().collect())
    assert 3 * max(partition_sizes.values()) <= 1.25 * 600
    expected = [
        (None if i % 2 else i, *((i + 1.0) * (i % 3 == slot) for slot in range(3)), 1.0)
        for i in range(4000)
    ]
    assert_same_rows(wide_df, expected)
