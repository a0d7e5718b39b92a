from __future__ import annotations

import statistics
import sys

import numpy as np
import pytest

from ridgebeam.operators import ranking
from ridgebeam.runtime import create_small_dataframe
from tests.support import assert_same_rows, plan_of

RNG = np.random.default_rng(11)
EDGE_CASE_DOUBLES = {
    "spread": RNG.normal(size=301).tolist(),
    "hot value": [7.0] * 200 + RNG.uniform(0, 14, 100).tolist(),
    "outliers": [
        -sys.float_info.max,
        sys.float_info.max,
        *RNG.uniform(1, 2, 100).tolist(),
    ],
    "neighbours": [1 + step * sys.float_info.epsilon for step in range(100)],
    "two values": [1.0] * 50 + [3.0] * 50,
    "single": [5.5],
}


@pytest.mark.parametrize("case", EDGE_CASE_DOUBLES)
def test_values_at_ranks_match_sorted_order(spark, case):
    values = EDGE_CASE_DOUBLES[case]
    df = create_small_dataframe(spark, zip(values), "x double")
    ranks = [1, (len(values) + 1) // 2, len(values)]
    actual = ranking.values_at_ranks(
        df, "x", ranks, ranking.compute_extent(df, "x"), buckets=8
    )
    assert actual == [sorted(values)[rank - 1] for rank in ranks]


def test_values_at_ranks_preserve_bigint_precision(spark):
    values = [-(2**63), *range(2**63 - 40, 2**63)]
    df = create_small_dataframe(spark, zip(values), "x bigint")
    actual = ranking.values_at_ranks(
        df, "x", [1, 17], ranking.compute_extent(df, "x"), buckets=4
    )
    assert actual == [values[0], values[16]]


@pytest.mark.parametrize(
    "broadcast_rows", [10, 1000], ids=["hot groups only", "all groups"]
)
def test_grouped_median_matches_exact_median(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr("ridgebeam.operators.ranking.BROADCAST_ROWS", broadcast_rows)
    groups = {**EDGE_CASE_DOUBLES, None: [4.0, 1.0, 2.0, 9.0]}
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = create_small_dataframe(spark, rows, "name string, value double")
    medians_df = ranking.grouped_median(
        df, ["name"], "value", "middle", {"n": "count(*)"}, 16
    )
    expected = [
        (name, len(values), statistics.median(values))
        for name, values in groups.items()
    ]
    assert sorted(map(tuple, medians_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_grouped_median_of_empty_input_is_empty(spark):
    df = create_small_dataframe(spark, [], "name string, x double")
    assert ranking.grouped_median(df, ["name"], "x", "middle").collect() == []


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    keys = RNG.permutation(np.arange(-500, 500) ** 3).tolist()
    df = create_small_dataframe(spark, zip(keys), "k bigint")
    numbered_df, row_count = ranking.with_row_numbers(df, ["k"], "no")
    assert row_count == 1000
    assert numbered_df.rdd.getNumPartitions() > 1
    assert sorted(numbered_df.collect()) == list(zip(sorted(keys), range(1000)))


def test_latest_per_key_reduces_hot_keys_before_shuffle(spark):
    df = spark.range(0, 3000, 1, 4).selectExpr(
        "IF(id % 3 = 0, -1, id % 2) AS k", "nullif(id, 2997) AS version"
    )
    latest_df = ranking.latest_per_key(df, ["k"], ["version"])
    assert "Partial" in plan_of(latest_df).split("Exchange")[1]
    assert_same_rows(latest_df, [(-1, 2994), (0, 2998), (1, 2999)])
