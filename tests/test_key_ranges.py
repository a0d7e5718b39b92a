from __future__ import annotations

import pytest

from ridgebeam.operators.key_ranges import filter_by_keys
from ridgebeam.runtime import create_small_dataframe
from tests.support import assert_same_rows

INT64_BOUNDS = [-(2**63), 2**63 - 1]


@pytest.mark.parametrize(
    ("keys", "max_ranges"),
    [
        ([None], 64),
        ([*INT64_BOUNDS, -1, 0, 0, 1, None], 64),
        ([n * abs(n) for n in range(-90, 90)], 64),
        ([-700, 3, 4, 900, 10**9], 1),
    ],
    ids=["no keys", "extremes", "more gaps than ranges", "one range"],
)
def test_returns_exactly_the_matching_rows(spark, keys, max_ranges):
    source_keys = [*range(-9000, 9000), *INT64_BOUNDS, None]
    source_df, keys_df = (
        create_small_dataframe(spark, zip(values), "k long")
        for values in (source_keys, keys)
    )
    expected = [(key,) for key in set(keys) & set(source_keys) - {None}]
    assert_same_rows(filter_by_keys(source_df, keys_df, max_ranges), expected)


def test_late_arriving_key_does_not_trigger_full_scan(spark, store, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    history_df = store.write("history", spark.range(0, 2_000_000, 1, 1))
    keys = [7, 1_000_001, *range(1_999_000, 2_000_000)]
    matched_df = filter_by_keys(
        history_df, create_small_dataframe(spark, zip(keys), "id long")
    )
    assert sorted(row.id for row in matched_df.collect()) == keys
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert len(keys) <= scan.metrics().apply("numOutputRows").value() <= 100_000
