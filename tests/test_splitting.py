from __future__ import annotations

from collections import Counter

import pytest

from ridgebeam.operators import splitting
from ridgebeam.runtime import create_small_dataframe
from tests.support import plan_of


def held_out(split_df):
    return {row.id for row in split_df.filter(splitting.IS_TEST).collect()}


@pytest.mark.parametrize(
    ("size", "n_test"), [(0, 0), (1, 1), (15, 3), (16, 4), (1460, 292)]
)
def test_exact_split_holds_out_20_percent_rounded_up(spark, size, n_test):
    assert len(held_out(splitting.exact_split(spark.range(size), "id"))) == n_test


def test_exact_split_depends_only_on_seed_and_keys(spark):
    df = spark.range(20_000)
    split_df = splitting.exact_split(df, "id")
    test_ids = held_out(split_df)
    assert len(test_ids) == 4000
    assert "Exchange" not in plan_of(split_df)
    repartitioned_df = df.repartition(7).selectExpr("int(id) AS id", "rand() AS noise")
    assert held_out(splitting.exact_split(repartitioned_df, "id")) == test_ids
    assert (
        600 < len(held_out(splitting.exact_split(df, "id", seed=1)) & test_ids) < 1000
    )
    assert 1800 < sum(key < 10_000 for key in test_ids) < 2200
    assert 1800 < sum(key % 2 == 0 for key in test_ids) < 2200


def test_exact_split_requires_integer_key(spark):
    with pytest.raises(TypeError, match="integer key"):
        splitting.exact_split(
            create_small_dataframe(spark, [("a",)], "id string"), "id"
        )


def test_stable_split_preserves_assignments_when_rows_are_added(spark):
    small_df, large_df = (
        splitting.stable_split(spark.range(size), "id") for size in (100, 1000)
    )
    assert tuple(small_df.filter("id = 1").first()) == (1, 7868, "train")
    assert held_out(small_df) == {key for key in held_out(large_df) if key < 100}


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8, 9])
def test_consecutive_folds_assign_remainder_to_first_folds(spark, size):
    df = spark.range(size).selectExpr("100 - id * id * id AS id")
    expected = sorted(index % 3 for index in range(size))
    folds_df = splitting.assign_consecutive_folds(df, "id", 3)
    assert [row.fold_no for row in sorted(folds_df.collect())] == expected
    numbered_rows = sorted(
        splitting.assign_folds_with_row_numbers(df, "id", 3).collect()
    )
    assert [(row.row_no, row.fold_no) for row in numbered_rows] == list(
        enumerate(expected)
    )


def test_random_folds_are_balanced_within_training_split(spark):
    train_df = splitting.exact_split(spark.range(1000), "id").filter(splitting.IS_TRAIN)
    fold_sizes = Counter(
        row.fold_no
        for row in splitting.assign_random_folds(train_df, "id", 3).collect()
    )
    assert fold_sizes == {0: 267, 1: 267, 2: 266}


def test_quantile_bin_equals_number_of_quantiles_exceeded(spark):
    prices_df = create_small_dataframe(
        spark, zip([1.0, 2.0, 2.0, 2.0, 5.0, 6.0, 7.0]), "price double"
    )
    binned_df = splitting.assign_quantile_bins(prices_df, "price", 4, "band")
    assert [row.band for row in sorted(binned_df.collect())] == [0, 0, 0, 0, 2, 2, 3]
