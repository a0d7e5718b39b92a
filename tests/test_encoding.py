from __future__ import annotations

import re
import sys

import pytest

from ridgebeam.operators import columns, profiling, vectors
from ridgebeam.operators.encoding import Encoder, fit_ranges, min_max_scale
from ridgebeam.roles import Roles
from ridgebeam.runtime import create_small_dataframe
from tests.support import INF, NAN, assert_same_rows, plan_of

ROLES = Roles("id", ("1st.area", "flat"), ("kind", "code"), "price")
SCHEMA = "id bigint, `1st.area` double, flat int, kind string, code int, price double"
TRAINING_ROWS = [
    (1, 10.0, 7, "b", 20, 1.0),
    (2, None, 7, "B", 120, NAN),
    (3, 40.0, 7, None, 60, 3.0),
    (4, INF, 7, "unknown", None, None),
]
INFERENCE_ROWS = [(5, 80.0, 9, "b", 70, None), (6, -20.0, 7, "new", None, None)]


@pytest.fixture(scope="module")
def training(spark):
    return create_small_dataframe(spark, TRAINING_ROWS, SCHEMA)


@pytest.fixture(scope="module")
def later(spark):
    return create_small_dataframe(spark, INFERENCE_ROWS, SCHEMA)


@pytest.fixture(scope="module", params=[1000, 2], ids=["inlined", "joined"])
def encoder(training, request):
    return Encoder.fit(training, ROLES, inline_levels=request.param)


def test_slots_are_ordered_by_column_then_code_point(encoder):
    assert encoder.width == 9
    assert_same_rows(
        encoder.feature_map,
        [
            (0, "1st.area", None, 4, 0.0, 40.0),
            (1, "flat", None, 4, 7.0, 7.0),
            (2, "kind", "B", 1, None, None),
            (3, "kind", "b", 1, None, None),
            (4, "kind", "unknown", 2, None, None),
            (5, "code", "120", 1, None, None),
            (6, "code", "20", 1, None, None),
            (7, "code", "60", 1, None, None),
            (8, "code", "unknown", 1, None, None),
        ],
    )


def test_vectors_are_unclipped_and_skip_unseen_categories(encoder, training, later):
    assert_same_rows(
        encoder.encode(training.union(later)).select("id", "slots", "feature_values"),
        [
            (1, [0, 3, 6], [0.25, 1.0, 1.0]),
            (2, [2, 5], [1.0, 1.0]),
            (3, [0, 4, 7], [1.0, 1.0, 1.0]),
            (4, [4, 8], [1.0, 1.0]),
            (5, [0, 1, 3], [2.0, 2.0, 1.0]),
            (6, [0, 8], [-0.5, 1.0]),
        ],
    )


def test_one_hot_indices_are_zero_based(encoder, later):
    assert_same_rows(
        encoder.one_hot(later),
        [
            (5, "kind", "b", 1),
            (5, "code", "70", None),
            (6, "kind", "new", None),
            (6, "code", "unknown", 6),
        ],
    )


def test_coverage_counts_out_of_range_values_and_unseen_categories(encoder, later):
    assert_same_rows(
        profiling.encoder_coverage(later, encoder),
        [
            ("1st.area", 2, 1, 1, 0, None),
            ("flat", 2, 0, 1, 0, None),
            ("kind", 2, 0, 0, 1, "new"),
            ("code", 2, 0, 0, 1, "70"),
        ],
    )


def test_low_cardinality_encoding_does_not_shuffle(training, store):
    stored_df = store.write("rows", training)
    assert "Exchange" not in plan_of(Encoder.fit(stored_df, ROLES).encode(stored_df))


def test_encodes_categories_with_special_characters(spark):
    # Synthetic edge cases: quotes, escapes, variable substitution, and composed/decomposed accents.
    categories = [
        "",
        " ",
        "it's",
        'a "b"',
        "back\\slash\\",
        "\\u0041",
        "${env:HOME}",
        "%_",
        "a\nb",
    ]
    categories += [
        "\0",
        "é",
        "e\N{COMBINING ACUTE ACCENT}",
        "\N{FULLWIDTH TILDE}",
        "\U0001f3e0",
    ]
    df = create_small_dataframe(
        spark, enumerate(sorted(categories)), "id int, kind string"
    )
    encoded_df = Encoder.fit(df, Roles("id", (), ("kind",), "price")).encode(df)
    assert sorted((row.id, row.slots) for row in encoded_df.collect()) == [
        (i, [i]) for i in range(len(categories))
    ]


def test_encodes_numeric_only_features(training):
    encoded_df = Encoder.fit(training, Roles("id", ("1st.area",), (), "price")).encode(
        training
    )
    assert [row.feature_values for row in sorted(encoded_df.collect())] == [
        [0.25],
        [],
        [1.0],
        [],
    ]


def test_unscaled_encoder_preserves_raw_values(training):
    encoded_df = (
        Encoder.fit(training, ROLES).unscaled().encode(training.filter("id = 1"))
    )
    assert encoded_df.first().feature_values == [10, 7, 1, 1]


def test_min_max_imputes_before_scaling_and_maps_constants_to_zero(training):
    scaled_df = min_max_scale(training, fit_ranges(training, ROLES)).select(
        "id", "`1st.area`", "flat"
    )
    assert_same_rows(
        scaled_df, [(1, 0.25, 0.0), (2, 0.0, 0.0), (3, 1.0, 0.0), (4, 0.0, 0.0)]
    )


def test_min_max_handles_full_double_range(spark):
    df = create_small_dataframe(spark, enumerate([-INF, NAN, INF]), "id int, x double")
    df = columns.replace_non_finite(df, ["x"])
    scaled_df = min_max_scale(df, fit_ranges(df, Roles("id", ("x",), (), "price")))
    assert_same_rows(scaled_df, [(0, 0.0), (1, 0.5), (2, 1.0)])


def test_wide_format_expands_vectors_into_named_columns(training):
    encoder = Encoder.fit(training, ROLES)
    wide_df = vectors.to_wide_format(
        encoder.encode(training), encoder.features(), "id", "price"
    )
    wide_df = columns.clean_column_names(wide_df)
    assert wide_df.columns[:6] == [
        "id",
        "1st.area",
        "flat",
        "kind_B",
        "kind_b#4",
        "kind_unknown",
    ]
    assert tuple(wide_df.filter("id = 1").first()) == (
        1,
        0.25,
        0,
        0,
        1,
        0,
        0,
        1,
        0,
        0,
        1.0,
    )


def test_non_finite_values_are_zero_filled_or_clamped(spark):
    df = create_small_dataframe(
        spark, enumerate([None, NAN, INF, -INF, -2.5]), "id int, x double"
    )
    cleaned = [row.x for row in sorted(columns.replace_non_finite(df, ["x"]).collect())]
    assert cleaned == [0, 0, sys.float_info.max, -sys.float_info.max, -2.5]


def test_names_are_suffixed_only_on_collision(spark):
    raw_names = ["a,b", "c (d)", "e[0]", "x(", "X[", "x_#4", "1st. floor"]
    names_df = columns.with_unique_names(
        create_small_dataframe(spark, enumerate(raw_names), "slot int, raw_name string")
    )
    unique_names = [row.unique_name for row in sorted(names_df.collect())]
    assert unique_names == [
        "acommab",
        "c _d_",
        "e_0_",
        "x_",
        "X_##4",
        "x_#4",
        "1st. floor",
    ]


def test_rejects_overlapping_roles_and_missing_columns(training):
    with pytest.raises(ValueError, match="more than one role: price"):
        Roles("id", ("price",), (), "price")
    with pytest.raises(ValueError, match="lacks these columns: code, flat"):
        columns.select_by_role(training.drop("flat", "code"), ROLES)


def test_category_join_is_salted_to_avoid_skew(training, later, monkeypatch):
    encoder = Encoder.fit(training, ROLES, inline_levels=2)
    expected_tables = (
        encoder.one_hot(later).toArrow(),
        encoder.encode(training).toArrow(),
    )
    monkeypatch.setattr("ridgebeam.runtime.BROADCAST_ROWS", 0)
    for salted_df, expected in zip(
        (encoder.one_hot(later), encoder.encode(training)), expected_tables
    ):
        assert re.search(
            r"Join \[source_column#\d+, category#\d+, _salt", plan_of(salted_df)
        )
        assert_same_rows(salted_df, expected)
