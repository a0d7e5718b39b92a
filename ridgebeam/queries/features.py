"""Data cleaning, dataset splitting and feature encoding queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridgebeam.housing import HOMES
from ridgebeam.operators import box_cox, columns, encoding, splitting
from ridgebeam.operators.encoding import Encoder
from ridgebeam.operators.pairing import (
    combine_listings_and_closings,
    get_latest_listings,
)
from ridgebeam.operators.vectors import to_wide_format
from ridgebeam.plans import preparation
from ridgebeam.runtime import repartition_if_small
from ridgebeam.sources.store import Store
from ridgebeam.sources.tables import read_table


def cast_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the key, features and label, casting numerics to double and categoricals to string."""
    homes = read_table(spark, data_dir, "homes")
    return columns.cast_by_role(columns.select_by_role(homes, HOMES), HOMES)


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each home's features without the label, filling missing values with 0 or 'unknown'."""
    filled = columns.fill_missing(read_table(spark, data_dir, "homes"), HOMES)
    return filled.selectExpr(HOMES.key, *HOMES.features)


def replace_non_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing numeric values in homes with 0 and clip infinities to the finite double range."""
    numeric_columns = [*HOMES.numeric, HOMES.label]
    homes = read_table(spark, data_dir, "homes").selectExpr(HOMES.key, *numeric_columns)
    return columns.replace_non_finite(homes, numeric_columns)


def clean_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitise encoded feature names into unique column names that training libraries accept."""
    features = Encoder.fit(read_table(spark, data_dir, "homes"), HOMES).features()
    return columns.with_unique_names(
        features.selectExpr("slot", "feature_name AS raw_name")
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically hold out exactly 20% of the homes and write both splits."""
    homes = read_table(spark, data_dir, "homes")
    split_df = preparation.write_split(
        homes, "home_id", Store.for_job(spark, "train_test_split")
    )
    return split_df.select("home_id", "sale_price", "split_name")


def stable_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 20% of the homes, keeping split assignments stable as the table grows."""
    return splitting.stable_split(
        read_table(spark, data_dir, "homes").select("home_id"), "home_id"
    )


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the labelled homes in ID order and assign them to three contiguous folds."""
    homes = columns.filter_labelled(read_table(spark, data_dir, "homes"), "sale_price")
    return splitting.assign_folds_with_row_numbers(
        homes.select("home_id"), "home_id", 3
    )


def combine_features_and_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join current listings to closing prices, keeping unmatched rows, and write the result."""
    combined = combine_listings_and_closings(
        read_table(spark, data_dir, "listings"), read_table(spark, data_dir, "closings")
    )
    return (
        Store.for_job(spark, "combine_features_and_labels")
        .write("combined", combined)
        .select(
            "listing_id",
            "found_in",
            "revision",
            "neighborhood",
            "gr_liv_area",
            "closing_id",
            "sale_price",
        )
    )


def feature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the encoders on homes and write each slot's source column and category or range."""
    encoder = Encoder.fit(read_table(spark, data_dir, "homes"), HOMES)
    return Store.for_job(spark, "feature_map").write("feature_map", encoder.feature_map)


def one_hot_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode current listings; categories not seen in homes set no indicator."""
    encoder = Encoder.fit(read_table(spark, data_dir, "homes"), HOMES).keyed_by(
        "listing_id"
    )
    return encoder.one_hot(get_latest_listings(read_table(spark, data_dir, "listings")))


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in the numeric columns of homes and scale the columns to [0, 1]."""
    numeric_df = read_table(spark, data_dir, "homes").selectExpr(
        "home_id", *HOMES.numeric
    )
    return encoding.min_max_scale(numeric_df, encoding.fit_ranges(numeric_df, HOMES))


def box_cox_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the Box-Cox lambda that brings each numeric column closest to a normal distribution."""
    return box_cox.fit(read_table(spark, data_dir, "homes"), HOMES)


def box_cox_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a fitted Box-Cox transform to the numeric columns of homes, instead of min-max scaling."""
    numeric_df = read_table(spark, data_dir, "homes").selectExpr(
        "home_id", *HOMES.numeric
    )
    return preparation.power_transform(
        numeric_df, HOMES, Store.for_job(spark, "box_cox_transform")
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a sparse vector of scaled numeric and one-hot features per home, with its label."""
    homes = read_table(spark, data_dir, "homes")
    store = Store.for_job(spark, "assemble_features")
    vectors, encoder = preparation.assemble_features(homes, HOMES, store)
    return vectors.selectExpr(
        "home_id", f"{encoder.width} AS width", "slots", "feature_values", "label"
    )


def wide_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return homes with one safely named column per feature, for tools without vector support."""
    homes = read_table(spark, data_dir, "homes")
    encoder = Encoder.fit(homes, HOMES)
    wide_df = to_wide_format(
        repartition_if_small(encoder.encode(homes)),
        encoder.features(),
        "home_id",
        "sale_price",
    )
    return columns.clean_column_names(wide_df)


def train_fitted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all homes with encoders fitted only on the training split, to avoid data leakage."""
    homes = splitting.stable_split(read_table(spark, data_dir, "homes"), "home_id")
    encoder = Encoder.fit(homes.filter(splitting.IS_TRAIN), HOMES)
    vectors = encoder.encode(homes).selectExpr(
        "home_id", "split_name", f"{encoder.width} AS width", "slots", "feature_values"
    )
    return vectors.filter("width > 0")
