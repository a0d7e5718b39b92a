"""Data profiling queries for the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridgebeam.housing import HOMES
from ridgebeam.operators import correlation, profiling
from ridgebeam.operators.encoding import Encoder
from ridgebeam.operators.pairing import get_latest_listings
from ridgebeam.sources.tables import read_table


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the presence and frequency of null or NaN values in each column of homes."""
    return profiling.missing_profile(read_table(spark, data_dir, "homes"))


def shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dimensions of homes and each column's type, role and encoded width."""
    return profiling.shape_profile(read_table(spark, data_dir, "homes"), HOMES)


def approx_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts per column, as a cheap check for cardinality too high to encode."""
    return profiling.approx_level_counts(read_table(spark, data_dir, "homes"))


def encoder_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-range values and unseen categories in current listings.

    Either indicates that the encoder fitted on homes needs refitting.
    """
    encoder = Encoder.fit(read_table(spark, data_dir, "homes"), HOMES)
    listings = get_latest_listings(read_table(spark, data_dir, "listings"))
    return profiling.encoder_coverage(listings, encoder).withColumnRenamed(
        "n_rows", "n_listings"
    )


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among the numeric columns and price, using pairwise-complete rows."""
    homes = read_table(spark, data_dir, "homes")
    return correlation.pearson_matrix(homes, [*HOMES.numeric, HOMES.label])


def feature_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each encoded feature's correlation with sale price, for initial feature screening."""
    return correlation.label_correlations(read_table(spark, data_dir, "homes"), HOMES)
