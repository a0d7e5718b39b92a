"""Join feeds that arrive separately: listings with closings, and predictions with sale prices.

Each side is deduplicated to one row per key before the join, so duplicates cannot cause fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ridgebeam.functions import values
from ridgebeam.housing import LISTINGS
from ridgebeam.operators.ranking import latest_per_key
from ridgebeam.runtime import hint_sort_merge_join

IS_VALID_PAIR = (
    f"({values.is_finite('prediction')} AND {values.is_finite('sale_price')})"
)


def get_latest_listings(listings: DataFrame) -> DataFrame:
    """Return the latest revision of each listing."""
    return latest_per_key(listings, ["listing_id"], ["revision"])


def get_latest_closings(closings: DataFrame) -> DataFrame:
    """Return the most recently received closing for each listing, regardless of its price."""
    keyed_df = closings.filter("listing_id IS NOT NULL")
    return latest_per_key(keyed_df, ["listing_id"], ["received_at", "closing_id"])


def combine_listings_and_closings(
    listings: DataFrame, closings: DataFrame, how: str = "full"
) -> DataFrame:
    """Join the latest features and labels. ``found_in`` indicates which sides had the listing."""
    features_df = get_latest_listings(listings).selectExpr(
        "listing_id", "revision", *LISTINGS.features
    )
    labels_df = get_latest_closings(closings).select(
        "listing_id", "closing_id", "closed_at", "sale_price"
    )
    found_in_expr = """CASE WHEN closing_id IS NULL THEN 'features'
        WHEN revision IS NULL THEN 'label' ELSE 'both' END AS found_in"""
    joined_df = features_df.join(labels_df, "listing_id", how)
    return joined_df.selectExpr("listing_id", found_in_expr, *joined_df.columns[1:])


def get_latest_estimates(estimates: DataFrame) -> DataFrame:
    """Return the latest attempt per run and home, filling a null ``split_name`` with 'unknown'."""
    return latest_per_key(estimates, ["run_id", "home_id"], ["attempt"]).selectExpr(
        "run_id",
        "home_id",
        "attempt",
        f"{values.level('split_name')} AS split_name",
        "prediction",
    )


def priced_estimates(
    estimates: DataFrame, homes: DataFrame, *home_columns: str
) -> DataFrame:
    """Join the latest estimates to their home's ``sale_price``, which is null for unknown homes."""
    prices_df = hint_sort_merge_join(
        homes.select("home_id", "sale_price", *home_columns)
    )
    return get_latest_estimates(estimates).join(prices_df, "home_id", "left")


def build_prediction_pairs(
    estimates: DataFrame, homes: DataFrame, *home_columns: str
) -> DataFrame:
    """Return the latest estimates whose prediction and sale price are both finite.

    There is no fallback to earlier attempts when the latest is invalid.
    """
    return priced_estimates(estimates, homes, *home_columns).filter(IS_VALID_PAIR)


def pairing_report(priced_df: DataFrame) -> DataFrame:
    """Count each run's latest estimates with and without a valid prediction-price pair."""
    return priced_df.groupBy("run_id").agg(
        expr(f"count_if({IS_VALID_PAIR}) AS paired_count"),
        expr(f"count(*) - count_if({IS_VALID_PAIR}) AS unpaired_count"),
    )
