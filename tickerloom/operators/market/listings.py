"""Helpers for the vendor's listings, which may contain duplicate tickers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickerloom.operators.common.keyed import lookup, first_per_key, last_per_key

UNKNOWN_SECTOR = "Unknown"


def listed_symbols(listings: DataFrame) -> DataFrame:
    """Return the distinct tickers as a `symbol` column."""
    return _key_by_symbol(listings).select("symbol").distinct()


def first_listings(listings: DataFrame) -> DataFrame:
    """Return each ticker's first listing by `listing_pos`, keyed by `symbol`."""
    return first_per_key(_key_by_symbol(listings), "symbol", "listing_pos")


def get_latest_listings(listings: DataFrame) -> DataFrame:
    """Return each ticker's last listing by `listing_pos`, keyed by `symbol`."""
    return last_per_key(_key_by_symbol(listings), "symbol", "listing_pos")


def missing_symbols(df: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the rows whose symbol is not in `listings`."""
    return lookup(df, listed_symbols(listings), "symbol", "left_anti")


def _key_by_symbol(listings: DataFrame) -> DataFrame:
    return listings.filter(col("ticker").isNotNull()).withColumnRenamed(
        "ticker", "symbol"
    )
