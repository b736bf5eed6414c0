"""Deduplication and data quality checks for the vendor's raw daily bars."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    greatest,
    lag,
    least,
    max_by,
    struct,
    when,
)

from tickerloom.functions.columns import in_range
from tickerloom.functions.numbers import finite
from tickerloom.operators.common.keyed import last_per_key

BAR_KEY = ("symbol", "bar_date")
OHLCV = ("open", "high", "low", "close", "volume")


def get_latest_bars(
    raw_bars: DataFrame,
    symbols: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return the latest loaded bar per symbol and date, with non-finite values set to null.

    A revision replaces the entire earlier row. However often a symbol was loaded, the result has
    at most one row for it per calendar day, which bounds all downstream per-symbol work.
    """
    bars = filter_symbols(
        _normalise_bars(raw_bars).filter(in_range("bar_date", start, end)), symbols
    )
    return last_per_key(bars, BAR_KEY, "load_seq")


def daily_closes(raw_bars: DataFrame) -> DataFrame:
    """Return the daily close from `get_latest_bars`, the only price that indicators need."""
    return get_latest_bars(raw_bars).select(*BAR_KEY, "close")


def filter_symbols(df: DataFrame, symbols: Sequence[str] | None) -> DataFrame:
    """Filter to the given symbols, or return all rows if `symbols` is None."""
    return df if symbols is None else df.filter(col("symbol").isin(list(symbols)))


def compute_feed_quality(raw_bars: DataFrame) -> DataFrame:
    """Compute each symbol's date coverage and counts of revised, missing and invalid prices.

    A close is revised if the vendor sent different values for the same day. A bar counts towards
    `impossible_bars` if any of its prices falls outside its low-high range.
    """
    daily_bars = (
        _normalise_bars(raw_bars)
        .groupBy(*BAR_KEY)
        .agg(
            F.count("*").alias("landings"),
            (F.min("close") < F.max("close")).alias("revised"),
            *[max_by(name, "load_seq").alias(name) for name in OHLCV],
        )
    )
    previous_date = lag("bar_date").over(
        Window.partitionBy("symbol").orderBy("bar_date")
    )
    prices = ("open", "high", "low", "close")
    is_invalid = (col("high") < greatest(*prices)) | (col("low") > least(*prices))
    return (
        daily_bars.withColumn("gap", datediff("bar_date", previous_date))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("bar_count"),
            F.min("bar_date").alias("first_date"),
            F.max("bar_date").alias("last_date"),
            F.max("gap").alias("longest_gap_days"),
            count_if(col("landings") > 1).alias("resent_days"),
            count_if("revised").alias("revised_closes"),
            count_if(col("close").isNull()).alias("missing_closes"),
            count_if(is_invalid).alias("impossible_bars"),
        )
    )


def compare_histories(published: DataFrame, vendor: DataFrame) -> DataFrame:
    """Reconcile published and vendor closes, returning mismatch counts for symbols that differ."""

    def select_closes(bars: DataFrame, alias: str) -> DataFrame:
        return bars.select(*BAR_KEY, struct("close").alias(alias))

    published_bar = col("ours")
    vendor_bar = col("theirs")
    bar_date = col("bar_date")
    mismatch_counts = {
        "missing_days": count_if(published_bar.isNull()),
        "extra_days": count_if(vendor_bar.isNull()),
        "changed_closes": count_if(published_bar != vendor_bar),
    }
    return (
        select_closes(published, "ours")
        .join(select_closes(vendor, "theirs"), list(BAR_KEY), "full")
        .groupBy("symbol")
        .agg(
            F.max(when(published_bar.isNotNull(), bar_date)).alias("published_until"),
            F.max(when(vendor_bar.isNotNull(), bar_date)).alias("vendor_until"),
            *[count.alias(name) for name, count in mismatch_counts.items()],
        )
        .filter(greatest(*mismatch_counts) > 0)
    )


def _normalise_bars(raw_bars: DataFrame) -> DataFrame:
    return raw_bars.filter(col("symbol").isNotNull() & col("time").isNotNull()).select(
        "symbol",
        col("time").alias("bar_date"),
        "load_seq",
        *[finite(name).alias(name) for name in OHLCV],
    )
