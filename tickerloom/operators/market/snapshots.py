"""Price snapshots: point-in-time prices for every listed symbol."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    when,
)

from tickerloom.operators.common.keyed import first_per_key, with_exists_flag
from tickerloom.session import get_shuffle_partitions

SNAPSHOT_SCHEMA = "polled_at timestamp, symbol string, price double"


def live_snapshot(
    symbols: DataFrame, quotes: DataFrame, taken_at: datetime
) -> DataFrame:
    """Return each symbol's live price, or null, with the run timestamp."""
    return symbols.join(quotes, "symbol", "left").select(
        lit(taken_at).alias("taken_at"), "symbol", col("match_price").alias("price")
    )


def build_snapshot_messages(quotes: DataFrame, taken_at: datetime) -> DataFrame:
    """Build one live price message per symbol, so message size is independent of symbol count."""
    body = struct(
        lit(taken_at).alias("time"), "symbol", col("current_price").alias("price")
    )
    payload = to_json(body, {"ignoreNullFields": "false", "timeZone": "UTC"})
    return quotes.select(col("symbol").alias("key"), payload.alias("payload"))


def prices_per_poll(boards: DataFrame) -> DataFrame:
    """Return the first price per poll and symbol from `normalise_boards`, even if it is null."""
    prices = boards.select(
        "polled_at", "symbol", "row_seq", col("match_price").alias("price")
    )
    return first_per_key(prices, ["polled_at", "symbol"], "row_seq").drop("row_seq")


def poll_snapshots(boards: DataFrame, symbols: DataFrame) -> DataFrame:
    """Build one snapshot per poll, with a row for every symbol in `symbols`.

    This is a cross join of polls and symbols. Symbols are hashed into one bucket per shuffle
    partition and each poll time is replicated to every bucket, so the output is spread across all
    tasks and neither side has to fit on a single executor.
    """
    num_buckets = get_shuffle_partitions(boards.sparkSession)
    polls = boards.select("polled_at").distinct()
    polls = polls.withColumn("lane", explode(sequence(lit(0), lit(num_buckets - 1))))
    symbols = symbols.withColumn("lane", pmod(F.hash("symbol"), lit(num_buckets)))
    grid = symbols.repartitionById(num_buckets, "lane").join(
        polls.repartitionById(num_buckets, "lane"), "lane"
    )
    return grid.join(prices_per_poll(boards), ["polled_at", "symbol"], "left").drop(
        "lane"
    )


def pivot_snapshots(snapshots: DataFrame, watch_list: Sequence[str]) -> DataFrame:
    """Pivot to one row per poll, with a price column for each symbol in the watch list."""
    symbol = col("symbol")
    prices = [
        F.max(when(symbol == name, col("price"))).alias(name) for name in watch_list
    ]
    return snapshots.groupBy("polled_at").agg(*prices)


def snapshot_coverage(
    boards: DataFrame, symbols: DataFrame, assets: DataFrame
) -> DataFrame:
    """Count the listed `symbols` that have a price in each poll, and how many are assets."""
    listed = with_exists_flag(symbols, assets.select("symbol"), "is_asset")
    is_priced = col("price").isNotNull() & col("is_asset").isNotNull()
    counts = (
        prices_per_poll(boards)
        .join(listed, "symbol", "left")
        .groupBy("polled_at")
        .agg(
            count_if(is_priced).alias("priced_count"),
            count_if(is_priced & col("is_asset")).alias("priced_assets"),
        )
    )
    return counts.select(
        "polled_at",
        symbols.agg(count("*")).scalar().alias("listed_count"),
        assets.agg(count("*")).scalar().alias("asset_count"),
        "priced_count",
        "priced_assets",
    )
