"""Statistics over all trades: calendar facets, distinct traders, order sizes and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    substring_index,
    trunc,
    when,
)

from tickerloom.functions.dates import LOCAL_ZONE, local_date, format_month
from tickerloom.functions.numbers import total
from tickerloom.operators.common.keyed import lookup
from tickerloom.operators.portfolio.positions import (
    POSITION_KEY,
    is_buy,
    position_deltas,
    trade_value,
    with_owner,
)
from tickerloom.session import checkpoint

TRADE_TERMS = (
    *POSITION_KEY,
    "transaction_type",
    "quantity",
    "price",
    "transaction_date",
)
SIZE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Amounts below this have at most 15 digits including cents, so they round-trip through a double.
_EXACT_DOUBLE_LIMIT = 10**13


def calendar_facets(trades: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Aggregate counts and stored totals by local year, month and day, per side and asset type.

    Trades are aggregated once by day; months and years are rolled up from that smaller result.
    """
    facet_cols = ("transaction_type", "asset_type")
    daily_totals = trades.groupBy(
        local_date("transaction_date", zone).alias("day"), *facet_cols
    ).agg(count("*").alias("trade_count"), F.sum("total_amount").alias("total_amount"))
    day = col("day").cast("string")
    periods = [
        struct(
            lit(level).alias("level"),
            substring_index(day, "-", num_parts).alias("period"),
        )
        for num_parts, level in enumerate(("year", "month", "day"), start=1)
    ]
    return (
        daily_totals.select("*", inline(array(*periods)))
        .groupBy("level", "period", *facet_cols)
        .agg(
            F.sum("trade_count").alias("trade_count"),
            total(F.sum("total_amount")).alias("total_amount"),
        )
    )


def estimate_active_traders(
    trades: DataFrame, portfolios: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Estimate distinct traders per asset, by local month and for `all` time.

    Monthly HyperLogLog sketches (2**13 registers, about 1% standard error) are merged into the
    all-time sketch. This scans the trades once and avoids shuffling trader IDs for the count.
    """
    month = trunc(local_date("transaction_date", zone), "month").alias("month")
    monthly_sketches = (
        with_owner(trades, portfolios)
        .groupBy("asset_id", month)
        .agg(
            count("*").alias("trade_count"),
            hll_sketch_agg("user_id", 13).alias("sketch"),
        )
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        monthly_sketches.withColumn(
            "period", explode(array(format_month("month"), lit("all")))
        )
        .groupBy("asset_id", "period")
        .agg(F.sum("trade_count").alias("trade_count"), estimate.alias("traders"))
    )


def size_quantiles(trades: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate `SIZE_QUANTILES` of trade value per asset and side, returning observed values.

    The relative rank error is at most 1 / `accuracy`. Sketches store doubles; if any estimate is
    too large to retain cent precision, a second pass looks up the exact values.
    """
    keys = ["asset_id", "side"]
    side = when(is_buy(), "buy").otherwise("sell").alias("side")
    sizes = trades.select("asset_id", side, trade_value().alias("size"))
    size = col("size")
    size_as_double = col("size").cast("double")
    quantiles = percentile_approx(
        size_as_double, list(SIZE_QUANTILES.values()), accuracy
    )
    estimates = checkpoint(
        sizes.groupBy(*keys).agg(
            count("*").alias("trade_count"),
            *[quantiles[idx].alias(name) for idx, name in enumerate(SIZE_QUANTILES)],
            total(F.max(size)).alias("max_size"),
        )
    )
    if estimates.filter(
        greatest(*map(F.abs, SIZE_QUANTILES)) >= _EXACT_DOUBLE_LIMIT
    ).isEmpty():
        return estimates.withColumns({name: total(name) for name in SIZE_QUANTILES})
    exact_values = [
        total(F.min(when(size_as_double == col(name), size))).alias(name)
        for name in SIZE_QUANTILES
    ]
    grouped = lookup(sizes, estimates, keys).groupBy(*keys, "trade_count", "max_size")
    return grouped.agg(*exact_values).select(*estimates.columns)


def find_duplicate_trades(trades: DataFrame) -> DataFrame:
    """Return one row per duplicated trade, with its duplicate count and excess quantity.

    Trades are duplicates if they match on position, side, quantity, price and timestamp.
    """
    duplicate_count = col("copies")
    return (
        trades.groupBy(*TRADE_TERMS)
        .agg(F.min("trade_id").alias("trade_id"), (count("*") - 1).alias("copies"))
        .filter(duplicate_count > 0)
        .select(
            "trade_id",
            *TRADE_TERMS,
            duplicate_count,
            (duplicate_count * position_deltas()["net_quantity"]).alias(
                "excess_quantity"
            ),
        )
    )
