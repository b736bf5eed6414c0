"""Compute positions from trades: quantity, average cost and market value.

The average price includes all historical buys. Sells never change it and closing a position does
not reset it, so a position reduces to three sums that are independent of trade order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, when

from tickerloom.functions.numbers import percent, total, unit_price
from tickerloom.operators.common.changes import free_id_bounds, with_new_ids
from tickerloom.operators.common.running import running_sum, with_running_aggregates

POSITION_KEY = ("portfolio_id", "asset_id")
TRADE_ORDER = ("transaction_date", "trade_id")


def is_buy() -> Column:
    """Return whether a trade is a buy. Any type other than exactly `buy` is treated as a sell."""
    return col("transaction_type") == "buy"


def trade_value() -> Column:
    """Compute quantity times price, since the stored total is not trusted."""
    return col("quantity") * col("price")


def position_deltas() -> dict[str, Column]:
    """Return a trade's contribution to each of the three position sums."""
    quantity = col("quantity").cast("bigint")
    return {
        "net_quantity": when(is_buy(), quantity).otherwise(-quantity),
        "bought_quantity": when(is_buy(), quantity),
        "bought_value": when(is_buy(), trade_value()),
    }


def position_sums() -> list[Column]:
    """Return aggregate expressions that sum `position_deltas` over trades."""
    return [F.sum(delta).alias(name) for name, delta in position_deltas().items()]


def average_price() -> Column:
    """Compute the average purchase price from the position sums, rounded to the cent."""
    return unit_price("bought_value", "bought_quantity")


def position_totals(trades: DataFrame) -> DataFrame:
    """Aggregate trades per portfolio and asset into position sums, `trade_count` and `used_ids`.

    This gives a booking job everything it needs in a single scan of the trades.
    """
    count = F.count("*").alias("trade_count")
    used_ids = free_id_bounds("trade_id").alias("used_ids")
    return trades.groupBy(*POSITION_KEY).agg(count, *position_sums(), used_ids)


def add_trades(totals: DataFrame, trades: DataFrame) -> DataFrame:
    """Incrementally update the sums from `position_totals` with new trades."""
    sums = [F.sum(name).alias(name) for name in ("trade_count", *position_deltas())]
    return totals.unionByName(position_totals(trades)).groupBy(*POSITION_KEY).agg(*sums)


def as_positions(totals: DataFrame) -> DataFrame:
    """Derive trade count, quantity and average price from position totals."""
    return totals.select(
        *POSITION_KEY,
        "trade_count",
        col("net_quantity").alias("quantity"),
        average_price().alias("average_price"),
    )


def net_positions(trades: DataFrame) -> DataFrame:
    """Compute trade count, quantity and average price per portfolio and asset."""
    return as_positions(position_totals(trades))


def with_trade_ids(
    df: DataFrame, identity_col: str, totals: DataFrame, *retired_ids: DataFrame
) -> DataFrame:
    """Assign each row a new `trade_id`, avoiding IDs used in `totals` or in `retired_ids`."""
    return with_new_ids(
        df, "trade_id", identity_col, totals.select(explode("used_ids")), *retired_ids
    )


def with_owner(df: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Add the portfolio owner's `user_id`, dropping rows with no matching portfolio."""
    return df.join(portfolios.select("portfolio_id", "user_id"), "portfolio_id")


def mark_to_market(positions: DataFrame, assets: DataFrame) -> DataFrame:
    """Add asset details, cost, value and profit, dropping positions with no matching asset."""
    asset_details = assets.select(
        "asset_id", "symbol", "name", col("type").alias("asset_type"), "current_price"
    )
    quantity = col("quantity")
    valued = positions.join(asset_details, "asset_id").withColumns(
        {
            "cost": total(quantity * col("average_price")),
            "value": total(quantity * col("current_price")),
        }
    )
    return with_profit(valued)


def with_profit(df: DataFrame) -> DataFrame:
    """Add `profit` and `profit_pct` from `value` and `cost`."""
    profit = col("value") - col("cost")
    return df.withColumns({"profit": profit, "profit_pct": percent(profit, "cost")})


def valued_positions(
    trades: DataFrame, portfolios: DataFrame, assets: DataFrame
) -> DataFrame:
    """Value each position with a matching portfolio and asset, and add its owner's `user_id`.

    Trades are aggregated before the joins to limit skew from high-volume portfolios or assets.
    """
    return with_owner(mark_to_market(net_positions(trades), assets), portfolios)


def positions_table(positions: DataFrame) -> DataFrame:
    """Select the columns of `valued_positions` that are written to storage."""
    metric_cols = ("quantity", "average_price", "cost", "value", "profit", "profit_pct")
    return positions.select(*POSITION_KEY, *metric_cols)


def filter_open_positions(positions: DataFrame) -> DataFrame:
    """Keep positions with a positive quantity, excluding closed and oversold ones."""
    return positions.filter(col("quantity") > 0)


def position_history(trades: DataFrame) -> DataFrame:
    """Compute running quantity and average price in date order, including backdated trades."""
    running_sums = {
        name: running_sum(delta) for name, delta in position_deltas().items()
    }
    projected = trades.select(
        *POSITION_KEY, *TRADE_ORDER, "transaction_type", "quantity", "price"
    )
    return with_running_aggregates(
        projected, POSITION_KEY, TRADE_ORDER, **running_sums
    ).select(
        "trade_id",
        *POSITION_KEY,
        "transaction_date",
        col("net_quantity").alias("quantity_after"),
        average_price().alias("average_price_after"),
    )
