"""Settle orders in submission order against running cash and share balances."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when

from tickerloom.functions.columns import first_match
from tickerloom.functions.dates import LOCAL_ZONE, local_midnight
from tickerloom.functions.numbers import total
from tickerloom.operators.common.cover import Leg, apply_if_covered
from tickerloom.operators.common.keyed import lookup
from tickerloom.operators.common.requests import SENT_ORDER
from tickerloom.operators.market.assets import assets_by_symbol
from tickerloom.operators.portfolio.orders import with_opening_balances
from tickerloom.operators.portfolio.positions import trade_value, with_trade_ids

_HOLDING = ("portfolio_id", "symbol")
_ORDER_FIELDS = (
    *SENT_ORDER,
    "user_id",
    *_HOLDING,
    "side",
    "quantity",
    "price",
    "trade_date",
)


def settle_orders(
    orders: DataFrame, users: DataFrame, totals: DataFrame, largest: float = math.inf
) -> DataFrame:
    """Return each validated order with its `outcome` and resulting cash and share balances.

    A user's portfolios share one wallet, so orders are sequential per user and independent
    across users. A buy requires sufficient cash and a sell requires sufficient shares. Pass
    `largest` if you know an upper bound on the number of orders per user.
    """
    orders_with_balances = with_opening_balances(orders, users, totals).select(
        *_ORDER_FIELDS,
        col("reject_reason").isNull().alias("is_valid"),
        total("balance").alias("cash"),
        col("held").alias("holding"),
    )
    is_valid = col("is_valid")
    is_buy = col("side") == "buy"
    quantity = col("quantity")
    share_delta = first_match((~is_valid, 0), (is_buy, quantity), otherwise=-quantity)
    position_key = when(is_valid, concat_ws(" ", *_HOLDING)).otherwise("")
    legs = {
        "cash": Leg(
            lit(""), col("cash"), -share_delta * col("price"), is_valid & is_buy
        ),
        "holding": Leg(position_key, col("holding"), share_delta, is_valid & ~is_buy),
    }
    outcome = first_match(
        (~is_valid, "invalid"),
        (col("covered"), "booked"),
        (is_buy, "no_cash"),
        otherwise="no_shares",
    )
    return apply_if_covered(
        orders_with_balances, "user_id", SENT_ORDER, legs, largest
    ).select(
        *_ORDER_FIELDS,
        outcome.alias("outcome"),
        *[when(is_valid, col(name)).alias(f"{name}_after") for name in legs],
    )


def filter_booked(settled: DataFrame) -> DataFrame:
    """Keep the settled orders that were successfully booked."""
    return settled.filter(col("outcome") == "booked")


def booked_trades(
    settled: DataFrame,
    totals: DataFrame,
    assets: DataFrame,
    *retired_ids: DataFrame,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Convert booked orders to trades, timestamped at local midnight of their trade date."""
    booked = lookup(
        filter_booked(settled), assets_by_symbol(assets, "asset_id"), "symbol"
    )
    return with_trade_ids(booked, "request_id", totals, *retired_ids).withColumns(
        {
            "transaction_type": col("side"),
            "total_amount": trade_value(),
            "transaction_date": local_midnight("trade_date", zone),
            "notes": lit(""),
        }
    )


def cash_changes(settled: DataFrame) -> DataFrame:
    """Return the signed `change` to the user's wallet balance for each booked order."""
    change = when(col("side") == "buy", -trade_value()).otherwise(trade_value())
    return filter_booked(settled).select("user_id", change.alias("change"))
