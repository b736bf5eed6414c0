"""Validate buy and sell orders and check them against cash and holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, when

from tickerloom.functions.columns import first_match, is_true
from tickerloom.functions.dates import local_date, strict_date
from tickerloom.functions.numbers import zero_if_null, total
from tickerloom.functions.text import empty_if_null
from tickerloom.operators.common.keyed import lookup
from tickerloom.operators.common.requests import extract_forms
from tickerloom.operators.market.assets import assets_by_symbol
from tickerloom.operators.portfolio.positions import trade_value
from tickerloom.schemas import MAX_SYMBOL_LENGTH, MONEY_TYPE, TRADE_SIDES


def validate_orders(
    requests: DataFrame, portfolios: DataFrame, assets: DataFrame
) -> DataFrame:
    """Apply order defaults and set `reject_reason` to the first failed rule, or null if valid.

    A buy without a price uses the asset's current price. An unparseable date defaults to the UTC
    date of `sent_at`. A symbol with no asset yet gets a null `asset_id` but is not rejected.
    """
    side = col("action").alias("side")
    orders = extract_forms(
        requests, TRADE_SIDES, "sent_at", side, "user_id", "portfolio_id", "trade.*"
    )
    owners = portfolios.select("portfolio_id", col("user_id").alias("owner_id"))
    orders = lookup(
        orders, assets_by_symbol(assets, "asset_id", "current_price"), "symbol"
    )
    orders = orders.join(owners, "portfolio_id", "left")

    order_price = zero_if_null("price")
    market_price = col("current_price")
    is_market_buy = (col("side") == "buy") & (order_price == 0) & (market_price > 0)
    defaults = {
        "price": when(is_market_buy, market_price).otherwise(order_price),
        "trade_date": coalesce(
            strict_date("transaction_date"), local_date("sent_at", "UTC")
        ),
    }
    reason = first_match(
        (~is_true(col("owner_id") == col("user_id")), "portfolio"),
        (~length(empty_if_null("symbol")).between(1, MAX_SYMBOL_LENGTH), "symbol"),
        (zero_if_null("quantity") <= 0, "quantity"),
        (col("price") <= 0, "price"),
    )
    return (
        orders.withColumns(defaults)
        .withColumn("reject_reason", reason)
        .withColumn(
            "total_amount", when(col("reject_reason").isNull(), total(trade_value()))
        )
        .drop("transaction_date", "current_price", "owner_id")
    )


def with_opening_balances(
    orders: DataFrame, users: DataFrame, totals: DataFrame
) -> DataFrame:
    """Add the user's stored `balance` and the quantity `held` in `totals` to each order."""
    holdings = totals.select(
        "portfolio_id", "asset_id", col("net_quantity").alias("held")
    )
    return (
        lookup(orders, holdings, ["portfolio_id", "asset_id"])
        .join(users.select("user_id", "balance"), "user_id", "left")
        .withColumns({"balance": zero_if_null("balance"), "held": zero_if_null("held")})
    )


def precheck_orders(orders: DataFrame) -> DataFrame:
    """Check each valid order against its opening balances.

    Orders are checked independently, so several may pass against the same cash.
    """
    is_buy = col("side") == "buy"
    outcome = first_match(
        (is_buy & (col("balance") < col("total_amount")), "no_cash"),
        (~is_buy & (col("held") < col("quantity")), "no_shares"),
        otherwise="ok",
    )
    balance = col("balance").cast(MONEY_TYPE)
    return orders.filter(col("reject_reason").isNull()).select(
        "request_id",
        "side",
        "quantity",
        "price",
        balance,
        "held",
        outcome.alias("outcome"),
    )
