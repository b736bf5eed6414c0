"""Manually entered trades, which are booked without checking cash or holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tickerloom.functions.columns import first_match, is_true
from tickerloom.functions.dates import parse_local_timestamp
from tickerloom.functions.numbers import zero_if_null, to_money
from tickerloom.functions.text import empty_if_null
from tickerloom.operators.common.keyed import lookup, with_exists_flag
from tickerloom.operators.common.requests import FORM_ORDER
from tickerloom.operators.common.running import running_sum, with_running_aggregates
from tickerloom.operators.portfolio.positions import (
    POSITION_KEY,
    average_price,
    position_deltas,
    trade_value,
)
from tickerloom.schemas import TRADE_SIDES


def validate_trade_forms(
    forms: DataFrame, users: DataFrame, portfolios: DataFrame, assets: DataFrame
) -> DataFrame:
    """Convert each form to a trade with an `outcome`: `booked`, or the first failed rule."""
    trades = forms.select(*FORM_ORDER, "user_id", *POSITION_KEY, "trade.*").withColumns(
        {
            "transaction_date": parse_local_timestamp("transaction_date"),
            "total_amount": to_money(trade_value()),
            "notes": empty_if_null("notes"),
        }
    )
    parent_tables = {"user": users, "portfolio": portfolios, "asset": assets}
    flagged = trades
    for name, table in parent_tables.items():
        flagged = with_exists_flag(flagged, table.select(f"{name}_id"), f"known_{name}")
    outcome = first_match(
        *[(~col(f"known_{name}"), name) for name in parent_tables],
        (~is_true(col("transaction_type").isin(*TRADE_SIDES)), "type"),
        (~is_true(col("quantity") >= 0), "quantity"),
        (~is_true(col("price") >= 0), "price"),
        (col("transaction_date").isNull(), "date"),
        (col("total_amount").isNull(), "total"),
        otherwise="booked",
    )
    return flagged.select(*trades.columns, outcome.alias("outcome"))


def compute_post_trade_positions(booked: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute the position after each booked trade, starting from the stored `totals`."""
    deltas = position_deltas()
    sums = {name: running_sum(delta) for name, delta in deltas.items()}
    stored = totals.select(*POSITION_KEY, struct(*deltas).alias("stored"))
    running = lookup(
        with_running_aggregates(booked, POSITION_KEY, FORM_ORDER, **sums),
        stored,
        POSITION_KEY,
    )
    updated_totals = {
        name: zero_if_null(name) + zero_if_null(f"stored.{name}") for name in deltas
    }
    return running.withColumns(updated_totals).select(
        "form_id",
        "transaction_date",
        "total_amount",
        col("net_quantity").alias("quantity_after"),
        average_price().alias("average_price_after"),
    )
