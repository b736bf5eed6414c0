"""Void trades that were booked in error.

Unlike deleting a portfolio's trades, voiding a trade also reverses its cash movement.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tickerloom.functions.numbers import total
from tickerloom.operators.common.changes import GENERATED_ID_START
from tickerloom.operators.common.keyed import lookup
from tickerloom.operators.portfolio.positions import POSITION_KEY, position_deltas
from tickerloom.operators.portfolio.trade_stats import (
    TRADE_TERMS,
    find_duplicate_trades,
)


def find_voidable_duplicates(
    trades: DataFrame, excluded_ids: Sequence[int] = ()
) -> DataFrame:
    """Return the duplicates counted by `find_duplicate_trades`, except those in `excluded_ids`.

    Trades booked by jobs are never duplicates, since each comes from a distinct request. Detection
    uses an aggregation and a join, so it handles any number of duplicates per order.
    """
    trade_id = col("trade_id")
    candidates = trades.filter(trade_id < GENERATED_ID_START)
    originals = find_duplicate_trades(candidates).select(
        *TRADE_TERMS, trade_id.alias("original_id")
    )
    duplicates = lookup(candidates, originals, TRADE_TERMS, "inner").filter(
        "trade_id > original_id"
    )
    return duplicates.filter(~trade_id.isin(*excluded_ids)).select(*trades.columns)


def compute_refunds(voided: DataFrame) -> DataFrame:
    """Compute `voided_trades` and the net `refund` per position; voided sells count as negative."""
    amount_paid = position_deltas()["net_quantity"] * col("price")
    return voided.groupBy(*POSITION_KEY).agg(
        count("*").alias("voided_trades"), total(F.sum(amount_paid)).alias("refund")
    )
