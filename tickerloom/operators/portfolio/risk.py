"""Risk metrics by historical simulation: apply past daily returns to current holdings."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lag, unix_date

from tickerloom.functions.numbers import zero_if_null, sum_if, total
from tickerloom.operators.common.keyed import with_exists_flag
from tickerloom.operators.common.shipping import pickle_by_value
from tickerloom.operators.market.indicators import by_day
from tickerloom.operators.portfolio.daily_sums import (
    Addends,
    Holdings,
    Series,
    as_series,
    compute_daily_metrics,
)
from tickerloom.session import checkpoint


def daily_returns(closes: DataFrame) -> DataFrame:
    """Compute `move`, the simple return between a symbol's positive closes, ignoring date gaps."""
    daily_return = col("close") / lag("close").over(by_day()) - 1
    positive_closes = closes.filter(col("close") > 0)
    return positive_closes.select(
        "symbol", "bar_date", daily_return.alias("move")
    ).dropna()


def historical_risk(
    positions: DataFrame, returns: DataFrame, one_day_in: int = 20
) -> DataFrame:
    """Compute daily P&L volatility, worst loss and value at risk (VaR) per portfolio.

    The VaR tail probability is 1 / `one_day_in`. Positions are expanded to daily values only
    within the task that aggregates them; see `compute_daily_metrics`.
    """
    returns_by_day = returns.select(
        "symbol", unix_date("bar_date").alias("day"), "move"
    )
    return_series = checkpoint(as_series(returns_by_day, "move"))
    holdings = checkpoint(positions.select("portfolio_id", "symbol", "value"))
    flagged = with_exists_flag(holdings, return_series.select("symbol"), "covered")
    portfolio_values = flagged.groupBy("portfolio_id").agg(
        total(F.sum("value")).alias("value"),
        total(sum_if(col("covered"), "value")).alias("covered_value"),
    )
    # Small enough to collect: one entry per day with any return.
    days = (
        return_series.select(explode("days").alias("day"))
        .agg(collect_set("day"))
        .first()[0]
    )
    calendar = np.array(sorted(days), np.int32)
    pickle_by_value(_profit_addends)
    metrics = compute_daily_metrics(
        holdings.withColumn("value", zero_if_null("value").cast("double")),
        return_series,
        len(calendar),
        partial(_profit_addends, calendar),
        partial(_risk_metrics, one_day_in),
        "day_count bigint, volatility double, worst_loss double, value_at_risk double",
    )
    return portfolio_values.join(metrics, "portfolio_id", "left").withColumn(
        "day_count", zero_if_null("day_count")
    )


def _profit_addends(calendar: np.ndarray, held: Holdings, moves: Series) -> Addends:
    """Emit each position's P&L and an observation count of 1 for every day with a return."""
    position_idx, entry_idx = moves.entries_of(held["symbol"])
    day_idx = np.searchsorted(calendar, moves.days[entry_idx])
    return (
        position_idx,
        day_idx,
        (held["value"][position_idx] * moves.values[entry_idx], np.ones(len(day_idx))),
    )


def _risk_metrics(
    one_day_in: int, profit: np.ndarray, marks: np.ndarray
) -> list[pa.Array]:
    has_return = marks > 0
    day_counts = has_return.sum(axis=1)
    mean = profit.sum(axis=1) / np.maximum(day_counts, 1)
    sum_of_squares = np.square(profit - mean[:, None]).sum(axis=1, where=has_return)
    losses = 0 - np.sort(np.where(has_return, profit, np.nan), axis=1)
    quantile_idx = np.maximum(day_counts - 1, 0) // one_day_in
    return [
        pa.array(day_counts),
        pa.array(
            np.sqrt(sum_of_squares / np.maximum(day_counts - 1, 1)), mask=day_counts < 2
        ),
        pa.array(losses[:, 0], mask=day_counts == 0),
        pa.array(
            losses[np.arange(len(day_counts)), quantile_idx], mask=day_counts == 0
        ),
    ]
