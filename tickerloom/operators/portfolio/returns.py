"""Time-weighted returns, compounded from daily returns on start-of-day holdings.

Buys and sells change holdings but do not count as returns, so portfolios can be compared with
each other and with the market regardless of size or trading activity.
"""

from __future__ import annotations

from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    datediff,
    greatest,
    inline,
    lag,
    lead,
    lit,
    struct,
)

from tickerloom.functions.dates import LOCAL_ZONE, local_date
from tickerloom.operators.common.keyed import lookup, last_per_key
from tickerloom.operators.common.shipping import pickle_by_value
from tickerloom.operators.market.indicators import by_day
from tickerloom.operators.portfolio.daily_sums import (
    Addends,
    Holdings,
    Series,
    as_series,
    compute_daily_metrics,
    spans,
)
from tickerloom.operators.portfolio.positions import POSITION_KEY, position_deltas
from tickerloom.session import checkpoint


def time_weighted_returns(
    trades: DataFrame,
    portfolios: DataFrame,
    assets: DataFrame,
    closes: DataFrame,
    start: date,
    end: date,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Compute invested days, growth, worst drawdown ratio and market growth per portfolio.

    A day's holdings are the positive quantities from earlier days' trades, limited to symbols with
    a positive close by the previous day. The daily market factor is the mean across all symbols.
    Trades and closes are first reduced to one row per day, so the period length bounds each window.
    """
    num_days = (end - start).days + 1

    def to_day_index(day: Column) -> Column:
        """Return the 1-based day index within the period; earlier dates map to 0."""
        return greatest(datediff(day, lit(start)) + 1, lit(0))

    ratio = col("close") / lag("close").over(by_day())
    closes = closes.filter((col("close") > 0) & (col("bar_date") <= lit(end)))
    closes = closes.withColumns({"ratio": ratio, "day": to_day_index(col("bar_date"))})
    closes = checkpoint(last_per_key(closes, ["symbol", "day"], "bar_date"))
    # Small enough to collect: one row per day of the period.
    daily_means = closes.dropna(subset="ratio").groupBy("day").agg(avg("ratio"))
    market = np.ones(max(num_days, 0) + 1)
    for day, factor in daily_means.collect():
        market[day] = factor

    effective_day = to_day_index(local_date("transaction_date", zone)) + 1
    holdings = _holding_intervals(
        trades.withColumn("day", effective_day).filter(col("day") <= num_days), num_days
    )
    holdings = lookup(
        holdings, assets.select("asset_id", "symbol"), "asset_id", "inner"
    )
    holdings = checkpoint(holdings.drop("asset_id"))
    pickle_by_value(_value_addends)
    returns = compute_daily_metrics(
        holdings.select("portfolio_id", "symbol", inline("stretches")),
        checkpoint(as_series(closes, "close")),
        len(market),
        partial(_value_addends, len(market)),
        partial(_compound_returns, market),
        "invested_days bigint, growth double, worst_peak_ratio double, market_growth double",
    )
    defaults = {
        "invested_days": 0,
        "growth": 1.0,
        "worst_peak_ratio": 1.0,
        "market_growth": 1.0,
    }
    fill_exprs = {name: coalesce(name, lit(value)) for name, value in defaults.items()}
    portfolio_ids = portfolios.select("portfolio_id")
    return portfolio_ids.join(returns, "portfolio_id", "left").withColumns(fill_exprs)


def _holding_intervals(trades: DataFrame, num_days: int) -> DataFrame:
    """Collect each position's intervals of constant positive quantity into `stretches`."""
    window = Window.partitionBy(*POSITION_KEY).orderBy("day")
    daily_deltas = trades.groupBy(*POSITION_KEY, "day").agg(
        F.sum(position_deltas()["net_quantity"]).alias("moved")
    )
    interval_exprs = {
        "quantity": F.sum("moved").over(window),
        "until": _interval_end_day(window, num_days),
    }
    intervals = collect_list(struct("day", "until", "quantity")).alias("stretches")
    return (
        daily_deltas.withColumns(interval_exprs)
        .filter("quantity > 0")
        .groupBy(*POSITION_KEY)
        .agg(intervals)
    )


def _interval_end_day(window: WindowSpec, num_days: int) -> Column:
    """Return the day before the next interval starts, or the last day of the period."""
    return lead("day", 1, num_days + 1).over(window) - 1


def _value_addends(width: int, stretches: Holdings, closes: Series) -> Addends:
    """Expand holding intervals into daily values at the current and previous day's prices."""
    symbols, symbol_idx = np.unique(stretches["symbol"], return_inverse=True)
    # Flatten all symbols' daily prices into one array, forward-filling missing closes.
    entry_symbol_idx, entry_idx = closes.entries_of(symbols)
    flat_offsets = entry_symbol_idx * width + closes.days[entry_idx]
    prices = np.repeat(
        closes.values[entry_idx], np.diff(flat_offsets, append=len(symbols) * width)
    )

    first_close_day = closes.days[closes.offsets[stretches["symbol"]]]
    interval_idx, day = spans(
        np.maximum(stretches["day"], first_close_day + 1), stretches["until"] + 1
    )
    price_idx = (symbol_idx * width - flat_offsets[0])[interval_idx] + day
    quantity = stretches["quantity"][interval_idx]
    return (
        interval_idx,
        day,
        (quantity * prices[price_idx], quantity * prices[price_idx - 1]),
    )


def _compound_returns(
    market: np.ndarray, today: np.ndarray, before: np.ndarray
) -> list[np.ndarray]:
    is_invested = before > 0
    growth = np.divide(
        today, before, out=np.ones_like(today), where=is_invested
    ).cumprod(axis=1)
    running_peak = np.maximum(np.maximum.accumulate(growth, axis=1), 1.0)
    return [
        is_invested.sum(axis=1),
        growth[:, -1].copy(),
        np.fmin.reduce(growth / running_peak, axis=1),
        np.where(is_invested, market, 1.0).prod(axis=1),
    ]
