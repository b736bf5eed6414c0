"""H1 2024 reports: jobs with dates and filters pinned to that period close.

The underlying jobs default to the current time and no filters. These reports are reproducible
on any later date.
"""

from __future__ import annotations

from datetime import UTC, date, datetime
from functools import reduce
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions.dates import LOCAL_ZONE
from tickerloom.plans import (
    feed,
    ledger,
    portfolios,
    search,
    signals,
    state,
    trades,
    withdrawals,
)

CLOSED_AT = datetime(2024, 7, 1, tzinfo=UTC)
LAST_BAR_DAY = CLOSED_AT.date()
YEAR_START = date(2023, 7, 1)
YEAR_END = date(2024, 6, 30)
LAST_LOAD_START = datetime(2024, 6, 28, tzinfo=UTC)
FIRST_TRADING_DAY = datetime(2024, 1, 2, tzinfo=ZoneInfo(LOCAL_ZONE))
LAST_TRADING_DAY = datetime(2024, 6, 28, tzinfo=ZoneInfo(LOCAL_ZONE))

# Saved searches and drill-down filters used by staff.
SEARCHES = ("DÀI qua", "growth 7")
SELECTIONS = (
    {"period": "2023", "transaction_type": "sell"},
    {"period": "2024-05", "asset_type": "bond"},
    {"period": "2024-06-28", "transaction_type": "buy", "asset_type": "stock"},
)


def publish_market_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish market history up to the period close."""
    return feed.publish_market_history(
        spark, data_dir, end=LAST_BAR_DAY, as_of=CLOSED_AT
    )


def market_signals_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full market signals pipeline on bars up to the period close."""
    return state.market_signals_end_to_end(
        spark, data_dir, end=LAST_BAR_DAY, as_of=CLOSED_AT
    )


def upsert_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last trading day's messages into the latest state."""
    return state.upsert_latest_state(spark, data_dir, load_start=LAST_LOAD_START)


def stock_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candlestick chart data, using raw bars up to the period close."""
    return state.stock_charts(spark, data_dir, end=LAST_BAR_DAY)


def learned_direction_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and score the direction model, with June as the holdout set."""
    return signals.train_and_score_direction_model(
        spark, data_dir, test_from=date(2024, 6, 1)
    )


def user_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dashboards, counting June's trades as recent."""
    return portfolios.user_dashboard(spark, data_dir, as_of=CLOSED_AT)


def portfolio_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end portfolio values for the twelve months through June."""
    return portfolios.compute_portfolio_value_history(spark, data_dir, as_of=CLOSED_AT)


def portfolio_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute portfolio risk from price changes in the year before the period close."""
    return portfolios.compute_portfolio_risk(
        spark, data_dir, start=YEAR_START, end=YEAR_END
    )


def portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute portfolio returns for the year before the period close."""
    return portfolios.portfolio_returns(spark, data_dir, start=YEAR_START, end=YEAR_END)


def wallet_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deposits and withdrawals, counting June's as recent."""
    return ledger.wallet_flows(spark, data_dir, as_of=CLOSED_AT)


def approve_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle approved cash transactions as of the period close."""
    return withdrawals.approve_pending(spark, data_dir, as_of=CLOSED_AT)


def trade_history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate buy trades from the first trading day to the start of the last trading day."""
    return trades.trade_history_pages(
        spark,
        data_dir,
        transaction_type="buy",
        start=FIRST_TRADING_DAY,
        end=LAST_TRADING_DAY,
    )


def search_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades matching the saved searches."""
    return search.search_trades(spark, data_dir, searches=SEARCHES)


def facet_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the trades matching each saved drill-down filter."""
    trade_dfs = [
        trades.facet_trades(spark, data_dir, **filters) for filters in SELECTIONS
    ]
    return reduce(DataFrame.union, trade_dfs)
