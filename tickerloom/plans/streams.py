"""Structured Streaming jobs for the ledger.

Each job processes all available input and returns its output table. With `follow`, it runs one
micro-batch per minute until stopped. Rerunning with the same `out_dir` resumes from the checkpoint.
`max_files` limits the files per micro-batch. Streams also ingest rows other jobs have written to
`out_dir`; a long-running stream needs its own `out_dir` and reads their output from `ledger_dir`.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom.functions.numbers import total
from tickerloom.plans.inputs import vendor_closes
from tickerloom.sources.warehouse import Warehouse
from tickerloom.streaming import (
    balances,
    deposits,
    intraday,
    positions,
    repeats,
    valuations,
    values,
)
from tickerloom.streaming.runner import MAX_FILES_PER_TRIGGER, get_trigger


def stream_positions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    ledger_dir: str | None = None,
    max_files: int = MAX_FILES_PER_TRIGGER,
    follow: bool = False,
) -> DataFrame:
    """Update each position's quantity and average cost as trades are added or retracted."""
    tables = Warehouse(spark, data_dir, out_dir)
    _run_stream(positions.start_position_stream, tables, ledger_dir, max_files, follow)
    return positions.POSITIONS.current(tables)


def stream_wallet_balances(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    ledger_dir: str | None = None,
    max_files: int = MAX_FILES_PER_TRIGGER,
    follow: bool = False,
) -> DataFrame:
    """Update wallet balances from cash transactions and trades, applying each exactly once.

    A trade that arrives before its portfolio stays pending until the portfolio arrives.
    """
    tables = Warehouse(spark, data_dir, out_dir)
    _run_stream(balances.start_balance_stream, tables, ledger_dir, max_files, follow)
    return balances.BALANCES.current(tables)


def stream_duplicate_guard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    ledger_dir: str | None = None,
    max_files: int = MAX_FILES_PER_TRIGGER,
    follow: bool = False,
) -> DataFrame:
    """Reject cash requests that duplicate an accepted request within five minutes."""
    tables = Warehouse(spark, data_dir, out_dir)
    _run_stream(repeats.start_repeat_guard, tables, ledger_dir, max_files, follow)
    is_accepted = col("duplicate_of").isNull().alias("accepted")
    dedup_results = repeats.DEDUP_RESULTS.current(tables)
    return dedup_results.select("request_id", "user_id", is_accepted, "duplicate_of")


def stream_portfolio_values(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    ledger_dir: str | None = None,
    max_files: int = MAX_FILES_PER_TRIGGER,
    follow: bool = False,
) -> DataFrame:
    """Revalue all portfolios as price board rows arrive."""
    tables = Warehouse(spark, data_dir, out_dir)
    _run_stream(values.start_value_stream, tables, ledger_dir, max_files, follow)
    return values.PORTFOLIO_VALUES.current(tables)


def stream_valuations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    ledger_dir: str | None = None,
    max_files: int = MAX_FILES_PER_TRIGGER,
    follow: bool = False,
) -> DataFrame:
    """Update each portfolio's value, cost and profit as trades, prices and assets change.

    Assets are valued at the latest board price, falling back to the stored price. `live_positions`
    counts non-zero positions with a board price. Only portfolios with trades in a known asset have
    a row, so deleted portfolios are dropped. Trades stay pending until their asset arrives.
    """
    tables = Warehouse(spark, data_dir, out_dir)
    _run_stream(
        valuations.start_valuation_stream, tables, ledger_dir, max_files, follow
    )
    profit = total(col("total_value") - col("total_cost"))
    return valuations.VALUATIONS.current(tables).withColumn("profit", profit)


def stream_deposit_matches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    ledger_dir: str | None = None,
    max_files: int = MAX_FILES_PER_TRIGGER,
    follow: bool = False,
) -> DataFrame:
    """Reconcile deposit claims with bank statement pages, regardless of arrival order."""
    tables = Warehouse(spark, data_dir, out_dir)
    _run_stream(deposits.start_match_stream, tables, ledger_dir, max_files, follow)
    matches = deposits.MATCHES.current(tables)
    return matches.select("request_id", "code", "status", "page_id", "position", "paid")


def stream_intraday_signals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    ledger_dir: str | None = None,
    max_files: int = MAX_FILES_PER_TRIGGER,
    follow: bool = False,
) -> DataFrame:
    """Compute intraday signals, treating each polled price as the day's close.

    `alert` flags signals that differ from the signal on the symbol's last bar before that day.
    """
    tables = Warehouse(spark, data_dir, out_dir)
    start_query = partial(intraday.start_intraday_stream, vendor_closes)
    _run_stream(start_query, tables, ledger_dir, max_files, follow)
    return intraday.INTRADAY_SIGNALS.current(tables)


def _run_stream(
    start_query: Callable,
    tables: Warehouse,
    ledger_dir: str | None,
    max_files: int,
    follow: bool,
) -> None:
    ledger = (
        Warehouse(tables.spark, tables.data_dir, ledger_dir) if ledger_dir else tables
    )
    start_query(tables, ledger, get_trigger(follow), max_files).awaitTermination()
