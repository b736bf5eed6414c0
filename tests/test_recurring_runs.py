"""Tests for dependent jobs and incremental runs across consecutive days."""

from datetime import date

import pytest

from tests.tables import bars, claim, column, write_landing_tables, order, collect_rows
from tickerloom.jobs import all_jobs
from tickerloom.plans import feed, orders, portfolios, signals, withdrawals
from tickerloom.sources.warehouse import Warehouse


def paid(code, amount, page_id=1):
    return {"page_id": page_id, "data": [{"description": code, "amount": amount}]}


def decision_request(action, cash_txn_id, **fields):
    return {"action": action, "cash_txn_id": cash_txn_id, **fields}


def test_incremental_run_merges_new_rows_with_previous_changes(
    spark, tmp_path, out_dir
):
    def run_daily_jobs():
        portfolios.apply_portfolio_changes(spark, landing_dir, out_dir)
        orders.settle_orders(spark, landing_dir, out_dir)
        withdrawals.reject_pending(spark, landing_dir, out_dir)

    delete_request = {"action": "portfolio_delete", "portfolio_id": 2}
    landing_dir = write_landing_tables(
        tmp_path,
        app_users=[{"balance": 100}],
        portfolios=[{}, {}],
        assets=[{"symbol": "AAA"}],
        trades=[{"portfolio_id": 2}],
        cash_txns=[{}],
        web_requests=[
            delete_request,
            order("buy", 3, 10, "AAA"),
            decision_request("reject", 1),
        ],
    )
    run_daily_jobs()
    write_landing_tables(
        tmp_path,
        app_users=[{"user_id": 2, "balance": 50}],
        portfolios=[{"portfolio_id": 3, "user_id": 2}],
        trades=[
            {"trade_id": trade_id, "portfolio_id": 3} for trade_id in range(2, 5002)
        ],
        cash_txns=[{"cash_txn_id": 2}],
        web_requests=[
            order("sell", 4000, 1, "AAA", request_id=4, user_id=2, portfolio_id=3)
        ],
    )
    run_daily_jobs()

    warehouse = Warehouse(spark, landing_dir, out_dir)
    assert column(warehouse["app_users"], "balance") == [70, 4050]
    assert column(warehouse["portfolios"], "portfolio_id") == [1, 3]
    assert column(warehouse["positions"], "quantity") == [3, 1000]
    assert column(warehouse["cash_txns"], "status") == ["failed", "pending"]
    assert len(set(column(warehouse["trades"], "trade_id"))) == 5002

    for job_name in (
        "user_dashboard",
        "trade_history_pages",
        "facet_trades",
        "precheck_orders",
    ):
        job = all_jobs()[job_name]
        assert job(spark, landing_dir, out_dir).dtypes == job(spark, landing_dir).dtypes


def test_indicators_include_loaded_bar_files(spark, tmp_path, out_dir):
    landing_dir = write_landing_tables(tmp_path / "landed", daily_bars=bars([1, 2, 3]))
    new_bars = [
        {"load_seq": 9 + day, **bar} for day, bar in enumerate(bars([0, 0, 8, 4, 5]))
    ]
    vendor_path = f"{write_landing_tables(tmp_path / 'vendor', daily_bars=new_bars[2:])}/daily_bars.parquet"
    feed.load_bar_files(spark, vendor_path, out_dir, file_format="parquet")
    averages = column(
        signals.trading_signals(spark, landing_dir, out_dir), "ma5", "bar_date"
    )
    assert averages == [None, None, None, None, 4]
