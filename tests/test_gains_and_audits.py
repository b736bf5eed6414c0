"""Tests for realized gains, portfolio returns and payer audits using hand-calculated examples."""

from datetime import UTC, date, datetime

import pytest

from tests.tables import bars, claim, write_landing_tables
from tickerloom.plans import deposits, portfolios, trades


def trade(side, quantity, price, day, hour=3, **fields):
    date_field = {"transaction_date": datetime(2024, 1, day, hour, tzinfo=UTC)}
    return {
        "transaction_type": side,
        "quantity": quantity,
        "price": price,
        **date_field,
        **fields,
    }


def test_sells_close_lots_fifo_and_later_buys_cover_shorts(spark, tmp_path):
    trade_rows = [
        trade("buy", 5, 12, 2),
        trade("buy", 10, 10, 1),
        trade("SELL", 17, 11, 3, hour=17),
    ]
    trade_rows += [
        trade("buy", 0, 1, 1),
        trade("buy", 6, 15, 9),
        trade("sell", 4, 1, 1, asset_id=2),
    ]
    lots_df = trades.realized_gains(
        spark, write_landing_tables(tmp_path, trades=trade_rows)
    ).drop("portfolio_id")
    assert sorted(lots_df.collect()) == [
        (1, 1, "closed", 2, 3, 10, 10, 3),
        (1, 2, "closed", 1, 3, 5, -5, 2),
        (1, 3, "closed", 5, 3, 2, -8, -5),
        (1, 4, "open", 5, None, 4, None, None),
        (2, 1, "short", None, 6, 4, None, None),
    ]


def test_returns_use_start_of_day_holdings(spark, tmp_path):
    landing_dir = write_landing_tables(
        tmp_path,
        portfolios=[{}, {}],
        assets=[{"symbol": "AAA"}],
        daily_bars=bars([50, 100, 120, None, 60, 90, 900]) + bars([10, 10, 10], "BBB"),
        trades=[
            trade("buy", 1, 1, 2),
            trade("buy", 99, 1, 4),
            trade("sell", 100, 1, 6),
        ],
    )
    period = {"start": date(2024, 1, 1), "end": date(2024, 1, 9)}
    returns_df = portfolios.portfolio_returns(spark, landing_dir, **period)
    invested_portfolio, empty_portfolio = sorted(map(tuple, returns_df.collect()))
    assert invested_portfolio == pytest.approx((1, 4, 0.9, 0.5, 1.1 * 0.5 * 1.5))
    assert empty_portfolio == (2, 0, 1, 1, 1)


def test_audit_identifies_payer_of_code_claimed_by_another_user(spark, tmp_path):
    # The users and memos are synthetic.
    memos = [
        "A 5000 binh",
        "A 5000 an",
        "B\xa05000\tan thanks",
        "C 5000 AN",
        "D 5000 binh",
    ]
    deposit_rows = [
        {"type": "deposit", "status": "completed", "transaction_id": code}
        for code in "CDE"
    ]
    landing_dir = write_landing_tables(
        tmp_path,
        app_users=[{"username": "an"}, {"username": "binh"}],
        bank_statement=[
            {"data": [{"description": memo, "amount": 5000} for memo in memos]}
        ],
        web_requests=[claim("A", 5000), claim("A", 5000, user=2), claim("B", 5000)],
        cash_txns=deposit_rows,
    )
    audit_df = deposits.audit_deposit_payers(spark, landing_dir)
    audit_df = audit_df.select("code", "source", "payer_id", "verdict", "payer_claimed")
    assert sorted(audit_df.collect()) == [
        ("A", "claim", 2, "other_user", True),
        ("B", "claim", 1, "own", True),
        ("C", "ledger", None, "unnamed", False),
        ("D", "ledger", 2, "other_user", False),
    ]
