"""Check full job outputs against hand-computed values to catch bugs shared by a job and its SQL."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from tests.tables import (
    START,
    bars,
    claim,
    column,
    write_landing_tables,
    message,
    minutes_after_start,
    order,
    collect_rows,
)
from tickerloom import half_year
from tickerloom.operators.market.backtest import backtest
from tickerloom.plans import assets, deposits, feed, orders, portfolios, trades
from tickerloom.sources.warehouse import Warehouse

SELL = {"transaction_type": "sell"}


def values(df):
    """Collect the rows as tuples, sorted by the first column."""
    return [tuple(row.values()) for row in collect_rows(df.orderBy(df.columns[0]))]


@pytest.fixture(scope="module")
def book(spark, tmp_path_factory):
    """User 1 holds 15 AAA at an average cost of 150 and is short 2 BBB. User 2 has oversold AAA."""
    before_june = {"transaction_date": datetime(2024, 5, 31, 23, 59, tzinfo=UTC)}
    return write_landing_tables(
        tmp_path_factory.mktemp("book"),
        app_users=[{"balance": 7}, {}],
        assets=[
            {"symbol": "AAA", "current_price": 200},
            {"symbol": "BBB", "current_price": 150},
        ],
        portfolios=[{"target_value": 1350}, {"user_id": 2}, {"target_value": 9}],
        trades=[
            {"quantity": 10, "price": 100, **before_june},
            {"quantity": 10, "price": 200},
            {"quantity": 5, "price": 999, **SELL},
            {"asset_id": 2, "quantity": 2, **SELL},
            {"asset_id": 9},
            {"portfolio_id": 2, "quantity": 1, "price": 50},
            {"portfolio_id": 2, "quantity": 3, **SELL},
        ],
    )


def test_portfolio_valuation(spark, book):
    assert values(portfolios.portfolio_valuation(spark, book)) == [
        (1, 1, 2700, 2250, 450, 20, 200),
        (2, 2, -400, -100, -300, 300, 0),
        (3, 1, 0, 0, 0, 0, 0),
    ]


def test_user_dashboard(spark, book):
    assert values(half_year.user_dashboard(spark, book)) == [
        (1, 2700, 2250, 20, 1, 4, 7),
        (2, -400, -100, 0, 0, 2, 0),
    ]


def test_owned_assets(spark, book):
    owned_df = portfolios.owned_assets(spark, book)
    assert values(owned_df) == [(1, "AAA", "text", "stock", "text", 1, 15, 3000)]


def test_reconcile_deposits(spark, tmp_path):
    pages = [
        {
            "data": [
                {"description": "re A", "amount": 1},
                {"description": "\tA x", "amount": 5999},
            ]
        },
        {"data": [{"description": "A", "amount": 4999}, {"description": "B"}]},
    ]
    claims = [
        claim("A", 5000),
        claim("A", 4999),
        claim("a", 1),
        claim("B", None),
        claim("", 3),
    ]
    data_dir = write_landing_tables(tmp_path, bank_statement=pages, web_requests=claims)
    assert values(deposits.reconcile_deposits(spark, data_dir)) == [
        (1, "A", "matched", 5000, 1, 2, 5999, 999),
        (2, "A", "mismatch", 4999, 1, 2, 5999, 1000),
        (3, "a", "not_found", 1, None, None, None, None),
        (4, "B", "matched", None, 2, 2, 0, None),
        (5, "", "no_code", 3, 2, 2, 0, -3),
    ]


def test_validate_orders(spark, tmp_path):
    dated_order = order("buy", 2, "1.25")
    dated_order["trade"]["transaction_date"] = "2024-02-29"
    requests = [
        dated_order,
        order("buy", 3, None, "AAA"),
        order("sell", 3, 0, "AAA"),
        order("buy", 0, 0),
    ]
    requests += [order("buy", 0, 0, "ELEVENCHARS"), order("buy", 1, 1, user_id=2)]
    data_dir = write_landing_tables(
        tmp_path, portfolios=[{}], assets=[{"symbol": "AAA"}], web_requests=requests
    )
    today = START.date()
    assert values(orders.validate_orders(spark, data_dir)) == [
        (1, "buy", "NEW", 2, Decimal("1.25"), date(2024, 2, 29), Decimal("2.5"), None),
        (2, "buy", "AAA", 3, 100, today, 300, None),
        (3, "sell", "AAA", 3, 0, today, None, "price"),
        (4, "buy", "NEW", 0, 0, today, None, "quantity"),
        (5, "buy", "ELEVENCHARS", 0, 0, today, None, "symbol"),
        (6, "buy", "NEW", 1, 1, today, None, "portfolio"),
    ]


def test_decode_history_messages(spark, tmp_path):
    # Synthetic payloads, most of them intentionally malformed.
    bar = {"time": "2024-01-01", "close": 1}
    payloads = [
        '{"symbol": "INF", "vol": NaN, "floor": "1", "ceiling": 2, "historical_data": []}',
        '{"symbol": "J", "vol": +INF}',
        '{"symbol": "J"} x',
        json.dumps({"symbol": "K", "historical_data": [json.dumps(bar)]}),
    ]
    data_dir = write_landing_tables(
        tmp_path, history_messages=[{"payload": payload} for payload in payloads]
    )
    assert values(feed.decode_history_messages(spark, data_dir)) == [
        (1, False, "INF", None, 2, None, None, 0),
        (2, True, *[None] * 6),
        (3, True, *[None] * 6),
        (4, False, "K", None, None, None, None, 1),
    ]
    assert feed.get_latest_history_bars(spark, data_dir).isEmpty()


def test_bar_feed_quality_and_stale_histories(spark, tmp_path):
    first, second, _, _, fifth = bars([1, None, 0, 0, 5])
    data_dir = write_landing_tables(
        tmp_path,
        daily_bars=[first, second, fifth, first, fifth | {"close": 6, "high": 4}],
        history_messages=[message([1, 2, 3])],
    )
    date_range = first["time"], fifth["time"]
    assert values(feed.check_bar_feed_quality(spark, data_dir)) == [
        ("AAA", 3, *date_range, 3, 2, 1, 1, 1)
    ]
    stale_df = feed.find_stale_histories(spark, data_dir)
    assert values(stale_df) == [("AAA", date(2024, 1, 3), date(2024, 1, 5), 1, 1, 1)]


def test_missing_symbols(spark, tmp_path):
    quote_request = {
        "action": "quote",
        "message": "NEW",
        "sent_at": minutes_after_start(9),
    }
    requests = [
        order("buy", 1, 1),
        quote_request,
        order("buy", 1, 1, "AAA"),
        {**quote_request, "request_id": 2},
    ]
    data_dir = write_landing_tables(
        tmp_path, listings=[{"ticker": "AAA"}], web_requests=requests
    )
    assert values(assets.missing_symbols(spark, data_dir)) == [
        ("NEW", 2, START, minutes_after_start(9))
    ]


def test_validate_portfolios(spark, tmp_path):
    def make_save_request(name, target, **fields):
        form = {"name": name, "target_value": target}
        return {
            "action": "portfolio_save",
            "portfolio_id": 1,
            "portfolio": form,
            **fields,
        }

    requests = [
        make_save_request("abc", 0),
        make_save_request(" ab ", -1),
        make_save_request("abc", -1),
        make_save_request("", 0, user_id=2),
    ]
    requests += [
        make_save_request("abc", 0, user_id=3),
        make_save_request("abc", 0, portfolio_id=None),
    ]
    data_dir = write_landing_tables(
        tmp_path, app_users=[{}, {}], portfolios=[{}], web_requests=requests
    )
    reasons = column(portfolios.validate_portfolios(spark, data_dir), "reject_reason")
    assert reasons == [None, "name", "target", "owner", "user", "portfolio"]


def test_double_submitted_trades(spark, tmp_path):
    sale = {"quantity": 4, **SELL}
    data_dir = write_landing_tables(
        tmp_path,
        trades=[
            {},
            sale,
            sale,
            sale,
            sale | {"transaction_date": minutes_after_start(1)},
        ],
    )
    duplicates_df = trades.double_submitted_trades(spark, data_dir)
    assert values(duplicates_df) == [(2, 1, 1, "sell", 4, 100, START, 2, -8)]


def test_portfolio_value_history_handles_large_close_price(spark, tmp_path):
    position_tables = {
        "portfolios": [{}],
        "assets": [{"symbol": "AAA"}],
        "trades": [{"quantity": 3}],
    }
    data_dir = write_landing_tables(
        tmp_path, daily_bars=bars([2e15]), **position_tables
    )
    history_df = half_year.portfolio_value_history(spark, data_dir)
    assert values(history_df) == [
        (1, date(2024, 6, 30), 6 * 10**15, 300, 6 * 10**15 - 300, 0)
    ]


def test_portfolio_risk(spark, tmp_path):
    data_dir = write_landing_tables(
        tmp_path,
        portfolios=[{}, {}],
        assets=[{"symbol": "AAA"}, {"symbol": "BBB"}],
        trades=[{"quantity": 10}, {"asset_id": 2}, {"portfolio_id": 2, "asset_id": 2}],
        daily_bars=bars([8, 4, 0, None, 6, 6]),
    )
    assert values(portfolios.compute_portfolio_risk(spark, data_dir)) == [
        (1, "low", 1100, 1000, 3, pytest.approx(500), 500, 500),
        (2, "low", 100, 0, 0, None, None, None),
    ]


def test_backtest(spark):
    closes = [9, 10, None, 20, 5, 4, 8]
    suggestions = [
        "BUY",
        "WATCH/BUY",
        "SELL/AVOID",
        "HOLD/SELL",
        "BUY",
        "HOLD",
        "SELL/AVOID",
    ]
    rows = [("AAA", day, close, suggestions[day]) for day, close in enumerate(closes)]
    signals_df = spark.createDataFrame(
        rows, ["symbol", "bar_date", "close", "suggestion"]
    )
    assert values(backtest(signals_df)) == [("AAA", 6, 2, 1, 0, 1, 8 / 9, 0.25)]


def test_apply_asset_changes(spark, tmp_path, out_dir):
    def make_form(asset_id, symbol, **overrides):
        fields = {
            "name": "n",
            "type": "fund",
            "sector": " s",
            "current_price": -1,
        } | overrides
        return {"asset_id": asset_id, "asset": {"symbol": symbol, **fields}}

    forms = [
        make_form(1, " X "),
        make_form(2, "AAA"),
        make_form(3, "X"),
        make_form(3, "Y", type="?"),
        make_form(4, "Y"),
    ]
    existing_assets = [{"symbol": "AAA"}, {"symbol": "BBB"}]
    data_dir = write_landing_tables(
        tmp_path, app_users=[{}], assets=existing_assets, asset_forms=forms
    )
    assert values(assets.apply_asset_changes(spark, data_dir, out_dir)) == [
        (1, "updated", "X", "n", "fund", "s", "", -1, START, 0),
        (2, "kept", "BBB", "text", "stock", "text", "text", 100, START, 1),
        (4, "inserted", "Y", "n", "fund", "s", "", -1, START, 0),
    ]
    rerun_df = assets.apply_asset_changes(spark, data_dir, out_dir)
    assert (column(rerun_df, "action"), column(rerun_df, "symbol")) == (
        ["kept"] * 3,
        ["X", "BBB", "Y"],
    )
    journal_df = Warehouse(spark, data_dir, out_dir)[assets.FORMS_JOURNAL]
    assert column(journal_df, "reject_reason") == [
        None,
        "symbol_taken",
        "symbol_taken",
        "type",
        None,
    ]


def test_book_manual_trades(spark, tmp_path, out_dir):
    def make_form(side, quantity, price, transaction_date="2024-06-10T07:00"):
        fields = {
            "quantity": quantity,
            "price": price,
            "transaction_date": transaction_date,
            "notes": "by hand",
        }
        return {"trade": {"transaction_type": side, **fields}}

    forms = [
        make_form("buy", 3, 200),
        make_form("sell", 9, 0),
        make_form("buy", 1, 1, "2024-02-30T07:00"),
    ]
    existing_tables = {
        "portfolios": [{}],
        "assets": [{"symbol": "AAA"}],
        "trades": [{}],
    }
    data_dir = write_landing_tables(
        tmp_path, app_users=[{"balance": 1}], trade_forms=forms, **existing_tables
    )
    for _ in range(2):
        assert values(orders.book_manual_trades(spark, data_dir, out_dir)) == [
            (1, 1, 1, "booked", START, 600, 4, 175),
            (2, 1, 1, "booked", START, 0, -5, 175),
            (3, 1, 1, "date", None, None, None, None),
        ]
    tables = Warehouse(spark, data_dir, out_dir)
    assert column(tables["trades"], "notes") == ["", "by hand", "by hand"]
    assert column(tables["positions"], "quantity") == [-5]
    assert column(tables["app_users"], "balance") == [1]
