"""Tests for streaming positions and balances: deletes, late portfolios and incremental batches."""

from decimal import Decimal
from itertools import permutations

import pytest

from tests.compare import assert_same_rows
from tests.tables import (
    column,
    write_landing_tables,
    read_latest_commit,
    minutes_after_start,
    order,
    read,
    collect_rows,
)
from tickerloom.operators.common.hot_groups import MAX_GROUP_ROWS_CONF
from tickerloom.plans import orders, portfolios, streams

BOOKING_JOBS = (orders.settle_orders, orders.book_manual_trades)


def portfolio_delete_request(portfolio_id):
    return {"action": "portfolio_delete", "portfolio_id": portfolio_id}


def test_positions_match_rebuild_after_deletes_and_replay(spark, sample_dir, tmp_path):
    ledger_dir = f"{tmp_path}/ledger"
    initial_count = streams.stream_positions(spark, sample_dir, ledger_dir).count()
    portfolios.apply_portfolio_changes(spark, sample_dir, ledger_dir)
    compare_cols = ("portfolio_id", "asset_id", "quantity", "average_price")
    rebuilt_rows = collect_rows(
        portfolios.rebuild_positions(spark, sample_dir, ledger_dir).select(
            *compare_cols
        )
    )
    assert len(rebuilt_rows) < initial_count
    for out_dir in (ledger_dir, f"{tmp_path}/replay"):
        live_df = streams.stream_positions(
            spark, sample_dir, out_dir, ledger_dir=ledger_dir
        )
        assert_same_rows(collect_rows(live_df.select(*compare_cols)), rebuilt_rows)


@pytest.mark.parametrize("jobs", list(permutations(BOOKING_JOBS)))
def test_deleted_trade_ids_are_not_reused(spark, tmp_path, out_dir, jobs):
    order_portfolio_id = 1 + jobs.index(orders.settle_orders)
    requests = [
        order("buy", 3, 7, portfolio_id=order_portfolio_id),
        portfolio_delete_request(1),
    ]
    manual_trade = {"transaction_type": "buy", "quantity": 3, "price": 7}
    manual_trade |= {"transaction_date": "2024-06-10T10:00"}
    forms = [{"portfolio_id": 3 - order_portfolio_id, "trade": manual_trade}]
    assets = [{"symbol": requests[0]["trade"]["symbol"]}]
    seed_tables = {
        "app_users": [{"balance": 50}],
        "portfolios": [{}, {}],
        "assets": assets,
    }
    landing_dir = write_landing_tables(
        tmp_path, web_requests=requests, trade_forms=forms, **seed_tables
    )
    for job in (jobs[0], portfolios.apply_portfolio_changes, jobs[1]):
        job(spark, landing_dir, out_dir)
    assert streams.stream_positions(spark, landing_dir, out_dir).collect() == [
        (2, 1, 1, 3, 7)
    ]


def test_incremental_batch_writes_only_affected_positions(
    spark, sample_dir, tmp_path, out_dir
):
    existing_trades = read(sample_dir, "trades")
    landing_dir = write_landing_tables(tmp_path, trades=existing_trades)
    streams.stream_positions(spark, landing_dir, out_dir)
    new_trades = [
        trade | {"trade_id": -i}
        for i, trade in enumerate(existing_trades[::44], start=1)
    ]
    write_landing_tables(
        tmp_path, trades=new_trades + new_trades + existing_trades[:500]
    )
    live_df = streams.stream_positions(spark, landing_dir, out_dir)

    affected_keys = {(trade["portfolio_id"], trade["asset_id"]) for trade in new_trades}
    assert (
        read_latest_commit(spark, landing_dir, out_dir, "live_positions").count()
        == len(affected_keys)
        <= 50
    )
    assert sum(column(live_df, "trade_count")) == len(existing_trades) + len(new_trades)


@pytest.mark.parametrize(
    "arrival", [("trades", "portfolios"), ("portfolios", "trades")]
)
def test_trades_and_portfolios_can_arrive_in_either_order(
    spark, tmp_path, out_dir, arrival
):
    sell_trade = {"transaction_type": "SELL", "price": 30.5}
    rows_by_table = {
        "trades": [{"quantity": 2}, sell_trade, {"portfolio_id": 9}],
        "portfolios": [{"user_id": 7}],
    }
    first_result, second_result = (
        collect_rows(streams.stream_wallet_balances(spark, landing_dir, out_dir))
        for landing_dir in (
            write_landing_tables(tmp_path, **{name: rows_by_table[name]})
            for name in arrival
        )
    )
    assert first_result == []
    assert second_result == [
        {"user_id": 7, "movement_count": 2, "balance": Decimal("-169.50")}
    ]


def test_reused_portfolio_id_debits_new_owners_wallet(spark, tmp_path, out_dir):
    seed_tables = {
        "app_users": [{}, {"balance": 50}],
        "portfolios": [{"updated_at": minutes_after_start(99)}],
    }
    landing_dir = write_landing_tables(
        tmp_path, trades=[{}], web_requests=[portfolio_delete_request(1)], **seed_tables
    )
    portfolios.apply_portfolio_changes(spark, landing_dir, out_dir)
    streams.stream_wallet_balances(spark, landing_dir, out_dir)

    save_request = portfolio_delete_request(1) | {
        "request_id": 2,
        "action": "portfolio_save",
        "user_id": 2,
    }
    save_request |= {"portfolio": {"name": "mine", "target_value": 0}}
    write_landing_tables(
        tmp_path,
        web_requests=[save_request, order("buy", 1, 7, request_id=3, user_id=2)],
    )
    portfolios.apply_portfolio_changes(spark, landing_dir, out_dir)
    orders.settle_orders(spark, landing_dir, out_dir)
    assert column(
        streams.stream_wallet_balances(spark, landing_dir, out_dir), "balance"
    ) == [-100, -7]


@pytest.mark.parametrize("remembered", [100, 3], ids=["in_state", "crowded"])
def test_duplicate_guard_writes_only_new_and_changed_verdicts(
    spark, tmp_path, out_dir, configure, remembered
):
    def run_batch(*requests):
        forms = [
            {"request_id": t, "sent_at": minutes_after_start(t), "cash": {"amount": n}}
            for t, n in requests
        ]
        landing_dir = write_landing_tables(
            tmp_path, web_requests=[form | {"action": "withdraw"} for form in forms]
        )
        streams.stream_duplicate_guard(spark, landing_dir, out_dir)
        committed_df = read_latest_commit(
            spark, landing_dir, out_dir, "request_verdicts"
        )
        return dict(committed_df.select("request_id", "duplicate_of").collect())

    configure(MAX_GROUP_ROWS_CONF, remembered)
    assert run_batch((3, 5), (6, 5), (30, 5), (4, 8)) == {
        3: None,
        6: 3,
        30: None,
        4: None,
    }
    assert run_batch((0, 5), (30, 5), (4, 8)) == {0: None, 3: 0, 6: None}
