"""Test voiding duplicate trades and its effect on stored and streaming positions and balances."""

import pytest
from tests.tables import (
    column,
    write_landing_tables,
    minutes_after_start,
    order,
    collect_rows,
)
from tickerloom.plans import orders, portfolios, streams, trades
from tickerloom.sources.warehouse import Warehouse

OWNER_TABLES = {"app_users": [{"balance": 50}], "portfolios": [{}]}
POSITION_COLUMNS = ("portfolio_id", "asset_id", "quantity", "average_price")


def read_trade_ids(spark, landing_dir, out_dir):
    return column(
        Warehouse(spark, landing_dir, out_dir)["trades"], "trade_id", "trade_id"
    )


def test_refund_is_applied_exactly_once_despite_crash_and_redelivery(
    spark, tmp_path, out_dir, monkeypatch
):
    def fail_publish(*args):
        raise OSError("cut off")

    trade_rows = [{"quantity": 2}] * 3 + [{"transaction_type": "SELL", "price": 30}] * 2
    landing_dir = write_landing_tables(tmp_path, trades=trade_rows, **OWNER_TABLES)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="cut off"):
        patch.setattr(Warehouse, "_publish", fail_publish)
        trades.void_double_submits(spark, landing_dir, out_dir)
    assert streams.stream_wallet_balances(spark, landing_dir, out_dir).collect() == [
        (1, 5, -540)
    ]

    for _ in range(2):
        voided_df = trades.void_double_submits(spark, landing_dir, out_dir)
        assert voided_df.collect() == [(1, 1, 3, 370, 2, 1, 100)]
        assert streams.stream_wallet_balances(
            spark, landing_dir, out_dir
        ).collect() == [(1, 8, -170)]
        write_landing_tables(
            tmp_path,
            trades=[
                trade_rows[trade_id - 1] | {"trade_id": trade_id}
                for trade_id in (2, 3, 5)
            ],
        )


def test_exempt_distinct_and_job_booked_trades_are_not_voided(spark, tmp_path, out_dir):
    trade_rows = [
        {},
        {},
        {},
        {"price": 101},
        {"transaction_date": minutes_after_start(1)},
    ]
    landing_dir = write_landing_tables(
        tmp_path,
        trades=trade_rows,
        web_requests=[order("buy", 1, 7)] * 2,
        **OWNER_TABLES,
    )
    orders.settle_orders(spark, landing_dir, out_dir)
    ids_before = read_trade_ids(spark, landing_dir, out_dir)
    assert len(ids_before) == 7
    for expected in ([1], []):
        voided_df = trades.void_double_submits(
            spark, landing_dir, out_dir, spared_ids=[2]
        )
        assert column(voided_df, "voided_trades") == expected
    assert read_trade_ids(spark, landing_dir, out_dir) == [
        trade_id for trade_id in ids_before if trade_id != 3
    ]


def test_voids_duplicates_when_trades_are_skewed_to_one_order(
    spark, tmp_path, eager_skew_splitting
):
    trade_rows = [{}] * 3000 + [{"price": price} for price in range(1, 100)]
    voided_df = trades.void_double_submits(
        spark,
        write_landing_tables(tmp_path, files=4, trades=trade_rows, **OWNER_TABLES),
    )
    assert voided_df.collect() == [(1, 1, 2999, 299_900, 100, 100, 50.5)]
