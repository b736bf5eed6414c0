"""Tests for positions, settlement, portfolio changes and trade statistics."""

import math
from collections import defaultdict
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests import replays
from tests.compare import assert_same_rows, query
from tests.tables import column, write_landing_tables, order, read, collect_rows
from tickerloom import half_year
from tickerloom.operators.common.hot_groups import MAX_GROUP_ROWS_CONF
from tickerloom.operators.portfolio import settlement, trade_stats
from tickerloom.plans import orders, portfolios, trades
from tickerloom.sources.warehouse import Warehouse


def write_single_portfolio(path, **tables):
    return write_landing_tables(
        path, portfolios=[{}], assets=[{"symbol": "AAA"}], **tables
    )


def test_closing_position_does_not_reset_average_price(spark, tmp_path):
    trade_rows = [
        {"quantity": 10, "price": 100},
        {"quantity": 10, "transaction_type": "sell"},
        {"quantity": 10, "price": 200},
    ]
    landing_dir = write_single_portfolio(tmp_path, trades=trade_rows)
    assert column(
        trades.position_history(spark, landing_dir), "average_price_after"
    ) == [100, 100, 150]


def test_cost_uses_rounded_average_price(spark, tmp_path):
    landing_dir = write_single_portfolio(
        tmp_path, trades=[{"price": 10}, {"quantity": 2, "price": "10.01"}]
    )
    assert column(portfolios.rebuild_positions(spark, landing_dir), "cost") == [
        Decimal("30.03")
    ]


def test_settlement_matches_reference(spark, data_dir):
    expected = replays.ReferenceLedger(data_dir).settle_orders()
    assert {row["outcome"] for row in expected} == {
        "booked",
        "invalid",
        "no_cash",
        "no_shares",
    }
    assert_same_rows(collect_rows(orders.settle_orders(spark, data_dir)), expected)


def test_settlement_with_split_hot_key_matches_reference(spark, awkward_dir, configure):
    configure(MAX_GROUP_ROWS_CONF, 25)
    expected = replays.ReferenceLedger(awkward_dir).settle_orders()
    assert_same_rows(collect_rows(orders.settle_orders(spark, awkward_dir)), expected)


def test_settlement_updates_ledger_without_duplicate_bookings(spark, tmp_path, out_dir):
    requests = [
        order("buy", 8, 10),
        order("buy", 3, 10),
        order("sell", 5, 20),
        order("sell", 4, 20),
    ]
    landing_dir = write_single_portfolio(
        tmp_path,
        app_users=[{"balance": 100}],
        trades=[{"asset_id": 9999}],
        web_requests=requests,
    )
    outcomes = ["booked", "no_cash", "booked", "no_shares"]
    assert (
        column(orders.settle_orders(spark, landing_dir, out_dir), "outcome") == outcomes
    )
    write_landing_tables(
        tmp_path, web_requests=[{"request_id": 5, **order("sell", 3, 1)}]
    )
    assert column(orders.settle_orders(spark, landing_dir, out_dir), "outcome") == [
        *outcomes,
        "booked",
    ]

    warehouse = Warehouse(spark, landing_dir, out_dir)
    assert column(warehouse["app_users"], "balance") == [123]
    assert column(warehouse["assets"], "symbol") == ["AAA", "NEW"]
    assert column(warehouse["positions"], "quantity") == [0]
    booked_df = warehouse["trades"].filter(col("asset_id") > 9999)
    assert column(booked_df, "total_amount", "total_amount") == [3, 80, 100]
    assert set(column(booked_df, "transaction_date")) == {
        datetime(2024, 6, 9, 17, tzinfo=UTC)
    }


def expected_net_worth(data_dir):
    ledger = replays.ReferenceLedger(data_dir)
    ledger.post_deposits()
    ledger.settle_orders()
    return ledger.net_worth()


def test_ledger_pipeline_matches_reference(spark, data_dir):
    result_df = orders.ledger_end_to_end(spark, data_dir)
    assert_same_rows(collect_rows(result_df), expected_net_worth(data_dir))


def test_ledger_pipeline_recovers_from_failure_between_stages(
    spark, sample_dir, out_dir, monkeypatch
):
    def simulate_failure(*args):
        raise OSError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(settlement, "booked_trades", simulate_failure)
        orders.ledger_end_to_end(spark, sample_dir, out_dir)
    for _ in range(2):
        result_df = orders.ledger_end_to_end(spark, sample_dir, out_dir)
        assert_same_rows(collect_rows(result_df), expected_net_worth(sample_dir))


def test_portfolio_delete_cascades_to_trades_and_positions(spark, tmp_path, out_dir):
    form = {"name": " new one ", "target_value": 5}
    landing_dir = write_landing_tables(
        tmp_path,
        app_users=[{}, {}],
        portfolios=[{}, {}],
        assets=[{"symbol": "AAA"}],
        trades=[{"portfolio_id": 1}, {"portfolio_id": 2}],
        web_requests=[
            {"action": "portfolio_delete", "portfolio_id": 1},
            {"action": "portfolio_delete", "portfolio_id": 2, "user_id": 2},
            {"action": "portfolio_save", "portfolio_id": 3, "portfolio": form},
        ],
    )
    portfolios.rebuild_positions(spark, landing_dir, out_dir)
    for _ in range(2):
        portfolios.apply_portfolio_changes(spark, landing_dir, out_dir)
    warehouse = Warehouse(spark, landing_dir, out_dir)
    assert column(warehouse["portfolios"], "name") == ["text", "new one"]
    assert collect_rows(warehouse["trades"]) == read(landing_dir, "trades")[1:]
    assert column(warehouse["positions"], "portfolio_id") == [2]
    assert column(warehouse["rejected_portfolio_changes"], "reject_reason") == ["owner"]


@pytest.mark.parametrize("period", ["2023", "2023-12", "2024-01-01"])
def test_facet_count_matches_filtered_trade_count(spark, awkward_dir, period):
    facet = {"period": period, "transaction_type": "buy", "asset_type": "bond"}
    facet_rows = collect_rows(trades.compute_trade_calendar_facets(spark, awkward_dir))
    [expected_count] = [
        row["trade_count"] for row in facet_rows if facet.items() <= row.items()
    ]
    assert trades.facet_trades(spark, awkward_dir, **facet).count() == expected_count


def test_trade_history_is_filtered_only_when_requested(spark, tmp_path):
    trade_rows = [
        {"transaction_type": "sell"},
        {"transaction_date": datetime(2020, 1, 1, tzinfo=UTC)},
    ]
    landing_dir = write_single_portfolio(tmp_path, trades=trade_rows)
    assert half_year.trade_history_pages(spark, landing_dir).isEmpty()
    assert trades.trade_history_pages(spark, landing_dir).count() == 2
    assert trades.trade_history_pages(spark, landing_dir, portfolio_id=2).isEmpty()


def test_trader_estimates_are_close_to_exact_counts(spark, data_dir):
    exact_counts_sql = """
        SELECT asset_id, period, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest(['all', strftime(transaction_date + INTERVAL 7 HOUR, '%Y-%m')])
                            AS period
              FROM trades JOIN portfolios USING (portfolio_id))
        GROUP BY ALL ORDER BY ALL"""
    expected = [
        tuple(row.values()) for row in query(data_dir, exact_counts_sql).to_pylist()
    ]
    actual = sorted(trades.approx_active_traders(spark, data_dir).collect())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.05
    )


def test_trader_estimates_are_accurate_at_high_cardinality(spark):
    ids_df = spark.range(200_000)
    owners_df = ids_df.selectExpr("id AS portfolio_id", "id div 2 AS user_id")
    trades_df = ids_df.selectExpr(
        "id AS portfolio_id", "1 AS asset_id", "now() AS transaction_date"
    )
    estimates = column(
        trade_stats.estimate_active_traders(trades_df, owners_df), "traders"
    )
    assert estimates == pytest.approx([100_000] * 2, rel=0.05)


def assert_quantiles_within_rank_error(result_df, source_trades):
    sizes_by_key = defaultdict(list)
    for trade in source_trades:
        side = "buy" if trade["transaction_type"] == "buy" else "sell"
        sizes_by_key[trade["asset_id"], side].append(trade["quantity"] * trade["price"])
    rows = collect_rows(result_df)
    assert len(rows) == len(sizes_by_key)
    for row in rows:
        sorted_sizes = sorted(sizes_by_key[row["asset_id"], row["side"]])
        assert (row["trade_count"], row["max_size"]) == (
            len(sorted_sizes),
            sorted_sizes[-1],
        )
        for name, quantile in trade_stats.SIZE_QUANTILES.items():
            min_rank = max(1, math.floor((quantile - 0.005) * len(sorted_sizes)))
            assert (
                row[name]
                in sorted_sizes[
                    min_rank - 1 : math.ceil((quantile + 0.005) * len(sorted_sizes))
                ]
            )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_size_quantiles_are_within_rank_error(spark, request, tables):
    landing_dir = request.getfixturevalue(tables)
    result_df = trades.estimate_trade_size_quantiles(spark, landing_dir)
    assert_quantiles_within_rank_error(result_df, read(landing_dir, "trades"))


def test_size_quantiles_preserve_decimal_precision_for_large_trades(spark, tmp_path):
    large_trades = [
        {"quantity": 2**31 - i, "price": "9999999999999.99"} for i in range(1, 40)
    ]
    landing_dir = write_landing_tables(tmp_path, trades=large_trades)
    result_df = trades.estimate_trade_size_quantiles(spark, landing_dir)
    assert_quantiles_within_rank_error(result_df, read(landing_dir, "trades"))
