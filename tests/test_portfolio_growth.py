"""Tests that multi-day metrics avoid shuffling a row per position per day at any portfolio size."""

import random
from datetime import UTC, datetime, timedelta

import pytest

from tests.compare import assert_matches_sql
from tests.tables import bars, write_landing_tables
from tickerloom import half_year
from tickerloom.operators.portfolio import blocks, daily_sums
from tickerloom.plans import portfolios_sql

PORTFOLIOS, ASSETS, DAYS = 30, 40, 150


@pytest.fixture(scope="module")
def ledger_dir(spark, tmp_path_factory):
    """Write a ledger in which the first portfolio holds every asset.

    Price histories start late, have gaps or are missing.
    """
    rng = random.Random(4)

    def make_bars(asset_id):
        closes = [
            rng.choice([None, rng.uniform(1, 9), 5.0]) for _ in range(DAYS - asset_id)
        ]
        return bars([None] * asset_id + closes, f"S{asset_id}")

    def make_trade(portfolio_id, asset_id):
        trade_date = datetime(2024, 1, 1, tzinfo=UTC) + timedelta(rng.randrange(DAYS))
        side = rng.choice(["buy", "buy", "sell"])
        quantity = rng.randint(1, 9)
        fields = {
            "transaction_type": side,
            "quantity": quantity,
            "transaction_date": trade_date,
        }
        return {"portfolio_id": portfolio_id, "asset_id": asset_id, **fields}

    asset_ids = range(1, ASSETS + 1)
    positions = [(1, asset_id) for asset_id in asset_ids]
    positions += [
        (portfolio_id, asset_id)
        for portfolio_id in range(2, PORTFOLIOS)
        for asset_id in rng.sample(asset_ids, 2)
    ]
    return write_landing_tables(
        tmp_path_factory.mktemp("ledger"),
        portfolios=[{}] * PORTFOLIOS,
        assets=[{"symbol": f"S{asset_id}"} for asset_id in asset_ids],
        daily_bars=[bar for asset_id in asset_ids[8:] for bar in make_bars(asset_id)],
        trades=[make_trade(*position) for position in positions * 2],
    )


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch, configure):
    """Simulate a large ledger: multiple blocks, a split portfolio and no broadcast of prices."""
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 20)
    monkeypatch.setattr(daily_sums, "CELLS_AT_ONCE", 3_000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def get_shuffles(df):
    """Yield the shuffle exchanges in the executed plan. ``df`` must already have been collected."""
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName().endswith("QueryStage"):
            node = node.plan()
        if node.nodeName() == "Exchange":
            yield node
        stack += [node.children().apply(i) for i in range(node.children().size())]


def count_shuffled_rows(df):
    metrics = (
        exchange.metrics().apply("shuffleRecordsWritten")
        for exchange in get_shuffles(df)
    )
    return sum(metric.value() for metric in metrics)


def test_split_portfolio_risk_matches_sql(spark, ledger_dir):
    risk_df = half_year.portfolio_risk(spark, ledger_dir)
    assert_matches_sql(risk_df, ledger_dir, portfolios_sql.COMPUTE_PORTFOLIO_RISK)


def test_risk_does_not_shuffle_daily_rows(spark, ledger_dir, monkeypatch):
    monkeypatch.undo()
    risk_df = half_year.portfolio_risk(spark, ledger_dir)
    assert_matches_sql(risk_df, ledger_dir, portfolios_sql.COMPUTE_PORTFOLIO_RISK)
    assert 0 < count_shuffled_rows(risk_df) < PORTFOLIOS * DAYS / 5


def test_split_portfolio_returns_match_sql(spark, ledger_dir):
    returns_df = half_year.portfolio_returns(spark, ledger_dir)
    assert_matches_sql(returns_df, ledger_dir, portfolios_sql.PORTFOLIO_RETURNS)


def test_returns_do_not_shuffle_daily_rows(spark, ledger_dir, monkeypatch):
    monkeypatch.undo()
    returns_df = half_year.portfolio_returns(spark, ledger_dir)
    assert_matches_sql(returns_df, ledger_dir, portfolios_sql.PORTFOLIO_RETURNS)
    assert 0 < count_shuffled_rows(returns_df) < PORTFOLIOS * DAYS / 5


def test_value_history_partitions_scale_with_trade_count(spark, ledger_dir, configure):
    configure("spark.sql.shuffle.partitions", 2)
    values_df = half_year.portfolio_value_history(spark, ledger_dir)
    assert_matches_sql(
        values_df, ledger_dir, portfolios_sql.COMPUTE_PORTFOLIO_VALUE_HISTORY
    )
    trade_count = spark.read.parquet(f"{ledger_dir}/trades.parquet").count()
    assert (
        max(exchange.numPartitions() for exchange in get_shuffles(values_df))
        >= trade_count / blocks.BLOCK_ROWS
    )
