"""Verify that order-dependent rules hold under any partitioning and need little sequential work."""

import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from tests.tables import (
    column,
    write_landing_tables,
    order,
    collect_rows,
    withdrawal_request,
)
from tickerloom.operators.cash import repeats
from tickerloom.operators.common import books, cover
from tickerloom.operators.common.hot_groups import MAX_GROUP_ROWS_CONF, SLICE_COLUMN
from tickerloom.operators.common.shipping import pickle_by_value
from tickerloom.plans import orders, withdrawals


def replay_trades(trades, opening_cash, opening_shares):
    """Replay (key, item, shares, price) trades, returning (accepted, cash, holding) for each."""
    net_spend = Counter()
    net_shares = Counter()
    results = []
    for key, item, shares, price in trades:
        balance_after = opening_cash - net_spend[key] - shares * price
        if shares < 0:
            balance_after = opening_shares + net_shares[key, item] + shares
        if balance_after >= 0:
            net_spend[key] += shares * price
            net_shares[key, item] += shares
        results.append(
            (
                balance_after >= 0,
                opening_cash - net_spend[key],
                opening_shares + net_shares[key, item],
            )
        )
    return results


def collect_trade_decisions(spark, trades, opening_cash, opening_shares):
    rows = [(step, *trade[:3], Decimal(trade[3])) for step, trade in enumerate(trades)]
    rows = spark.createDataFrame(
        rows, "step int, key int, item int, n int, price decimal(15,2)"
    )
    shares = col("n")
    opening_balance = lit(Decimal(opening_cash)).cast("decimal(38,2)")
    legs = {
        "cash": cover.Leg(lit(""), opening_balance, -shares * col("price"), shares > 0),
        "held": cover.Leg(
            col("item"), lit(opening_shares).cast("bigint"), shares, shares < 0
        ),
    }
    decisions = collect_rows(cover.apply_if_covered(rows, "key", ["step"], legs))
    decisions.sort(key=lambda row: row["step"])
    return [(row["covered"], row["cash"], row["held"]) for row in decisions]


def random_trades(count, scale=1, price=1):
    rng = random.Random(7)
    keys = [
        rng.choice([1, 1, None, *rng.sample(range(2, 40), 2)]) for _ in range(count)
    ]
    quantities = [scale * quantity for quantity in (-3, -2, -1, 1, 2, 3)]
    prices = range(price, 10 * price, price)
    return [
        (key, rng.randrange(3), rng.choice(quantities), rng.choice(prices))
        for key in keys
    ]


@pytest.fixture
def slices_decided(monkeypatch):
    """Record the number of slices evaluated in each speculative round."""
    slice_counts = []
    original_reports = cover._reports

    def reports_spy(df, *args, **kwargs):
        slice_counts.append(df.select(SLICE_COLUMN).distinct().count())
        return original_reports(df, *args, **kwargs)

    monkeypatch.setattr(cover, "_reports", reports_spy)
    return slice_counts


def test_low_balance_keys_match_sequential_replay(spark, any_group_size):
    trades = random_trades(130)
    assert collect_trade_decisions(spark, trades, 20, 1) == replay_trades(trades, 20, 1)


def test_amounts_beyond_64_bits_stay_exact(spark):
    trades = random_trades(300, scale=7 * 10**8, price=10**12 - 1)
    assert collect_trade_decisions(spark, trades, 10**22 + 1, 0) == replay_trades(
        trades, 10**22 + 1, 0
    )


def test_early_rejection_on_hot_key_takes_one_parallel_round(
    spark, configure, slices_decided
):
    configure(MAX_GROUP_ROWS_CONF, 200)
    trades = [(1, 0, 10**6, 9), *random_trades(3000)]
    assert collect_trade_decisions(spark, trades, 10**5, 1000) == replay_trades(
        trades, 10**5, 1000
    )
    assert len(slices_decided) == 1 and slices_decided[0] > 20


def test_only_mispredicted_slices_are_reevaluated(spark, configure, slices_decided):
    configure(MAX_GROUP_ROWS_CONF, 200)
    offsetting_trades = [(1, 0, 1, 1), (1, 0, -1, 1)] * 500
    trades = [
        (1, 1, 5, 1),
        (1, 2, -1, 1),
        *offsetting_trades,
        (1, 1, -5, 1),
        *offsetting_trades,
    ]
    assert collect_trade_decisions(spark, trades, 100, 0) == replay_trades(
        trades, 100, 0
    )
    assert len(slices_decided) <= 4 and slices_decided[1] < slices_decided[0]


def test_only_hot_key_decisions_are_checkpointed(spark, configure, monkeypatch):
    checkpointed_keys = set()
    original_checkpoint = cover.checkpoint

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        if "covered" in checkpointed_df.columns:
            checkpointed_keys.update(column(checkpointed_df, "key", "step"))
        return checkpointed_df

    monkeypatch.setattr(cover, "checkpoint", checkpoint_spy)
    configure(MAX_GROUP_ROWS_CONF, 100)
    trades = [(1, 0, 10**6, 9), *random_trades(900)]
    assert collect_trade_decisions(spark, trades, 10**5, 1000) == replay_trades(
        trades, 10**5, 1000
    )
    assert checkpointed_keys == {1, None}


def test_few_mispredictions_do_not_copy_hot_key_rows(spark, configure, monkeypatch):
    monkeypatch.setattr(cover, "_stored_by_slice", lambda df: pytest.fail("copied"))
    configure(MAX_GROUP_ROWS_CONF, 100)
    offsetting_trades = [(1, 0, 1, 1), (1, 0, -1, 1)] * 100
    trades = [
        (1, 1, 5, 1),
        *offsetting_trades,
        (1, 1, -6, 1),
        *offsetting_trades,
        (2, 1, -2, 1),
    ]
    assert collect_trade_decisions(spark, trades, 100, 1) == replay_trades(
        trades, 100, 1
    )


class FailOnFirstAttempt(books.Bookkeeper):
    def decide(self, batches):
        for batch in super().decide(batches):
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost the executor")


def test_task_retries_produce_same_decisions(spark, monkeypatch, any_group_size):
    pickle_by_value(books.Bookkeeper)
    monkeypatch.setattr(cover, "Bookkeeper", FailOnFirstAttempt)
    trades = random_trades(70)
    assert collect_trade_decisions(spark, trades, 60, 8) == replay_trades(trades, 60, 8)


def test_only_blocks_with_rejections_are_scanned_sequentially(monkeypatch):
    scanned_blocks = []
    original_walk_block = books.walk_block

    def walk_block_spy(debits, *args):
        scanned_blocks.append(list(debits))
        return original_walk_block(scanned_blocks[-1], *args)

    monkeypatch.setattr(books, "walk_block", walk_block_spy)
    deltas = np.tile([5, -5], 10_000)
    deltas[[1, 7001]] = -(10**6)
    group_ids = np.arange(len(deltas)) // 10_000
    accounts = group_ids[:, None]
    deltas = deltas[:, None]
    optimistic_balances = books.running_sums(accounts, deltas)
    covered_mask = books.compute_covered_mask(
        group_ids, accounts, deltas, optimistic_balances, deltas < 0
    )
    assert np.flatnonzero(~covered_mask).tolist() == [1, 7001]
    assert [debits[0][0] // books.BLOCK_ROWS for debits in scanned_blocks] == [
        0,
        7001 // books.BLOCK_ROWS,
    ]


def test_rejected_order_leaves_balances_available_to_later_orders(spark, tmp_path):
    requests = [
        order("buy", 2, 10),
        order("sell", 3, 1),
        order("sell", 3, 1),
        order("sell", 2, 1),
    ]
    requests += [
        order(side, 1, 10, user_id=2, portfolio_id=2) for side in ("buy", "sell", "buy")
    ]
    owner_tables = {
        "app_users": [{"balance": 20}, {"balance": 10}],
        "portfolios": [{}, {"user_id": 2}],
    }
    settled_df = orders.settle_orders(
        spark, write_landing_tables(tmp_path, web_requests=requests, **owner_tables)
    )
    assert column(settled_df, "holding_after") == [2, 2, 2, 0, 1, 0, 1]
    assert column(settled_df, "cash_after") == [0, 0, 0, 2, 0, 10, 0]


def test_smaller_withdrawal_succeeds_after_rejection(spark, tmp_path):
    pending_txns = [
        {"amount": 6},
        {"amount": 5},
        {"amount": 4},
        {"user_id": 2, "amount": 10},
    ]
    requests = [{"action": "approve", "cash_txn_id": txn_id} for txn_id in range(1, 5)]
    landing_dir = write_landing_tables(
        tmp_path,
        app_users=[{"balance": 10}] * 2,
        cash_txns=pending_txns,
        web_requests=requests,
    )
    assert column(withdrawals.approve_pending(spark, landing_dir), "balance_after") == [
        4,
        4,
        0,
        0,
    ]


@pytest.fixture
def jumped(monkeypatch):
    """Record the `first_id` values in the input to each pointer-jumping pass."""
    ids_per_pass = []
    original_double_pointers = repeats._double_pointers

    def double_pointers_spy(nodes_df):
        ids_per_pass.append(column(nodes_df, "first_id", "first_id"))
        return original_double_pointers(nodes_df)

    monkeypatch.setattr(repeats, "_double_pointers", double_pointers_spy)
    return ids_per_pass


def test_pointer_jumping_skips_isolated_requests(spark, tmp_path, jumped):
    requests = [
        withdrawal_request(100_000, minute)
        for minute in (0, 5.01, 11, 16, 21, 26.01, 40, 40, 60)
    ]
    landing_dir = write_landing_tables(
        tmp_path,
        app_users=[{"balance": 10**6}],
        bank_accounts=[{}],
        web_requests=requests,
    )
    outcomes = column(withdrawals.post_withdrawals(spark, landing_dir), "outcome")
    assert [
        request_id
        for request_id, outcome in enumerate(outcomes, 1)
        if outcome == "duplicate"
    ] == [4, 8]
    assert jumped == [[3, 4, 5, 7]]


def test_dense_chain_takes_log_n_passes_without_udfs(
    spark, configure, jumped, recorded_plans
):
    configure(MAX_GROUP_ROWS_CONF, 2000)
    epoch_seconds = [20 * (i - i * i % 3) for i in range(8000)]
    requests_df = spark.range(len(epoch_seconds)).selectExpr(
        "id AS request_id",
        "timestamp_seconds(20 * (id - id * id % 3)) AS sent_at",
        "'' AS likeness",
    )
    expected, last_accepted = {}, (-1000, None)
    for sent_at, request_id in sorted(zip(epoch_seconds, range(len(epoch_seconds)))):
        expected[request_id] = (
            last_accepted[1] if sent_at - last_accepted[0] <= 300 else None
        )
        last_accepted = (
            (sent_at, request_id) if expected[request_id] is None else last_accepted
        )

    flagged_df = repeats.flag_duplicates(requests_df).select(
        "request_id", "duplicate_of"
    )
    assert {
        row["request_id"]: row["duplicate_of"] for row in collect_rows(flagged_df)
    } == expected
    assert len(jumped) == (list(expected.values()).count(None) - 1).bit_length() == 9
    assert not any("Arrow" in plan or "Python" in plan for plan in recorded_plans)
