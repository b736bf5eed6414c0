"""Tests for the physical plan properties that the jobs rely on at scale."""

from itertools import pairwise

import pytest

from tickerloom.jobs import all_jobs
from tickerloom.operators.common import keyed


@pytest.fixture
def plans_of(spark, sample_dir, recorded_plans, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 2000)

    def run(job_name, **options):
        all_jobs()[job_name](spark, sample_dir, **options).toArrow()
        return "\n".join(recorded_plans)

    return run


def test_signals_shuffle_once_for_deduplication_and_once_for_all_indicators(plans_of):
    plan = plans_of("trading_signals")
    assert plan.count("Exchange ") == 2 and plan.count("Sort [") == 1
    assert "struct<load_seq:bigint,symbol:string,time:date,close:double>" in plan


def test_request_scan_pushes_down_filter_and_prunes_nested_columns(plans_of):
    plan = plans_of("withdrawal_fees")
    assert "EqualTo(action,withdraw)" in plan
    assert (
        "struct<request_id:bigint,action:string,cash:struct<amount:decimal(15,2)>>"
        in plan
    )


def test_date_filter_is_pushed_down_to_scan(plans_of):
    assert "GreaterThanOrEqual(time,2020-01-01)" in plans_of("publish_market_history")


def test_market_pipeline_scans_board_once_and_does_not_shuffle_partial_histories(
    plans_of,
):
    plan = plans_of("market_signals_end_to_end")
    partial_collect_parents = [
        parent for parent, node in pairwise(plan.splitlines()) if "partial_coll" in node
    ]
    assert (
        len(partial_collect_parents) == 1
        and "Exchange" not in partial_collect_parents[0]
    )
    assert plan.count("/quote_board.parquet") == 1


def test_recent_trades_applies_window_group_limit_before_both_shuffles(plans_of):
    assert plans_of("recent_trades").count("row_number(), 5, Partial") == 2


@pytest.mark.parametrize("name", ["settle_orders", "book_manual_trades"])
def test_booking_scans_trades_once(plans_of, name):
    assert plans_of(name).count("/trades.parquet") == 1


def test_ledger_pipeline_does_not_force_broadcast(plans_of):
    assert "Broadcast" not in plans_of("ledger_end_to_end")


@pytest.mark.parametrize(("limit", "broadcast"), [(2**20, True), (10, False)])
def test_changes_are_broadcast_only_within_size_threshold(
    plans_of, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", limit)
    assert ("BroadcastHashJoin" in plans_of("send_withdrawal_notices")) == broadcast
