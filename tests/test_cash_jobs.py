"""Tests for the output and idempotency of the cash jobs."""

import re

from tests.replays import read_ordered_requests
from tests.tables import (
    claim,
    column,
    write_landing_tables,
    minutes_after_start,
    read,
    collect_rows,
    withdrawal_request,
)
from tickerloom.plans import deposits, withdrawals
from tickerloom.sources.warehouse import Warehouse


def test_payment_code_is_credited_once_at_claimed_amount(spark, tmp_path, out_dir):
    statement_lines = [
        {"description": "A x", "amount": 100_999},
        {"description": "B", "amount": 101_000},
    ]
    claims = [
        claim("A", 100_000),
        claim("A", 100_000),
        claim("A", 100_000, 2),
        claim("B", 100_000),
    ]
    landing_dir = write_landing_tables(
        tmp_path,
        app_users=[{}, {}],
        bank_statement=[{"data": statement_lines}],
        web_requests=claims,
    )
    other_outcomes = ["already_posted", "code_taken", "mismatch"]
    for first_outcome in ("posted", "already_posted"):
        assert column(
            deposits.post_deposits(spark, landing_dir, out_dir), "outcome"
        ) == [first_outcome, *other_outcomes]

    warehouse = Warehouse(spark, landing_dir, out_dir)
    assert column(warehouse["app_users"], "balance") == [100_000, None]
    [row] = collect_rows(warehouse["cash_txns"])
    assert column(warehouse["app_users"], "wallet_id") == [row["wallet_id"], None]
    assert (row["type"], row["status"], row["transaction_id"]) == (
        "deposit",
        "completed",
        "A",
    )
    assert (row["amount"], row["fee"], row["net_amount"]) == (100_000, 0, 100_000)


def test_withdrawals_are_queued_once_without_reserving_funds(spark, tmp_path, out_dir):
    requests = [withdrawal_request(150_000, minute) for minute in (0, 3, 6, 11)] + [
        withdrawal_request(150_001)
    ]
    user = {"wallet_id": 7, "balance": 200_000}
    landing_dir = write_landing_tables(
        tmp_path, app_users=[user], bank_accounts=[{}], web_requests=requests
    )
    outcomes = column(
        withdrawals.post_withdrawals(spark, landing_dir, out_dir), "outcome"
    )
    assert outcomes == ["queued", "duplicate", "queued", "duplicate", "minimum"]
    assert "queued" not in column(
        withdrawals.post_withdrawals(spark, landing_dir, out_dir), "outcome"
    )

    warehouse = Warehouse(spark, landing_dir, out_dir)
    assert collect_rows(warehouse["app_users"]) == read(landing_dir, "app_users")
    rows = collect_rows(warehouse["cash_txns"])
    assert len({row["transaction_id"] for row in rows}) == len(rows) == 2
    assert {
        (row["status"], row["wallet_id"], row["transaction_id"][:3]) for row in rows
    } == {("pending", 7, "WIT")}


def test_rejected_withdrawals_are_not_retried_after_later_deposit(
    spark, medium_dir, out_dir
):
    initial_outcomes = column(
        withdrawals.post_withdrawals(spark, medium_dir, out_dir), "outcome"
    )
    assert {"queued", "balance"} <= set(initial_outcomes)
    deposits.post_deposits(spark, medium_dir, out_dir)
    txn_count = Warehouse(spark, medium_dir, out_dir)["cash_txns"].count()

    assert withdrawals.post_withdrawals(spark, medium_dir, out_dir).isEmpty()
    warehouse = Warehouse(spark, medium_dir, out_dir)
    assert warehouse["cash_txns"].count() == txn_count
    assert (
        column(warehouse[withdrawals.WITHDRAWAL_OUTCOMES_TABLE], "outcome")
        == initial_outcomes
    )


def test_smaller_withdrawal_succeeds_after_insufficient_funds_failure(
    spark, tmp_path, out_dir
):
    pending = [{"amount": 80}, {"amount": 50}, {"amount": 20}]
    pending += [{"type": "deposit", "amount": 9, "net_amount": 7}, {"amount": 1}]
    approvals = [
        {"action": "approve", "cash_txn_id": txn_id} for txn_id in (4, 3, 2, 1, 1)
    ]
    landing_dir = write_landing_tables(
        tmp_path,
        app_users=[{"balance": 100}],
        cash_txns=pending,
        web_requests=approvals,
    )
    settled_df = withdrawals.approve_pending(spark, landing_dir, out_dir)
    assert column(settled_df, "balance_after") == [20, 20, 0, 7]
    counts = Warehouse(spark, landing_dir, out_dir).reports["approve_pending"]
    assert counts == {"deposits": 1, "withdrawals": 2, "uncovered": 1}

    assert withdrawals.approve_pending(spark, landing_dir, out_dir).isEmpty()
    warehouse = Warehouse(spark, landing_dir, out_dir)
    assert column(warehouse["app_users"], "balance") == [7]
    statuses = column(warehouse["cash_txns"], "status")
    assert statuses == ["completed", "failed", "completed", "completed", "pending"]


def test_reject_pending_is_idempotent(spark, awkward_dir, out_dir):
    first_run_df = withdrawals.reject_pending(spark, awkward_dir, out_dir)
    rejected_count = Warehouse(spark, awkward_dir, out_dir).reports["reject_pending"][
        "rejected"
    ]
    assert rejected_count == sum(column(first_run_df, "rejected")) > 0
    second_run_df = withdrawals.reject_pending(spark, awkward_dir, out_dir)
    assert not any(column(second_run_df, "rejected"))
    assert column(second_run_df, "notes") == column(first_run_df, "notes")


def test_withdrawal_notices_are_sent_once(spark, tmp_path, out_dir):
    landing_dir = write_landing_tables(
        tmp_path, cash_txns=[{"status": "failed"}] * 7 + [{}]
    )
    runs = [
        withdrawals.send_withdrawal_notices(spark, landing_dir, out_dir)
        for _ in range(3)
    ]
    assert [column(run, "cash_txn_id") for run in runs] == [[3, 4, 5, 6, 7], [1, 2], []]
    warehouse = Warehouse(spark, landing_dir, out_dir)
    assert warehouse["withdrawal_notices"].count() == 7
    assert column(warehouse["cash_txns"], "notes") == [" | đã thông báo"] * 7 + [None]


def test_unknown_filter_value_is_ignored(spark, tmp_path):
    rows = [
        {"created_at": minutes_after_start(minute), "type": txn_type}
        for minute, txn_type in enumerate(["a", "b", "c"])
    ]
    filters = {
        "cash_type": "a",
        "status": "pending",
        "start": minutes_after_start(1),
        "end": minutes_after_start(2),
    }
    queue_df = withdrawals.get_pending_withdrawal_queue(
        spark, write_landing_tables(tmp_path, cash_txns=rows), **filters
    )
    assert column(queue_df, "cash_txn_id") == [2, 3]


def test_payment_codes_and_memos(spark, data_dir):
    usernames = {
        user["user_id"]: user["username"] for user in read(data_dir, "app_users")
    }
    references = {
        r["request_id"]: r
        for r in collect_rows(deposits.generate_payment_references(spark, data_dir))
    }
    requests = [
        r
        for r in read_ordered_requests(data_dir)
        if r["action"] in ("deposit", "withdraw")
    ]
    assert len({row["code"] for row in references.values()}) == len(requests)
    for request in requests:
        row = references[request["request_id"]]
        parts = int((request["cash"] or {}).get("amount") or 0), usernames.get(
            request["user_id"]
        )
        memo_tail = " ".join(str(part) for part in parts if part)
        assert row["prefix"] == request["action"][:3].upper()
        assert re.fullmatch(row["prefix"] + "[0-9A-F]{20}", row["code"])
        assert (row["memo_tail"], row["memo"]) == (
            memo_tail,
            f"{row['code']} {memo_tail}".rstrip(),
        )


def test_payment_codes_do_not_collide_with_existing_codes(spark, tmp_path):
    landing_dir = write_landing_tables(tmp_path, web_requests=[withdrawal_request(1)])
    issued_codes = []
    for _ in range(3):
        issued_codes += column(
            deposits.generate_payment_references(spark, landing_dir), "code"
        )
        write_landing_tables(tmp_path, cash_txns=[{"transaction_id": issued_codes[-1]}])
    assert len(set(issued_codes)) == 3
