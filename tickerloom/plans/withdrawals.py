"""Jobs that process withdrawals and staff decisions on pending cash transactions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from tickerloom.operators.cash import approvals, ledger_lists, withdrawals
from tickerloom.operators.cash.forms import build_ledger_rows
from tickerloom.operators.cash.wallets import (
    apply_cash_changes,
    has_status,
    assign_wallet_ids,
)
from tickerloom.operators.common.keyed import with_exists_flag
from tickerloom.plans.defaults import resolve_as_of
from tickerloom.plans.journals import unapplied_requests
from tickerloom.session import checkpoint
from tickerloom.sources.warehouse import Warehouse, TableWrite, append, upsert

WITHDRAWAL_OUTCOMES_TABLE = "judged_withdrawals"
DECISIONS_TABLE = "cash_decisions"
NOTICES_TABLE = "withdrawal_notices"


def withdrawal_fees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the fee quoted to the user with the fee charged, for every withdrawal request."""
    return withdrawals.compare_fees(Warehouse(spark, data_dir, out_dir)["web_requests"])


def post_withdrawals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate withdrawal requests, deduplicate within five minutes, and queue them for approval.

    Each request is processed once and its outcome is stored in `judged_withdrawals`, so a rejected
    request stays rejected even if funds arrive later. Returns the requests processed in this run.
    """
    return queue_withdrawals(Warehouse(spark, data_dir, out_dir))


def queue_withdrawals(
    warehouse: Warehouse, reserved_ids: Sequence[int] = ()
) -> DataFrame:
    """Write the outcomes and cash transactions of `post_withdrawals` in a single commit."""
    users = warehouse["app_users"]
    accounts = warehouse["bank_accounts"]
    ledger = warehouse["cash_txns"]
    requests = unapplied_requests(warehouse, WITHDRAWAL_OUTCOMES_TABLE, "withdraw")
    validated = checkpoint(
        withdrawals.validate_withdrawals(requests, users, accounts, ledger)
    )
    queued = withdrawals.filter_queued(validated)
    # Every cash transaction references a wallet, so assign ids to balances stored without one.
    owners = checkpoint(assign_wallet_ids(users, queued))
    new_txns = build_ledger_rows(
        withdrawals.as_withdrawals(queued, ledger), owners, ledger, reserved_ids
    )
    outcomes = validated.select(
        "request_id", "user_id", "amount", "outcome", "fee", "net_amount"
    )
    warehouse.commit(
        {
            "cash_txns": append(new_txns),
            "app_users": upsert(owners.filter("created").drop("created"), "user_id"),
            WITHDRAWAL_OUTCOMES_TABLE: append(outcomes),
        }
    )
    return outcomes


def get_pending_withdrawal_queue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cash_type: str | None = "withdraw",
    status: str | None = "pending",
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """List withdrawals awaiting staff approval; override the filters for other cash transactions."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    filtered = ledger_lists.filter_cash_txns(
        warehouse["cash_txns"], cash_type, status, start, end
    )
    return ledger_lists.staff_queue(
        filtered, warehouse["app_users"], warehouse["bank_accounts"]
    )


def approve_pending(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime | None = None,
) -> DataFrame:
    """Settle approved pending transactions per wallet; fail withdrawals with insufficient funds."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return apply_approvals(
        warehouse, warehouse["web_requests"], resolve_as_of(as_of)
    ).select(
        "cash_txn_id", "user_id", "status", "notes", "balance_after", "completed_at"
    )


def apply_approvals(
    warehouse: Warehouse,
    requests: DataFrame,
    as_of: datetime,
    journal_writes: Mapping[str, TableWrite] | None = None,
) -> DataFrame:
    """Settle approved transactions and commit them with the balances and any `journal_writes`."""
    users = warehouse["app_users"]
    approved_ids = approvals.get_ids_for_decision(requests, "approve")
    matched_txns = checkpoint(
        warehouse.rows_for("cash_txns", approved_ids, "cash_txn_id")
    )
    settled = checkpoint(approvals.approve(matched_txns, users, as_of))
    updates = settled.select(
        "cash_txn_id", "status", "notes", "completed_at", "updated_at"
    )
    outcome = when(has_status("completed"), "approved").otherwise("uncovered")
    warehouse.commit(
        {
            "cash_txns": warehouse.update("cash_txns", updates, "cash_txn_id"),
            "app_users": upsert(apply_cash_changes(users, settled), "user_id"),
            DECISIONS_TABLE: _build_decisions_write(settled, outcome),
            **(journal_writes or {}),
        },
        {"approve_pending": approvals.count_approvals(settled)},
    )
    return settled


def reject_pending(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Mark pending transactions rejected by staff as failed and return the updated ledger."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    rejected = apply_rejections(warehouse, warehouse["web_requests"])
    ledger = with_exists_flag(
        warehouse["cash_txns"], rejected.select("cash_txn_id"), "rejected"
    )
    return ledger.select("cash_txn_id", "rejected", "status", "notes")


def apply_rejections(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Mark the transactions rejected by `requests` as failed, then commit and return them."""
    matched_txns = warehouse.rows_for(
        "cash_txns", approvals.get_ids_for_decision(requests, "reject"), "cash_txn_id"
    )
    rejected = checkpoint(approvals.reject(matched_txns))
    warehouse.commit(
        {
            "cash_txns": upsert(rejected, "cash_txn_id"),
            DECISIONS_TABLE: _build_decisions_write(rejected, lit("rejected")),
        },
        {"reject_pending": rejected.agg(count("*").alias("rejected"))},
    )
    return rejected


def send_withdrawal_notices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append notices for settled withdrawals to `withdrawal_notices` and mark them as notified."""
    return send_notices(Warehouse(spark, data_dir, out_dir))


def send_notices(warehouse: Warehouse) -> DataFrame:
    """Write the notices and notified markers of `send_withdrawal_notices` in a single commit."""
    notices = checkpoint(withdrawals.get_pending_notifications(warehouse["cash_txns"]))
    note_updates = notices.select("cash_txn_id", col("new_notes").alias("notes"))
    ledger_write = warehouse.update("cash_txns", note_updates, "cash_txn_id")
    warehouse.commit({NOTICES_TABLE: append(notices), "cash_txns": ledger_write})
    return notices


def _build_decisions_write(cash_txns: DataFrame, outcome: Column) -> TableWrite:
    return append(cash_txns.select("cash_txn_id", "user_id", outcome.alias("outcome")))
