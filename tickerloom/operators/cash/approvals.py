"""Staff approval and rejection of pending cash transactions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from tickerloom.functions.columns import first_match
from tickerloom.functions.numbers import total
from tickerloom.functions.text import append_note
from tickerloom.operators.cash.wallets import has_status
from tickerloom.operators.common.cover import Leg, apply_if_covered
from tickerloom.operators.common.hot_groups import max_group_size
from tickerloom.operators.common.keyed import first_per_key
from tickerloom.operators.common.requests import SENT_ORDER, filter_by_action

DECISIONS = ("approve", "reject")

# Notes appended to failed transactions.
INSUFFICIENT_BALANCE_NOTE = "Từ chối tự động: Số dư không đủ."
REJECTED_NOTE = "Từ chối bởi quản trị viên."


def get_ids_for_decision(requests: DataFrame, decision: str) -> DataFrame:
    """Return the distinct ids of the transactions that staff asked to `approve` or `reject`."""
    return filter_by_action(requests, decision).select("cash_txn_id").distinct()


def get_earliest_decisions(requests: DataFrame) -> DataFrame:
    """Return the earliest approve or reject request for each cash transaction."""
    decisions = filter_by_action(requests, DECISIONS).select(
        "cash_txn_id", "action", *SENT_ORDER
    )
    return first_per_key(decisions, "cash_txn_id", *SENT_ORDER)


def approve(approved_txns: DataFrame, users: DataFrame, as_of: datetime) -> DataFrame:
    """Settle the pending transactions in `approved_txns` per wallet, oldest first.

    A deposit credits its net amount. A withdrawal debits its gross amount if the running balance
    is sufficient and fails otherwise. `change` is the resulting change in the balance.
    """
    is_withdrawal = col("type") == "withdraw"
    change = first_match(
        (col("type") == "deposit", col("net_amount")),
        (is_withdrawal, -col("amount")),
        otherwise=0,
    ).alias("change")
    pending_txns = (
        approved_txns.filter(has_status("pending"))
        .join(users.select("user_id", "balance"), "user_id", "left")
        .select(
            "cash_txn_id", "user_id", "created_at", "type", "notes", "balance", change
        )
    )
    legs = {
        "balance_after": Leg(lit(""), total("balance"), col("change"), is_withdrawal)
    }
    order_by = ["created_at", "cash_txn_id"]
    max_txns = max_group_size(approved_txns, "user_id")
    is_covered = col("covered")
    notes = when(is_covered, col("notes")).otherwise(
        append_note("notes", INSUFFICIENT_BALANCE_NOTE)
    )
    return apply_if_covered(pending_txns, "user_id", order_by, legs, max_txns).select(
        "cash_txn_id",
        "user_id",
        "type",
        when(is_covered, "completed").otherwise("failed").alias("status"),
        notes.alias("notes"),
        total(when(is_covered, col("change"))).alias("change"),
        "balance_after",
        lit(as_of).alias("completed_at"),
        lit(as_of).alias("updated_at"),
    )


def count_approvals(settled_txns: DataFrame) -> DataFrame:
    """Count the completed deposits, completed withdrawals and failures returned by `approve`."""
    return settled_txns.agg(
        count_if(has_status("completed", "deposit")).alias("deposits"),
        count_if(has_status("completed", "withdraw")).alias("withdrawals"),
        count_if(has_status("failed")).alias("uncovered"),
    )


def reject(rejected_txns: DataFrame) -> DataFrame:
    """Return the pending rows of `rejected_txns`, marked as failed with a rejection note."""
    updates = {"status": lit("failed"), "notes": append_note("notes", REJECTED_NOTE)}
    return rejected_txns.filter(has_status("pending")).withColumns(updates)
