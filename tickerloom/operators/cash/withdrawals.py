"""Withdrawal fees, validation, queueing for approval and user notifications."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, greatest, least, lit, lower, when

from tickerloom.functions.columns import first_match, is_true
from tickerloom.functions.numbers import to_money, total
from tickerloom.functions.text import append_note, empty_if_null
from tickerloom.operators.cash.codes import CODE_PREFIXES, with_payment_codes
from tickerloom.operators.cash.forms import cash_forms, is_valid_amount
from tickerloom.operators.cash.repeats import (
    flag_duplicates,
    flag_stored_duplicates,
    likeness,
)
from tickerloom.operators.cash.wallets import has_status
from tickerloom.operators.common.keyed import top_per_key
from tickerloom.operators.common.requests import SENT_ORDER, extract_forms
from tickerloom.session import checkpoint

# The service's withdrawal limits and fees. It charges the flat fee but quotes a percentage.
MIN_WITHDRAWAL = 100_000
MIN_REMAINING_BALANCE = 50_000
FLAT_FEE = 10_000
QUOTED_FEE_RATE = Decimal("0.005")
MIN_QUOTED_FEE = 10_000
MAX_QUOTED_FEE = 50_000

# Markers in ledger notes, and the fallback reason used when the notes contain none.
NOTIFIED_MARKER = "đã thông báo"
REJECTED_MARKER = "Từ chối"
DEFAULT_FAILURE_REASON = "Không đáp ứng điều kiện rút tiền"


def charged_fee() -> Column:
    """Return the flat fee charged for a withdrawal."""
    return to_money(lit(FLAT_FEE))


def quoted_fee() -> Column:
    """Return the fee shown on the withdrawal page for `amount`."""
    percentage_fee = to_money(col("amount") * lit(QUOTED_FEE_RATE))
    return least(greatest(percentage_fee, lit(MIN_QUOTED_FEE)), lit(MAX_QUOTED_FEE))


def compare_fees(requests: DataFrame) -> DataFrame:
    """Compare the quoted and charged fees for each withdrawal request with a non-null amount."""
    amount = col("amount")
    return (
        extract_forms(requests, "withdraw", "cash.amount")
        .filter(amount.isNotNull())
        .withColumns(
            {
                "charged_fee": charged_fee(),
                "quoted_fee": quoted_fee(),
                "charged_net": total(amount - charged_fee()),
                "quoted_net": total(amount - quoted_fee()),
                "fee_gap": to_money(quoted_fee() - charged_fee()),
            }
        )
    )


def validate_withdrawals(
    requests: DataFrame, users: DataFrame, accounts: DataFrame, cash_txns: DataFrame
) -> DataFrame:
    """Return each withdrawal request with its `outcome`, plus fee and net amount if `queued`.

    Queued requests reserve no funds, so requests affect each other only through deduplication.
    """
    forms = cash_forms(requests, "withdraw", users, accounts)
    stored = cash_txns.filter(col("type") == "withdraw")
    amount = col("amount")
    balance = col("balance")
    rejection_reason = first_match(
        (balance.isNull(), "user"),
        (~is_valid_amount(MIN_WITHDRAWAL), "amount"),
        (~col("own_account"), "account"),
        (~is_true("agree_terms"), "terms"),
        (amount > balance, "balance"),
        (balance - amount < MIN_REMAINING_BALANCE, "minimum"),
        (col("repeats_stored"), "duplicate"),
    )
    checked = checkpoint(
        flag_stored_duplicates(forms, stored, ["user_id", "amount"]).select(
            *SENT_ORDER,
            "user_id",
            "bank_account_id",
            "amount",
            rejection_reason.alias("outcome"),
        )
    )

    outcome = col("outcome")
    valid = checked.filter(outcome.isNull()).withColumn(
        "likeness", likeness("user_id", "amount")
    )
    dedup_outcome = when(col("duplicate_of").isNull(), "queued").otherwise("duplicate")
    flagged = (
        flag_duplicates(valid)
        .withColumn("outcome", dedup_outcome)
        .select(*checked.columns)
    )
    fee = when(outcome == "queued", charged_fee())
    return flagged.unionByName(checked.filter(outcome.isNotNull())).withColumns(
        {"fee": fee, "net_amount": to_money(amount - fee)}
    )


def filter_queued(validated: DataFrame) -> DataFrame:
    """Return the requests awaiting approval."""
    return validated.filter(col("outcome") == "queued")


def as_withdrawals(queued: DataFrame, cash_txns: DataFrame) -> DataFrame:
    """Convert queued requests to pending withdrawals with unique codes for `build_ledger_rows`."""
    withdrawals = queued.withColumns(
        {
            "type": lit("withdraw"),
            "status": lit("pending"),
            "prefix": lit(CODE_PREFIXES["withdraw"]),
        }
    )
    return with_payment_codes(withdrawals, cash_txns)


def get_pending_notifications(
    cash_txns: DataFrame, max_per_status: int = 5
) -> DataFrame:
    """Return each user's latest completed and latest failed withdrawals awaiting notification.

    `new_notes` includes the marker that prevents duplicate notifications.
    """
    notes = empty_if_null("notes")
    is_failed = has_status("failed")
    handled_at = first_match(
        (has_status("completed"), col("completed_at")), (is_failed, col("updated_at"))
    )
    unnotified = (
        cash_txns.filter(
            (col("type") == "withdraw") & ~lower(notes).contains(NOTIFIED_MARKER)
        )
        .withColumn("handled_at", handled_at)
        .dropna(subset="handled_at")
    )
    latest_first = [desc("handled_at"), desc("cash_txn_id")]
    reason = when(notes.contains(REJECTED_MARKER), notes).otherwise(
        DEFAULT_FAILURE_REASON
    )
    return top_per_key(
        unnotified, ["user_id", "status"], latest_first, max_per_status
    ).select(
        "cash_txn_id",
        "user_id",
        "status",
        "rank",
        "handled_at",
        "amount",
        when(is_failed, reason).alias("reason"),
        append_note("notes", NOTIFIED_MARKER).alias("new_notes"),
    )
