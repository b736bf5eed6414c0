"""Reconciliation of each deposit's credited user against the payer named in the bank memo.

A payment code is credited to its first claimant, so a guessed code can divert another user's money.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tickerloom.functions.columns import first_match
from tickerloom.functions.text import nth_word
from tickerloom.operators.cash.statement import LINE_KEY, claim_fields, has_code
from tickerloom.operators.cash.wallets import has_status
from tickerloom.operators.common.keyed import lookup, first_per_key, with_exists_flag
from tickerloom.operators.common.requests import filter_by_action

_CREDIT_COLUMNS = ("source", "credit_id", "user_id", "code", "amount")


def deposit_credits(posted_claims: DataFrame, cash_txns: DataFrame) -> DataFrame:
    """Union posted claims and the ledger's completed deposits under a common schema."""
    claims = posted_claims.select(
        lit("claim"), "request_id", "user_id", "code", "credited"
    )
    deposits = cash_txns.filter(has_status("completed", "deposit"))
    ledger = deposits.select(
        lit("ledger"), "cash_txn_id", "user_id", "transaction_id", "amount"
    )
    return claims.union(ledger).toDF(*_CREDIT_COLUMNS)


def audit_payers(
    credits: DataFrame,
    statement_lines: DataFrame,
    users: DataFrame,
    requests: DataFrame,
) -> DataFrame:
    """Return each credit that matches a statement line, with the memo's payer and a `verdict`.

    The memo format is `<code> <amount> <username>`. `payer_claimed` is true if the payer also
    claimed the code, and so is probably waiting for the money.
    """
    memos = statement_lines.filter(has_code()).withColumn(
        "username", nth_word("description", 3)
    )
    first_memos = first_per_key(
        memos.select("code", *LINE_KEY, "username"), "code", *LINE_KEY
    )
    payers = users.groupBy("username").agg(F.min("user_id").alias("payer_id"))
    matched_credits = lookup(
        lookup(credits, first_memos, "code", "inner"), payers, "username"
    )

    payer_id = col("payer_id")
    claims = filter_by_action(requests, "verify_deposit")
    claims = claims.select(col("user_id").alias("payer_id"), *claim_fields()).drop(
        "claimed"
    )
    verdict = first_match(
        (payer_id.isNull(), "unnamed"),
        (payer_id == col("user_id"), "own"),
        otherwise="other_user",
    )
    return with_exists_flag(matched_credits, claims, "payer_claimed").select(
        *_CREDIT_COLUMNS, *LINE_KEY, payer_id, verdict.alias("verdict"), "payer_claimed"
    )
