"""Validation of deposit forms and crediting of deposits confirmed by the bank statement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tickerloom.functions.columns import any_of, first_match, is_true
from tickerloom.functions.numbers import to_money
from tickerloom.functions.text import is_blank
from tickerloom.operators.cash.forms import cash_forms, is_valid_amount
from tickerloom.operators.cash.repeats import flag_stored_duplicates
from tickerloom.operators.cash.statement import amounts_match, first_payments, has_code
from tickerloom.operators.cash.wallets import has_status
from tickerloom.operators.common.keyed import lookup, with_exists_flag
from tickerloom.operators.common.requests import SENT_ORDER
from tickerloom.schemas import PAYMENT_METHODS
from tickerloom.session import checkpoint

# The smallest deposit that the service accepts.
MIN_DEPOSIT = 50_000


def validate_deposit_forms(
    requests: DataFrame, users: DataFrame, accounts: DataFrame, cash_txns: DataFrame
) -> DataFrame:
    """Return every deposit form with its validation `outcome` and a `new_account` flag.

    Forms are validated independently, because a deposit is stored only once it has been paid.
    """
    forms = cash_forms(
        requests, "deposit", users, accounts, "cash.payment_method", "account"
    )
    existing_deposits = cash_txns.filter(col("type") == "deposit")
    forms = flag_stored_duplicates(
        forms, existing_deposits, ["user_id", "amount", "payment_method"]
    )

    method = col("payment_method")
    has_account_id = col("bank_account_id").isNotNull()
    needs_details = (method == "bank_transfer") & ~has_account_id
    missing_details = any_of(
        is_blank(f"account.{name}")
        for name in ("bank_name", "account_name", "account_number")
    )
    outcome = first_match(
        (col("balance").isNull(), "user"),
        (~is_valid_amount(MIN_DEPOSIT), "amount"),
        (~is_true(method.isin(*PAYMENT_METHODS)), "method"),
        (~is_true("agree_terms"), "terms"),
        (
            (has_account_id & ~col("own_account")) | (needs_details & missing_details),
            "account",
        ),
        (col("repeats_stored"), "duplicate"),
        otherwise="accepted",
    )
    validated = forms.withColumn("outcome", outcome)
    return validated.withColumn(
        "new_account", (col("outcome") == "accepted") & needs_details
    )


def validate_claims(
    claims: DataFrame,
    statement_lines: DataFrame,
    users: DataFrame,
    cash_txns: DataFrame,
) -> DataFrame:
    """Return every deposit claim with its validation `outcome` and `credited` amount.

    Each code is credited once, to its earliest valid claim, and only if no cash transaction already
    uses it. A min aggregation per code finds that claim, so no sequential processing is needed.
    """
    with_payments = lookup(
        claims, first_payments(statement_lines).select("code", "paid"), "code"
    )
    error = first_match(
        (~col("known_user") | ~has_code() | col("claimed").isNull(), "incomplete"),
        (col("paid").isNull(), "not_found"),
        (~amounts_match(), "mismatch"),
    )
    validated = with_exists_flag(
        with_payments, users.select("user_id"), "known_user"
    ).withColumn("fault", error)
    existing_txns = cash_txns.withColumnRenamed("transaction_id", "code")
    completed_txns = existing_txns.filter(has_status("completed")).select(
        "code", "user_id"
    )
    validated = with_exists_flag(validated, existing_txns.select("code"), "code_stored")
    validated = checkpoint(
        with_exists_flag(validated, completed_txns, "credited_before")
    )

    earliest_claims = (
        validated.filter(col("fault").isNull() & ~col("code_stored"))
        .groupBy("code")
        .agg(F.min(struct(*SENT_ORDER, "user_id")).alias("winner"))
    )
    is_earliest = col("winner.request_id") == col("request_id")
    is_code_owner = col("credited_before") | (col("winner.user_id") == col("user_id"))
    outcome = first_match(
        (col("fault").isNotNull(), col("fault")),
        (is_earliest, "posted"),
        (is_code_owner, "already_posted"),
        otherwise="code_taken",
    )
    return lookup(validated, earliest_claims, "code").select(
        *SENT_ORDER,
        "user_id",
        "code",
        outcome.alias("outcome"),
        when(is_earliest, col("claimed")).otherwise(0).alias("credited"),
    )


def filter_posted(validated_claims: DataFrame) -> DataFrame:
    """Return the claims that were credited."""
    return validated_claims.filter(col("outcome") == "posted")


def as_deposits(posted_claims: DataFrame) -> DataFrame:
    """Convert posted claims to completed, zero-fee deposits for `build_ledger_rows`."""
    return posted_claims.withColumns(
        {
            "type": lit("deposit"),
            "status": lit("completed"),
            "amount": col("credited"),
            "fee": to_money(lit(0)),
            "net_amount": col("credited"),
            "completed_at": col("sent_at"),
        }
    )
