"""Shared helpers for deposit and withdrawal forms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, lit

from tickerloom.functions.columns import ColumnOrName, is_true
from tickerloom.functions.numbers import zero_if_null
from tickerloom.operators.common.changes import align_to_schema, with_new_ids
from tickerloom.operators.common.requests import extract_forms


def cash_forms(
    requests: DataFrame,
    action: str,
    users: DataFrame,
    accounts: DataFrame,
    *fields: ColumnOrName,
) -> DataFrame:
    """Extract the forms for `action`, adding an `own_account` flag and the user's `balance`.

    The balance is null only for unknown users; it is 0 for users without a wallet.
    """
    common_fields = (
        "sent_at",
        "user_id",
        "bank_account_id",
        "cash.amount",
        "cash.agree_terms",
    )
    balances = users.select("user_id", zero_if_null("balance").alias("balance"))
    account_holders = accounts.select(
        "bank_account_id", col("user_id").alias("holder_id")
    )
    return (
        extract_forms(requests, action, *common_fields, *fields)
        .join(balances, "user_id", "left")
        .join(account_holders, "bank_account_id", "left")
        .withColumn("own_account", is_true(col("holder_id") == col("user_id")))
        .drop("holder_id")
    )


def is_valid_amount(minimum: int) -> Column:
    """Check that `amount` is a whole number of at least `minimum`."""
    amount = col("amount")
    return is_true((amount == floor(amount)) & (amount >= minimum))


def build_ledger_rows(
    requests: DataFrame,
    users: DataFrame,
    cash_txns: DataFrame,
    reserved_ids: Sequence[int] = (),
) -> DataFrame:
    """Convert requests with payment codes to new `cash_txns` bank transfers dated `sent_at`."""
    new_txns = requests.join(
        users.select("user_id", "wallet_id"), "user_id"
    ).withColumns(
        {
            "payment_method": lit("bank_transfer"),
            "transaction_id": col("code"),
            "created_at": col("sent_at"),
            "updated_at": col("sent_at"),
        }
    )
    reserved_id = explode(lit(list(reserved_ids)).cast("array<bigint>"))
    used_ids = cash_txns.select("cash_txn_id"), new_txns.sparkSession.range(1).select(
        reserved_id
    )
    return align_to_schema(
        with_new_ids(new_txns, "cash_txn_id", "request_id", *used_ids), cash_txns
    )
