"""Wallets and their balances. A wallet is stored as `wallet_id` and `balance` on the user row."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from tickerloom.functions.numbers import zero_if_null, sum_if, total
from tickerloom.operators.common.changes import with_new_ids
from tickerloom.operators.common.keyed import with_sums
from tickerloom.operators.common.running import running_sum, with_running_aggregates
from tickerloom.operators.portfolio.positions import is_buy, trade_value, with_owner
from tickerloom.schemas import CASH_TYPES


def has_status(status: str, *types: str) -> Column:
    """Check that a cash transaction has exactly `status` and, if given, one of `types`."""
    condition = col("status") == status
    return condition & col("type").isin(*types) if types else condition


def assign_wallet_ids(
    users: DataFrame, user_filter: DataFrame | None = None
) -> DataFrame:
    """Return all users, or those in `user_filter`, generating any missing wallet ids.

    New wallets are flagged as `created`. Balances are unchanged.
    """
    selected_users = users
    if user_filter is not None:
        selected_users = users.join(
            user_filter.select("user_id").distinct(), "user_id", "left_semi"
        )
    without_wallet = selected_users.filter(col("wallet_id").isNull()).select("user_id")
    new_wallets = with_new_ids(
        without_wallet, "new_id", "user_id", users.select("wallet_id")
    )
    return (
        selected_users.join(new_wallets, "user_id", "left")
        .withColumn("wallet_id", coalesce("wallet_id", "new_id"))
        .select(*users.columns, col("new_id").isNotNull().alias("created"))
    )


def ensure_wallets(users: DataFrame) -> DataFrame:
    """Create missing wallets, set new and null balances to 0, and flag those rows as `changed`."""
    balance = when(col("created"), 0).otherwise(zero_if_null("balance"))
    changed = col("created") | col("balance").isNull()
    return assign_wallet_ids(users).withColumns(
        {"balance": balance, "changed": changed}
    )


def apply_cash_changes(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the users in `changes` with updated balances, creating wallets as needed."""
    return add_to_wallets(assign_wallet_ids(users, changes), changes)


def add_to_wallets(owners: DataFrame, changes: DataFrame) -> DataFrame:
    """Like `apply_cash_changes`, for users already processed by `assign_wallet_ids`."""
    net_changes = changes.groupBy("user_id").agg(F.sum("change").alias("change"))
    balance = coalesce(total("balance") + col("change"), "balance")
    return (
        owners.join(net_changes, "user_id")
        .withColumn("balance", balance)
        .drop("created", "change")
    )


def cash_movements(cash_txns: DataFrame) -> DataFrame:
    """Convert completed deposits and withdrawals to signed balance changes."""
    change = when(col("type") == "deposit", col("amount")).otherwise(-col("amount"))
    return cash_txns.filter(has_status("completed", *CASH_TYPES)).select(
        lit("cash").alias("source"),
        col("cash_txn_id").alias("source_id"),
        "user_id",
        coalesce("completed_at", "created_at").alias("moved_at"),
        change.alias("change"),
    )


def trade_movements(trades: DataFrame) -> DataFrame:
    """Convert trades to signed changes to the portfolio owner's balance."""
    return trades.select(
        lit("trade").alias("source"),
        col("trade_id").alias("source_id"),
        "portfolio_id",
        col("transaction_date").alias("moved_at"),
        when(is_buy(), -trade_value()).otherwise(trade_value()).alias("change"),
    )


def balance_history(
    cash_txns: DataFrame, trades: DataFrame, portfolios: DataFrame
) -> DataFrame:
    """Return every wallet movement with its chronological running balance, starting from 0."""
    trade_changes = with_owner(trade_movements(trades), portfolios).drop("portfolio_id")
    movements = cash_movements(cash_txns).unionByName(trade_changes)
    order = ["moved_at", "source", "source_id"]
    return with_running_aggregates(
        movements, "user_id", order, balance=running_sum("change")
    ).select(
        "source",
        "source_id",
        "user_id",
        "moved_at",
        total("change").alias("change"),
        total("balance").alias("balance_after"),
    )


def wallet_flows(
    users: DataFrame, cash_txns: DataFrame, recent_from: datetime
) -> DataFrame:
    """Sum each user's completed deposits and withdrawals, all-time and since `recent_from`."""
    periods = {"total": lit(True), "recent": col("created_at") >= lit(recent_from)}
    amounts = {
        f"{period}_{cash_type}": when(in_period, _amount_for_type(cash_type))
        for period, in_period in periods.items()
        for cash_type in CASH_TYPES
    }
    completed = cash_txns.filter(has_status("completed"))
    return with_sums(users.select("user_id"), completed, "user_id", **amounts)


def recompute_balances(
    users: DataFrame, cash_txns: DataFrame, portfolios: DataFrame, trades: DataFrame
) -> DataFrame:
    """Recompute balances from cash transactions and trades, with each stored balance's `drift`."""
    completed = cash_txns.filter(has_status("completed"))
    amounts = {
        "deposited": _amount_for_type("deposit"),
        "withdrawn": _amount_for_type("withdraw"),
    }
    trade_totals = trades.groupBy("portfolio_id").agg(
        sum_if(is_buy(), trade_value()).alias("bought"),
        sum_if(~is_buy(), trade_value()).alias("sold"),
    )

    wallets = with_sums(
        users.select("user_id", "balance"), completed, "user_id", **amounts
    )
    wallets = with_sums(
        wallets, with_owner(trade_totals, portfolios), "user_id", "bought", "sold"
    )
    expected = col("deposited") - col("withdrawn") - col("bought") + col("sold")
    with_drift = wallets.withColumns(
        {"ledger_balance": expected, "drift": total("balance") - expected}
    )
    return with_drift.drop("balance")


def control_totals(cash_txns: DataFrame) -> DataFrame:
    """Aggregate completed deposits, completed withdrawals and pending withdrawals into one row."""
    is_pending = has_status("pending", "withdraw")
    return cash_txns.agg(
        total(sum_if(has_status("completed", "deposit"), "amount")).alias(
            "deposit_sum"
        ),
        total(sum_if(has_status("completed", "withdraw"), "amount")).alias(
            "withdraw_sum"
        ),
        count_if(is_pending).alias("pending_withdraw_count"),
        total(sum_if(is_pending, "amount")).alias("pending_withdraw_sum"),
    )


def _amount_for_type(cash_type: str) -> Column:
    return when(col("type") == cash_type, col("amount"))
