"""Deposit jobs: form validation, bank statement reconciliation and ledger posting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom.operators.cash import codes, deposits, payers, statement
from tickerloom.operators.cash.forms import build_ledger_rows
from tickerloom.operators.cash.wallets import apply_cash_changes
from tickerloom.operators.common.requests import filter_by_action
from tickerloom.operators.users.bank_accounts import add_accounts
from tickerloom.session import checkpoint
from tickerloom.sources.warehouse import Warehouse, TableWrite, append, upsert

CREDITS_TABLE = "deposit_credits"


def process_deposit_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate deposit forms, reject duplicates of existing deposits and add new bank accounts."""
    tables = Warehouse(spark, data_dir, out_dir)
    requests = tables["web_requests"]
    accounts = tables["bank_accounts"]
    validated = checkpoint(
        deposits.validate_deposit_forms(
            requests, tables["app_users"], accounts, tables["cash_txns"]
        )
    )
    # Pending account forms carry their own IDs, so reserve them to avoid collisions.
    reserved_ids = filter_by_action(requests, "account_save").select("bank_account_id")
    updated_accounts = add_accounts(
        accounts, validated.filter("new_account"), reserved_ids
    )
    tables.commit({"bank_accounts": upsert(updated_accounts, "bank_account_id")})
    return validated.select("request_id", "user_id", "amount", "outcome", "new_account")


def generate_payment_references(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Generate a unique payment code and a transfer memo for each deposit or withdrawal request."""
    tables = Warehouse(spark, data_dir, out_dir)
    requests = tables["web_requests"]
    users = tables["app_users"]
    return codes.payment_references(requests, users, tables["cash_txns"])


def parse_bank_statement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten bank statement pages into ordered lines with their payment codes."""
    return _read_statement_lines(Warehouse(spark, data_dir, out_dir))


def reconcile_deposits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match each deposit claim to the bank statement by payment code and amount."""
    tables = Warehouse(spark, data_dir, out_dir)
    return statement.reconcile(
        statement.deposit_claims(tables["web_requests"]), _read_statement_lines(tables)
    )


def suggest_deposit_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Suggest substring matches to staff for claimed codes that prefix no statement line."""
    tables = Warehouse(spark, data_dir, out_dir)
    return statement.find_match_candidates(
        tables["web_requests"], _read_statement_lines(tables)
    )


def find_unclaimed_bank_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find bank statement lines with no matching claim or posted deposit."""
    tables = Warehouse(spark, data_dir, out_dir)
    return statement.unclaimed_lines(
        _read_statement_lines(tables), tables["web_requests"], tables["cash_txns"]
    )


def post_deposits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Verify deposit claims against the bank statement and credit each payment code once."""
    tables = Warehouse(spark, data_dir, out_dir)
    validated = credit_deposits(tables, tables["web_requests"])
    return validated.select("request_id", "user_id", "code", "outcome", "credited")


def audit_deposit_payers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find deposits credited to a user other than the one named in the transfer memo.

    This read-only audit covers ledger deposits and those that `post_deposits` would add.
    """
    tables = Warehouse(spark, data_dir, out_dir)
    requests = tables["web_requests"]
    users = tables["app_users"]
    ledger = tables["cash_txns"]
    claims = statement.deposit_claims(requests)
    validated = deposits.validate_claims(
        claims, _read_statement_lines(tables), users, ledger
    )
    credits = payers.deposit_credits(deposits.filter_posted(validated), ledger)
    return payers.audit_payers(credits, _read_statement_lines(tables), users, requests)


def credit_deposits(
    tables: Warehouse,
    requests: DataFrame,
    reserved_ids: Sequence[int] = (),
    journal_writes: Mapping[str, TableWrite] | None = None,
) -> DataFrame:
    """Commit the claims' ledger rows, balances and `deposit_credits` with any `journal_writes`."""
    users = tables["app_users"]
    ledger = tables["cash_txns"]
    claims = statement.deposit_claims(requests)
    validated = checkpoint(
        deposits.validate_claims(claims, _read_statement_lines(tables), users, ledger)
    )
    posted = deposits.filter_posted(validated)
    updated_users = checkpoint(
        apply_cash_changes(users, posted.withColumn("change", col("credited")))
    )
    ledger_rows = build_ledger_rows(
        deposits.as_deposits(posted), updated_users, ledger, reserved_ids
    )
    tables.commit(
        {
            "cash_txns": append(ledger_rows),
            "app_users": upsert(updated_users, "user_id"),
            CREDITS_TABLE: append(posted.drop("outcome")),
            **(journal_writes or {}),
        }
    )
    return validated


def _read_statement_lines(tables: Warehouse) -> DataFrame:
    return statement.parse_statement_lines(tables["bank_statement"])
