"""Jobs that process users and their bank accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickerloom.operators.users import bank_accounts, identities
from tickerloom.plans.journals import journal_entries, unapplied_requests
from tickerloom.session import checkpoint
from tickerloom.sources.warehouse import Warehouse, TableWrite, append, delete, upsert

ACCOUNTS_JOURNAL = "applied_account_requests"
OWNERS_TABLE = "account_owners"


def resolve_identities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match logins to users by external id, then email, and create users for unmatched logins."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    users = warehouse["app_users"]
    logins = checkpoint(identities.match_logins(warehouse["web_requests"], users))
    sign_ups = checkpoint(identities.derive_sign_ups(logins, users))
    email_matched_ids = (
        logins.filter(col("outcome") == "by_email").select("user_id").distinct()
    )
    linked_users = identities.link_external_ids(
        users.join(email_matched_ids, "user_id"), logins
    )
    user_upserts = linked_users.unionByName(identities.build_user_rows(sign_ups, users))
    warehouse.commit({"app_users": upsert(user_upserts, "user_id")})
    return identities.resolve_logins(logins, sign_ups)


def refresh_user_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge login profiles into stored users, keeping stored values for null or empty fields."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    users = warehouse["app_users"]
    logins = checkpoint(identities.match_logins(warehouse["web_requests"], users))
    refreshed = identities.refresh_profiles(users, logins)
    updated_users = refreshed.filter(col("login_count") > 0).drop("login_count")
    warehouse.commit({"app_users": upsert(updated_users, "user_id")})
    return refreshed.select(
        "user_id",
        "login_count",
        "email",
        *identities.PROFILE_FIELDS,
        "external_id",
        "last_login",
    )


def linked_user_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group users linked directly or transitively by a shared email or bank account."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return identities.group_linked_users(
        warehouse["app_users"], warehouse["bank_accounts"]
    )


def validate_bank_accounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label each submitted bank account form with the first validation rule it fails."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    validated = bank_accounts.validate_account_forms(
        warehouse["web_requests"], warehouse["app_users"], warehouse["bank_accounts"]
    )
    return validated.select("request_id", "account_number", "reject_reason")


def default_bank_accounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply account changes exactly once to determine each user's accounts and default account.

    `account_owners` records the owner of each saved id so no other user can reuse it after deletion.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    users = warehouse["app_users"]
    accounts = warehouse["bank_accounts"]
    ledger = warehouse["cash_txns"]
    requests = unapplied_requests(warehouse, ACCOUNTS_JOURNAL, bank_accounts.ACTIONS)
    owners = accounts.select(*bank_accounts.USER_ACCOUNT_KEY)
    if OWNERS_TABLE in warehouse:
        owners = owners.unionByName(warehouse[OWNERS_TABLE])
    forms = bank_accounts.validate_account_forms(requests, users, accounts)
    saves = checkpoint(bank_accounts.filter_owner_saves(forms, owners))
    replayed = checkpoint(
        bank_accounts.replay_account_changes(requests, saves, accounts, ledger)
    )
    deleted_ids = accounts.select("bank_account_id").join(
        replayed, "bank_account_id", "left_anti"
    )
    warehouse.commit(
        {
            "bank_accounts": upsert(
                replayed.subtract(accounts), "bank_account_id", deleted_ids
            ),
            "cash_txns": _nullify_account_references(warehouse, deleted_ids),
            OWNERS_TABLE: append(
                saves.select(*bank_accounts.USER_ACCOUNT_KEY).distinct()
            ),
            ACCOUNTS_JOURNAL: journal_entries(requests),
        }
    )
    return bank_accounts.summarise_default_accounts(users, warehouse["bank_accounts"])


def delete_bank_accounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete bank accounts on request unless a pending payment uses them; clear references."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    accounts = warehouse["bank_accounts"]
    ledger = warehouse["cash_txns"]
    validated = checkpoint(
        bank_accounts.validate_deletions(warehouse["web_requests"], accounts, ledger)
    )
    deleted_ids = validated.filter(col("outcome") == "deleted").select(
        "bank_account_id"
    )
    ledger_write = _nullify_account_references(warehouse, deleted_ids)
    warehouse.commit({"bank_accounts": delete(deleted_ids), "cash_txns": ledger_write})
    return validated


def account_directory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List each user's bank accounts, default first, with display label, owner name and picture."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return bank_accounts.account_directory(
        warehouse["bank_accounts"], warehouse["app_users"]
    )


def _nullify_account_references(
    warehouse: Warehouse, deleted_ids: DataFrame
) -> TableWrite:
    """Build an upsert that sets cash ledger references to deleted accounts to null."""
    orphaned_txns = warehouse.rows_for("cash_txns", deleted_ids, "bank_account_id")
    return upsert(
        orphaned_txns.withColumn("bank_account_id", lit(None).cast("bigint")),
        "cash_txn_id",
    )
