"""User bank accounts: form validation, change replay and default account selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tickerloom.functions.columns import first_match, is_true, code_to_label
from tickerloom.functions.numbers import zero_if_null
from tickerloom.functions.text import null_if_empty, empty_if_null, strip
from tickerloom.operators.cash.wallets import has_status
from tickerloom.operators.common.changes import insert_rows, with_new_ids
from tickerloom.operators.common.keyed import lookup, first_per_key, with_exists_flag
from tickerloom.operators.common.requests import (
    SENT_ORDER,
    extract_forms,
    filter_by_action,
)
from tickerloom.operators.common.running import (
    preceding_max,
    rank_in_group,
    running_sum,
    with_running_aggregates,
)
from tickerloom.session import checkpoint

ACTIONS = ("account_save", "account_default", "account_delete")
USER_ACCOUNT_KEY = ("user_id", "bank_account_id")
DETAIL_FIELDS = (
    "bank_name",
    "other_bank_name",
    "account_name",
    "account_number",
    "branch",
)

# The display name of each bank code.
BANK_NAMES = {
    "vietcombank": "Vietcombank",
    "techcombank": "Techcombank",
    "bidv": "BIDV",
    "vietinbank": "Vietinbank",
    "mbbank": "MB Bank",
    "tpbank": "TPBank",
    "acb": "ACB",
    "sacombank": "Sacombank",
    "vpbank": "VPBank",
    "other": "Ngân hàng khác",
}


def validate_account_forms(
    requests: DataFrame, users: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Trim account form fields and set `reject_reason` to the first failed rule, or null."""
    saves = extract_forms(
        requests, "account_save", "sent_at", *USER_ACCOUNT_KEY, *_form_fields()
    )
    owners = accounts.select("bank_account_id", col("user_id").alias("holder_id"))
    invalid_ownership = col("bank_account_id").isNull() | (
        col("holder_id") != col("user_id")
    )
    reason = first_match(
        (~col("known_user") | invalid_ownership, "owner"),
        (col("bank_name") == "", "bank"),
        (col("account_name") == "", "holder"),
        (~col("account_number").rlike(r"\A[0-9]+\z"), "number"),
        ((col("bank_name") == "other") & (col("other_bank_name") == ""), "other_name"),
    )
    return (
        with_exists_flag(saves, users.select("user_id"), "known_user")
        .join(owners, "bank_account_id", "left")
        .select(*saves.columns, reason.alias("reject_reason"))
    )


def _form_fields() -> list[Column]:
    detail_cols = [
        strip(empty_if_null(f"account.{name}")).alias(name) for name in DETAIL_FIELDS
    ]
    return [*detail_cols, is_true("account.is_default").alias("is_default")]


def filter_owner_saves(validated: DataFrame, owners: DataFrame) -> DataFrame:
    """Keep valid save requests from each account's owner, so no account has two owners.

    Ownership comes from `owners`, falling back to the first user to save the account ID.
    """
    valid_saves = validated.filter(col("reject_reason").isNull())
    first_saves = first_per_key(
        valid_saves.select(*USER_ACCOUNT_KEY, *SENT_ORDER),
        "bank_account_id",
        *SENT_ORDER,
    )
    new_owners = first_saves.join(owners, "bank_account_id", "left_anti").select(
        *USER_ACCOUNT_KEY
    )
    return lookup(
        valid_saves, owners.unionByName(new_owners), USER_ACCOUNT_KEY, "left_semi"
    )


def replay_account_changes(
    requests: DataFrame, saves: DataFrame, accounts: DataFrame, cash_txns: DataFrame
) -> DataFrame:
    """Apply saves from `filter_owner_saves`, deletes and default changes to the accounts table.

    Requests need no sequential processing: an account's existence depends only on its latest save
    or delete, and the account count is a running sum. Each user has at most one default: the most
    recently selected account, unless a later request unset it.
    """
    events = _account_events(requests, saves, accounts, cash_txns)
    sort_key = struct(*SENT_ORDER)
    saves = col("action") == "account_save"
    changes = events.groupBy(*USER_ACCOUNT_KEY).agg(
        max_by("leaves_held", when(col("leaves_held").isNotNull(), sort_key)).alias(
            "held"
        ),
        F.max(when(saves, struct(*SENT_ORDER, *DETAIL_FIELDS))).alias("form"),
        F.min(when(saves, col("sent_at"))).alias("first_saved"),
        F.max(when(col("gains_default"), sort_key)).alias("chosen"),
        F.max(when(~col("gains_default"), sort_key)).alias("unchosen"),
    )
    merged = checkpoint(accounts.join(changes, list(USER_ACCOUNT_KEY), "full"))

    last_set = col("chosen")
    last_unset = col("unchosen")
    form = col("form")
    precedence = struct(last_set, "updated_at", "bank_account_id")
    latest_defaults = (
        merged.filter(last_set.isNotNull() | col("is_default"))
        .groupBy("user_id")
        .agg(max_by("bank_account_id", precedence).alias("last_chosen"))
    )
    remains_default = last_unset.isNull() | (last_set > last_unset)
    updates = {
        **{name: coalesce(form[name], name) for name in DETAIL_FIELDS},
        "is_default": is_true(
            (col("bank_account_id") == col("last_chosen")) & remains_default
        ),
        "created_at": coalesce("created_at", "first_saved"),
        "updated_at": coalesce(form["sent_at"], "updated_at"),
    }
    active_accounts = merged.filter(coalesce("held", col("created_at").isNotNull()))
    return (
        lookup(active_accounts, latest_defaults, "user_id")
        .withColumns(updates)
        .select(*accounts.columns)
    )


def _account_events(
    requests: DataFrame, saves: DataFrame, accounts: DataFrame, cash_txns: DataFrame
) -> DataFrame:
    """Return the requests that take effect. Each sets or unsets its account as the default."""
    saves = saves.withColumns({"action": lit("account_save"), "leaves_held": lit(True)})
    other_events = extract_forms(
        requests,
        ["account_default", "account_delete"],
        "sent_at",
        "action",
        *USER_ACCOUNT_KEY,
    )
    pending_account_ids = cash_txns.filter(has_status("pending")).select(
        "bank_account_id"
    )
    is_delete = col("action") == "account_delete"
    other_events = (
        with_exists_flag(other_events, pending_account_ids, "in_use")
        .filter(~(is_delete & col("in_use")))
        .withColumn("leaves_held", when(is_delete, False))
    )
    events = saves.unionByName(other_events, allowMissingColumns=True).drop(
        "reject_reason", "in_use"
    )
    events = checkpoint(
        with_exists_flag(events, accounts.select(*USER_ACCOUNT_KEY), "stored")
    )

    exists_after = col("leaves_held")
    state_change = when(exists_after.isNotNull(), struct(*SENT_ORDER, "leaves_held"))
    events = with_running_aggregates(
        events, USER_ACCOUNT_KEY, SENT_ORDER, previous=preceding_max(state_change)
    )
    existed_before = coalesce("previous.leaves_held", "stored")
    count_delta = zero_if_null(exists_after.cast("int") - existed_before.cast("int"))
    events = events.filter(existed_before | exists_after).withColumn(
        "gained", count_delta
    )

    events = with_running_aggregates(
        events, "user_id", SENT_ORDER, gained_so_far=running_sum("gained")
    )
    events = lookup(events, accounts.groupBy("user_id").count(), "user_id")
    creates_only_account = (col("gained") == 1) & (
        zero_if_null("count") + col("gained_so_far") == 1
    )
    sets_default = (
        (col("action") == "account_default") | col("is_default") | creates_only_account
    )
    return events.withColumn("gains_default", is_true(sets_default))


def summarise_default_accounts(users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each user's account count and default account ID."""
    per_user = accounts.groupBy("user_id").agg(
        count("*").alias("account_count"),
        F.max(when(col("is_default"), col("bank_account_id"))).alias(
            "default_account_id"
        ),
    )
    joined = users.select("user_id").join(per_user, "user_id", "left")
    return joined.withColumn("account_count", zero_if_null("account_count"))


def add_accounts(
    accounts: DataFrame, requests: DataFrame, reserved_ids: DataFrame
) -> DataFrame:
    """Insert accounts from the requests' `account` forms and return all affected users' accounts.

    Accounts the user already has are skipped. The latest new account with `is_default` set becomes
    the default. Otherwise, a user with no existing accounts gets their first one as the default.
    """
    natural_key = ["user_id", "bank_name", "account_number"]
    forms = requests.select(*SENT_ORDER, "user_id", *_form_fields())
    new_accounts = first_per_key(forms, natural_key, *SENT_ORDER)
    new_accounts = new_accounts.join(
        accounts.select(*natural_key).distinct(), natural_key, "left_anti"
    )
    used_ids = accounts.select("bank_account_id"), reserved_ids
    new_accounts = checkpoint(
        with_new_ids(new_accounts, "bank_account_id", "request_id", *used_ids)
    )

    sort_key = struct(*SENT_ORDER)
    requested_default = max_by("bank_account_id", when(col("is_default"), sort_key))
    fallback_default = min_by("bank_account_id", when(~col("has_accounts"), sort_key))
    defaults = (
        with_exists_flag(new_accounts, accounts.select("user_id"), "has_accounts")
        .groupBy("user_id")
        .agg(coalesce(requested_default, fallback_default).alias("new_default"))
    )
    timestamped = new_accounts.withColumns(
        {"created_at": col("sent_at"), "updated_at": col("sent_at")}
    )
    is_default = coalesce(col("bank_account_id") == col("new_default"), "is_default")
    return (
        lookup(insert_rows(accounts, timestamped), defaults, "user_id", "inner")
        .withColumn("is_default", is_default)
        .select(*accounts.columns)
    )


def validate_deletions(
    requests: DataFrame, accounts: DataFrame, cash_txns: DataFrame
) -> DataFrame:
    """Classify each account as `kept`, `deleted`, or `refused` due to a pending transaction."""
    delete_requests = filter_by_action(requests, "account_delete").select(
        *USER_ACCOUNT_KEY
    )
    usage = cash_txns.groupBy("bank_account_id").agg(
        count("*").alias("uses"), bool_or(has_status("pending")).alias("in_use")
    )
    is_deleted = col("asked") & ~is_true("in_use")
    outcome = first_match(
        (is_deleted, "deleted"), (col("asked"), "refused"), otherwise="kept"
    )
    return (
        with_exists_flag(accounts, delete_requests, "asked")
        .join(usage, "bank_account_id", "left")
        .select(
            "bank_account_id",
            "user_id",
            outcome.alias("outcome"),
            zero_if_null(when(is_deleted, col("uses"))).alias("references_cleared"),
            (is_deleted & col("is_default")).alias("default_lost"),
        )
    )


def account_directory(accounts: DataFrame, users: DataFrame) -> DataFrame:
    """Rank each user's accounts (default first, then newest) with label, owner name and picture."""
    custom_bank = when(col("bank_name") == "other", null_if_empty("other_bank_name"))
    bank = code_to_label("bank_name", BANK_NAMES)
    label = concat_ws(" - ", coalesce(custom_bank, bank), "account_number")
    full_name = null_if_empty(strip(concat_ws(" ", "first_name", "last_name")))
    picture = coalesce(
        null_if_empty("profile_picture"), null_if_empty("profile_picture_url")
    )
    owners = users.select(
        "user_id",
        coalesce(full_name, "username").alias("owner_name"),
        picture.alias("picture"),
    )
    entries = accounts.select(
        *USER_ACCOUNT_KEY, "is_default", "created_at", label.alias("label")
    )
    order_cols = ["is_default", "created_at", "bank_account_id"]
    ranked = with_running_aggregates(
        entries, "user_id", order_cols, descending=True, rank=rank_in_group()
    )
    return ranked.join(owners, "user_id").select(
        "bank_account_id",
        "user_id",
        col("rank").cast("int"),
        "label",
        "owner_name",
        "picture",
    )
