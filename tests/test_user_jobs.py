"""Test login, bank account, search and chat jobs. All users, accounts and messages are synthetic."""

from collections import Counter

import pytest

from tests import replays
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import column, write_landing_tables, message, read, collect_rows
from tickerloom.operators.common.shipping import pickle_by_value
from tickerloom.plans import chat, chat_sql, deposits, search, users
from tickerloom.sources.warehouse import Warehouse


def login(sub, email, **profile):
    return {"action": "login", "profile": {"sub": sub, "email": email, **profile}}


def chat_requests(*texts):
    return [{"action": "chat", "message": text} for text in texts]


def test_account_changes_match_sequential_replay(
    spark, data_dir, out_dir, any_group_size
):
    accounts_by_user, default_by_user = replays.replay_account_changes(data_dir)
    expected = [
        {
            "user_id": user_id,
            "account_count": len(accounts_by_user[user_id]),
            "default_account_id": default_by_user.get(user_id),
        }
        for user_id in (row["user_id"] for row in read(data_dir, "app_users"))
    ]
    assert_same_rows(
        collect_rows(users.default_bank_accounts(spark, data_dir, out_dir)), expected
    )
    accounts_df = Warehouse(spark, data_dir, out_dir)["bank_accounts"]
    assert (
        max(Counter(column(accounts_df.filter("is_default"), "user_id")).values()) == 1
    )
    assert max(Counter(column(accounts_df, "bank_account_id")).values()) == 1


def test_account_id_cannot_change_owner_even_after_delete(spark, tmp_path, out_dir):
    account = {"bank_name": "b", "account_name": "n", "account_number": "2"}
    save_request = {"action": "account_save", "bank_account_id": 7, "account": account}
    landing_dir = write_landing_tables(
        tmp_path,
        app_users=[{}, {}],
        web_requests=[save_request, {**save_request, "user_id": 2}],
    )
    assert column(
        users.default_bank_accounts(spark, landing_dir, out_dir), "account_count"
    ) == [1, 0]
    delete_request = {"request_id": 3, "action": "account_delete", "bank_account_id": 7}
    write_landing_tables(
        tmp_path,
        web_requests=[delete_request, {**save_request, "request_id": 4, "user_id": 2}],
    )
    assert column(
        users.default_bank_accounts(spark, landing_dir, out_dir), "account_count"
    ) == [0, 0]


def test_account_changes_are_idempotent(spark, tmp_path, out_dir):
    account = {"bank_name": "b", "account_name": "n", "account_number": "2"}
    landing_dir = write_landing_tables(
        tmp_path,
        app_users=[{}],
        bank_accounts=[{}],
        cash_txns=[{"bank_account_id": 1, "status": "completed"}],
        web_requests=[
            {"action": "account_delete", "bank_account_id": 1},
            {"action": "account_save", "bank_account_id": 2, "account": account},
        ],
    )
    for _ in range(2):
        assert users.default_bank_accounts(spark, landing_dir, out_dir).collect() == [
            (1, 1, 2)
        ]
    assert column(
        Warehouse(spark, landing_dir, out_dir)["cash_txns"], "bank_account_id"
    ) == [None]


def test_deleting_accounts_clears_foreign_keys(spark, data_dir, out_dir):
    requested_keys = {
        (row["user_id"], row["bank_account_id"])
        for row in read(data_dir, "web_requests")
        if row["action"] == "account_delete"
    }
    cash_txns = read(data_dir, "cash_txns")
    expected = []
    for account in read(data_dir, "bank_accounts"):
        key = account["user_id"], account["bank_account_id"]
        txn_statuses = [
            row["status"] for row in cash_txns if row["bank_account_id"] == key[1]
        ]
        outcome = (
            "kept"
            if key not in requested_keys
            else "refused" if "pending" in txn_statuses else "deleted"
        )
        expected.append(
            {
                **dict(zip(("user_id", "bank_account_id"), key)),
                "outcome": outcome,
                "references_cleared": len(txn_statuses) * (outcome == "deleted"),
                "default_lost": outcome == "deleted" and account["is_default"],
            }
        )
    assert_same_rows(
        collect_rows(users.delete_bank_accounts(spark, data_dir, out_dir)), expected
    )

    deleted_ids = {
        row["bank_account_id"] for row in expected if row["outcome"] == "deleted"
    }
    warehouse = Warehouse(spark, data_dir, out_dir)
    assert warehouse["bank_accounts"].count() == len(expected) - len(deleted_ids)
    expected_txns = [
        (
            txn | {"bank_account_id": None}
            if txn["bank_account_id"] in deleted_ids
            else txn
        )
        for txn in cash_txns
    ]
    assert_same_rows(collect_rows(warehouse["cash_txns"]), expected_txns)


def test_transfer_from_new_account_inserts_account_once(spark, tmp_path, out_dir):
    def make_transfer(user_id, account_number, is_default=False):
        cash = {
            "amount": 50_000,
            "payment_method": "bank_transfer",
            "agree_terms": True,
        }
        account = {
            "bank_name": "b",
            "account_name": "n",
            "account_number": account_number,
        }
        payload = {"cash": cash, "account": {**account, "is_default": is_default}}
        return {"action": "deposit", "user_id": user_id, **payload}

    requests = [
        make_transfer(1, "2"),
        make_transfer(1, "2"),
        make_transfer(1, "3", True),
        make_transfer(2, "4"),
    ]
    landing_dir = write_landing_tables(
        tmp_path,
        app_users=[{}, {}],
        bank_accounts=[{"is_default": True}],
        web_requests=requests,
    )
    for _ in range(2):
        deposits.process_deposit_requests(spark, landing_dir, out_dir)
        accounts_df = Warehouse(spark, landing_dir, out_dir)["bank_accounts"]
        assert column(accounts_df, "is_default", "account_number") == [
            False,
            False,
            True,
            True,
        ]
        assert len(set(column(accounts_df, "bank_account_id"))) == 4


def test_account_labels_use_bank_display_name(spark, tmp_path):
    accounts = [
        {"bank_name": "mbbank"},
        {"bank_name": "other", "other_bank_name": "Gamma"},
        {},
    ]
    landing_dir = write_landing_tables(tmp_path, app_users=[{}], bank_accounts=accounts)
    labels = column(users.account_directory(spark, landing_dir), "label")
    assert labels == ["MB Bank - 1", "Gamma - 1", "bank - 1"]


def test_new_and_linked_users_resolve_by_id_on_rerun(spark, tmp_path, out_dir):
    requests = [
        login("s1", "old@x.test"),
        login("s2", "new@x.test"),
        login("s3", "new@y.test"),
    ]
    existing_users = [{"email": "old@x.test", "wallet_id": 4, "balance": 9}]
    landing_dir = write_landing_tables(
        tmp_path, app_users=existing_users, web_requests=requests
    )
    for expected_outcomes in (["by_email", "new"], ["by_id", "by_id"]):
        outcomes = column(
            users.resolve_identities(spark, landing_dir, out_dir), "outcome"
        )
        assert outcomes == [*expected_outcomes, "name_taken"]
    users_df = Warehouse(spark, landing_dir, out_dir)["app_users"]
    assert column(users_df, "username") == ["someone", "new"]
    assert column(users_df, "balance") == [9, 0]
    assert column(users_df, "wallet_id")[1] > 4


def test_profile_fields_are_merged_across_logins(spark, tmp_path, out_dir):
    requests = [
        login("s", "", given_name="A", family_name="B"),
        login("s", "", given_name="C"),
    ]
    landing_dir = write_landing_tables(
        tmp_path, app_users=[{"external_id": "s"}], web_requests=requests
    )
    users.refresh_user_profiles(spark, landing_dir, out_dir)
    [user] = collect_rows(Warehouse(spark, landing_dir, out_dir)["app_users"])
    assert (user["first_name"], user["last_name"]) == ("C", "B")


def test_search_terms_can_match_different_fields_but_not_span_them(spark, tmp_path):
    landing_dir = write_landing_tables(
        tmp_path, app_users=[{"first_name": "ĐÀO", "last_name": "100%"}, {}]
    )
    matches_df = search.search_records(
        spark,
        landing_dir,
        table="app_users",
        searches=["0% đào", "đào100", "dao"],
        fields=["first_name", "last_name", "external_id"],
    )
    assert matches_df.select("search_text", "user_id").collect() == [("0% đào", 1)]


def test_search_rejects_unknown_field(spark, empty_dir):
    with pytest.raises(ValueError, match="user_name"):
        search.search_trades(spark, empty_dir, searches=["any"], fields=["user_name"])


def test_symbol_mentions_are_enriched_with_market_data(spark, data_dir):
    mentions_df = chat.chat_market_context(spark, data_dir)
    assert_matches_sql(
        mentions_df.drop("context"), data_dir, chat_sql.MENTIONED_FIGURES
    )
    for row in collect_rows(mentions_df):
        context_columns = ("symbol", "price_text", "trend", "suggestion", "reason")
        assert all(row[name] in row["context"] for name in context_columns)


def test_chat_context_lists_overview_before_mentions(spark, tmp_path, out_dir):
    landing_dir = write_landing_tables(
        tmp_path,
        history_messages=[message([1], "AAA"), message([2], "BBB")],
        web_requests=chat_requests("bbb, zzz, aaa", "giá?", "hello there"),
    )
    chat.chat_market_context(spark, landing_dir, out_dir)
    full_context, overview = column(
        Warehouse(spark, landing_dir, out_dir)["chat_contexts"], "context"
    )
    assert "2 stored symbols" in overview and "- BBB: 0 VND (SIDEWAYS)" in overview
    assert [section[:10] for section in full_context.split("\n\n")] == [
        overview[:10],
        "BBB trades",
        "AAA trades",
    ]

    prompts = column(chat.chat_prompts(spark, landing_dir), "prompt")
    assert (
        full_context in prompts[0]
        and overview not in prompts[2]
        and prompts[2].endswith("hello there")
    )


def load_offline_model():
    def complete(prompts):
        raise ConnectionError("no route")

    return complete


def load_echo_model():
    return lambda prompts: [f" **{prompt.splitlines()[-1]}**\n" for prompt in prompts]


def test_replies_are_cleaned_and_only_failures_are_retried(spark, tmp_path, out_dir):
    pickle_by_value(load_echo_model)
    landing_dir = write_landing_tables(
        tmp_path, web_requests=chat_requests("hi", "hi", "", "bye")
    )

    def run_chat_job(loader_name):
        return chat.answer_chat_messages(
            spark, landing_dir, out_dir, model=f"{__name__}:{loader_name}"
        )

    assert (
        column(run_chat_job("load_offline_model"), "error")
        == ["ConnectionError('no route')"] * 3
    )
    expected_replies = ["Question: hi", "Question: hi", "Question: bye"]
    assert column(run_chat_job("load_echo_model"), "reply") == expected_replies
    assert column(run_chat_job("load_offline_model"), "reply") == expected_replies
