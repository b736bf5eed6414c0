"""Identity resolution: match logins to users and detect likely duplicate users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    greatest,
    lit,
    lower,
    max_by,
    regexp_replace,
    struct,
    substring_index,
    when,
)

from tickerloom.functions.columns import first_match
from tickerloom.functions.numbers import zero_if_null, to_money
from tickerloom.functions.text import empty_if_null, strip
from tickerloom.operators.common.changes import align_to_schema, with_new_ids
from tickerloom.operators.common.components import find_component_roots
from tickerloom.operators.common.keyed import lookup, first_per_key
from tickerloom.operators.common.requests import SENT_ORDER, extract_forms

# Maps each user column to its source field in the login profile.
PROFILE_FIELDS = {
    "first_name": "given_name",
    "last_name": "family_name",
    "profile_picture_url": "picture",
}


def match_logins(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Match each login and its profile to an existing user by external ID, then by email.

    `outcome` is null for a valid login with no matching user.
    """
    logins = extract_forms(requests, "login", "sent_at", "profile.*")
    user = struct("user_id", "username")
    by_id = users.groupBy(col("external_id").alias("sub")).agg(
        F.min(user).alias("by_id")
    )
    by_email = users.groupBy("email").agg(
        F.min(user).alias("by_email"), count("*").alias("email_users")
    )
    outcome = first_match(
        (empty_if_null("sub") == "", "invalid"),
        (col("by_id").isNotNull(), "by_id"),
        (empty_if_null("email") == "", "invalid"),
        (col("email_users") == 1, "by_email"),
        (col("email_users") > 1, "ambiguous"),
    )
    matched_user = first_match(
        *[(outcome == rule, col(rule)) for rule in ("by_id", "by_email")]
    )
    return lookup(lookup(logins, by_id, "sub"), by_email, "email").select(
        *logins.columns,
        outcome.alias("outcome"),
        matched_user["user_id"].alias("user_id"),
        matched_user["username"].alias("username"),
    )


def derive_sign_ups(logins: DataFrame, users: DataFrame) -> DataFrame:
    """Return unmatched logins that create a user, one per external ID, with the new `username`.

    The candidate username is the local part of the email on the external ID's earliest login.
    Existing usernames are excluded, and conflicts between candidates go to the earliest login.
    """
    first_logins = first_per_key(
        logins.filter(col("outcome").isNull()), "sub", *SENT_ORDER
    )
    candidates = first_logins.withColumn("username", substring_index("email", "@", 1))
    return first_per_key(candidates, "username", *SENT_ORDER).join(
        users, "username", "left_anti"
    )


def resolve_logins(logins: DataFrame, sign_ups: DataFrame) -> DataFrame:
    """Return each login's final outcome, using the usernames assigned by `derive_sign_ups`."""
    new_names = sign_ups.select("sub", col("username").alias("new_name"))
    is_unmatched = col("outcome").isNull()
    new_name = col("new_name")
    outcome = first_match(
        (~is_unmatched, col("outcome")),
        (new_name.isNotNull(), "new"),
        otherwise="name_taken",
    )
    return lookup(logins, new_names, "sub").select(
        "request_id",
        outcome.alias("outcome"),
        "user_id",
        when(is_unmatched, new_name).otherwise(col("username")).alias("username"),
    )


def build_user_rows(sign_ups: DataFrame, users: DataFrame) -> DataFrame:
    """Convert sign-ups to user rows with new user and wallet IDs and a zero balance."""
    new_users = with_new_ids(sign_ups, "user_id", "sub", users.select("user_id"))
    new_users = with_new_ids(
        new_users, "wallet_id", "sub", users.select("wallet_id")
    ).withColumns(
        {
            **{name: lit("") for name in ("phone", "address", "gender")},
            **{name: empty_if_null(field) for name, field in PROFILE_FIELDS.items()},
            "external_id": col("sub"),
            "is_staff": lit(False),
            "is_active": lit(True),
            "date_joined": col("sent_at"),
            "last_login": col("sent_at"),
            "balance": to_money(lit(0)),
        }
    )
    return align_to_schema(new_users, users)


def link_external_ids(users: DataFrame, logins: DataFrame) -> DataFrame:
    """Update each user's external ID from their latest login matched by email, if any."""
    latest_external_ids = (
        logins.filter(col("outcome") == "by_email")
        .groupBy("user_id")
        .agg(_latest_non_empty("sub").alias("sub"))
    )
    joined = users.join(latest_external_ids, "user_id", "left")
    return joined.withColumn("external_id", coalesce("sub", "external_id")).drop("sub")


def refresh_profiles(users: DataFrame, logins: DataFrame) -> DataFrame:
    """Update each profile field with its latest non-empty login value and add `login_count`."""
    latest_profiles = (
        logins.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            count("*").alias("login_count"),
            F.max("sent_at").alias("sent_at"),
            *[
                _latest_non_empty(field).alias(field)
                for field in PROFILE_FIELDS.values()
            ],
        )
    )
    updates = {
        **{name: coalesce(field, name) for name, field in PROFILE_FIELDS.items()},
        "last_login": greatest("last_login", "sent_at"),
        "login_count": zero_if_null("login_count"),
    }
    joined = link_external_ids(users, logins).join(latest_profiles, "user_id", "left")
    return joined.withColumns(updates).select(*users.columns, "login_count")


def _latest_non_empty(field: str) -> Column:
    """Aggregate a login field to its latest non-null, non-empty value."""
    return max_by(field, when(col(field) != "", struct(*SENT_ORDER)))


def group_linked_users(users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Group users into connected components by shared email or bank account.

    Users sharing an identifier are linked only to the lowest user ID among them, so an identifier
    shared by n users produces n edges rather than n squared.
    """
    user_ids = users.select("user_id")
    emails = users.select("user_id", lit("email"), lower(strip("email")))
    account_numbers = accounts.join(user_ids, "user_id", "left_semi").select(
        "user_id",
        concat(lit("account at "), "bank_name"),
        regexp_replace("account_number", "[^0-9]", ""),
    )
    identifiers = (
        emails.union(account_numbers)
        .toDF("user_id", "kind", "trait")
        .filter(col("trait") != "")
    )
    shared_identifiers = (
        identifiers.groupBy("kind", "trait")
        .agg(F.min("user_id").alias("lowest"), F.max("user_id").alias("highest"))
        .filter(col("lowest") < col("highest"))
    )
    edges = lookup(identifiers, shared_identifiers, ["kind", "trait"], "inner").select(
        "user_id", "lowest"
    )

    components = find_component_roots(edges).toDF("user_id", "group_id")
    member_counts = components.groupBy("group_id").agg(count("*").alias("others"))
    user_groups = user_ids.join(components, "user_id", "left")
    user_groups = user_groups.withColumn("group_id", coalesce("group_id", "user_id"))
    return lookup(user_groups, member_counts, "group_id").select(
        "user_id", "group_id", (zero_if_null("others") + 1).alias("group_size")
    )
