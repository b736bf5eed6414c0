"""Parse the service's bank statement and reconcile deposit claims against it by payment code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, max_by, posexplode, struct, when

from tickerloom.functions.columns import first_match, is_true
from tickerloom.functions.numbers import zero_if_null
from tickerloom.functions.text import first_word, empty_if_null
from tickerloom.operators.cash.wallets import has_status
from tickerloom.operators.common.keyed import lookup, first_per_key
from tickerloom.operators.common.requests import extract_forms, filter_by_action
from tickerloom.operators.common.substrings import find_patterns
from tickerloom.schemas import MONEY_TOTAL_TYPE
from tickerloom.session import checkpoint

LINE_KEY = ("page_id", "position")
# A payment matches a claim when their amounts differ by less than this.
AMOUNT_TOLERANCE = 1_000


def parse_statement_lines(pages: DataFrame) -> DataFrame:
    """Explode pages into lines, using the description's first word as `code`. Streaming-safe."""
    lines = pages.select("page_id", posexplode("data").alias("at", "line"))
    description = empty_if_null("line.description")
    return lines.select(
        "page_id",
        (col("at") + 1).alias("position"),
        description.alias("description"),
        first_word(description).alias("code"),
        zero_if_null("line.amount").alias("amount"),
    )


def extract_payments(lines: DataFrame) -> DataFrame:
    """Return the statement lines that have a code, with `amount` renamed to `paid`."""
    return lines.filter(has_code()).select(
        "code", *LINE_KEY, col("amount").alias("paid")
    )


def first_payments(lines: DataFrame) -> DataFrame:
    """Return the first payment for each code. Later payments are never matched."""
    return first_per_key(extract_payments(lines), "code", *LINE_KEY)


def claim_fields() -> list[Column]:
    """Return the columns of a deposit claim: the payment `code` and the `claimed` amount."""
    return [
        col("cash.transaction_id").alias("code"),
        col("cash.amount").alias("claimed"),
    ]


def deposit_claims(requests: DataFrame) -> DataFrame:
    """Extract deduplicated deposit claims from `verify_deposit` requests."""
    return extract_forms(
        requests, "verify_deposit", "sent_at", "user_id", *claim_fields()
    )


def has_code() -> Column:
    """Check that `code` is neither null nor empty."""
    return empty_if_null("code") != ""


def amounts_match() -> Column:
    """Check that `paid` is within tolerance of `claimed`. A null `claimed` matches any amount."""
    return col("claimed").isNull() | (
        F.abs(col("paid") - col("claimed")) < AMOUNT_TOLERANCE
    )


def match_status(missing_status: str) -> Column:
    """Return `matched` or `mismatch` for a claim with a payment, otherwise `missing_status`."""
    return first_match(
        (col("paid").isNull(), missing_status),
        (amounts_match(), "matched"),
        otherwise="mismatch",
    )


def reconcile(claims: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each claim to its payment. Claims without a code get the last statement line."""
    payment = struct(*LINE_KEY, "paid")
    last_line = lines.withColumnRenamed("amount", "paid").agg(F.max(payment)).scalar()
    status = when(has_code(), match_status("not_found")).otherwise("no_code")
    reconciled = lookup(claims, first_payments(lines), "code").select(
        "request_id",
        "code",
        status.alias("status"),
        "claimed",
        when(has_code(), payment).otherwise(last_line).alias("line"),
    )
    difference = (col("line.paid") - col("claimed")).cast(MONEY_TOTAL_TYPE)
    return reconciled.select(
        "request_id",
        "code",
        "status",
        "claimed",
        "line.*",
        difference.alias("difference"),
    )


def find_match_candidates(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """For each unmatched claim code, find the first line whose description contains it."""
    claims = (
        filter_by_action(requests, "verify_deposit")
        .select(*claim_fields())
        .filter(has_code())
    )
    unmatched = checkpoint(
        claims.select("code")
        .distinct()
        .join(lines.select("code").distinct(), "code", "left_anti")
    )
    matches = find_patterns(
        lines.select(*LINE_KEY, col("description").alias("text")),
        unmatched.toDF("pattern"),
    )
    candidates = first_per_key(
        matches.withColumnRenamed("pattern", "code"), "code", *LINE_KEY
    )
    candidates = candidates.join(lines.select(*LINE_KEY, "description"), list(LINE_KEY))
    latest_code = lines.agg(max_by("code", struct(*LINE_KEY))).scalar()
    return unmatched.join(candidates, "code", "left").select(
        "code", *LINE_KEY, "description", latest_code.alias("latest_code")
    )


def unclaimed_lines(
    lines: DataFrame, requests: DataFrame, cash_txns: DataFrame
) -> DataFrame:
    """Return incoming payments that match no claim or completed deposit, with the reason."""
    deposits = cash_txns.filter(has_status("completed", "deposit"))
    # A completed deposit matches its line regardless of amount, like a claim with a null amount.
    expected = (
        filter_by_action(requests, "verify_deposit")
        .select(*claim_fields())
        .unionByName(
            deposits.select(col("transaction_id").alias("code")),
            allowMissingColumns=True,
        )
    )
    known_codes = (
        lookup(expected, first_payments(lines), "code", "inner")
        .groupBy("code", struct(*LINE_KEY).alias("first_line"))
        .agg(bool_or(amounts_match()).alias("settled"))
    )
    is_first = col("first_line") == struct(*LINE_KEY)
    reason = first_match(
        (col("settled").isNull(), "unknown_code"),
        (~is_first, "repeat"),
        otherwise="mismatch",
    )
    return (
        lookup(lines.filter(col("amount") > 0), known_codes, "code")
        .filter(~is_true(is_first & col("settled")))
        .select(*LINE_KEY, "code", "amount", reason.alias("reason"))
    )
