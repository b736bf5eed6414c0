"""Generation of payment codes and the bank transfer memos that contain them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    lit,
    lpad,
    nullif,
    sequence,
    size,
    substring,
)

from tickerloom.functions.columns import code_to_label
from tickerloom.functions.numbers import zero_if_null
from tickerloom.functions.text import null_if_empty
from tickerloom.operators.common.requests import extract_forms

# Payment code prefix for each cash request type.
CODE_PREFIXES = {"deposit": "DEP", "withdraw": "WIT"}
_ID_DIGITS = 16
_STEM_LENGTH = 3 + _ID_DIGITS
_SUFFIX_DIGITS = 4


def with_payment_codes(requests: DataFrame, cash_txns: DataFrame) -> DataFrame:
    """Add a `code` built from the row's `prefix`, its hexadecimal request id and a short suffix.

    Using the full id avoids the collisions that random or hashed codes have at scale. The suffix
    is the lowest one not used by an existing code with the same stem, normally zero.
    """
    existing_code = col("transaction_id")
    suffix = conv(
        substring(existing_code, _STEM_LENGTH + 1, _SUFFIX_DIGITS), 16, 10
    ).cast("int")
    used_suffixes = collect_set(suffix)
    free_suffixes = (
        cash_txns.filter(
            existing_code.rlike(rf"\A.{{{_STEM_LENGTH}}}[0-9A-F]{{{_SUFFIX_DIGITS}}}\z")
        )
        .groupBy(substring(existing_code, 1, _STEM_LENGTH).alias("stem"))
        .agg(
            array_except(sequence(lit(0), size(used_suffixes)), used_suffixes)[0].alias(
                "suffix"
            )
        )
    )
    code = concat("stem", _to_padded_hex(zero_if_null("suffix"), _SUFFIX_DIGITS))
    return (
        requests.withColumn(
            "stem", concat("prefix", _to_padded_hex(col("request_id"), _ID_DIGITS))
        )
        .join(free_suffixes, "stem", "left")
        .select(*requests.columns, code.alias("code"))
    )


def payment_references(
    requests: DataFrame, users: DataFrame, cash_txns: DataFrame
) -> DataFrame:
    """Generate a payment code and memo for each cash request. The code is the memo's first word."""
    prefix = code_to_label("action", CODE_PREFIXES).alias("prefix")
    forms = extract_forms(
        requests, list(CODE_PREFIXES), prefix, "user_id", "cash.amount"
    )
    enriched_forms = forms.join(users.select("user_id", "username"), "user_id", "left")
    amount_text = nullif(col("amount").cast("bigint"), lit(0)).cast("string")
    memo_tail = concat_ws(" ", amount_text, null_if_empty("username"))
    return with_payment_codes(enriched_forms, cash_txns).select(
        "request_id",
        "prefix",
        "code",
        memo_tail.alias("memo_tail"),
        concat_ws(" ", "code", null_if_empty(memo_tail)).alias("memo"),
    )


def _to_padded_hex(number: Column, digits: int) -> Column:
    return lpad(F.hex(number), digits, "0")
