"""Validation and upsert of asset forms, enforcing unique symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, struct, when

from tickerloom.functions.columns import first_match, is_true
from tickerloom.functions.text import empty_if_null, strip
from tickerloom.operators.common.keyed import (
    lookup,
    first_per_key,
    last_per_key,
    with_exists_flag,
    with_sums,
)
from tickerloom.operators.common.requests import FORM_ORDER
from tickerloom.schemas import (
    ASSET_TYPES,
    MAX_ASSET_NAME_LENGTH,
    MAX_SECTOR_LENGTH,
    MAX_SYMBOL_LENGTH,
)

FIELDS = (
    "symbol",
    "name",
    "type",
    "sector",
    "description",
    "current_price",
    "last_updated",
)

_MAX_LENGTHS = {
    "symbol": MAX_SYMBOL_LENGTH,
    "name": MAX_ASSET_NAME_LENGTH,
    "sector": MAX_SECTOR_LENGTH,
}


def validate_asset_forms(
    forms: DataFrame, assets: DataFrame, users: DataFrame
) -> DataFrame:
    """Trim each form's text fields and add `reject_reason`: the first failed rule, or null.

    An existing symbol belongs to its asset; a new one goes to the first valid form requesting it.
    A rename does not release the old symbol until the next run, so forms need not be validated
    sequentially.
    """
    trimmed = {
        name: strip(empty_if_null(name)) for name in (*_MAX_LENGTHS, "description")
    }
    error = first_match(
        (~col("known_user"), "user"),
        *[
            (~length(name).between(1, max_len), name)
            for name, max_len in _MAX_LENGTHS.items()
        ],
        (~is_true(col("type").isin(*ASSET_TYPES)), "type"),
        (col("current_price").isNull(), "price"),
    )
    cleaned = forms.select(*FORM_ORDER, "user_id", "asset_id", "asset.*").withColumns(
        trimmed
    )
    checked = with_exists_flag(
        cleaned, users.select("user_id"), "known_user"
    ).withColumn("fault", error)

    candidates = checked.filter(col("fault").isNull()).select(
        "symbol", "asset_id", *FORM_ORDER
    )
    claims = first_per_key(candidates, "symbol", *FORM_ORDER)
    claims = lookup(claims, assets.select("symbol"), "symbol", "left_anti")
    symbol_owners = assets.select("symbol", "asset_id").union(
        claims.select("symbol", "asset_id")
    )
    reject_reason = coalesce("fault", when(~col("owns_symbol"), "symbol_taken"))
    validated = with_exists_flag(checked, symbol_owners, "owns_symbol")
    return validated.select(*cleaned.columns, reject_reason.alias("reject_reason"))


def merge_asset_forms(assets: DataFrame, validated: DataFrame) -> DataFrame:
    """Upsert the latest accepted form per asset, adding `action` and a `refused_forms` count."""
    is_accepted = col("reject_reason").isNull()
    accepted = validated.filter(is_accepted).withColumn("last_updated", col("sent_at"))
    latest_forms = last_per_key(accepted, "asset_id", *FORM_ORDER)
    updates, existing = (
        df.select("asset_id", struct(*FIELDS).alias(alias))
        for df, alias in ((latest_forms, "new"), (assets, "old"))
    )
    action = first_match(
        (col("new").isNull(), "kept"),
        (col("old").isNull(), "inserted"),
        otherwise="updated",
    )
    merged = existing.join(updates, "asset_id", "full").withColumn(
        "now", coalesce("new", "old")
    )
    merged = merged.select("asset_id", action.alias("action"), "now.*")
    return with_sums(
        merged, validated.filter(~is_accepted), "asset_id", refused_forms=lit(1)
    )
