"""Synchronisation of the assets table with vendor listings, live quotes and user requests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    length,
    lit,
    struct,
    when,
)

from tickerloom.functions.columns import first_match, is_true
from tickerloom.functions.numbers import to_money
from tickerloom.operators.common.changes import (
    insert_rows,
    align_to_schema,
    update_rows,
    with_new_ids,
)
from tickerloom.operators.common.keyed import first_per_key
from tickerloom.operators.common.requests import (
    SENT_ORDER,
    extract_forms,
    filter_by_action,
)
from tickerloom.operators.market.listings import (
    UNKNOWN_SECTOR,
    first_listings,
    get_latest_listings,
)
from tickerloom.operators.market.quotes import is_quoted, with_suggested_prices
from tickerloom.schemas import (
    MAX_ASSET_NAME_LENGTH,
    MAX_SECTOR_LENGTH,
    MAX_SYMBOL_LENGTH,
    TRADE_SIDES,
)

# Fallbacks used when the vendor has no price or company name for an asset.
DEFAULT_PRICE = 10_000
PLACEHOLDER_NAME = "Cổ phiếu "

_SYNCED_FIELDS = ("name", "type", "sector", "current_price")


def assets_by_symbol(assets: DataFrame, *fields: str) -> DataFrame:
    """Deduplicate assets by symbol, keeping the lowest ID, and select `symbol` and `fields`."""
    return first_per_key(assets, "symbol", "asset_id").select("symbol", *fields)


def build_asset_rows(
    df: DataFrame, assets: DataFrame, as_of: datetime, *ids_in_use: DataFrame
) -> DataFrame:
    """Build stock asset rows with unused IDs from the symbol, name, sector and price in `df`."""
    new_assets = with_new_ids(
        df, "asset_id", "symbol", assets.select("asset_id"), *ids_in_use
    )
    defaults = {
        "type": lit("stock"),
        "description": lit(f"Added automatically on {as_of:%Y-%m-%d}"),
        "last_updated": lit(as_of),
    }
    return align_to_schema(new_assets.withColumns(defaults), assets)


def plan_sync(assets: DataFrame, listings: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the sync action and resulting asset values for each listed or stored symbol.

    A listed symbol that violates the table's constraints is marked `error` and is not applied.
    """
    price = to_money(when(is_quoted(), col("match_price")).otherwise(DEFAULT_PRICE))
    vendor_values = struct(
        col("organ_name").alias("name"),
        lit("stock").alias("type"),
        coalesce("industry_name", lit(UNKNOWN_SECTOR)).alias("sector"),
        price.alias("current_price"),
    )
    vendor_assets = first_listings(listings).join(quotes, "symbol", "left")
    existing = assets_by_symbol(assets, *_SYNCED_FIELDS)
    joined = vendor_assets.select("symbol", vendor_values.alias("offered")).join(
        existing.select("symbol", struct(*_SYNCED_FIELDS).alias("stored")),
        "symbol",
        "full",
    )

    incoming = col("offered")
    stored = col("stored")
    is_valid = is_true(
        incoming["current_price"].isNotNull()
        & (length("symbol") <= MAX_SYMBOL_LENGTH)
        & (length(incoming["name"]) <= MAX_ASSET_NAME_LENGTH)
        & (length(incoming["sector"]) <= MAX_SECTOR_LENGTH)
    )
    action = first_match(
        (incoming.isNull(), "kept"),
        (~is_valid, "error"),
        (stored.isNull(), "created"),
        otherwise="updated",
    )
    merged = when(is_valid, incoming).otherwise(stored)
    return joined.select(
        "symbol",
        action.alias("action"),
        *[merged[name].alias(name) for name in _SYNCED_FIELDS],
    )


def get_sync_upserts(assets: DataFrame, plan: DataFrame, as_of: datetime) -> DataFrame:
    """Return the asset rows to upsert for a `plan_sync` result. Existing assets keep their IDs."""
    action = col("action")
    updated = plan.filter(action == "updated").withColumn("last_updated", lit(as_of))
    created = build_asset_rows(plan.filter(action == "created"), assets, as_of)
    return insert_rows(_updated_assets(assets, updated.drop("action")), created)


def count_sync_actions(plan: DataFrame) -> DataFrame:
    """Return a single-row summary of the action counts in a sync plan."""
    action = col("action")
    return plan.agg(
        count_if(action == "created").alias("created"),
        count_if(action == "updated").alias("updated"),
        count_if(action == "error").alias("errors"),
        count_if(action.isin("created", "updated")).alias("total"),
    )


def refresh_prices(assets: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Apply valid snapshot prices to the assets, adding `old_price` and an `updated` flag."""
    prices = snapshot.select("symbol", to_money("price").alias("live_price"))
    return assets.join(prices, "symbol", "left").withColumns(
        {
            "old_price": col("current_price"),
            "current_price": coalesce("live_price", "current_price"),
            "updated": col("live_price").isNotNull(),
        }
    )


def price_requests(requests: DataFrame) -> DataFrame:
    """Extract price requests from the log, keeping each symbol exactly as entered."""
    return extract_forms(requests, "quote", col("message").alias("symbol"))


def resolve_prices(
    symbols: DataFrame, quotes: DataFrame, assets: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return the price and suggested order prices for each of the distinct `symbols`.

    Use the live price if available, falling back to the stored price.
    """
    live_price = col("match_price")
    stored_price = col("current_price")
    is_new = live_price.isNotNull() & stored_price.isNull()
    source = first_match(
        (live_price.isNotNull(), "live"),
        (stored_price.isNotNull(), "stored"),
        otherwise="not_found",
    )
    resolved = (
        symbols.join(quotes.select("symbol", "match_price"), "symbol", "left")
        .join(assets_by_symbol(assets, "name", "current_price"), "symbol", "left")
        .join(first_listings(listings), "symbol", "left")
        .withColumn("price", coalesce(live_price, stored_price.cast("double")))
    )
    return with_suggested_prices(resolved).select(
        "symbol",
        source.alias("source"),
        "price",
        "buy_price",
        "sell_price",
        is_new.alias("new_asset"),
        when(is_new, _company_name()).otherwise(col("name")).alias("asset_name"),
    )


def get_live_price_upserts(
    assets: DataFrame, resolved: DataFrame, as_of: datetime
) -> DataFrame:
    """Return asset upserts for the live prices from `resolve_prices`, one insert per new symbol."""
    live_prices = resolved.withColumn("current_price", to_money("price")).filter(
        (col("source") == "live") & col("current_price").isNotNull()
    )
    updates = live_prices.select(
        "symbol", "current_price", lit(as_of).alias("last_updated")
    )
    new_symbols = live_prices.filter("new_asset").withColumns(
        {"name": col("asset_name"), "sector": lit(UNKNOWN_SECTOR)}
    )
    created = build_asset_rows(new_symbols, assets, as_of)
    return insert_rows(_updated_assets(assets, updates), created)


def assets_to_create(
    requests: DataFrame,
    portfolios: DataFrame,
    assets: DataFrame,
    quotes: DataFrame,
    listings: DataFrame,
) -> DataFrame:
    """Return one new asset for each unknown symbol in a portfolio owner's buy orders.

    Use the live price, falling back to the earliest such order's price, then to `DEFAULT_PRICE`.
    """
    buys = (
        filter_by_action(requests, "buy")
        .select(*SENT_ORDER, "user_id", "portfolio_id", "trade.symbol", "trade.price")
        .filter(length("symbol").between(1, MAX_SYMBOL_LENGTH))
        .join(assets, "symbol", "left_anti")
        .join(portfolios, ["portfolio_id", "user_id"], "left_semi")
    )
    earliest_buys = first_per_key(
        buys.drop("user_id", "portfolio_id"), "symbol", *SENT_ORDER
    )
    live_price = to_money("match_price")
    order_price = col("price")
    source = first_match(
        (live_price.isNotNull(), "live"),
        (order_price.isNotNull(), "order"),
        otherwise="default",
    )
    return (
        earliest_buys.join(quotes, "symbol", "left")
        .join(first_listings(listings), "symbol", "left")
        .select(
            "symbol",
            "request_id",
            _company_name().alias("name"),
            lit("stock").alias("type"),
            lit(UNKNOWN_SECTOR).alias("sector"),
            coalesce(live_price, order_price, to_money(lit(DEFAULT_PRICE))).alias(
                "current_price"
            ),
            source.alias("price_source"),
        )
    )


def requested_symbols(requests: DataFrame) -> DataFrame:
    """Extract non-empty symbols from orders and price requests, without deduplicating."""
    symbol = when(col("action") == "quote", col("message")).otherwise(
        col("trade.symbol")
    )
    with_symbol = filter_by_action(requests, [*TRADE_SIDES, "quote"]).withColumn(
        "symbol", symbol
    )
    return with_symbol.filter(col("symbol") != "").select(
        "request_id", "sent_at", "symbol"
    )


def company_names(
    symbols: DataFrame, listings: DataFrame, assets: DataFrame
) -> DataFrame:
    """Look up each symbol's company name in its latest listing, or in `assets` if it is unlisted.

    A listing takes precedence even when its name is null.
    """
    is_listed = col("listing_pos").isNotNull()
    source = first_match(
        (is_listed, "listing"), (col("name").isNotNull(), "assets"), otherwise="unknown"
    )
    name = when(is_listed, col("organ_name")).otherwise(col("name"))
    return (
        symbols.join(get_latest_listings(listings), "symbol", "left")
        .join(assets_by_symbol(assets, "name"), "symbol", "left")
        .select("symbol", source.alias("source"), name.alias("company_name"))
    )


def _updated_assets(assets: DataFrame, changes: DataFrame) -> DataFrame:
    return update_rows(assets.join(changes, "symbol", "left_semi"), changes, "symbol")


def _company_name() -> Column:
    return coalesce("organ_name", concat(lit(PLACEHOLDER_NAME), "symbol"))
