"""Jobs that sync the assets table with vendor data and user requests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tickerloom.operators.common.keyed import lookup
from tickerloom.operators.market import asset_edits, assets, listings
from tickerloom.operators.market.snapshots import live_snapshot
from tickerloom.plans.defaults import resolve_as_of
from tickerloom.plans.inputs import read_live_quotes
from tickerloom.plans.journals import unapplied_forms
from tickerloom.session import checkpoint
from tickerloom.sources.files import write_files
from tickerloom.sources.warehouse import Warehouse, append, upsert

FORMS_JOURNAL = "judged_asset_forms"


def sync_assets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime | None = None,
) -> DataFrame:
    """Upsert the vendor's listings and live prices into the assets table.

    Returns the sync action for each symbol and reports the action counts as `sync_assets`.
    """
    tables = Warehouse(spark, data_dir, out_dir)
    existing = tables["assets"]
    quotes = read_live_quotes(tables)
    plan = checkpoint(assets.plan_sync(existing, tables["listings"], quotes))
    upserts = assets.get_sync_upserts(existing, plan, resolve_as_of(as_of))
    tables.commit(
        {"assets": upsert(upserts, "asset_id")},
        {"sync_assets": assets.count_sync_actions(plan)},
    )
    return plan


def refresh_asset_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime | None = None,
) -> DataFrame:
    """Log a price snapshot of all listed symbols and update the prices of existing assets."""
    tables = Warehouse(spark, data_dir, out_dir)
    existing = tables["assets"]
    symbols = listings.listed_symbols(tables["listings"])
    snapshot = checkpoint(
        live_snapshot(symbols, read_live_quotes(tables), resolve_as_of(as_of))
    )
    write_files(snapshot, f"{tables.out_dir}/logs/live_snapshots", "csv")
    refreshed = assets.refresh_prices(existing, snapshot)
    repriced = refreshed.filter(~col("current_price").eqNullSafe(col("old_price")))
    tables.commit(
        {"assets": upsert(repriced, "asset_id")},
        {
            "live_snapshot": snapshot.agg(count("price").alias("prices")),
            "refresh_asset_prices": refreshed.agg(count_if("updated").alias("updated")),
        },
    )
    new_price = col("current_price").alias("new_price")
    return refreshed.select(
        "asset_id", "symbol", "old_price", new_price, "updated", "last_updated"
    )


def quote_symbols(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return a live or stored price for each price request and upsert the live prices.

    Symbols are deduplicated across requests so that each is resolved only once.
    """
    tables = Warehouse(spark, data_dir, out_dir)
    existing = tables["assets"]
    requests = assets.price_requests(tables["web_requests"])
    symbols = requests.select("symbol").distinct()
    quotes = read_live_quotes(tables)
    prices = checkpoint(
        assets.resolve_prices(symbols, quotes, existing, tables["listings"])
    )
    upserts = assets.get_live_price_upserts(existing, prices, resolve_as_of(as_of))
    tables.commit({"assets": upsert(upserts, "asset_id")})
    responses = lookup(requests, prices, "symbol").fillna(
        {"source": "not_found", "new_asset": False}
    )
    return responses.select("request_id", *prices.columns)


def ensure_ordered_assets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime | None = None,
) -> DataFrame:
    """Create assets that are referenced by buy orders but missing from the assets table."""
    tables = Warehouse(spark, data_dir, out_dir)
    missing_assets = checkpoint(find_missing_ordered_assets(tables))
    new_assets = assets.build_asset_rows(
        missing_assets, tables["assets"], resolve_as_of(as_of)
    )
    tables.commit({"assets": append(new_assets)})
    return missing_assets


def find_missing_ordered_assets(tables: Warehouse) -> DataFrame:
    """Return the assets that `ensure_ordered_assets` would create."""
    return assets.assets_to_create(
        tables["web_requests"],
        tables["portfolios"],
        tables["assets"],
        read_live_quotes(tables),
        tables["listings"],
    )


def apply_asset_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge asset create and edit forms into the assets table, keeping symbols unique.

    Each form is validated once, and rejection reasons are recorded in `judged_asset_forms`.
    Returns all assets with the action applied to each.
    """
    tables = Warehouse(spark, data_dir, out_dir)
    existing = tables["assets"]
    forms = unapplied_forms(tables, FORMS_JOURNAL, "asset_forms")
    validated = checkpoint(
        asset_edits.validate_asset_forms(forms, existing, tables["app_users"])
    )
    merged = asset_edits.merge_asset_forms(existing, validated)
    upserts = merged.filter(col("action") != "kept").select(*existing.columns)
    journal_rows = validated.select("form_id", "asset_id", "reject_reason")
    tables.commit(
        {"assets": upsert(upserts, "asset_id"), FORMS_JOURNAL: append(journal_rows)}
    )
    return merged


def resolve_company_names(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the company name and its source for each requested symbol."""
    tables = Warehouse(spark, data_dir, out_dir)
    symbols = (
        assets.requested_symbols(tables["web_requests"]).select("symbol").distinct()
    )
    return assets.company_names(symbols, tables["listings"], tables["assets"])


def missing_symbols(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return requested but unlisted symbols with request counts and first and last timestamps."""
    tables = Warehouse(spark, data_dir, out_dir)
    request_stats = (
        assets.requested_symbols(tables["web_requests"])
        .distinct()
        .groupBy("symbol")
        .agg(
            count("*").alias("request_count"),
            F.min("sent_at").alias("first_asked"),
            F.max("sent_at").alias("last_asked"),
        )
    )
    return listings.missing_symbols(request_stats, tables["listings"])
