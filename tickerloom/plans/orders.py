"""Jobs that validate and book orders and trades, plus the end-to-end ledger pipeline."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators.cash.wallets import add_to_wallets, assign_wallet_ids
from tickerloom.operators.common.changes import align_to_schema
from tickerloom.operators.common.hot_groups import max_group_size
from tickerloom.operators.market.assets import build_asset_rows
from tickerloom.operators.portfolio import orders, positions, settlement
from tickerloom.operators.portfolio.manual_trades import (
    compute_post_trade_positions,
    validate_trade_forms,
)
from tickerloom.operators.portfolio.valuation import net_worth, portfolio_totals
from tickerloom.plans.assets import find_missing_ordered_assets
from tickerloom.plans.defaults import resolve_as_of
from tickerloom.plans.deposits import CREDITS_TABLE, credit_deposits
from tickerloom.plans.journals import unapplied_forms, unapplied_requests
from tickerloom.schemas import TRADE_SIDES
from tickerloom.session import checkpoint, run_concurrently
from tickerloom.sources.warehouse import Warehouse, TableWrite, append, replace, upsert
from tickerloom.streaming.positions import REMOVED_TRADES

SETTLED_ORDERS_TABLE = "settled_orders"
TRADE_FORMS_JOURNAL = "judged_trade_forms"


def validate_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply defaults to buy and sell orders and set `reject_reason` on invalid ones."""
    order_columns = (
        "side",
        "symbol",
        "quantity",
        "price",
        "trade_date",
        "total_amount",
    )
    validated = _load_validated_orders(Warehouse(spark, data_dir, out_dir))
    return validated.select("request_id", *order_columns, "reject_reason")


def precheck_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check each valid order independently against stored cash and holdings, without booking it."""
    tables = Warehouse(spark, data_dir, out_dir)
    totals = positions.position_totals(tables["trades"])
    with_balances = orders.with_opening_balances(
        _load_validated_orders(tables), tables["app_users"], totals
    )
    return orders.precheck_orders(with_balances)


def settle_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime | None = None,
) -> DataFrame:
    """Book orders in sequence against each user's cash and holdings.

    Trades, assets, wallets, positions and the `settled_orders` journal are updated in one commit.
    Orders already in the journal keep their outcome and are never retried. Returns the journal.
    """
    tables = Warehouse(spark, data_dir, out_dir)
    book_orders(tables, resolve_as_of(as_of))
    journal = tables[SETTLED_ORDERS_TABLE]
    return journal.select(
        "request_id", "user_id", "outcome", "cash_after", "holding_after"
    )


def ledger_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime | None = None,
) -> DataFrame:
    """Run the ledger pipeline: credit deposits, book orders, rebuild positions, report net worth.

    Each stage commits atomically and skips records already processed, so the job can be rerun
    on the same `out_dir` after a failure at any point.
    """
    tables = Warehouse(spark, data_dir, out_dir)
    credit_deposits(tables, tables["web_requests"])
    book_orders(tables, resolve_as_of(as_of), rebuild=True)
    return net_worth(
        tables["app_users"],
        portfolio_totals(tables["portfolios"], tables["positions"]),
        tables[CREDITS_TABLE],
        settlement.filter_booked(tables[SETTLED_ORDERS_TABLE]),
    )


def book_manual_trades(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Book valid manually entered trades and update their positions.

    Cash and holdings are not checked, and cash balances are unchanged. Each form is processed
    once. Returns the `judged_trade_forms` journal.
    """
    tables = Warehouse(spark, data_dir, out_dir)
    trades = tables["trades"]
    portfolios = tables["portfolios"]
    assets = tables["assets"]
    forms = unapplied_forms(tables, TRADE_FORMS_JOURNAL, "trade_forms")
    validated = checkpoint(
        validate_trade_forms(forms, tables["app_users"], portfolios, assets)
    )
    totals = checkpoint(positions.position_totals(trades))

    booked = settlement.filter_booked(validated)
    with_ids = positions.with_trade_ids(
        booked, "form_id", totals, *_read_deleted_trade_ids(tables)
    )
    new_trades = align_to_schema(with_ids, trades)
    outcomes = validated.select("form_id", *positions.POSITION_KEY, "outcome")
    outcomes = outcomes.join(
        compute_post_trade_positions(booked, totals), "form_id", "left"
    )
    tables.commit(
        {
            TRADE_FORMS_JOURNAL: append(outcomes),
            "trades": append(new_trades),
            "positions": _build_positions_write(tables, totals, new_trades, assets),
        }
    )
    return tables[TRADE_FORMS_JOURNAL]


def book_orders(tables: Warehouse, as_of: datetime, rebuild: bool = False) -> None:
    """Settle pending orders and commit all resulting changes. Stored trades are read once."""
    users = tables["app_users"]
    trades = tables["trades"]
    assets = tables["assets"]
    requests = unapplied_requests(tables, SETTLED_ORDERS_TABLE, TRADE_SIDES)
    totals, max_user_orders, unsettled = run_concurrently(
        tables.spark,
        lambda: checkpoint(positions.position_totals(trades)),
        lambda: max_group_size(requests, "user_id"),
        lambda: orders.validate_orders(requests, tables["portfolios"], assets),
    )
    # Trades may reference deleted assets; new assets must not reuse those IDs.
    traded_asset_ids = totals.select("asset_id")
    settled, new_assets, requesting_users, _ = run_concurrently(
        tables.spark,
        lambda: checkpoint(
            settlement.settle_orders(unsettled, users, totals, max_user_orders)
        ),
        lambda: checkpoint(
            build_asset_rows(
                find_missing_ordered_assets(tables), assets, as_of, traded_asset_ids
            )
        ),
        lambda: checkpoint(assign_wallet_ids(users, requests)),
        lambda: tables.take_in("app_users") if max_user_orders else None,
    )
    all_assets = assets.unionByName(new_assets)
    booked = settlement.booked_trades(
        settled, totals, all_assets, *_read_deleted_trade_ids(tables)
    )
    new_trades = align_to_schema(booked, trades)
    wallets = add_to_wallets(requesting_users, settlement.cash_changes(settled))
    tables.commit(
        {
            SETTLED_ORDERS_TABLE: append(settled),
            "assets": append(new_assets),
            "trades": append(new_trades),
            "app_users": upsert(wallets, "user_id"),
            "positions": _build_positions_write(
                tables, totals, new_trades, all_assets, rebuild
            ),
        }
    )


def _read_deleted_trade_ids(tables: Warehouse) -> list[DataFrame]:
    """Return deleted trade IDs. Streams would treat a new trade reusing one as a redelivery."""
    return (
        [tables[REMOVED_TRADES].select("trade_id")] if REMOVED_TRADES in tables else []
    )


def _load_validated_orders(tables: Warehouse) -> DataFrame:
    return orders.validate_orders(
        tables["web_requests"], tables["portfolios"], tables["assets"]
    )


def _build_positions_write(
    tables: Warehouse,
    totals: DataFrame,
    new_trades: DataFrame,
    assets: DataFrame,
    rebuild: bool = False,
) -> TableWrite:
    """Build an upsert of affected positions, or a full overwrite on `rebuild` or initial load."""
    full_refresh = rebuild or "positions" not in tables
    if not full_refresh:
        totals = totals.join(new_trades, list(positions.POSITION_KEY), "left_semi")
    updated = positions.as_positions(positions.add_trades(totals, new_trades))
    valued = positions.with_owner(
        positions.mark_to_market(updated, assets), tables["portfolios"]
    )
    rows = positions.positions_table(valued)
    return replace(rows) if full_refresh else upsert(rows, positions.POSITION_KEY)
