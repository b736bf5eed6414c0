"""Listings of booked trades for portfolio owners and staff."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, when

from tickerloom.functions.columns import matches_filters, in_range
from tickerloom.functions.dates import LOCAL_ZONE
from tickerloom.functions.text import truncate_text
from tickerloom.operators.common.keyed import top_per_key
from tickerloom.operators.common.pages import paginate
from tickerloom.operators.portfolio.positions import TRADE_ORDER, with_owner
from tickerloom.schemas import MONEY_TYPE
from tickerloom.session import checkpoint


def enrich_trades(
    trades: DataFrame, portfolios: DataFrame, assets: DataFrame
) -> DataFrame:
    """Add owner and asset columns, dropping trades with no matching portfolio or asset."""
    return with_owner(with_asset(trades, assets), portfolios)


def with_asset(trades: DataFrame, assets: DataFrame) -> DataFrame:
    """Add `symbol` and `asset_type`, dropping trades with no matching asset."""
    return trades.join(
        assets.select("asset_id", "symbol", col("type").alias("asset_type")), "asset_id"
    )


def filter_trades(
    trades: DataFrame,
    portfolio_id: int | None = None,
    transaction_type: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Apply the optional filters. `start` and `end` are inclusive timestamp bounds."""
    condition = matches_filters(
        portfolio_id=portfolio_id, transaction_type=transaction_type
    )
    return trades.filter(condition & in_range("transaction_date", start, end))


def recent_trades(
    trades: DataFrame, portfolios: DataFrame, assets: DataFrame, limit: int = 5
) -> DataFrame:
    """Return each portfolio's latest trades, with `user_rank` set if among the owner's latest."""
    enriched = with_asset(trades, assets)
    latest = top_per_key(
        enriched, "portfolio_id", _newest_first(), limit, "portfolio_rank"
    )
    id_cols = ("trade_id", "portfolio_id", "user_id", "portfolio_rank")
    detail_cols = (
        "symbol",
        "transaction_type",
        "quantity",
        "price",
        "transaction_date",
    )
    latest = checkpoint(with_owner(latest, portfolios).select(*id_cols, *detail_cols))
    # A user's latest trades are always a subset of their portfolios' latest trades.
    latest_per_user = top_per_key(
        latest, "user_id", _newest_first(), limit, "user_rank"
    )
    ranked = latest.join(
        latest_per_user.select("trade_id", "user_rank"), "trade_id", "left"
    )
    return ranked.select(*id_cols, "user_rank", *detail_cols)


def history_pages(enriched: DataFrame, page: int | str | None = None) -> DataFrame:
    """Paginate each user's trade history, newest first. Return all pages unless `page` is set."""
    notes = (
        when(col("notes") == "", "-")
        .otherwise(truncate_text("notes", 20))
        .alias("notes_short")
    )
    amount = col("total_amount").cast(MONEY_TYPE)
    history = enriched.select(
        "trade_id", "user_id", "transaction_date", "symbol", amount, notes
    )
    return paginate(history, "user_id", TRADE_ORDER, page).select(
        "trade_id",
        "user_id",
        "page",
        "row_on_page",
        "page_count",
        "symbol",
        "total_amount",
        "notes_short",
    )


def drill_down(
    trades: DataFrame,
    period: str | None,
    facets: Mapping[str, object],
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return the trades matching a facet row. `period` is `yyyy`, `yyyy-MM` or `yyyy-MM-dd`.

    The period becomes a timestamp range so predicate pushdown can skip Parquet row groups.
    """
    filtered = trades.filter(matches_filters(**facets))
    if period is None:
        return filtered
    start, end = (
        datetime.combine(day, time(), ZoneInfo(zone)) for day in _period_bounds(period)
    )
    traded_at = col("transaction_date")
    return filtered.filter((traded_at >= lit(start)) & (traded_at < lit(end)))


def _period_bounds(period: str) -> tuple[date, date]:
    """Return the period's inclusive start date and exclusive end date."""
    match [int(part) for part in period.split("-")]:
        case [year]:
            return date(year, 1, 1), date(year + 1, 1, 1)
        case [year, month]:
            return date(year, month, 1), date(year + month // 12, month % 12 + 1, 1)
        case [year, month, day]:
            return date(year, month, day), date(year, month, day) + timedelta(days=1)
    raise ValueError(f"Expected a year, month or day, got {period!r}")


def _newest_first() -> list[Column]:
    return [desc(name) for name in TRADE_ORDER]
