"""Jobs that list, summarise and correct booked trades."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickerloom.operators.portfolio import positions, trade_lists, trade_stats, voids
from tickerloom.operators.portfolio.lots import match_fifo_lots
from tickerloom.schemas import MONEY_TYPE
from tickerloom.session import checkpoint
from tickerloom.sources.warehouse import Warehouse, append, delete, upsert
from tickerloom.streaming.balances import VOIDED_TRADES
from tickerloom.streaming.positions import REMOVED_TRADES


def position_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the position's quantity and average cost after each trade."""
    return positions.position_history(Warehouse(spark, data_dir, out_dir)["trades"])


def realized_gains(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match sells to buys in FIFO order and return profit, holding period and open lots."""
    return match_fifo_lots(Warehouse(spark, data_dir, out_dir)["trades"])


def recent_trades(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, count: int = 5
) -> DataFrame:
    """Return the latest trades per portfolio and per user, with owner and asset details."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    trades = warehouse["trades"]
    portfolios = warehouse["portfolios"]
    return trade_lists.recent_trades(trades, portfolios, warehouse["assets"], count)


def trade_history_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    portfolio_id: int | None = None,
    transaction_type: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    page: str | None = None,
) -> DataFrame:
    """Return each user's filtered trade history, newest first, in pages of ten."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    trades = trade_lists.enrich_trades(
        warehouse["trades"], warehouse["portfolios"], warehouse["assets"]
    )
    filtered = trade_lists.filter_trades(
        trades, portfolio_id, transaction_type, start, end
    )
    return trade_lists.history_pages(filtered, page)


def compute_trade_calendar_facets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count trades by year, month and day per side and asset type; `facet_trades` lists them."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return trade_stats.calendar_facets(
        trade_lists.with_asset(warehouse["trades"], warehouse["assets"])
    )


def facet_trades(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: str | None = None,
    transaction_type: str | None = None,
    asset_type: str | None = None,
) -> DataFrame:
    """Return the trades in a calendar facet. `period` is `yyyy`, `yyyy-MM` or `yyyy-MM-dd`."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    facets = {"transaction_type": transaction_type, "asset_type": asset_type}
    enriched = trade_lists.with_asset(warehouse["trades"], warehouse["assets"])
    filtered = trade_lists.drill_down(enriched, period, facets)
    return filtered.join(warehouse["portfolios"], "portfolio_id", "left").select(
        lit(period).cast("string").alias("period"),
        "trade_id",
        "transaction_type",
        "symbol",
        "asset_type",
        col("name").alias("portfolio_name"),
        "quantity",
        "price",
        col("total_amount").cast(MONEY_TYPE),
        "transaction_date",
    )


def approx_active_traders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate how many distinct users traded each asset, per month and overall."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return trade_stats.estimate_active_traders(
        warehouse["trades"], warehouse["portfolios"]
    )


def estimate_trade_size_quantiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the median and the large-order thresholds of trade value per asset and side."""
    return trade_stats.size_quantiles(Warehouse(spark, data_dir, out_dir)["trades"])


def double_submitted_trades(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find duplicate trades with different ids; unlike cash requests, trades aren't deduplicated."""
    return trade_stats.find_duplicate_trades(
        Warehouse(spark, data_dir, out_dir)["trades"]
    )


def void_double_submits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    spared_ids: Sequence[int] = (),
) -> DataFrame:
    """Remove duplicate trades from the ledger, positions and live balances.

    Keeps the first trade in each duplicate group and any in `spared_ids`. Review
    `double_submitted_trades` first, as a user may have repeated a trade intentionally. Duplicates
    are appended to the `removed_trades` and `voided_trades` journals, which the streams use to
    retract and refund them. Stored wallet balances are unchanged because a trade does not record
    whether it affected them. Returns the updated state of each position corrected by this run.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    key_cols = list(positions.POSITION_KEY)
    # The journals must match the deleted trades exactly, even if a new file lands mid-run.
    warehouse.take_in("trades")
    voided = checkpoint(voids.find_voidable_duplicates(warehouse["trades"], spared_ids))
    remaining = warehouse.rows_for("trades", voided, key_cols).join(
        voided, "trade_id", "left_anti"
    )
    corrected = checkpoint(positions.net_positions(remaining))
    writes = {
        "trades": delete(voided.select("portfolio_id", "trade_id")),
        REMOVED_TRADES: append(voided),
        VOIDED_TRADES: append(voided),
    }
    if "positions" in warehouse:
        valued_positions = positions.mark_to_market(corrected, warehouse["assets"])
        positions_with_owner = positions.with_owner(
            valued_positions, warehouse["portfolios"]
        )
        writes["positions"] = upsert(
            positions.positions_table(positions_with_owner), key_cols
        )
    warehouse.commit(writes)
    return voids.compute_refunds(voided).join(corrected, key_cols)
