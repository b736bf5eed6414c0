"""Portfolio jobs: positions, valuations, dashboards and change requests."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom.functions.columns import matches_filters, in_range
from tickerloom.operators.market.studies import sell_alerts
from tickerloom.operators.portfolio import edits, risk, valuation
from tickerloom.operators.portfolio.positions import (
    mark_to_market,
    net_positions,
    filter_open_positions,
    positions_table,
    valued_positions,
)
from tickerloom.operators.portfolio.returns import time_weighted_returns
from tickerloom.operators.portfolio.value_history import month_end_values
from tickerloom.plans.defaults import RECENT_PERIOD, resolve_as_of
from tickerloom.plans.inputs import vendor_closes
from tickerloom.plans.journals import journal_entries, unapplied_requests
from tickerloom.plans.state import symbol_summaries
from tickerloom.session import checkpoint
from tickerloom.sources.warehouse import (
    Warehouse,
    TableWrite,
    append,
    delete,
    replace,
    upsert,
)
from tickerloom.streaming.positions import REMOVED_TRADES

CHANGES_JOURNAL = "applied_portfolio_requests"
PORTFOLIO_CHILD_TABLES = ("trades", "positions")


def rebuild_positions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the `positions` table from all trades: quantity, average cost, value and profit."""
    tables = Warehouse(spark, data_dir, out_dir)
    tables.commit(
        {"positions": replace(positions_table(_load_valued_positions(tables)))}
    )
    return tables["positions"]


def portfolio_valuation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each portfolio's value, cost, profit and progress toward its target."""
    tables = Warehouse(spark, data_dir, out_dir)
    return valuation.portfolio_valuation(
        tables["portfolios"], _load_marked_positions(tables)
    )


def summarize_open_positions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate open positions into the totals shown on the portfolio page."""
    tables = Warehouse(spark, data_dir, out_dir)
    return valuation.open_summary(tables["portfolios"], _load_marked_positions(tables))


def valuation_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a performance report per portfolio, with formatted amounts and a progress band."""
    tables = Warehouse(spark, data_dir, out_dir)
    return valuation.valuation_report(
        tables["portfolios"], _load_marked_positions(tables)
    )


def open_positions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each portfolio's open positions and their weights."""
    return valuation.weighted_open_positions(
        _load_valued_positions(Warehouse(spark, data_dir, out_dir))
    )


def asset_allocation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the value of open positions by portfolio and asset type."""
    return valuation.asset_allocation(
        _load_valued_positions(Warehouse(spark, data_dir, out_dir))
    )


def compute_user_holdings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate holdings by user and asset across portfolios, with per-user totals."""
    return valuation.holdings_with_totals(
        _load_valued_positions(Warehouse(spark, data_dir, out_dir))
    )


def owned_assets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    user_id: int | None = None,
) -> DataFrame:
    """Aggregate holdings by asset across portfolios, optionally filtered by `user_id`."""
    tables = Warehouse(spark, data_dir, out_dir)
    positions = _load_valued_positions(tables).filter(matches_filters(user_id=user_id))
    return valuation.owned_assets(positions, tables["assets"])


def compute_user_goal_progress(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each user's progress toward the sum of their portfolio targets."""
    tables = Warehouse(spark, data_dir, out_dir)
    return valuation.goal_progress(
        tables["app_users"], tables["portfolios"], _load_marked_positions(tables)
    )


def user_dashboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build each user's dashboard: total value, return, open positions, recent trades and cash."""
    tables = Warehouse(spark, data_dir, out_dir)
    users = tables["app_users"]
    portfolios = tables["portfolios"]
    trades = tables["trades"]
    return valuation.dashboard(
        users,
        portfolios,
        _load_marked_positions(tables),
        trades,
        resolve_as_of(as_of) - RECENT_PERIOD,
    )


def compute_portfolio_value_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    months: int = 12,
    as_of: datetime | None = None,
) -> DataFrame:
    """Compute each portfolio's cost and market value at the month ends before `as_of`."""
    tables = Warehouse(spark, data_dir, out_dir)
    last_month_end = resolve_as_of(as_of).date().replace(day=1) - timedelta(days=1)
    closes = vendor_closes(tables)
    return month_end_values(
        tables["trades"],
        tables["portfolios"],
        tables["assets"],
        closes,
        last_month_end,
        months,
    )


def compute_portfolio_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Compute each portfolio's volatility and value at risk, alongside its risk tolerance.

    Uses historical simulation: applies daily returns from `start` to `end` to open positions.
    """
    tables = Warehouse(spark, data_dir, out_dir)
    returns = risk.daily_returns(vendor_closes(tables)).filter(
        in_range("bar_date", start, end)
    )
    risk_metrics = risk.historical_risk(
        filter_open_positions(_load_valued_positions(tables)), returns
    )
    return (
        tables["portfolios"]
        .select("portfolio_id", "risk_tolerance")
        .join(risk_metrics, "portfolio_id")
    )


def portfolio_returns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Compute each portfolio's time-weighted growth and maximum drawdown, with a market benchmark.

    The period runs from `start` to `end` inclusive and defaults to the 365 days ending yesterday.
    """
    tables = Warehouse(spark, data_dir, out_dir)
    end = end or resolve_as_of(None).date() - timedelta(days=1)
    ledger_tables = tables["trades"], tables["portfolios"], tables["assets"]
    return time_weighted_returns(
        *ledger_tables, vendor_closes(tables), start or end - timedelta(364), end
    )


def build_sell_signal_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build alerts for users who hold a symbol with a current sell signal."""
    tables = Warehouse(spark, data_dir, out_dir)
    holdings = valuation.holdings(_load_valued_positions(tables))
    return sell_alerts(holdings, tables["assets"], symbol_summaries(tables))


def validate_portfolios(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label each portfolio change request with the first rule it fails, without applying any."""
    tables = Warehouse(spark, data_dir, out_dir)
    return _select_validation_results(
        _validate_change_requests(tables, tables["web_requests"])
    )


def apply_portfolio_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge valid change requests into `portfolios`, cascading deletes to trades and positions.

    Each request is processed once. Invalid ones go to `rejected_portfolio_changes` with a reason.
    Deleted trades go to the `removed_trades` journal so the position stream can retract them.
    """
    tables = Warehouse(spark, data_dir, out_dir)
    results, writes = plan_portfolio_changes(tables)
    tables.commit(writes)
    return results


def plan_portfolio_changes(
    tables: Warehouse,
) -> tuple[DataFrame, dict[str, TableWrite]]:
    """Return the results and table writes for `apply_portfolio_changes` without committing."""
    portfolios = tables["portfolios"]
    requests = unapplied_requests(tables, CHANGES_JOURNAL, edits.ACTIONS)
    changes = checkpoint(_validate_change_requests(tables, requests))
    merged = checkpoint(edits.merge_changes(portfolios, changes))
    upserts = merged.filter(col("action").isin("inserted", "updated")).select(
        *portfolios.columns
    )
    deleted_ids = edits.deleted_ids(merged)
    rejected = _select_validation_results(changes).dropna(subset="reject_reason")
    if not deleted_ids.isEmpty():
        # The journal must match the deleted trades exactly, even if a new file lands mid-run.
        tables.take_in("trades")
    removed_trades = checkpoint(tables.rows_for("trades", deleted_ids, "portfolio_id"))
    results = edits.with_trades_removed(merged, removed_trades)
    return results.select(
        "portfolio_id", "action", *edits.FORM_FIELDS, "trades_removed"
    ), {
        "portfolios": upsert(upserts, "portfolio_id", removed=deleted_ids),
        **{
            child_table: delete(deleted_ids)
            for child_table in PORTFOLIO_CHILD_TABLES
            if child_table in tables
        },
        REMOVED_TRADES: append(removed_trades),
        "rejected_portfolio_changes": append(rejected),
        CHANGES_JOURNAL: journal_entries(requests),
    }


def _load_marked_positions(tables: Warehouse) -> DataFrame:
    return mark_to_market(net_positions(tables["trades"]), tables["assets"])


def _load_valued_positions(tables: Warehouse) -> DataFrame:
    return valued_positions(tables["trades"], tables["portfolios"], tables["assets"])


def _validate_change_requests(tables: Warehouse, requests: DataFrame) -> DataFrame:
    return edits.validate_changes(requests, tables["portfolios"], tables["app_users"])


def _select_validation_results(changes: DataFrame) -> DataFrame:
    return changes.select(
        "request_id", "action", "portfolio_id", "user_id", "reject_reason"
    )
