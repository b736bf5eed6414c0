"""Jobs that return search results and filter options."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom.operators.market.messages import get_valid_messages
from tickerloom.operators.users import search
from tickerloom.sources.warehouse import Warehouse
from tickerloom.streaming.indicators import STATE_TABLE

TRADE_SEARCH_FIELDS = ("symbol", "portfolio_name", "username")


def search_symbols(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return up to ten suggestions per search term, ranking ticker matches above company names."""
    tables = Warehouse(spark, data_dir, out_dir)
    return search.suggest_tickers(
        search.search_terms(tables["web_requests"]), tables["listings"]
    )


def search_symbol_prefix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return up to ten stored assets per term by symbol prefix, as a fallback search."""
    tables = Warehouse(spark, data_dir, out_dir)
    return search.suggest_by_prefix(
        search.search_terms(tables["web_requests"]), tables["assets"]
    )


def search_trades(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    searches: Sequence[str],
    fields: Sequence[str] = TRADE_SEARCH_FIELDS,
) -> DataFrame:
    """Run the staff free-text search over trades by asset symbol, portfolio name and username."""
    tables = Warehouse(spark, data_dir, out_dir)
    users = tables["app_users"].select("user_id", "username", "email")
    portfolios = tables["portfolios"].select(
        "portfolio_id", "user_id", col("name").alias("portfolio_name")
    )
    assets = tables["assets"].select(
        "asset_id", "symbol", col("name").alias("asset_name")
    )
    dimensions_by_key = {
        "asset_id": assets,
        "portfolio_id": portfolios.join(users, "user_id"),
    }
    matches = search.search_joined(
        tables["trades"], dimensions_by_key, searches, fields
    )
    return matches.select("search_text", "trade_id", *fields)


def search_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str,
    searches: Sequence[str],
    fields: Sequence[str],
) -> DataFrame:
    """Run a free-text search over the given `fields` of `table`."""
    return search.search_records(
        Warehouse(spark, data_dir, out_dir)[table], searches, fields
    )


def filter_choices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the filter options: asset sectors and symbols with chart data."""
    tables = Warehouse(spark, data_dir, out_dir)
    if STATE_TABLE in tables:
        chart_data = tables[STATE_TABLE]
    else:
        chart_data = get_valid_messages(tables["history_messages"], fields=())
    return search.filter_choices(
        {
            "sector": tables["assets"].select("sector"),
            "symbol": chart_data.select("symbol"),
        }
    )
