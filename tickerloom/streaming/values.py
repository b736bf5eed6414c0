"""Incrementally revalue a fixed snapshot of holdings from the quote board stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from tickerloom.functions.numbers import to_money
from tickerloom.operators.common.keyed import lookup, with_sums
from tickerloom.operators.market.quotes import recency_sort_keys
from tickerloom.operators.portfolio.positions import valued_positions
from tickerloom.schemas import MONEY_TYPE, MONEY_TOTAL_TYPE
from tickerloom.session import checkpoint
from tickerloom.sources.warehouse import Warehouse, TableWrite, upsert
from tickerloom.streaming.change_logs import ChangeLog
from tickerloom.streaming.increments import summed
from tickerloom.streaming.runner import (
    MAX_FILES_PER_TRIGGER,
    Trigger,
    read_quote_board_stream,
    start_stateful_stream,
)

EXPOSURES_TABLE = "price_exposures"
PORTFOLIO_VALUES = ChangeLog(
    "live_portfolio_values",
    ["portfolio_id"],
    f"portfolio_id bigint, total_value {MONEY_TOTAL_TYPE}, live_positions bigint",
)
PRICES = ChangeLog(
    "live_prices",
    ["symbol"],
    f"symbol string, polled_at timestamp, row_seq bigint, price {MONEY_TYPE}",
)


def start_value_stream(
    tables: Warehouse,
    ledger: Warehouse,
    trigger: Trigger,
    max_files: int = MAX_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Start the stream that updates live prices and portfolio values.

    Holdings are snapshotted on the first run and are not refreshed afterwards.
    """
    if PORTFOLIO_VALUES.name not in tables:
        _initialize_portfolio_values(tables, ledger)
    tables.create_if_absent(PRICES.schemas)
    prices = read_price_stream(ledger, max_files)
    return start_stateful_stream("values", prices, tables, move_values, trigger)


def read_price_stream(
    ledger: Warehouse, max_files: int = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Stream quote board prices, dropping rows with nulls or a price that does not fit the money type."""
    price = to_money("match_price").alias("price")
    return (
        read_quote_board_stream(ledger, max_files)
        .select("symbol", "polled_at", "row_seq", price)
        .dropna()
    )


def _initialize_portfolio_values(tables: Warehouse, ledger: Warehouse) -> None:
    positions_df = valued_positions(
        ledger["trades"], ledger["portfolios"], ledger["assets"]
    )
    exposures_df = checkpoint(
        positions_df.filter(col("quantity") != 0).select(
            "portfolio_id", "symbol", "quantity", "current_price", "value"
        )
    )
    portfolio_ids_df = ledger["portfolios"].select("portfolio_id")
    values_df = with_sums(
        portfolio_ids_df,
        exposures_df,
        "portfolio_id",
        total_value=col("value"),
        live_positions=lit(0),
    )
    exposures_upsert = upsert(exposures_df, ["symbol", "portfolio_id"])
    tables.commit(
        {EXPOSURES_TABLE: exposures_upsert} | PORTFOLIO_VALUES.opening(values_df)
    )


def move_values(
    tables: Warehouse, prices: DataFrame, batch_id: int
) -> dict[str, TableWrite]:
    """Return the writes for prices newer than the stored ones and for the affected portfolio values.

    Unchanged prices and late-arriving rows from older polls do not affect portfolio values.
    """
    new_prices_df = PRICES.outranking(tables, checkpoint(prices), *recency_sort_keys())
    stored_prices_df = PRICES.current(tables, new_prices_df.select("symbol"))
    price_changes_df = checkpoint(
        new_prices_df.join(
            stored_prices_df.select("symbol", col("price").alias("known_price")),
            "symbol",
            "left",
        ).filter(~col("price").eqNullSafe(col("known_price")))
    )
    price_delta = col("price") - coalesce("known_price", "current_price")
    value_deltas_df = checkpoint(
        lookup(
            tables.rows_for(EXPOSURES_TABLE, price_changes_df, "symbol"),
            price_changes_df,
            "symbol",
            "inner",
        )
        .groupBy("portfolio_id")
        .agg(
            F.sum(col("quantity") * price_delta).alias("total_value"),
            count_if(col("known_price").isNull()).alias("live_positions"),
        )
    )
    values_df = summed(
        PORTFOLIO_VALUES.current(tables, value_deltas_df.select("portfolio_id")),
        value_deltas_df,
        "portfolio_id",
    )
    return PRICES.record(tables, new_prices_df, batch_id) | PORTFOLIO_VALUES.record(
        tables, values_df, batch_id
    )
