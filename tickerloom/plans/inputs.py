"""Shared readers that all jobs use to access the vendor's bars and price board."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerloom.operators.market.bars import daily_closes
from tickerloom.operators.market.quotes import normalise_boards, live_quotes
from tickerloom.sources.warehouse import Warehouse

BARS_TABLE = "bars"


def read_vendor_bars(tables: Warehouse) -> DataFrame:
    """Return the union of `daily_bars` and any bars stored by `load_bar_files`."""
    if BARS_TABLE not in tables:
        return tables["daily_bars"]
    loaded_bars = tables[BARS_TABLE].withColumnRenamed("bar_date", "time")
    return tables["daily_bars"].unionByName(loaded_bars)


def vendor_closes(tables: Warehouse) -> DataFrame:
    """Return one closing price per symbol and day."""
    return daily_closes(read_vendor_bars(tables))


def read_quote_board(tables: Warehouse) -> DataFrame:
    """Read and normalise the full price board. Fails if its schema lacks a symbol or price."""
    return normalise_boards(*tables.as_delivered("quote_board"))


def read_live_quotes(tables: Warehouse) -> DataFrame:
    """Return the latest quote for each symbol."""
    return live_quotes(read_quote_board(tables))
