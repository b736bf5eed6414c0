"""Incrementally update each portfolio's value and cost as holdings and prices change.

Each total is a sum of holding * mark terms, so a batch changes it by

    (holding delta) * (new mark) + (old holding) * (mark delta).

A trade or retraction therefore requires one term, and a price update one term per holder of the
asset. Portfolios are never fully re-aggregated, regardless of position count. Amounts are exact
decimals, so the totals always match a full recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tickerloom.operators.common.keyed import lookup
from tickerloom.operators.market.quotes import recency_sort_keys
from tickerloom.schemas import MONEY_TYPE, MONEY_TOTAL_TYPE
from tickerloom.session import checkpoint
from tickerloom.sources.warehouse import Warehouse, TableWrite
from tickerloom.streaming.change_logs import ChangeLog
from tickerloom.streaming.increments import summed
from tickerloom.streaming.positions import POSITIONS, changed_positions
from tickerloom.streaming.runner import (
    MAX_FILES_PER_TRIGGER,
    Trigger,
    start_stateful_stream,
    read_versioned_stream,
)
from tickerloom.streaming.values import PRICES, read_price_stream

# `asset_id` is the leading key column so that snapshots are clustered by asset.
HOLDINGS = ChangeLog(
    "valued_holdings",
    ["asset_id", "portfolio_id"],
    POSITIONS.columns,
    POSITIONS.is_live,
)
QUOTES = ChangeLog("valued_quotes", PRICES.key, PRICES.columns)
ASSETS = ChangeLog(
    "valued_assets",
    ["asset_id"],
    f"asset_id bigint, symbol string, current_price {MONEY_TYPE}, "
    "version bigint, last_updated timestamp",
)
VALUATIONS = ChangeLog(
    "live_valuations",
    ["portfolio_id"],
    "portfolio_id bigint, position_count bigint, live_positions bigint, "
    f"total_value {MONEY_TOTAL_TYPE}, total_cost {MONEY_TOTAL_TYPE}",
    is_live="position_count > 0",
)

_ASSET_ORDER_COLUMNS = ("version", "last_updated")


def start_valuation_stream(
    tables: Warehouse,
    ledger: Warehouse,
    trigger: Trigger,
    max_files: int = MAX_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Start the valuation stream. Trades, retractions, quotes and assets may arrive in any order."""
    assets_df = read_versioned_stream(ledger, "assets", max_files)
    sources = {
        HOLDINGS.name: changed_positions(ledger, max_files),
        QUOTES.name: read_price_stream(ledger, max_files),
        ASSETS.name: assets_df.select(
            "asset_id", "symbol", "current_price", *_ASSET_ORDER_COLUMNS
        ),
    }
    nested_dfs = (df.select(struct("*").alias(name)) for name, df in sources.items())
    arrivals = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), nested_dfs
    )
    tables.create_if_absent(
        HOLDINGS.schemas | QUOTES.schemas | ASSETS.schemas | VALUATIONS.schemas
    )
    return start_stateful_stream("valuations", arrivals, tables, revalue, trigger)


def revalue(
    tables: Warehouse, arrivals: DataFrame, batch_id: int
) -> dict[str, TableWrite]:
    """Return the writes for a batch's holding, quote and asset updates and the affected valuations."""
    arrivals = checkpoint(arrivals)

    def extract_updates(change_log: ChangeLog) -> DataFrame:
        return arrivals.filter(col(change_log.name).isNotNull()).select(
            f"{change_log.name}.*"
        )

    holdings_df = extract_updates(HOLDINGS)
    quotes_df = QUOTES.outranking(tables, extract_updates(QUOTES), *recency_sort_keys())
    assets_df = ASSETS.outranking(
        tables, extract_updates(ASSETS), *_ASSET_ORDER_COLUMNS
    )

    old_marks_df = _compute_asset_marks(ASSETS.current(tables), QUOTES.current(tables))
    new_marks_df = checkpoint(
        _compute_asset_marks(
            ASSETS.updated(tables, assets_df), QUOTES.updated(tables, quotes_df)
        )
    )
    mark_deltas_df = checkpoint(_compute_deltas(new_marks_df, old_marks_df, ASSETS.key))
    exposures_df = _amounts(HOLDINGS.current(tables, mark_deltas_df.select("asset_id")))
    old_amounts_df = _amounts(
        HOLDINGS.current(tables, holdings_df.select(*HOLDINGS.key))
    )
    holding_deltas_df = _compute_deltas(
        _amounts(holdings_df), old_amounts_df, HOLDINGS.key
    )

    valuation_deltas_df = _compute_valuation_terms(
        holding_deltas_df, new_marks_df
    ).union(_compute_valuation_terms(exposures_df, mark_deltas_df))
    valuation_deltas_df = checkpoint(
        _compute_nonzero_sums(valuation_deltas_df, VALUATIONS.key)
    )
    old_valuations_df = VALUATIONS.current(
        tables, valuation_deltas_df.select("portfolio_id")
    )
    return (
        VALUATIONS.record(
            tables,
            summed(old_valuations_df, valuation_deltas_df, "portfolio_id"),
            batch_id,
        )
        | HOLDINGS.record(tables, holdings_df, batch_id)
        | QUOTES.record(tables, quotes_df, batch_id)
        | ASSETS.record(tables, assets_df, batch_id)
    )


def _compute_asset_marks(assets_df: DataFrame, quotes_df: DataFrame) -> DataFrame:
    """Return the per-asset factors of the valuation terms. Unknown assets contribute zero."""
    return assets_df.join(quotes_df, "symbol", "left").select(
        "asset_id",
        lit(1).alias("known"),
        col("price").isNotNull().cast("int").alias("quoted"),
        coalesce("price", "current_price").alias("price"),
    )


def _amounts(holdings_df: DataFrame) -> DataFrame:
    """Return the per-position factors of the valuation terms. Positions with no trades contribute zero."""
    return holdings_df.filter(HOLDINGS.is_live).select(
        *HOLDINGS.key,
        lit(1).alias("held"),
        (col("quantity") != 0).cast("int").alias("nonzero"),
        "quantity",
        (col("quantity") * col("average_price")).alias("cost"),
    )


def _compute_valuation_terms(amounts_df: DataFrame, marks_df: DataFrame) -> DataFrame:
    return lookup(amounts_df, marks_df, "asset_id", "inner").select(
        "portfolio_id",
        (col("held") * col("known")).alias("position_count"),
        (col("nonzero") * col("quoted")).alias("live_positions"),
        (col("quantity") * col("price")).alias("total_value"),
        (col("cost") * col("known")).alias("total_cost"),
    )


def _compute_deltas(
    new_df: DataFrame, old_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    negated_df = old_df.withColumns(
        {name: -col(name) for name in old_df.columns if name not in key_columns}
    )
    return _compute_nonzero_sums(new_df.unionByName(negated_df), key_columns)


def _compute_nonzero_sums(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    value_columns = [name for name in df.columns if name not in key_columns]
    sums_df = df.groupBy(*key_columns).agg(
        *[F.sum(name).alias(name) for name in value_columns]
    )
    return sums_df.filter(greatest(*[col(name) != 0 for name in value_columns]))
