"""Compute metrics from each portfolio's daily sums without shuffling a row per holding and day.

Joining holdings to prices partitions them by symbol, so rows in a task rarely share a portfolio
and partial aggregation is ineffective. Instead, each symbol's price series is packed into arrays
and sent once to every block of portfolios that holds it. The block's task computes the daily sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct
from pyspark.sql.types import StructType

from tickerloom.operators.common.shipping import pickle_by_value
from tickerloom.operators.portfolio.blocks import BLOCK, BlockLayout

# Maximum number of (holding, day) pairs that a task materialises at once.
CELLS_AT_ONCE = 2**19

# A columnar batch of holdings; `symbol` is an index into the block's `Series`.
Holdings = dict[str, np.ndarray]
# Holding indices, day indices, and the amounts added to each of the two daily sums.
Addends = tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]


class Series(NamedTuple):
    """Concatenated days and values of several symbols; `offsets` marks where each one starts."""

    offsets: np.ndarray
    days: np.ndarray
    values: np.ndarray

    def entries_of(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the entry indices for these symbols, in the format of `spans`."""
        return spans(self.offsets[symbols], self.offsets[symbols + 1])


def spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open [start, end) ranges into parallel arrays of range indices and values."""
    lengths = np.maximum(ends - starts, 0)
    span_idx = np.repeat(np.arange(len(starts)), lengths)
    return span_idx, np.arange(len(span_idx)) + (ends - lengths.cumsum())[span_idx]


def as_series(rows: DataFrame, value: str) -> DataFrame:
    """Collect one `value` per `symbol` and `day` into per-symbol `days` and `values` arrays."""
    entries = sort_array(collect_list(struct("day", value)))
    return rows.groupBy("symbol").agg(
        entries["day"].alias("days"), entries[value].alias("values")
    )


def compute_daily_metrics(
    holdings: DataFrame,
    series: DataFrame,
    days: int,
    addends: Callable[[Holdings, Series], Addends],
    metrics_fn: Callable[[np.ndarray, np.ndarray], list],
    metrics_ddl: str,
) -> DataFrame:
    """Compute the `metrics_ddl` columns for each `portfolio_id` holding a `symbol` with a series.

    The `addends` are aggregated into two sums per portfolio for each of `days` zero-indexed days.
    `metrics_fn` receives both as portfolio-by-day matrices. Both inputs are read more than once.
    """
    pickle_by_value(_block_sums)
    holdings = holdings.dropna(subset=["portfolio_id", "symbol"])
    blocks = BlockLayout.sized_for(holdings)
    holdings = blocks.assign(holdings, "symbol")
    key_ddl = f"portfolio_id {dict(holdings.dtypes)['portfolio_id']}"
    schema = StructType.fromDDL(f"{key_ddl}, {metrics_ddl}")

    def compute_metrics(held: pa.Table, prices: pa.Table) -> pa.Table:
        batches = _block_sums(held, prices, days, addends)
        return _table(
            [[ids, *metrics_fn(*sums)] for ids, sums in batches], schema.names
        )

    def compute_partials(held: pa.Table, prices: pa.Table) -> pa.Table:
        parts = [
            [ids.repeat(days), np.tile(np.arange(days), len(ids)), *sums.reshape(2, -1)]
            for ids, sums in _block_sums(held, prices, days, addends)
        ]
        return _table(parts, ["portfolio_id", "day", "first", "second"])

    def finalise_metrics(sums: pa.Table) -> pa.Table:
        sums = sums.sort_by("day")
        metrics = metrics_fn(
            sums["first"].to_numpy()[None], sums["second"].to_numpy()[None]
        )
        return pa.table([sums["portfolio_id"][:1], *metrics], schema.names)

    is_whole = col(BLOCK) < blocks.whole
    whole_metrics = _apply_per_block(
        holdings.filter(is_whole), series, blocks.whole, compute_metrics, schema
    )
    if not blocks.shared:
        return whole_metrics
    partial_schema = StructType.fromDDL(
        f"{key_ddl}, day bigint, first double, second double"
    )
    return whole_metrics.union(
        _apply_per_block(
            holdings.filter(~is_whole),
            series,
            blocks.shared,
            compute_partials,
            partial_schema,
        )
        .groupBy("portfolio_id", "day")
        .agg(F.sum("first").alias("first"), F.sum("second").alias("second"))
        .groupBy("portfolio_id")
        .applyInArrow(finalise_metrics, schema)
    )


def _apply_per_block(
    holdings: DataFrame,
    series: DataFrame,
    num_partitions: int,
    func: Callable,
    schema: StructType,
) -> DataFrame:
    """Apply a function to each block's holdings and the series of their symbols."""
    # Alias the columns to avoid ambiguous references between the two sides of the cogroup.
    keys = holdings.select(
        *[col(name).alias(name) for name in (BLOCK, "symbol")]
    ).distinct()
    grouped_holdings, grouped_prices = (
        df.repartition(num_partitions, BLOCK).groupBy(BLOCK)
        for df in (holdings, keys.join(series, "symbol"))
    )
    return grouped_holdings.cogroup(grouped_prices).applyInArrow(func, schema)


def _block_sums(
    held: pa.Table,
    prices: pa.Table,
    days: int,
    addends: Callable[[Holdings, Series], Addends],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a block's portfolio IDs in batches, along with their two sums for every day."""
    if not prices.num_rows:
        return
    offsets = np.append(0, pc.list_value_length(prices["days"]).to_numpy().cumsum())
    flat = (pc.list_flatten(prices[name]).to_numpy() for name in ("days", "values"))
    series = Series(offsets, *flat)
    symbol_idx = pc.index_in(held["symbol"], prices["symbol"].combine_chunks())
    held = held.drop_columns([BLOCK, "symbol"]).append_column("symbol", symbol_idx)
    held = held.filter(symbol_idx.is_valid()).sort_by("portfolio_id")
    columns = {name: held[name].to_numpy() for name in held.column_names}
    ids, portfolio_idx = np.unique(columns["portfolio_id"], return_inverse=True)

    rows_per_chunk = max(1, CELLS_AT_ONCE // days)
    ids_per_batch = max(1, rows_per_chunk // 8)
    for batch_start in range(0, len(ids), ids_per_batch):
        batch_ids = ids[batch_start : batch_start + ids_per_batch]
        sums = np.zeros((2, len(batch_ids) * days))
        start, end = np.searchsorted(
            portfolio_idx, [batch_start, batch_start + ids_per_batch]
        )
        for chunk_start in range(start, end, rows_per_chunk):
            chunk = slice(chunk_start, min(chunk_start + rows_per_chunk, end))
            row, day, amounts = addends(
                {name: columns[name][chunk] for name in columns}, series
            )
            cell_idx = ((portfolio_idx[chunk] - batch_start) * days)[row] + day
            for acc, amount in zip(sums, amounts):
                acc += np.bincount(cell_idx, amount, len(acc))
        yield batch_ids, sums.reshape(2, len(batch_ids), days)


def _table(parts: list[list], names: list[str]) -> pa.Table:
    return (
        pa.concat_tables([pa.table(part, names) for part in parts])
        if parts
        else pa.table({})
    )
