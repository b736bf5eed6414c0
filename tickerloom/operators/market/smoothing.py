"""Exponential moving averages (EMAs), the only indicator step a window frame cannot express."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, row_number
from pyspark.sql.types import DoubleType, StructField, StructType

from tickerloom.operators.common.shipping import pickle_by_value


def with_exponential_averages(
    bars: DataFrame, fast: int, slow: int, signal: int, seed_col: str | None = None
) -> DataFrame:
    """Add `ema<fast>` and `ema<slow>` of the close, and `macd_signal`, the EMA of their difference.

    Sorted partitions stream through Python in Arrow batches, and all symbols in a batch are
    smoothed in one call. Bars already partitioned and sorted by a window skip the shuffle and sort.

    To resume from stored state, give a symbol's leading bars their three EMAs in the struct column
    `seed_col`. These bars must include the last non-null close; ignore the output for them.
    """
    pickle_by_value(_compute_ema)
    names = (f"ema{fast}", f"ema{slow}", "macd_signal")

    def with_ema(table: pa.Table, name: str, values: np.ndarray, span: int) -> pa.Table:
        group_ids = table["is_first"].to_numpy().cumsum()
        if seed_col:
            values = _seed_with_known_averages(
                values, group_ids, pc.struct_field(table[seed_col], name).to_numpy()
            )
        return table.append_column(
            name, pa.array(_compute_ema(values, group_ids, span), from_pandas=True)
        )

    def append_emas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_symbol(batches):
            closes = table["close"].to_numpy()
            for name, span in zip(names, (fast, slow)):
                table = with_ema(table, name, closes, span)
            macd = table[names[0]].to_numpy() - table[names[1]].to_numpy()
            yield from with_ema(table, names[2], macd, signal).to_batches()

    # Unlike a repartition, a window keeps each symbol in one task regardless of AQE replanning.
    is_first = row_number().over(Window.partitionBy("symbol").orderBy("bar_date")) == 1
    sorted_bars = bars.withColumn("is_first", is_first).sortWithinPartitions(
        "symbol", "bar_date"
    )
    schema = StructType(
        [*sorted_bars.schema, *[StructField(name, DoubleType()) for name in names]]
    )
    return sorted_bars.mapInArrow(append_emas, schema).drop("is_first")


def collect_histories(bars: DataFrame, col_name: str) -> DataFrame:
    """Return each symbol's first bar, with `col_name` collected from all its bars, oldest first.

    Requires the partitioning and order from `with_exponential_averages`: each symbol in one task,
    sorted by date. Spark loses this metadata after a Python step, so a groupBy would reshuffle.
    """
    pickle_by_value(_rebatch_by_symbol)
    columns = bars.columns

    def collect_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_symbol(_with_first_bar_flag(batches)):
            starts = np.flatnonzero(table["is_first"].to_numpy())
            offsets = pa.array(np.append(starts, len(table)), pa.int32())
            lists = pa.ListArray.from_arrays(offsets, table[col_name].combine_chunks())
            first_bars = table.select(columns).drop_columns(col_name).take(starts)
            yield from first_bars.add_column(
                columns.index(col_name), col_name, lists
            ).to_batches()

    return bars.mapInArrow(
        collect_lists, bars.withColumn(col_name, array(col_name)).schema
    )


def _with_first_bar_flag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add `is_first`, which is true when a bar's symbol differs from the previous bar's."""
    last_symbol = pa.nulls(1)
    for batch in batches:
        symbols = pa.concat_arrays(
            [last_symbol.cast(batch["symbol"].type), batch["symbol"]]
        )
        is_new_symbol = pc.not_equal(symbols[1:], symbols[:-1])
        last_symbol = symbols[-1:]
        yield batch.append_column("is_first", is_new_symbol.fill_null(True))


def _rebatch_by_symbol(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables so that no symbol is split across tables."""
    buffer = []
    for batch in batches:
        last_start = np.flatnonzero(batch["is_first"]).max(initial=0)
        if last_start:
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_start)])
            buffer = []
        buffer.append(batch.slice(last_start))
    if buffer:
        yield pa.Table.from_batches(buffer)


def _seed_with_known_averages(
    values: np.ndarray, history: np.ndarray, averages: np.ndarray
) -> np.ndarray:
    """Mask values that have a stored EMA with NaN, seeding the last one per symbol with its EMA."""
    stored_indices = np.flatnonzero(~np.isnan(values) & ~np.isnan(averages))
    seed_indices = stored_indices[np.diff(history[stored_indices], append=-1) != 0]
    seeded = values.copy()
    seeded[stored_indices] = np.nan
    seeded[seed_indices] = averages[seed_indices]
    return seeded


def _compute_ema(values: np.ndarray, history: np.ndarray, span: int) -> np.ndarray:
    """Compute the recursive EMA per `history` group; NaNs forward-fill it and decay its weight."""
    return (
        pd.Series(values)
        .groupby(history)
        .ewm(span=span, adjust=False)
        .mean()
        .to_numpy()
    )
