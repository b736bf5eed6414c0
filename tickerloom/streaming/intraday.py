"""Intraday signals per symbol, treating each polled quote board price as the day's close."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by
from pyspark.sql.streaming import StreamingQuery

from tickerloom.functions.columns import is_true
from tickerloom.functions.dates import local_date
from tickerloom.operators.common.keyed import lookup
from tickerloom.operators.market.resuming import (
    get_prior_indicator_state,
    with_next_bar,
)
from tickerloom.session import checkpoint
from tickerloom.sources.warehouse import Warehouse, TableWrite, upsert
from tickerloom.streaming.change_logs import ChangeLog
from tickerloom.streaming.runner import (
    MAX_FILES_PER_TRIGGER,
    Trigger,
    read_quote_board_stream,
    start_stateful_stream,
)

# Each symbol's indicator state at the start of each polled day.
INDICATOR_STATE_TABLE = "intraday_carries"
INTRADAY_SIGNALS = ChangeLog(
    "intraday_signals",
    ["symbol", "polled_at"],
    """symbol string, polled_at timestamp, bar_date date, price double, ma5 double, ma20 double,
    rsi double, macd_line double, macd_signal double, suggestion string,
    previous_suggestion string, alert boolean""",
    is_live="price > 0",
)

_DAILY_BAR_KEY = ["bar_date", "symbol"]


def start_intraday_stream(
    closes_of: Callable[[Warehouse], DataFrame],
    tables: Warehouse,
    ledger: Warehouse,
    trigger: Trigger,
    max_files: int = MAX_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Start a query that computes a signal from each symbol's first row per poll, even if late."""

    def read_latest_closes() -> DataFrame:
        return closes_of(Warehouse(ledger.spark, ledger.data_dir, ledger.out_dir))

    polls = (
        read_quote_board_stream(ledger, max_files)
        .dropna(subset="symbol")
        .groupBy("symbol", "polled_at")
        .agg(min_by("match_price", "row_seq").alias("price"))
    )
    tables.create_if_absent(INTRADAY_SIGNALS.schemas)
    build_writes = partial(signal_polls, read_latest_closes)
    return start_stateful_stream("intraday", polls, tables, build_writes, trigger)


def signal_polls(
    closes: Callable[[], DataFrame], tables: Warehouse, polls: DataFrame, batch_id: int
) -> dict[str, TableWrite]:
    """Build a batch's signal writes, reading a symbol's history only on its first poll of a day."""
    polls = checkpoint(polls.withColumn("bar_date", local_date("polled_at")))
    bar_keys = polls.select(*_DAILY_BAR_KEY).distinct()
    state = None
    writes = {}
    if INDICATOR_STATE_TABLE in tables:
        state = tables.rows_for(INDICATOR_STATE_TABLE, bar_keys, _DAILY_BAR_KEY)
        bar_keys = bar_keys.join(state, _DAILY_BAR_KEY, "left_anti")
    bar_keys = checkpoint(bar_keys)
    if state is None or not bar_keys.isEmpty():
        new_state = checkpoint(get_prior_indicator_state(bar_keys, closes()))
        state = new_state if state is None else state.unionByName(new_state)
        writes[INDICATOR_STATE_TABLE] = upsert(new_state, _DAILY_BAR_KEY)

    signals = with_next_bar(lookup(polls, state, _DAILY_BAR_KEY), col("price"))
    alert = is_true(col("previous_suggestion") != col("suggestion"))
    return writes | INTRADAY_SIGNALS.record(
        tables, signals.withColumn("alert", alert), batch_id
    )
