"""Vendor feed jobs: bar files, the price board, snapshots and history messages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from tickerloom.functions.columns import is_true, in_range
from tickerloom.operators.common.keyed import lookup
from tickerloom.operators.market import messages, quotes, snapshots
from tickerloom.operators.market.bars import (
    BAR_KEY,
    OHLCV,
    get_latest_bars,
    compute_feed_quality,
    compare_histories,
)
from tickerloom.operators.market.documents import message_closes
from tickerloom.operators.market.listings import listed_symbols
from tickerloom.plans.defaults import HISTORY_START, resolve_as_of
from tickerloom.plans.inputs import (
    BARS_TABLE,
    read_vendor_bars,
    read_quote_board,
    read_live_quotes,
)
from tickerloom.session import checkpoint, run_concurrently
from tickerloom.sources import files, folders
from tickerloom.sources.topics import Topic, open_topic_or_default
from tickerloom.sources.warehouse import Warehouse, append, replace, upsert

# Maps each append-only table to its reader function and unique key column.
_APPEND_ONLY_FEEDS = {
    "daily_bars": (files.scan_bars, "load_seq"),
    "quote_board": (files.scan_quote_board, "row_seq"),
    "bank_statement": (files.scan_bank_statement, "page_id"),
}


def load_bar_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    file_format: str = "csv",
    symbols: Sequence[str] | None = None,
    start: date | None = HISTORY_START,
    end: date | None = None,
) -> DataFrame:
    """Merge the vendor's bar files in `data_dir` into `bars`, one row per symbol and day.

    The merged bars are visible to every job that reads vendor bars with the same `out_dir`.
    """
    tables = Warehouse(spark, data_dir, out_dir)
    merge_bar_files(tables, file_format, symbols, start, end)
    return tables[BARS_TABLE]


def merge_bar_files(
    tables: Warehouse,
    file_format: str,
    symbols: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> None:
    """Upsert incoming bars that are new or have a higher `load_seq` than the stored bar."""
    raw_bars = files.scan_bars(tables.spark, tables.data_dir, file_format)
    bars = get_latest_bars(raw_bars, symbols, start, end)
    if BARS_TABLE in tables:
        bars = checkpoint(bars)
        stored = tables.rows_for(BARS_TABLE, bars, "bar_date")
        stored = stored.select(*BAR_KEY, col("load_seq").alias("stored_seq"))
        is_stale = is_true(col("load_seq") <= col("stored_seq"))
        bars = (
            bars.join(stored, list(BAR_KEY), "left")
            .filter(~is_stale)
            .drop("stored_seq")
        )
        tables.commit({BARS_TABLE: upsert(bars, ["bar_date", "symbol"])})
    else:
        # As with a landed table, partitioning is deferred until the first update.
        tables.commit({BARS_TABLE: replace(bars)})


def load_vendor_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str,
    path: str,
) -> DataFrame:
    """Ingest vendor files into `table` and return the updated table.

    `listings` (CSV) is overwritten. Rows for `daily_bars` (CSV), `quote_board` (JSON) and
    `bank_statement` (JSON) are appended unless their key already exists.
    """
    tables = Warehouse(spark, data_dir, out_dir)
    if table == "listings":
        write = replace(files.scan_listing(spark, path))
    elif table in _APPEND_ONLY_FEEDS:
        scan, key = _APPEND_ONLY_FEEDS[table]
        write = append(scan(spark, path).join(tables[table], key, "left_anti"))
    else:
        raise ValueError(f"No vendor delivers {table!r}.")
    tables.commit({table: write})
    return tables[table]


def check_bar_feed_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report data quality issues in the vendor's bars that affect each symbol's indicators."""
    return compute_feed_quality(read_vendor_bars(Warehouse(spark, data_dir, out_dir)))


def publish_market_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    watch_list: Sequence[str] | None = None,
    start: date = HISTORY_START,
    end: date | None = None,
    history_topic: str | None = None,
    snapshot_topic: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Publish one history message per watched symbol, and a snapshot of their live prices.

    `watch_list` defaults to all listed tickers. Returns this run's messages as read back from
    the topic, one row per bar.
    """
    tables = Warehouse(spark, data_dir, out_dir)
    history_sink = open_topic_or_default(history_topic, tables.out_dir, "history")
    is_new = publish_history_messages(
        tables,
        history_sink,
        resolve_as_of(as_of),
        watch_list,
        start,
        end,
        snapshot_topic,
    )
    entries = messages.explode_entries(
        messages.decode_messages(history_sink.read(spark).filter(is_new))
    )
    return entries.select(*BAR_KEY, "position", *OHLCV, *messages.QUOTE_FIELDS)


def publish_history_messages(
    tables: Warehouse,
    history_sink: Topic,
    as_of: datetime,
    watch_list: Sequence[str] | None = None,
    start: date = HISTORY_START,
    end: date | None = None,
    snapshot_topic: str | None = None,
) -> Column:
    """Publish history and snapshot messages; return a filter for the new history messages."""
    if watch_list is None:
        symbols = listed_symbols(tables["listings"])
    else:
        symbols = tables.spark.createDataFrame(sorted(set(watch_list)), "string").toDF(
            "symbol"
        )
    symbol_quotes = checkpoint(quotes.attach_quotes(symbols, read_live_quotes(tables)))
    bars = get_latest_bars(read_vendor_bars(tables), watch_list, start, end)
    snapshot_sink = open_topic_or_default(snapshot_topic, tables.out_dir, "snapshots")
    is_new, _ = run_concurrently(
        tables.spark,
        lambda: history_sink.publish(
            messages.build_messages(bars, symbol_quotes), as_of
        ),
        lambda: snapshot_sink.publish(
            snapshots.build_snapshot_messages(symbol_quotes, as_of), as_of
        ),
    )
    return is_new


def decode_history_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode raw history messages into typed quote fields and flag malformed messages."""
    raw = Warehouse(spark, data_dir, out_dir)["history_messages"]
    decoded = messages.decode_messages(raw, fields=())
    entry_count = array_size("historical_data").alias("entry_count")
    return decoded.select(
        "msg_offset", "malformed", "symbol", *messages.QUOTE_FIELDS, entry_count
    )


def explode_history_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explode history messages into bars with normalised dates, without deduplicating."""
    decoded = messages.decode_messages(
        Warehouse(spark, data_dir, out_dir)["history_messages"]
    )
    return messages.explode_entries(decoded).drop("ceiling", "floor", "vol")


def get_latest_history_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the bars in each symbol's latest message, which the stored state is built from."""
    latest = messages.get_latest_messages(
        Warehouse(spark, data_dir, out_dir)["history_messages"]
    )
    return messages.extract_message_bars(latest).select(*BAR_KEY, "msg_offset", *OHLCV)


def find_stale_histories(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: date = HISTORY_START,
) -> DataFrame:
    """Find symbols to republish because their latest message differs from the vendor's bars."""
    tables = Warehouse(spark, data_dir, out_dir)
    published = message_closes(tables["history_messages"]).filter(
        in_range("bar_date", start)
    )
    return compare_histories(
        published, get_latest_bars(read_vendor_bars(tables), start=start)
    )


def export_live_price_board(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the market page's price board as JSON and return the records read back."""
    tables = Warehouse(spark, data_dir, out_dir)
    board = quotes.price_board(
        read_live_quotes(tables), listed_symbols(tables["listings"])
    )
    return files.write_files(board, tables.new_folder("price_board"), "json")


def listing_quotes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each listed ticker with its reference price, latest match and a preview flag."""
    tables = Warehouse(spark, data_dir, out_dir)
    return quotes.listing_quotes(tables["listings"], read_live_quotes(tables))


def price_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    watch_list: Sequence[str] | None = None,
) -> DataFrame:
    """Append one snapshot of all listed symbols per board poll to a CSV log, and return the log.

    Polls that are already logged are skipped. If `watch_list` is given, the result is pivoted to
    one row per poll and one column per watched symbol.
    """
    tables = Warehouse(spark, data_dir, out_dir)
    log_dir = f"{tables.out_dir}/logs/poll_snapshots"
    board = read_quote_board(tables)
    if folders.exists(spark, log_dir):
        existing_log = files.read_files(
            spark, log_dir, snapshots.SNAPSHOT_SCHEMA, "csv"
        )
        board = lookup(
            board, existing_log.select("polled_at").distinct(), "polled_at", "left_anti"
        )
    new_snapshots = snapshots.poll_snapshots(board, listed_symbols(tables["listings"]))
    log = files.write_files(new_snapshots, log_dir, "csv")
    return log if watch_list is None else snapshots.pivot_snapshots(log, watch_list)


def compute_snapshot_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the listed symbols and stored assets that have a price in each board poll."""
    tables = Warehouse(spark, data_dir, out_dir)
    board = read_quote_board(tables)
    return snapshots.snapshot_coverage(
        board, listed_symbols(tables["listings"]), tables["assets"]
    )
