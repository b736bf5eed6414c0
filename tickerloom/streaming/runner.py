"""Helpers for reading, starting and stopping the streams that write to a warehouse."""

from __future__ import annotations

import signal
import threading
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name, lit, regexp_extract
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickerloom.operators.market.quotes import normalise_boards
from tickerloom.schemas import TABLES, get_schema_ddl
from tickerloom.sources.files import stream_files, stream_glob
from tickerloom.sources.warehouse import STREAMED_TABLES, Warehouse, TableWrite

Trigger = Mapping[str, object]
ApplyBatch = Callable[[Warehouse, DataFrame], None]

EVERY_MINUTE: Trigger = {"processingTime": "1 minute"}
AVAILABLE_NOW: Trigger = {"availableNow": True}

# Limit the files read per source in each micro-batch, so a backlog is split across batches.
MAX_FILES_PER_TRIGGER = 100

# Default Spark configuration for stateful streams. Values set on the session take precedence.
STATE_SETTINGS = {
    # State never expires, so use RocksDB to keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Spark rejects chained stateful operators because a watermark could drop rows between them.
    # These streams have no watermark, so the check is safe to disable.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
    # With artifact isolation enabled, every stream start launches its own Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_trigger(follow: bool) -> Trigger:
    """Return a one-minute processing-time trigger if `follow` is set, otherwise available-now."""
    return EVERY_MINUTE if follow else AVAILABLE_NOW


def read_table_stream(
    ledger: Warehouse, table_name: str, max_files: int = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Stream a table's landing files, plus any rows inserted or updated by jobs on `ledger`."""
    landing_df = read_landing_stream(ledger, table_name, max_files)
    if table_name not in STREAMED_TABLES:
        return landing_df
    return landing_df.union(read_change_stream(ledger, table_name, max_files))


def read_landing_stream(
    ledger: Warehouse,
    table_name: str,
    max_files: int = MAX_FILES_PER_TRIGGER,
    schema: str | None = None,
) -> DataFrame:
    """Stream rows from a table's landing files only."""
    return stream_files(
        ledger.spark,
        ledger.landed_path(table_name),
        schema or TABLES[table_name],
        max_files,
    )


def read_change_stream(
    ledger: Warehouse,
    table_name: str,
    max_files: int = MAX_FILES_PER_TRIGGER,
    schema: str | None = None,
) -> DataFrame:
    """Stream only the rows that jobs insert or update, reading each commit as it appears."""
    pattern = ledger.added_pattern(table_name)
    return stream_glob(ledger.spark, pattern, schema or TABLES[table_name], max_files)


def read_versioned_stream(
    ledger: Warehouse, table_name: str, max_files: int = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Like `read_table_stream`, but add a `version` column: the commit number, or 0 for landing rows."""
    commit_version = regexp_extract(
        input_file_name(), r".*/commits/(\d+)/tables/", 1
    ).cast("bigint")
    landing_df = read_landing_stream(ledger, table_name, max_files).withColumn(
        "version", lit(0)
    )
    return landing_df.union(
        read_change_stream(ledger, table_name, max_files).withColumn(
            "version", commit_version
        )
    )


def read_quote_board_stream(
    ledger: Warehouse, max_files: int = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Stream quote board rows, normalised from whichever schema the landing files use."""
    landing_schema = get_schema_ddl(ledger.as_delivered("quote_board")[0])
    landing_df = read_landing_stream(ledger, "quote_board", max_files, landing_schema)
    return normalise_boards(
        landing_df, read_change_stream(ledger, "quote_board", max_files)
    )


def start_stream(
    stream_name: str,
    stream_df: DataFrame,
    tables: Warehouse,
    apply_batch: ApplyBatch,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that calls `apply_batch` on each micro-batch, resuming from the last checkpoint.

    The checkpoint is stored in the warehouse to keep stream progress and tables together. The last
    batch is replayed after a crash, so `apply_batch` must be idempotent.
    """
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: apply_batch(tables, batch_df)
    )
    return _start_query(stream_name, writer, tables, trigger)


def start_stateful_stream(
    stream_name: str,
    changes_df: DataFrame,
    tables: Warehouse,
    build_writes: Callable[[Warehouse, DataFrame, int], Mapping[str, TableWrite]],
    trigger: Trigger,
) -> StreamingQuery:
    """Start an update-mode query that commits the result of `build_writes` exactly once per batch.

    Each batch contains the rows whose state changed. Evaluating it updates the state store, so
    `build_writes` must consume the entire batch exactly once.
    """

    def commit_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > get_last_batch_id(tables, stream_name):
            tables.commit(
                build_writes(tables, batch_df, batch_id),
                {stream_name: {"batch": batch_id}},
            )
        else:
            batch_df.write.format("noop").mode("append").save()

    writer = changes_df.writeStream.outputMode("update").foreachBatch(commit_once)
    with _temporary_conf_defaults(tables.spark, STATE_SETTINGS):
        return _start_query(stream_name, writer, tables, trigger)


def get_last_batch_id(tables: Warehouse, stream_name: str) -> int:
    """Return the ID of the last batch committed by a stateful stream, or -1 if there is none."""
    return tables.reports.get(stream_name, {}).get("batch", -1)


def _start_query(
    stream_name: str, writer: DataStreamWriter, tables: Warehouse, trigger: Trigger
) -> StreamingQuery:
    return writer.trigger(**trigger).start(
        checkpointLocation=f"{tables.out_dir}/streams/{stream_name}"
    )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session.

    A query copies the session configuration at startup, so they can be unset once it has started.
    """
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def stop_between_batches(query: StreamingQuery, grace_seconds: float = 60.0) -> None:
    """Stop the query between micro-batches, or when the grace period expires.

    An interrupted batch is replayed on restart.
    """
    deadline = time.monotonic() + grace_seconds
    while query.isActive and time.monotonic() < deadline:
        if query.lastProgress and not query.status["isTriggerActive"]:
            break
        time.sleep(0.02)
    query.stop()


@contextmanager
def stopping_on_signals(spark: SparkSession) -> Iterator[threading.Event]:
    """Handle SIGTERM and SIGINT within the block by stopping active queries between batches.

    If no query is active, stop the session instead. Yield an event that is set on either signal.
    """
    signal_received = threading.Event()

    def stop_streams() -> None:
        active_queries = spark.streams.active
        for query in active_queries:
            stop_between_batches(query)
        if not active_queries:
            spark.stop()

    def handle_signal(signum: int, frame: object) -> None:
        signal_received.set()
        # The main thread is blocked in a JVM call, so shut down from a separate thread.
        threading.Thread(target=stop_streams, daemon=True).start()

    signals = (signal.SIGTERM, signal.SIGINT)
    previous_handlers = {
        signum: signal.signal(signum, handle_signal) for signum in signals
    }
    try:
        yield signal_received
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
