"""Verify that streaming output is unaffected by batching, restarts, replays and failures."""

import os
import random
from pathlib import Path

import pytest
from tests.tables import (
    column,
    write_landing_tables,
    message,
    minutes_after_start,
    read,
    collect_rows,
)
from tickerloom.plans import streams
from tickerloom.sources.topics import FolderTopic
from tickerloom.sources.warehouse import Warehouse, append


def test_new_file_with_old_modification_time_is_processed(spark, tmp_path, out_dir):
    landing_dir = write_landing_tables(tmp_path, trades=[{"trade_id": 1}])
    streams.stream_positions(spark, landing_dir, out_dir)
    write_landing_tables(tmp_path, trades=[{"trade_id": 2}])
    os.utime(tmp_path / "trades.parquet" / "part-1.parquet", (1e9, 1e9))
    assert column(
        streams.stream_positions(spark, landing_dir, out_dir), "trade_count"
    ) == [2]


def test_late_request_updates_subsequent_duplicate_flags(spark, tmp_path, out_dir):
    def run_duplicate_guard(*sent_minutes):
        payload = {"action": "withdraw", "cash": {"amount": 5}}
        requests = [
            {"request_id": minute, "sent_at": minutes_after_start(minute), **payload}
            for minute in sent_minutes
        ]
        result_df = streams.stream_duplicate_guard(
            spark, write_landing_tables(tmp_path, web_requests=requests), out_dir
        )
        return column(result_df, "duplicate_of")

    assert run_duplicate_guard(3, 6, 9) == [None, 3, None]
    assert run_duplicate_guard(0) == [None, 0, None, 6]


@pytest.fixture
def topic(tmp_path):
    """Create a topic backed by three files with one message each."""
    for offset, symbol in enumerate("ABC"):
        write_landing_tables(
            tmp_path, history_messages=[message([1], symbol, msg_offset=offset)]
        )
    return FolderTopic(f"{tmp_path}/history_messages.parquet")


def test_stream_reads_only_committed_upstream_changes_after_writer_crash(
    spark, tmp_path, out_dir, monkeypatch
):
    landing_dir = write_landing_tables(tmp_path, trades=[{}])
    ledger_dir = f"{tmp_path}/ledger"

    def run_and_get_trade_counts():
        positions_df = streams.stream_positions(
            spark, landing_dir, out_dir, ledger_dir=ledger_dir
        )
        return column(positions_df, "trade_count")

    assert run_and_get_trade_counts() == [1]
    ledger = Warehouse(spark, landing_dir, ledger_dir)
    changes = {"trades": append(ledger["trades"].replace(1, 2, "trade_id"))}
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Warehouse, "_publish")
        ledger.commit(changes)
    assert run_and_get_trade_counts() == [1]
    ledger.commit(changes)
    assert run_and_get_trade_counts() == [2]
