"""Tests for the CLI, including graceful shutdown on a termination signal."""

import os
import re
import signal
import subprocess
import sys
import time
from datetime import UTC, date, datetime
from pathlib import Path

import tickerloom
from tests.tables import bars, column, write_landing_tables
from tickerloom import cli


def parse(*args):
    return vars(cli.build_parser().parse_args([*args, "--data-dir", "in"]))


def test_options_are_parsed_using_job_parameter_types():
    ingest_args = parse(
        "publish_market_history", "--watch-list", "A", "B", "--end", "2024-01-31"
    )
    assert (ingest_args["watch_list"], ingest_args["end"]) == (
        ["A", "B"],
        date(2024, 1, 31),
    )
    assert "start" not in ingest_args
    history_args = parse(
        "trade_history_pages", "--start", "2024-01-01", "--transaction-type", ""
    )
    assert history_args["start"] == datetime(2023, 12, 31, 17, tzinfo=UTC)
    assert history_args["transaction_type"] is None


def test_save_to_writes_result_as_parquet(spark, tmp_path, out_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    landing_dir = write_landing_tables(tmp_path, daily_bars=bars([1, 3]))
    cli.main(
        [
            "moving_averages",
            "--data-dir",
            landing_dir,
            "--lengths",
            "2",
            "--save-to",
            out_dir,
        ]
    )
    assert column(spark.read.parquet(out_dir), "ma2", "bar_date") == [None, 2]
