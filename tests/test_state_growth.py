"""Verify that the indicator stream's write volume scales with batch size, not state size."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.tables import column, collect_rows
from tickerloom.sources.topics import FolderTopic, split_by_offset_range

SYMBOLS = [f"S{i:02d}" for i in range(40)]


def test_splits_messages_into_bounded_batches_in_offset_order(spark):
    messages_df = spark.range(9_000).selectExpr("id AS msg_offset", "'A' AS key")
    batch_offsets = [
        column(batch_df, "msg_offset")
        for batch_df in split_by_offset_range(messages_df, 4_000)
    ]
    assert sum(batch_offsets, []) == list(range(9_000))
    assert len(batch_offsets) == 3 and max(map(len, batch_offsets)) <= 4_000
