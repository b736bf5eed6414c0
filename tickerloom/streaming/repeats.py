"""Streaming deduplication of cash requests.

Spark's state store holds the requests for each deduplication key (`likeness`). A late request is
inserted in event-time order and may change later results, so state never expires. Only new or
changed results are written. A key with too many requests for one state entry is a hot key, flagged
as `crowded`: its state is dropped, and it is then deduplicated across tasks from the change log.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, nullif, timestamp_micros, unix_micros, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickerloom.operators.cash.repeats import WINDOW_MICROS, flag_duplicates, likeness
from tickerloom.operators.common.hot_groups import MAX_GROUP_ROWS_CONF
from tickerloom.operators.common.keyed import lookup
from tickerloom.operators.common.requests import filter_by_action
from tickerloom.operators.common.shipping import pickle_by_value
from tickerloom.schemas import CASH_TYPES
from tickerloom.session import checkpoint
from tickerloom.sources.warehouse import Warehouse, TableWrite
from tickerloom.streaming.change_logs import ChangeLog
from tickerloom.streaming.runner import (
    MAX_FILES_PER_TRIGGER,
    Trigger,
    start_stateful_stream,
    read_table_stream,
)

# Maximum number of requests per state entry. Each request takes 24 bytes.
MAX_REQUESTS_IN_STATE = 4096

DEDUP_RESULTS = ChangeLog(
    "request_verdicts",
    ["user_id", "request_id", "likeness"],
    "user_id bigint, request_id bigint, likeness string, sent_at timestamp, duplicate_of bigint",
)
_DEDUP_OUTPUT_SCHEMA = (
    "user_id bigint, likeness string, sent bigint, request_id bigint, accepted_id bigint, "
    "crowded boolean"
)


def start_repeat_guard(
    tables: Warehouse,
    ledger: Warehouse,
    trigger: Trigger,
    max_files: int = MAX_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Start a query that maintains a deduplication result per deposit and withdrawal request."""
    pickle_by_value(_deduplicate_with_state)
    limit = int(
        tables.spark.conf.get(MAX_GROUP_ROWS_CONF, None) or MAX_REQUESTS_IN_STATE
    )
    payment_method = when(col("action") == "deposit", col("cash.payment_method"))
    dedup_key = likeness("user_id", "action", "cash.amount", payment_method).alias(
        "likeness"
    )
    results = (
        filter_by_action(
            read_table_stream(ledger, "web_requests", max_files), CASH_TYPES
        )
        .where(col("user_id").isNotNull() & col("cash.amount").isNotNull())
        .select(
            "user_id", dedup_key, unix_micros("sent_at").alias("sent"), "request_id"
        )
        .groupBy("user_id", "likeness")
        .applyInPandasWithState(
            partial(_deduplicate_with_state, limit),
            _DEDUP_OUTPUT_SCHEMA,
            "crowded boolean, verdicts binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    tables.create_if_absent(DEDUP_RESULTS.schemas)
    return start_stateful_stream(
        "repeat_guard", results, tables, record_verdicts, trigger
    )


def record_verdicts(
    tables: Warehouse, judged: DataFrame, batch_id: int
) -> dict[str, TableWrite]:
    """Build the write for a batch's results, deduplicating hot keys against the change log."""
    sent_at = timestamp_micros("sent").alias("sent_at")
    duplicate_of = nullif("accepted_id", "request_id").alias("duplicate_of")
    judged = checkpoint(
        judged.select(*DEDUP_RESULTS.key, sent_at, duplicate_of, "crowded")
    )
    results = judged.where(~col("crowded")).drop("crowded")
    hot_key_requests = judged.where("crowded").drop("crowded", "duplicate_of")
    if not hot_key_requests.isEmpty():
        results = results.unionByName(_deduplicate_from_log(tables, hot_key_requests))
    return DEDUP_RESULTS.record(tables, results, batch_id)


def _deduplicate_with_state(
    limit: int,
    key: tuple[int, str],
    arrivals: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Yield one key's new or changed results. Accepted requests have `accepted_id == request_id`."""
    is_hot_key, state_bytes = state.getOption or (False, b"")
    previous_results = set(
        map(tuple, np.frombuffer(state_bytes, "<i8").reshape(-1, 3).tolist())
    )
    seen_requests, new_requests = {result[:2] for result in previous_results}, set()

    def to_dataframe(results: list[tuple[int, int, int]]) -> pd.DataFrame:
        columns = dict(zip(("sent", "request_id", "accepted_id"), zip(*results)))
        return pd.DataFrame(
            {"user_id": key[0], "likeness": key[1], **columns, "crowded": is_hot_key}
        )

    for pdf in arrivals:
        new_requests |= (
            set(zip(pdf["sent"].tolist(), pdf["request_id"].tolist())) - seen_requests
        )
        is_hot_key = is_hot_key or len(seen_requests) + len(new_requests) > limit
        if is_hot_key and new_requests:
            yield to_dataframe(
                [
                    (sent_micros, request_id, request_id)
                    for sent_micros, request_id in new_requests
                ]
            )
            new_requests = set()
    if is_hot_key:
        state.update((True, b""))
    elif new_requests:
        updated_results, last_accepted = [], None
        for sent_micros, request_id in sorted(seen_requests | new_requests):
            if last_accepted is None or sent_micros - last_accepted[0] > WINDOW_MICROS:
                last_accepted = sent_micros, request_id
            updated_results.append((sent_micros, request_id, last_accepted[1]))
        state.update((False, np.array(updated_results, "<i8").tobytes()))
        yield to_dataframe(
            [result for result in updated_results if result not in previous_results]
        )


def _deduplicate_from_log(tables: Warehouse, new_requests: DataFrame) -> DataFrame:
    """Return results for `new_requests` and for any logged requests whose result they change.

    Deduplication resumes from the last accepted request whose window covers the earliest new
    request. Older results are unaffected.
    """
    stored = DEDUP_RESULTS.current(tables, new_requests.select("user_id", "likeness"))
    earliest = new_requests.groupBy("likeness").agg(F.min("sent_at").alias("earliest"))
    age_micros = unix_micros("earliest") - unix_micros("sent_at")
    is_accepted_in_window = col("duplicate_of").isNull() & (age_micros <= WINDOW_MICROS)
    to_reprocess = lookup(stored, earliest, "likeness", "inner").where(
        (age_micros <= 0) | is_accepted_in_window
    )
    to_reprocess = checkpoint(
        to_reprocess.select(*new_requests.columns, "duplicate_of")
    )
    requests = new_requests.unionByName(to_reprocess.drop("duplicate_of")).distinct()
    return flag_duplicates(checkpoint(requests)).subtract(to_reprocess)
