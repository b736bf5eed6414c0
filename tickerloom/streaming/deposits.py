"""Streaming reconciliation of deposit claims and bank statement pages, arriving in either order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, col
from pyspark.sql.streaming import StreamingQuery

from tickerloom.operators.cash.statement import (
    LINE_KEY,
    claim_fields,
    has_code,
    match_status,
    extract_payments,
    parse_statement_lines,
)
from tickerloom.operators.common.keyed import lookup
from tickerloom.operators.common.requests import filter_by_action
from tickerloom.schemas import MONEY_TYPE
from tickerloom.session import checkpoint
from tickerloom.sources.warehouse import Warehouse, TableWrite
from tickerloom.streaming.change_logs import ChangeLog
from tickerloom.streaming.runner import (
    MAX_FILES_PER_TRIGGER,
    Trigger,
    start_stateful_stream,
    read_table_stream,
)

PAYMENTS = ChangeLog(
    "first_payments",
    ["code"],
    f"code string, page_id bigint, position int, paid {MONEY_TYPE}",
)
MATCHES = ChangeLog(
    "claim_matches",
    ["code", "request_id"],
    f"request_id bigint, claimed {MONEY_TYPE}, status string, {PAYMENTS.columns}",
)

_CLAIM_COLUMNS = ("request_id", "code", "claimed")
_PAYMENT_COLUMNS = ("code", *LINE_KEY, "paid")


def start_match_stream(
    tables: Warehouse,
    ledger: Warehouse,
    trigger: Trigger,
    max_files: int = MAX_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Start a query that maintains the match status of every claim that has a code.

    A stream-stream join would need a watermark and could not revise a match when an earlier page
    arrives late. Instead, the claims and the first payment per code are stored as change logs.
    """
    requests = filter_by_action(
        read_table_stream(ledger, "web_requests", max_files), "verify_deposit"
    )
    claims = requests.select("request_id", *claim_fields()).filter(has_code())
    payments = extract_payments(
        parse_statement_lines(read_table_stream(ledger, "bank_statement", max_files))
    )
    tables.create_if_absent(PAYMENTS.schemas | MATCHES.schemas)
    events = claims.unionByName(payments, allowMissingColumns=True)
    return start_stateful_stream("matches", events, tables, match_arrivals, trigger)


def match_arrivals(
    tables: Warehouse, arrivals: DataFrame, batch_id: int
) -> dict[str, TableWrite]:
    """Build writes that match new claims and rematch those whose code has a new first payment."""
    arrivals = checkpoint(arrivals)
    is_claim = col("request_id").isNotNull()
    payments = arrivals.filter(~is_claim).select(*_PAYMENT_COLUMNS)
    payment_updates = PAYMENTS.outranking(tables, payments, *map(bitwise_not, LINE_KEY))
    first_payments = PAYMENTS.updated(
        tables, payment_updates, among=arrivals.filter(is_claim).select("code")
    )

    claims = arrivals.filter(is_claim).select(*_CLAIM_COLUMNS).distinct()
    existing_claims = tables.rows_for(MATCHES.name, claims, MATCHES.key)
    affected_claims = MATCHES.current(tables, payment_updates.select("code")).select(
        *_CLAIM_COLUMNS
    )
    claims = claims.join(existing_claims, "request_id", "left_anti").unionByName(
        affected_claims
    )
    matches = lookup(claims, first_payments, "code").withColumn(
        "status", match_status("waiting")
    )
    return PAYMENTS.record(tables, payment_updates, batch_id) | MATCHES.record(
        tables, matches, batch_id
    )
