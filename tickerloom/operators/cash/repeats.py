"""Detection of duplicate cash requests sent within a few minutes of each other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    lit,
    nullif,
    pmod,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
)

from tickerloom.functions.columns import ColumnOrName, as_column, is_true
from tickerloom.functions.numbers import div
from tickerloom.operators.common.hot_groups import max_group_size
from tickerloom.operators.common.keyed import lookup
from tickerloom.operators.common.running import running_min, with_running_aggregates
from tickerloom.session import checkpoint

# The deduplication window is five minutes, inclusive at both ends.
WINDOW_MICROS = 5 * 60 * 1_000_000

_MOMENT = ("likeness", "sent_micros")


def flag_stored_duplicates(
    requests: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `repeats_stored`: whether a stored row matches on `keys` in the window up to `sent_at`.

    Timestamps are grouped into buckets one window long. A request is a duplicate if the earliest
    row in its bucket was created at or before `sent_at`, or the latest row in the previous bucket
    is within the window. This takes one lookup per request, however many rows share its keys.
    """
    created_at = col("created_at")
    sent_at = col("sent_at")
    exploded = stored.select(
        *keys, created_at, explode(array(lit(0), lit(1))).alias("ahead")
    )
    is_same_bucket = col("ahead") == 0
    buckets = exploded.groupBy(
        *keys, (_time_bucket(created_at) + col("ahead")).alias("cell")
    ).agg(
        F.min(when(is_same_bucket, created_at)).alias("earliest_here"),
        F.max(when(~is_same_bucket, created_at)).alias("latest_before"),
    )
    age_micros = unix_micros(sent_at) - unix_micros("latest_before")
    is_duplicate = is_true(
        (col("earliest_here") <= sent_at) | (age_micros <= WINDOW_MICROS)
    )
    return lookup(
        requests.withColumn("cell", _time_bucket(sent_at)), buckets, [*keys, "cell"]
    ).select(*requests.columns, is_duplicate.alias("repeats_stored"))


def _time_bucket(timestamp: Column) -> Column:
    micros = unix_micros(timestamp)
    return div(micros - pmod(micros, WINDOW_MICROS), WINDOW_MICROS)


def likeness(*fields: ColumnOrName) -> Column:
    """Build a null-safe deduplication key that matches exactly when all `fields` match."""
    return to_json(array(*[as_column(field).cast("string") for field in fields]))


def flag_duplicates(requests: DataFrame) -> DataFrame:
    """Add `duplicate_of`: the id of the accepted request that this one duplicates, or null.

    Requests are matched on `likeness`, and only accepted ones start a window. Given requests at 0,
    3 and 6 minutes, the third is accepted, so comparing each with its predecessor would be wrong.
    Gaps longer than a window split requests into independent chains. The first request in a chain
    is accepted, then the first one sent more than a window later, and so on. Pointer doubling finds
    them all in O(log n) passes, where n is the length of the longest chain.
    """
    flagged = checkpoint(_with_gap_flags(requests))
    isolated = flagged.filter("alone").withColumn(
        "duplicate_of", lit(None).cast("bigint")
    )
    chained = flagged.filter(~col("alone"))
    nodes = checkpoint(_build_jump_pointers(chained))
    while not nodes.filter(col("accepted") & col("jump").isNotNull()).isEmpty():
        nodes = checkpoint(_double_pointers(nodes))

    # Accepted requests are more than a window apart, so each request falls in exactly one window.
    window_start = col("sent_micros").alias("opened")
    windows = nodes.filter("accepted").select("likeness", window_start, "first_id")
    bucket = _time_bucket(timestamp_micros("opened"))
    windows = windows.withColumn("cell", explode(array(bucket, bucket + 1)))
    resolved = (
        chained.withColumn("cell", _time_bucket(col("sent_at")))
        .join(windows, ["likeness", "cell"])
        .filter((col("sent_micros") - col("opened")).between(0, WINDOW_MICROS))
        .withColumn("duplicate_of", nullif("first_id", "request_id"))
    )
    return isolated.union(resolved.select(isolated.columns)).select(
        *requests.columns, "duplicate_of"
    )


def _build_jump_pointers(chained: DataFrame) -> DataFrame:
    """Link each (key, timestamp) node via `jump` to its chain's first node past the window."""
    nodes = chained.groupBy(*_MOMENT).agg(
        F.min("request_id").alias("first_id"), bool_or("opens_chain").alias("accepted")
    )
    # Add a probe row at the end of each node's window, sorted after any node at that timestamp.
    is_probe = col("looks")
    sent_micros = col("sent_micros")
    events = nodes.withColumn("looks", explode(lit([False, True])))
    events = events.withColumn(
        "place", sent_micros + when(is_probe, WINDOW_MICROS).otherwise(0)
    )
    next_node = running_min(when(~is_probe, struct(sent_micros, "accepted")))
    max_events = 2 * max_group_size(chained, "likeness")
    events = with_running_aggregates(
        events, "likeness", ["place", "looks"], True, max_events, ahead=next_node
    )
    jump = when(~col("ahead.accepted"), col("ahead.sent_micros"))
    return events.filter(is_probe).select(*nodes.columns, jump.alias("jump"))


def _double_pointers(moments: DataFrame) -> DataFrame:
    """Accept the targets of accepted nodes, double each pointer and prune unreferenced nodes."""
    targets = moments.dropna(subset="jump").groupBy(
        "likeness", col("jump").alias("sent_micros")
    )
    reached = targets.agg(bool_or("accepted").alias("reached"))
    next_hops = moments.select(*_MOMENT, "jump").toDF("likeness", "jump", "onward")
    candidates = lookup(moments, reached, _MOMENT).filter(
        col("accepted") | col("reached").isNotNull()
    )
    is_accepted = (col("accepted") | col("reached")).alias("accepted")
    return lookup(candidates, next_hops, ["likeness", "jump"]).select(
        *_MOMENT, "first_id", is_accepted, col("onward").alias("jump")
    )


def _with_gap_flags(requests: DataFrame) -> DataFrame:
    """Flag requests with no match in the preceding window (`opens_chain`) or either (`alone`)."""
    sent_micros = col("sent_micros")
    offset = col("step")
    bucketed = requests.withColumns(
        {"sent_micros": unix_micros("sent_at"), "cell": _time_bucket(col("sent_at"))}
    )
    bucket_stats = (
        bucketed.withColumn("step", explode(lit([-1, 0, 1])))
        .groupBy("likeness", (col("cell") + offset).alias("cell"))
        .agg(
            count_if(offset == 0).alias("here"),
            F.min(when(offset == 0, sent_micros)).alias("earliest_here"),
            F.max(when(offset == 1, sent_micros)).alias("latest_before"),
            F.min(when(offset == -1, sent_micros)).alias("earliest_after"),
        )
        .filter(col("here") > 0)
    )
    has_previous = is_true(sent_micros - col("latest_before") <= WINDOW_MICROS)
    has_next = is_true(col("earliest_after") - sent_micros <= WINDOW_MICROS)
    return lookup(bucketed, bucket_stats, ["likeness", "cell"]).select(
        *requests.columns,
        "sent_micros",
        ((sent_micros == col("earliest_here")) & ~has_previous).alias("opens_chain"),
        ((col("here") == 1) & ~has_previous & ~has_next).alias("alone"),
    )
