"""History messages: one JSON object with a symbol's quote and its full daily history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    from_json,
    get,
    lead,
    lit,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tickerloom.functions.columns import evaluate_once
from tickerloom.functions.dates import epoch_date, strict_date
from tickerloom.functions.numbers import finite, zero_if_null
from tickerloom.operators.common.keyed import last_per_key
from tickerloom.operators.market.bars import OHLCV

QUOTE_FIELDS = ("current_price", "ceiling", "floor", "vol")
# Message-level columns, repeated on every bar extracted from the message.
HEADER = ("msg_offset", "published_at", *QUOTE_FIELDS)

_QUOTE_SCHEMA = "symbol string, " + ", ".join(f"{name} double" for name in QUOTE_FIELDS)

# Spark also parses INF and +Infinity as numbers. Outside strings, only infinities contain an I.
_INVALID_INFINITY_PATTERN = r'\A(?:[^"I]++|(?<!\+)Infinity|"(?:[^"\\]++|\\.)*+")*+I'
_ESCAPED_QUOTE_PATTERN = r'\\\\|\\"|\\u0022'


def entry_schema(fields: Sequence[str] = OHLCV) -> str:
    """Return the DDL schema of a history entry. Numeric fields not in `fields` are not parsed."""
    return ", ".join(["time string", *[f"{name} double" for name in fields]])


def message_schema(fields: Sequence[str] = OHLCV) -> str:
    """Return the DDL schema of a history message."""
    return f"{_QUOTE_SCHEMA}, historical_data array<struct<{entry_schema(fields)}>>"


def build_messages(bars: DataFrame, quotes: DataFrame) -> DataFrame:
    """Build one message per symbol in `quotes` that has bars, keyed by symbol, oldest bar first.

    `bars` has one row per symbol and day, so message size is bounded by the number of days.
    """
    entry = struct(col("bar_date").cast("string").alias("time"), *OHLCV)
    history = sort_array(collect_list(entry)).alias("historical_data")
    body = struct("symbol", *QUOTE_FIELDS, "historical_data")
    payload = to_json(body, {"ignoreNullFields": "false"})
    # A symbol's rows span all partitions, so partial aggregation would only enlarge the shuffle.
    return (
        bars.repartition("symbol")
        .groupBy("symbol")
        .agg(history)
        .join(quotes, "symbol")
        .select(col("symbol").alias("key"), payload.alias("payload"))
    )


def decode_messages(raw: DataFrame, fields: Sequence[str] = OHLCV) -> DataFrame:
    """Parse raw messages into typed columns, flagging `malformed` ones instead of raising.

    A payload must be exactly one JSON object; bare NaN, Infinity and -Infinity are allowed. A
    non-finite or mistyped field becomes null without affecting the others. Valid payloads are
    parsed once; only failures are reparsed to distinguish invalid JSON from a type mismatch.
    """
    payload = col("payload")
    is_object = _parse_strictly(payload, "symbol string").isNotNull()
    has_inf_token = payload.contains("INF") | payload.contains("+Infinity")
    parsed = when(
        has_inf_token & payload.rlike(_INVALID_INFINITY_PATTERN), None
    ).otherwise(
        coalesce(
            _parse_strictly(payload, message_schema(fields)),
            when(is_object, _parse_leniently(payload, fields)),
        )
    )
    message = col("message")
    return raw.select(
        "msg_offset", "published_at", evaluate_once(parsed).alias("message")
    ).select(
        "msg_offset",
        "published_at",
        message.isNull().alias("malformed"),
        "message.symbol",
        *[finite(message[name]).alias(name) for name in QUOTE_FIELDS],
        "message.historical_data",
    )


def _parse_strictly(payload: Column, schema: str) -> Column:
    """Parse the payload into a struct, or null unless it is one object fully matching `schema`.

    `from_json` stops after the first value and ignores trailing content. To detect such content,
    the payload is wrapped in an array and followed by a sentinel object containing its hash.
    """
    sentinel = xxhash64(payload).cast("string")
    wrapped = concat(
        lit('{"items":['), payload, lit(',{"symbol":"'), sentinel, lit('"}]}')
    )
    options = {"columnNameOfCorruptRecord": "rejected", "allowSingleQuotes": "false"}
    parsed = from_json(
        wrapped, f"items array<struct<{schema}>>, rejected string", options
    )

    def unwrap_payload(envelope: Column) -> Column:
        items = envelope["items"]
        has_sentinel = (array_size(items) == 2) & (get(items, 1)["symbol"] == sentinel)
        return when(envelope["rejected"].isNull() & has_sentinel, get(items, 0))

    return transform(array(parsed), unwrap_payload)[0]


def _parse_leniently(payload: Column, fields: Sequence[str]) -> Column:
    """Parse a JSON object entry by entry, so one invalid entry does not null the whole history.

    Entries are first read as strings. Escaped quotes are replaced so that a string entry
    containing JSON cannot be mistaken for a bar.
    """
    sanitised = regexp_replace(payload, _ESCAPED_QUOTE_PATTERN, "?")
    raw_entries = from_json(sanitised, "historical_data array<string>")[
        "historical_data"
    ]
    options = {"allowSingleQuotes": "false"}
    entries = transform(
        raw_entries, lambda raw: from_json(raw, entry_schema(fields), options)
    )
    return from_json(payload, _QUOTE_SCHEMA).withField("historical_data", entries)


def explode_entries(messages: DataFrame) -> DataFrame:
    """Explode decoded messages into one row per history entry, accepting epoch seconds as dates."""
    header = ("symbol", *QUOTE_FIELDS)
    entry = posexplode("historical_data").alias("at", "bar")
    return messages.select("msg_offset", *header, entry).select(
        "msg_offset",
        (col("at") + 1).alias("position"),
        *header,
        coalesce(strict_date("bar.time"), epoch_date("bar.time")).alias("bar_date"),
        *[finite(f"bar.{name}").alias(name) for name in OHLCV],
    )


def get_valid_messages(raw: DataFrame, fields: Sequence[str] = OHLCV) -> DataFrame:
    """Return decoded messages that have a symbol and at least one entry with a valid date."""
    has_date = exists(
        "historical_data", lambda entry: strict_date(entry["time"]).isNotNull()
    )
    return (
        decode_messages(raw, fields)
        .filter(col("symbol").isNotNull() & has_date)
        .drop("malformed")
    )


def get_latest_messages(raw: DataFrame, fields: Sequence[str] = OHLCV) -> DataFrame:
    """Return each symbol's valid message with the highest offset; null quote fields become 0."""
    latest = last_per_key(get_valid_messages(raw, fields), "symbol", "msg_offset")
    return latest.withColumns({name: zero_if_null(name) for name in QUOTE_FIELDS})


def extract_message_bars(latest: DataFrame, fields: Sequence[str] = OHLCV) -> DataFrame:
    """Extract bars with their `HEADER` columns, keeping the last entry per symbol and day."""
    entries = latest.select(
        "symbol", *HEADER, posexplode("historical_data").alias("at", "bar")
    )
    bars = entries.select(
        "symbol",
        strict_date("bar.time").alias("bar_date"),
        *HEADER,
        "at",
        *[finite(f"bar.{name}").alias(name) for name in fields],
    )
    # Each symbol has one message here, and the indicator windows reuse this sort.
    next_date = lead("bar_date").over(
        Window.partitionBy("symbol").orderBy("bar_date", "at")
    )
    bar_date = col("bar_date")
    flagged = bars.withColumn(
        "kept", bar_date.isNotNull() & ~bar_date.eqNullSafe(next_date)
    )
    return flagged.filter("kept").drop("at", "kept")
