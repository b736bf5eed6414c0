"""Classify chat messages as market-related and build the assistant's context for them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    format_number,
    format_string,
    length,
    lit,
    lower,
    posexplode,
    replace,
    size,
    sort_array,
    struct,
    upper,
    when,
)

from tickerloom.functions.columns import ColumnOrName, any_of
from tickerloom.functions.formats import price_text
from tickerloom.functions.numbers import zero_if_null
from tickerloom.functions.text import strip, words
from tickerloom.operators.common.keyed import lookup
from tickerloom.operators.common.requests import extract_forms

# A message is market-related if it contains a keyword as a substring or a ticker-like word.
MARKET_KEYWORDS = (
    "cổ phiếu",
    "chứng khoán",
    "vn-index",
    "thị trường",
    "giá",
    "rsi",
    "ma",
    "macd",
)
TICKER_PATTERN = r"\A[A-Z]{3,4}\z"

CONTEXT_INDICATORS = (
    "rsi",
    "ma5",
    "ma20",
    "macd_line",
    "macd_signal",
    "macd_histogram",
)


def chat_messages(requests: DataFrame) -> DataFrame:
    """Return non-empty chat messages with ticker `candidates`, preserving order and duplicates."""
    messages = extract_forms(requests, "chat", "message").filter(col("message") != "")
    lower_message = lower("message")
    match_columns = {
        "candidates": F.filter(
            words(upper("message")), lambda word: word.rlike(TICKER_PATTERN)
        ),
        "has_keyword": any_of(
            lower_message.contains(keyword) for keyword in MARKET_KEYWORDS
        ),
    }
    is_market_related = (size("candidates") > 0) | col("has_keyword")
    return messages.withColumns(match_columns).withColumn(
        "market_related", is_market_related
    )


def mention_contexts(messages: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return one row per mention of a known symbol, with its metrics and formatted `context`."""
    symbol_contexts = summaries.fillna({"trend": "SIDEWAYS"}).withColumn(
        "price_text", price_text("current_price")
    )
    fields = ("price_text", *CONTEXT_INDICATORS, "trend", "suggestion", "reason")
    symbol_contexts = symbol_contexts.select(
        "symbol", *fields, _symbol_context().alias("context")
    )
    mentions = messages.select(
        "request_id", posexplode("candidates").alias("at", "symbol")
    )
    return lookup(mentions, symbol_contexts, "symbol", "inner").select(
        "request_id", (col("at") + 1).alias("position"), "symbol", *fields, "context"
    )


def _symbol_context() -> Column:
    indicators = [
        concat(lit(f"{name} "), coalesce(format_number(name, 2), lit("n/a")))
        for name in CONTEXT_INDICATORS
    ]
    return format_string(
        "%s trades at %s VND (limits %s to %s, volume %s).\n"
        "Indicators: %s.\n"
        "Trend %s. Suggestion %s (%s).",
        "symbol",
        "price_text",
        *map(price_text, ("floor", "ceiling", "vol")),
        concat_ws(", ", *indicators),
        "trend",
        "suggestion",
        "reason",
    )


def message_contexts(
    messages: DataFrame, mentions: DataFrame, overview: DataFrame
) -> DataFrame:
    """Build each message's `context`: the market overview followed by its mentions in order.

    Messages that are not market-related get an empty context. The number of mentions collected
    per message is bounded by the message length.
    """
    line = format_string(
        "- %s: %s VND (%s)", "symbol", price_text("current_price"), "trend"
    )
    heading = format_string(
        "The market has %d stored symbols.", zero_if_null(F.max("symbol_count"))
    )
    overview_text = overview.agg(
        concat_ws("\n", heading, _collect_sorted("rank", line))
    ).scalar()
    mentions_by_message = mentions.groupBy("request_id").agg(
        _collect_sorted("position", col("context")).alias("mentions")
    )
    context = concat_ws("\n\n", overview_text, "mentions")
    return messages.join(mentions_by_message, "request_id", "left").select(
        "request_id",
        "message",
        "market_related",
        zero_if_null(array_size("mentions")).alias("mention_count"),
        when(col("market_related"), context).otherwise("").alias("context"),
    )


def _collect_sorted(order_col: str, text: Column) -> Column:
    """Aggregate `text` values into an array sorted by `order_col`."""
    return sort_array(collect_list(struct(order_col, text.alias("text"))))["text"]


def clean_reply(reply: ColumnOrName) -> Column:
    """Trim whitespace from a reply, then remove Markdown emphasis markers (`*`)."""
    return replace(strip(reply), lit("*"))


def clean_replies(requests: DataFrame) -> DataFrame:
    """Clean each stored reply and count the characters removed."""
    removed_chars = length("reply") - length("clean_reply")
    cleaned = extract_forms(requests, "chat", "reply").withColumn(
        "clean_reply", clean_reply("reply")
    )
    return cleaned.select(
        "request_id", "clean_reply", zero_if_null(removed_chars).alias("removed_chars")
    )
