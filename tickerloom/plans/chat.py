"""Assistant chat jobs: ticker extraction, market context, batch inference and reply cleanup."""

from __future__ import annotations

from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from tickerloom.operators.common.keyed import lookup
from tickerloom.operators.market.documents import market_overview
from tickerloom.operators.users import assistant, chat
from tickerloom.plans.state import symbol_summaries
from tickerloom.session import checkpoint
from tickerloom.sources.warehouse import Warehouse, replace, upsert

CONTEXTS_TABLE = "chat_contexts"
ANSWERS_TABLE = "chat_answers"


def ticker_mentions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract ticker candidates from chat messages and flag market-related messages."""
    return chat.chat_messages(
        Warehouse(spark, data_dir, out_dir)["web_requests"]
    ).select(
        "request_id",
        array_join("candidates", ",").alias("candidates"),
        size("candidates").alias("candidate_count"),
        "has_keyword",
        "market_related",
    )


def chat_market_context(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich each mention of a known ticker with its quote, indicators, trend and suggestion.

    Overwrites `chat_contexts` with one context per market-related message: the market overview
    followed by the message's mentions in order.
    """
    tables = Warehouse(spark, data_dir, out_dir)
    mentions, contexts = _build_contexts(tables)
    market_contexts = contexts.filter("market_related").select(
        "request_id", "mention_count", "context"
    )
    tables.commit({CONTEXTS_TABLE: replace(market_contexts)})
    return mentions


def chat_prompts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the full prompt for each chat message, ready for batch inference."""
    _, contexts = _build_contexts(Warehouse(spark, data_dir, out_dir))
    return assistant.build_prompts(contexts)


def answer_chat_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, model: str
) -> DataFrame:
    """Answer chat messages with a language model and upsert cleaned replies into `chat_answers`.

    `model` is the `module:function` path of a factory that must be importable on the executors.
    The factory returns a callable that maps a list of prompts to a list of replies. Only messages
    without a stored reply are sent, so a rerun retries failures without paying for successes again.
    """
    tables = Warehouse(spark, data_dir, out_dir)
    _, contexts = _build_contexts(tables)
    prompts = assistant.build_prompts(contexts)
    if ANSWERS_TABLE in tables:
        answered = tables[ANSWERS_TABLE].filter(col("error").isNull())
        prompts = prompts.join(answered, "request_id", "left_anti")
    prompts = checkpoint(prompts)
    replies = checkpoint(assistant.run_batch_inference(prompts, resolve_name(model)))
    answers = lookup(prompts, replies, "prompt").select(
        "request_id", chat.clean_reply("reply").alias("reply"), "error"
    )
    tables.commit({ANSWERS_TABLE: upsert(answers, "request_id")})
    return tables[ANSWERS_TABLE]


def clean_replies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Trim whitespace and remove emphasis markers from the assistant's stored replies."""
    return chat.clean_replies(Warehouse(spark, data_dir, out_dir)["web_requests"])


def _build_contexts(tables: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Return the per-mention and per-message context DataFrames."""
    messages = chat.chat_messages(tables["web_requests"])
    summaries = checkpoint(symbol_summaries(tables))
    mentions = chat.mention_contexts(messages, summaries)
    return mentions, chat.message_contexts(
        messages, mentions, market_overview(summaries)
    )
