"""Exact deduplication using a Golomb-coded fingerprint exchange and byte-level verification."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    regexp_replace,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickerloom.llm.columns import (
    alias_passthrough_columns,
    doc_id_sort_key,
    restore_column_names,
)
from tickerloom.llm.exchange import Exchange, answered
from tickerloom.llm.pinned import BLOCK_BYTES, Block, PinnedCorpus
from tickerloom.llm.words import SPACE_PATTERN
from tickerloom.operators.common.keyed import lookup
from tickerloom.session import checkpoint

# About 0.1% of unique texts are false positives and get shuffled unnecessarily.
_SPARE_BITS = 10


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return regexp_replace(text, f"{SPACE_PATTERN}+", "")


def mark_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_white_space,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group documents by normalised text and add `keep_id`, `group_size` and `kept` columns.

    Each group keeps the row with the most code points in its original text, breaking ties by
    smallest `doc_id`. Blocks exchange compressed fingerprints to find candidate duplicates. Only
    those texts are shuffled and compared byte by byte. Large groups are partially aggregated in
    each task before that shuffle.

    Null text is treated as empty, and a null `doc_id` sorts last. Identical rows each count towards
    `group_size`, but only one of them can be `kept`. Long texts are compared in full. Empty input
    produces empty output.
    """
    text = coalesce("text", lit(""))
    hashed_df = alias_passthrough_columns(docs).withColumn(
        "hash", xxhash64(normalise(text))
    )
    corpus = PinnedCorpus(hashed_df, block_bytes)
    exchange = Exchange.sized(corpus.row_count, corpus.block_count, _SPARE_BITS)

    messages = corpus.scan(
        partial(_build_hash_requests, exchange), exchange.message_schema
    )
    bitmaps = checkpoint(answered(exchange, messages))
    schema = StructType(list(corpus.schema)).add("row", "long")
    unique_df = corpus.deliver(
        bitmaps, partial(_filter_by_candidate_flag, exchange, False), schema
    )
    candidates_df = checkpoint(
        corpus.deliver(
            bitmaps, partial(_filter_by_candidate_flag, exchange, True), schema
        )
    )

    candidates_df = candidates_df.withColumn("content", normalise(text).cast("binary"))
    sort_key = struct(-length(text), doc_id_sort_key(), "row", "doc_id")
    groups_df = candidates_df.groupBy("hash", "content").agg(
        F.min(sort_key).alias("keeper"), count("*").alias("group_size")
    )
    verified_df = lookup(candidates_df, groups_df, ["hash", "content"]).withColumns(
        {"keep_id": col("keeper.doc_id"), "kept": col("row") == col("keeper.row")}
    )
    unique_df = unique_df.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long"), "kept": lit(True)}
    )
    marked_df = unique_df.unionByName(verified_df.select(*unique_df.columns))
    return restore_column_names(marked_df, docs, "keep_id", "group_size", "kept")


def _build_hash_requests(exchange: Exchange, block: Block) -> pa.RecordBatch:
    return exchange.ask(block.number, block.docs["hash"].to_numpy())


def _filter_by_candidate_flag(
    exchange: Exchange, suspects: bool, block: Block, bitmaps: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the block's candidate duplicates if `suspects` is true, otherwise its other rows."""
    is_candidate = exchange.repeated(block.docs["hash"].to_numpy(), bitmaps)
    numbered_docs = block.docs.append_column("row", pa.array(block.row_numbers()))
    return numbered_docs.filter(is_candidate == suspects)
