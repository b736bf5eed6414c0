"""Corpus pipeline: filter raw documents, run three deduplication stages, pack training sequences.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` holds the `documents` and `labels`
tables. All but the last return the columns of `docs`. Null texts, null ids, duplicate rows and
empty tables are handled as documented by each stage's operator; other columns pass through. No
stage truncates or drops a text because of its length.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length

from tickerloom.llm.columns import (
    alias_passthrough_columns,
    restore_column_names,
    text_column,
)
from tickerloom.llm.line_dedup import remove_repeated_chunks
from tickerloom.llm.near_dedup import mark_near_duplicates
from tickerloom.llm.packing import pack_documents
from tickerloom.llm.queries import PACKING_TOKENIZER, TOXICITY_THRESHOLD, toxicity_model
from tickerloom.llm.sketches import SimilarityRule
from tickerloom.llm.substring_dedup import remove_repeated_passages
from tickerloom.llm.tokenizing import vocabulary_file
from tickerloom.llm.toxicity import score_toxicity
from tickerloom.llm.words import WORD_PATTERN
from tickerloom.session import new_scratch_path
from tickerloom.sources import folders


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents."""
    scored_df = score_toxicity(
        alias_passthrough_columns(docs), toxicity_model(spark, sf_dir)
    )
    return restore_column_names(
        scored_df.filter(col("toxicity") < TOXICITY_THRESHOLD), docs
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first occurrence of each chunk of lines."""
    return _apply_text_removal(docs, remove_repeated_chunks)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    marked_df = mark_near_duplicates(
        alias_passthrough_columns(docs), SimilarityRule(shingle_words=5, percent=80)
    )
    return restore_column_names(marked_df.filter("kept"), docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage of 50 words or more."""
    return _apply_text_removal(docs, lambda df: remove_repeated_passages(df, window=50))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their token ids as segments of 1,024-token sequences."""
    return pack_documents(
        docs, vocabulary_file(PACKING_TOKENIZER), sequence_length=1024
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`. Each writes a new Parquet directory, which the next reads.

    Output goes to `out_dir`, which defaults to a new path in the shared checkpoint directory. Each
    output is published under its stage's name once complete, so a rerun with the same `out_dir`
    skips completed stages.
    """
    out_dir = out_dir or new_scratch_path(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        if not folders.exists(spark, f"{out_dir}/{name}"):
            staging_path = f"{out_dir}/drafts/{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(staging_path)
            folders.publish(spark, staging_path, f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs


def _apply_text_removal(
    docs: DataFrame, remove_text: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `remove_text`, drop documents that lost all their words, and recompute `n_chars`."""
    cleaned_df = remove_text(
        alias_passthrough_columns(docs, bytes_before=octet_length(text_column()))
    )
    was_modified = ~octet_length("text").eqNullSafe(col("bytes_before"))
    result_df = restore_column_names(
        cleaned_df.filter(~was_modified | col("text").rlike(WORD_PATTERN)), docs
    )
    if "n_chars" not in docs.columns:
        return result_df
    return result_df.withColumn("n_chars", length("text").cast("long"))
