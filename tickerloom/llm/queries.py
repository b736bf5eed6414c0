"""Queries that run the operators on full tables and replace large outputs with hash digests.

Each query takes a SparkSession and the directory containing its Parquet tables: `documents`,
`labels`, `benchmark` or `embeddings`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from tickerloom.llm.byte_bpe import ByteBpe, round_trip
from tickerloom.llm.collocations import mine_collocations
from tickerloom.llm.exact_dedup import mark_exact_duplicates, without_white_space
from tickerloom.llm.language_model import score_documents
from tickerloom.llm.lexical_search import Bm25, search_documents
from tickerloom.llm.line_dedup import remove_repeated_chunks
from tickerloom.llm.near_dedup import mark_near_duplicates
from tickerloom.llm.neighbours import nearest_neighbours
from tickerloom.llm.packing import pack_documents
from tickerloom.llm.sketches import SimilarityRule
from tickerloom.llm.substring_dedup import remove_repeated_passages
from tickerloom.llm.token_counts import PieceAutomaton, count_tokens
from tickerloom.llm.tokenizing import ID_BYTES, vocabulary_file
from tickerloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tickerloom.llm.words import SPACE_PATTERN

TOXICITY_THRESHOLD = 0.7
PACKING_TOKENIZER = "byte_bpe_50k.json"


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th `vec_id`, excluding self-matches."""
    vectors = _table(spark, data_dir, "embeddings")
    neighbours = nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 100 == 0), k=10
    )
    return neighbours.withColumnRenamed("distance", "score")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each segment."""
    tokenizer_file = vocabulary_file(PACKING_TOKENIZER, tokenizer_dir)
    segments = pack_documents(
        _read_texts(spark, data_dir), tokenizer_file, sequence_length=1024, end_id=0
    )
    digest = crc32("token_ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", digest, "doc_tokens", "sequence_id", "offset"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word spans that occur earlier in the corpus and hash the remaining text."""
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir), window=20)
    normalized_text = trim(
        regexp_replace(_empty_if_null("text"), f"{SPACE_PATTERN}+", " ")
    )
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with multilingual byte-level BPE and hash both outputs."""
    vocabulary = ByteBpe.from_file(
        vocabulary_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    return round_trip(_read_texts(spark, data_dir), vocabulary).select(
        "doc_id",
        (length("token_ids") / ID_BYTES).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and map each document to the copy to keep."""
    digest = sha2(without_white_space(_empty_if_null("text")), 256).alias("text_sha256")
    marked = mark_exact_duplicates(_read_texts(spark, data_dir))
    return marked.select("doc_id", "keep_id", "group_size", "kept", digest)


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates using an 80% Jaccard similarity threshold on four-word shingles."""
    rule = SimilarityRule(shingle_words=4, percent=80)
    return mark_near_duplicates(_read_texts(spark, data_dir), rule).drop("text")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks of lines that occur earlier in the corpus."""
    return remove_repeated_chunks(_read_texts(spark, data_dir))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count words and greedy WordPiece tokens per document, using a 32,000-token vocabulary."""
    model_file = vocabulary_file("piece_bpe_32k.model", tokenizer_dir)
    automaton = PieceAutomaton.from_sentencepiece(model_file)
    return count_tokens(_read_texts(spark, data_dir), automaton).drop("text")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the classifier on two thirds of the labels, holding out the rest for evaluation."""
    train_labels = _table(spark, data_dir, "labels").filter(~held_out(folds=3))
    return train_toxicity(_read_texts(spark, data_dir), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag scores at or above the threshold."""
    scored = score_toxicity(
        _read_texts(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        held_out(folds=3).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on 80% of the documents."""
    scored = score_documents(_read_texts(spark, data_dir), train_on=~held_out(folds=5))
    count_cols = ["n_tokens", "n_known", "train_tokens"]
    is_held_out = (~col("trained_on")).alias("held_out")
    return scored.select(
        "doc_id", is_held_out, *count_cols, "base_score", "score", "perplexity"
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to five words for each language."""
    docs = _table(spark, data_dir, "documents")
    return mine_collocations(
        docs, max_words=5, min_count=100, absorbed_percent=100, top=2000
    )


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    items = _table(spark, data_dir, "benchmark")
    scoring = Bm25(k1_tenths=8, b_percent=90)
    return search_documents(_read_texts(spark, data_dir), items, k=10, scoring=scoring)


def held_out(folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of `folds` deterministic splits."""
    return crc32(col("doc_id").cast("string")) % folds == 1


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "documents").select("doc_id", "text")


def _empty_if_null(column_name: str) -> Column:
    return coalesce(column_name, lit(""))
