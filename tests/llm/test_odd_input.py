"""Tests for text operators and stages on nulls, duplicates, column conflicts and empty tables."""

from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, create_map, lit

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.tables import collect_rows
from tickerloom.llm import byte_bpe
from tickerloom.llm.exact_dedup import mark_exact_duplicates
from tickerloom.llm.fingerprints import compute_digests, fingerprint_documents
from tickerloom.llm.language_model import score_documents
from tickerloom.llm.line_dedup import remove_repeated_chunks
from tickerloom.llm.near_dedup import mark_near_duplicates
from tickerloom.llm.substring_dedup import remove_repeated_passages
from tickerloom.llm.token_counts import PieceAutomaton, count_tokens
from tickerloom.llm.toxicity import ToxicityModel, score_toxicity

TEXT = "\n".join(" ".join(f"word{line}{pos}" for pos in range(30)) for line in range(2))
DISSIMILAR_TEXTS = [text for text in EDGE_CASE_TEXTS if text != "Two  words"]
ROWS = [(None, TEXT), (100, TEXT), (100, TEXT), *enumerate(DISSIMILAR_TEXTS)]

# The operators' internal and output column names, plus some names that require quoting.
CONFLICTING_COLUMNS = [
    *"row block hash content order version spans first payload notes group trained_on".split(),
    *"Kept keep_id n_words n_lines n_tokens token_ids toxicity component_id score start".split(),
    *["passed_3", "bytes_before", "a.b", "x y"],
]


@cache
def byte_vocabulary():
    return byte_bpe.ByteBpe({bytes([byte]): byte for byte in range(256)})


# Each entry is (operator, output column, expected values for the copies of TEXT). The value for
# the row with a null ID comes first, followed by those for the two identical rows.
OPERATORS = {
    "exact_dedup": (mark_exact_duplicates, "kept", [False, False, True]),
    "near_dedup": (mark_near_duplicates, "kept", [False, False, True]),
    "line_dedup": (remove_repeated_chunks, "text", ["", TEXT, TEXT]),
    "substring_dedup": (remove_repeated_passages, "text", ["", "", TEXT]),
    "byte_bpe": (
        lambda df: byte_bpe.round_trip(df, byte_vocabulary()),
        "decoded",
        [TEXT.encode()] * 3,
    ),
    "token_counts": (
        lambda df: count_tokens(df, PieceAutomaton([], [])),
        "n_tokens",
        [60] * 3,
    ),
    "toxicity": (
        lambda df: score_toxicity(
            df, ToxicityModel(pa.array(["bad"]), np.ones(1), 0.0)
        ),
        "toxicity",
        [0.5] * 3,
    ),
    "language_model": (
        lambda df: score_documents(df, col("doc_id") > 2, iterations=1),
        "n_known",
        [61] * 3,
    ),
    "fingerprints": (
        fingerprint_documents,
        "fingerprint",
        compute_digests(pa.array([TEXT] * 3)).tolist(),
    ),
}


@pytest.fixture
def odd_docs(spark):
    extra_cols = {"lang": lit(None).cast("string"), "n_chars": lit(None).cast("long")}
    extra_cols |= {"tags": create_map(lit("k"), array(lit(1))), "nothing": lit(None)}
    conflicting_cols = [lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return documents(spark, ROWS).withColumns(extra_cols).select("*", *conflicting_cols)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_cases(odd_docs, name):
    operator, column, expected = OPERATORS[name]
    result_df = operator(odd_docs)
    rows = collect_rows(result_df)
    assert len(rows) == len(ROWS)
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )

    duplicates = [row for row in rows if row["doc_id"] in (None, 100)]
    duplicates.sort(key=lambda row: (row["doc_id"] or 0, row[column]))
    assert [row[column] for row in duplicates] == expected
    for passthrough_col in (
        {"row", "hash", "spans", "passed_3", "a.b"} if "text" in rows[0] else ()
    ):
        assert {row[passthrough_col] for row in rows} == {passthrough_col}

    empty_df = operator(odd_docs.limit(0))
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes


@pytest.mark.parametrize(
    ("name", "copies_left"),
    [("toxicity", 3), ("line_dedup", 2), ("near_dedup", 1), ("substring_dedup", 1)],
)
def test_filtering_stage_handles_edge_cases(
    spark, odd_docs, sample_dir, name, copies_left
):
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, odd_docs, sample_dir)
    assert result_df.dtypes == odd_docs.dtypes
    rows = collect_rows(result_df)
    assert [row["text"] for row in rows].count(TEXT) == copies_left
    assert len(rows) == len(ROWS) - 3 + copies_left
    assert all(row[column] == column for row in rows for column in CONFLICTING_COLUMNS)
    assert stage(spark, odd_docs.limit(0), sample_dir).collect() == []


def test_packing_stage_handles_edge_cases(spark, odd_docs, sample_dir):
    first_pieces = collect_rows(
        corpus_pipeline.pack(spark, odd_docs, sample_dir).filter("start = 0")
    )
    assert sorted(str(row["doc_id"]) for row in first_pieces) == sorted(
        str(row[0]) for row in ROWS
    )
    assert [row["doc_tokens"] for row in first_pieces].count(1) == 2
    assert corpus_pipeline.pack(spark, odd_docs.limit(0), sample_dir).collect() == []
