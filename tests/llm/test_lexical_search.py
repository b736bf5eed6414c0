"""Tests that pipelined lexical search matches brute-force scoring of all query-document pairs."""

import random

import pytest
from pyspark.sql.functions import lit

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, assign_doc_ids
from tickerloom.llm import lexical_search
from tickerloom.llm.lexical_search import search_documents


def skewed_text(rng, num_words):
    return " ".join(
        f"W{int(2000 ** rng.random())}{rng.choice(' ,_-')}" for _ in range(num_words)
    )


def search(spark, texts, items, **options):
    items_df = documents(spark, items).withColumnRenamed("doc_id", "item_id")
    conflicting_cols = {
        name: lit(name) for name in ("score", "rank", "shard", "term", "bundle")
    }
    docs_df = documents(spark, texts).withColumns(
        conflicting_cols | {"item_id": lit(7)}
    )
    matches_df = search_documents(
        docs_df, items_df.withColumns(conflicting_cols), **options
    )
    return sorted(map(tuple, matches_df.collect()))


@pytest.mark.parametrize(
    "options",
    [{}, {"stages": 1}, {"stages": 3, "bundle_items": 4, "block_bytes": 8192}],
    ids=["defaults", "one_stage", "many_bundles_and_shards"],
)
def test_results_match_brute_force(spark, options):
    rng = random.Random(5)
    texts = [skewed_text(rng, rng.randrange(60)) for _ in range(900)]
    texts = assign_doc_ids(texts + 30 * texts[:1] + EDGE_CASE_TEXTS)
    items = [skewed_text(rng, rng.randrange(1, 12)) for _ in range(20)]
    items = dict(
        enumerate([*items, *EDGE_CASE_TEXTS, next(iter(texts.values())), "unheard of"])
    )
    assert search(spark, texts, items, **options) == brute_force.best_matches(
        texts, items, 10
    )


def test_saturated_filter_and_small_shards_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "_FILTER_BITS", 64)
    monkeypatch.setattr(lexical_search, "SHARD_DOCS", 16)
    rng = random.Random(6)
    texts = assign_doc_ids([skewed_text(rng, 30) for _ in range(200)])
    items = dict(enumerate(skewed_text(rng, 40) for _ in range(9)))
    assert search(spark, texts, items, k=3) == brute_force.best_matches(texts, items, 3)


def test_finds_last_term_of_multi_megabyte_text(spark):
    texts = {1: "ha " * 2_000_000 + "needle", 2: "hay", 3: "ha needle"}
    items = {1: "needle", 2: "ha " * 1_000_000 + "hay"}
    assert search(spark, texts, items) == brute_force.best_matches(texts, items, 10)


def test_handles_null_and_duplicate_ids(spark):
    texts = [(None, "a b"), (5, "a b"), (5, "a b"), (1, "c"), (2, None)]
    matches = search(spark, texts, [(1, "a"), (1, "b a"), (None, "c")])
    (score,) = {row[3] for row in matches}
    assert [row[:3] for row in matches] == [(1, 1, 5), (1, 2, 5), (1, 3, None)]
    reindexed_texts = dict(enumerate(text for _, text in texts))
    assert score == brute_force.best_matches(reindexed_texts, {1: "a b"}, 1)[0][3]


@pytest.mark.parametrize(
    ("texts", "items"), [({}, {1: "a"}), ({1: "a"}, {}), ({1: "?"}, {1: "a"})]
)
def test_returns_no_rows_without_terms(spark, texts, items):
    assert search(spark, texts, items) == []
