"""Tests for exact deduplication."""

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents, assign_doc_ids
from tickerloom.llm import exact_dedup
from tickerloom.llm.exact_dedup import mark_exact_duplicates


def test_duplicate_groups_match_brute_force(spark, eager_skew_splitting):
    rng = random.Random(1)
    whitespace_variants = [
        "".join(rng.choices("ab \n", k=rng.randrange(12))) for _ in range(400)
    ]
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, *whitespace_variants, *["a third of all rows"] * 200]
    )
    groups = {}
    for doc_id in sorted(texts, key=lambda doc_id: (-len(texts[doc_id] or ""), doc_id)):
        groups.setdefault("".join(brute_force.words(texts[doc_id])), []).append(doc_id)
    marked_df = mark_exact_duplicates(documents(spark, texts), block_bytes=2000)
    assert sorted(marked_df.drop("text").collect()) == sorted(
        (doc_id, ids[0], len(ids), doc_id == ids[0])
        for ids in groups.values()
        for doc_id in ids
    )


def test_hash_collisions_are_resolved_by_byte_comparison(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda _: lit(7).cast("long"))
    marked_df = mark_exact_duplicates(
        documents(spark, {1: "a", 2: "b", 3: "A", 4: "a "}), lower
    )
    assert by_id(marked_df, "keep_id") == {1: 1, 2: 2, 3: 1, 4: 4}


def test_only_duplicate_candidates_are_shuffled(spark, monkeypatch):
    shuffled_counts = []
    original_lookup = exact_dedup.lookup

    def lookup_spy(df, *args):
        shuffled_counts.append(df.count())
        return original_lookup(df, *args)

    monkeypatch.setattr(exact_dedup, "lookup", lookup_spy)
    texts = {doc_id: f"text {doc_id % 1990}" for doc_id in range(2000)}
    mark_exact_duplicates(documents(spark, texts), block_bytes=20_000)
    assert 20 <= shuffled_counts[0] < 30
