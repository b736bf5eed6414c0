"""Tests for near-duplicate detection."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    assign_doc_ids,
    random_words,
)
from tests.tables import collect_rows
from tickerloom.llm import near_dedup
from tickerloom.llm.near_dedup import mark_near_duplicates
from tickerloom.llm.sketches import SimilarityRule


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return words


def build_near_duplicate_corpus():
    """Build a cluster spanning the threshold, long edit chains, and texts that share a passage."""
    rng = random.Random(3)
    base = random_words(rng, 150)
    passage = random_words(rng, 60)
    texts = [apply_random_edits(rng, base, rng.randrange(9)) for _ in range(200)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[:60]]
    texts += [passage + random_words(rng, rng.randrange(40)) for _ in range(80)]
    for length in (45, 100, 3000):
        words = random_words(rng, length)
        for _ in range(12):
            texts.append(words := apply_random_edits(rng, words, length // 40))
    return assign_doc_ids(
        [
            *map(" ".join, texts),
            " ".join(base).upper(),
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ]
    )


@pytest.mark.parametrize(
    "block_shingles", [2**19, 4000], ids=["whole_homes", "split_homes"]
)
def test_components_match_brute_force(spark, block_shingles):
    texts = build_near_duplicate_corpus()
    expected = brute_force.near_duplicate_components(texts, size=4, percent=80)
    rule = SimilarityRule(shingle_words=4)
    rows = collect_rows(
        mark_near_duplicates(documents(spark, texts), rule, block_shingles, 50_000)
    )
    assert {row["doc_id"]: row["component_id"] for row in rows} == expected
    for row in rows:
        assert row["kept"] == (row["doc_id"] == row["component_id"])
        assert row["n_shingles"] == len(brute_force.shingles(row["text"], 4))


def test_similarity_threshold_is_inclusive(spark):
    def build_text(prefix, num_words):
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    specs = [("a", 5), ("a", 4), ("b", 1000), ("b", 800), ("c", 1000), ("c", 799)]
    texts = {doc_id: build_text(*spec) for doc_id, spec in enumerate(specs)}
    marked_df = mark_near_duplicates(
        documents(spark, texts), SimilarityRule(shingle_words=1)
    )
    assert by_id(marked_df, "component_id") == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 5}


@pytest.fixture
def seats(monkeypatch):
    """Record the row count of every tile passed to `_compare`."""
    tile_sizes = []
    original_compare = near_dedup._compare

    def compare_spy(tiles, rule):
        tile_sizes.extend(
            row["count"] for row in tiles.groupBy("tile").count().collect()
        )
        return original_compare(tiles, rule)

    monkeypatch.setattr(near_dedup, "_compare", compare_spy)
    return tile_sizes


def test_templated_texts_use_few_tile_rows_without_missing_duplicates(spark, seats):
    rng = random.Random(5)
    template = random_words(rng, 150)
    variants = [template + random_words(rng, 30) for _ in range(600)]
    variants += [apply_random_edits(rng, text, 1) for text in variants[:3]] + [
        template[:70],
        template + ["x"] * 7,
    ]
    texts = assign_doc_ids([*map(" ".join, variants)])
    marked_df = mark_near_duplicates(documents(spark, texts), block_shingles=20 * 256)
    assert by_id(marked_df, "component_id") == brute_force.near_duplicate_components(
        texts, 5, 80
    )
    assert sum(seats) < 5 * len(texts)


def test_large_cluster_is_compared_in_small_tiles_with_low_replication(spark, seats):
    rng = random.Random(4)
    base = random_words(rng, 200)
    texts = {
        doc_id: " ".join(apply_random_edits(rng, base, 1)) for doc_id in range(2000)
    }
    marked_df = mark_near_duplicates(documents(spark, texts), block_shingles=50 * 256)
    assert set(by_id(marked_df, "component_id").values()) == {0}
    assert max(seats) < 150 and sum(seats) < 1.5 * len(texts)


def test_rejects_sketch_too_small_for_threshold():
    with pytest.raises(ValueError, match="sketch"):
        SimilarityRule(percent=10, sketch_size=8)
