"""Tests for substring deduplication."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    assign_doc_ids,
    random_words,
)
from tests.tables import collect_rows
from tickerloom.llm.pinned import PinnedCorpus
from tickerloom.llm.substring_dedup import remove_repeated_passages, repeat_profile


def corpus_with_passages():
    rng = random.Random(2)
    passage, texts = random_words(rng, 90), []
    for _ in range(60):
        start = rng.randrange(60)
        excerpt = passage[start : start + rng.choice([0, 9, 19, 20, 21, 49, 50, 70])]
        words = (
            random_words(rng, rng.randrange(30), 3)
            + excerpt
            + random_words(rng, rng.randrange(9))
        )
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    return assign_doc_ids(
        [*texts, *texts[:5], *EDGE_CASE_TEXTS, " ".join(random_words(rng, 10_000) * 2)]
    )


@pytest.mark.parametrize("window", [1, 20, 50])
def test_dedup_matches_brute_force(spark, window):
    texts = corpus_with_passages()
    expected = brute_force.remove_repeated_windows(texts, window)
    rows = collect_rows(
        remove_repeated_passages(documents(spark, texts), window, block_bytes=3000)
    )
    assert {row["doc_id"]: brute_force.words(row["text"]) for row in rows} == expected
    for row in rows:
        words = brute_force.words(texts[row["doc_id"]])
        assert (
            row["n_words"]
            == len(words)
            == row["n_removed"] + len(expected[row["doc_id"]])
        )
        for span in reversed(row["removed_spans"]):
            del words[span["start"] : span["start"] + span["length"]]
        assert words == expected[row["doc_id"]]


def test_dedup_preserves_whitespace_in_remaining_text(spark):
    texts = {
        1: " a b  c\n",
        2: "\tx\n\na b\tc  y \n z",
        3: "a",
        4: "b c",
        5: None,
        6: "a b c",
    }
    deduplicated = by_id(
        remove_repeated_passages(documents(spark, texts, 1), window=3), "text"
    )
    assert deduplicated == texts | {2: "\tx\n\ny \n z", 6: ""}


def test_candidate_blocks_are_balanced_across_owners(spark, monkeypatch):
    scan_results = []
    original_scan = PinnedCorpus.scan

    def scan_spy(*args):
        scan_results.append(original_scan(*args))
        return scan_results[-1]

    monkeypatch.setattr(PinnedCorpus, "scan", scan_spy)
    texts = {
        doc_id: " ".join(random_words(random.Random(doc_id), 1000))
        for doc_id in range(60)
    }
    remove_repeated_passages(documents(spark, texts), window=5, block_bytes=3000)
    owner_counts_df = (
        scan_results[0].filter(F.length("candidates") > 0).groupBy("owner").count()
    )
    total_blocks, max_per_owner = owner_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_blocks == 60 and max_per_owner <= 6


def test_window_doubling_stops_early_without_duplicates(spark, recorded_plans):
    texts = {1: " ".join(map(str, range(2000)))}
    assert (
        by_id(remove_repeated_passages(documents(spark, texts), window=1280), "text")
        == texts
    )
    assert sum("FlatMapGroupsInArrow" in plan for plan in recorded_plans) <= 3


def test_repeat_profile_doubles_window_until_no_duplicates_remain(spark):
    passage = " ".join(map(str, range(45)))
    texts = {1: passage, 2: f"a {passage} b", 3: "0 1 2 3 4 5", 4: None}
    expected = []
    for length in (5, 10, 20, 40):
        ngrams = [
            (doc_id, tuple(words[start : start + length]))
            for doc_id, words in zip(texts, map(brute_force.words, texts.values()))
            for start in range(len(words) - length + 1)
        ]
        counts = Counter(ngram for _, ngram in ngrams)
        matching_doc_ids = [doc_id for doc_id, ngram in ngrams if counts[ngram] > 1]
        expected.append((length, len(matching_doc_ids), len(set(matching_doc_ids))))
    assert sorted(repeat_profile(documents(spark, texts)).collect()) == expected
