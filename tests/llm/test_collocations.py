"""Tests for de Bruijn graph phrase counting and collocation ranking."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, random_words
from tickerloom.llm import phrase_counts
from tickerloom.llm.collocations import mine_collocations, score_phrases
from tickerloom.llm.de_bruijn import CompactGraph
from tickerloom.llm.phrase_counts import PhraseCounts, count_phrases
from tickerloom.llm.words import Words

PIECES = st.lists(
    st.lists(st.sampled_from("abc"), min_size=1).map(" ".join), min_size=1
)


def create_multilingual_df(spark, rows):
    table = pa.Table.from_struct_array(
        pa.array(rows, pa.struct({"lang": "str", "text": "str"}))
    )
    return spark.createDataFrame(table).repartition(3)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    parts = [
        *"abcdé",
        "Z",
        "New York",
        "hà nội mùa thu đẹp lắm",
        *".,;:!?\n\t\r\x0b\x0c",
    ]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(90))) for _ in range(150)]
    texts += [
        " ".join(random_words(rng, 200, vocabulary=3)) for _ in range(10)
    ] + 3 * EDGE_CASE_TEXTS
    return [(rng.choice(["en", "vi", "und", None]), text) for text in texts] + [
        ("xx", " . ")
    ]


def texts_by_language(rows):
    langs = {lang or "und" for lang, _ in rows}
    return {
        lang: [text for row_lang, text in rows if (row_lang or "und") == lang]
        for lang in langs
    }


@given(PIECES, st.integers(2, 5))
@settings(deadline=None)
def test_graph_phrase_counts_match_brute_force(segments, order):
    edges = CompactGraph.of(Words.of(pa.array(segments)), order).edges()
    edge_labels = edges.spell(np.arange(len(edges.weights))).to_pylist()
    assert len(set(edge_labels)) == len(edge_labels)
    actual = Counter()
    for length, first_edges, counts in edges.phrase_counts():
        actual.update(dict(zip(edges.spell(first_edges, length).to_pylist(), counts)))
    assert actual == brute_force.phrase_counts(segments, order)


def test_unary_paths_end_only_where_the_graph_branches():
    graph = CompactGraph.of(
        Words.of(pa.array(3 * ["a b c d e f g"] + ["a b c d e x"])), order=3
    )
    assert graph.edge_counts.tolist() == [3, 4, 3] and graph.weights.tolist() == [
        4,
        3,
        1,
    ]


@pytest.mark.parametrize(
    ("owner_edges", "prefixes"), [(2**19, 2**21), (16, 2**21), (16, 20)]
)
def test_counts_are_independent_of_edge_partitioning(
    spark, rows, monkeypatch, owner_edges, prefixes
):
    monkeypatch.setattr(phrase_counts, "MAX_COMMON_PREFIXES", prefixes)
    counts = count_phrases(
        create_multilingual_df(spark, rows), col("lang"), 5, 3, owner_edges, 2048
    )
    assert sorted(map(tuple, counts.phrases.collect())) == sorted(
        (lang, phrase, count)
        for lang, texts in texts_by_language(rows).items()
        for phrase, count in brute_force.phrase_counts(texts, 5).items()
        if count >= 3
    )


def test_frequent_bigram_does_not_skew_partitions(spark, monkeypatch):
    def count_received_edges(lang, messages, order, min_count):
        edge_count = sum(map(len, messages["marks"].to_pylist()))
        return pa.table(
            {
                "lang": [lang],
                "phrase": [str(messages["owner"][0])],
                "count": [edge_count],
            }
        )

    rng = random.Random(4)
    texts = [
        " of the ".join(random_words(rng, 100, vocabulary=10**6)) for _ in range(300)
    ]
    monkeypatch.setattr(phrase_counts, "_count_owned", count_received_edges)
    docs = create_multilingual_df(spark, [("en", text) for text in texts])
    edge_counts_df = count_phrases(docs, col("lang"), owner_edges=2048).phrases
    partition_sizes = [row["count"] for row in edge_counts_df.collect()]
    assert len(partition_sizes) > 20 and max(partition_sizes) < 2 * np.median(
        partition_sizes
    )


@pytest.mark.parametrize(("max_words", "percent", "top"), [(5, 100, 2000), (3, 60, 7)])
def test_collocations_match_brute_force(spark, rows, max_words, percent, top):
    docs = create_multilingual_df(spark, rows).withColumns(
        {"phrase": lit(1), "count": lit(None)}
    )
    result_df = mine_collocations(
        docs, max_words, min_count=3, absorbed_percent=percent, top=top
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        (lang, rank, *row)
        for lang, texts in texts_by_language(rows).items()
        for rank, row in enumerate(
            brute_force.collocations(texts, max_words, 3, percent)[:top], 1
        )
    )


def test_scores_are_exact_beyond_64_bits(spark):
    count = 3 * 10**12 + 1
    left = 7 * 10**13 + 3
    right = 9 * 10**12 + 7
    total = 10**15 + 9
    phrases = [("en", "x y", count), ("en", "x", left), ("en", "y", right)]
    counts = PhraseCounts(
        spark.createDataFrame(phrases, "lang string, phrase string, count long"),
        spark.createDataFrame([("en", total)], "lang string, n long"),
    )
    assert score_phrases(counts).first()["score"] == 1000 * count * total // (
        left * right
    )


def test_counts_multi_megabyte_segment_without_truncation(spark):
    text = "ha " * 2_000_000 + "the very end " * 100
    counts = count_phrases(create_multilingual_df(spark, [("en", text)]), col("lang"))
    actual = {row["phrase"]: row["count"] for row in counts.phrases.collect()}
    assert (actual["ha ha ha ha ha"], actual["the very end"]) == (1_999_996, 100)


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("en", "")]], ids=["no_rows", "no_words"]
)
def test_input_without_words_returns_no_phrases(spark, rows):
    result_df = mine_collocations(create_multilingual_df(spark, rows))
    assert result_df.collect() == []
    assert result_df.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
