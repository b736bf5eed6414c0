"""Tests that digests match a byte-by-byte reference and digest similarity tracks text similarity."""

import math
import random
import string
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents, random_words
from tickerloom.llm.fingerprints import (
    bucket_counts,
    digest_similarity,
    compute_digests,
    fingerprint_documents,
)


def reference_digest_parts(text, buckets=256):
    """Return the length code, the two quartile ratios and each bucket's quartile."""
    data = (text or "").encode()
    padded = bytes(4) + data + bytes(4)
    counts = [0] * buckets
    for offset in range(len(data) + 4):
        for salt, pair in enumerate(
            combinations(padded[offset : offset + 4], 2), start=1
        ):
            mixed = (
                int.from_bytes([salt, *pair, padded[offset + 4]]) * 0x85EBCA6B % 2**32
            )
            counts[(mixed ^ mixed >> 13) * 0xC2B2AE35 % 2**32 * buckets >> 32] += 1
    quartiles = [sorted(counts)[buckets * q // 4 - 1] for q in (1, 2, 3)]
    ratios = [
        min(15, 16 * quartile // max(1, quartiles[2])) for quartile in quartiles[:2]
    ]
    levels = [sum(count > quartile for quartile in quartiles) for count in counts]
    return int(4 * math.log2(len(data) + 1)), ratios, levels


def reference_digest(text, buckets=256):
    length, ratios, levels = reference_digest_parts(text, buckets)
    bits = "".join(
        str(int(level in plane)) for plane in ((2, 3), (1, 2)) for level in levels
    )
    return f"{length:02x}{ratios[0]:x}{ratios[1]:x}{int(bits, 2):0{buckets // 2}x}"


def reference_similarity(left_text, right_text):
    lengths, ratios, levels = zip(
        reference_digest_parts(left_text), reference_digest_parts(right_text)
    )
    body_distance = sum((0, 1, 2, 6)[abs(a - b)] for a, b in zip(*levels)) / 512
    header_distance = (
        abs(lengths[0] - lengths[1]) / 80
        + sum(abs(a - b) for a, b in zip(*ratios)) / 100
    )
    return 1 - min(1, body_distance + header_distance)


def compute_similarities(spark, pairs):
    df = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)])
    df = fingerprint_documents(df.toDF("doc_id", "text", "other"))
    df = fingerprint_documents(df, col("other"), "other")
    similarities = by_id(
        df.withColumn("near", digest_similarity("fingerprint", "other")), "near"
    )
    return [similarities[i] for i in range(len(pairs))]


@given(st.lists(st.none() | st.text(), max_size=6), st.sampled_from([32, 256]))
@settings(deadline=None)
def test_digest_is_independent_of_other_texts_in_batch(texts, buckets):
    actual = compute_digests(pa.array(texts, pa.string()), buckets).to_pylist()
    assert actual == [reference_digest(text, buckets) for text in texts]


def test_digests_match_reference(spark):
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, " ".join(random_words(random.Random(1), 25_000))])
    )
    actual = by_id(fingerprint_documents(documents(spark, texts)), "fingerprint")
    assert actual == {doc_id: reference_digest(text) for doc_id, text in texts.items()}


def test_counts_every_window_in_multi_megabyte_text():
    assert bucket_counts(pa.array(["é" * 3_000_000, ""]), 256).sum(1).tolist() == [
        36_000_024,
        24,
    ]


def test_similarity_matches_reference(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *(" ".join(random_words(rng, count)) for count in (30, 300, 400)),
    ]
    pairs = [*pairwise(texts), *pairwise(reversed(texts)), *zip(texts, texts)]
    similarities = compute_similarities(spark, pairs)
    assert similarities == pytest.approx(
        [reference_similarity(*pair) for pair in pairs]
    )
    assert min(similarities) >= 0 and similarities[-len(texts) :] == [1] * len(texts)


def test_similarity_decreases_as_more_text_is_replaced(spark):
    rng = random.Random(3)
    original, replacement = (
        "".join(rng.choices(string.ascii_letters, k=4000)) for _ in range(2)
    )
    similarities = compute_similarities(
        spark,
        [
            (original, replacement[:n] + original[n:])
            for n in (0, 10, 200, 1000, 2500, 4000)
        ],
    )
    assert (
        similarities == sorted(similarities, reverse=True)
        and similarities[1] > 0.9
        and similarities[-1] < 0.4
    )


def test_similarity_is_null_for_mismatched_sizes_or_null_digest(spark):
    small_digest, large_digest = (
        lit(reference_digest("some text", buckets)) for buckets in (32, 64)
    )
    null_digest = lit(None).cast("string")
    result_df = spark.range(1).select(
        digest_similarity(small_digest, large_digest),
        digest_similarity(small_digest, null_digest),
    )
    assert result_df.first() == (None, None)
