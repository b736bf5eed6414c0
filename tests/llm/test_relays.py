"""Tests for multi-hop fingerprint exchanges through relays, as used for large corpora."""

import random

import numpy as np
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
from tickerloom.llm import exchange
from tickerloom.llm.exact_dedup import mark_exact_duplicates
from tickerloom.llm.exchange import Exchange
from tickerloom.llm.pinned import BLOCK_BYTES
from tickerloom.llm.substring_dedup import remove_repeated_passages


@pytest.fixture
def relayed(monkeypatch):
    """Limit each sender's fan-out to four destinations and record each hop's relay messages."""
    hop_messages = []
    original_answered = exchange.answered

    def answered_spy(codec, messages):
        hop_messages.append(messages)
        return original_answered(codec, messages)

    monkeypatch.setattr(exchange, "MIN_HOP_BITS", 2)
    monkeypatch.setattr(exchange, "answered", answered_spy)
    return hop_messages


def test_relays_bound_owner_fan_in_for_hot_key(spark, relayed):
    texts = {
        n: f"text {n % 700}" if n % 3 else "a third of all rows" for n in range(900)
    }
    first_ids = {text: doc_id for doc_id, text in reversed(texts.items())}
    marked_df = mark_exact_duplicates(documents(spark, texts), block_bytes=1500)
    assert by_id(marked_df, "keep_id") == {
        doc_id: first_ids[text] for doc_id, text in texts.items()
    }

    _, final_hop_df = relayed
    assert final_hop_df.groupBy("owner").count().agg(F.max("count")).first()[0] <= 4


def test_relays_keep_first_occurrence_of_each_passage(spark, relayed):
    rng = random.Random(3)
    passage = random_words(rng, 60)
    excerpts = [
        passage[rng.randrange(50) :][: rng.choice([9, 10, 30])] for _ in range(80)
    ]
    texts = assign_doc_ids(
        [
            *[" ".join(random_words(rng, 20) + excerpt) for excerpt in excerpts],
            *EDGE_CASE_TEXTS,
        ]
    )
    deduped_df = remove_repeated_passages(
        documents(spark, texts), window=10, block_bytes=2000
    )
    actual = {
        doc_id: brute_force.words(text)
        for doc_id, text in by_id(deduped_df, "text").items()
    }
    assert actual == brute_force.remove_repeated_windows(texts, 10)
    assert len(relayed) >= 2


def test_relays_break_doc_id_ties_by_input_order(spark, relayed):
    docs_df = spark.range(12, numPartitions=3).selectExpr(
        "id", "7L AS doc_id", "'a b c' AS text"
    )
    deduped_df = remove_repeated_passages(docs_df, window=3, block_bytes=64)
    assert [row.id for row in deduped_df.filter("n_removed = 0").collect()] == [0]
    assert relayed


@pytest.mark.parametrize("corpus_bytes", [10**9, 10**12, 10**14])
def test_messages_batch_hashes_efficiently_at_any_corpus_size(corpus_bytes):
    codec = Exchange.sized(corpus_bytes // 6, corpus_bytes // BLOCK_BYTES, spare_bits=5)
    hashes = np.random.default_rng(0).integers(0, 2**64, BLOCK_BYTES // 6, np.uint64)
    messages = codec.ask(0, hashes)
    assert len(hashes) / messages.num_rows > 64
    assert messages.nbytes < 5 * len(hashes)
