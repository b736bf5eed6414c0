"""Tests for pinned corpus blocks, the hash exchange, word splitting and minimal perfect hashing."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.corpus import by_id, documents
from tickerloom.llm.exchange import Exchange
from tickerloom.llm.perfect_hash import MinimalPerfectHash
from tickerloom.llm.pinned import PinnedCorpus
from tickerloom.llm.words import Words


def run_exchange(exchange, blocks):
    """Run the exchange locally and return the duplicate flags for each block's hashes."""
    requests = pa.Table.from_batches(
        [exchange.ask(block_id, hashes) for block_id, hashes in enumerate(blocks)]
    )
    owners = requests["owner"].unique().to_pylist() or [0]
    responses = pa.concat_tables(
        exchange.answer(requests.filter(pc.field("owner") == owner)) for owner in owners
    )
    return [
        exchange.repeated(hashes, responses.filter(pc.field("block") == block_id))
        for block_id, hashes in enumerate(blocks)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2**64 - 1) | st.sampled_from([0, 2**64 - 1])),
        min_size=1,
    ),
    st.sampled_from([1, 10, 64]),
)
def test_exchange_flags_exactly_the_duplicate_fingerprints(hashes, spare_bits):
    blocks = [np.array(block_hashes, np.uint64) for block_hashes in hashes]
    exchange = Exchange.sized(sum(map(len, blocks)), len(blocks), spare_bits)
    counts = Counter(exchange.fingerprints(np.concatenate(blocks)))
    for block_hashes, flags in zip(blocks, run_exchange(exchange, blocks)):
        assert flags.tolist() == [
            counts[value] > 1 for value in exchange.fingerprints(block_hashes)
        ]


def test_exchange_has_small_payload_and_low_false_positive_rate():
    blocks = list(np.random.default_rng(0).integers(0, 2**64, (20, 10_000), np.uint64))
    exchange = Exchange.sized(200_000, 20, spare_bits=10)
    assert exchange.ask(0, blocks[0]).nbytes < 2.5 * 10_000
    assert np.mean(run_exchange(exchange, blocks)) < 2**-10


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aé \t\n\x0b\x0c\r\x1c\xa0\x00")))
def test_words_are_split_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(["sliced off", *texts], pa.string())[1:])
    actual = np.split(
        words.distinct.take(words.codes).to_numpy(False), words.bounds[1:]
    )[:-1]
    assert [list(tokens) for tokens in actual] == [
        brute_force.words(text) for text in texts
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 5000])
def test_perfect_hash_assigns_unique_slots(size):
    keys = [b"", *[str(i).encode() for i in range(size - 1)]]
    assert sorted(MinimalPerfectHash(keys).slots(keys)) == list(range(size))


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="twice"):
        MinimalPerfectHash([b"a", b"a"])


def test_scan_results_join_to_correct_rows_after_task_retries(spark):
    def compute_sizes_on_retry(block):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost the executor")
        sizes = pc.binary_length(block.docs["text"])
        return pa.record_batch({"row": block.row_numbers(), "size": sizes})

    texts = {doc_id: "x" * doc_id for doc_id in range(200)}
    corpus = PinnedCorpus(
        documents(spark, texts).repartition(7, col("doc_id") % 3), 2000
    )
    joined_df = corpus.join(
        corpus.scan(compute_sizes_on_retry, "row long, size int").filter("size > 150")
    )
    assert corpus.block_count > 10
    assert by_id(joined_df, "size") == {n: n if n > 150 else None for n in texts}


def test_duplicate_rows_do_not_create_oversized_blocks(spark):
    corpus = PinnedCorpus(documents(spark, [(1, "x" * 36)] * 1000, partitions=1), 4000)
    sizes_df = corpus.scan(
        lambda block: pa.record_batch({"rows": [len(block.docs)]}), "rows long"
    )
    assert max(row.rows for row in sizes_df.collect()) <= 45
