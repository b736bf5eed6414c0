"""Tests for sequence packing."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, assign_doc_ids, random_words
from tests.tables import read, collect_rows
from tickerloom.llm.packing import (
    OpenWindows,
    Piece,
    assemble_sequences,
    pack_documents,
)
from tickerloom.llm.queries import PACKING_TOKENIZER
from tickerloom.llm.tokenizer_files import word_encoder
from tickerloom.llm.tokenizing import WordCache, vocabulary_file


def test_places_pieces_by_best_fit_and_evicts_fullest_window():
    windows = OpenWindows(sequence_length=10, limit=2)
    closed_bins = windows.place(
        Piece(0, 0, size, size, b"") for size in (6, 7, 2, 10, 5, 4, 3)
    )
    assert [[piece.length for piece in pieces] for pieces in closed_bins] == [
        [10],
        [7, 2],
        [6, 4],
    ]
    assert [[piece.length for piece in pieces] for pieces in windows.leftovers()] == [
        [5, 3]
    ]


@given(st.lists(st.integers(1, 20), max_size=200), st.integers(1, 6))
def test_placement_matches_reference_best_fit(sizes, limit):
    open_bins, closed_bins = [], []
    for size in sizes:
        best_bin = max(
            (b for b in open_bins if sum(b) + size <= 20), key=sum, default=[]
        )
        if best_bin:
            open_bins.remove(best_bin)
        if sum(best_bin) + size == 20:
            closed_bins.append([*best_bin, size])
            continue
        if len(open_bins) == limit:
            closed_bins.append(max(open_bins, key=sum))
            open_bins.remove(closed_bins[-1])
        open_bins.append([*best_bin, size])

    windows = OpenWindows(sequence_length=20, limit=limit)
    actual = [
        *windows.place(Piece(0, 0, size, size, b"") for size in sizes),
        *windows.leftovers(),
    ]
    expected = closed_bins + sorted(open_bins, key=sum, reverse=True)
    assert [[piece.length for piece in pieces] for pieces in actual] == expected


@pytest.mark.parametrize(("partitions", "open_windows"), [(1, 32), (20, 256)])
def test_packs_each_token_once_with_little_padding(
    spark, sample_dir, partitions, open_windows
):
    tokenizer_file = vocabulary_file(PACKING_TOKENIZER)
    sample_texts = [row["text"] for row in read(sample_dir, "documents")]
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *sample_texts,
            " a" * 255,
            " ".join(random_words(random.Random(7), 30_000)),
        ]
    )
    docs_df = documents(spark, texts, partitions)
    rows = collect_rows(pack_documents(docs_df, tokenizer_file, 256, 9, open_windows))

    token_ids = defaultdict(list)
    seq_lengths = Counter()
    for row in sorted(rows, key=lambda row: row["start"]):
        assert row["start"] == len(token_ids[row["doc_id"]])
        assert 0 < row["length"] == len(row["token_ids"]) // 4
        token_ids[row["doc_id"]] += np.frombuffer(row["token_ids"], "<u4").tolist()
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == seq_lengths[row["sequence_id"]]
        assert row["doc_tokens"] == len(token_ids[row["doc_id"]])
        seq_lengths[row["sequence_id"]] += row["length"]

    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    tokenizer.encode_special_tokens = True
    assert token_ids == {
        doc_id: [*tokenizer.encode(text or "").ids, 9] for doc_id, text in texts.items()
    }
    assert max(seq_lengths.values()) == 256 and seq_lengths.total() > 0.98 * 256 * len(
        seq_lengths
    )


@pytest.mark.parametrize(("text", "padding"), [("a a", 5), ("a a a", 0)])
def test_pads_sequences_unless_length_is_power_of_two(spark, text, padding):
    pieces_df = pack_documents(
        documents(spark, {1: text}), vocabulary_file(PACKING_TOKENIZER), 8
    )
    [piece], [sequence] = collect_rows(pieces_df), collect_rows(
        assemble_sequences(pieces_df, 8, pad_id=7)
    )
    assert sequence["token_ids"] == piece["token_ids"] + b"\x07\0\0\0" * padding
    assert (sequence["n_tokens"], sequence["doc_offsets"]) == (piece["length"], [0])


def test_word_encoder_matches_tokenizers_library():
    tokenizer_file = vocabulary_file(PACKING_TOKENIZER)
    rng = random.Random(15)
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    tokenizer.encode_special_tokens = True
    tokens = tokenizer.decode_batch([[token_id] for token_id in range(50_257)])
    edge_cases = [
        "<|",
        "|>",
        " ",
        "  ",
        "\n",
        "\xa0",
        "\u3000",
        "\x1c",
        "\x85",
        "'",
        "-",
        "é",
    ]
    samples = [
        rng.choices(pool, k=4)
        for pool in (tokens, tokens[:600], edge_cases)
        for _ in range(9000)
    ]
    texts = tokens + ["".join(parts) for parts in samples]
    actual = WordCache(word_encoder(tokenizer_file)).encode(pa.array(texts)).to_pylist()
    assert actual == [
        np.array(encoding.ids, "<u4").tobytes()
        for encoding in tokenizer.encode_batch(texts)
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(documents(spark, {}), vocabulary_file("word_bpe_49k.json"))
