"""Tests comparing byte-level BPE and WordPiece token counts with reference libraries."""

import base64
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    assign_doc_ids,
    random_words,
)
from tests.tables import read, collect_rows
from tickerloom.llm import byte_bpe
from tickerloom.llm.token_counts import PieceAutomaton, count_tokens
from tickerloom.llm.tokenizing import SPLIT_PATTERN, WordCache, vocabulary_file

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
EDGE_CASE_CHARS = "ab'stLé汉1٣.🙂 \t\r\n\x0b\x1c\x85\xa0     　​"


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.ByteBpe.from_file(vocabulary_file(RANK_FILE))


@pytest.fixture(scope="module")
def expected_ids():
    entries = map(bytes.split, vocabulary_file(RANK_FILE).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.none() | st.text(EDGE_CASE_CHARS, max_size=40)))
def test_token_ids_match_tiktoken(vocabulary, expected_ids, texts):
    small_cache = WordCache(vocabulary.encode_words, max_bytes=500)
    for _ in range(2):
        encoded = small_cache.encode(pa.array(texts, pa.string()))
        assert encoded.to_pylist() == [expected_ids(text) for text in texts]


def test_encode_decode_round_trip(spark, sample_dir, vocabulary, expected_ids):
    long_texts = [
        "ab" * 20_000,
        " " * 9_000,
        " ".join(random_words(random.Random(6), 900_000)),
    ]
    sample_texts = [row["text"] for row in read(sample_dir, "documents")]
    texts = assign_doc_ids([*EDGE_CASE_TEXTS, *long_texts, *sample_texts])
    encoded_df = byte_bpe.encode(documents(spark, texts), vocabulary)
    rows = collect_rows(byte_bpe.decode(encoded_df, vocabulary))
    assert len(rows) == len(texts)
    for row in rows:
        assert row["token_ids"] == expected_ids(row["text"])
        assert row["decoded"].decode() == (row["text"] or "")


def test_exact_vocabulary_match_does_not_require_merge_path():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 300}
    vocabulary = byte_bpe.ByteBpe(ranks)
    exact_ids, longer_ids = (
        np.frombuffer(ids, "<u4") for ids in vocabulary.encode_words(["abc", "abcd"])
    )
    assert (exact_ids.tolist(), longer_ids.tolist()) == ([300], list(b"abcd"))
    for unknown_id in (299, 301):
        with pytest.raises(ValueError, match="not in the vocabulary"):
            vocabulary.decode(pa.array([np.array([unknown_id], "<u4").tobytes()]))


def word_piece_counter(pieces):
    ids = {piece: token_id for token_id, piece in enumerate({"[UNK]", *pieces})}
    model = WordPiece(ids, unk_token="[UNK]", max_input_chars_per_word=10**6)
    return lambda word: sum(token.value != "[UNK]" for token in model.tokenize(word))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.sets(st.from_regex("(##)?[abé]{1,4}", fullmatch=True)),
    st.lists(st.text("abé", min_size=1, max_size=12)),
    st.booleans(),
)
def test_piece_counts_match_reference_wordpiece(pieces, words, with_letters):
    pieces = pieces | {"a", "b", "##a", "##b"} if with_letters else pieces
    automaton = PieceAutomaton.from_word_pieces(pieces)
    reference_count = word_piece_counter(pieces)
    assert [automaton.count(word) for word in words] == [
        reference_count(word) for word in words
    ]


def test_counts_tokens_with_sentencepiece_vocabulary(spark, sample_dir):
    model_file = vocabulary_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    pieces = model.id_to_piece(list(range(3 + 256, 32_000)))
    reference_count = word_piece_counter(
        [piece.removeprefix("▁") for piece in pieces]
        + [f"##{piece}" for piece in pieces]
    )
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *[row["text"] for row in read(sample_dir, "documents")],
    ]
    automaton = PieceAutomaton.from_sentencepiece(model_file)
    rows = collect_rows(
        count_tokens(documents(spark, assign_doc_ids(texts)), automaton)
    )
    assert len(rows) == len(texts) and any(row["n_unknown"] for row in rows)
    for row in rows:
        counts = [reference_count(word) for word in brute_force.words(row["text"])]
        assert (row["n_words"], row["n_unknown"]) == (len(counts), counts.count(0))
        assert row["n_tokens"] == sum(counts) + counts.count(0)


def test_counts_tokens_in_long_word_without_backtracking(spark):
    automaton = PieceAutomaton(["a"], ["a", "a" * 5000 + "b"])
    counts_df = count_tokens(documents(spark, {1: "a" * 2_000_000}), automaton)
    assert by_id(counts_df, "n_tokens") == {1: 2_000_000}
