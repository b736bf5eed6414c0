"""Byte-level BPE encoding and decoding, with a two-tier lookup.

A minimal perfect hash resolves pre-tokens that exactly match a vocabulary entry. The rest are
merged from their bytes, lowest rank first, using a heap over a linked list. This is O(n log n) even
for a pre-token that spans an entire document. No shuffle is required.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickerloom.llm.arrays import (
    build_binary_column,
    counts_to_offsets,
    byte_strings,
    flatten_binary,
    concat_ranges,
)
from tickerloom.llm.columns import text_column, with_computed_columns
from tickerloom.llm.perfect_hash import MinimalPerfectHash
from tickerloom.llm.tokenizing import ID_TYPE, SPLIT_PATTERN, WordCache


class ByteBpe:
    """Byte-level BPE tokenizer. Ranks are token IDs; the vocabulary must include all 256 bytes."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        self._byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        self._merges = {
            (ranks[token[:split_pos]], ranks[token[split_pos:]]): rank
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        }
        self._hash = MinimalPerfectHash(ranks)
        self._slot_ids = np.empty(len(ranks), ID_TYPE)
        self._slot_ids[self._hash.slots(ranks)] = list(ranks.values())

    @classmethod
    def from_file(cls, path: str | Path) -> ByteBpe:
        """Load a rank file with one base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode_words(self, words: Sequence[str]) -> Sequence[bytes]:
        """Return the packed token IDs of each string, encoding each pre-token independently."""
        matches = pa.array(
            map(regex.compile(SPLIT_PATTERN).findall, words), pa.list_(pa.string())
        )
        pre_tokens = matches.flatten().cast(pa.large_binary()).dictionary_encode()
        offsets, ids = flatten_binary(
            self._encode_pre_tokens(pre_tokens.dictionary).take(pre_tokens.indices)
        )
        return byte_strings(
            build_binary_column(offsets[matches.offsets.to_numpy()], ids)
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each row's token IDs to bytes."""
        id_offsets, ids = flatten_binary(encoded, ID_TYPE)
        tokens = self._tokens.take(pa.array(ids, mask=ids >= len(self._tokens)))
        if tokens.null_count:
            raise ValueError("Some ids are not in the vocabulary.")
        byte_offsets, data = flatten_binary(tokens)
        return build_binary_column(byte_offsets[id_offsets], data)

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.Array:
        pieces = byte_strings(pre_tokens)
        candidate_ids = self._slot_ids[self._hash.slots(pieces)]
        miss_indices = np.flatnonzero(
            pc.not_equal(self._tokens.take(candidate_ids), pre_tokens)
        )
        merged_ids = [self._merge(piece) for piece in pieces[miss_indices]]

        counts = np.ones(len(pieces), np.int64)
        counts[miss_indices] = [len(ids) for ids in merged_ids]
        offsets = counts_to_offsets(counts)
        ids = np.repeat(candidate_ids, counts)
        ids[concat_ranges(offsets[miss_indices], counts[miss_indices])] = list(
            chain.from_iterable(merged_ids)
        )
        return build_binary_column(offsets, ids)

    def _merge(self, piece: bytes) -> list[int]:
        """Merge adjacent tokens, lowest rank first and leftmost on ties.

        A trailing None is the sentinel for both ends of the linked list.
        """
        get_rank = self._merges.get
        ids = [*map(self._byte_ids.__getitem__, piece), None]
        prev_indices = list(range(-1, len(piece)))
        next_indices = list(range(1, len(ids)))
        ranks = map(get_rank, pairwise(ids))
        heap = [(rank, left) for left, rank in enumerate(ranks) if rank is not None]
        heapify(heap)
        while heap:
            merged_id, left = heappop(heap)
            right = next_indices[left]
            if get_rank((ids[left], ids[right])) != merged_id:
                continue
            ids[left], ids[right] = merged_id, None
            prev_index = prev_indices[left]
            next_index = next_indices[right]
            next_indices[left], prev_indices[next_index] = next_index, left
            if (rank := get_rank((ids[prev_index], merged_id))) is not None:
                heappush(heap, (rank, prev_index))
            if (rank := get_rank((merged_id, ids[next_index]))) is not None:
                heappush(heap, (rank, left))
        return [token_id for token_id in ids if token_id is not None]


def encode(docs_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add `token_ids`, the full text's token IDs packed as little-endian unsigned 32-bit integers.

    No special tokens are added. Null or empty text produces no IDs. Rows are encoded independently,
    so null document IDs and duplicate rows pass through. Empty input produces an empty DataFrame.
    """
    cache = WordCache(tokenizer.encode_words)
    return with_computed_columns(
        docs_df, text_column(), lambda texts: [cache.encode(texts)], "token_ids binary"
    )


def decode(encoded_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode `token_ids` to a binary `decoded` column, empty for null. Unknown IDs fail the job."""
    return with_computed_columns(
        encoded_df,
        col("token_ids"),
        lambda ids: [tokenizer.decode(ids)],
        "decoded binary",
    )


def round_trip(docs_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Encode and then decode documents in one Python worker instead of two."""
    cache = WordCache(tokenizer.encode_words)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = cache.encode(texts)
        return [ids, tokenizer.decode(ids)]

    return with_computed_columns(
        docs_df, text_column(), encode_and_decode, "token_ids binary, decoded binary"
    )
