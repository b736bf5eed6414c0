"""Substring deduplication using word windows that double in length at each level.

A window can only be a duplicate if both of its halves are, so only the shortest windows are
compared exhaustively. Each later level checks just the windows made of two repeated windows, until
no candidates remain. Each level runs one fingerprint exchange between the blocks of the corpus;
the text itself is never shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerloom.llm.arrays import (
    build_binary_column,
    counts_to_offsets,
    flatten_binary,
    row_sums,
    offsets_to_row_indices,
)
from tickerloom.llm.columns import alias_passthrough_columns, restore_column_names
from tickerloom.llm.exchange import (
    LAST,
    Exchange,
    OrderingExchange,
    answered,
    lowest,
    rank_pairs,
    decode_reply_flags,
)
from tickerloom.llm.pinned import BLOCK_BYTES, Block, PinnedCorpus
from tickerloom.llm.words import Words, hash_windows, is_space
from tickerloom.session import checkpoint

_RESULT_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start: long, length: long>>"
_BYTES_PER_WORD = 6


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    first_window: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove from `text` every span of `window` words that also starts at an earlier position.

    Occurrences are ordered by `doc_id`, then by position in the document, and are matched against
    the original input. Words are split on ASCII whitespace. Each word is removed together with
    its trailing whitespace; the rest of the text is unchanged. Adds `n_words`, `n_removed` and
    `removed_spans`, all measured in input words.

    Doubling starts from at least `first_window` words. It can stop at `window` because any longer
    duplicate is covered by repeated windows of that length. The final level compares over
    120 hash bits, so false positives from earlier levels do not cause removals.

    Null text has no words and stays null. A null `doc_id` sorts last. Ties on `doc_id` are broken
    by input order, so a duplicate row has its text removed. A very long text gets its own block,
    and all of its windows are checked. Empty input produces empty output.
    """
    if min(window, first_window) < 1:
        raise ValueError("Windows need at least one word.")
    lengths = [window]
    while lengths[0] > 1 and (lengths[0] + 1) // 2 >= first_window:
        lengths.insert(0, (lengths[0] + 1) // 2)

    corpus = PinnedCorpus(alias_passthrough_columns(docs), block_bytes)
    levels = [
        _Level(length, _create_exchange(corpus, spare_bits=5))
        for length in lengths[:-1]
    ]
    levels.append(
        _OrderingLevel(
            window, _create_exchange(corpus, spare_bits=64, kind=OrderingExchange)
        )
    )
    *_, (level, replies) = _iter_levels(corpus, levels)
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    deduplicated = corpus.deliver(
        replies,
        partial(_remove_flagged_windows, level),
        StructType([*corpus.schema, *result_schema]),
    )
    return restore_column_names(deduplicated, docs, *result_schema.names)


def repeat_profile(
    docs: DataFrame, first_window: int = 5, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Profile the lengths of repeated passages to help choose a `window`.

    Doubles the length from `first_window` until no candidates remain. For each `length` with
    repeats, returns the number of repeated `windows` and the number of `documents` containing one.
    """
    corpus = PinnedCorpus(
        alias_passthrough_columns(docs).select("doc_id", "text"), block_bytes
    )
    exchange = _create_exchange(corpus, spare_bits=64)
    levels = (_Level(first_window << doublings, exchange) for doublings in count())
    level_counts = [
        corpus.deliver(
            replies,
            partial(_count_repeats, level),
            "length long, windows long, documents long",
        )
        for level, replies in _iter_levels(corpus, levels)
    ]
    sum_exprs = [F.sum(name).alias(name) for name in ("windows", "documents")]
    return (
        reduce(DataFrame.union, level_counts)
        .filter("windows > 0")
        .groupBy("length")
        .agg(*sum_exprs)
    )


@dataclass(frozen=True)
class _Level:
    """Flags candidate windows of a given length that may occur more than once."""

    length: int
    exchange: Exchange

    def ask(self, block: Block, words: Words, starts: np.ndarray) -> pa.RecordBatch:
        return self.exchange.ask(block.number, self.hashes(words, starts))

    def flags(
        self, words: Words, starts: np.ndarray, replies: pa.RecordBatch
    ) -> np.ndarray:
        return self.exchange.repeated(self.hashes(words, starts), replies)

    def hashes(self, words: Words, starts: np.ndarray, seed: int = 0) -> np.ndarray:
        return hash_windows(words.hashes(seed), self.length)[starts]


class _OrderingLevel(_Level):
    """Flags candidates with an earlier occurrence. Requests include a second hash and `doc_id`."""

    exchange: OrderingExchange

    def ask(self, block: Block, words: Words, starts: np.ndarray) -> pa.RecordBatch:
        fingerprints, check_hashes = self.identify(words, starts)
        first_indices = lowest(
            rank_pairs(fingerprints, check_hashes), np.arange(len(starts))
        )
        doc_ids = block.docs["doc_id"].fill_null(LAST).to_numpy()
        return self.exchange.claim(
            block.number,
            fingerprints[first_indices],
            checks=check_hashes[first_indices],
            doc_ids=doc_ids[
                offsets_to_row_indices(words.bounds)[starts[first_indices]]
            ],
            origins=np.full(len(first_indices), block.number),
        )

    def flags(
        self, words: Words, starts: np.ndarray, replies: pa.RecordBatch
    ) -> np.ndarray:
        ranks = rank_pairs(*self.identify(words, starts))
        return decode_reply_flags(replies)[ranks] | (
            starts > lowest(ranks, starts)[ranks]
        )

    def identify(
        self, words: Words, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        fingerprints = self.exchange.fingerprints(self.hashes(words, starts))
        return fingerprints, self.hashes(words, starts, seed=1)


def _create_exchange(
    corpus: PinnedCorpus, spare_bits: int, kind: type[Exchange] = Exchange
) -> Exchange:
    return kind.sized(
        corpus.text_bytes // _BYTES_PER_WORD, corpus.block_count, spare_bits
    )


def _iter_levels(
    corpus: PinnedCorpus, levels: Iterable[_Level]
) -> Iterator[tuple[_Level, DataFrame]]:
    """Yield each level and its exchange replies, stopping after the first with no candidates."""
    previous_level, replies = None, None
    for level in levels:
        request_builder = partial(_build_requests, level, previous_level)
        schema = f"{level.exchange.message_schema}, candidates binary"
        requests = (
            corpus.deliver(replies, request_builder, schema)
            if previous_level
            else corpus.scan(request_builder, schema)
        )
        replies = checkpoint(answered(level.exchange, requests))
        yield level, replies
        if replies.isEmpty():
            return
        previous_level = level


def _build_requests(
    level: _Level,
    below: _Level | None,
    block: Block,
    replies: pa.RecordBatch | None = None,
) -> pa.RecordBatch:
    """Build a block's requests. One carries the candidate bitmap, which is echoed in its reply.

    That request is chosen at random, seeded by the block id, to avoid the skew of sending every
    bitmap to the same partition.
    """
    words = Words.of(block.docs["text"])
    is_candidate = words.remaining() >= level.length
    if below:
        is_repeated = _flagged_window_mask(below, words, replies)
        is_candidate &= is_repeated & np.roll(is_repeated, below.length - level.length)
    requests = level.ask(block, words, np.flatnonzero(is_candidate))
    compressed_bitmap = np.frombuffer(
        zlib.compress(np.packbits(is_candidate), level=1), np.uint8
    )
    bitmap_row = np.random.default_rng(block.number).integers(max(1, requests.num_rows))
    offsets = (np.arange(requests.num_rows + 1) > bitmap_row) * len(compressed_bitmap)
    return requests.append_column(
        "candidates", build_binary_column(offsets, compressed_bitmap)
    )


def _flagged_window_mask(
    level: _Level, words: Words, replies: pa.RecordBatch
) -> np.ndarray:
    """Return a mask of the words that start a flagged candidate window."""
    is_flagged = np.zeros(len(words.codes), bool)
    if replies.num_rows:
        bitmap = np.frombuffer(
            zlib.decompress(flatten_binary(replies["candidates"])[1]), np.uint8
        )
        starts = np.flatnonzero(np.unpackbits(bitmap))
        is_flagged[starts] = level.flags(words, starts, replies)
    return is_flagged


def _count_repeats(
    level: _Level, block: Block, replies: pa.RecordBatch
) -> pa.RecordBatch:
    words = Words.of(block.docs["text"])
    repeat_counts = row_sums(words.bounds, _flagged_window_mask(level, words, replies))
    return pa.record_batch(
        {
            "length": [level.length],
            "windows": [repeat_counts.sum()],
            "documents": [(repeat_counts > 0).sum()],
        }
    )


def _remove_flagged_windows(
    level: _Level, block: Block, replies: pa.RecordBatch
) -> pa.RecordBatch:
    words = Words.of(block.docs["text"])
    coverage = np.cumsum(_flagged_window_mask(level, words, replies))
    coverage[level.length :] -= coverage[: -level.length].copy()
    is_removed = coverage > 0
    result_columns = {
        "text": _remove_words(block.docs["text"], is_removed),
        "n_words": np.diff(words.bounds),
        "n_removed": row_sums(words.bounds, is_removed),
        "removed_spans": _removed_spans(words, is_removed),
    }
    return pa.record_batch(
        dict(zip(block.docs.schema.names, block.docs.columns)) | result_columns
    )


def _remove_words(texts: pa.Array, is_removed: np.ndarray) -> pa.Array:
    offsets, data = flatten_binary(texts)
    is_whitespace = is_space(data)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    is_word_start = ~is_whitespace & (np.roll(is_whitespace, 1) | is_text_start[:-1])

    segment_offsets = np.flatnonzero(np.append(is_word_start, False) | is_text_start)
    lengths = np.diff(segment_offsets)
    keep_mask = np.ones(len(lengths), bool)
    keep_mask[is_word_start[segment_offsets[:-1]]] = ~is_removed
    new_offsets = counts_to_offsets(lengths * keep_mask)[
        np.searchsorted(segment_offsets, offsets)
    ]
    filtered_texts = build_binary_column(
        new_offsets, data[np.repeat(keep_mask, lengths)]
    ).view(pa.string())
    return pc.if_else(texts.is_valid(), filtered_texts, None)


def _removed_spans(words: Words, is_removed: np.ndarray) -> pa.Array:
    span_continues = is_removed & np.roll(is_removed, -1) & (words.remaining() > 1)
    starts = np.flatnonzero(is_removed & ~np.roll(span_continues, 1))
    lengths = np.flatnonzero(is_removed & ~span_continues) + 1 - starts
    offsets = np.searchsorted(starts, words.bounds)
    starts -= words.bounds[offsets_to_row_indices(offsets)]
    spans = pa.StructArray.from_arrays([starts, lengths], ["start", "length"])
    return pa.ListArray.from_arrays(offsets, spans)
