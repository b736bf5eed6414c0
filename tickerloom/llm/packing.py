"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each partition keeps a bounded number of sequences open. Each piece goes into the sequence with the
tightest fit; if none has space, the fullest is emitted to make room for a new one. This is BBF-k,
from Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First" (2001).
Sequences still open at the end of each partition are merged in a small second pass.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import count
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    bit_count,
    col,
    collect_list,
    concat,
    floor,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickerloom.llm.arrays import byte_strings
from tickerloom.llm.columns import (
    checkpoint_in_small_batches,
    alias_passthrough_columns,
    split_text_batches,
)
from tickerloom.llm.tokenizer_files import word_encoder
from tickerloom.llm.tokenizing import ID_BYTES, ID_TYPE, WordCache

# Each partition has its own sequence ID range; merged sequences use the upper half of a range.
_SEQUENCE_BITS = 36
_PARTITIONS_PER_MERGE = 16
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "left_over": pa.bool_(),
    }
)


class Piece(NamedTuple):
    """A contiguous span of `length` token IDs from a document, beginning at offset `start`."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes

    def part(self, begin: int, end: int) -> Piece:
        """Return the token slice [`begin`, `end`), clamped to the length of this piece."""
        ids = self.token_ids[begin * ID_BYTES : end * ID_BYTES]
        return self._replace(
            start=self.start + begin, length=len(ids) // ID_BYTES, token_ids=ids
        )


class OpenWindows:
    """Buffer of up to `limit` open sequences, as (remaining capacity, pieces), fullest first."""

    def __init__(self, sequence_length: int, limit: int) -> None:
        self._sequence_length = sequence_length
        self._limit = limit
        self._windows: list[tuple[int, list[Piece]]] = []

    def place(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Add each piece to its best-fit sequence, yielding sequences that fill up or are evicted."""
        windows = self._windows
        for piece in pieces:
            best_fit_index = bisect_left(windows, piece.length, key=itemgetter(0))
            fits = best_fit_index < len(windows)
            remaining, sequence = (
                windows.pop(best_fit_index) if fits else (self._sequence_length, [])
            )
            sequence.append(piece)
            if remaining == piece.length:
                yield sequence
                continue
            if len(windows) == self._limit:
                yield windows.pop(0)[1]
            insort(windows, (remaining - piece.length, sequence), key=itemgetter(0))

    def leftovers(self) -> list[list[Piece]]:
        """Return the sequences that are still open."""
        return [sequence for _, sequence in self._windows]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    sequence_length: int = 1024,
    end_id: int = 0,
    open_windows: int = 256,
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and pack them into sequences.

    Returns one row per piece: `doc_id`, its `start` and `length` within the document's
    `doc_tokens` tokens, its `token_ids`, and its `sequence_id` and `offset`, with no gaps between
    pieces. Other columns are dropped. Documents are split at multiples of `sequence_length`. Only
    leftover sequences are shuffled; they are concatenated at the cost of one extra split each.

    `tokenizer_file` is a byte-level BPE tokenizer in the `tokenizers` format. Special token strings
    are encoded as ordinary text. A null or empty text produces only `end_id`. Rows with null IDs
    and duplicate rows are packed normally, with ties broken by input order. Empty input gives
    empty output. Very long texts span as many sequences as needed.
    """
    if min(sequence_length, open_windows) < 1:
        raise ValueError("sequence_length and open_windows must be positive.")
    cache = WordCache(word_encoder(tokenizer_file))
    eos_bytes = np.array([end_id], ID_TYPE).tobytes()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = OpenWindows(sequence_length, open_windows)
        sequence_ids = count(TaskContext.get().partitionId() << _SEQUENCE_BITS)
        for batch in split_text_batches(batches):
            encoded = (
                ids + eos_bytes for ids in byte_strings(cache.encode(batch["text"]))
            )
            pieces = _split_into_pieces(
                batch["doc_id"].to_pylist(), encoded, sequence_length
            )
            yield _rows(windows.place(pieces), sequence_ids)
        yield _rows(windows.leftovers(), sequence_ids, left_over=True)

    def merge_leftovers(leftovers: pa.Table) -> pa.Table:
        ordered = leftovers.sort_by(
            [("sequence_id", "ascending"), ("offset", "ascending")]
        )
        pieces = (Piece(**row) for row in ordered.select(Piece._fields).to_pylist())
        sequence_ids = count(
            ordered["sequence_id"][0].as_py() + (1 << (_SEQUENCE_BITS - 1))
        )
        return pa.table(
            _rows(_pack_contiguously(pieces, sequence_length), sequence_ids)
        )

    schema = from_arrow_schema(_PIECE_SCHEMA)
    texts = alias_passthrough_columns(docs).select("doc_id", "text")
    packed = checkpoint_in_small_batches(texts.mapInArrow(pack_partition, schema))
    merge_group = floor(
        shiftright("sequence_id", _SEQUENCE_BITS) / _PARTITIONS_PER_MERGE
    )
    merged = (
        packed.where("left_over")
        .groupBy(merge_group)
        .applyInArrow(merge_leftovers, schema)
    )
    return packed.where("not left_over").unionByName(merged).drop("left_over")


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate pieces into rows of `sequence_id`, `n_tokens`, `doc_offsets` and padded `token_ids`.

    Sequences whose length is a power of two are left unpadded so they can be batched by length.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "token_ids"))).alias("pieces"),
    )
    pad_length = when(
        bit_count("n_tokens") > 1, sequence_length - col("n_tokens")
    ).otherwise(0)
    pad_tokens = array_repeat(
        lit(np.array([pad_id], ID_TYPE).tobytes()), pad_length.cast("int")
    )
    ids = aggregate(
        concat("pieces.token_ids", pad_tokens), lit(b""), lambda acc, x: concat(acc, x)
    )
    offsets = col("pieces.offset").alias("doc_offsets")
    return sequences.select("sequence_id", "n_tokens", offsets, ids.alias("token_ids"))


def _split_into_pieces(
    doc_ids: list[int | None], encoded: Iterable[bytes], max_length: int
) -> Iterator[Piece]:
    for doc_id, ids in zip(doc_ids, encoded):
        num_tokens = len(ids) // ID_BYTES
        full_doc = Piece(doc_id, 0, num_tokens, num_tokens, ids)
        for begin in range(0, num_tokens, max_length):
            yield full_doc.part(begin, begin + max_length)


def _pack_contiguously(
    pieces: Iterable[Piece], max_length: int
) -> Iterator[list[Piece]]:
    """Fill sequences in order, splitting any piece that crosses a sequence boundary."""
    sequence, remaining = [], max_length
    for piece in pieces:
        if piece.length >= remaining:
            yield [*sequence, piece.part(0, remaining)]
            piece = piece.part(remaining, piece.length)
            sequence = []
            remaining = max_length
        if piece.length:
            sequence.append(piece)
            remaining -= piece.length
    if sequence:
        yield sequence


def _rows(
    sequences: Iterable[list[Piece]],
    sequence_ids: Iterator[int],
    left_over: bool = False,
) -> pa.RecordBatch:
    rows = []
    for sequence, sequence_id in zip(sequences, sequence_ids):
        offset = 0
        for piece in sequence:
            rows.append((*piece, sequence_id, offset, left_over))
            offset += piece.length
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_PIECE_SCHEMA)))
