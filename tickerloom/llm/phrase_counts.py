"""Exact counts of frequent phrases (n-grams), using a weighted de Bruijn graph of the longest ones.

1. Aggregate the edges of each document block, compact non-branching paths and store the result.
2. Shuffle each edge once to a reducer (its *owner*), keyed by its first word. If a prefix is too
   hot for one owner, extend the key one word at a time. If the entire edge is hot, salt the key.
3. Each owner merges edges from all blocks and derives shorter phrase counts from node flow and
   segment ends. Only the counts of hot prefixes are partial, and a final aggregation sums them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    lit,
    monotonically_increasing_id,
)

from tickerloom.llm.arrays import (
    build_binary_column,
    counts_to_offsets,
    byte_strings,
    flatten_binary,
)
from tickerloom.llm.columns import (
    checkpoint_in_small_batches,
    iter_releasing_memory,
    text_column,
)
from tickerloom.llm.de_bruijn import CompactGraph, Edges
from tickerloom.llm.pinned import BLOCK_BYTES, Batches, rebatch_by_size
from tickerloom.llm.words import Words, hash_bytes, hash_pairs
from tickerloom.operators.common.keyed import broadcast_if_small, lookup
from tickerloom.session import checkpoint

# Segment delimiters: punctuation, line feed, vertical tab, form feed and carriage return.
PIECE_BREAKS = b".,;:!?\n\x0b\x0c\r"

# Maximum number of hot prefix hashes sent to each task (16 MiB). They affect only partitioning.
MAX_COMMON_PREFIXES = 2**21

# Expected sample count for a prefix at the hot threshold, a quarter of an owner's edge budget.
_SAMPLES_WHEN_COMMON = 16
_PATH_ARRAYS = ("spelled", "edge_counts", "weights")
_GRAPHS = (
    "lang string, n long, edges long, words binary, "
    "spelled binary, edge_counts binary, weights binary"
)
_MESSAGES = "lang string, owner long, lines binary, marks binary"

# Per-edge shuffle metadata: its weight and how many of its prefixes are split across owners.
_MARK = np.dtype([("weight", "<i4"), ("shared", "u1")])


class PhraseCounts(NamedTuple):
    """`phrases` has `lang`, `phrase` and `count`; `totals` has `lang` and its word count `n`."""

    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    docs: DataFrame,
    lang: Column,
    max_words: int = 5,
    min_count: int = 100,
    owner_edges: int = 2**19,
    block_bytes: int = BLOCK_BYTES,
) -> PhraseCounts:
    """Count phrases of 1 to `max_words` words that occur at least `min_count` times per `lang`.

    A-Z are lowercased. Texts are split into segments on `PIECE_BREAKS`, then into words on spaces
    and tabs. Phrases never cross segments, and overlapping occurrences are all counted. Each task
    holds one block of text, or about `owner_edges` edges, in memory at a time.

    A null language defaults to `und`. Null and blank texts have no words, a very long text gets
    its own block, and duplicate rows are each counted. Other columns are ignored. Empty input
    gives empty output.
    """
    if not 2 <= max_words < 256 or min(min_count, owner_edges) < 1:
        raise ValueError(
            "Phrases have 2 to 255 words, and the counts must be positive."
        )
    texts = docs.select(coalesce(lang.cast("string"), lit("und")), text_column())
    build_graphs = partial(_build_block_graphs, max_words, block_bytes)
    graphs = texts.toDF("lang", "text").mapInArrow(build_graphs, _GRAPHS)
    graphs = checkpoint_in_small_batches(
        graphs.withColumn("block", monotonically_increasing_id())
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n", "edges")]
    totals = checkpoint(graphs.groupBy("lang").agg(*sum_exprs))

    owner_counts = totals.select(
        "lang", ceil(col("edges") / owner_edges).alias("owners")
    )
    route_edges = partial(
        _route, max_words, _find_hot_prefixes(graphs, max_words, owner_edges)
    )

    def count_owner_phrases(key: tuple[pa.Scalar, ...], messages: pa.Table) -> pa.Table:
        return _count_owned(key[0], messages, max_words, min_count)

    phrases = (
        lookup(graphs, broadcast_if_small(owner_counts), "lang", "inner")
        .mapInArrow(route_edges, _MESSAGES)
        .groupBy("lang", "owner")
        .applyInArrow(count_owner_phrases, "lang string, phrase string, count long")
        .groupBy("lang", "phrase")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= min_count)
    )
    return PhraseCounts(checkpoint_in_small_batches(phrases), totals.drop("edges"))


def _build_block_graphs(order: int, block_bytes: int, batches: Batches) -> Batches:
    """Yield a serialized, compacted graph for each language in each block."""
    for block in iter_releasing_memory(rebatch_by_size(batches, block_bytes)):
        langs = block["lang"].dictionary_encode()
        lang_indices = langs.indices.to_numpy()
        texts = block["text"].take(np.argsort(lang_indices, kind="stable"))
        for lang, (start, stop) in zip(
            langs.dictionary, pairwise(counts_to_offsets(np.bincount(lang_indices)))
        ):
            segments = _split_into_pieces(texts[start:stop])
            if len(segments.codes):
                yield _serialize_graph(
                    lang, len(segments.codes), CompactGraph.of(segments, order)
                )


def _split_into_pieces(texts: pa.Array) -> Words:
    """Lowercase the texts and tokenize them into words, with one row per segment."""
    offsets, data = flatten_binary(pc.ascii_lower(texts))
    is_delimiter = np.isin(np.arange(256), list(PIECE_BREAKS))[data]
    segment_offsets = np.sort(np.concatenate([offsets, np.flatnonzero(is_delimiter)]))
    normalized = np.where(is_delimiter, np.uint8(ord(" ")), data)
    return Words.of(build_binary_column(segment_offsets, normalized).view(pa.string()))


def _serialize_graph(
    lang: pa.Scalar, word_count: int, graph: CompactGraph
) -> pa.RecordBatch:
    row = {"lang": lang, "n": word_count, "edges": graph.edge_counts.sum()}
    row["words"] = _compress(flatten_binary(_encode_lines(graph.words))[1])
    row |= {
        name: _compress(getattr(graph, name).astype("<i4")) for name in _PATH_ARRAYS
    }
    return pa.record_batch({name: [value] for name, value in row.items()})


def _deserialize_graphs(
    batches: Batches, order: int
) -> Iterator[tuple[pa.StructScalar, CompactGraph]]:
    for row in iter_releasing_memory(
        row for batch in batches for row in batch.to_struct_array()
    ):
        words = _decode_lines(_decompress(row["words"].as_buffer()))
        paths = [
            np.frombuffer(_decompress(row[name].as_buffer()), "<i4")
            for name in _PATH_ARRAYS
        ]
        yield row, CompactGraph(words, *paths, order)


def _find_hot_prefixes(graphs: DataFrame, order: int, owner_edges: int) -> pa.Array:
    """Sample the edges and return the hashes of prefixes with too many edges for one owner."""
    stride = max(1, owner_edges // 4 // _SAMPLES_WHEN_COMMON)

    def sample_prefixes(batches: Batches) -> Batches:
        for row, graph in _deserialize_graphs(batches, order):
            edges = graph.edges(slice(int(_block_salt(row)[0]) % stride, None, stride))
            prefixes, counts = np.unique(
                _prefix_hashes(row["lang"], edges), return_counts=True
            )
            yield pa.record_batch({"prefix": prefixes.view(np.int64), "count": counts})

    hot_prefixes = (
        graphs.mapInArrow(sample_prefixes, "prefix long, count long")
        .groupBy("prefix")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") * stride > owner_edges // 4)
    )
    hot_prefixes = checkpoint_in_small_batches(hot_prefixes)
    if hot_prefixes.count() > MAX_COMMON_PREFIXES:
        hot_prefixes = hot_prefixes.orderBy(desc("count")).limit(MAX_COMMON_PREFIXES)
    return pa.array(
        hot_prefixes.select("prefix").toArrow()["prefix"].to_numpy().view(np.uint64)
    )


def _prefix_hashes(lang: pa.Scalar, edges: Edges) -> list[np.ndarray]:
    """Hash every edge's prefix at each length. Hashes are consistent across blocks."""
    seed = int(hash_bytes([lang.as_buffer()])[0])
    # The `END` sentinel indexes the last entry.
    word_hashes = np.append(hash_bytes(byte_strings(edges.words), seed), np.uint64(0))
    return list(accumulate((word_hashes[codes] for codes in edges.codes), hash_pairs))


def _block_salt(row: pa.StructScalar) -> np.ndarray:
    return hash_bytes([row["block"].as_py().to_bytes(8)])


def _route(order: int, common: pa.Array, batches: Batches) -> Batches:
    """Partition each block's edges by shortest non-hot prefix, emitting one message per owner."""
    for row, graph in _deserialize_graphs(batches, order):
        edges = graph.edges()
        hashes = _prefix_hashes(row["lang"], edges)
        hashes = np.stack([*hashes, hash_pairs(hashes[-1], _block_salt(row))])
        is_hot = pc.is_in(hashes[:-1].ravel(), common).to_numpy(zero_copy_only=False)
        hot_prefix_lengths = np.logical_and.accumulate(is_hot.reshape(order, -1)).sum(
            axis=0
        )
        partition_keys = hashes[hot_prefix_lengths, np.arange(len(hot_prefix_lengths))]
        owners = (partition_keys % np.uint64(row["owners"].as_py())).astype(np.int64)

        # Keep edges with the same prefix adjacent to improve compression.
        sort_indices = np.argsort(
            owners << 24 | (partition_keys >> np.uint64(40)).astype(np.int64)
        )
        unique_owners, counts = np.unique(owners, return_counts=True)
        line_offsets, lines = flatten_binary(_encode_lines(edges.spell(sort_indices)))
        owner_offsets = counts_to_offsets(counts)
        edge_metadata = np.rec.fromarrays(
            [edges.weights[sort_indices], hot_prefix_lengths[sort_indices]], _MARK
        )
        yield pa.record_batch(
            {
                "lang": pa.repeat(row["lang"], len(unique_owners)),
                "owner": unique_owners,
                "lines": [
                    _compress(lines[start:stop])
                    for start, stop in pairwise(line_offsets[owner_offsets])
                ],
                "marks": build_binary_column(owner_offsets, edge_metadata),
            }
        )


def _count_owned(
    lang: pa.Scalar, messages: pa.Table, order: int, min_count: int
) -> pa.Table:
    """Return one owner's frequent phrases, plus partial counts for phrases split across owners."""
    edge_metadata = flatten_binary(messages["marks"], _MARK)[1]
    lines = _decode_lines(_decompress(flatten_binary(messages["lines"])[1]))
    edges = Edges.parse(lines, edge_metadata["weight"], order)
    result_batches = []
    for length, first_indices, counts in edges.phrase_counts():
        should_emit = (counts >= min_count) | (
            edge_metadata["shared"][first_indices] >= length
        )
        phrases = edges.spell(first_indices[should_emit], length)
        columns = [pa.repeat(lang, len(phrases)), phrases, counts[should_emit]]
        result_batches.append(pa.record_batch(columns, ["lang", "phrase", "count"]))
    return pa.Table.from_batches(result_batches)


def _encode_lines(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(texts, "", "\n")


def _decode_lines(data: bytes) -> pa.Array:
    """Split newline-terminated data from `_encode_lines` back into strings."""
    return pc.split_pattern(pa.array([data]).view(pa.string()), "\n").flatten()[:-1]


def _compress(values: np.ndarray) -> bytes:
    return pa.compress(values, "zstd", asbytes=True)


def _decompress(frames: pa.Buffer | np.ndarray) -> bytes:
    """Decompress one or more concatenated zstd frames produced by `_compress`."""
    return pa.CompressedInputStream(pa.BufferReader(frames), "zstd").read()
