"""Weighted de Bruijn graph of a batch of texts, built within a single task.

An edge is a word n-gram of length `order`, weighted by its frequency. It connects its prefix node
(all words but the last) to its suffix node (all but the first). N-grams near the end of a text
chunk are padded with `END`, so every word starts exactly one edge and padded edges mark chunk ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.llm.arrays import counts_to_offsets, concat_ranges
from tickerloom.llm.words import Words

END = -1


@dataclass(frozen=True)
class Edges:
    """Weighted edges. Each column of `codes` is one edge, stored as indices into `words`."""

    words: pa.Array
    codes: np.ndarray
    weights: np.ndarray

    @classmethod
    def parse(cls, texts: pa.Array, weights: np.ndarray, order: int) -> Edges:
        """Parse space-separated n-grams into edges. The inverse of `spell`."""
        words = Words.of(texts)
        codes = _padded_windows(
            words.codes, words.bounds[:-1], np.diff(words.bounds), order
        )
        return cls(words.distinct, codes, weights)

    def spell(self, selection: np.ndarray, length: int | None = None) -> pa.Array:
        """Return the selected edges as space-separated words, optionally truncated to `length`."""
        codes = self.codes[:length, selection].T
        is_word = codes != END
        offsets = counts_to_offsets(is_word.sum(axis=1))
        word_lists = pa.LargeListArray.from_arrays(
            offsets, self.words.take(codes[is_word])
        )
        return pc.binary_join(word_lists, " ")

    def phrase_counts(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield `(length, edge indices, counts)` for each n-gram length, longest first.

        Each n-gram is represented by one edge that starts with it. Its count is the outflow of its
        node: the total count of its one-word extensions plus the number of chunks that end with it.
        """
        lengths = (self.codes != END).sum(axis=0)
        edge_indices = np.empty(0, np.int64)
        flows = np.empty(0, np.int64)
        for length, nodes in reversed(
            list(enumerate(_prefix_ids(self.codes), start=1))
        ):
            terminal_edges = np.flatnonzero(lengths == length)
            counts = np.zeros(nodes.max(initial=-1) + 1, np.int64)
            np.add.at(counts, nodes[edge_indices], flows)
            np.add.at(
                counts,
                nodes[terminal_edges],
                self.weights[terminal_edges].astype(np.int64),
            )
            edge_indices = _first_occurrence_indices(nodes)[counts > 0]
            flows = counts[counts > 0]
            yield length, edge_indices, flows


@dataclass(frozen=True)
class CompactGraph:
    """A graph compacted into unary paths, storing about one word per edge instead of `order`.

    A node is unary if all of its flow enters through one edge and leaves through one edge. All
    edges on a path through such nodes have the same weight. `spelled` holds the concatenated word
    codes of all paths.
    """

    words: pa.Array
    spelled: np.ndarray
    edge_counts: np.ndarray
    weights: np.ndarray
    order: int

    @classmethod
    def of(cls, chunks: Words, order: int) -> CompactGraph:
        """Aggregate and compact the edges of `chunks`, which must contain at least one word.

        The edges of a unary path always occur consecutively, so each path is read from its first
        occurrence.
        """
        codes = _padded_windows(
            chunks.codes, np.arange(len(chunks.codes)), chunks.remaining(), order
        )
        *_, source_ids, edge_ids = _prefix_ids(codes)
        weights = np.bincount(edge_ids)[edge_ids]
        flows = np.bincount(source_ids)[source_ids]
        is_unary = (
            (codes[1, :-1] != END)
            & (weights[:-1] == flows[1:])
            & (weights[1:] == flows[1:])
        )

        first_indices = _first_occurrence_indices(edge_ids)
        path_ends = np.flatnonzero(~np.append(is_unary, False)[first_indices]) + 1
        last_edges = first_indices[path_ends - 1]
        last_nodes = codes[1:, last_edges].T.ravel()
        path_codes = np.insert(
            codes[0, first_indices], np.repeat(path_ends, order - 1), last_nodes
        )
        edge_counts = np.diff(path_ends, prepend=0)
        return cls(chunks.distinct, path_codes, edge_counts, weights[last_edges], order)

    def edges(self, selection: slice = slice(None)) -> Edges:
        """Expand the paths into distinct edges, optionally returning only a slice."""
        path_starts = counts_to_offsets(self.edge_counts + (self.order - 1))[:-1]
        starts = concat_ranges(path_starts, self.edge_counts)[selection]
        codes = np.stack(
            [self.spelled[starts + offset] for offset in range(self.order)]
        )
        return Edges(
            self.words, codes, np.repeat(self.weights, self.edge_counts)[selection]
        )


def _padded_windows(
    codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, order: int
) -> np.ndarray:
    """Return one column of `order` codes per start, padded with `END` beyond its length."""
    windows = np.stack(
        [codes.take(starts + offset, mode="clip") for offset in range(order)]
    )
    windows[np.arange(order)[:, None] >= lengths] = END
    return windows


def _prefix_ids(codes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the edges' prefix ids for each prefix length, numbered by first occurrence."""
    ids = np.zeros(codes.shape[1], np.int32)
    for row in codes:
        pairs = ids.astype(np.int64) << 32 | (row - END)
        ids = pa.array(pairs).dictionary_encode().indices.to_numpy()
        yield ids


def _first_occurrence_indices(ids: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(np.maximum.accumulate(ids), prepend=-1))
