"""Shingling, bottom-k sketches and near-duplicate detection within a bounded group of texts."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tickerloom.llm.arrays import (
    counts_to_offsets,
    flatten_binary,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
)
from tickerloom.llm.words import Words, hash_windows

Number = np.ndarray | Column


@dataclass(frozen=True)
class SimilarityRule:
    """Similarity threshold and sketch settings for near-duplicate detection.

    Two texts match if the Jaccard similarity of their shingle sets is at least `percent`. The
    sketch filter misses a pair exactly at the threshold with probability at most `miss_rate`.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_rate: float = 1e-7

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not self.least_overlap()
        ):
            raise ValueError(
                "Shingles need words, and the sketch must suffice for the percentage."
            )

    def least_overlap(self) -> int:
        """Return how many of the `sketch_size` lowest hashes in their union two sets must share."""
        size, p = self.sketch_size, self.percent / 100
        binomial_pmf = (
            math.comb(size, n) * p**n * (1 - p) ** (size - n) for n in range(size)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))

    def allows(self, max_overlap: Number, size: Number, other_size: Number) -> Number:
        """Return whether two sets sharing at most `max_overlap` shingles can meet the threshold."""
        return (100 + self.percent) * max_overlap >= self.percent * (size + other_size)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes, whose prefix is its sketch."""
        words = Words.of(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        shingle_hashes = hash_windows(word_hashes, self.shingle_words)
        return [
            (
                _sorted_distinct(shingle_hashes[start : stop - self.shingle_words + 1])
                if stop - start >= self.shingle_words
                else hash_windows(word_hashes[start:stop], stop - start)
            )
            for start, stop in zip(
                words.bounds[:-1].tolist(), words.bounds[1:].tolist()
            )
        ]


class Tile:
    """Shingle sets compared in one task, given as rows of `shingles`, `probes` and `component`."""

    def __init__(self, rule: SimilarityRule, members: pa.Table) -> None:
        self._rule = rule
        self._least_overlap = rule.least_overlap()
        self._components = members["component"].to_numpy().copy()

        # Encode shingles as dense ranks in the tile, which preserve order and index lookup tables.
        offsets, shingles = flatten_binary(members["shingles"], "u8")
        unique_shingles, ranks, doc_freqs = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        self._shared = row_sums(offsets, doc_freqs[ranks] > 1)
        self._sets = np.split(ranks.astype(np.int32), offsets[1:-1])
        self._sizes = np.diff(offsets)
        self._places = np.zeros(len(unique_shingles) + 1, np.int32)
        self._sketches = np.full(
            (len(members), rule.sketch_size), len(unique_shingles), np.int32
        )
        sketch_mask = np.arange(rule.sketch_size) < self._sizes[:, None]
        self._sketches[sketch_mask] = ranks[
            concat_ranges(offsets[:-1], sketch_mask.sum(axis=1))
        ]

        probes = members["probes"].combine_chunks()
        self._probe_bounds = counts_to_offsets(probes.value_lengths().to_numpy())
        values = probes.flatten().to_numpy()
        sort_order = np.argsort(values, kind="stable")
        self._listed = offsets_to_row_indices(self._probe_bounds)[sort_order]
        self._list_starts = np.searchsorted(values[sort_order], values).tolist()
        self._list_places = np.argsort(sort_order).tolist()

    def merged_components(self) -> np.ndarray:
        """Merge matching members and return each member's connected component label.

        A merged component takes the label of its first member. The best candidate is verified
        first. If it matches, the rest of its component is skipped, so a group of mutual near
        duplicates needs only one verification per member.
        """
        for member in range(1, len(self._sets)):
            if (is_eligible := self._possible(member)).any():
                candidates = np.flatnonzero(is_eligible & self._overlapping(member))
                ranked_candidates = self._likely(member, candidates)
                self._link(member, ranked_candidates[:1])
                self._link(member, ranked_candidates[1:])
        return self._components

    def _possible(self, member: int) -> np.ndarray:
        """Return a mask of earlier members in other components that could meet the threshold."""
        max_overlap = np.minimum(self._shared[:member], self._shared[member])
        can_match = self._rule.allows(
            max_overlap, self._sizes[:member], self._sizes[member]
        )
        return can_match & (self._components[:member] != self._components[member])

    def _overlapping(self, member: int) -> np.ndarray:
        """Return a mask of earlier members that share a posting list with `member`."""
        probe_slice = slice(*self._probe_bounds[member : member + 2])
        postings = [
            self._listed[a:b]
            for a, b in zip(
                self._list_starts[probe_slice], self._list_places[probe_slice]
            )
        ]
        overlaps = np.zeros(member, bool)
        overlaps[np.concatenate(postings)] = True
        return overlaps

    def _likely(self, member: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates with enough overlap in the union sketch, highest overlap first."""
        sketch_size = self._rule.sketch_size
        positions = self._find(
            self._sets[member][:sketch_size], self._sketches[candidates]
        )
        is_shared = positions > 0
        union_ranks = positions + np.arange(sketch_size) - np.cumsum(is_shared, axis=1)
        overlaps = np.count_nonzero(is_shared & (union_ranks < sketch_size), axis=1)
        effective_size = min(sketch_size, self._sizes[member])
        min_overlap = min(
            self._least_overlap, math.ceil(effective_size * self._rule.percent / 100)
        )
        return candidates[
            np.argsort(-overlaps)[: np.count_nonzero(overlaps >= min_overlap)]
        ]

    def _link(self, member: int, candidates: np.ndarray) -> None:
        """Verify candidates by exact Jaccard similarity and merge the components of matches."""
        components = self._components
        candidates = candidates[components[candidates] != components[member]]
        if not len(candidates):
            return
        candidate_shingles = np.concatenate(
            [self._sets[candidate] for candidate in candidates.tolist()]
        )
        is_shared = self._find(self._sets[member], candidate_shingles) > 0
        intersection_sizes = row_sums(
            counts_to_offsets(self._sizes[candidates]), is_shared
        )
        union_sizes = self._sizes[member] + self._sizes[candidates] - intersection_sizes
        matches = candidates[
            100 * intersection_sizes >= self._rule.percent * union_sizes
        ]
        if len(matches):
            merge_mask = np.isin(
                components, np.unique(components[np.append(matches, member)])
            )
            components[merge_mask] = components[merge_mask.argmax()]

    def _find(self, member_ranks: np.ndarray, query_ranks: np.ndarray) -> np.ndarray:
        """Return the 1-based position of each query rank in `member_ranks`, or 0 if absent."""
        self._places[member_ranks] = np.arange(1, len(member_ranks) + 1)
        positions = self._places.take(query_ranks)
        self._places[member_ranks] = 0
        return positions


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.append(True, sorted_values[1:] != sorted_values[:-1])]
