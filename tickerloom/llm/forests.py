"""Random projection forests for nearest neighbour search using a single priority queue."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

from tickerloom.llm.arrays import concat_ranges, offsets_to_row_indices


@dataclass(frozen=True)
class ForestSettings:
    """Index and search settings for a random projection forest.

    A query scans at least `search_leaves * leaf_size` entries in each shard it visits. Leaves are
    50-100% full depending on shard size, so a fixed leaf count would make recall depend on shard
    size too. The shard and entry budgets are both increased until `probes` sample queries reach
    the target `recall`. Each budget may account for half of the allowed recall loss.
    """

    trees: int = 64
    leaf_size: int = 32
    search_leaves: int = 480
    shard_rows: int = 32_768
    recall: float = 0.95
    probes: int = 64
    seed: int = 0

    def enough(self, costs: np.ndarray) -> int:
        """Return the budget for one search stage, given the cost to find each true neighbour."""
        return int(np.quantile(costs, (1 + self.recall) / 2, method="higher"))


class Forest:
    """Balanced trees that split vectors at the median along one random direction per level.

    Nodes are numbered from 1, as in a binary heap. A tree's directions are orthogonal, so summing
    the squared margins of the splits where a path leaves the query's side gives a lower bound on
    the squared distance.
    """

    def __init__(self, vectors: np.ndarray, settings: ForestSettings) -> None:
        count, dimensions = vectors.shape
        self._depth = min(
            ((count - 1) // settings.leaf_size).bit_length(), count.bit_length() - 1
        )
        self._leaf_bounds = np.arange(2**self._depth + 1) * count >> self._depth
        self._leaf_sizes = np.diff(self._leaf_bounds).tolist()
        self._full_leaf = settings.leaf_size
        rng = np.random.default_rng(settings.seed)
        self._directions = np.stack(
            [
                random_directions(rng, self._depth, dimensions)
                for _ in range(settings.trees)
            ]
        )
        orders, self._medians = zip(
            *(self._grow(basis @ vectors.T) for basis in self._directions)
        )
        self._members = np.concatenate(orders)

    def nearest_leaves(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield all `(tree, leaf)` pairs, ordered by the lower bound on distance to the query."""
        projections = (self._directions @ query).tolist()
        queue = [(0.0, tree, 1) for tree in range(len(projections))]
        while queue:
            distance, tree, node = heappop(queue)
            for projection in projections[tree][node.bit_length() - 1 :]:
                margin = projection - self._medians[tree][node]
                node = 2 * node + (margin > 0)
                heappush(queue, (distance + margin * margin, tree, node ^ 1))
            yield tree, node - 2**self._depth

    def candidates(self, query: np.ndarray, leaves: int) -> np.ndarray:
        """Return the distinct vector indices in the nearest leaves across all trees.

        The search stops once it has scanned at least `leaves * leaf_size` entries.
        """
        visited = []
        entries_left = leaves * self._full_leaf
        for tree, leaf in self.nearest_leaves(query):
            visited.append((tree, leaf))
            if (entries_left := entries_left - self._leaf_sizes[leaf]) <= 0:
                break

        tree_ids, leaf_ids = np.array(visited).T
        count = self._leaf_bounds[-1]
        starts = self._leaf_bounds[leaf_ids]
        stops = self._leaf_bounds[leaf_ids + 1]
        is_candidate = np.zeros(count, bool)
        is_candidate[
            self._members[concat_ranges(tree_ids * count + starts, stops - starts)]
        ] = True
        return np.flatnonzero(is_candidate)

    def leaves_to_find(self, query: np.ndarray, targets: set[int]) -> list[int]:
        """Return the minimum `leaves` budget that retrieves each target, in the order found."""
        costs = []
        entries_scanned = 0
        count = self._leaf_bounds[-1]
        for tree, leaf in self.nearest_leaves(query):
            start = tree * count + self._leaf_bounds[leaf]
            size = self._leaf_sizes[leaf]
            missing = targets.difference(self._members[start : start + size].tolist())
            costs += [entries_scanned // self._full_leaf + 1] * (
                len(targets) - len(missing)
            )
            if not missing:
                break
            targets = missing
            entries_scanned = entries_scanned + size
        return costs

    def first_tree_leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf index in the first tree."""
        nodes = np.ones(len(vectors), np.int64)
        medians = np.array(self._medians[0])
        for projection in self._directions[0] @ vectors.T:
            nodes = 2 * nodes + (projection > medians[nodes])
        return nodes - 2**self._depth

    def _grow(self, projections: np.ndarray) -> tuple[np.ndarray, list[float]]:
        """Build one tree, returning its vector indices in leaf order and each node's median."""
        order = np.arange(projections.shape[1], dtype=np.int32)
        medians = [math.nan]
        for level, projection in enumerate(projections):
            child_offsets = self._leaf_bounds[:: 2 ** (self._depth - level - 1)]
            by_value = np.argsort(projection[order])
            order = order[
                by_value[
                    np.argsort(
                        offsets_to_row_indices(child_offsets[::2])[by_value],
                        kind="stable",
                    )
                ]
            ]
            splits = child_offsets[1::2]
            medians += (
                (projection[order[splits - 1]] + projection[order[splits]]) / 2
            ).tolist()
        return order, medians


def random_directions(
    rng: np.random.Generator, count: int, dimensions: int
) -> np.ndarray:
    """Generate random orthonormal vectors, repeating them if `count` exceeds `dimensions`."""
    basis = np.linalg.qr(
        rng.normal(size=(dimensions, max(1, min(count, dimensions))))
    ).Q.T
    return basis[np.arange(count) % len(basis)]
