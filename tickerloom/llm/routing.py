"""Partition vectors into shards using the top levels shared by all trees in a forest.

Each leaf of these levels is a *cell*. A cell maps to one shard, or to several if it is oversized,
for example because of duplicate vectors. A query searches cells in priority queue order. The number
of cells to search is calibrated against brute-force results for a few probe queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, xxhash64

from tickerloom.llm.forests import Forest, ForestSettings, random_directions
from tickerloom.operators.common.keyed import top_per_key

# The tree is fitted on about 256 vectors per cell, capped at MAX_SAMPLE, in up to 16 dimensions.
MAX_SAMPLE = 2**20
MAX_LEVELS = 16
_SAMPLES_PER_CELL = 256


class Router:
    """A routing tree over a few random projections of the vectors, fitted on a bounded sample."""

    def __init__(
        self, vectors: DataFrame, count: int, settings: ForestSettings
    ) -> None:
        self._settings = settings
        self._levels = min(
            ((count - 1) // settings.shard_rows).bit_length(), MAX_LEVELS
        )
        self.cells = 2**self._levels

        def project(embeddings: pa.Array) -> pa.Array:
            return pa.array(list(self._project(embeddings)), pa.list_(pa.float64()))

        stride = -(-count // min(MAX_SAMPLE, _SAMPLES_PER_CELL * self.cells))
        sample = vectors.filter(xxhash64("vec_id", "embedding") % stride == 0)
        sample = sample.select(
            arrow_udf(project, "array<double>")("embedding")
        ).toArrow()
        points = (
            sample[0].combine_chunks().flatten().to_numpy().reshape(-1, self._levels)
        )
        points_per_cell = -(-len(points) // self.cells)
        self._tree = Forest(
            points, replace(settings, trees=1, leaf_size=points_per_cell)
        )

    def own_cell(self) -> Column:
        """Return the id of the cell containing each row's `embedding`."""

        def assign_cells(embeddings: pa.Array) -> pa.Array:
            return pa.array(self._tree.first_tree_leaves(self._project(embeddings)))

        return arrow_udf(assign_cells, "long")("embedding")

    def nearest_cells(self, n_cells: int) -> Column:
        """Return the ids of the `n_cells` cells nearest to each row's `embedding`."""

        def route(embeddings: pa.Array) -> pa.Array:
            routes = [
                self._route(point, n_cells) for point in self._project(embeddings)
            ]
            return pa.array(routes, pa.list_(pa.int64()))

        return arrow_udf(route, "array<long>")("embedding")

    def visits_needed(self, vectors: DataFrame, queries: DataFrame, k: int) -> int:
        """Estimate how many cells to search per query. `vectors` must have a `cell` column."""
        probes = queries.orderBy(xxhash64("vec_id", "embedding")).limit(
            self._settings.probes
        )
        probes = probes.toArrow().combine_chunks()
        schema = "probe long, vec_id long, cell long, distance double"
        neighbours = vectors.mapInArrow(partial(_brute_force_knn, probes, k), schema)
        neighbours = top_per_key(neighbours, "probe", ["distance", "vec_id"], k)
        cells_by_probe = neighbours.groupBy("probe").agg(collect_list("cell")).collect()
        points = self._project(probes["embedding"].combine_chunks())
        ranks = [
            np.argsort(self._route(points[probe], self.cells))[cells]
            for probe, cells in cells_by_probe
        ]
        return self._settings.enough(np.concatenate(ranks)) + 1 if ranks else self.cells

    def _route(self, point: np.ndarray, n_cells: int) -> list[int]:
        return [cell for _, cell in islice(self._tree.nearest_leaves(point), n_cells)]

    def _project(self, embeddings: pa.Array) -> np.ndarray:
        points = np.empty((len(embeddings), self._levels))
        for row_indices, matrix in _group_by_dimension(embeddings):
            rng = np.random.default_rng([self._settings.seed, matrix.shape[1]])
            points[row_indices] = (
                matrix @ random_directions(rng, self._levels, matrix.shape[1]).T
            )
        return points


def _group_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and embedding matrix for each distinct vector dimension."""
    dims = embeddings.value_lengths().to_numpy()
    for dim in np.unique(dims):
        row_indices = np.flatnonzero(dims == dim)
        yield row_indices, embeddings.take(row_indices).flatten().to_numpy().reshape(
            len(row_indices), dim
        )


def _brute_force_knn(
    probes: pa.Table, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each probe's `k` nearest neighbours per batch, with squared distances.

    Self-matches are excluded.
    """
    queries = [
        (row["vec_id"], np.array(row["embedding"])) for row in probes.to_pylist()
    ]
    for batch in batches:
        for row_indices, matrix in _group_by_dimension(batch["embedding"]):
            ids, cells = (
                batch[name].to_numpy()[row_indices] for name in ("vec_id", "cell")
            )
            neighbours = []
            for probe, (query_id, query) in enumerate(queries):
                if len(query) == matrix.shape[1]:
                    distances = np.square(matrix - query).sum(axis=1)
                    nearest = np.lexsort((ids, distances))
                    nearest = nearest[ids[nearest] != query_id][:k]
                    probe_indices = np.full(len(nearest), probe)
                    neighbours.append(
                        (
                            probe_indices,
                            ids[nearest],
                            cells[nearest],
                            distances[nearest],
                        )
                    )
            if neighbours:
                columns = list(map(np.concatenate, zip(*neighbours)))
                yield pa.record_batch(columns, ["probe", "vec_id", "cell", "distance"])
