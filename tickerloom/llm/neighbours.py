"""Approximate nearest neighbour search using forests of random-projection trees.

The trees share their top levels, which partition the vectors into shards of bounded size, and are
independent below that. Queries use best-first search with a single priority queue, first to select
shards and then across all trees in each shard. Candidates from the visited leaves are ranked by
exact distance, and the top results from each shard are merged. The search budget is calibrated
against brute force to maintain recall regardless of the data distribution.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
)

from tickerloom.llm.arrays import counts_to_offsets, concat_ranges
from tickerloom.llm.forests import Forest, ForestSettings
from tickerloom.llm.routing import Router
from tickerloom.operators.common.keyed import top_per_key
from tickerloom.session import checkpoint

_GROUP_COLUMNS = ["shard", "dimensions", "is_query"]

# Cells are only roughly balanced, so split one only above this multiple of the target shard size.
_MAX_LOAD_FACTOR = 1.5


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return the approximate top `k` neighbours as `query_id`, `rank`, `vec_id` and `distance`.

    Both inputs need an integer `vec_id` and an array `embedding`; other columns are ignored.
    Distances are exact Euclidean distances in double precision, with ties broken by the smaller
    `vec_id`. A query matches only vectors of the same dimension, excluding those with its own ID.

    Rows are dropped if their ID is null or their vector is null, empty, all zeros, or contains a
    null or non-finite value. Duplicate IDs count once, at their minimum distance. The result is
    empty if either input is empty.
    """
    if (
        min(
            k,
            settings.trees,
            settings.leaf_size,
            settings.search_leaves,
            settings.shard_rows,
        )
        < 1
    ):
        raise ValueError("k and the sizes of the forest must be positive.")
    sharded_vectors, routed_queries, num_shards = assign_shards(
        _filter_valid_vectors(vectors), _filter_valid_vectors(queries), k, settings
    )
    candidates = (
        sharded_vectors.withColumn("is_query", lit(False))
        .unionByName(routed_queries.withColumn("is_query", lit(True)))
        .withColumn("dimensions", size("embedding"))
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions(*_GROUP_COLUMNS)
        .mapInArrow(
            partial(_search_shards, k, settings),
            "query_id long, vec_id long, distance double",
        )
    )
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.min("distance").alias("distance")
    )
    top_k = top_per_key(deduplicated, "query_id", ["distance", "vec_id"], k)
    return top_k.select("query_id", "rank", "vec_id", "distance")


def assign_shards(
    vectors: DataFrame, queries: DataFrame, k: int, settings: ForestSettings
) -> tuple[DataFrame, DataFrame, int]:
    """Return vectors with their `shard`, queries exploded by target shard, and the shard count."""
    vectors = checkpoint(vectors)
    if (num_vectors := vectors.count()) <= settings.shard_rows:
        return (
            vectors.withColumn("shard", lit(0)),
            queries.withColumn("shard", lit(0)),
            1,
        )

    router = Router(vectors, num_vectors, settings)
    vectors_with_cell = vectors.withColumn("cell", router.own_cell())
    cell_counts = vectors_with_cell.groupBy("cell").count().toArrow().sort_by("cell")
    shards_per_cell = np.ceil(
        cell_counts["count"].to_numpy() / (_MAX_LOAD_FACTOR * settings.shard_rows)
    ).astype(np.int64)
    layout = pa.table(
        {
            "cell": cell_counts["cell"],
            "first": counts_to_offsets(shards_per_cell)[:-1],
            "parts": shards_per_cell,
        }
    )
    # Safe to broadcast: one row per cell, with at most 65,536 cells.
    layout = broadcast(vectors.sparkSession.createDataFrame(layout))

    first_shard = col("first")
    shard = col("shard").cast("int")
    # Rounding may differ on recomputation and route a vector to a cell that was counted as empty.
    vector_shard = coalesce(
        first_shard + pmod(F.hash("vec_id", "embedding"), "parts"), lit(0)
    )
    sharded_vectors = vectors_with_cell.join(layout, "cell", "left").withColumn(
        "shard", vector_shard
    )
    target_cells = router.nearest_cells(
        router.visits_needed(vectors_with_cell, queries, k)
    )
    routed_queries = queries.withColumn("cell", explode(target_cells)).join(
        layout, "cell"
    )
    cell_shards = explode(sequence(first_shard, first_shard + col("parts") - 1))
    routed_queries = routed_queries.withColumn("shard", cell_shards).select(
        "vec_id", "embedding", shard
    )
    return (
        sharded_vectors.select("vec_id", "embedding", shard),
        routed_queries,
        int(shards_per_cell.sum()),
    )


class _ShardIndex:
    """Forest index for one shard. Vectors are deduplicated so duplicates cannot fill its leaves."""

    def __init__(self, rows: pa.RecordBatch, k: int, settings: ForestSettings) -> None:
        ids = rows["vec_id"].to_numpy()
        self._vectors, vector_indices = np.unique(
            _embedding_matrix(rows), axis=0, return_inverse=True
        )
        self._ids = ids[np.lexsort((ids, vector_indices))]
        self._id_bounds = counts_to_offsets(np.bincount(vector_indices))
        self._most_per_id = np.unique(ids, return_counts=True)[1].max()
        self._forest = Forest(self._vectors, settings)
        probe_indices = np.random.default_rng(settings.seed).permutation(
            len(self._vectors)
        )
        leaf_counts = [
            self._efforts(self._vectors[i], k) for i in probe_indices[: settings.probes]
        ]
        self._leaves = max(
            settings.search_leaves, settings.enough(np.concatenate(leaf_counts))
        )

    def _efforts(self, probe: np.ndarray, k: int) -> list[int]:
        """Count the leaf visits needed to find each true neighbour of an indexed vector."""
        nearest = np.argsort(np.square(self._vectors - probe).sum(axis=1))[: k + 1]
        return self._forest.leaves_to_find(probe, set(nearest.tolist()))[-k:]

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> pa.RecordBatch:
        """Return the `k` nearest distinct IDs among the forest's candidates, excluding `query_id`."""
        candidates = self._forest.candidates(query, self._leaves)
        deltas = self._vectors[candidates] - query
        distances = np.sqrt(np.einsum("ij,ij->i", deltas, deltas))

        cutoff_rank = min(len(distances), (k + 1) * self._most_per_id)
        within_cutoff = (
            distances <= np.partition(distances, cutoff_rank - 1)[cutoff_rank - 1]
        )
        starts = self._id_bounds[candidates[within_cutoff]]
        id_counts = np.minimum(
            self._id_bounds[candidates[within_cutoff] + 1] - starts, k + 1
        )
        ids = self._ids[concat_ranges(starts, id_counts)]
        distances = np.repeat(distances[within_cutoff], id_counts)

        order = np.lexsort((ids, distances))
        order = order[np.sort(np.unique(ids[order], return_index=True)[1])]
        top_k = order[ids[order] != query_id][:k]
        columns = [np.full(len(top_k), query_id), ids[top_k], distances[top_k]]
        return pa.record_batch(columns, ["query_id", "vec_id", "distance"])


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    return rows.filter(col("vec_id").isNotNull() & is_finite & is_nonzero).distinct()


def _search_shards(
    k: int, settings: ForestSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index each (shard, dimensions) group of vectors and run the queries that follow it."""
    index, index_key = None, None
    for (*group_key, is_query), group in groupby(
        _split_by_group(batches), itemgetter(0)
    ):
        if not is_query:
            vectors = pa.concat_batches([rows for _, rows in group])
            index, index_key = _ShardIndex(vectors, k, settings), group_key
        elif group_key == index_key:
            for _, rows in group:
                queries = zip(rows["vec_id"].to_numpy(), _embedding_matrix(rows))
                yield pa.concat_batches([index.nearest(*query, k) for query in queries])


def _split_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Split batches wherever the `_GROUP_COLUMNS` values change, yielding (key, slice) pairs."""
    for batch in batches:
        keys = np.column_stack(
            [batch[name].to_numpy(zero_copy_only=False) for name in _GROUP_COLUMNS]
        )
        boundaries = np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries, len(keys)]):
            yield keys[start].tolist(), batch[start:stop]


def _embedding_matrix(rows: pa.RecordBatch) -> np.ndarray:
    return rows["embedding"].flatten().to_numpy().reshape(rows.num_rows, -1)
