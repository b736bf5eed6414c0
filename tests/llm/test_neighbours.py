"""Tests for approximate nearest neighbour search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tickerloom.llm.forests import Forest, ForestSettings
from tickerloom.llm.neighbours import assign_shards, nearest_neighbours


def create_vectors_df(spark, rows):
    schema = "vec_id long, embedding array<double>"
    return spark.createDataFrame(rows, schema).selectExpr(
        "*", "'x' AS rank", "'y' AS shard"
    )


def test_recall_against_brute_force_across_shards(spark):
    points = np.random.default_rng(8).normal(size=(6000, 24))
    vectors_df = create_vectors_df(spark, list(enumerate(points.tolist())))
    settings = ForestSettings(trees=32, leaf_size=16, search_leaves=80, shard_rows=2000)
    neighbours = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), 10, settings
    ).collect()

    hits = 0
    for query_id in range(0, 6000, 50):
        distances = np.linalg.norm(points - points[query_id], axis=1)
        _, ranks, ids, scores = zip(
            *sorted(row for row in neighbours if row.query_id == query_id)
        )
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(scores)
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(distances)[1:11]))
    assert hits >= 0.9 * 1200


def points_to_df(spark, points):
    columns = {"vec_id": np.arange(len(points)), "embedding": list(points)}
    return spark.createDataFrame(pa.table(columns))


def compute_recall(neighbours_df, points):
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, len(points), 100)
        for vec_id in np.argsort(np.linalg.norm(points - points[query_id], axis=1))[
            1:11
        ]
    }
    return len(
        ground_truth & set(neighbours_df.select("query_id", "vec_id").collect())
    ) / len(ground_truth)


def test_fraction_of_shards_probed_decreases_as_dataset_grows(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000)
    rng, fractions = np.random.default_rng(10), []
    for count in (1000, 4000, 16_000):
        centroids = rng.normal(size=(count // 40, 32))
        points = rng.choice(centroids, count) + 0.4 * rng.normal(size=(count, 32))
        vectors_df = points_to_df(spark, points)
        settings = ForestSettings(trees=8, shard_rows=250)
        queries_df = vectors_df.filter("vec_id % 100 = 0")
        _, probes_df, num_shards = assign_shards(vectors_df, queries_df, 10, settings)
        fractions.append(probes_df.count() / (count // 100) / num_shards)
    assert (
        num_shards >= 64
        and fractions[0] > fractions[1] > fractions[2]
        and fractions[2] < 0.35
    )
    assert (
        compute_recall(nearest_neighbours(vectors_df, queries_df, 10, settings), points)
        >= 0.9
    )


def test_search_expands_to_maintain_recall_in_high_dimensions(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000)
    points = np.random.default_rng(11).normal(size=(8000, 256))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors_df = points_to_df(spark, points)
    settings = ForestSettings(search_leaves=10, shard_rows=1000)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 100 = 0"), 10, settings
    )
    assert compute_recall(neighbours_df, points) >= 0.9


@pytest.mark.parametrize("count", [32_768, 32_800])
def test_maintains_recall_at_tree_depth_boundary(count):
    points = np.random.default_rng(12).normal(size=(count, 64))
    settings = ForestSettings()
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    forest, hits = Forest(points, settings), 0
    for query in points[:100]:
        ground_truth = np.argsort(np.linalg.norm(points - query, axis=1))[1:11]
        hits += np.isin(
            ground_truth, forest.candidates(query, settings.search_leaves)
        ).sum()
    assert hits >= 0.95 * 1000


def test_forest_indexes_all_vectors_and_leaf_limit_bounds_candidates():
    points = np.random.default_rng(9).normal(size=(5000, 8))
    forest = Forest(points, ForestSettings(trees=4, leaf_size=10))
    candidates = forest.candidates(points[17], leaves=20)
    assert 17 in candidates and len(candidates) <= 200
    assert len(forest.candidates(points[17], leaves=10**6)) == 5000


def test_breaks_ties_by_smallest_id_among_many_duplicates(spark):
    vectors_df = create_vectors_df(
        spark, [(n, [1.0, float(n % 3 == 0)]) for n in range(3000)]
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 3"), 3, ForestSettings(shard_rows=700)
    )
    assert sorted(neighbours_df.collect()) == [
        (3, 1, 0, 0.0),
        (3, 2, 6, 0.0),
        (3, 3, 9, 0.0),
    ]


def test_handles_invalid_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (1, [4.0, 5.0]),
        (1, [9.0, 9.0]),
        (2, [1.0, 2.0]),
    ]
    unmatched_rows = [
        (None, [1.0, 1.0]),
        (3, [1.0]),
        (4, [1.0, 1.0, 1.0]),
        *enumerate(invalid_vectors, start=5),
    ]
    vectors_df = create_vectors_df(spark, valid_rows + unmatched_rows)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (1, 2)")
    )
    assert sorted(neighbours_df.collect()) == [(0, 1, 2, 1.0), (0, 2, 1, 5.0)]
    assert nearest_neighbours(vectors_df.limit(0), vectors_df).isEmpty()
    assert nearest_neighbours(vectors_df, vectors_df.limit(0)).isEmpty()
