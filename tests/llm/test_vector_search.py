import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from firmrisk.llm.centroid_graph import CentroidGraph, fit_balanced_centroids
from firmrisk.llm.vector_search import VectorIndex
from firmrisk.session import create_small_dataframe
from tests.llm.brute_force import find_nearest_vectors
from tests.llm.corpora import with_conflicting_columns


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(
            spark, rows, "vec_id long, embedding array<double>"
        ).coalesce(3)
    )


def search(spark, rows, k, **options) -> dict[int, list[tuple]]:
    embeddings_df = create_embeddings_df(spark, rows)
    neighbors_by_query = defaultdict(list)
    for row in sorted(
        VectorIndex.build(embeddings_df)
        .search(embeddings_df.filter(col("vec_id") % 10 == 0), k, **options)
        .collect()
    ):
        neighbors_by_query[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbors_by_query[row.query_id])
    return neighbors_by_query


def generate_clustered_vectors(n_rows: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return 4 * rng.normal(size=(30, 16))[rng.zipf(1.5, n_rows) % 30] + rng.normal(
        size=(n_rows, 16)
    )


def test_graph_finds_nearest_centroid_and_posting_lists_are_balanced():
    points = generate_clustered_vectors(8_000)
    graph = CentroidGraph.of(fit_balanced_centroids(points, 400))
    approx_nearest, _ = graph.nearest(points[:500], beam=24)
    exact_nearest = (
        (graph.centroids**2).sum(axis=1) - 2 * points @ graph.centroids.T
    ).argmin(axis=1)
    assert (approx_nearest[:, 0] == exact_nearest[:500]).mean() > 0.97
    assert np.bincount(exact_nearest).max() < 4 * 20


def test_every_row_is_indexed_and_only_boundary_rows_are_replicated(spark):
    postings = VectorIndex.build(
        create_embeddings_df(
            spark, enumerate(generate_clustered_vectors(1_000).tolist())
        )
    ).postings.collect()
    assert sorted(row.vec_id for row in postings) == list(range(1_000))
    assert {len(row.lists) for row in postings} == {1, 2, 3, 4}


@pytest.mark.parametrize("shape", ["unequal norms", "a third are copies"])
def test_recall_against_brute_force_generalizes_beyond_tuning_queries(
    spark, many_pieces, shape
):
    vectors = generate_clustered_vectors(3_000) * np.random.default_rng(1).lognormal(
        0, 0.5, (3_000, 1)
    )
    if shape == "a third are copies":
        vectors = np.random.default_rng(2).normal(size=(3_000, 16))
        vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    actual = search(spark, rows, 10, trial_queries=100, list_rows=150)
    expected = find_nearest_vectors(rows, range(0, 3_000, 10), 10)
    assert {len(neighbors) for neighbors in actual.values()} == {10}
    assert (
        np.mean(
            [
                len(set(actual[query_id]) & set(neighbors)) / 10
                for query_id, neighbors in expected.items()
            ]
        )
        >= 0.9
    )
    assert all(
        neighbors == sorted(neighbors, key=lambda match: (-match[1], match[0]))
        for neighbors in actual.values()
    )


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -5.0]),
        (1, [-1.0, 0.0]),
        (10, [0.5, 0.0]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    invalid_rows = zip(range(20, 80, 10), invalid_embeddings, strict=True)
    rows = [
        *valid_rows[:4],
        (10, [0.5]),
        valid_rows[1],
        (None, [9.0, 9.0]),
        *invalid_rows,
    ]
    assert search(spark, rows, 20) == find_nearest_vectors(valid_rows, [0, 10], 20)


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]],
    ids=["empty", "alone", "no query"],
)
def test_returns_no_results_without_queries_or_neighbors(spark, rows):
    assert search(spark, rows, 5) == {}
