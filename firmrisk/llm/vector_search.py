"""Approximate maximum inner product search over balanced posting lists (Chen et al. 2021).

An extra coordinate projects all vectors onto a sphere, reducing the problem to nearest neighbour
search. Each vector is assigned to its nearest centroid's list, and boundary vectors are replicated
to nearby lists. A query probes the lists whose centroid distance is within a pruning ratio of the
nearest. The required ratio depends on the data, so it is tuned by measuring recall against brute force.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_min,
    broadcast,
    col,
    explode,
    get,
    greatest,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sqrt,
)

from firmrisk.errors import InputError
from firmrisk.functions.columns import collection_literal
from firmrisk.llm.batches import list_array, lengths_to_offsets, run_indices
from firmrisk.llm.centroid_graph import CentroidGraph, fit_balanced_centroids
from firmrisk.llm.corpus import bounded_sample
from firmrisk.session import materialize, row_count, create_small_dataframe

BEAM_WIDTH = 24
ROWS_PER_BATCH = 512
INDEXED_VECTOR_SCHEMA = "vec_id long, vector array<double>, lists array<long>"
SHORTLIST_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"

Vectors = pa.Table | pa.RecordBatch


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return `vec_id` and a double-precision `vector` for rows with an id and a finite, non-zero `embedding`."""
    vector = col("embedding").cast("array<double>")
    max_abs = greatest(array_max(vector), -array_min(vector))
    is_complete = col("vec_id").isNotNull() & (
        F.size(array_compact(vector)) == F.size(vector)
    )
    valid_df = embeddings.filter(is_complete & (max_abs > 0) & (max_abs < math.inf))
    return valid_df.select(col("vec_id").cast("long"), vector.alias("vector"))


@dataclass(frozen=True)
class Router:
    """Routes vectors and queries to posting lists within a task. Its size depends only on the number of lists."""

    graph: CentroidGraph
    largest_norm: float

    @property
    def dimension(self) -> int:
        """The maximum dimension of the indexed vectors."""
        return self.graph.centroids.shape[1] - 1

    def lists_to_join(
        self, vectors: pa.Array, replicas: int, boundary_ratio: float
    ) -> pa.Array:
        """Assign each vector to up to `replicas` lists within `boundary_ratio` of the nearest, nearest first."""
        list_ids, distances = self.graph.nearest(
            _project_to_sphere(_to_matrix(vectors, self.dimension), self.largest_norm),
            BEAM_WIDTH,
        )
        is_assigned = (distances <= boundary_ratio * distances[:, :1]) & (
            np.arange(list_ids.shape[1]) < replicas
        )
        return list_array(
            lengths_to_offsets(is_assigned.sum(axis=1)), list_ids[is_assigned]
        )

    def lists_to_open(
        self, queries: pa.Array, ratio: float, primary_sizes: np.ndarray, k: int
    ) -> np.ndarray:
        """Return each query's probe mask: the lists within `ratio`, and at least enough to cover `k` other vectors."""
        matrix = _to_matrix(queries, self.dimension)
        points = _project_to_sphere(
            matrix,
            np.maximum(
                np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
            ),
        )
        list_ids, distances = self.graph.nearest(points, BEAM_WIDTH)
        radii = ratio * distances[:, 0]
        cumulative_sizes = np.cumsum(primary_sizes[list_ids], axis=1)
        radii[cumulative_sizes[:, -1] <= k] = np.inf
        probe_mask = (distances <= radii[:, None]) | (
            cumulative_sizes - primary_sizes[list_ids] <= k
        )
        return self.graph.spread(
            points, radii, probe_mask.nonzero()[0], list_ids[probe_mask]
        )


@dataclass(frozen=True)
class VectorIndex:
    """An inverted index that assigns each valid row of `vec_id` and `embedding` to posting lists.

    A row is ignored, both as a query and as a candidate, if its id or vector is null, or the vector
    is zero or has a null or non-finite component. Shorter vectors are zero-padded. Indexed rows are
    deduplicated. An empty table or query set returns no rows.
    """

    postings: DataFrame
    router: Router

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        replicas: int = 4,
        boundary_ratio: float = 1.1,
        max_lists: int = 16_384,
        max_sample_values: int = 1 << 23,
    ) -> VectorIndex:
        """Fit about `sqrt(rows)` centroids on a sample of at most `max_sample_values` floats, then index all rows."""
        vectors = materialize(select_valid_vectors(embeddings).distinct())
        squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
        [(dimension, largest_norm)] = vectors.agg(
            F.max(F.size("vector")), sqrt(F.max(squared_norm))
        ).collect()
        dimension = dimension or 1
        largest_norm = largest_norm or 1.0

        sample = bounded_sample(
            vectors, "vec_id", max(max_sample_values // dimension, 1)
        ).toArrow()["vector"]
        points = np.unique(
            _project_to_sphere(
                _to_matrix(sample.combine_chunks(), dimension), largest_norm
            ),
            axis=0,
        )
        n_lists = min(math.isqrt(row_count(vectors)), max_lists, len(points))
        centroids = (
            fit_balanced_centroids(points, n_lists)
            if n_lists
            else np.zeros((1, dimension + 1))
        )
        router = Router(CentroidGraph.of(centroids), largest_norm)

        def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _slice_batches(batches):
                yield batch.append_column(
                    "lists",
                    router.lists_to_join(batch["vector"], replicas, boundary_ratio),
                )

        return cls(
            materialize(vectors.mapInArrow(assign_lists, INDEXED_VECTOR_SCHEMA)), router
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = 0.96,
        trial_queries: int = 256,
        list_rows: int = 4096,
    ) -> DataFrame:
        """Return each query's approximate top `k` as `query_id`, 1-based `rank`, `vec_id` and exact `score`.

        Self-matches are excluded, and ties go to the smaller id. The pruning ratio is the smallest that
        reaches `target_recall` on a sample of `trial_queries` queries. To bound task size, each list and
        its queries are split into buckets of about `list_rows` rows, and each bucket pair is scored separately.
        """
        if k < 1:
            raise InputError("Ask for at least one neighbour.")
        router = self.router
        valid_queries = select_valid_vectors(queries)
        # Among duplicate vectors only the smallest ids can reach the top k. Spark applies the limit before the shuffle.
        duplicate_rank = row_number().over(
            Window.partitionBy("vector").orderBy("vec_id")
        )
        postings = materialize(
            self.postings.withColumn("place", duplicate_rank)
            .filter(col("place") <= k + 1)
            .drop("place")
        )
        primary_sizes = self._list_sizes(postings, F.slice("lists", 1, 1))
        ratio = self._pruning_ratio(
            postings,
            bounded_sample(valid_queries, "vec_id", trial_queries),
            primary_sizes,
            k,
            target_recall,
        )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _slice_batches(batches):
                probe_mask = router.lists_to_open(
                    batch["vector"], ratio, primary_sizes, k
                )
                yield batch.append_column(
                    "lists",
                    list_array(
                        lengths_to_offsets(probe_mask.sum(axis=1)),
                        probe_mask.nonzero()[1],
                    ),
                )

        def search_cell(candidates: pa.Table, cell_queries: pa.Table) -> pa.Table:
            shortlists = [
                _build_shortlists(batch, candidates, router.dimension, k)
                for batch in _slice_batches(cell_queries.to_batches())
            ]
            return pa.Table.from_batches(
                shortlists or [_top_k_matches(*np.empty((3, 0), np.int64), k)]
            )

        probes = materialize(
            valid_queries.mapInArrow(route_queries, INDEXED_VECTOR_SCHEMA)
        )
        n_parts, n_blocks = (
            1 + self._list_sizes(df, col("lists")) // list_rows
            for df in (postings, probes)
        )
        candidate_groups = _replicate_to_cells(
            postings, "part", n_parts, "block", n_blocks
        ).groupBy("list", "part", "block")
        query_groups = _replicate_to_cells(
            probes, "block", n_blocks, "part", n_parts
        ).groupBy("list", "part", "block")
        return _rank_neighbours(
            candidate_groups.cogroup(query_groups).applyInArrow(
                search_cell, SHORTLIST_SCHEMA
            ),
            k,
        )

    def _list_sizes(self, df: DataFrame, lists: Column) -> np.ndarray:
        sizes = np.zeros(len(self.router.graph.centroids), np.int64)
        for list_id, size in (
            df.select(explode(lists).alias("list")).groupBy("list").count().collect()
        ):
            sizes[list_id] = size
        return sizes

    def _pruning_ratio(
        self,
        postings: DataFrame,
        query_sample: DataFrame,
        primary_sizes: np.ndarray,
        k: int,
        target_recall: float,
    ) -> float:
        """Binary search a geometric grid for the smallest ratio that reaches `target_recall` on the sample."""
        queries = query_sample.dropDuplicates(["vec_id"]).toArrow().sort_by("vec_id")
        router = self.router
        ground_truth = (
            exact_neighbours(postings, queries, router.dimension, k)
            .select("query_id", "vec_id")
            .collect()
        )
        if not ground_truth:
            return 1.0
        pairs = broadcast(
            create_small_dataframe(
                postings.sparkSession, ground_truth, "query_id long, vec_id long"
            )
        )
        neighbour_lists = (
            postings.join(pairs, "vec_id").select("query_id", "lists").collect()
        )
        query_rows = np.searchsorted(
            queries["vec_id"].to_numpy(), [query_id for query_id, _ in neighbour_lists]
        )

        def measure_recall(ratio: float) -> float:
            probe_mask = router.lists_to_open(
                queries["vector"].combine_chunks(), ratio, primary_sizes, k
            )
            return np.mean(
                [
                    probe_mask[row, lists].any()
                    for row, (_, lists) in zip(query_rows, neighbour_lists, strict=True)
                ]
            )

        ratios = 1 + np.geomspace(1e-12, 1e12, 2048)
        return float(
            ratios[
                bisect_left(
                    ratios, target_recall, hi=len(ratios) - 1, key=measure_recall
                )
            ]
        )


def exact_neighbours(
    vectors: DataFrame, queries: pa.Table, dimension: int, k: int
) -> DataFrame:
    """Run a single-pass brute-force search for a small set of queries.

    Both inputs use the schema of `select_valid_vectors`, and the output uses that of `VectorIndex.search`.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_matches = None
        for batch in batches:
            batch_matches = _build_shortlists(queries, batch, dimension, k)
            top_matches = (
                batch_matches
                if top_matches is None
                else _merge_shortlists([top_matches, batch_matches], k)
            )
        yield from [] if top_matches is None else [top_matches]

    return _rank_neighbours(
        vectors.select("vec_id", "vector").mapInArrow(
            search_partition, SHORTLIST_SCHEMA
        ),
        k,
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, ROWS_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), ROWS_PER_BATCH)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Stack vectors as zero-padded rows. Components beyond `dimension` would only multiply zeros, so are dropped."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimension]


def _project_to_sphere(matrix: np.ndarray, scale: np.ndarray | float) -> np.ndarray:
    scaled = matrix / scale
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _replicate_to_cells(
    df: DataFrame,
    bucket_col: str,
    n_buckets: np.ndarray,
    replica_col: str,
    n_replicas: np.ndarray,
) -> DataFrame:
    """Hash each row into one bucket per posting list, then replicate it for every value of `replica_col`."""
    bucket_count, replica_count = (
        get(collection_literal(counts.tolist(), "array<int>"), "list")
        for counts in (n_buckets, n_replicas)
    )
    exploded_df = df.select(
        "vec_id", "vector", explode(col("lists").cast("array<int>")).alias("list")
    )
    bucketed_df = exploded_df.withColumn(
        bucket_col, pmod(F.hash("vec_id"), bucket_count)
    )
    return bucketed_df.withColumn(
        replica_col, explode(sequence(lit(0), replica_count - 1))
    )


def _build_shortlists(
    queries: Vectors, candidates: Vectors, dimension: int, k: int
) -> pa.RecordBatch:
    """Return the top `k` candidates for each query.

    Matrix multiplication may round equal vectors differently, so it only preselects the pairs within
    rounding error of the top `k`. These are rescored in a fixed summation order, so all tasks agree.
    """
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = candidates["vec_id"].to_numpy()
    left = _to_matrix(queries["vector"], dimension)
    right = _to_matrix(candidates["vector"], dimension)
    is_not_self = query_ids[:, None] != vec_ids
    approx_scores = np.where(is_not_self, left @ right.T, -np.inf)
    kth_scores = (
        np.partition(approx_scores, -k)[:, -k]
        if len(vec_ids) > k
        else np.full(len(left), -np.inf)
    )
    score_bounds = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1).max(
        initial=0
    )
    rows, columns = np.nonzero(
        is_not_self
        & (
            approx_scores
            >= (kth_scores - 4 * dimension * np.finfo(float).eps * score_bounds)[
                :, None
            ]
        )
    )
    scores = sum(
        left_values[rows] * right_values[columns]
        for left_values, right_values in zip(left.T.copy(), right.T.copy(), strict=True)
    )
    return _top_k_matches(query_ids[rows], vec_ids[columns], scores, k)


def _top_k_matches(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return one row per query, sorted by id, with its top `k` distinct matches."""
    order = np.lexsort((vec_ids, -scores, query_ids))
    is_duplicate = (query_ids[order[1:]] == query_ids[order[:-1]]) & (
        vec_ids[order[1:]] == vec_ids[order[:-1]]
    )
    order = np.delete(order, 1 + np.flatnonzero(is_duplicate))
    unique_query_ids, starts, counts = np.unique(
        query_ids[order], return_index=True, return_counts=True
    )
    offsets = lengths_to_offsets(np.minimum(counts, k))
    top_indices = order[run_indices(starts, np.minimum(counts, k))]
    matches = {
        "vec_ids": list_array(offsets, vec_ids[top_indices]),
        "scores": list_array(offsets, scores[top_indices].astype(float)),
    }
    return pa.record_batch({"query_id": unique_query_ids, **matches})


def _merge_shortlists(shortlists: list[pa.RecordBatch], k: int) -> pa.RecordBatch:
    combined = pa.concat_batches(
        [batch.cast(shortlists[0].schema) for batch in shortlists]
    )
    query_ids = np.repeat(
        combined["query_id"].to_numpy(), combined["vec_ids"].value_lengths().to_numpy()
    )
    return _top_k_matches(
        query_ids,
        combined["vec_ids"].flatten().to_numpy(),
        combined["scores"].flatten().to_numpy(),
        k,
    )


def _rank_neighbours(shortlists: DataFrame, k: int) -> DataFrame:
    """Rank each query's top `k` matches, using a streaming merge to handle any number of shortlists."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            merged = _merge_shortlists([*pending, batch], k)
            pending = [merged[-1:]]
            yield merged[:-1]
        yield from pending

    merged_df = (
        shortlists.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge_partition, SHORTLIST_SCHEMA)
    )
    matches = merged_df.select(
        "query_id", "scores", posexplode("vec_ids").alias("place", "vec_id")
    )
    rank = col("place") + 1
    score = get("scores", "place")
    return matches.select(
        "query_id", rank.alias("rank"), "vec_id", score.alias("score")
    )
