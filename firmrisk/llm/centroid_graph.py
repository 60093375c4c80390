"""In-memory part of the vector index: balanced centroids and a nearest-neighbour graph for searching them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from firmrisk.llm.batches import distinct

N_NEAREST_NEIGHBOURS = 16
SPLIT_STEPS, REFINEMENT_STEPS = 4, 4
DISTANCES_PER_BLOCK = 1 << 21


def fit_balanced_centroids(points: np.ndarray, n_lists: int) -> np.ndarray:
    """Fit centroids by balanced bisecting k-means, then refine them with standard k-means.

    Requires at least `n_lists` distinct points.
    """
    centroids = np.array(list(_bisect_clusters(points, n_lists)))
    for _ in range(REFINEMENT_STEPS):
        assignments = np.concatenate(
            [block.argmin(axis=1) for block in _distance_blocks(points, centroids)]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=n_lists)
        np.add.at(sums, assignments, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _bisect_clusters(points: np.ndarray, n_lists: int) -> Iterator[np.ndarray]:
    if n_lists == 1:
        yield points.mean(axis=0)
        return
    n_left = len(points) * (n_lists // 2) // n_lists
    direction = points[0] - points.mean(axis=0)
    for _ in range(SPLIT_STEPS):
        left, right = np.split(np.argsort(points @ direction, kind="stable"), [n_left])
        direction = points[right].mean(axis=0) - points[left].mean(axis=0)
    yield from _bisect_clusters(points[left], n_lists // 2)
    yield from _bisect_clusters(points[right], n_lists - n_lists // 2)


def _distance_blocks(points: np.ndarray, centroids: np.ndarray) -> Iterator[np.ndarray]:
    """Yield row blocks of half the squared point-to-centroid distances, omitting a per-point constant."""
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    block_size = 1 + DISTANCES_PER_BLOCK // len(centroids)
    for start in range(0, len(points), block_size):
        yield half_sq_norms - points[start : start + block_size] @ centroids.T


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids and their adjacency lists, one per row. Graph traversal is vectorized across query points."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray) -> CentroidGraph:
        """Build a nearest-neighbour graph with skip links at index offsets 1, 2, 4, ... to connect distant clusters."""
        n_lists = len(centroids)
        k = min(N_NEAREST_NEIGHBOURS, n_lists - 1)
        nearest = [
            block.argpartition(k)[:, : k + 1]
            for block in _distance_blocks(centroids, centroids)
        ]
        node_ids = np.arange(n_lists)[:, None]
        links = np.sort(
            np.hstack(
                [
                    np.vstack(nearest),
                    (node_ids + (1 << np.arange(n_lists.bit_length()))) % n_lists,
                ]
            )
        )
        return cls(
            centroids, np.where(np.diff(links, prepend=-1) == 0, node_ids, links)
        )

    def nearest(self, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Find up to `beam` approximate nearest centroids per point using best-first search.

        Returns the centroid indices and their distances, nearest first.
        """
        n_points = len(points)
        n_lists = len(self.centroids)
        entry_nodes = np.linspace(
            0, n_lists, min(beam, n_lists), endpoint=False
        ).astype(np.int64)
        candidates = np.tile(entry_nodes, (n_points, 1))
        visited = np.zeros((n_points, n_lists), bool)
        visited[:, entry_nodes] = True
        point_ids = np.repeat(np.arange(n_points), len(entry_nodes))
        distances = self.distances(points, point_ids, candidates.ravel()).reshape(
            candidates.shape
        )
        in_frontier = np.ones(candidates.shape, bool)

        while len(active := np.flatnonzero(in_frontier.any(axis=1))):
            best = in_frontier[active].argmax(axis=1)
            in_frontier[active, best] = False
            neighbours = self.links[candidates[active, best]]
            is_new = ~visited[active[:, None], neighbours]
            visited[active[:, None], neighbours] = True
            new_distances = np.full(neighbours.shape, np.inf)
            new_distances[is_new] = self.distances(
                points, active[is_new.nonzero()[0]], neighbours[is_new]
            )
            order = np.argsort(
                np.hstack([distances[active], new_distances]), kind="stable"
            )[:, : len(entry_nodes)]
            for current, added in (
                (candidates, neighbours),
                (distances, new_distances),
                (in_frontier, is_new),
            ):
                current[active] = np.take_along_axis(
                    np.hstack([current[active], added]), order, axis=1
                )
        return candidates, distances

    def spread(
        self,
        points: np.ndarray,
        radii: np.ndarray,
        point_ids: np.ndarray,
        list_ids: np.ndarray,
    ) -> np.ndarray:
        """Search breadth-first from the (`point_ids`, `list_ids`) pairs through centroids within each point's radius.

        Returns a boolean mask of the centroids reached by each point, including the starting centroids.
        """
        n_lists = len(self.centroids)
        visited, reached = np.zeros((2, len(points) * n_lists), bool)
        frontier = point_ids * n_lists + list_ids
        visited[frontier] = True
        while len(frontier):
            reached[frontier] = True
            point_ids, list_ids = np.divmod(frontier, n_lists)
            neighbours = (point_ids[:, None] * n_lists + self.links[list_ids]).ravel()
            frontier = distinct(neighbours[~visited[neighbours]])
            visited[frontier] = True
            point_ids, list_ids = np.divmod(frontier, n_lists)
            frontier = frontier[
                self.distances(points, point_ids, list_ids) <= radii[point_ids]
            ]
        return reached.reshape(len(points), n_lists)

    def distances(
        self, points: np.ndarray, point_ids: np.ndarray, list_ids: np.ndarray
    ) -> np.ndarray:
        """Compute the Euclidean distance for each (point, centroid) pair."""
        sq_distances = np.empty(len(point_ids))
        block_size = 1 + (1 << 16) // points.shape[1]
        for start in range(0, len(point_ids), block_size):
            block = slice(start, start + block_size)
            differences = points[point_ids[block]] - self.centroids[list_ids[block]]
            sq_distances[block] = np.einsum("ij,ij->i", differences, differences)
        return np.sqrt(sq_distances)
