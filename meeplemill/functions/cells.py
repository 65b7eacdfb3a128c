"""Inverted file (IVF) search: cluster vectors into cells and probe only those nearest a query."""

from collections.abc import Callable

import numpy as np

from meeplemill.functions.batches import sizes_to_offsets, normalize_rows
from meeplemill.functions.selection import top_k_lower_bounds

_CLUSTERING_PASSES = 5
_LANES_PER_CELL = 4


def cluster(vectors: np.ndarray, num_cells: int) -> np.ndarray:
    """Assign each vector to a cell using spherical k-means seeded with evenly spaced vectors."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, num_cells).astype(int)]
    for _ in range(_CLUSTERING_PASSES):
        labels = (vectors @ centroids.astype(vectors.dtype).T).argmax(axis=1)
        centroids = Cells(vectors, labels).centres
    return labels


class Cells:
    """IVF index: vector indices sorted by cell (``order``), and each cell's offset and centroid."""

    def __init__(self, vectors: np.ndarray, labels: np.ndarray):
        self.order = np.argsort(labels, kind="stable")
        self.starts = sizes_to_offsets(np.unique(labels, return_counts=True)[1])
        self.members = np.split(self.order, self.starts[1:-1])
        self.centres = normalize_rows(
            np.array([vectors[indices].sum(axis=0) for indices in self.members])
        )

    def probed(
        self, queries: np.ndarray, sizes: np.ndarray, budgets: np.ndarray
    ) -> np.ndarray:
        """Return a mask selecting each query's nearest cells until their sizes reach its budget."""
        nearest_cells = np.argsort(
            -np.round(queries @ self.centres.T, 9), axis=1, kind="stable"
        )
        ordered_sizes = np.take_along_axis(
            np.broadcast_to(sizes, nearest_cells.shape), nearest_cells, axis=1
        )
        is_probed = np.empty(nearest_cells.shape, bool)
        budget_used = ordered_sizes.cumsum(axis=1) - ordered_sizes
        np.put_along_axis(
            is_probed, nearest_cells, budget_used < budgets[:, None], axis=1
        )
        return is_probed & (sizes > 0)

    def contenders(
        self,
        is_probed: np.ndarray,
        k_per_query: np.ndarray,
        score_fn: Callable[[np.ndarray, int], np.ndarray],
    ) -> tuple[np.ndarray, ...]:
        """Return query indices, vector indices and scores of the top-k candidates in probed cells.

        ``score_fn(query_indices, cell)`` scores the given queries against one cell's members.
        """
        lane_maxima = np.full((*is_probed.shape, _LANES_PER_CELL), -np.inf)
        scored_cells = []
        for cell in np.flatnonzero(is_probed.any(axis=0)):
            query_indices = np.flatnonzero(is_probed[:, cell])
            scores = score_fn(query_indices, cell)
            lane_starts = range(
                0, scores.shape[1], -(-scores.shape[1] // _LANES_PER_CELL)
            )
            lane_maxima[query_indices, cell, : len(lane_starts)] = np.maximum.reduceat(
                scores, lane_starts, axis=1
            )
            scored_cells.append((query_indices, self.members[cell], scores))
        lower_bounds = top_k_lower_bounds(
            lane_maxima.reshape(len(k_per_query), -1), k_per_query
        )
        candidates = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for query_indices, members, scores in scored_cells:
            rows, columns = np.divmod(
                np.flatnonzero(scores >= lower_bounds[query_indices]), len(members)
            )
            candidates.append(
                (query_indices[rows], members[columns], scores[rows, columns])
            )
        return tuple(map(np.concatenate, zip(*candidates)))
