"""Build and search a flat proximity graph over one shard of unit vectors.

Pruning and search follow Subramanya et al., "DiskANN" (2019).
"""

from __future__ import annotations

import numpy as np

from quayside.llm.arrays import lengths_to_offsets, expand_ranges

_ROW_BATCH_SIZE = 128
_MAX_FLOATS_PER_BATCH = 2**18
_BEAM_STEPS_PER_BATCH = 4

# Above this fraction of all possible pairs, one matrix product is faster than gathering each pair.
_DENSITY_THRESHOLD = 1 / 4


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, avoiding overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def paired_dot_products(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the dot product of each pair of rows indexed by ``left`` and ``right``."""
    in_left = np.bincount(left, minlength=len(vectors)) > 0
    if len(left) > _DENSITY_THRESHOLD * in_left.sum() * len(vectors):
        return (vectors[in_left] @ vectors.T)[np.cumsum(in_left)[left] - 1, right]
    products = np.empty(len(left), vectors.dtype)
    batch_size = max(1, _MAX_FLOATS_PER_BATCH // vectors.shape[1])
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", vectors[left[batch]], vectors[right[batch]]
        )
    return products


def build_pruned_edges(
    vectors: np.ndarray, degree: int, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sources and targets of up to ``degree`` edges per vector, sorted by source.

    Half of the candidates are a vector's nearest neighbours. The rest are taken at geometrically
    spaced ranks to provide long-range edges. Robust pruning visits candidates nearest first and
    drops any that is ``alpha`` times closer to an already selected neighbour than to the source.
    """
    if len(vectors) < 2:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    num_near = degree // 2
    far_ranks = (
        np.geomspace(num_near + 1, len(vectors) / 2, degree - num_near)
        .round()
        .astype(np.int64)
        - 1
    )
    ranks = np.unique(
        np.append(np.arange(num_near), far_ranks).clip(max=len(vectors) - 2)
    )
    sources, targets = [], []
    for start in range(0, len(vectors), _ROW_BATCH_SIZE):
        rows = np.arange(start, min(start + _ROW_BATCH_SIZE, len(vectors)))
        # Between unit vectors, one minus the cosine is half the squared distance.
        distances = 1 - vectors[rows] @ vectors.T
        distances[rows - start, rows] = np.inf
        candidates = np.argsort(distances, axis=1)[:, ranks]
        source_distances = np.take_along_axis(distances, candidates, axis=1)
        pair_distances = 1 - vectors[candidates] @ vectors[candidates].transpose(
            0, 2, 1
        )
        keep_mask = np.ones(candidates.shape, bool)
        for i in range(len(ranks) - 1):
            remaining = slice(i + 1, None)
            occluded = (
                alpha**2 * pair_distances[:, i, remaining]
                < source_distances[:, remaining]
            )
            keep_mask[:, remaining] &= ~(occluded & keep_mask[:, i, None])
        sources.append(rows[np.nonzero(keep_mask)[0]])
        targets.append(candidates[keep_mask])
    return np.concatenate(sources), np.concatenate(targets)


class Graph:
    """An undirected proximity graph over unit vectors."""

    def __init__(
        self, vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        self._adjacent = np.zeros((len(vectors), len(vectors)), np.float32)
        self._adjacent[sources, targets] = self._adjacent[targets, sources] = 1
        row_indices, self._neighbours = np.nonzero(self._adjacent)
        self._degrees = np.bincount(row_indices, minlength=len(vectors))
        self._starts = lengths_to_offsets(self._degrees)
        self._vectors = vectors

    def medoid(self, nodes: np.ndarray) -> int:
        """Return the node in ``nodes`` with the highest total cosine similarity to the others."""
        vectors = self._vectors[nodes]
        return nodes[np.argmax(vectors @ vectors.sum(axis=0))]

    def range_search(
        self, queries: np.ndarray, entry: int, cosine: float, beam: int
    ) -> np.ndarray:
        """Return a mask, per query node, of the nodes found with similarity of at least ``cosine``.

        Each search starts at ``entry`` and at the query node itself. It tracks the top ``beam``
        out-of-range nodes and expands them best first. In-range nodes do not count towards the beam
        width, so the search ends only once all of them and the whole beam have been expanded.
        """
        is_match = np.zeros((len(queries), len(self._vectors)), bool)
        for start in range(0, len(queries), _ROW_BATCH_SIZE):
            batch = slice(start, start + _ROW_BATCH_SIZE)
            is_match[batch] = self._search(queries[batch], entry, cosine, beam)
        return is_match

    def _search(
        self, queries: np.ndarray, entry: int, cosine: float, beam: int
    ) -> np.ndarray:
        """Run a vectorized batch of searches, encoding visits as ``query_index * size + node``."""
        size = len(self._vectors)
        visited, is_match = np.zeros((2, len(queries) * size), bool)
        pool = np.empty(0, np.int64)
        scores = np.empty(0)
        is_open = np.empty(0, bool)
        query_offsets = np.arange(len(queries)) * size
        visits = np.union1d(query_offsets + entry, query_offsets + queries)
        while len(visits) or is_open.any():
            visited[visits] = True
            similarity = paired_dot_products(
                self._vectors, queries[visits // size], visits % size
            )
            in_range = similarity >= cosine
            is_match[visits[in_range]] = True

            pool = np.append(pool, visits[~in_range])
            scores = np.append(scores, similarity[~in_range])
            is_open = np.pad(
                is_open, (0, len(pool) - len(is_open)), constant_values=True
            )
            order = np.argsort(4 * (pool // size) - scores)
            top_k = order[_ranks_within_groups(pool[order] // size) < beam]
            pool = pool[top_k]
            scores = scores[top_k]
            is_open = is_open[top_k]

            pending = np.flatnonzero(is_open)
            to_expand = pending[
                _ranks_within_groups(pool[pending] // size) < _BEAM_STEPS_PER_BATCH
            ]
            is_open[to_expand] = False
            visits = self._unseen_neighbours(
                np.append(visits[in_range], pool[to_expand]), visited
            )
        return is_match.reshape(len(queries), size)

    def _unseen_neighbours(self, visits: np.ndarray, visited: np.ndarray) -> np.ndarray:
        """Return the unvisited neighbours of ``visits``.

        Dense frontiers, such as large groups of near duplicates, use a single matrix product.
        """
        nodes = visits % len(self._vectors)
        degrees = self._degrees[nodes]
        reached = np.zeros_like(visited)
        if degrees.sum() > 2 * len(visited):
            reached[visits] = True
            reached = (
                reached.reshape(-1, len(self._vectors)) @ self._adjacent
            ).ravel() > 0
        else:
            neighbours = self._neighbours[expand_ranges(self._starts[nodes], degrees)]
            reached[np.repeat(visits - nodes, degrees) + neighbours] = True
        return np.flatnonzero(reached & ~visited)


def _ranks_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based rank within its group. ``group_ids`` must be ascending."""
    return expand_ranges(0, np.bincount(group_ids))
