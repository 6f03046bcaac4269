"""Cover trees over integer vectors, with dual-tree maximum inner product search."""

from collections import deque
from typing import NamedTuple

import numpy as np

from cardflow.llm.arrays import counts_to_offsets, concat_ranges, runs

# The factor by which the covering radius shrinks from one level to the next.
BASE = 1.25
NO_SCORE = np.iinfo(np.int64).min

_FIRST_SCORED, _SCORED_AT_ONCE = 256, 1024


class CoverTree(NamedTuple):
    """An array-backed cover tree. Node 0 is the root, and each node covers `points[first:end]`.

    A node has `n_children` consecutive children starting at index `child`. The first child shares
    its parent's center. Child centers are more than `radius / BASE` apart and cover the parent's
    points within that distance. A node of identical points is split in half. Nodes with at most
    `leaf_size` points are leaves.
    """

    ids: np.ndarray
    points: np.ndarray
    centers: np.ndarray
    radius: np.ndarray
    longest: np.ndarray
    first: np.ndarray
    end: np.ndarray
    child: np.ndarray
    n_children: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> "CoverTree":
        float_points = points.astype(float)
        order, nodes = np.arange(len(points)), []
        queue, n_nodes = deque([(0, 0, len(points))]), 1
        while queue:
            center, start, end = queue.popleft()
            members = order[start:end].copy()
            centered = float_points[members] - float_points[center]
            radius = np.linalg.norm(centered, axis=1).max()
            max_norm = np.linalg.norm(float_points[members], axis=1).max()
            centers = []
            if len(members) > leaf_size:
                new_centers, assignments = (
                    _select_farthest_point_centers(centered, radius / BASE)
                    if radius
                    else _split_in_half(len(members))
                )
                centers = [center, *members[new_centers]]
                order[start:end] = members[np.argsort(assignments, kind="stable")]
                offsets = start + counts_to_offsets(np.bincount(assignments))
                queue.extend(zip(centers, offsets, offsets[1:]))
            nodes.append(
                (
                    float_points[center],
                    radius,
                    max_norm,
                    start,
                    end,
                    n_nodes,
                    len(centers),
                )
            )
            n_nodes += len(centers)
        return cls(ids[order], points[order], *map(np.array, zip(*nodes)))

    def children(self, nodes: np.ndarray | list[int]) -> np.ndarray:
        return concat_ranges(self.child[nodes], self.n_children[nodes])


def _select_farthest_point_centers(
    points: np.ndarray, radius: float
) -> tuple[list[int], np.ndarray]:
    """Run farthest-first traversal from the origin until all points are within `radius` of a center.

    Returns the indices of the added centers and each point's nearest center, where 0 is the origin.
    """
    sq_norms = np.einsum("ij,ij->i", points, points)
    min_sq_dists = sq_norms.copy()
    assignments = np.zeros(len(points), np.int64)
    centers = []
    while min_sq_dists[farthest := min_sq_dists.argmax()] > radius**2:
        centers.append(farthest)
        sq_dists = sq_norms + sq_norms[farthest] - 2 * (points @ points[farthest])
        assignments[sq_dists < min_sq_dists] = len(centers)
        min_sq_dists = np.minimum(min_sq_dists, sq_dists)
    return centers, assignments


def _split_in_half(count: int) -> tuple[list[int], np.ndarray]:
    return [count - 1], 2 * np.arange(count) // count


def _inner_products(
    queries: np.ndarray, points: np.ndarray, max_magnitude: float
) -> np.ndarray:
    """Compute pairwise inner products in the fastest dtype exact for partial sums up to `max_magnitude`."""
    if max_magnitude < 2**62:
        dtype = float if max_magnitude < 2**52 else np.int64
        return (queries.astype(dtype) @ points.astype(dtype).T).astype(np.int64)
    bigint_products = queries.astype(object) @ points.astype(object).T
    return np.clip(bigint_products, NO_SCORE + 1, -NO_SCORE - 1).astype(np.int64)


class DualTreeSearch:
    """Track the top-`k` `scores` and `ids` for each query across all data trees visited so far.

    The traversal and pruning bound follow Curtin and Ram, "Dual-tree fast exact max-kernel
    search" (2014). A query never matches its own id. `scored` counts the inner products computed.
    """

    def __init__(self, queries: CoverTree, k: int):
        self.queries, self.k = queries, k
        self.scores = np.full((len(queries.ids), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.scored = 0

    def visit(self, data_tree: CoverTree) -> None:
        """Traverse both trees, tracking the data nodes not yet pruned for each query node."""
        stack = [(0, np.zeros(1, np.int64))]
        while stack:
            query_node, data_nodes = stack.pop()
            bounds = self._bounds(query_node, data_tree, data_nodes)
            data_nodes = data_nodes[
                np.argsort(-bounds)[
                    : np.count_nonzero(bounds >= self._worst(query_node))
                ]
            ]
            if len(data_nodes):
                expand = (
                    self._split_larger
                    if self.queries.n_children[query_node]
                    else self._try_best
                )
                stack.extend(expand(query_node, data_tree, data_nodes))

    def _split_larger(
        self, query_node: int, data_tree: CoverTree, data_nodes: np.ndarray
    ) -> list[tuple]:
        should_split = (data_tree.n_children[data_nodes] > 0) & (
            data_tree.radius[data_nodes] > self.queries.radius[query_node]
        )
        if should_split.any():
            return [
                (
                    query_node,
                    np.append(
                        data_nodes[~should_split],
                        data_tree.children(data_nodes[should_split]),
                    ),
                )
            ]
        return [(child, data_nodes) for child in self.queries.children([query_node])]

    def _try_best(
        self, query_node: int, data_tree: CoverTree, data_nodes: np.ndarray
    ) -> list[tuple]:
        """Score or expand the highest-bound nodes first, which may raise the pruning threshold."""
        cumulative_sizes = np.cumsum(
            data_tree.end[data_nodes] - data_tree.first[data_nodes]
        )
        has_threshold = self._worst(query_node) > NO_SCORE
        count = (
            np.searchsorted(
                cumulative_sizes, _SCORED_AT_ONCE if has_threshold else _FIRST_SCORED
            )
            + 1
        )
        best_nodes = data_nodes[:count]
        remaining_nodes = data_nodes[count:]
        if len(leaves := best_nodes[data_tree.n_children[best_nodes] == 0]):
            self._score(query_node, data_tree, leaves)
        return [
            (query_node, remaining_nodes),
            (query_node, data_tree.children(best_nodes)),
        ]

    def _rows(self, query_node: int) -> slice:
        return slice(self.queries.first[query_node], self.queries.end[query_node])

    def _worst(self, query_node: int) -> int:
        """Return the pruning threshold: the lowest `k`th-best score among the node's queries."""
        return self.scores[self._rows(query_node), -1].min()

    def _bounds(
        self, query_node: int, data_tree: CoverTree, data_nodes: np.ndarray
    ) -> np.ndarray:
        """Return, per data node, an upper bound on its points' scores against the node's queries."""
        center = self.queries.centers[query_node]
        radius = self.queries.radius[query_node]
        centers = data_tree.centers[data_nodes]
        radii = data_tree.radius[data_nodes]
        slack = radius * np.linalg.norm(centers, axis=1) + radii * (
            np.linalg.norm(center) + radius
        )
        norm_bound = self.queries.longest[query_node] * data_tree.longest[data_nodes]
        tolerance = 1e-9 * norm_bound
        return np.maximum(
            np.minimum(centers @ center + slack, norm_bound) + tolerance, NO_SCORE
        )

    def _score(self, query_node: int, data_tree: CoverTree, leaves: np.ndarray) -> None:
        rows = self._rows(query_node)
        columns = concat_ranges(
            data_tree.first[leaves], data_tree.end[leaves] - data_tree.first[leaves]
        )
        max_magnitude = (
            self.queries.longest[query_node] * data_tree.longest[leaves].max()
        )
        scores = _inner_products(
            self.queries.points[rows], data_tree.points[columns], max_magnitude
        )
        ids = data_tree.ids[columns]
        scores[self.queries.ids[rows, None] == ids] = NO_SCORE
        self.scored += scores.size
        threshold = self.scores[rows, -1:]
        if len(columns) > self.k and self._worst(query_node) == NO_SCORE:
            threshold = np.partition(scores, -self.k, axis=1)[:, -self.k, None]
        row, column = np.nonzero(scores >= threshold)
        query_indices = np.concatenate((np.repeat(np.arange(len(scores)), self.k), row))
        all_scores = np.concatenate((self.scores[rows].ravel(), scores[row, column]))
        all_ids = np.concatenate((self.ids[rows].ravel(), ids[column]))
        order = np.lexsort((all_ids, ~all_scores, query_indices))
        top_k = order[runs(query_indices[order])[0][:, None] + np.arange(self.k)]
        self.scores[rows], self.ids[rows] = all_scores[top_k], all_ids[top_k]
