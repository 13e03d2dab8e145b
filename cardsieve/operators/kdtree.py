"""A median-split k-d tree for NumPy arrays.

The nearest neighbour search uses it at two levels: to partition a table into cells that serve as Spark shuffle
keys, and to split each cell into small leaves within a task.
"""

import numpy as np

LEAF_SIZE = 24
PAIRS_PER_STEP = 1 << 24


def length(vectors: np.ndarray) -> np.ndarray:
    """Return the Euclidean norm along the last axis, summing in a fixed order so that rounding preserves ties."""
    sum_squares = np.zeros(vectors.shape[:-1])
    for axis in range(vectors.shape[-1]):
        sum_squares += vectors[..., axis] * vectors[..., axis]
    return np.sqrt(sum_squares)


def _tiebreak(points: np.ndarray) -> np.ndarray:
    """Return a secondary sort key so that points sharing a coordinate value can still be split."""
    return sum(points[..., axis] * np.pi**-axis for axis in range(points.shape[-1]))


class SplitTree:
    """A k-d tree stored as a complete binary tree. Node n has children 2n and 2n + 1; leaves are indexed from 0."""

    def __init__(self, depth: int):
        self.depth = depth
        self.axis = np.zeros(1 << depth, dtype=np.int64)
        self.cut = np.zeros(1 << depth)
        self.tie = np.zeros(1 << depth)

    def fit(self, points: np.ndarray) -> np.ndarray:
        """Split the points at the median ``depth`` times and return each leaf's point indices, padded with -1."""
        num_leaves = 1 << self.depth
        padding = np.linspace(0, len(points) - 1, -len(points) % num_leaves).astype(
            np.int64
        )
        padded = np.concatenate([points, points[padding]])
        tiebreakers = _tiebreak(padded)
        indices = np.arange(len(padded)).reshape(1, -1)
        while len(indices) < num_leaves:
            nodes = slice(len(indices), 2 * len(indices))
            quantiles = np.quantile(
                padded[indices[:, :: max(1, indices.shape[1] // 64)]],
                [0.1, 0.9],
                axis=1,
            )
            axis = (quantiles[1] - quantiles[0]).argmax(axis=1)
            order = np.lexsort((tiebreakers[indices], padded[indices, axis[:, None]]))
            indices = np.take_along_axis(indices, order, axis=1).reshape(
                2 * len(indices), -1
            )
            median_idx = indices[1::2, 0]
            self.axis[nodes], self.cut[nodes], self.tie[nodes] = (
                axis,
                padded[median_idx, axis],
                tiebreakers[median_idx],
            )
        return np.where(indices < len(points), indices, -1)

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        point_idx = np.arange(len(points))
        node = np.ones(len(points), dtype=np.int64)
        tiebreakers = _tiebreak(points)
        for _ in range(self.depth):
            value = points[point_idx, self.axis[node]]
            threshold = self.cut[node]
            node = 2 * node + (
                (value > threshold)
                | ((value == threshold) & (tiebreakers >= self.tie[node]))
            )
        return node - (1 << self.depth)

    def within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return point and leaf indices, sorted by point, for every leaf that intersects a point's search radius."""
        point_idx = np.arange(len(points))
        node = np.ones(len(points), dtype=np.int64)
        offsets = np.zeros(points.shape)
        for _ in range(self.depth):
            split_offset = points[point_idx, self.axis[node]] - self.cut[node]
            near_child = 2 * node + (split_offset > 0)
            far_offsets = offsets.copy()
            far_offsets[np.arange(len(point_idx)), self.axis[node]] = split_offset
            far_in_radius = length(far_offsets) <= radius[point_idx]
            point_idx = np.concatenate([point_idx, point_idx[far_in_radius]])
            node = np.concatenate([near_child, near_child[far_in_radius] ^ 1])
            offsets = np.concatenate([offsets, far_offsets[far_in_radius]])
        order = np.argsort(point_idx, kind="stable")
        return point_idx[order], node[order] - (1 << self.depth)


def find_nearest_neighbors(
    points: np.ndarray, queries: np.ndarray, radius: np.ndarray, count: int
) -> list[np.ndarray]:
    """Find up to ``count`` nearest points within each query point's radius.

    Returns arrays of query indices, point indices and distances, sorted by query, then distance, then point index.
    """
    tree = SplitTree(
        max(0, (len(points) // max(LEAF_SIZE, 2 * count)).bit_length() - 1)
    )
    leaf_members = tree.fit(points)
    leaf_points = np.where(leaf_members[..., None] >= 0, points[leaf_members], np.inf)
    results = []
    batch_size = max(16, min(4096, PAIRS_PER_STEP // len(points)))
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        batch_radius = radius[start : start + batch_size]
        if leaf_members.shape[1] >= count:
            same_leaf_distances = length(leaf_points[tree.home(batch)] - batch[:, None])
            batch_radius = np.minimum(
                batch_radius,
                np.partition(same_leaf_distances, count - 1, axis=1)[:, count - 1],
            )
        query_idx, leaf_idx = tree.within(batch, batch_radius)
        distances = length(leaf_points[leaf_idx] - batch[query_idx, None])
        pair, slot = np.nonzero(
            (distances <= batch_radius[query_idx, None]) & (leaf_members[leaf_idx] >= 0)
        )
        query_idx = query_idx[pair]
        point_idx = leaf_members[leaf_idx[pair], slot]
        distance = distances[pair, slot]
        order = np.lexsort((point_idx, distance, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < count
        ]
        results.append((query_idx[top_k] + start, point_idx[top_k], distance[top_k]))
    return [np.concatenate(arrays) for arrays in zip(*results)]
