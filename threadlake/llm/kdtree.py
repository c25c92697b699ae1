"""A balanced kd-tree over low-dimensional points."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np


class KdTree:
    """A kd-tree that splits each node at the median of its widest axis, up to ``depth`` levels.

    Each leaf has point indices in ``members`` and a bounding box from ``lows`` to ``highs``. The
    boxes partition the whole space, so a tree fitted to a sample can assign any point to a leaf.
    """

    def __init__(self, points: np.ndarray, depth: int):
        self.points = points
        self.members = [np.arange(len(points))]
        self.lows, self.highs = np.full(
            (2, 1, points.shape[1]), [[[-np.inf]], [[np.inf]]]
        )
        self._levels = []
        while len(self._levels) < depth and 2 * len(self.members) <= len(points):
            self._split_leaves()

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        leaves = np.zeros(len(points), np.int64)
        rows = np.arange(len(points))
        for axes, thresholds in self._levels:
            leaves = 2 * leaves + (points[rows, axes[leaves]] >= thresholds[leaves])
        return leaves

    def gaps(self, point: np.ndarray) -> np.ndarray:
        """Return the squared distance from a point to each leaf's bounding box."""
        return ((np.clip(point, self.lows, self.highs) - point) ** 2).sum(axis=1)

    def boxes_within(
        self, points: np.ndarray, squared_radius: float, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the nodes within ``squared_radius`` of each point, at its level in ``depths``.

        Returns parallel arrays of row indices into ``points`` and node indices. The first entries
        pair each point, in input order, with the node that contains it. Branches outside the radius
        are pruned.
        """
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        offsets = np.zeros(points.shape)
        for level, (axes, thresholds) in enumerate(self._levels):
            split_offsets = points[rows, axes[nodes]] - thresholds[nodes]
            should_descend = depths[rows] > level
            sibling_offsets = offsets.copy()
            sibling_offsets[np.arange(len(rows)), axes[nodes]] = split_offsets
            visit_sibling = should_descend & (
                np.einsum("ij,ij->i", sibling_offsets, sibling_offsets)
                <= squared_radius
            )
            nodes = np.where(should_descend, 2 * nodes + (split_offsets >= 0), nodes)
            rows = np.concatenate([rows, rows[visit_sibling]])
            nodes = np.concatenate([nodes, nodes[visit_sibling] ^ 1])
            offsets = np.concatenate([offsets, sibling_offsets[visit_sibling]])
        return rows, nodes

    def nearest_first(
        self, point: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Yield all points in batches of increasing distance from ``point``, visiting leaves lazily.

        Each batch is a tuple of point indices, their squared distances, and a lower bound on the
        squared distance of all points in later batches.
        """
        leaf_distances = self.gaps(point)
        leaf_order, num_visited = np.argsort(leaf_distances), 0
        pending = np.empty(0, np.int64)
        distances = np.empty(0)
        while num_visited < len(leaf_order):
            new_indices = np.concatenate(
                [
                    self.members[leaf]
                    for leaf in leaf_order[num_visited : 2 * num_visited + 1]
                ]
            )
            num_visited = 2 * num_visited + 1
            offsets = self.points.take(new_indices, axis=0) - point
            pending = np.concatenate([pending, new_indices])
            distances = np.concatenate(
                [distances, np.einsum("ij,ij->i", offsets, offsets)]
            )
            lower_bound = (
                leaf_distances[leaf_order[num_visited]]
                if num_visited < len(leaf_order)
                else np.inf
            )
            is_ready = distances <= lower_bound
            yield pending[is_ready], distances[is_ready], lower_bound
            pending = pending[~is_ready]
            distances = distances[~is_ready]

    def within(
        self, point: np.ndarray, squared_radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and squared distances of the points within ``squared_radius`` of ``point``.

        Only leaves within the radius are scanned, with one matrix-vector product per run of
        consecutive leaves.
        """
        leaf_starts, members, points, squared_norms = self._in_leaf_order
        run_boundaries = np.diff(
            self.gaps(point) <= squared_radius, prepend=False, append=False
        )
        runs = [slice(*run) for run in leaf_starts[run_boundaries].reshape(-1, 2)]
        distances = np.concatenate(
            [squared_norms[run] - 2 * (points[run] @ point) for run in runs]
        )
        distances += point @ point
        matches = np.flatnonzero(distances <= squared_radius)
        return (
            np.concatenate([members[run] for run in runs])[matches],
            distances[matches],
        )

    @cached_property
    def _in_leaf_order(self) -> tuple[np.ndarray, ...]:
        """Leaf start offsets, followed by the indices, points and squared norms in leaf order."""
        members = np.concatenate(self.members)
        points = self.points[members]
        return (
            np.cumsum([0, *map(len, self.members)]),
            members,
            points,
            (points**2).sum(axis=1),
        )

    def _split_leaves(self) -> None:
        children, axes, thresholds = [], [], []
        for members in self.members:
            axis = np.ptp(self.points[members], axis=0).argmax()
            middle = len(members) // 2
            members = members[np.argsort(self.points[members, axis], kind="stable")]
            children += [members[:middle], members[middle:]]
            axes.append(axis)
            thresholds.append(self.points[members[middle], axis])
        left_children = 2 * np.arange(len(axes))
        self.lows, self.highs = self.lows.repeat(2, axis=0), self.highs.repeat(
            2, axis=0
        )
        self.highs[left_children, axes] = self.lows[left_children + 1, axes] = (
            thresholds
        )
        self.members = children
        self._levels.append((np.array(axes), np.array(thresholds)))
