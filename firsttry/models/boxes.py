"""A k-d tree with bounding boxes, for assigning rows to cells and searching within a cell."""

from dataclasses import dataclass

import numpy as np


def squared_norm(differences: np.ndarray) -> np.ndarray:
    """Return the sum of squares along the first axis, accumulated strictly in order.

    A fixed summation order keeps distance ties exact, and ensures that rounding never makes the
    distance to a box exceed the distance to a point inside it.
    """
    return sum(difference * difference for difference in differences)


@dataclass(frozen=True)
class Partition:
    """A k-d tree. Node n has children ``left[n]`` and ``left[n] + 1``; ``left`` is 0 for a leaf."""

    axis: np.ndarray
    cut: np.ndarray
    left: np.ndarray

    @staticmethod
    def of(points: np.ndarray, leaf_size: int) -> "Partition":
        """Build a tree by splitting ``points`` at the median of the highest-variance axis.

        A node becomes a leaf once it has at most ``leaf_size`` points or all are identical.
        """
        subsets, nodes = [points], []
        while len(nodes) < len(subsets):
            subset, subsets[len(nodes)] = subsets[len(nodes)], None
            if (
                len(subset) <= leaf_size
                or not (is_splittable := np.ptp(subset, axis=0) > 0).any()
            ):
                nodes.append((0, 0.0, 0))
                continue
            axis = np.where(is_splittable, subset.std(axis=0), -1).argmax()
            values = subset[:, axis]
            threshold = min(np.median(values), np.nextafter(values.max(), -np.inf))
            nodes.append((axis, threshold, len(subsets)))
            subsets += [subset[values <= threshold], subset[values > threshold]]
        return Partition(*map(np.array, zip(*nodes)))

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        node = np.zeros(len(points), np.int64)
        while len(active := np.flatnonzero(self.left[node])):
            current = node[active]
            node[active] = self.left[current] + (
                points[active, self.axis[current]] > self.cut[current]
            )
        return node


class BoundingBoxes:
    """The row count and minimum bounding box of each node in a k-d tree."""

    def __init__(
        self,
        partition: Partition,
        leaves: np.ndarray,
        counts: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ):
        self.left = partition.left
        self.count = np.zeros(len(self.left), np.int64)
        self.low = np.full((len(self.left), low.shape[1]), np.inf)
        self.high = -self.low
        self.count[leaves], self.low[leaves], self.high[leaves] = counts, low, high
        for node in np.flatnonzero(self.left)[::-1]:
            children = slice(self.left[node], self.left[node] + 2)
            self.count[node] = self.count[children].sum()
            self.low[node], self.high[node] = self.low[children].min(0), self.high[
                children
            ].max(0)

    def home(self, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """For each point, return a nearby leaf and a squared radius guaranteed to contain k rows."""
        node, deepest_with_k = np.zeros((2, len(points)), np.int64)
        while len(active := np.flatnonzero(self.left[node])):
            left = self.left[node[active]]
            active_points = points[active]
            node[active] = left + (
                self._gap(active_points, left + 1) < self._gap(active_points, left)
            )
            deepest_with_k = np.where(self.count[node] >= k, node, deepest_with_k)
        to_far_corner = np.maximum(
            points - self.low[deepest_with_k], self.high[deepest_with_k] - points
        )
        return node, squared_norm(to_far_corner.T)

    def within(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (point index, leaf) pairs for all non-empty leaves within each point's radius."""
        point_idx = np.arange(len(points))
        node = np.zeros(len(points), np.int64)
        pairs = [(point_idx[:0], node[:0])]
        while len(point_idx):
            in_range = (
                self._gap(points[point_idx], node) <= squared_radii[point_idx]
            ) & (self.count[node] > 0)
            point_idx = point_idx[in_range]
            node = node[in_range]
            is_leaf = self.left[node] == 0
            pairs.append((point_idx[is_leaf], node[is_leaf]))
            point_idx = point_idx[~is_leaf].repeat(2)
            node = (self.left[node[~is_leaf], None] + (0, 1)).ravel()
        return tuple(np.concatenate(column) for column in zip(*pairs))

    def _gap(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        axis_distances = np.maximum(self.low[nodes] - points, points - self.high[nodes])
        return squared_norm(np.maximum(axis_distances, 0).T)
