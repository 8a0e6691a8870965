"""NumPy search kernels for a single tile: a bounded cell of training points and a bounded batch of queries.

Arrays store one record per column, so `points[i]` is coordinate `i` of every record.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from nearvote.operators.search.distances import Distance, Minkowski, norm, add_tolerance

LEAF_POINTS = 256
# Compute in blocks of about this many values so that they fit in the CPU cache.
BLOCK_VALUES = 1 << 16
PENDING_PAIRS = 1 << 20
# Leaves are searched in expanding rings, given as fractions of the search bound. Each ring tightens it for the next.
RINGS = (0.35, 1.0)


@dataclass
class Box:
    """A k-d tree node: its point indices, its bounding box, and its two children, split at `cut` along `axis`."""

    members: np.ndarray
    low: np.ndarray
    high: np.ndarray
    axis: int = 0
    cut: float = np.nan
    halves: tuple[Box, ...] = ()

    def gap(self, coords: np.ndarray, order: float) -> np.ndarray:
        """Return the minimum distance from each point in `coords` to the bounding box."""
        return norm(coords - coords.clip(self.low, self.high), order)

    def span(self, coords: np.ndarray, order: float) -> np.ndarray:
        """Return the distance from each point in `coords` to the farthest corner of the bounding box."""
        return norm(np.maximum(coords - self.low, self.high - coords), order)


def build_kd_tree(
    coords: np.ndarray, max_leaf_size: int, least: int = 1, max_depth: float = np.inf
) -> Box:
    """Build a k-d tree by splitting the points into leaves of at most `max_leaf_size` and at least `least` points.

    Statistics for a large node are computed a few axes at a time. Every node's `members` is a view of one shared array.
    """

    def build_node(members, depth):
        should_split = len(members) > max_leaf_size and depth < max_depth
        step = max(1, BLOCK_VALUES // len(members))
        (low, high), variances = np.empty((2, len(coords), 1)), np.empty(len(coords))
        for axes in (
            slice(start, start + step) for start in range(0, len(coords), step)
        ):
            values = coords[axes].take(members, axis=1)
            low[axes, 0], high[axes, 0] = values.min(axis=1), values.max(axis=1)
            if should_split:
                variances[axes] = values.var(axis=1)
        node = Box(members, low, high)
        if should_split:
            stack.append((node, variances, depth))
        return node

    stack = []
    root = build_node(np.arange(coords.shape[1]), 0)
    while stack:
        node, variances, depth = stack.pop()
        for axis in np.argsort(-variances):
            values = coords[axis, node.members]
            is_left = _split_at_median(values)
            if least <= (n_left := is_left.sum()) <= len(is_left) - least:
                left_max = values[is_left].max()
                right_min = values[~is_left].min()
                node.axis, node.cut = int(axis), float(
                    np.clip(
                        left_max / 2 + right_min / 2,
                        left_max,
                        np.nextafter(right_min, left_max),
                    )
                )
                node.members[:] = np.append(
                    node.members[is_left], node.members[~is_left]
                )
                node.halves = (
                    build_node(node.members[:n_left], depth + 1),
                    build_node(node.members[n_left:], depth + 1),
                )
                break
    return root


def _split_at_median(values: np.ndarray) -> np.ndarray:
    """Return the left mask of the most balanced split that keeps equal values together, so children never overlap."""
    median = np.partition(values, len(values) // 2)[len(values) // 2]
    return min(
        values < median,
        values <= median,
        key=lambda mask: abs(2 * np.count_nonzero(mask) - len(values)),
    )


def search_tree(
    points: np.ndarray, k: int, distance: Distance, n_queries: float = np.inf
) -> Box:
    """Build the k-d tree that a `TileSearch` traverses. It can be reused across searches over the same points.

    The cost of small leaves is only amortized over many queries, so a low `n_queries` gives larger leaves.
    """
    n_axes = distance.axes(len(points))
    # Pruning is less effective in higher dimensions, where fewer, larger leaves perform better.
    leaf_size = LEAF_POINTS * np.clip(
        max(n_axes**2 // 32, np.sqrt(points.shape[1] / n_queries) // 2), 1, 16
    )
    return build_kd_tree(points[:n_axes], max(leaf_size, 4 * k), least=k)


class TileSearch:
    """Find each query's `k` nearest points within its `radius`, which shrinks to the k-th distance found so far."""

    def __init__(
        self,
        points: np.ndarray,
        queries: np.ndarray,
        radius: np.ndarray,
        k: int,
        distance: Distance,
    ):
        self.points = points
        self.queries = queries
        self.radius = radius.copy()
        self.k = k
        self.distance = distance
        self._axes = distance.axes(len(points))
        self._found = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        self._unranked = 0

    def run(
        self, tolerance: np.ndarray | float = 0.0, root: Box | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query index, point index, distance) arrays sorted by query and rank. Ties go to the earlier point.

        A query with a `tolerance` skips nodes beyond 1 / (1 + tolerance) of its search bound.
        `root` is an optional prebuilt `search_tree` of the points.
        """
        root = root or search_tree(self.points, self.k, self.distance)
        seed_leaf_ids = np.full(len(self.radius), -1)
        for leaf, rows in self._home_boxes(root, np.flatnonzero(np.isinf(self.radius))):
            seed_leaf_ids[rows] = leaf.members[0]
            self._search_box(leaf, rows, sets_radius=len(leaf.members) >= self.k)
        if np.isinf(self.radius).any():
            # A query whose closest points are ineligible gets its radius from the other points in its leaf.
            self._rank()

        inner_bound = np.full(len(seed_leaf_ids), -1.0)
        for fraction in RINGS:
            outer_bound = self.distance.reach(self.radius, self.queries) * np.minimum(
                fraction, 1 / (1 + tolerance)
            )
            for leaf, rows, min_distances in self._boxes_within(root, outer_bound):
                self._search_box(
                    leaf,
                    rows[
                        (min_distances > inner_bound[rows])
                        & (seed_leaf_ids[rows] != leaf.members[0])
                    ],
                )
            inner_bound = np.maximum(inner_bound, outer_bound)
            self._rank()
        return self._found[0]

    def _home_boxes(
        self, root: Box, rows: np.ndarray
    ) -> Iterator[tuple[Box, np.ndarray]]:
        """Yield each leaf with the query indices from `rows` that fall in it."""
        stack = [(root, rows)]
        while stack:
            node, rows = stack.pop()
            if not node.halves:
                yield node, rows
            elif len(rows):
                is_left = self.queries[node.axis, rows] <= node.cut
                stack += zip(node.halves, (rows[is_left], rows[~is_left]))

    def _boxes_within(
        self, root: Box, search_bound: np.ndarray
    ) -> Iterator[tuple[Box, np.ndarray, np.ndarray]]:
        """Yield each leaf with the indices of the queries within `search_bound` of it and their distances to it."""
        stack = [(root, np.arange(len(search_bound)), self.queries[: self._axes])]
        while stack:
            node, rows, query_coords = stack.pop()
            min_distances = node.gap(query_coords, self.distance.order)
            in_range = np.flatnonzero(min_distances <= search_bound[rows])
            if not node.halves:
                yield node, rows[in_range], min_distances[in_range]
            elif len(in_range):
                rows, query_coords = rows[in_range], query_coords.take(in_range, axis=1)
                stack += [(child, rows, query_coords) for child in node.halves]

    def _search_box(
        self, leaf: Box, rows: np.ndarray, sets_radius: bool = False
    ) -> None:
        """Prune the leaf's points by distance lower bound, then compute exact distances for the remaining pairs."""
        leaf_points = self.points.take(leaf.members, axis=1)
        order = self.distance.order
        for block in _blocks(rows, len(leaf.members)):
            block_queries = self.queries.take(block, axis=1)
            lower_bounds = _distance_lower_bounds(
                block_queries[: self._axes], leaf_points[: self._axes], order
            )
            if sets_radius:
                n_seeds = min(3 * self.k + 4, len(leaf.members))
                seed_idx = lower_bounds.argpartition(n_seeds - 1, axis=1)[:, :n_seeds]
                seed_distances = np.sort(
                    self.distance.between(
                        block_queries[:, :, None], leaf_points.take(seed_idx, axis=1)
                    ),
                    axis=1,
                )
                self.radius[block] = np.fmin(seed_distances[:, self.k - 1], np.inf)
            search_bound = self.distance.reach(self.radius[block], block_queries)[
                :, None
            ]
            for pairs in _blocks(
                np.flatnonzero(
                    ~(
                        lower_bounds
                        > (search_bound * search_bound if order == 2 else search_bound)
                    )
                ),
                len(leaf_points),
            ):
                query_idx, point_idx = np.divmod(pairs, len(leaf.members))
                distances = self.distance.between(
                    block_queries.take(query_idx, axis=1),
                    leaf_points.take(point_idx, axis=1),
                )
                self._offer(block[query_idx], leaf.members[point_idx], distances)

    def _offer(
        self, query_idx: np.ndarray, point_idx: np.ndarray, length: np.ndarray
    ) -> None:
        in_range = np.flatnonzero(length <= self.radius[query_idx])
        self._found.append((query_idx[in_range], point_idx[in_range], length[in_range]))
        self._unranked += len(in_range)
        if self._unranked > PENDING_PAIRS:
            self._rank()

    def _rank(self) -> None:
        """Keep the top `k` pairs per query. Sorting packed integer keys matches `np.lexsort` but is much faster."""
        query_idx, point_idx, distances = map(np.concatenate, zip(*self._found))
        positions = np.arange(len(query_idx))
        n_pairs = max(len(query_idx), 1)
        distance_order = (
            np.unique(distances, return_inverse=True)[1] * self.points.shape[1]
            + point_idx
        ).argsort()
        order = distance_order[
            np.sort(query_idx[distance_order] * n_pairs + positions) % n_pairs
        ]
        rank = positions - query_idx[order].searchsorted(query_idx[order])
        kth = order[rank == self.k - 1]
        top_k = order[rank < self.k]
        self.radius[query_idx[kth]] = distances[kth]
        self._found, self._unranked = [
            (query_idx[top_k], point_idx[top_k], distances[top_k])
        ], 0


def _distance_lower_bounds(
    query_coords: np.ndarray, point_coords: np.ndarray, order: float
) -> np.ndarray:
    """Return a lower bound on the distance of every (query, point) pair, or on the squared distance if `order` is 2.

    Squared distances come from a single matrix product, minus a margin for floating-point error.
    """
    if order != 2:
        return norm((q[:, None] - p for q, p in zip(query_coords, point_coords)), order)
    query_coords, point_coords = (
        query_coords - point_coords[:, :1],
        point_coords - point_coords[:, :1],
    )
    safety_factor = 1 - 8 * (len(query_coords) + 8) * np.finfo(float).eps
    left = np.vstack(
        [
            -2 * query_coords,
            safety_factor * np.square(query_coords).sum(axis=0),
            np.ones(query_coords.shape[1]),
        ]
    )
    right = np.vstack(
        [
            point_coords,
            np.ones(point_coords.shape[1]),
            safety_factor * np.square(point_coords).sum(axis=0),
        ]
    )
    if not left[-2].max() + right[-1].max() < np.finfo(float).max / 4:
        return np.zeros((query_coords.shape[1], point_coords.shape[1]))
    return left.T @ right


def _blocks(rows: np.ndarray, values_per_row: int) -> Iterator[np.ndarray]:
    block_size = max(LEAF_POINTS, BLOCK_VALUES // values_per_row)
    return (
        rows[start : start + block_size] for start in range(0, len(rows), block_size)
    )


def sum_weights_within_radius(
    points: np.ndarray,
    weights: np.ndarray,
    queries: np.ndarray,
    radius: float,
    distance: Minkowski,
) -> np.ndarray:
    """Sum the weights of the points within `radius` of each query. Fully enclosed nodes are added without traversal."""
    totals = np.zeros(queries.shape[1], weights.dtype)
    stack = [(build_kd_tree(points, LEAF_POINTS), np.arange(len(totals)))]
    while stack:
        node, rows = stack.pop()
        query_coords = queries.take(rows, axis=1)
        is_enclosed = (
            add_tolerance(node.span(query_coords, distance.order) + distance.offset)
            <= radius
        )
        totals[rows[is_enclosed]] += weights[node.members].sum()
        rows = rows[
            ~is_enclosed
            & (
                node.gap(query_coords, distance.order)
                <= distance.reach(radius, query_coords)
            )
        ]
        if node.halves:
            stack += [(child, rows) for child in node.halves if len(rows)]
            continue
        leaf_points = points.take(node.members, axis=1)[:, None, :]
        for block in _blocks(rows, len(node.members)):
            in_range = (
                distance.between(queries.take(block, axis=1)[:, :, None], leaf_points)
                <= radius
            )
            totals[block] += in_range @ weights[node.members]
    return totals
