"""Balanced k-d tree partitioning and nearest-neighbour search that scans the closest boxes first (Bentley, 1975)."""

from __future__ import annotations

import numpy as np

LEAF_POINTS = 8
_CELL_BATCH_SIZE = 32


class KDTree:
    """A k-d tree of ``depth`` levels that splits ``points`` at the median of each box's highest-variance axis."""

    def __init__(self, points: np.ndarray, depth: int):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.lows = np.full((1, points.shape[1]), -np.inf)
        self.highs = -self.lows
        # Truncate to a multiple of the leaf count so that the points at each level form a rectangular array.
        groups = points[None, : len(points) >> depth << depth]
        for _ in range(depth):
            box_ids = np.arange(len(groups))
            axes = groups.std(axis=1).argmax(axis=1)
            half = groups.shape[1] // 2
            groups = groups[
                box_ids[:, None], np.argsort(groups[box_ids, :, axes], axis=1)
            ]
            split_values = (
                groups[box_ids, half - 1, axes] + groups[box_ids, half, axes]
            ) / 2
            groups = groups.reshape(2 * len(box_ids), half, -1)
            self.lows, self.highs = np.repeat(self.lows, 2, axis=0), np.repeat(
                self.highs, 2, axis=0
            )
            self.highs[2 * box_ids, axes] = self.lows[2 * box_ids + 1, axes] = (
                split_values
            )
            self.levels.append((axes, split_values))

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf box that contains each point."""
        box_ids = np.zeros(len(points), np.int64)
        for axes, split_values in self.levels:
            box_ids = 2 * box_ids + (
                points[np.arange(len(points)), axes[box_ids]] > split_values[box_ids]
            )
        return box_ids

    def gaps(self, point: np.ndarray) -> np.ndarray:
        """Return the distance from ``point`` to each leaf box."""
        return _distances_to_boxes(point, self.lows, self.highs)


class PointCellIndex:
    """Index a task's timestamped points in cells of about ``LEAF_POINTS``. ``compared`` counts distance computations."""

    def __init__(self, points: np.ndarray, times: np.ndarray):
        self.points = points
        self.times = times
        self.compared = 0
        box_ids = KDTree(points, (len(points) // LEAF_POINTS).bit_length()).locate(
            points
        )
        order = np.argsort(box_ids)
        starts = np.flatnonzero(np.diff(box_ids[order], prepend=-1))
        self.members = np.split(order, starts[1:])
        self.lows = np.minimum.reduceat(points[order], starts)
        self.highs = np.maximum.reduceat(points[order], starts)

    def nearest(
        self, query: np.ndarray, max_time: int, k: int, radius: float
    ) -> np.ndarray:
        """Return the indices of the ``k`` nearest points within ``radius`` with a timestamp at or before ``max_time``."""
        cell_distances = _distances_to_boxes(query, self.lows, self.highs)
        cell_order = np.argsort(cell_distances)
        neighbours = np.empty(0, np.int64)
        distances = np.empty(0)
        for start in range(0, len(cell_order), _CELL_BATCH_SIZE):
            batch = cell_order[start : start + _CELL_BATCH_SIZE]
            batch = batch[cell_distances[batch] <= radius]
            if not len(batch):
                break
            candidates = np.concatenate([self.members[cell] for cell in batch])
            candidates = candidates[self.times[candidates] <= max_time]
            self.compared += len(candidates)
            distances = np.append(
                distances, np.linalg.norm(self.points[candidates] - query, axis=1)
            )
            top_k = np.argsort(distances)[
                : min(k, np.count_nonzero(distances <= radius))
            ]
            neighbours = np.append(neighbours, candidates)[top_k]
            distances = distances[top_k]
            radius = distances[-1] if len(neighbours) == k else radius
        return neighbours


def _distances_to_boxes(
    point: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    return np.linalg.norm(point.clip(lows, highs) - point, axis=1)
