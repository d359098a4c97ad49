"""Vectorised line segment operations and a bounding-box tree for spatial search."""

from collections.abc import Callable, Iterator
from typing import NamedTuple, Self

import numpy as np

from landtally.batches.ragged import start_offsets, expand_ranges
from landtally.functions.sides import COORDINATE_TOLERANCE_M

_FAN_OUT = 16
_VISITS_PER_STEP = 2_000


class Segments(NamedTuple):
    """Endpoint arrays of line segments. Methods are element-wise; a bounding box is represented by its diagonal."""

    x1: np.ndarray
    y1: np.ndarray
    x2: np.ndarray
    y2: np.ndarray

    @property
    def dx(self) -> np.ndarray:
        return self.x2 - self.x1

    @property
    def dy(self) -> np.ndarray:
        return self.y2 - self.y1

    def pick(self, selector: np.ndarray) -> Self:
        return Segments(*(column[selector] for column in self))

    def boxes(self) -> Self:
        """Return the bounding boxes as (xmin, ymin, xmax, ymax)."""
        x1, y1, x2, y2 = self
        return Segments(
            np.minimum(x1, x2),
            np.minimum(y1, y2),
            np.maximum(x1, x2),
            np.maximum(y1, y2),
        )

    def boxes_meet(self, other: Self) -> np.ndarray:
        left, right = self.boxes(), other.boxes()
        return (
            (left.x1 <= right.x2)
            & (right.x1 <= left.x2)
            & (left.y1 <= right.y2)
            & (right.y1 <= left.y2)
        )

    def at(self, fraction: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Interpolate the point at ``fraction`` of the way along each segment."""
        return self.x1 + fraction * self.dx, self.y1 + fraction * self.dy

    def foot_share(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Project each point onto its segment and return the fractional position, clamped to [0, 1]."""
        dx, dy = self.dx, self.dy
        return np.clip(
            ((x - self.x1) * dx + (y - self.y1) * dy) / (dx * dx + dy * dy + 1e-300),
            0,
            1,
        )

    def squared_distance(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        fraction = self.foot_share(x, y)
        return (x - self.x1 - fraction * self.dx) ** 2 + (
            y - self.y1 - fraction * self.dy
        ) ** 2

    def cross(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return the cross product: positive for a point left of its segment's line, negative for one to the right."""
        return self.dx * (y - self.y1) - self.dy * (x - self.x1)

    def turn(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return the orientation: the sign of ``cross``, or 0 for a point collinear within the coordinate tolerance."""
        cross = self.cross(x, y)
        return np.sign(cross) * (
            np.abs(cross) > COORDINATE_TOLERANCE_M * (np.abs(self.dx) + np.abs(self.dy))
        )

    def holds(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return whether each point lies on its segment, endpoints included."""
        return (self.turn(x, y) == 0) & self.boxes_meet(Segments(x, y, x, y))

    def line_reaches(self, other: Self) -> np.ndarray:
        """Return whether the infinite line through each segment intersects the ``other`` segment."""
        return self.turn(other.x1, other.y1) * self.turn(other.x2, other.y2) <= 0

    def cross_properly(self, other: Self) -> np.ndarray:
        """Return whether two segments intersect at exactly one point that is an endpoint of neither."""
        other_straddles, self_straddles = (
            a.turn(b.x1, b.y1) * a.turn(b.x2, b.y2) < 0
            for a, b in ((self, other), (other, self))
        )
        return self.boxes_meet(other) & other_straddles & self_straddles


# Takes query indices, node bounding boxes and a sample segment per node; returns a mask of the pairs to descend into.
NodePairPredicate = Callable[[np.ndarray, Segments, Segments], np.ndarray]


class _TreeLevel(NamedTuple):
    """Each node's bounding box and sample segment, plus the child offset and count of each parent node."""

    boxes: Segments
    some_side: Segments
    first_child: np.ndarray
    children: np.ndarray


class SegmentTree:
    """A bounding-box hierarchy over each row's segments, which avoids all-pairs comparison of large geometries.

    Consecutive segments are spatially close, so grouping them gives tight boxes without sorting.
    """

    def __init__(self, sides: Segments, counts: np.ndarray):
        boxes, self._levels = sides.boxes(), []
        while counts.max(initial=0) > _FAN_OUT:
            parent_counts = -(-counts // _FAN_OUT)
            rows, local_idx = expand_ranges(np.zeros_like(parent_counts), parent_counts)
            first_child = start_offsets(counts)[rows] + local_idx * _FAN_OUT
            self._levels.append(
                _TreeLevel(
                    boxes, sides, first_child, np.diff(first_child, append=counts.sum())
                )
            )
            reducers = (np.minimum, np.minimum, np.maximum, np.maximum)
            boxes = Segments(
                *(
                    reducer.reduceat(bound, first_child)
                    for reducer, bound in zip(reducers, boxes)
                )
            )
            sides = sides.pick(first_child)
            counts = parent_counts
        self._levels.append(_TreeLevel(boxes, sides, start_offsets(counts), counts))

    def search(
        self, rows: np.ndarray, predicate: NodePairPredicate
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield unpruned (query, segment) index pairs in bounded chunks. Query ``i`` searches row ``rows[i]``."""
        stack = [(len(self._levels) - 1, np.arange(len(rows)), rows)]
        while stack:
            depth, queries, parents = stack.pop()
            if len(queries) > _VISITS_PER_STEP:
                stack.append(
                    (depth, queries[_VISITS_PER_STEP:], parents[_VISITS_PER_STEP:])
                )
            level = self._levels[depth]
            parents = parents[:_VISITS_PER_STEP]
            local_idx, nodes = expand_ranges(
                level.first_child[parents], level.children[parents]
            )
            is_match = predicate(
                queries[local_idx], level.boxes.pick(nodes), level.some_side.pick(nodes)
            )
            if depth == 0:
                yield queries[local_idx[is_match]], nodes[is_match]
            else:
                stack.append((depth - 1, queries[local_idx[is_match]], nodes[is_match]))

    def distances(self, rows: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return the distance from each point to the nearest segment in its row, or infinity if the row is empty."""
        min_sq_dist = np.full(len(rows), np.inf)

        def update_and_prune(
            point_idx: np.ndarray, boxes: Segments, sample_segments: Segments
        ) -> np.ndarray:
            px, py = x[point_idx], y[point_idx]
            np.fmin.at(min_sq_dist, point_idx, sample_segments.squared_distance(px, py))
            box_sq_dist = (px - np.clip(px, boxes.x1, boxes.x2)) ** 2 + (
                py - np.clip(py, boxes.y1, boxes.y2)
            ) ** 2
            return box_sq_dist < min_sq_dist[point_idx]

        for _ in self.search(rows, update_and_prune):
            pass
        return np.sqrt(min_sq_dist)
