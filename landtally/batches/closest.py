"""Branch-and-bound search for the segments of one block that are nearest to each query geometry."""

from typing import NamedTuple

import numpy as np

from landtally.batches.ragged import start_offsets, parent_indices, expand_ranges
from landtally.batches.refine import Tiles
from landtally.batches.sides import Segments

_VISITS_PER_STEP = 8_000
_COMPARISONS_PER_STEP = 64_000


class _TreeLevel(NamedTuple):
    """Per node: the bounding box, the lowest-id segment (``leader``) and any segment's maximum deviation from it."""

    boxes: Segments
    leader: np.ndarray
    spread: np.ndarray


def _levels(segments: Segments) -> list[_TreeLevel]:
    """Build a k-d tree on both endpoints of segments sorted by id. Node ``n`` has children ``2n`` and ``2n + 1``."""
    depth = (len(segments.x1) - 1).bit_length()
    coords = np.stack(segments)
    nodes = np.resize(np.arange(len(segments.x1)), (1, 1 << depth))
    levels = []
    while True:
        node_coords = coords[:, nodes]
        leader = nodes.min(axis=1)
        low = node_coords.min(axis=2)
        high = node_coords.max(axis=2)
        deviations = node_coords - coords[:, leader, None]
        spread = np.hypot(deviations[0::2], deviations[1::2]).max(axis=(0, 2))
        levels.append(
            _TreeLevel(
                Segments(
                    *np.minimum(low[:2], low[2:]), *np.maximum(high[:2], high[2:])
                ),
                leader,
                spread,
            )
        )
        if nodes.shape[1] == 1:
            return levels
        split_coords = node_coords[(high - low).argmax(axis=0), np.arange(len(nodes))]
        nodes = np.take_along_axis(nodes, split_coords.argsort(axis=1), axis=1).reshape(
            2 * len(nodes), -1
        )


def _box_distances(left: Segments, right: Segments) -> np.ndarray:
    dx, dy = (
        np.maximum(left[axis] - right[axis + 2], right[axis] - left[axis + 2]).clip(0)
        for axis in (0, 1)
    )
    return np.hypot(dx, dy)


def _exact_distances(geoms: Tiles, rows: np.ndarray, segments: Segments) -> np.ndarray:
    """Return the exact distance from the geometry at each of ``rows`` to the corresponding segment."""
    counts = geoms.side_counts[rows]
    offsets = start_offsets(geoms.side_counts)[rows]
    sq_dists = np.empty(len(rows))
    for chunk in np.split(
        np.arange(len(rows)),
        np.flatnonzero(np.diff(np.cumsum(counts) // _COMPARISONS_PER_STEP)) + 1,
    ):
        left, right = geoms.sides.pick(
            expand_ranges(offsets[chunk], counts[chunk])[1]
        ), segments.pick(chunk[parent_indices(counts[chunk])])
        endpoint_sq_dists = [
            a.squared_distance(*b[end : end + 2])
            for a, b in ((left, right), (right, left))
            for end in (0, 2)
        ]
        intersects = (
            left.boxes_meet(right) & left.line_reaches(right) & right.line_reaches(left)
        )
        sq_dists[chunk] = np.minimum.reduceat(
            np.minimum.reduce(endpoint_sq_dists) * ~intersects,
            start_offsets(counts[chunk]),
        )
    in_bbox = np.flatnonzero(
        (sq_dists > 0)
        & geoms.box.pick(rows).boxes_meet(Segments(*segments[:2], *segments[:2]))
    )
    sq_dists[
        in_bbox[
            geoms.locate(rows[in_bbox], segments.x1[in_bbox], segments.y1[in_bbox])[0]
        ]
    ] = 0
    return np.sqrt(sq_dists)


def find_nearest_segments(
    geoms: Tiles, max_distance: np.ndarray, segments: Segments, tolerance: float
) -> tuple[np.ndarray, ...]:
    """Find each geometry's nearest segment and the lower-index segments that may tie with it.

    Returns geometry indices, segment indices and distances. The search radius is ``max_distance`` plus ``tolerance``.
    """
    levels = _levels(segments)
    min_distance = max_distance.copy()
    first_hit = np.full(geoms.rows, len(segments.x1))
    stack = [(0, np.arange(geoms.rows), np.zeros(geoms.rows, np.int64))]
    matches = []
    while stack:
        depth, rows, nodes = stack.pop()
        if len(rows) > _VISITS_PER_STEP:
            stack.append((depth, rows[_VISITS_PER_STEP:], nodes[_VISITS_PER_STEP:]))
        level, rows, nodes = (
            levels[depth],
            rows[:_VISITS_PER_STEP],
            nodes[:_VISITS_PER_STEP],
        )
        should_visit = (
            _box_distances(geoms.box.pick(rows), level.boxes.pick(nodes))
            <= min_distance[rows] + tolerance
        )
        should_visit &= level.leader[nodes] < first_hit[rows]
        rows, nodes = rows[should_visit], nodes[should_visit]

        leader = level.leader[nodes]
        distance = _exact_distances(geoms, rows, segments.pick(leader))
        np.minimum.at(min_distance, rows, distance)
        # An intersecting segment outranks all higher-index ones, so dense clusters overlapping a geometry are pruned.
        np.minimum.at(first_hit, rows[distance == 0], leader[distance == 0])
        matches.append(
            [
                column[distance <= min_distance[rows] + tolerance]
                for column in (rows, leader, distance)
            ]
        )
        should_visit = (
            distance - level.spread[nodes] <= min_distance[rows] + 2 * tolerance
        ) & (level.spread[nodes] > 0)
        if should_visit.any():
            stack.append(
                (
                    depth + 1,
                    rows[should_visit].repeat(2),
                    np.add.outer(2 * nodes[should_visit], (0, 1)).ravel(),
                )
            )

    rows, segment_idx, distance = map(np.concatenate, zip(*matches))
    order = np.lexsort((segment_idx, distance, rows))
    order = order[(distance <= min_distance[rows] + tolerance)[order]]
    # In order of distance, a segment can only win the tie-break if its index is the lowest so far for its geometry.
    tie_break_key = segment_idx[order] - rows[order] * len(segments.x1)
    candidates = order[
        np.diff(np.minimum.accumulate(tie_break_key), prepend=len(segments.x1)) < 0
    ]
    return rows[candidates], segment_idx[candidates], distance[candidates]
