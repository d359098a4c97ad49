"""Reconstruct a batch of polygons by tracing rings from their fragments.

Fragments are straight segments that intersect only at their endpoints and list the smaller endpoint first. Each operand
has a bitmask, and a fragment's ``mask`` is the XOR of the masks of the operands that it is a boundary of.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from landtally.batches.decode import build_geometries
from landtally.batches.ragged import (
    to_list_array,
    to_struct_array,
    list_lengths,
    struct_field_arrays,
    start_offsets,
    parent_indices,
    expand_ranges,
)
from landtally.batches.sides import Segments

_PAIRS_PER_STEP = 1_000_000


def _iter_ray_crossings(
    rows: np.ndarray, points: np.ndarray, segment_rows: np.ndarray, segments: Segments
) -> Iterator[tuple]:
    """Cast a ray south from just east of each complex point; yield same-row (point, segment) hits in bounded chunks."""
    order = np.lexsort((points.real, rows))
    sort_keys = (rows + 1j * points.real)[order]
    start, stop = (
        np.searchsorted(sort_keys, segment_rows + 1j * x) for x in segments.boxes()[::2]
    )
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(stop - start) // _PAIRS_PER_STEP)) + 1
    )
    for chunk in np.split(np.arange(len(segment_rows)), split_points):
        local_idx, sorted_idx = expand_ranges(start[chunk], (stop - start)[chunk])
        point_idx = order[sorted_idx]
        segment_idx = chunk[local_idx]
        candidates = segments.pick(segment_idx)
        is_below = (
            candidates.cross(points.real[point_idx], points.imag[point_idx]) > 0
        ) == (candidates.dx > 0)
        yield point_idx[is_below], segment_idx[is_below]


def _successors(
    tails: np.ndarray, heads: np.ndarray, directions: np.ndarray, turn_sign: int
) -> np.ndarray:
    """Return the leftmost (``turn_sign`` 1) or rightmost (-1) edge out of each edge's head, or itself if none."""
    order = np.argsort(tails, kind="stable")
    start, stop = (
        np.searchsorted(tails[order], heads, side) for side in ("left", "right")
    )
    edge_idx, sorted_idx = expand_ranges(start, stop - start)
    candidates = order[sorted_idx]
    candidates = candidates[
        np.lexsort(
            (
                -turn_sign * np.angle(directions[candidates] / directions[edge_idx]),
                edge_idx,
            )
        )
    ]
    successors = np.arange(len(tails))
    successors[stop > start] = candidates[start_offsets(stop - start)[stop > start]]
    return successors


def _label_cycles(successors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each cycle of a permutation with its minimum index by pointer doubling; also return the hops to it."""
    labels = np.arange(len(successors))
    hops = np.zeros(len(successors), np.int64)
    stride = 1
    while (improved := labels[successors] < labels).any():
        labels = np.minimum(labels, labels[successors])
        hops = np.where(improved, hops[successors] + stride, hops)
        successors = successors[successors]
        stride = 2 * stride
    return labels, hops


def _successor_permutation(
    tails: np.ndarray,
    heads: np.ndarray,
    directions: np.ndarray,
    turn_sign: int,
    rows: np.ndarray,
    failed: np.ndarray,
) -> np.ndarray:
    """Return ``_successors`` as a permutation. Rows with unclosed cycles are marked ``failed`` and use the identity."""
    successors = _successors(tails, heads, directions, turn_sign)
    identity = np.arange(len(tails))
    failed[
        rows[
            (np.bincount(successors, minlength=len(identity)) != 1)
            | (successors == identity)
        ]
    ] = True
    return np.where(failed[rows], identity, successors)


def _assign_shells(
    ring: np.ndarray,
    area: np.ndarray,
    rows: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> np.ndarray:
    """Map each shell to itself and each hole to its smallest enclosing shell, or to -1 if there is none."""
    shell = np.where(area > 0, np.arange(len(area)), -1)
    holes = np.flatnonzero(area < 0)
    shell_edges = np.flatnonzero(area[ring] > 0)
    segments = Segments(start.real, start.imag, end.real, end.imag).pick(shell_edges)
    ray_hits = _iter_ray_crossings(
        rows[holes], (start + end)[holes] / 2, rows[shell_edges], segments
    )
    pair_keys = np.concatenate(
        [
            holes[point_idx] * len(area) + ring[shell_edges[segment_idx]]
            for point_idx, segment_idx in ray_hits
        ]
    )
    pair_keys, crossings = np.unique(pair_keys, return_counts=True)
    hole, enclosing_shell = np.divmod(pair_keys[crossings % 2 == 1], max(len(area), 1))
    order = np.lexsort((area[enclosing_shell], hole))
    hole, smallest_idx = np.unique(hole[order], return_index=True)
    shell[hole] = enclosing_shell[order[smallest_idx]]
    return shell


def trace_polygons(
    fragment_lists: pa.Array, target_mask: int, inset: float = 0.0
) -> pa.Array:
    """Per list, trace the region whose operand masks XOR to ``target_mask`` into ``geoms`` (0 or 1) and ``is_traced``.

    If rounding left fragments that do not form rings, ``is_traced`` is false and ``geoms`` is empty. Vertices on the
    boundary of any operand other than the one with mask 1 are moved into the region by ``inset``.
    """
    *coords, mask = struct_field_arrays(fragment_lists.flatten())
    segments = Segments(*coords)
    rows = parent_indices(list_lengths(fragment_lists))
    failed = np.zeros(len(fragment_lists), bool)
    endpoints = (
        np.stack(
            [
                np.tile(rows, 2),
                np.append(segments.x1, segments.x2),
                np.append(segments.y1, segments.y2),
            ]
        )
        + 0.0
    )
    (_, x, y), vertex_idx = np.unique(endpoints, axis=1, return_inverse=True)
    vertices, (start_idx, end_idx) = x + 1j * y, vertex_idx.reshape(2, -1)
    needs_inset = np.bincount(vertex_idx, np.tile(mask != 1, 2), len(vertices)) > 0

    right_mask = np.zeros_like(mask)
    for point_idx, segment_idx in _iter_ray_crossings(
        rows, (vertices[start_idx] + vertices[end_idx]) / 2, rows, segments
    ):
        np.bitwise_xor.at(
            right_mask,
            point_idx[point_idx != segment_idx],
            mask[segment_idx[point_idx != segment_idx]],
        )
    is_forward = right_mask ^ mask == target_mask
    is_boundary = (right_mask ^ mask == target_mask) | (right_mask == target_mask)
    tail, head = np.where(is_forward, [start_idx, end_idx], [end_idx, start_idx])[
        :, is_boundary
    ]
    rows = rows[is_boundary]
    direction = vertices[head] - vertices[tail]

    # Left turns traverse each face. Where its boundary touches itself, right turns split it into simple rings.
    face_offset = _label_cycles(
        _successor_permutation(tail, head, direction, 1, rows, failed)
    )[0] * len(vertices)
    successors = _successor_permutation(
        face_offset + tail, face_offset + head, direction, -1, rows, failed
    )
    ring, hops = _label_cycles(successors)
    area = np.bincount(
        ring,
        ((vertices[tail] - vertices[tail[ring]]).conj() * direction).imag,
        len(ring),
    )
    shell = _assign_shells(ring, area, rows, vertices[tail], vertices[head])
    failed[rows[(area < 0) & (shell < 0)]] = True

    inward = 1j * np.exp(
        1j * (np.angle(direction) + np.angle(direction[successors] / direction) / 2)
    )
    points = vertices[head] + inset * inward * needs_inset[head]
    edges = np.flatnonzero((area[ring] != 0) & ~failed[rows])
    # A ring's lowest-index edge comes last in traversal order, and is repeated at the front to close the ring.
    closing_edges = edges[hops[edges] == 0]
    edges, hops = np.append(edges, closing_edges), np.append(
        hops[edges], np.full(len(closing_edges), len(ring))
    )
    edges = edges[
        np.lexsort((-hops, ring[edges], area[ring[edges]] < 0, shell[ring[edges]]))
    ]
    ring_offsets = np.flatnonzero(np.diff(ring[edges], prepend=-1))
    geom_rows, ring_geom_idx = np.unique(rows[edges[ring_offsets]], return_inverse=True)
    is_hole = area[ring[edges[ring_offsets]]] < 0
    types = np.where(
        np.bincount(ring_geom_idx[~is_hole], minlength=len(geom_rows)) > 1,
        "MULTIPOLYGON",
        "POLYGON",
    )
    geoms = build_geometries(
        pa.array(types),
        points[edges],
        np.diff(ring_offsets, append=len(edges)),
        ring_geom_idx,
        is_hole,
    )
    return to_struct_array(
        geoms=to_list_array(geoms, geom_rows, len(failed)), is_traced=~failed
    )
