"""Refinement step of the grid join: exact spatial predicates and distances for the tile pair in each joined row."""

import numpy as np
import pyarrow as pa

from landtally.batches.ragged import (
    to_list_array,
    to_struct_array,
    list_lengths,
    struct_field_arrays,
    start_offsets,
    to_bool_mask,
    parent_indices,
    expand_ranges,
)
from landtally.batches.sides import Segments, SegmentTree
from landtally.functions.measures import MIN_MEASURE

_COMPARISONS_PER_STEP = 32_000

# Perpendicular offset from a segment at which point-in-polygon probes are placed.
_SIDE_OFFSET_M = 1e-8


class Tiles:
    """A columnar batch with one tile per row. Null tiles are treated as empty."""

    def __init__(self, structs: pa.Array):
        columns = dict(zip(structs.type.names, structs.flatten()))

        def column_to_numpy(name: str) -> np.ndarray:
            return columns[name].to_numpy(zero_copy_only=False)

        self.rows = len(structs)
        self.sides = Segments(*struct_field_arrays(columns["sides"].flatten()))
        self.side_counts = list_lengths(columns["sides"])
        self.side_row = parent_indices(self.side_counts)
        self.starts = struct_field_arrays(columns["starts"].flatten())
        self.start_row = parent_indices(list_lengths(columns["starts"]))
        self.solid = to_bool_mask(columns["solid"])
        self.base = column_to_numpy("base")
        self.west, self.south, self.size = map(
            column_to_numpy, ("west", "south", "size")
        )
        self.box = Segments(*map(column_to_numpy, ("xmin", "ymin", "xmax", "ymax")))

    def locate(
        self, rows: np.ndarray, x: np.ndarray, y: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each point is inside its row's polygon (even-odd rule) and whether it is on a segment."""
        crossings = self.base[rows].astype(float)
        on_segment = np.zeros(len(rows), dtype=bool)
        counts = self.side_counts[rows]
        offsets = start_offsets(self.side_counts)[rows]
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(counts) // _COMPARISONS_PER_STEP)) + 1
        )
        for chunk in np.split(np.arange(len(rows)), split_points):
            local_idx, segment_idx = expand_ranges(offsets[chunk], counts[chunk])
            point_idx = chunk[local_idx]
            edge = self.sides.pick(segment_idx)
            px = x[point_idx]
            py = y[point_idx]
            south = self.south[rows[point_idx]]
            crosses_south_ray = ((edge.x1 <= px) != (edge.x2 <= px)) & (
                (edge.cross(px, py) > 0) == (edge.dx > 0)
            )
            exits_southwest = ((edge.x1 <= px) & (edge.y1 < south)) != (
                (edge.x2 <= px) & (edge.y2 < south)
            )
            np.add.at(crossings, point_idx[crosses_south_ray != exits_southwest], 1.0)
            on_segment[point_idx[edge.holds(px, py)]] = True
        return self.solid[rows] & (crossings % 2 == 1), on_segment

    def in_cell(self, rows: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return whether each point is in its row's grid cell, which includes only its west and south edges."""
        dx, dy = x - self.west[rows], y - self.south[rows]
        return (np.minimum(dx, dy) >= 0) & (np.maximum(dx, dy) < self.size[rows])

    def per_row(self, rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values, self.rows).astype(float)


def _contacts(ours: Tiles, theirs: Tiles) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of intersecting segments in ``ours`` and ``theirs``."""
    candidates = np.flatnonzero(theirs.sides.boxes_meet(ours.box.pick(theirs.side_row)))

    def boxes_intersect(
        query_idx: np.ndarray, boxes: Segments, _: Segments
    ) -> np.ndarray:
        return boxes.boxes_meet(theirs.sides.pick(candidates[query_idx]))

    our_indices, their_indices = [], []
    for query_idx, segment_idx in SegmentTree(ours.sides, ours.side_counts).search(
        theirs.side_row[candidates], boxes_intersect
    ):
        left = ours.sides.pick(segment_idx)
        right = theirs.sides.pick(candidates[query_idx])
        intersects = left.line_reaches(right) & right.line_reaches(left)
        our_indices.append(segment_idx[intersects])
        their_indices.append(candidates[query_idx[intersects]])
    return np.concatenate(our_indices), np.concatenate(their_indices)


def _bits(
    ours: Tiles, segment_idx: np.ndarray, intersecting: Segments
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split segments at ``intersecting`` segments and cell edges; return each part's segment index, start and end."""
    segments = ours.sides.pick(segment_idx)
    rows = ours.side_row[segment_idx]
    start_cross = intersecting.cross(segments.x1, segments.y1)
    end_cross = intersecting.cross(segments.x2, segments.y2)
    fractions = [
        np.zeros(len(segment_idx)),
        np.ones(len(segment_idx)),
        start_cross / (start_cross - end_cross),
        segments.foot_share(intersecting.x1, intersecting.y1),
        segments.foot_share(intersecting.x2, intersecting.y2),
        *(
            (ours.west[rows] + offset - segments.x1) / segments.dx
            for offset in (0, ours.size[rows])
        ),
        *(
            (ours.south[rows] + offset - segments.y1) / segments.dy
            for offset in (0, ours.size[rows])
        ),
    ]
    # Complex numbers sort by their real part first, so this orders by segment index and then by fraction.
    splits = np.unique(segment_idx + 1j * np.clip(np.nan_to_num(fractions), 0, 1))
    part_idx = np.flatnonzero(np.diff(splits.real) == 0)
    return (
        splits.real[part_idx].astype(np.int64),
        splits.imag[part_idx],
        splits.imag[part_idx + 1],
    )


def _measure_contacts(
    ours: Tiles, theirs: Tiles, our_idx: np.ndarray, their_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per row, whether the ``our_idx`` segments bound or lie in an overlap, and the shared boundary length."""
    our_idx, start, end = _bits(ours, our_idx, theirs.sides.pick(their_idx))
    segments = ours.sides.pick(our_idx)
    rows = ours.side_row[our_idx]
    x, y = segments.at((start + end) / 2)
    segment_length = np.hypot(segments.dx, segments.dy)
    length = segment_length * (end - start)
    is_counted = (length > MIN_MEASURE) & ours.in_cell(rows, x, y)

    is_inside, is_shared = theirs.locate(rows, x, y)
    overlaps = ~ours.solid[rows] & (is_inside | is_shared)
    for offset in (_SIDE_OFFSET_M / segment_length, -_SIDE_OFFSET_M / segment_length):
        probe = rows, x - offset * segments.dy, y + offset * segments.dx
        overlaps |= ours.locate(*probe)[0] & theirs.locate(*probe)[0]
    return ours.per_row(rows, is_counted & overlaps) > 0, ours.per_row(
        rows, length * (is_counted & is_shared)
    )


def _count_starts_inside(ours: Tiles, theirs: Tiles) -> tuple[np.ndarray, np.ndarray]:
    """Per row, count the rings or lines of ``ours`` that start in ``theirs``, and flag if any strictly enters there."""
    x, y, is_flat = ours.starts
    is_inside, on_segment = theirs.locate(ours.start_row, x, y)
    enters = is_inside & ~on_segment & ~is_flat
    return (
        ours.per_row(ours.start_row, is_inside).astype(np.int64),
        ours.per_row(ours.start_row, enters) > 0,
    )


def relate_tiles(tiles: pa.Array, others: pa.Array, in_depth: pa.Array) -> pa.Array:
    """Compute the fields that ``operators.spatial_join.relate`` adds to each row."""
    ours = Tiles(tiles)
    theirs = Tiles(others)
    needs_detail = to_bool_mask(in_depth)
    with np.errstate(all="ignore"):
        our_starts_inside, our_start_enters = _count_starts_inside(ours, theirs)
        their_starts_inside, their_start_enters = _count_starts_inside(theirs, ours)
        our_idx, their_idx = _contacts(ours, theirs)
        detail_mask = needs_detail[ours.side_row[our_idx]]
        our_overlap, boundary_length = _measure_contacts(
            ours, theirs, our_idx[detail_mask], their_idx[detail_mask]
        )
        their_overlap, _ = _measure_contacts(
            theirs, ours, their_idx[detail_mask], our_idx[detail_mask]
        )
    is_divided = their_starts_inside > 0
    is_divided[ours.side_row[our_idx]] = True
    return to_struct_array(
        meets=is_divided | (our_starts_inside > 0),
        is_divided=is_divided,
        starts_inside=our_starts_inside,
        enters=needs_detail
        & (our_start_enters | their_start_enters | our_overlap | their_overlap),
        boundary_m=boundary_length,
    )


def _segment_endpoints(
    segment_lists: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, x and y of all segment endpoints. An endpoint shared by consecutive segments appears once."""
    segments = Segments(*struct_field_arrays(segment_lists.flatten()))
    rows = parent_indices(list_lengths(segment_lists))
    is_last = (
        (segments.x2 != np.roll(segments.x1, -1))
        | (segments.y2 != np.roll(segments.y1, -1))
        | (rows != np.roll(rows, -1))
    )
    return (
        np.append(rows, rows[is_last]),
        np.append(segments.x1, segments.x2[is_last]),
        np.append(segments.y1, segments.y2[is_last]),
    )


def furthest_from(ours: pa.Array, theirs: pa.Array) -> pa.Array:
    """Return, per row, the maximum distance from a segment start or midpoint in ``ours`` to ``theirs``."""
    segments = Segments(*struct_field_arrays(ours.flatten()))
    rows = parent_indices(list_lengths(ours))
    max_distance = np.zeros(len(ours))
    tree = SegmentTree(
        Segments(*struct_field_arrays(theirs.flatten())[:4]), list_lengths(theirs)
    )
    for fraction in (0.0, 0.5):
        np.maximum.at(max_distance, rows, tree.distances(rows, *segments.at(fraction)))
    return pa.array(max_distance)


def gaps_between(ours: pa.Array, theirs: pa.Array) -> pa.Array:
    """Return, per row, the ``least`` and ``greatest`` distance from a vertex of either segment list to the other."""
    min_distance = np.full(len(ours), np.inf)
    max_distance = np.zeros(len(ours))
    with np.errstate(all="ignore"):
        for source, target in ((ours, theirs), (theirs, ours)):
            rows, x, y = _segment_endpoints(source)
            distances = SegmentTree(
                Segments(*struct_field_arrays(target.flatten())), list_lengths(target)
            ).distances(rows, x, y)
            np.minimum.at(min_distance, rows, distances)
            np.maximum.at(max_distance, rows, distances)
    return to_struct_array(least=min_distance, greatest=max_distance)


def are_within_distance(
    tiles: pa.Array, others: pa.Array, distance: float
) -> np.ndarray:
    """Return, per row, whether two disjoint tiles have segments at most ``distance`` apart."""
    theirs = Tiles(others)
    is_within = np.zeros(len(tiles), dtype=bool)
    west, south, east, north = Tiles(tiles).box
    search_boxes = Segments(
        west - distance, south - distance, east + distance, north + distance
    )
    candidates = np.flatnonzero(
        theirs.sides.boxes_meet(search_boxes.pick(theirs.side_row))
    )
    rows, parent_idx = np.unique(theirs.side_row[candidates], return_inverse=True)
    candidate_segments = to_list_array(
        to_struct_array(**theirs.sides.pick(candidates)._asdict()),
        parent_idx,
        len(rows),
    )
    is_within[rows] = (
        gaps_between(tiles.field("sides").take(rows), candidate_segments)
        .field("least")
        .to_numpy()
        <= distance
    )
    return is_within
