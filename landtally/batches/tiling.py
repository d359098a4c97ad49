"""Split a batch of geometries into the tiles described in ``functions.tiles``."""

from typing import NamedTuple, Self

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
from landtally.batches.sides import Segments
from landtally.functions.sides import COORDINATE_TOLERANCE_M

# Segments within this distance of a cell are kept in its tile, so rounding never drops one that touches it.
_TOLERANCE_M = 1e-6


class _Boundaries:
    """The segments of all geometries, oriented with the polygon interior on the left, and each ring's start point."""

    def __init__(self, pieces: pa.Array, solid: np.ndarray):
        rings = pieces.flatten().flatten()
        ring_part_idx = parent_indices(list_lengths(pieces.flatten()))
        ring_sizes = list_lengths(rings)
        self.ring_shape = parent_indices(list_lengths(pieces))[ring_part_idx]
        x, y = struct_field_arrays(rings.flatten())
        start_x = x[start_offsets(ring_sizes)]
        start_y = y[start_offsets(ring_sizes)]
        ring_idx, point_idx = expand_ranges(start_offsets(ring_sizes), ring_sizes - 1)
        raw_segments = Segments(
            x[point_idx], y[point_idx], x[point_idx + 1], y[point_idx + 1]
        )

        x_offset_sum = (raw_segments.x1 - start_x[ring_idx]) + (
            raw_segments.x2 - start_x[ring_idx]
        )
        signed_area = (
            np.bincount(ring_idx, x_offset_sum * raw_segments.dy, len(rings)) / 2
        )
        l1_length = np.bincount(
            ring_idx, np.abs(raw_segments.dx) + np.abs(raw_segments.dy), len(rings)
        )
        is_ring = solid[self.ring_shape]
        is_exterior = np.diff(ring_part_idx, prepend=-1) > 0
        is_degenerate = np.where(
            is_ring,
            np.abs(signed_area) <= COORDINATE_TOLERANCE_M * l1_length,
            l1_length == 0,
        )
        is_reversed = (is_ring & ((signed_area < 0) == is_exterior))[ring_idx]
        tail = point_idx + is_reversed
        head = point_idx + ~is_reversed

        self.sides, self.side_shape = (
            Segments(x[tail], y[tail], x[head], y[head]),
            self.ring_shape[ring_idx],
        )
        self.starts = {"x": start_x, "y": start_y, "flat": is_degenerate}


class _Axis(NamedTuple):
    """Each geometry's cells along one axis, indexed from 1. Indices 0 and ``last + 1`` mean out of range."""

    size: float
    offset: np.ndarray
    last: np.ndarray

    @classmethod
    def around(
        cls,
        geoms: pa.Array,
        axis: str,
        size: float,
        margin: float,
        low: float,
        high: float,
    ) -> Self:
        """Build the axis from the cells within ``margin`` of each bounding box, clipped to ``low`` and ``high``."""
        start, end = (
            geoms.field(axis + bound).fill_null(0).to_numpy()
            for bound in ("min", "max")
        )
        first, last = np.floor(
            np.clip([start - margin, end + margin], low, high) / size
        ).astype(np.int64)
        return cls(size, first - 1, last - first + 1)

    def of(self, geom_idx: np.ndarray) -> Self:
        return _Axis(self.size, self.offset[geom_idx], self.last[geom_idx])

    def number(self, coordinates: np.ndarray) -> np.ndarray:
        cells = np.nan_to_num(np.floor(coordinates / self.size))
        return np.clip(cells - self.offset, 0, self.last + 1).astype(np.int64)

    def low_edge(self, cell_idx: np.ndarray) -> np.ndarray:
        return (cell_idx + self.offset) * self.size

    def between(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand inclusive cell ranges, clipped to the extent, into range indices and cell indices."""
        first = np.maximum(first, 1)
        return expand_ranges(first, np.minimum(last, self.last) - first + 1)


class _Grid(NamedTuple):
    columns: _Axis
    rows: _Axis

    def _dimensions(self) -> tuple[int, int, int]:
        return (
            len(self.rows.last),
            self.rows.last.max(initial=0) + 2,
            self.columns.last.max(initial=0) + 3,
        )

    def key(
        self, geom_idx: np.ndarray, row: np.ndarray, column: np.ndarray
    ) -> np.ndarray:
        """Encode each tile as an integer key that sorts by geometry, then row, then column."""
        return np.ravel_multi_index((geom_idx, row, column), self._dimensions())

    def parts(self, keys: np.ndarray) -> tuple[np.ndarray, ...]:
        return np.unravel_index(keys, self._dimensions())


class _RowSpans(NamedTuple):
    """One entry per segment and grid row it reaches, with the range of columns it spans in that row.

    ``turn`` is the winding number delta: 1 for a polygon edge that crosses the row's south boundary
    southward, -1 for one that crosses it northward.
    """

    side: np.ndarray
    shape: np.ndarray
    row: np.ndarray
    first_column: np.ndarray
    last_column: np.ndarray
    turn: np.ndarray


def _compute_row_spans(
    boundaries: _Boundaries, solid: np.ndarray, grid: _Grid, margin: float
) -> _RowSpans:
    boxes = boundaries.sides.boxes()
    rows = grid.rows.of(boundaries.side_shape)
    segment_idx, row = rows.between(
        rows.number(boxes.y1 - margin), rows.number(boxes.y2 + margin)
    )
    segments = boundaries.sides.pick(segment_idx)
    geom_idx = boundaries.side_shape[segment_idx]
    columns = grid.columns.of(geom_idx)
    south = grid.rows.of(geom_idx).low_edge(row)
    fractions = np.clip(
        (np.array([south - margin, south + grid.rows.size + margin]) - segments.y1)
        / segments.dy,
        0,
        1,
    )
    x = segments.x1 + np.where(segments.dy == 0, [[0], [1]], fractions) * segments.dx
    first = columns.number(x.min(axis=0) - margin)
    last = columns.number(x.max(axis=0) + margin)
    winding_delta = solid[geom_idx] * (
        (segments.y2 < south).astype(np.int32) - (segments.y1 < south)
    )
    return _RowSpans(segment_idx, geom_idx, row, first, last, winding_delta)


def _compute_base_windings(
    spans: _RowSpans, grid: _Grid, segment_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and base winding numbers of all tiles, including those in a polygon's interior.

    A segment's winding delta applies to every cell east of it. The deltas sum to zero within each row,
    so a single cumulative sum works for the whole batch.
    """
    crossing_idx = np.flatnonzero(spans.turn)
    delta_keys = grid.key(
        spans.shape[crossing_idx],
        spans.row[crossing_idx],
        spans.last_column[crossing_idx] + 1,
    )
    order = np.argsort(delta_keys)
    delta_keys = delta_keys[order]
    windings = np.cumsum(spans.turn[crossing_idx[order]])

    geom_idx, row, column = grid.parts(delta_keys)
    entry_idx = np.flatnonzero(windings % 2)
    range_idx, interior_column = grid.columns.of(geom_idx[entry_idx]).between(
        column[entry_idx], column[entry_idx + 1] - 1
    )
    keys = np.union1d(
        segment_keys,
        grid.key(
            geom_idx[entry_idx[range_idx]], row[entry_idx[range_idx]], interior_column
        ),
    )
    return keys, np.append(0, windings)[
        np.searchsorted(delta_keys, keys, side="right")
    ].astype(np.int32)


def _group_by_tile(
    items: pa.Array, item_keys: np.ndarray, tile_keys: np.ndarray
) -> pa.Array:
    matched_idx = np.flatnonzero(np.isin(item_keys, tile_keys))
    matched_idx = matched_idx[np.argsort(item_keys[matched_idx], kind="stable")]
    return to_list_array(
        items.take(matched_idx),
        np.searchsorted(tile_keys, item_keys[matched_idx]),
        len(tile_keys),
    )


def split_into_tiles(
    geoms: pa.Array, is_polygon: pa.Array, cell_size: float, reach: float, extent: tuple
) -> pa.Array:
    """Return each geometry's cells within the box ``extent``, each with a tile of the segments within ``reach``."""
    cell_size, solid, margin = (
        float(cell_size),
        to_bool_mask(is_polygon),
        reach + _TOLERANCE_M,
    )
    grid = _Grid(
        *(
            _Axis.around(geoms, axis, cell_size, margin, *extent[i::2])
            for i, axis in enumerate("xy")
        )
    )
    with np.errstate(all="ignore"):
        boundaries = _Boundaries(geoms.field("pieces"), solid)
        spans = _compute_row_spans(boundaries, solid, grid, margin)
    span_idx, column = grid.columns.of(spans.shape).between(
        spans.first_column, spans.last_column
    )
    segment_keys = grid.key(spans.shape[span_idx], spans.row[span_idx], column)
    starts = boundaries.starts
    ring_geom = boundaries.ring_shape
    start_keys = grid.key(
        ring_geom,
        grid.rows.of(ring_geom).number(starts["y"]),
        grid.columns.of(ring_geom).number(starts["x"]),
    )

    keys, base_windings = _compute_base_windings(spans, grid, segment_keys)
    geom_idx, row, column = grid.parts(keys)
    columns = grid.columns.of(geom_idx)
    rows = grid.rows.of(geom_idx)
    west = columns.low_edge(column)
    south = rows.low_edge(row)

    def get_bound(name: str) -> np.ndarray:
        return geoms.field(name).to_numpy(zero_copy_only=False)[geom_idx]

    tiles = to_struct_array(
        sides=_group_by_tile(
            to_struct_array(**boundaries.sides.pick(spans.side[span_idx])._asdict()),
            segment_keys,
            keys,
        ),
        starts=_group_by_tile(to_struct_array(**starts), start_keys, keys),
        solid=solid[geom_idx],
        base=base_windings,
        west=west,
        south=south,
        size=np.full(len(keys), cell_size),
        xmin=np.maximum(get_bound("xmin") - reach, west),
        ymin=np.maximum(get_bound("ymin") - reach, south),
        xmax=np.minimum(get_bound("xmax") + reach, west + cell_size),
        ymax=np.minimum(get_bound("ymax") + reach, south + cell_size),
    )
    cells = to_struct_array(
        cell_x=column + columns.offset, cell_y=row + rows.offset, tile=tiles
    )
    return to_list_array(cells, geom_idx, len(geoms))
