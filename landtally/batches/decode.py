"""Decoding a batch of well-known texts into measured shapes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landtally.batches.ragged import (
    to_list_array,
    to_struct_array,
    list_lengths,
    start_offsets,
    to_bool_mask,
    parent_indices,
)

_NUMBER = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:e[-+]?\d+)?"
_POINT = rf"\s*{_NUMBER}\s+{_NUMBER}\s*"


def _list_pattern(item: str, at_least: int = 1) -> str:
    return rf"\s*\({item}(?:,{item}){{{at_least - 1},}}\)\s*"


def _wkt_pattern(keyword: str, body: str) -> str:
    return rf"(?i)^\s*(?:{keyword}{body}|MULTI{keyword}{_list_pattern(body)})$"


_POLYGON_PATTERN = _wkt_pattern(
    "POLYGON", _list_pattern(_list_pattern(_POINT, at_least=4))
)
_LINESTRING_PATTERN = _wkt_pattern("LINESTRING", _list_pattern(_POINT, at_least=2))

# Centroid weights that cancel to within this fraction of the geometry's length are treated as summing to zero.
_CANCELLATION_TOLERANCE = 1e-9


def _compute_measures(
    points: np.ndarray,
    ring_idx: np.ndarray,
    geom_idx: np.ndarray,
    is_hole: np.ndarray,
    is_polygon: np.ndarray,
) -> dict:
    """Compute each geometry's bounding box, area, length and centroid from complex ``points`` and their indices."""
    offsets = np.searchsorted(geom_idx, np.arange(len(is_polygon)))
    measures = {
        f"{name}{suffix}": reducer.reduceat(coords, offsets)
        for suffix, reducer in (("min", np.minimum), ("max", np.maximum))
        for name, coords in (("x", points.real), ("y", points.imag))
    }

    # Each point represents the segment that ends at it, in coordinates relative to the ring's first point.
    origin = points[np.searchsorted(ring_idx, np.arange(len(is_hole)))][ring_idx]
    end = points - origin
    start = np.where(np.diff(ring_idx, prepend=-1) == 0, np.roll(end, 1), 0)
    signed_area = (start.conj() * end).imag / 2
    length = np.abs(end - start)
    ring_area = np.bincount(ring_idx, signed_area, len(is_hole))
    signed_area *= (np.sign(ring_area) * np.where(is_hole, -1, 1))[
        ring_idx
    ] * is_polygon[geom_idx]
    measures.update(
        area=np.add.reduceat(signed_area, offsets),
        length=np.add.reduceat(length, offsets),
    )

    weight = np.where(is_polygon[geom_idx], signed_area, length)
    local_centroid = (
        origin
        - points[offsets][geom_idx]
        + (start + end) / np.where(is_polygon[geom_idx], 3, 2)
    )
    total_weight = np.add.reduceat(weight, offsets)
    has_weight = total_weight > _CANCELLATION_TOLERANCE * measures["length"]
    centroid = points[offsets] + np.where(
        has_weight, np.add.reduceat(weight * local_centroid, offsets) / total_weight, 0
    )
    return {**measures, "centroid_x": centroid.real, "centroid_y": centroid.imag}


def build_geometries(
    types: pa.Array,
    points: np.ndarray,
    ring_sizes: np.ndarray,
    ring_geom_idx: np.ndarray,
    is_hole: np.ndarray,
) -> pa.Array:
    """Build a ``geom`` with measures for each of ``types``, from complex ``points`` grouped by ``ring_sizes``."""
    ring_idx = parent_indices(ring_sizes)
    with np.errstate(all="ignore"):
        measures = _compute_measures(
            points,
            ring_idx,
            ring_geom_idx[ring_idx],
            is_hole,
            to_bool_mask(pc.ends_with(types, "POLYGON")),
        )
    rings = to_list_array(
        to_struct_array(x=points.real, y=points.imag), ring_idx, len(ring_sizes)
    )
    parts = to_list_array(rings, np.cumsum(~is_hole) - 1, np.count_nonzero(~is_hole))
    return to_struct_array(
        type=types,
        pieces=to_list_array(parts, ring_geom_idx[~is_hole], len(types)),
        **measures,
    )


def decode(texts: pa.Array, wants_polygon: pa.Array) -> pa.Array:
    """Parse each WKT string into a list with one ``geom``, or an empty list if it is malformed or of the wrong type."""
    raw = texts.cast(pa.large_binary())
    matches = np.zeros(len(texts), dtype=bool)
    for pattern, is_expected in (
        (_POLYGON_PATTERN, to_bool_mask(wants_polygon)),
        (_LINESTRING_PATTERN, to_bool_mask(pc.invert(wants_polygon))),
    ):
        # Arrow recompiles the regex on every call, and most batches contain only one geometry type.
        if is_expected.any():
            matches |= is_expected & to_bool_mask(
                pc.match_substring_regex(raw, pattern)
            )
    matched_rows = np.flatnonzero(matches)
    is_polygon = to_bool_mask(wants_polygon)[matched_rows]

    # Splitting on "(" yields the type keyword and the rings, with a blank token before each exterior ring.
    token_lists = pc.split_pattern(texts.take(matched_rows), "(")
    tokens = pc.ascii_trim(token_lists.flatten(), " \t\n\f\r),")
    keyword_positions = start_offsets(list_lengths(token_lists))
    is_blank = pc.binary_length(tokens).to_numpy() == 0
    ring_positions = np.setdiff1d(
        np.flatnonzero(~is_blank), keyword_positions, assume_unique=True
    )
    ring_geom_idx = parent_indices(list_lengths(token_lists))[ring_positions]
    is_hole = is_polygon[ring_geom_idx] & ~is_blank[ring_positions - 1]

    coords = pc.ascii_split_whitespace(
        pc.replace_substring(tokens.take(ring_positions), ",", " ")
    )
    points = (
        pc.ascii_ltrim(coords.flatten(), "+")
        .cast(pa.float64())
        .to_numpy()
        .view(complex)
    )
    ring_sizes = list_lengths(coords) // 2

    is_valid = np.ones(len(matched_rows), dtype=bool)
    is_valid[ring_geom_idx[parent_indices(ring_sizes)[~np.isfinite(points)]]] = False
    is_valid[
        ring_geom_idx[
            is_polygon[ring_geom_idx]
            & (points[start_offsets(ring_sizes)] != points[np.cumsum(ring_sizes) - 1])
        ]
    ] = False

    geoms = build_geometries(
        pc.ascii_upper(tokens.take(keyword_positions)),
        points,
        ring_sizes,
        ring_geom_idx,
        is_hole,
    )
    return to_list_array(geoms.filter(is_valid), matched_rows[is_valid], len(texts))
