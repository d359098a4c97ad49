"""Planar geometry of line segments. A segment is a ``struct<x1, y1, x2, y2>`` and may have zero length."""

from landtally.functions.sql import Sql, clamp, double, let, named_struct

FIELDS = ("x1", "y1", "x2", "y2")
INDEXED_FIELDS = (*FIELDS, "owner", "ring", "number")

# Approximate rounding error of decimal coordinates of a few million metres stored as doubles. A point
# closer than this to a line was exactly on it in the source text, so the predicates treat it that way.
COORDINATE_TOLERANCE_M = 5e-10


def from_path(path: Sql, **extra_fields: Sql) -> Sql:
    """Return the segments between consecutive points of a ring or line, zipped with the ``extra_fields`` arrays."""
    columns = {
        field: f"slice({path}.{field[0]}, {field[1]}, size({path}) - 1)"
        for field in FIELDS
    } | extra_fields
    return let(
        "zipped",
        named_struct(**columns),
        f"arrays_zip({', '.join(f'zipped.{name}' for name in columns)})",
    )


def from_geometry(geom: Sql) -> Sql:
    """Return all segments of a geometry in WKT order."""
    return f"flatten(transform(flatten({geom}.pieces), path -> {from_path('path')}))"


def indexed_segments(geom: Sql, owner: Sql = "1L") -> Sql:
    """Return all segments of a geometry, tagged with ``owner``, ``ring`` index and ``number`` within the ring."""
    count = "size(path) - 1"
    path_segments = from_path(
        "path",
        owner=f"array_repeat({owner}, {count})",
        ring=f"array_repeat(ring, {count})",
        number=f"sequence(1, {count})",
    )
    return (
        f"flatten(transform(flatten({geom}.pieces), (path, ring) -> {path_segments}))"
    )


def precedes(segment: Sql, other: Sql) -> Sql:
    """Check whether one segment from ``indexed_segments`` sorts before another."""
    return f"""CASE WHEN {segment}.owner != {other}.owner THEN {segment}.owner < {other}.owner
        WHEN {segment}.ring != {other}.ring THEN {segment}.ring < {other}.ring
        ELSE {segment}.number < {other}.number END"""


def dx(segment: Sql) -> Sql:
    return f"({segment}.x2 - {segment}.x1)"


def dy(segment: Sql) -> Sql:
    return f"({segment}.y2 - {segment}.y1)"


def length(segment: Sql) -> Sql:
    return f"sqrt(power({dx(segment)}, 2) + power({dy(segment)}, 2))"


def has_length(segment: Sql) -> Sql:
    return f"({segment}.x1 != {segment}.x2 OR {segment}.y1 != {segment}.y2)"


def normalize_direction(segment: Sql) -> Sql:
    """Order the segment's endpoints lexicographically, so that both directions compare equal."""
    is_ordered = f"{segment}.x1 < {segment}.x2 OR {segment}.x1 = {segment}.x2 AND {segment}.y1 <= {segment}.y2"
    swapped = {
        axis + end: axis + opposite for end, opposite in ("12", "21") for axis in "xy"
    }
    return named_struct(
        **{
            field: f"IF({is_ordered}, {segment}.{field}, {segment}.{other})"
            for field, other in swapped.items()
        }
    )


def x_at(segment: Sql, fraction: Sql) -> Sql:
    """Interpolate the x coordinate at ``fraction`` of the way along the segment."""
    return f"({segment}.x1 + {fraction} * {dx(segment)})"


def y_at(segment: Sql, fraction: Sql) -> Sql:
    return f"({segment}.y1 + {fraction} * {dy(segment)})"


def cross(segment: Sql, x: Sql, y: Sql) -> Sql:
    """Return twice the signed area of the triangle of a segment and a point; positive if the point is on the left."""
    return (
        f"({dx(segment)} * ({y} - {segment}.y1) - {dy(segment)} * ({x} - {segment}.x1))"
    )


def span(segment: Sql) -> Sql:
    """Return the segment's Manhattan length: its width plus its height."""
    return f"(abs({dx(segment)}) + abs({dy(segment)}))"


def turn(segment: Sql, x: Sql, y: Sql) -> Sql:
    """Return a point's orientation: 1 if left of the segment's line, -1 if right of it, 0 if on it."""
    tolerance = f"{double(2 * COORDINATE_TOLERANCE_M)} * {span(segment)} + 1e-300D"
    return f"signum(rint({cross(segment, x, y)} / ({tolerance})))"


def _straddle_product(segment: Sql, other: Sql) -> Sql:
    """Return a negative value if the endpoints of ``other`` straddle the segment's line, 0 if either is on it."""
    return f"{turn(segment, f'{other}.x1', f'{other}.y1')} * {turn(segment, f'{other}.x2', f'{other}.y2')}"


def bbox_intersects(segment: Sql, xmin: Sql, ymin: Sql, xmax: Sql, ymax: Sql) -> Sql:
    """Check whether the segment's bounding box intersects or touches the given box."""
    return f"""(least({segment}.x1, {segment}.x2) <= {xmax} AND greatest({segment}.x1, {segment}.x2) >= {xmin}
        AND least({segment}.y1, {segment}.y2) <= {ymax} AND greatest({segment}.y1, {segment}.y2) >= {ymin})"""


def boxes_meet(segment: Sql, other: Sql) -> Sql:
    """Check whether the bounding boxes of two segments intersect or touch."""
    return " AND ".join(
        f"least({low}.{axis}1, {low}.{axis}2) <= greatest({high}.{axis}1, {high}.{axis}2)"
        for axis in "xy"
        for low, high in ((segment, other), (other, segment))
    )


def cross_properly(segment: Sql, other: Sql) -> Sql:
    """Check whether two segments intersect at exactly one point that is not an endpoint of either."""
    return f"({boxes_meet(segment, other)} AND {_straddle_product(segment, other)} < 0 AND {_straddle_product(other, segment)} < 0)"


def collinear(segment: Sql, other: Sql) -> Sql:
    """Check whether two segments of non-zero length are collinear, using the longer one as the reference line."""

    def endpoints_on_line(reference: Sql, candidate: Sql) -> Sql:
        offsets = ", ".join(
            f"abs({cross(reference, f'{candidate}.x{end}', f'{candidate}.y{end}')})"
            for end in "12"
        )
        return f"greatest({offsets}) <= {double(COORDINATE_TOLERANCE_M)} * {span(reference)}"

    return f"IF({span(segment)} >= {span(other)}, {endpoints_on_line(segment, other)}, {endpoints_on_line(other, segment)})"


def holds(segment: Sql, x: Sql, y: Sql) -> Sql:
    """Check whether a point lies on the segment, endpoints included."""
    return f"({bbox_intersects(segment, x, y, x, y)} AND {turn(segment, x, y)} = 0)"


def intersection_fraction(segment: Sql, other: Sql) -> Sql:
    """Return where along the segment, from 0 to 1, it intersects the line through ``other``; null if parallel."""
    determinant = f"{dx(segment)} * {dy(other)} - {dy(segment)} * {dx(other)}"
    return (
        f"try_divide({cross(other, f'{segment}.x1', f'{segment}.y1')}, {determinant})"
    )


def foot_share(segment: Sql, x: Sql, y: Sql) -> Sql:
    """Project a point onto the segment and return its fraction along the segment, clamped to [0, 1]."""
    dot_product = (
        f"({x} - {segment}.x1) * {dx(segment)} + ({y} - {segment}.y1) * {dy(segment)}"
    )
    return clamp(
        f"({dot_product}) / ({dx(segment)} * {dx(segment)} + {dy(segment)} * {dy(segment)} + 1e-300D)",
        "0D",
        "1D",
    )


def squared_distance(segment: Sql, x: Sql, y: Sql) -> Sql:
    """Return the squared distance from a point to the closest point on the segment."""

    def dot_product_from(end: str) -> Sql:
        return f"({x} - {segment}.x{end}) * {dx(segment)} + ({y} - {segment}.y{end}) * {dy(segment)}"

    def squared_distance_to(end: str) -> Sql:
        return f"power({x} - {segment}.x{end}, 2) + power({y} - {segment}.y{end}, 2)"

    return f"""CASE WHEN {dot_product_from("1")} <= 0 THEN {squared_distance_to("1")} WHEN {dot_product_from("2")} >= 0 THEN {squared_distance_to("2")}
        ELSE power({cross(segment, x, y)}, 2) / (power({dx(segment)}, 2) + power({dy(segment)}, 2)) END"""


def acute_angle(segment: Sql, other: Sql) -> Sql:
    """Return the smaller angle between two segments, in degrees."""
    sine = f"abs({dx(segment)} * {dy(other)} - {dy(segment)} * {dx(other)})"
    cosine = f"abs({dx(segment)} * {dx(other)} + {dy(segment)} * {dy(other)})"
    return f"degrees(atan2({sine}, {cosine}))"
