"""Intersection area and length of two tiles, computed as sums over pairs of their segments.

A polygon's winding number in a cell is a sum with one term per edge (see ``tiles``). Integrating
it over another polygon, or along a line, therefore gives one closed-form term per segment pair.
No splitting, sorting or boundary tracing is needed, and Spark can sum the terms in any order.
"""

from landtally.functions import sides
from landtally.functions.sql import Sql, clamp, named_struct

RAMP_FIELDS = ("lo", "hi", "depth", "slope", "weight")
RAMPS_TYPE = f"array<struct<{', '.join(f'{field}: double' for field in RAMP_FIELDS)}>>"
SUBSEGMENT_FIELDS = (*sides.FIELDS, "t0", "t1")
CROSSING_FIELDS = ("first", "second", "rise1", "rise2", "along")


def ramps(edge: Sql, tile: Sql) -> Sql:
    """Return the two ramps (signed trapezoids) that an edge contributes to its polygon within the tile's box.

    A ramp extends down from the top of the box and spans ``lo`` to ``hi`` metres from its west boundary.
    Its depth at ``x`` metres is ``depth + slope * x``, and its area is multiplied by ``weight``. One ramp
    is bounded by the edge itself; the other runs along the cell's south boundary from where the edge
    crosses it. Ramps vary continuously with the coordinates, so shared edges need no special case.
    """
    dx = sides.dx(edge)
    dy = sides.dy(edge)
    width = f"{tile}.xmax - {tile}.xmin"
    x1 = f"({edge}.x1 - {tile}.xmin)"
    x2 = f"({edge}.x2 - {tile}.xmin)"
    x_at_south, x_at_top = (
        f"{x1} + try_divide({dx} * ({tile}.{bound} - {edge}.y1), {dy})"
        for bound in ("south", "ymax")
    )
    sloped_ramp = named_struct(
        lo=f"greatest(0D, least({x1}, {x2}), least({x_at_south}, {x_at_top}))",
        hi=f"least({width}, greatest({x1}, {x2}), greatest({x_at_south}, {x_at_top}))",
        depth=f"{tile}.ymax - {edge}.y1 + try_divide({x1} * {dy}, {dx})",
        slope=f"try_divide(-{dy}, {dx})",
        weight=f"IF({dy} = 0 AND ({edge}.y1 < {tile}.south OR {edge}.y1 > {tile}.ymax), 0D, signum({dx}))",
    )
    flat_ramp = named_struct(
        lo=f"greatest(0D, {x_at_south})",
        hi=width,
        depth=f"{tile}.ymax - {tile}.south",
        slope="0D",
        weight=f"double({edge}.y2 < {tile}.south) - double({edge}.y1 < {tile}.south)",
    )
    return f"array({sloped_ramp}, {flat_ramp})"


def counts(ramp: Sql) -> Sql:
    """Check whether a ramp has a non-zero weight and a positive width."""
    return f"({ramp}.weight != 0 AND {ramp}.lo < {ramp}.hi)"


def ramps_overlap(ramp: Sql, other: Sql) -> Sql:
    return f"({ramp}.lo < {other}.hi AND {other}.lo < {ramp}.hi)"


def ramp_intersection_area(ramp: Sql, other: Sql) -> Sql:
    """Return the signed intersection area of two overlapping ramps: the integral of their minimum depth."""
    lo = f"greatest({ramp}.lo, {other}.lo)"
    hi = f"least({ramp}.hi, {other}.hi)"
    midpoint = f"(({lo} + {hi}) * 0.5D)"
    width = f"({hi} - {lo})"
    depth1, depth2 = (f"({r}.depth + {r}.slope * {midpoint})" for r in (ramp, other))
    gap_change = f"(abs({ramp}.slope - {other}.slope) * {width} * 0.5D)"
    crossing_correction = f"power(greatest({gap_change} - abs({depth1} - {depth2}), 0D), 2) / (4 * {gap_change} + 1e-300D)"
    return f"({ramp}.weight * {other}.weight * {width} * (least({depth1}, {depth2}) - {crossing_correction}))"


def stretch(segment: Sql, tile: Sql) -> Sql:
    """Clip a segment to the tile's cell, returning it with the parameter range ``t0`` to ``t1`` that lies inside.

    Cells are half-open and include their west and south boundaries, so a segment along a grid line
    belongs to only one cell.
    """
    t_enter, t_exit, in_cell_conditions = [], [], []
    for axis, cell_min in (("x", f"{tile}.west"), ("y", f"{tile}.south")):
        start = f"{segment}.{axis}1"
        delta = f"{segment}.{axis}2 - {segment}.{axis}1"
        bounds = f"try_divide({cell_min} - {start}, {delta}), try_divide({cell_min} + {tile}.size - {start}, {delta})"
        t_enter.append(f"least({bounds})")
        t_exit.append(f"greatest({bounds})")
        in_cell_conditions.append(
            f"({delta} != 0 OR {start} >= {cell_min} AND {start} < {cell_min} + {tile}.size)"
        )
    return named_struct(
        **{field: f"{segment}.{field}" for field in sides.FIELDS},
        t0=f"greatest(0D, {', '.join(t_enter)})",
        t1=f"IF({' AND '.join(in_cell_conditions)}, least(1D, {', '.join(t_exit)}), 0D)",
    )


def _overlap_fraction(line: Sql, edge: Sql) -> Sql:
    t_start, t_end = (
        clamp(
            sides.foot_share(line, f"{edge}.x{end}", f"{edge}.y{end}"),
            f"{line}.t0",
            f"{line}.t1",
        )
        for end in "12"
    )
    return f"abs({t_start} - {t_end})"


def may_affect_length(edge: Sql, line: Sql, south: Sql) -> Sql:
    """Return false for a polygon edge that cannot contribute to a subsegment's length inside the polygon."""
    return f"""(least({edge}.x1, {edge}.x2) <= {line}.x2
        AND (greatest({edge}.x1, {edge}.x2) >= {line}.x1 OR ({edge}.y1 < {south}) != ({edge}.y2 < {south})))"""


def _fraction_at_x(line: Sql, x: Sql) -> Sql:
    """Return the fraction along the segment from which the subsegment is at or east of ``x``."""
    fraction = f"coalesce(try_divide({x} - {line}.x1, {sides.dx(line)}), double({line}.x1 < {x}))"
    return clamp(fraction, f"{line}.t0", f"{line}.t1")


def edge_crossing(line: Sql, edge: Sql) -> Sql:
    """Describe the position of a subsegment, with its endpoints in ascending order, relative to a polygon edge.

    ``first`` and ``second`` are the fractions at which it reaches the x coordinates of the edge's
    endpoints, ``rise1`` and ``rise2`` are positive where its own endpoints are above the edge's line,
    and ``along`` is true if the two are collinear and their bounding boxes intersect.
    """
    return named_struct(
        first=_fraction_at_x(line, f"{edge}.x1"),
        second=_fraction_at_x(line, f"{edge}.x2"),
        rise1=f"signum({sides.dx(edge)}) * {sides.cross(edge, f'{line}.x1', f'{line}.y1')}",
        rise2=f"signum({sides.dx(edge)}) * {sides.cross(edge, f'{line}.x2', f'{line}.y2')}",
        along=f"{sides.boxes_meet(line, edge)} AND {sides.collinear(line, edge)}",
    )


def length_inside(line: Sql, edge: Sql, crossing: Sql, south: Sql) -> Sql:
    """Return one edge's contribution to a subsegment's length inside the polygon, given their ``edge_crossing``.

    A subsegment that lies on the edge is treated as being on its interior side, so the boundary counts once.
    """
    lo = f"least({crossing}.first, {crossing}.second)"
    hi = f"greatest({crossing}.first, {crossing}.second)"
    t_cross = clamp(f"{crossing}.rise1 / ({crossing}.rise1 - {crossing}.rise2)", lo, hi)
    fraction_above = f"""CASE
        WHEN {crossing}.along THEN IF({sides.dx(edge)} > 0, {hi} - {lo}, 0D)
        WHEN {crossing}.rise1 >= 0 AND {crossing}.rise2 >= 0 THEN {hi} - {lo}
        WHEN {crossing}.rise1 <= 0 AND {crossing}.rise2 <= 0 THEN 0D
        WHEN {crossing}.rise1 < 0 THEN {hi} - {t_cross}
        ELSE {t_cross} - {lo} END"""
    below_cell_term = f"""IF({edge}.y2 < {south}, {line}.t1 - {crossing}.second, 0D)
        - IF({edge}.y1 < {south}, {line}.t1 - {crossing}.first, 0D)"""
    on_east_edge = f"{crossing}.along AND {sides.dx(edge)} = 0 AND {sides.dy(edge)} > 0 AND {line}.x1 >= {edge}.x1"
    fraction = f"signum({sides.dx(edge)}) * {fraction_above} + {below_cell_term} + IF({on_east_edge}, {_overlap_fraction(line, edge)}, 0D)"
    return f"({sides.length(line)} * ({fraction}))"
