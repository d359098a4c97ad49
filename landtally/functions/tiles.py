"""Tiles: self-contained representations of the part of a geometry within one square grid cell.

A tile is a struct of

* ``sides``: the geometry's segments that reach the cell, unclipped, with a polygon's interior on their left;
* ``starts``: ``x`` and ``y`` of the rings or lines that start in the cell, and whether each is
  ``flat`` (degenerate): a zero-area ring or a zero-length line;
* ``solid``: true for a polygon, false for a line;
* ``base``: the winding number that the omitted segments contribute to the cell;
* ``west``, ``south``, ``size``: the cell's origin and size;
* ``xmin``, ``ymin``, ``xmax``, ``ymax``: a bounding box of the part of the geometry in the cell.

To compute a polygon's winding number at a point, count its crossings with a path that runs from
the point to the south edge of the cell and then west along that line. Segments outside the cell
contribute the same count for every point in it, so ``base`` replaces all of them. A cell entirely
inside a polygon thus has a tile with no segments and a base of 1, however detailed the boundary is.
"""

from itertools import pairwise

from landtally.functions import sides
from landtally.functions.sql import Sql, double, named_struct
from landtally.functions.wkt import is_polygon

FIELDS = (
    "sides",
    "starts",
    "solid",
    "base",
    "west",
    "south",
    "size",
    "xmin",
    "ymin",
    "xmax",
    "ymax",
)

TILE_TYPE = """struct<
    sides: array<struct<x1: double, y1: double, x2: double, y2: double>>,
    starts: array<struct<x: double, y: double, flat: boolean>>,
    solid: boolean, base: int, west: double, south: double, size: double,
    xmin: double, ymin: double, xmax: double, ymax: double>"""


def whole(geom: Sql) -> Sql:
    """Build one tile from an entire geometry for intersection and distance tests; segments are not reoriented."""
    start = named_struct(x="path[0].x", y="path[0].y", flat="false")
    return named_struct(
        sides=sides.from_geometry(geom),
        starts=f"transform(flatten({geom}.pieces), path -> {start})",
        solid=is_polygon(f"{geom}.type"),
        base="0",
        west=f"{geom}.xmin",
        south=f"{geom}.ymin",
        size=f"greatest({geom}.xmax - {geom}.xmin, {geom}.ymax - {geom}.ymin) + 1",
        **{bound: f"{geom}.{bound}" for bound in ("xmin", "ymin", "xmax", "ymax")},
    )


def from_box(xmin: Sql, ymin: Sql, xmax: Sql, ymax: Sql) -> Sql:
    """Build one tile from a rectangle."""
    corners = [(xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax), (xmin, ymin)]
    segments = [
        named_struct(**dict(zip(sides.FIELDS, start + end)))
        for start, end in pairwise(corners)
    ]
    return named_struct(
        sides=f"array({', '.join(segments)})",
        starts=f"array({named_struct(x=xmin, y=ymin, flat='false')})",
        solid="true",
        base="0",
        west=xmin,
        south=ymin,
        size=f"greatest({xmax} - {xmin}, {ymax} - {ymin}) + 1",
        xmin=xmin,
        ymin=ymin,
        xmax=xmax,
        ymax=ymax,
    )


def from_point(x: Sql, y: Sql, reference_tile: Sql) -> Sql:
    """Build a single-point tile in the same cell as ``reference_tile``."""
    return named_struct(
        sides=f"array({named_struct(x1=x, y1=y, x2=x, y2=y)})",
        starts=f"array({named_struct(x=x, y=y, flat='true')})",
        solid="false",
        base="0",
        **{field: f"{reference_tile}.{field}" for field in ("west", "south", "size")},
        xmin=x,
        ymin=y,
        xmax=x,
        ymax=y,
    )


def boxes_meet(tile: Sql, other: Sql) -> Sql:
    """Check whether the bounding boxes of two tiles, or any structs with the same bounds fields, intersect or touch."""
    return f"""({tile}.xmin <= {other}.xmax AND {other}.xmin <= {tile}.xmax
        AND {tile}.ymin <= {other}.ymax AND {other}.ymin <= {tile}.ymax)"""


def is_near(segment: Sql, tile: Sql, reach: float) -> Sql:
    """Check whether a segment may be within distance ``reach`` of the tile's bounding box; allows false positives."""
    margin = double(reach + 2 * sides.COORDINATE_TOLERANCE_M)
    return sides.bbox_intersects(
        segment,
        *(f"{tile}.{axis}min - {margin}" for axis in "xy"),
        *(f"{tile}.{axis}max + {margin}" for axis in "xy"),
    )


def closed_segments(tile: Sql) -> Sql:
    """Return a polygon tile's segments, plus synthetic ones just west of the cell that add winding number ``base``."""
    sign = f"signum({tile}.base)"
    synthetic_segment = named_struct(
        x1=f"{tile}.west - 1",
        y1=f"{tile}.south + {sign}",
        x2=f"{tile}.west - 1",
        y2=f"{tile}.south - {sign}",
    )
    return f"IF({tile}.base = 0, {tile}.sides, concat({tile}.sides, array_repeat({synthetic_segment}, abs({tile}.base))))"
