"""The ``geom`` column, and writing well-known text.

A parsed shape, the ``geom`` column throughout the library, is a struct of

* ``type``: POLYGON, MULTIPOLYGON, LINESTRING or MULTILINESTRING;
* ``pieces``: for each polygon its rings, outline first, and for each line its one path; a ring or
  path is an array of ``struct<x, y>`` with the points as written;
* ``xmin``, ``ymin``, ``xmax``, ``ymax``: the bounding box;
* ``area``: outlines less holes, each ring counting as the size of its signed area; 0 for a line;
* ``length``: that of all sides, not counting the gaps between pieces;
* ``centroid_x``, ``centroid_y``: the centre of mass of a polygon's area or a line's length, or the
  first point if that is not positive.
"""

from landtally.functions.sql import Sql, let

POLYGON = "POLYGON"
LINE = "LINESTRING"

GEOM_TYPE = """struct<
    type: string, pieces: array<array<array<struct<x: double, y: double>>>>,
    xmin: double, ymin: double, xmax: double, ymax: double,
    area: double, length: double, centroid_x: double, centroid_y: double>"""


def is_polygon(geometry_type: Sql) -> Sql:
    return f"endswith({geometry_type}, '{POLYGON}')"


def transform_points(pieces: Sql, point_expr: Sql) -> Sql:
    """Replace every point in ``pieces`` with ``point_expr``, an expression over the lambda variable ``point``."""
    return f"transform({pieces}, piece -> transform(piece, ring -> transform(ring, point -> {point_expr})))"


def _join_with_commas(items: Sql, item_name: str, item_expr: Sql) -> Sql:
    return f"array_join(transform({items}, {item_name} -> {item_expr}), ', ')"


def to_wkt(geometry_type: Sql, pieces: Sql) -> Sql:
    """Serialize a geometry to WKT whose coordinates round-trip exactly."""
    # Casting a ring to string gives [{1.0, 2.0}, {3.0, 4.0}].
    points = "replace(replace(btrim(string(ring), '[{}]'), ',', ''), '} {', ', ')"
    rings = _join_with_commas("piece", "ring", f"concat('(', {points}, ')')")
    piece = let(
        "rings",
        rings,
        f"IF({is_polygon(geometry_type)}, concat('(', rings, ')'), rings)",
    )
    wkt_expr = f"concat({geometry_type}, ' ', IF(startswith({geometry_type}, 'MULTI'), concat('(', body, ')'), body))"
    return let("body", _join_with_commas(pieces, "piece", piece), wkt_expr)


def normalize_wkt(text: Sql, geometry_type: Sql, decimals: int) -> Sql:
    """Normalize the formatting of parseable WKT, rounding each coordinate half up from its decimal text."""
    body = f"substring({text}, instr({text}, '('))"
    compact_body = rf"regexp_replace(regexp_replace({body}, r'\s*+([(),])\s*+', '$1'), r'\s++', ' ')"
    normalized_body = rf"IF({body} RLIKE r'[\t-\r]| [ ,)]|[( ] |,[^ ]| $', replace({compact_body}, ',', ', '), {body})"

    number = "btrim(word, '(),')"
    rounded = f"string(try_cast({number} AS decimal(38, {decimals})))"
    formatted = f"replace(word, {number}, coalesce({rounded}, format_string('%.{decimals}f', double({number}))))"
    is_normalized = rf"word RLIKE r'^\(*+[1-9]\d*+\.\d{{{decimals}}}(?<!\.)[),]*+$'"
    tokens = f"transform(split({normalized_body}, ' '), word -> IF({is_normalized}, word, {formatted}))"
    return f"concat({geometry_type}, ' ', array_join({tokens}, ' '))"
