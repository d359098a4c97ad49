"""Segment crossing detection, within a single geometry and between the geometries of two tables."""

from pyspark.sql import DataFrame

from landtally.functions import sides
from landtally.functions.sql import Sql, double, let, named_struct
from landtally.operators.frames import (
    columns_except,
    with_columns,
    with_columns_evaluated_once,
)
from landtally.operators.loops import Loop
from landtally.operators.shapes import CELL_KEYS
from landtally.operators.spatial_join import pair_shapes

# Segments are joined on a grid this many times finer than the one used for whole shapes.
_SIDE_CELLS_ACROSS = 4

_MIN_RUN_LENGTH = 8


def loop_over_candidate_side_pairs(df: DataFrame, indexed_segments: Sql) -> Loop:
    """Loop over each row's ordered segment pairs (``one``, ``another``) whose bounding boxes intersect.

    Self-pairs are included. Consecutive segments are first grouped into runs, whose length grows with
    the shape, and only runs with intersecting bounding boxes are exploded. A run's bounding box is
    stored as its diagonal, so it can be tested like a segment.
    """
    run_bounds = {
        f"{axis}{endpoint}": f"array_{agg_name}(concat(run.{axis}1, run.{axis}2))"
        for endpoint, agg_name in (("1", "min"), ("2", "max"))
        for axis in "xy"
    }
    run_struct = let(
        "run", "slice(listed, start, stride)", named_struct(members="run", **run_bounds)
    )
    stride = f"greatest({_MIN_RUN_LENGTH}, int(cbrt(size(listed))))"
    runs = let(
        "stride",
        stride,
        f"transform(sequence(1, size(listed), stride), start -> {run_struct})",
    )
    run_fields = ("members", *run_bounds)
    return (
        Loop(
            with_columns_evaluated_once(df, runs=let("listed", indexed_segments, runs))
        )
        .each("this_run", "runs", run_fields)
        .each("that_run", "runs", run_fields)
        .where(sides.boxes_meet("this_run", "that_run"))
        .each("one", "this_run.members", sides.INDEXED_FIELDS)
        .where(sides.boxes_meet("one", "that_run"))
        .each("another", "that_run.members", sides.INDEXED_FIELDS)
        .where(sides.boxes_meet("one", "another"))
    )


def crossing_point(segment: Sql, other: Sql) -> dict[str, Sql]:
    """Return SQL expressions for the ``x`` and ``y`` of the intersection of two segments."""
    fraction = sides.intersection_fraction(segment, other)
    return {"x": sides.x_at(segment, fraction), "y": sides.y_at(segment, fraction)}


def find_self_crossings(shapes: DataFrame) -> DataFrame:
    """Return one row per pair of crossing segments in a shape, replacing ``geom`` with ``same_ring``, ``x`` and ``y``."""
    return (
        loop_over_candidate_side_pairs(shapes, sides.indexed_segments("geom"))
        .where(sides.precedes("one", "another"))
        .where(sides.cross_properly("one", "another"))
        .let("crossing", named_struct(**crossing_point("one", "another")), ("x", "y"))
        .select(
            *columns_except(shapes, "geom"),
            same_ring="one.ring = another.ring",
            x="crossing.x",
            y="crossing.y",
        )
    )


def _sides_by_cell(lines: DataFrame, shape_cell_size: float) -> DataFrame:
    """Explode lines into one row per segment and grid cell it passes through.

    The ``tile`` struct holds the segment, its 1-based ``number`` and its bounding box within the cell.
    """
    cell_size = double(shape_cell_size / _SIDE_CELLS_ACROSS)
    segments = lines.selectExpr(
        "* EXCEPT (geom)",
        f"posexplode({sides.from_geometry('geom')}) AS (position, side)",
    )
    grid_rows = f"sequence(floor(least(side.y1, side.y2) / {cell_size}), floor(greatest(side.y1, side.y2) / {cell_size}))"
    x_at_row_edges = ", ".join(
        f"side.x1 + try_divide({sides.dx('side')} * ({edge} * {cell_size} - side.y1), {sides.dy('side')})"
        for edge in ("cell_y", "(cell_y + 1)")
    )
    x_range = named_struct(
        lo=f"greatest(least(side.x1, side.x2), least({x_at_row_edges}) - 1e-6D)",
        hi=f"least(greatest(side.x1, side.x2), greatest({x_at_row_edges}) + 1e-6D)",
    )
    tile_struct = named_struct(
        **{field: f"side.{field}" for field in sides.FIELDS},
        number="position + 1",
        xmin=f"greatest(span.lo, cell_x * {cell_size})",
        ymin=f"greatest(least(side.y1, side.y2), cell_y * {cell_size})",
        xmax=f"least(span.hi, (cell_x + 1) * {cell_size})",
        ymax=f"least(greatest(side.y1, side.y2), (cell_y + 1) * {cell_size})",
    )
    return (
        Loop(segments)
        .unpack("side", sides.FIELDS)
        .count("cell_y", grid_rows)
        .let("span", x_range, ("lo", "hi"))
        .count(
            "cell_x",
            f"sequence(floor(span.lo / {cell_size}), floor(span.hi / {cell_size}))",
        )
        .select(*columns_except(lines, "geom"), *CELL_KEYS, tile=tile_struct)
    )


def find_line_crossings(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row per pair of ``left`` and ``right`` segments that cross, excluding contact at endpoints.

    The result has the columns of both inputs, ``left_side`` and ``right_side`` (1-based segment numbers
    in source text order), the crossing's ``x`` and ``y``, and the acute angle as ``angle_degrees``.
    """
    pairs = pair_shapes(left, right, cut=_sides_by_cell)
    crossing_pairs = pairs.where(sides.cross_properly("tile", "other"))
    crossings = with_columns(
        crossing_pairs,
        left_side="tile.number",
        right_side="other.number",
        **crossing_point("tile", "other"),
        angle_degrees=sides.acute_angle("tile", "other"),
    )
    return crossings.drop(*CELL_KEYS, "tile", "other").distinct()
