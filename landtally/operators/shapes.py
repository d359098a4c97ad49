"""Parse WKT into ``geom`` columns and split shapes into tiles for spatial joins."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    arrow_udf,
    concat,
    explode,
    explode_outer,
    expr,
    inline,
    inline_outer,
    transform,
)

from landtally.batches.decode import decode
from landtally.batches.ragged import to_struct_array, list_lengths
from landtally.batches.steps import in_steps, streamed
from landtally.batches.tiling import split_into_tiles
from landtally.functions import tiles, wkt
from landtally.functions.sql import Sql, clamp, double
from landtally.operators.frames import columns_except, with_columns, named_columns
from landtally.workspace import checkpoint

CELL_KEYS = ["cell_x", "cell_y"]
SHAPE_DIGEST = "unhex(sha2(shape, 256))"


class Box(NamedTuple):
    """A closed bounding box in planar metres."""

    xmin: float
    ymin: float
    xmax: float
    ymax: float

    def grown(self, margin: float) -> "Box":
        return Box(
            self.xmin - margin,
            self.ymin - margin,
            self.xmax + margin,
            self.ymax + margin,
        )


class Grid(NamedTuple):
    """A uniform grid over an extent. Its ``number`` is encoded in ``cell_x``, so cell keys are unique across grids."""

    number: int
    cell_size: float
    extent: Box

    @property
    def first_column(self) -> int:
        return self.number << 52


UNBOUNDED_EXTENT = Box(-math.inf, -math.inf, math.inf, math.inf)

# A shape that spans more cells than this, e.g. because of a mistyped coordinate, moves to the next coarser grid level.
MAX_CELLS_ACROSS = 256
LEVEL_FACTOR = 16

_CELLS_TYPE = f"array<struct<cell_x: bigint, cell_y: bigint, tile: {tiles.TILE_TYPE}>>"


def _expects_polygon(kind: str | None = None) -> Column:
    return expr(f"{repr(kind) if kind else 'shape_kind'} = '{wkt.POLYGON}'")


def _parse_shape_column(kind: str | None) -> Column:
    return arrow_udf(streamed(decode), f"array<{wkt.GEOM_TYPE}>")(
        "shape", _expects_polygon(kind)
    )


def get_attribute_columns(shapes: DataFrame) -> list[str]:
    """Return the non-geometry columns: all except ``geom`` or, for unparsed input, ``shape`` and ``shape_kind``."""
    return columns_except(
        shapes, *(["geom"] if "geom" in shapes.columns else ["shape", "shape_kind"])
    )


def with_geometry(rows: DataFrame, kind: str | None = None) -> DataFrame:
    """Add ``geom``, parsed from the well-known text in ``shape`` and null where that is unreadable.

    Readable means a shape of the right kind with two finite coordinates per point, two or more points
    per line, and four or more per ring with the last equal to the first. Keyword case and white space
    are free, and no text causes an error.

    ``kind`` is the kind of shape that the table holds. Rows stacked from several tables name
    theirs in a ``shape_kind`` column instead, which is dropped.
    """
    return rows.withColumn("geom", explode_outer(_parse_shape_column(kind))).drop(
        "shape_kind"
    )


def readable(rows: DataFrame, kind: str | None = None) -> DataFrame:
    """Return the rows whose ``shape`` can be parsed, replacing it with ``geom``."""
    return rows.withColumn("geom", explode(_parse_shape_column(kind))).drop(
        "shape", "shape_kind"
    )


def _is_unreadable(texts: pa.Array, solid: pa.Array) -> pa.Array:
    return pa.array(list_lengths(decode(texts, solid)) == 0)


def unreadable(rows: DataFrame, kind: str | None = None) -> DataFrame:
    """Return the rows whose ``shape`` is null or cannot be parsed. Successfully parsed geometries are discarded."""
    parse_failed = arrow_udf(in_steps(_is_unreadable), "boolean")(
        "shape", _expects_polygon(kind)
    )
    # The explode stops Catalyst from pushing the filter below a shuffle that is meant to distribute the parsing.
    flagged = rows.withColumn("is_unreadable", explode(array(parse_failed)))
    return flagged.where("is_unreadable").drop("is_unreadable", "shape_kind", "geom")


def distinct_shapes(rows: DataFrame) -> DataFrame:
    """Deduplicate by WKT and return each parseable shape's ``digest``, minimum ``objectid``, ``copies`` and ``geom``."""
    deduplicated = rows.groupBy("shape", "shape_kind").agg(
        *named_columns(objectid="min(objectid)", copies="count(*)")
    )
    return readable(with_columns(deduplicated, digest=SHAPE_DIGEST))


def cells_between(
    start: Sql, end: Sql, cell_size: float, lower_bound: float, upper_bound: float
) -> Sql:
    """Return SQL for the cell indices from ``start`` to ``end``, with both coordinates clamped to the bounds."""
    first, last = (
        f"floor({clamp(coord, double(lower_bound), double(upper_bound))} / {double(cell_size)})"
        for coord in (start, end)
    )
    return f"sequence({first}, {last})"


def grid_level(cell_size: float) -> Sql:
    """Return SQL for how many times ``cell_size`` must grow by ``LEVEL_FACTOR`` for ``geom`` to fit a grid.

    A shape fits when it spans at most ``MAX_CELLS_ACROSS`` cells and its cell indices are exactly representable.
    """
    half_spans = [
        f"geom.{axis}max / 2 - geom.{axis}min / 2, abs(geom.{axis}min) / {double(2**40)}"
        for axis in "xy"
    ]
    span_ratio = f"greatest({', '.join(half_spans)}) / {double(MAX_CELLS_ACROSS * cell_size / 2)}"
    return f"int(ceil(log({LEVEL_FACTOR}, greatest({span_ratio}, 1D))))"


def cut_ordinary_shapes(
    shapes: DataFrame, cell_size: float, cut: Callable[[DataFrame, float], DataFrame]
) -> tuple[DataFrame, set[int]]:
    """Apply ``cut`` to the level 0 shapes and checkpoint the result, collecting the other levels in the same pass."""
    level = grid_level(cell_size)
    observation = Observation()
    base_level_shapes = shapes.observe(
        observation, *named_columns(levels=f"collect_set({level})")
    ).where(f"{level} = 0")
    cells = checkpoint(cut(base_level_shapes, cell_size))
    return cells, set(observation.get["levels"]) - {0}


def _compute_area_and_cells(
    texts: pa.Array, solid: pa.Array, cell_size: float, reach: float, bounds: tuple
) -> pa.Array:
    """Return the ``area`` and ``cells`` of each WKT string, both null if it cannot be parsed."""
    decoded = decode(texts, solid)
    is_readable = list_lengths(decoded) > 0
    geoms = decoded.flatten()
    cells = split_into_tiles(geoms, solid.filter(is_readable), cell_size, reach, bounds)
    geom_indices = pa.array(is_readable.cumsum() - 1, mask=~is_readable)
    return to_struct_array(
        area=geoms.field("area").take(geom_indices), cells=cells.take(geom_indices)
    )


def _build_cells_column(
    cell_size: float, reach: float, extent: Box, is_parsed: bool, shares_worker: bool
) -> Column:
    """Build an array column of each shape's cells and their tiles."""
    bounds = tuple(extent)
    batch_wrapper = in_steps if shares_worker else streamed

    def tile_geoms(geoms: pa.Array, solid: pa.Array) -> pa.Array:
        return split_into_tiles(geoms, solid, cell_size, reach, bounds)

    def decode_and_tile(texts: pa.Array, solid: pa.Array) -> pa.Array:
        return _compute_area_and_cells(texts, solid, cell_size, reach, bounds).field(
            "cells"
        )

    if is_parsed:
        return arrow_udf(batch_wrapper(tile_geoms), _CELLS_TYPE)(
            "geom", expr(wkt.is_polygon("geom.type"))
        )
    return arrow_udf(batch_wrapper(decode_and_tile), _CELLS_TYPE)(
        "shape", _expects_polygon()
    )


def tile_and_measure(texts: DataFrame, cell_size: float, extent: Box) -> DataFrame:
    """Tile unparsed shapes like ``tile_shapes`` with ``outer=True``, adding ``area_m2`` in the same pass."""
    bounds = tuple(extent)

    @arrow_udf(f"struct<area: double, cells: {_CELLS_TYPE}>")
    @streamed
    def compute_area_and_tiles(shapes: pa.Array, solid: pa.Array) -> pa.Array:
        return _compute_area_and_cells(shapes, solid, cell_size, 0.0, bounds)

    measured = texts.withColumn(
        "measured", compute_area_and_tiles("shape", _expects_polygon())
    )
    unpacked = measured.selectExpr(
        *get_attribute_columns(texts), "inline(array(measured)) AS (area_m2, cells)"
    )
    return unpacked.selectExpr("* EXCEPT (cells)", "inline_outer(cells)")


def tile_shapes(
    shapes: DataFrame,
    cell_size: float,
    *,
    reach: float = 0.0,
    extent: Box = UNBOUNDED_EXTENT,
    outer: bool = False,
) -> DataFrame:
    """Explode ``geom`` into one ``cell_x``, ``cell_y`` and ``tile`` row per cell that the shape occupies.

    Requires no shuffle. With ``reach``, a shape also occupies the cells within that distance. Cells
    outside ``extent`` are omitted; without an extent, all shapes must be level 0 for this cell size.
    With ``outer``, a shape without cells keeps one row of nulls. Unparsed shapes are decoded in the same pass.
    """
    return tile_on_grids(shapes, [Grid(0, cell_size, extent)], reach=reach, outer=outer)


def tile_on_grids(
    shapes: DataFrame, grids: Sequence[Grid], *, reach: float = 0.0, outer: bool = False
) -> DataFrame:
    """Tile shapes like ``tile_shapes``, on several grids in one pass."""
    if len(grids) > 1 and "geom" not in shapes.columns:
        shapes = with_geometry(shapes).drop("shape")

    def build_grid_cells(grid: Grid) -> Column:
        cells = _build_cells_column(
            grid.cell_size, reach, grid.extent, "geom" in shapes.columns, len(grids) > 1
        )
        if grid.number == 0:
            return cells
        return transform(
            cells,
            lambda cell: cell.withField("cell_x", cell.cell_x + grid.first_column),
        )

    cells = (
        concat(*map(build_grid_cells, grids))
        if len(grids) > 1
        else build_grid_cells(grids[0])
    )
    return shapes.select(
        *get_attribute_columns(shapes), inline_outer(cells) if outer else inline(cells)
    )
