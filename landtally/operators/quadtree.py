"""Assign the zones of a layer to grids based on their size and location.

The plane is indexed as a loose quadtree (Ulrich, 2000). Each zone belongs to one node: its size determines the level,
and its minimum corner the node on that level. Zones in the same or neighbouring nodes share a grid a few hundred cells
across. A zone that is huge or far away because of a bad coordinate thus gets its own grid, and the others keep small cells.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from landtally.functions.sql import Sql, double
from landtally.operators.frames import named_columns
from landtally.operators.shapes import (
    LEVEL_FACTOR,
    MAX_CELLS_ACROSS,
    Box,
    Grid,
    grid_level,
)

_NODES_PER_GRID = 9


def spans_few_cells(extent: Box, cell_size: float) -> bool:
    """Return whether any shape can be tiled within the extent without producing too many tiles."""
    return (
        max(extent.xmax / 2 - extent.xmin / 2, extent.ymax / 2 - extent.ymin / 2)
        / cell_size
        <= MAX_CELLS_ACROSS
    )


def _union_boxes(a: Box, b: Box) -> Box:
    return Box(*map(min, a[:2], b[:2]), *map(max, a[2:], b[2:]))


def _node_key_sql(cell_size: float) -> Sql:
    level = grid_level(cell_size)
    width = f"({double(MAX_CELLS_ACROSS * cell_size)} * power({LEVEL_FACTOR}, {level}))"
    return f"concat_ws(' ', {level}, floor(geom.xmin / {width}), floor(geom.ymin / {width}))"


def plan_grids(
    zones: DataFrame, cell_size: float, extent: Box, max_level: int, max_grids: int
) -> tuple[list[Grid], Sql]:
    """Return up to ``max_grids`` grids for parsed ``zones`` within ``extent``, and SQL for each zone's grid number.

    Every feature is tiled on every grid, so only the nodes with the most zones get one. The rest fall back to the
    root grid, whose cells are large enough for the whole extent.
    """
    node_key = _node_key_sql(cell_size)
    bounds_aggs = {bound: f"{bound[1:]}(geom.{bound})" for bound in Box._fields}
    nodes = zones.groupBy(
        *named_columns(node=node_key, level=grid_level(cell_size))
    ).agg(*named_columns(zones="count(*)", **bounds_aggs))
    top_nodes = nodes.orderBy(desc("zones"), "node").take(max_grids * _NODES_PER_GRID)

    grids, grid_by_node = [], {}
    for row in top_nodes:
        size, box = cell_size * LEVEL_FACTOR**row.level, Box(
            *(row[bound] for bound in Box._fields)
        )
        expanded_grids = (
            grid._replace(extent=_union_boxes(grid.extent, box))
            for grid in grids
            if grid.cell_size == size
        )
        target_grid = next(
            (grid for grid in expanded_grids if spans_few_cells(grid.extent, size)),
            Grid(len(grids), size, box),
        )
        if target_grid.number < max_grids - 1:
            grids[target_grid.number : target_grid.number + 1] = [target_grid]
            grid_by_node[row.node] = target_grid.number

    root_number = len(grids)
    if (
        len(grid_by_node) < len(top_nodes)
        or len(top_nodes) == max_grids * _NODES_PER_GRID
    ):
        size = cell_size * LEVEL_FACTOR**max_level
        while not spans_few_cells(extent, size):
            size *= 2
        grids.append(Grid(root_number, size, extent))
    when_clauses = "".join(
        f" WHEN '{key}' THEN {number}" for key, number in grid_by_node.items()
    )
    return grids, (
        f"CASE {node_key}{when_clauses} ELSE {root_number} END"
        if grid_by_node
        else str(root_number)
    )
