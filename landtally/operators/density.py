"""Exact density clustering of points (DBSCAN; Ester, Kriegel, Sander and Xu, KDD 1996).

Three optimisations avoid all-pairs comparisons in dense areas. Coincident points are deduplicated into
one weighted location. Locations are packed into small groups, and a group entirely within the radius is
counted in one step. Finally, as in Gan and Tao (SIGMOD 2015), grid cells are small enough that all core
locations in a cell are neighbours, so clusters are connected components of a graph of cells, not points.
"""

import math

from pyspark.sql import DataFrame

from landtally.functions.projection import z_order_key
from landtally.functions.sides import COORDINATE_TOLERANCE_M
from landtally.functions.sql import double, named_struct
from landtally.operators.components import with_component
from landtally.operators.frames import with_columns, named_columns
from landtally.operators.loops import Loop
from landtally.operators.skew import (
    lookup_join,
    pair_join,
    get_target_parallelism,
    with_group_totals,
)
from landtally.workspace import checkpoint

_LOCATIONS_PER_GROUP = 128


class _Grid:
    """Grid of cells with a diagonal just under the radius, plus coarser blocks for joining locations to groups."""

    def __init__(self, radius: float):
        self.reach = radius + 4 * COORDINATE_TOLERANCE_M
        self.cell_size = radius / math.sqrt(2) * (1 - 1e-9)
        self.block_size = 2 * radius

    def places(self, points: DataFrame) -> DataFrame:
        """Deduplicate points into locations with a ``weight``, minimum ``name``, ``cell`` and Z-order ``run`` id."""
        cell_size = double(self.cell_size)
        locations = points.groupBy("x", "y").agg(
            *named_columns(weight="count(*)", name="min(name)")
        )
        keyed = with_columns(
            locations,
            cell=f"concat(floor(x / {cell_size}), ' ', floor(y / {cell_size}))",
            place=z_order_key("x", "y"),
        )
        ordered = keyed.repartitionByRange(
            get_target_parallelism(points), "place", "x", "y"
        ).sortWithinPartitions("place", "x", "y")
        return checkpoint(
            with_columns(
                ordered, run=f"monotonically_increasing_id() DIV {_LOCATIONS_PER_GROUP}"
            )
        )

    def _bunches(self, locations: DataFrame) -> DataFrame:
        block_keys = {
            f"block_{axis}": f"floor({axis} / {double(self.block_size)})"
            for axis in "xy"
        }
        return locations.groupBy(
            *named_columns(**block_keys, bunch_cell="cell", bunch_run="run")
        ).agg(
            *named_columns(
                members="collect_list(struct(x, y, weight))",
                bunch_weight="sum(weight)",
                xmin="min(x)",
                ymin="min(y)",
                xmax="max(x)",
                ymax="max(y)",
            )
        )

    def each_neighbour(self, locations: DataFrame, candidates: DataFrame) -> Loop:
        """Loop over the ``candidates`` within the radius of each location, as the variable ``member``.

        A group that lies entirely within the radius is collapsed into one member with the group's total weight.
        """
        for axis in "xy":
            first_block, last_block = (
                f"floor(({axis} {sign} {double(self.reach)}) / {double(self.block_size)})"
                for sign in "-+"
            )
            locations = with_columns(
                locations,
                **{f"block_{axis}": f"explode(sequence({first_block}, {last_block}))"},
            )
        radius_sq = double(self.reach**2)
        min_distance_sq = "power(greatest(xmin - x, x - xmax, 0D), 2) + power(greatest(ymin - y, y - ymax, 0D), 2)"
        max_distance_sq = "power(greatest(x - xmin, xmax - x), 2) + power(greatest(y - ymin, ymax - y), 2)"
        collapsed_group = f"array({named_struct(x='x', y='y', weight='bunch_weight')})"
        return (
            Loop(
                pair_join(
                    locations, self._bunches(candidates), ["block_x", "block_y"]
                ).where(f"{min_distance_sq} <= {radius_sq}")
            )
            .each(
                "member",
                f"IF({max_distance_sq} <= {radius_sq}, {collapsed_group}, members)",
                ("x", "y", "weight"),
            )
            .where(f"power(member.x - x, 2) + power(member.y - y, 2) <= {radius_sq}")
        )


def assign_density_clusters(
    points: DataFrame, radius: float, min_points: int
) -> DataFrame:
    """Add ``neighbours``, ``point_role`` and ``cluster`` to points with ``x``, ``y`` and a sortable ``name``.

    A point with at least ``min_points`` within the radius, itself included, is ``core``. Core points within
    the radius of each other share a cluster, labelled with the minimum ``name`` of its core points. Any other
    point is ``border`` and takes the minimum cluster label within the radius, or ``noise`` if there is none.
    """
    grid = _Grid(radius)
    points = checkpoint(points)
    locations = grid.places(points)
    neighbour_counts = checkpoint(
        grid.each_neighbour(locations, locations)
        .select(*locations.columns, found="member.weight")
        .groupBy(*locations.columns)
        .agg(*named_columns(neighbours="sum(found)"))
    )
    is_core = f"neighbours >= {min_points}"
    core_locations = neighbour_counts.where(is_core)
    reachable_cells = checkpoint(
        grid.each_neighbour(neighbour_counts, core_locations)
        .select("x", "y", "cell", "place", "neighbours", "bunch_cell")
        .distinct()
    )

    edges = (
        reachable_cells.where(f"{is_core} AND cell < bunch_cell")
        .groupBy(*named_columns(source="cell", target="bunch_cell"))
        .agg(*named_columns(place="min(place)"))
    )
    core_cells = core_locations.groupBy(*named_columns(bunch_cell="cell")).agg(
        *named_columns(first_core="min(name)")
    )
    components = checkpoint(
        with_component(core_cells, "bunch_cell", edges, "component")
    )
    cell_clusters = with_group_totals(
        components, ["component"], cluster="min(first_core)"
    ).select("bunch_cell", "cluster")

    location_clusters = (
        lookup_join(reachable_cells, cell_clusters, ["bunch_cell"])
        .groupBy("x", "y")
        .agg(*named_columns(cluster="min(cluster)"))
    )
    assignments = neighbour_counts.select("x", "y", "neighbours").join(
        location_clusters, ["x", "y"], "left"
    )
    role = f"CASE WHEN {is_core} THEN 'core' WHEN cluster IS NOT NULL THEN 'border' ELSE 'noise' END"
    return with_columns(lookup_join(points, assignments, ["x", "y"]), point_role=role)
