"""Group polygons into connected components of touching or overlapping geometries."""

from pyspark.sql import DataFrame

from landtally.functions import tiles
from landtally.functions.projection import z_order_key
from landtally.limits import DENSE_CELL_ROWS
from landtally.operators.components import connected_components, with_component
from landtally.operators.frames import with_columns, named_columns
from landtally.operators.shapes import (
    CELL_KEYS,
    cut_ordinary_shapes,
    grid_level,
    tile_shapes,
)
from landtally.operators.skew import lookup_join, with_group_totals
from landtally.operators.spatial_join import (
    FEATURE_CELL_M,
    meeting,
    pair_shapes,
    join_tiles,
    relate,
)
from landtally.workspace import checkpoint, checkpoint_with_metrics


def _links_by_common_points(tiled: DataFrame) -> DataFrame:
    """Return edges between polygons that cover the same lattice point, without pairwise polygon comparisons.

    Each tile is sampled at up to 4 by 4 points. The spacings are powers of two, so the lattices of
    large and small polygons align.
    """
    sample_points = tiled.withColumnRenamed("tile", "other")
    for axis in "xy":
        low, high = f"other.{axis}min", f"other.{axis}max"
        spacing = f"power(2, floor(log2(greatest({high} - {low}, 0.01D))) - 1)"
        steps = with_columns(
            sample_points,
            step=f"explode(sequence(floor({low} / {spacing}), floor({high} / {spacing})))",
        )
        sample_points = (
            with_columns(steps, **{axis: f"step * {spacing}"})
            .where(f"{axis} BETWEEN {low} AND {high}")
            .drop("step")
        )
    covered = (
        relate(with_columns(sample_points, tile=tiles.from_point("x", "y", "other")))
        .where("meets")
        .select("node", "x", "y")
    )
    shared = with_group_totals(checkpoint(covered), ["x", "y"], hub="min(node)").where(
        "node != hub"
    )
    return shared.groupBy(*named_columns(source="node", target="hub")).agg(
        *named_columns(place=f"min({z_order_key('x', 'y')})")
    )


def _with_known_groups(tiled: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``known``, each tile's component so far, and ``is_main``, whether that component has the most tiles in the cell."""
    labelled = checkpoint(
        with_columns(
            tiled.join(components, "node", "left"), known="coalesce(component, node)"
        ).drop("component")
    )
    tile_counts = labelled.groupBy(*CELL_KEYS, "known").count()
    largest_per_cell = tile_counts.groupBy(*CELL_KEYS).agg(
        *named_columns(main="max_by(known, struct(count, known))")
    )
    return checkpoint(
        with_columns(
            lookup_join(labelled, largest_per_cell, CELL_KEYS), is_main="known = main"
        ).drop("main")
    )


def _contacts(tiled: DataFrame) -> DataFrame:
    """Return edges between the known components of intersecting tiles, skipping pairs within a cell's main component."""
    target_tiles = tiled.selectExpr(
        *CELL_KEYS, "known AS target", "is_main AS other_is_main", "tile AS other"
    )
    pairs = join_tiles(tiled.where("NOT is_main"), target_tiles).where(
        "other_is_main OR known < target"
    )
    return (
        relate(pairs)
        .where("meets")
        .selectExpr(
            "known AS source",
            "target",
            f"{z_order_key('tile.xmin', 'tile.ymin')} AS place",
        )
    )


def with_contiguous_group(polygons: DataFrame, key: str, output_col: str) -> DataFrame:
    """Replace ``geom`` with ``output_col``, the smallest ``key`` among directly or transitively intersecting polygons.

    In dense cells, most polygons are first linked through shared sample points, so only
    the remaining ones need pairwise comparisons. ``polygons`` is read twice.
    """
    shapes = polygons.selectExpr(f"{key} AS node", "geom")
    tiled, higher_levels = cut_ordinary_shapes(shapes, FEATURE_CELL_M, tile_shapes)
    dense_cell_counts = (
        tiled.groupBy(*CELL_KEYS)
        .count()
        .where(f"count > {DENSE_CELL_ROWS.of(polygons.sparkSession)}")
    )
    dense_cells, metrics = checkpoint_with_metrics(dense_cell_counts, cells="count(*)")
    if metrics["cells"]:
        shared_point_edges = checkpoint(
            _links_by_common_points(
                lookup_join(tiled, dense_cells, CELL_KEYS, "left_semi")
            )
        )
        edges = shared_point_edges.unionByName(
            _contacts(
                _with_known_groups(tiled, connected_components(shared_point_edges))
            )
        )
    else:
        edges = _contacts(with_columns(tiled, known="node", is_main="false"))
    if higher_levels:
        oversized = shapes.where(f"{grid_level(FEATURE_CELL_M)} > 0").toDF(
            "source", "geom"
        )
        edges = edges.unionByName(
            with_columns(
                meeting(pair_shapes(oversized, shapes.toDF("target", "geom"))),
                place="0L",
            )
        )
    return with_component(polygons.drop("geom"), key, edges, output_col)
