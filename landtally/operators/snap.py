"""Remove sliver overlaps by snapping polygon outlines to zone boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, greatest

from landtally.batches.refine import furthest_from
from landtally.functions import sides
from landtally.functions.sql import double
from landtally.operators.frames import with_columns, named_columns
from landtally.operators.overlay import compute_intersection_area
from landtally.operators.rebuild import clip_to_zone, subtract_zones, with_zone_sides
from landtally.operators.spatial_join import ZoneIndex
from landtally.workspace import checkpoint

# Touching a zone counts as intersecting it, so snapped edges stay this far from the boundary.
CLEARANCE_M = 0.001


def find_slivers(
    polygons: DataFrame,
    keys: list[str],
    zones: DataFrame,
    index: ZoneIndex,
    tolerance: float,
) -> DataFrame:
    """Return one row per polygon-zone overlap no deeper than ``tolerance``, with ``geom`` and ``zone_sides``.

    ``index`` is built from ``zones``, which must have ``layer`` and ``zone_id``. To preserve narrow polygons, an
    overlap is never a sliver if it covers at least half of the polygon or is its largest part in a layer.
    """
    zone_keys = ["layer", "zone_id"]
    measured = with_columns(
        polygons.select(*keys, "geom"), whole_m2="geom.area", perimeter_m="geom.length"
    )
    layer_window = f"OVER (PARTITION BY {', '.join(keys)}, layer)"
    overlaps = with_columns(
        compute_intersection_area(index.pair_shapes(measured)),
        largest_m2=f"greatest(max(common_m2) {layer_window}, whole_m2 - sum(common_m2) {layer_window})",
    )
    minor_overlaps = overlaps.where("common_m2 < least(largest_m2, whole_m2 / 2)")
    small_overlaps = minor_overlaps.where(
        f"common_m2 <= perimeter_m * {double(tolerance)}"
    )
    candidates = checkpoint(
        small_overlaps.select(*keys, *index.columns).join(
            polygons.select(*keys, "geom"), keys
        )
    )
    candidates = checkpoint(with_zone_sides(candidates, zones, zone_keys, tolerance))

    intersections = (
        clip_to_zone(candidates, [*keys, *zone_keys])
        .where("geom IS NOT NULL")
        .withColumnRenamed("geom", "common")
    )
    max_distance_udf = arrow_udf(furthest_from, "double")
    intersection_boundary = expr(sides.from_geometry("common"))
    depths = [
        max_distance_udf(intersection_boundary, expr(boundary))
        for boundary in (sides.from_geometry("geom"), "zone_sides")
    ]
    within_tolerance = greatest(*depths) <= tolerance + 2 * sides.COORDINATE_TOLERANCE_M
    return (
        candidates.join(intersections, [*keys, *zone_keys])
        .where(within_tolerance)
        .select(*candidates.columns)
    )


def snap(slivers: DataFrame, keys: list[str]) -> DataFrame:
    """Remove the slivers found by ``find_slivers``, returning ``keys`` and ``geom``, which is null if tracing failed.

    Where the outline crossed a zone boundary, it now follows it at a distance of ``CLEARANCE_M``. The rest is unchanged.
    """
    grouped_slivers = slivers.groupBy(*keys).agg(
        *named_columns(
            geom="first(geom)", zone_sides="flatten(collect_list(zone_sides))"
        )
    )
    return subtract_zones(grouped_slivers, keys, CLEARANCE_M).drop("is_traced")
