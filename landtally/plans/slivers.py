"""Remove sliver overlaps where polygons extend slightly across a boundary they should follow."""

from pyspark.sql import DataFrame, SparkSession

from landtally.functions import measures, rules, wkt
from landtally.operators.crossings import find_self_crossings
from landtally.operators.frames import with_columns, named_columns
from landtally.operators.shapes import readable
from landtally.operators.snap import find_slivers, snap
from landtally.operators.spatial_join import ZoneIndex
from landtally.sources.datasets import POLYGON_DATASETS
from landtally.sources.schemas import LANDSCAPE_UNITS, NATION_AREAS, TRACED_OUTLINES
from landtally.sources.warehouse import Warehouse
from landtally.workspace import broadcast_if_small, checkpoint, checkpoint_all


def _clean_slivers(
    warehouse: Warehouse, polygons: DataFrame, keys: list[str], tolerance: float
) -> DataFrame:
    polygons, zones = checkpoint_all(polygons, warehouse.all_zones())
    index = ZoneIndex(zones)

    def tag_zones(shapes: DataFrame) -> DataFrame:
        """Tag each shape with its ``zones``, using the same rule as the reports."""
        return index.tag(
            shapes.select(*keys, "geom"), must_overlap=f"layer = '{NATION_AREAS.name}'"
        )

    self_intersecting = broadcast_if_small(
        find_self_crossings(polygons).selectExpr(*keys, "true AS is_crossed").distinct()
    )
    slivers = checkpoint(
        find_slivers(
            polygons.join(self_intersecting, keys, "left_anti"),
            keys,
            zones,
            index,
            tolerance,
        )
    )
    sliver_zones = slivers.groupBy(*keys).agg(
        *named_columns(overstepped=f"collect_list(struct({', '.join(index.columns)}))")
    )
    snapped = checkpoint(snap(slivers, keys).where("geom IS NOT NULL"))
    valid_snapped = (
        snapped.join(find_self_crossings(snapped), keys, "left_anti")
        .join(tag_zones(snapped), keys)
        .join(sliver_zones, keys)
        .where("NOT arrays_overlap(zones, overstepped)")
        .selectExpr(*keys, "geom AS cleaned", "zones AS zones_left")
    )
    outcome_expr = """CASE WHEN cleaned IS NOT NULL THEN 'snapped'
        WHEN is_crossed OR overstepped IS NOT NULL THEN 'refused' ELSE 'unchanged' END"""
    joined = (
        polygons.join(tag_zones(polygons), keys)
        .join(sliver_zones, keys, "left")
        .join(valid_snapped, keys, "left")
    )
    classified = with_columns(
        joined.join(self_intersecting, keys, "left"),
        outcome=outcome_expr,
        cleaned="coalesce(cleaned, geom)",
        zones_left="coalesce(zones_left, zones)",
    )

    def zone_names_expr(zones_column: str, layer_name: str) -> str:
        return f"filter({zones_column}, zone -> zone.layer = '{layer_name}').zone_name"

    return classified.selectExpr(
        *keys,
        "map_label",
        "outcome",
        f"{wkt.to_wkt('cleaned.type', 'cleaned.pieces')} AS cleaned_shape",
        "IF(outcome = 'snapped', size(overstepped), 0) AS slivers_removed",
        f"{measures.hectares('geom')} AS area_ha_before",
        f"{measures.hectares('cleaned')} AS area_ha_after",
        f"{rules.format_units(zone_names_expr('zones', LANDSCAPE_UNITS.name))} AS landscape_unit_before",
        f"{rules.format_units(zone_names_expr('zones_left', LANDSCAPE_UNITS.name))} AS landscape_unit_after",
        f"{rules.format_nations(zone_names_expr('zones', NATION_AREAS.name))} AS fn_before",
        f"{rules.format_nations(zone_names_expr('zones_left', NATION_AREAS.name))} AS fn_after",
    )


def boundary_sliver_cleanup(
    spark: SparkSession, folder: str, *, tolerance_m: float = 1.0
) -> DataFrame:
    """Return every parseable polygon, with sliver overlaps removed by snapping to zone boundaries.

    A sliver is an overlap no deeper than ``tolerance_m``. A polygon with a sliver is snapped to 1 mm short of the
    boundary, so that it no longer touches that zone, and its ``outcome`` is ``snapped``. The outcome is ``refused``,
    and the original geometry is kept, if the snapped polygon is invalid or still intersects the zone, or if the input
    self-intersects so that its overlap cannot be measured. A polygon that only touches a boundary or lies near it is
    ``unchanged``. Landscape units and nations are tagged as in the reports.
    """
    warehouse = Warehouse(spark, folder)
    return _clean_slivers(
        warehouse,
        warehouse.features(POLYGON_DATASETS),
        ["dataset", "objectid"],
        tolerance_m,
    )


def traced_outline_cleanup(
    spark: SparkSession, folder: str, *, tolerance_m: float = 1.0
) -> DataFrame:
    """Clean each parseable hand-traced outline as in ``boundary_sliver_cleanup``, before it becomes a tenure."""
    warehouse = Warehouse(spark, folder)
    outlines = readable(
        warehouse.spread(warehouse.table(TRACED_OUTLINES), [TRACED_OUTLINES]),
        TRACED_OUTLINES.kind,
    )
    return _clean_slivers(warehouse, outlines, ["objectid"], tolerance_m)
