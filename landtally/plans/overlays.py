"""Spatial overlays of authorised areas and roads with zones and with other authorisations."""

from pyspark.sql import DataFrame, SparkSession

from landtally.functions import measures, rules, wkt
from landtally.functions.measures import M2_PER_HECTARE, M2_PER_KM2, M_PER_KM
from landtally.operators.buffer import estimate_buffered_area
from landtally.operators.collapse import last_per_key
from landtally.operators.dissolve import compute_covered_area
from landtally.operators.frames import with_columns, named_columns
from landtally.operators.overlay import (
    compute_intersection_area,
    compute_intersection_length,
)
from landtally.operators.rebuild import clip
from landtally.operators.shapes import distinct_shapes
from landtally.operators.spatial_join import ZoneIndex, pair_shapes
from landtally.sources.datasets import (
    HARVEST,
    LINE_DATASETS,
    POLYGON_DATASETS,
    RECREATION_AREAS,
    ROADS,
    SPECIAL_USE,
)
from landtally.sources.schemas import HARVEST_AREAS, LANDSCAPE_UNITS, NATION_AREAS
from landtally.sources.warehouse import Warehouse
from landtally.workspace import checkpoint

_OVERLAP_HA = f"common_m2 / {M2_PER_HECTARE}"
_OVERLAP_KM = f"common_m / {M_PER_KM}"
_NATION_COLUMNS = ["zone_id AS nation_objectid", "zone_name AS fn_area_r"]
_UNIT_COLUMNS = ["zone_id AS unit_objectid", "zone_name AS landscape_unit_name"]


def nation_overlay_area(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the area (ha) and fraction of each active polygon within each member nation's area."""
    warehouse = Warehouse(spark, folder)
    polygons = with_columns(
        warehouse.features(POLYGON_DATASETS, rules.ACTIVE), whole="geom.area"
    ).drop("map_label")
    overlaps = compute_intersection_area(
        ZoneIndex(warehouse.zones(NATION_AREAS)).pair_shapes(polygons)
    )
    return overlaps.selectExpr(
        "dataset",
        "objectid",
        *_NATION_COLUMNS,
        f"{_OVERLAP_HA} AS overlap_ha",
        "try_divide(common_m2, whole) AS feature_share",
    )


def nation_overlay_length(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the length (km) and fraction of each active road and trail within each member nation's area."""
    warehouse = Warehouse(spark, folder)
    lines = with_columns(
        warehouse.features(LINE_DATASETS, rules.ACTIVE), whole="geom.length"
    ).drop("map_label")
    overlaps = compute_intersection_length(
        ZoneIndex(warehouse.zones(NATION_AREAS)).pair_shapes(lines)
    )
    return overlaps.selectExpr(
        "dataset",
        "objectid",
        *_NATION_COLUMNS,
        f"{_OVERLAP_KM} AS overlap_km",
        "try_divide(common_m, whole) AS feature_share",
    )


def nation_clipped_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Clip active harvest blocks to each member nation's boundary."""
    warehouse = Warehouse(spark, folder)
    blocks = warehouse.features([HARVEST], rules.ACTIVE).drop("dataset")
    return clip(blocks, "objectid", warehouse.zones(NATION_AREAS)).selectExpr(
        "objectid",
        "map_label",
        "zone_id AS nation_objectid",
        f"{wkt.to_wkt('geom.type', 'geom.pieces')} AS clipped_shape",
        f"{_OVERLAP_HA} AS clipped_ha",
        *(f"geom.{bound} AS {bound}" for bound in ("xmin", "ymin", "xmax", "ymax")),
    )


def harvest_area_pressure(spark: SparkSession, folder: str) -> DataFrame:
    """The cutting and road building that is authorised inside each important harvest area."""
    warehouse = Warehouse(spark, folder)
    areas = warehouse.zones(HARVEST_AREAS, rules.IMPORTANT_HARVEST_AREA)
    index = ZoneIndex(areas.drop("zone_name"))
    blocks, sections = (
        warehouse.features([dataset], rules.ACTIVE).select("objectid", "geom")
        for dataset in (HARVEST, ROADS)
    )
    blocks_by_zone = compute_intersection_area(index.pair_shapes(blocks)).groupBy(
        "zone_id"
    )
    sections_by_zone = compute_intersection_length(index.pair_shapes(sections)).groupBy(
        "zone_id"
    )
    return (
        areas.selectExpr(
            "zone_id",
            "zone_name AS treaty_side_agreement_id",
            f"{measures.hectares('geom')} AS area_ha",
        )
        .join(
            blocks_by_zone.agg(
                *named_columns(blocks="count(*)", block_ha=f"sum({_OVERLAP_HA})")
            ),
            "zone_id",
            "left",
        )
        .join(
            sections_by_zone.agg(
                *named_columns(sections="count(*)", road_km=f"sum({_OVERLAP_KM})")
            ),
            "zone_id",
            "left",
        )
        .fillna(0, ["blocks", "block_ha", "sections", "road_km"])
        .withColumnRenamed("zone_id", "area_objectid")
    )


def landscape_unit_road_density(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the density of authorised roads (km per square km) in each landscape unit.

    Only the latest amendment of each label is used, to avoid double-counting superseded alignments.
    """
    warehouse = Warehouse(spark, folder)
    units = warehouse.zones(LANDSCAPE_UNITS)
    sections = warehouse.features([ROADS], rules.ACTIVE, ["amendment_id"])
    roads = last_per_key(sections, ["map_label"], "amendment_id", "objectid").select(
        "objectid", "geom"
    )
    overlaps = compute_intersection_length(
        ZoneIndex(units.drop("zone_name")).pair_shapes(roads)
    )
    totals = overlaps.groupBy("zone_id").agg(
        *named_columns(roads="count(*)", road_km=f"sum({_OVERLAP_KM})")
    )
    return (
        units.join(totals, "zone_id", "left")
        .fillna(0, ["roads", "road_km"])
        .selectExpr(
            *_UNIT_COLUMNS, f"geom.area / {M2_PER_KM2} AS area_km2", "roads", "road_km"
        )
        .selectExpr("*", "try_divide(road_km, area_km2) AS km_per_km2")
    )


def landscape_unit_harvest_history(spark: SparkSession, folder: str) -> DataFrame:
    """Sum authorised harvest hectares by landscape unit and calendar year, with cumulative and rolling totals."""
    warehouse = Warehouse(spark, folder)
    issued_filter = (
        "life_cycle_status_code IN ('ACTIVE', 'RETIRED') AND issue_date IS NOT NULL"
    )
    blocks = warehouse.feature_texts(
        [HARVEST], issued_filter, ["year(issue_date) AS issue_year"]
    )
    window_spec = "PARTITION BY zone_id ORDER BY issue_year"
    return (
        compute_intersection_area(
            ZoneIndex(warehouse.zones(LANDSCAPE_UNITS)).pair_shapes(
                blocks.drop("dataset", "map_label")
            )
        )
        .groupBy("zone_id", "zone_name", "issue_year")
        .agg(*named_columns(blocks="count(*)", issued_ha=f"sum({_OVERLAP_HA})"))
        .selectExpr(
            *_UNIT_COLUMNS,
            "issue_year",
            "blocks",
            "issued_ha",
            f"sum(issued_ha) OVER ({window_spec}) AS cumulative_ha",
            f"sum(issued_ha) OVER ({window_spec} RANGE BETWEEN 4 PRECEDING AND CURRENT ROW) AS five_year_ha",
        )
    )


def dissolved_harvest_footprint(spark: SparkSession, folder: str) -> DataFrame:
    """The ground under active cutting authorisations in each landscape unit, overlapping blocks counted once."""
    warehouse = Warehouse(spark, folder)
    index = ZoneIndex(warehouse.zones(LANDSCAPE_UNITS))
    blocks = checkpoint(
        distinct_shapes(warehouse.feature_texts([HARVEST], rules.ACTIVE)).drop("digest")
    )
    # When no blocks overlap, the dissolved and summed areas differ only by floating-point error.
    covered_expr = f"covered_m2 / {M2_PER_HECTARE}"
    footprint_expr = f"IF({covered_expr} BETWEEN summed_ha AND summed_ha + 1e-8D * (1 + summed_ha), summed_ha, {covered_expr})"
    return (
        compute_intersection_area(index.pair_shapes(blocks))
        .groupBy("zone_id", "zone_name")
        .agg(
            *named_columns(
                blocks="sum(copies)", summed_ha=f"sum(copies * {_OVERLAP_HA})"
            )
        )
        .join(
            compute_covered_area(blocks.drop("copies"), index).drop("zone_name"),
            "zone_id",
            "left",
        )
        .selectExpr(
            *_UNIT_COLUMNS, "blocks", "summed_ha", f"{footprint_expr} AS footprint_ha"
        )
    )


def road_buffer_footprint(
    spark: SparkSession, folder: str, *, distance_m: float = 50.0
) -> DataFrame:
    """Estimate the area within ``distance_m`` of an active road in each landscape unit."""
    warehouse = Warehouse(spark, folder)
    units = warehouse.zones(LANDSCAPE_UNITS)
    buffered_areas = estimate_buffered_area(
        warehouse.features([ROADS], rules.ACTIVE).select("objectid", "geom"),
        distance_m,
        units,
    )
    return units.join(buffered_areas, "zone_id", "left").selectExpr(
        *_UNIT_COLUMNS,
        f"{measures.hectares('geom')} AS unit_ha",
        f"coalesce(buffered_m2, 0D) / {M2_PER_HECTARE} AS disturbed_ha",
    )


def _read_active_blocks(warehouse: Warehouse) -> DataFrame:
    """Read active harvest blocks with parseable geometry as ``block_objectid``, ``block_label`` and ``geom``."""
    return warehouse.features([HARVEST], rules.ACTIVE).selectExpr(
        "objectid AS block_objectid", "map_label AS block_label", "geom"
    )


def roads_through_harvest_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the intersection length (m) of each active road section with each active harvest block it crosses."""
    warehouse = Warehouse(spark, folder)
    sections = warehouse.features([ROADS], rules.ACTIVE).selectExpr(
        "objectid AS section_objectid", "map_label AS road_label", "geom"
    )
    return compute_intersection_length(
        pair_shapes(sections, _read_active_blocks(warehouse))
    ).withColumnRenamed("common_m", "inside_m")


def tenure_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find overlaps between active harvest blocks and active recreation or special use areas."""
    warehouse = Warehouse(spark, folder)
    sites = warehouse.features(
        [SPECIAL_USE, RECREATION_AREAS], rules.ACTIVE
    ).selectExpr(
        "dataset AS other_dataset",
        "objectid AS other_objectid",
        "map_label AS other_label",
        "geom.area AS whole",
        "geom",
    )
    overlaps = compute_intersection_area(
        pair_shapes(_read_active_blocks(warehouse), sites)
    )
    conflicts = with_columns(
        overlaps, overlap_ha=_OVERLAP_HA, other_share="try_divide(common_m2, whole)"
    )
    return conflicts.drop("whole", "common_m2")
