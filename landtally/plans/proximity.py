"""Proximity analyses: distance joins, nearest-neighbour searches and line crossings."""

from pyspark.sql import DataFrame, SparkSession

from landtally.functions import rules
from landtally.operators.crossings import find_line_crossings
from landtally.operators.distance import compute_min_distance
from landtally.operators.nearest import find_nearest
from landtally.operators.shapes import distinct_shapes
from landtally.operators.skew import lookup_join
from landtally.operators.spatial_join import ZoneIndex
from landtally.sources.datasets import HARVEST, ROADS, TRAILS
from landtally.sources.schemas import HARVEST_AREAS, ROAD_SECTIONS
from landtally.sources.warehouse import Warehouse
from landtally.workspace import checkpoint


def near_harvest_areas(
    spark: SparkSession, folder: str, *, distance_m: float = 500.0
) -> DataFrame:
    """Active features that miss an important harvest area but come within a distance of it."""
    warehouse = Warehouse(spark, folder)
    areas = warehouse.zones(HARVEST_AREAS, rules.IMPORTANT_HARVEST_AREA).drop(
        "zone_name"
    )
    pairs = ZoneIndex(areas, reach=distance_m).pair_shapes(
        warehouse.features(where=rules.ACTIVE)
    )
    nearby_pairs = compute_min_distance(pairs, distance_m).where("distance > 0")
    return nearby_pairs.withColumnsRenamed(
        {"zone_id": "area_objectid", "distance": "distance_m"}
    )


def nearest_road_to_block(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest active road section to each active harvest block, with no distance limit."""
    warehouse = Warehouse(spark, folder)
    active_blocks = warehouse.features([HARVEST], rules.ACTIVE)
    blocks = checkpoint(
        active_blocks.selectExpr(
            "objectid AS probe", "map_label AS block_label", "geom"
        )
    )
    roads = distinct_shapes(warehouse.feature_texts([ROADS], rules.ACTIVE)).selectExpr(
        "objectid AS target", "geom"
    )
    road_labels = warehouse.table(ROAD_SECTIONS).selectExpr(
        "objectid AS target", "map_label AS road_label"
    )
    nearest_roads = lookup_join(
        checkpoint(find_nearest(blocks, roads)), road_labels, ["target"]
    )
    return blocks.join(nearest_roads, "probe", "left").selectExpr(
        "probe AS block_objectid",
        "block_label",
        "target AS section_objectid",
        "road_label",
        "distance AS distance_m",
    )


def trail_road_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the point and angle of every crossing between an active trail segment and an active road segment."""
    warehouse = Warehouse(spark, folder)
    trails = warehouse.features([TRAILS], rules.ACTIVE).selectExpr(
        "objectid AS trail_objectid", "geom"
    )
    roads = warehouse.features([ROADS], rules.ACTIVE).selectExpr(
        "objectid AS section_objectid", "geom"
    )
    return find_line_crossings(trails, roads).selectExpr(
        "trail_objectid",
        "left_side AS trail_side",
        "section_objectid",
        "right_side AS road_side",
        "x",
        "y",
        "angle_degrees",
    )
