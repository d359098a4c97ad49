"""Graph and cluster analysis of authorisations: road networks, openings, hotspots and field work areas."""

from pyspark.sql import DataFrame, SparkSession

from landtally.functions import measures, rules
from landtally.functions.measures import M_PER_KM
from landtally.functions.projection import z_order_key
from landtally.functions.sql import let, named_struct
from landtally.operators.components import with_component
from landtally.operators.contiguity import with_contiguous_group
from landtally.operators.density import assign_density_clusters
from landtally.operators.frames import with_columns, named_columns
from landtally.operators.kmeans import kmeans
from landtally.operators.routes import distance_to_sources
from landtally.operators.shapes import SHAPE_DIGEST, distinct_shapes
from landtally.operators.skew import lookup_join, with_group_totals
from landtally.operators.spatial_join import spatial_join
from landtally.reports.boundaries import organisation_filter
from landtally.reports.scope import DEFAULT_ORGANISATION
from landtally.sources.datasets import HARVEST, ROADS
from landtally.sources.schemas import CONSULTATION_AREAS
from landtally.sources.warehouse import Warehouse
from landtally.workspace import checkpoint, checkpoint_all

_CENTRE_EXPRS = {axis: measures.centre("geom", axis) for axis in "xy"}


def _assign_section_networks(warehouse: Warehouse) -> DataFrame:
    """Return the parseable active road sections with their endpoints, length, ``is_public`` and ``network_id``."""
    endpoints_expr = named_struct(
        x1="points[0].x",
        y1="points[0].y",
        x2="element_at(points, -1).x",
        y2="element_at(points, -1).y",
    )
    sections = checkpoint(
        warehouse.features(
            [ROADS], rules.ACTIVE, [f"{rules.PUBLIC_ROAD} AS is_public"]
        ).selectExpr(
            "objectid",
            "map_label",
            "is_public",
            "geom.length AS length",
            f"inline(array({let('points', measures.points('geom'), endpoints_expr)}))",
        )
    )
    endpoints = sections.selectExpr(
        "objectid", "inline(array(struct(x1 AS x, y1 AS y), struct(x2 AS x, y2 AS y)))"
    )
    # Link each section to the lowest id at its junction, which connects them all without a pairwise self-join.
    edges = (
        with_group_totals(endpoints, ["x", "y"], hub="min(objectid)")
        .where("objectid != hub")
        .selectExpr(
            "objectid AS source", "hub AS target", f"{z_order_key('x', 'y')} AS place"
        )
    )
    return checkpoint(with_component(sections, "objectid", edges, "network_id"))


def road_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Group active road sections into connected components by shared endpoints, flagging those with a public road."""
    aggregations = {
        "network_sections": "count(*)",
        "network_km": f"sum(length) / {M_PER_KM}",
        "has_public_road": "bool_or(is_public)",
    }
    sections = _assign_section_networks(Warehouse(spark, folder))
    return with_group_totals(sections, ["network_id"], **aggregations).select(
        "objectid", "map_label", "network_id", *aggregations
    )


def distance_to_public_road(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the shortest-path distance from each active road section to a public road."""
    sections = _assign_section_networks(Warehouse(spark, folder))
    networks = with_group_totals(
        sections,
        ["network_id"],
        network_links="count(*)",
        is_served="bool_or(is_public)",
    )
    column_mapping = {
        "objectid": "link",
        "is_public": "is_source",
        "network_id": "network",
    }
    edges = (
        networks.where("is_served")
        .drop("is_served", "map_label")
        .withColumnsRenamed(column_mapping)
    )
    distances = distance_to_sources(edges).toDF("objectid", "distance_m")
    return sections.join(distances, "objectid", "left").selectExpr(
        "objectid", "map_label", "distance_m", "distance_m IS NOT NULL AS reachable"
    )


def harvest_openings(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each active harvest block to its contiguous opening and add that opening's size."""
    wkt_df = Warehouse(spark, folder).feature_texts([HARVEST], rules.ACTIVE)
    distinct_outlines, block_digests = checkpoint_all(
        with_columns(distinct_shapes(wkt_df), hectares=measures.hectares("geom")),
        wkt_df.selectExpr("objectid", "map_label", f"{SHAPE_DIGEST} AS digest"),
    )
    opening_lookup = with_contiguous_group(
        distinct_outlines, "objectid", "opening_id"
    ).select("digest", "hectares", "opening_id")
    blocks = checkpoint(lookup_join(block_digests, opening_lookup, ["digest"]))
    aggregations = {
        "opening_blocks": "count(*)",
        "opening_labels": "count(DISTINCT map_label)",
        "summed_ha": "sum(hectares)",
    }
    return with_group_totals(blocks, ["opening_id"], **aggregations).select(
        "objectid", "map_label", "opening_id", *aggregations
    )


def activity_hotspots(
    spark: SparkSession, folder: str, *, radius_m: float = 250.0, least_points: int = 5
) -> DataFrame:
    """Run density-based clustering on the bounding box centres of active features from all datasets."""
    features = Warehouse(spark, folder).features(where=rules.ACTIVE)
    points = features.select(
        *named_columns(name="struct(dataset, objectid)", **_CENTRE_EXPRS)
    )
    return assign_density_clusters(points, radius_m, least_points).selectExpr(
        "name.*",
        "neighbours",
        "point_role",
        "cluster.dataset AS hotspot_dataset",
        "cluster.objectid AS hotspot_objectid",
    )


def field_work_areas(
    spark: SparkSession,
    folder: str,
    *,
    organisation: str = DEFAULT_ORGANISATION,
    work_areas: int = 12,
) -> DataFrame:
    """Cluster the active harvest blocks on an organisation's land into compact field work areas using k-means."""
    warehouse = Warehouse(spark, folder)
    blocks = warehouse.features([HARVEST], rules.ACTIVE).select(
        "objectid", *named_columns(**_CENTRE_EXPRS), "geom"
    )
    matched_blocks = spatial_join(
        blocks,
        warehouse.zones(CONSULTATION_AREAS, organisation_filter(organisation)),
        "left_semi",
    )
    return kmeans(matched_blocks, work_areas).withColumnRenamed("cluster", "work_area")
