"""Geometry parsing, measurement, validation and repair."""

from pyspark.sql import DataFrame, SparkSession

from landtally.functions import measures, sides, wkt
from landtally.functions.sql import Sql, let
from landtally.operators.crossings import find_self_crossings
from landtally.operators.frames import with_columns, named_columns
from landtally.operators.rebuild import repair_polygons
from landtally.operators.shapes import readable, with_geometry
from landtally.operators.skew import lookup_join
from landtally.sinks.tables import VersionedTable
from landtally.sources.datasets import POLYGON_DATASETS
from landtally.sources.schemas import SRID, TENURE_TABLES
from landtally.sources.warehouse import Warehouse
from landtally.workspace import checkpoint, new_scratch_path

_FEATURE_KEYS = ["dataset", "objectid"]


def shape_ingest(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Parse the WKT of all tenure tables once, persist the result, and return a summary of each stored row.

    The table is partitioned into ``part=geometry``, with the parsed geometries and their ``srid``, and
    ``part=rejects``, with the raw text of rows whose shape is missing or failed to parse.
    """
    parsed = with_columns(
        with_geometry(Warehouse(spark, folder).shape_texts(TENURE_TABLES)),
        outcome="CASE WHEN geom IS NOT NULL THEN 'ok' WHEN shape IS NULL THEN 'missing' ELSE 'rejected' END",
        srid=f"IF(geom IS NULL, NULL, {SRID})",
        shape="IF(geom IS NULL, shape, NULL)",
        part="IF(geom IS NULL, 'rejects', 'geometry')",
    )
    table = VersionedTable(spark, output or new_scratch_path(spark, "shapes"))
    return table.write(parsed, partition_by=["part"], srid=SRID).selectExpr(
        "source_table",
        "objectid",
        "outcome",
        "geom.type AS geometry_type",
        "array_size(geom.pieces) AS pieces",
        "array_size(flatten(geom.pieces)) - array_size(geom.pieces) AS holes",
        f"array_size({measures.points('geom')}) AS points",
        *(f"geom.{bound} AS {bound}" for bound in ("xmin", "ymin", "xmax", "ymax")),
    )


def shape_text_export(
    spark: SparkSession, folder: str, *, decimals: int = 2
) -> DataFrame:
    """Every feature's shape as well-known text in one uniform spelling, null if it is unreadable."""
    features = with_geometry(Warehouse(spark, folder).feature_texts())
    return features.selectExpr(
        *_FEATURE_KEYS,
        f"IF(geom IS NULL, NULL, {wkt.normalize_wkt('shape', 'geom.type', decimals)}) AS shape_text",
    )


def polygon_area_hectares(spark: SparkSession, folder: str) -> DataFrame:
    """Return each polygon's area in square metres, and in hectares rounded as in the reports."""
    polygons = with_geometry(Warehouse(spark, folder).feature_texts(POLYGON_DATASETS))
    return polygons.selectExpr(
        *_FEATURE_KEYS,
        "map_label",
        "geom.area AS area_m2",
        f"round({measures.hectares('geom')}, 2) AS area_ha",
    )


def crossed_polygon_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find self-intersecting polygons, whose areas are unreliable, and the westernmost intersection of each."""
    crossings = find_self_crossings(Warehouse(spark, folder).features(POLYGON_DATASETS))
    # Round x so that floating-point error does not decide the order of intersections with the same easting.
    sort_key = "struct(round(x, 7), y)"
    aggregations = named_columns(
        within_ring="count_if(same_ring)",
        between_rings="count_if(NOT same_ring)",
        x=f"min_by(x, {sort_key})",
        y=f"min_by(y, {sort_key})",
    )
    return crossings.groupBy(*_FEATURE_KEYS, "map_label").agg(*aggregations)


def crossed_polygon_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild each self-intersecting polygon as a valid one using the even-odd rule.

    An empty result has a null shape and 0 hectares. If ring tracing fails, both are null.
    """
    invalid_keys = checkpoint(
        crossed_polygon_audit(spark, folder).select(*_FEATURE_KEYS)
    )
    wkt_df = (
        Warehouse(spark, folder)
        .feature_texts(POLYGON_DATASETS)
        .join(invalid_keys, _FEATURE_KEYS, "left_semi")
    )
    return invalid_keys.join(
        repair_polygons(readable(wkt_df).drop("map_label")), _FEATURE_KEYS, "left"
    ).selectExpr(
        *_FEATURE_KEYS,
        f"{wkt.to_wkt('geom.type', 'geom.pieces')} AS repaired_shape",
        f"IF(NOT is_traced, NULL, coalesce({measures.hectares('geom')}, 0D)) AS repaired_ha",
    )


def _outline_fingerprint(geom: Sql) -> Sql:
    """Build a 128-bit hash of a geometry's distinct segments, independent of their order and direction."""
    nonzero_segments = (
        f"filter({sides.from_geometry(geom)}, s -> {sides.has_length('s')})"
    )
    sorted_segments = f"sort_array(transform({nonzero_segments}, s -> {sides.normalize_direction('s')}))"
    distinct_segments = let(
        "listed",
        sorted_segments,
        "filter(listed, (s, place) -> place = 0 OR s != listed[place - 1])",
    )
    return let(
        "side_set",
        distinct_segments,
        "struct(xxhash64(1, side_set), xxhash64(2, reverse(side_set)))",
    )


def duplicate_outlines(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate polygons within a dataset, ignoring label, WKT formatting, start vertex and ring orientation.

    Outlines are compared by fingerprint to avoid shuffling geometries.
    """
    polygons = Warehouse(spark, folder).features(POLYGON_DATASETS)
    fingerprints = checkpoint(
        polygons.selectExpr(
            *_FEATURE_KEYS, "map_label", f"{_outline_fingerprint('geom')} AS outline"
        )
    )
    duplicate_groups = (
        fingerprints.groupBy("dataset", "outline")
        .agg(
            *named_columns(
                group_id="min(objectid)",
                group_rows="count(*)",
                group_labels="count(DISTINCT map_label)",
            )
        )
        .where("group_rows > 1")
    )
    return lookup_join(fingerprints, duplicate_groups, ["dataset", "outline"]).drop(
        "outline"
    )
