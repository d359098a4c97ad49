"""Coordinates, tile indexes and simplified geometries for web maps."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from landtally.functions import measures, projection, rules, wkt
from landtally.operators.collapse import first_per_key
from landtally.operators.frames import columns_except, with_columns, named_columns
from landtally.operators.shapes import Box
from landtally.operators.simplify import simplify
from landtally.sinks.shape_store import ShapeStore
from landtally.sinks.tables import VersionedTable
from landtally.sources.datasets import LINE_DATASETS
from landtally.sources.warehouse import Warehouse
from landtally.workspace import new_scratch_path

DEFAULT_WINDOWS = {
    "district": Box(600_000, 500_000, 900_000, 750_000),
    "valley": Box(850_000, 700_000, 950_000, 800_000),
    "corridor": Box(500_000, 900_000, 1_700_000, 910_000),
}

_LAT_LON_EXPRS = {
    "latitude": projection.latitude("x", "y"),
    "longitude": projection.longitude("x", "y"),
}


def _explode_mercator_points(features: DataFrame) -> DataFrame:
    """Explode ``geom`` into one row per vertex: ``point_number``, longitude, latitude and Web Mercator ``x`` and ``y``."""
    id_columns = columns_except(features, "geom")
    points = features.selectExpr(
        *id_columns, f"posexplode({measures.points('geom')}) AS (place, point)"
    )
    return with_columns(
        points.select(*id_columns, "place", "point.*"), **_LAT_LON_EXPRS
    ).selectExpr(
        *id_columns,
        "place + 1 AS point_number",
        "longitude",
        "latitude",
        f"{projection.mercator_x('longitude')} AS x",
        f"{projection.mercator_y('latitude')} AS y",
    )


def web_mercator_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vertices of all parseable features as longitude/latitude and in Web Mercator metres."""
    return _explode_mercator_points(
        Warehouse(spark, folder).features().drop("map_label")
    )


def label_lat_long(spark: SparkSession, folder: str) -> DataFrame:
    """Return a latitude and longitude for each active label, using the centroid of its first parseable geometry."""
    features = Warehouse(spark, folder).features(where=rules.ACTIVE)
    centroids = features.selectExpr(
        "dataset",
        "map_label",
        "objectid",
        "geom.centroid_x AS x",
        "geom.centroid_y AS y",
    )
    return with_columns(
        first_per_key(centroids, ["dataset", "map_label"], "objectid"), **_LAT_LON_EXPRS
    )


def map_tile_index(
    spark: SparkSession,
    folder: str,
    *,
    zooms: Sequence[int] = (6, 9, 12),
    output: str | None = None,
) -> DataFrame:
    """Write an index of active features by web map tile, partitioned by zoom, and return counts per tile."""
    bounding_boxes = (
        _explode_mercator_points(Warehouse(spark, folder).features(where=rules.ACTIVE))
        .groupBy("dataset", "objectid", "map_label")
        .agg(
            *named_columns(west="min(x)", south="min(y)", east="max(x)", north="max(y)")
        )
    )
    tile_x_range = f"sequence({projection.tile_column('west', 'zoom')}, {projection.tile_column('east', 'zoom')})"
    tile_y_range = f"sequence({projection.tile_row('north', 'zoom')}, {projection.tile_row('south', 'zoom')})"
    entries = (
        bounding_boxes.selectExpr(
            "*", f"explode(array({', '.join(map(str, zooms))})) AS zoom"
        )
        .selectExpr("*", f"explode({tile_x_range}) AS tile_x")
        .selectExpr(
            "zoom",
            "tile_x",
            f"explode({tile_y_range}) AS tile_y",
            "dataset",
            "objectid",
            "map_label",
        )
    )
    tile_keys = ["zoom", "tile_x", "tile_y"]
    index_table = VersionedTable(spark, output or new_scratch_path(spark, "tile-index"))
    index_df = index_table.write(
        entries.hint("rebalance", "zoom", "tile_x").sortWithinPartitions(*tile_keys),
        partition_by=["zoom"],
    )
    return index_df.groupBy(*tile_keys, "dataset").agg(
        *named_columns(features="count(*)", labels="count(DISTINCT map_label)")
    )


def map_window_lookup(
    spark: SparkSession,
    folder: str,
    *,
    windows: Mapping[str, Sequence[float]] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write all parseable features to a spatial store, then query it with each named map window's bounding box."""
    store = ShapeStore(spark, output or new_scratch_path(spark, "shape-store"))
    store.write(Warehouse(spark, folder).feature_texts())
    matches = store.search(
        {name: Box(*bounds) for name, bounds in (windows or DEFAULT_WINDOWS).items()}
    )
    return matches.select(
        "window_name", "dataset", "objectid", "map_label", "wholly_inside"
    )


def simplified_map_lines(
    spark: SparkSession, folder: str, *, tolerance_m: float = 10.0
) -> DataFrame:
    """Simplify active roads and trails, staying within ``tolerance_m`` of the original geometry."""
    return simplify(
        Warehouse(spark, folder).features(LINE_DATASETS, rules.ACTIVE), tolerance_m
    ).selectExpr(
        "dataset",
        "objectid",
        "size(geom.pieces) AS pieces",
        f"size({measures.points('geom')}) AS source_points",
        "size(flatten(flatten(simplified))) AS kept_points",
        f"{wkt.to_wkt('geom.type', 'simplified')} AS simplified_shape",
    )
