"""Import layers and outlines from other coordinate reference systems (CRS) into the reporting CRS."""

from pyspark.sql import DataFrame, SparkSession

from landtally.functions import rules
from landtally.operators.frames import union_all
from landtally.operators.shapes import Box, with_geometry
from landtally.operators.spatial_join import ZoneIndex
from landtally.sinks.tables import VersionedTable
from landtally.sources.layers import load_layer
from landtally.sources.schemas import (
    LANDSCAPE_UNITS,
    SRID,
    TRACED_OUTLINES,
    ZONE_NAME_COLUMNS,
    Table,
)
from landtally.sources.warehouse import Warehouse


def import_layer(
    spark: SparkSession,
    path: str,
    layer: Table,
    output: str,
    srid: int | None = None,
    convert: bool = False,
) -> DataFrame:
    """Load a layer file into the ``layer`` table of the warehouse at ``output``, with the target CRS in column ``srid``.

    See ``load_layer`` for the files and coordinate systems that are rejected. Re-importing overwrites the table.
    """
    layer_df = load_layer(spark, path, layer, srid, convert).selectExpr(
        "*", f"{SRID} AS srid"
    )
    return VersionedTable(spark, f"{output.rstrip('/')}/{layer.name}.parquet").write(
        layer_df, srid=SRID, source=path
    )


def _describe_layer(warehouse: Warehouse, layer: Table) -> DataFrame:
    return with_geometry(
        warehouse.spread(warehouse.table(layer), [layer]), layer.kind
    ).selectExpr(
        f"'{layer.name}' AS layer",
        "objectid",
        f"{ZONE_NAME_COLUMNS.get(layer.name, 'map_label')} AS name",
        "array_size(flatten(flatten(geom.pieces))) AS points",
        *(f"geom.{bound}" for bound in Box._fields),
        "geom",
    )


def review_import(warehouse: Warehouse) -> DataFrame:
    """List landscape units and traced outlines with vertex count, bounding box and the units each outline intersects."""
    tagged = ZoneIndex(warehouse.zones(LANDSCAPE_UNITS)).tag(
        _describe_layer(warehouse, TRACED_OUTLINES)
    )
    outlines = tagged.selectExpr(
        "* EXCEPT (zones)", f"{rules.format_units('zones.zone_name')} AS landscape_unit"
    )
    return union_all(
        [_describe_layer(warehouse, LANDSCAPE_UNITS).drop("geom"), outlines]
    )
