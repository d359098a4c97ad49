"""Read boundary layers and outlines from files outside the warehouse, in any supported coordinate system (CRS)."""

from pyspark.sql import DataFrame, SparkSession

from landtally.functions import projection, wkt
from landtally.functions.sql import Sql, named_struct
from landtally.operators.frames import with_columns, with_columns_evaluated_once
from landtally.operators.shapes import with_geometry
from landtally.sinks.tables import VersionedTable
from landtally.sources.extracts import RAW_RECORD, read_extract
from landtally.sources.listing import validate_parquet_footers
from landtally.sources.schemas import SRID, SourceError, Table
from landtally.workspace import checkpoint_with_metrics

SUPPORTED_SRIDS = (SRID, projection.WGS84_SRID, projection.WEB_MERCATOR_SRID)

_NULL_SRID = "CAST(NULL AS int)"
_GEOJSON_FEATURE_SCHEMA = """struct<type: string, crs: struct<properties: struct<name: string>>, properties: map<string, string>,
    geometry: struct<type: string, coordinates: string>>"""


def _require_valid_records(
    records: DataFrame, is_invalid: Sql, error_message: str
) -> DataFrame:
    checkpointed, metrics = checkpoint_with_metrics(
        records, unfit=f"count_if({is_invalid})"
    )
    if metrics["unfit"]:
        raise SourceError(error_message)
    return checkpointed


def _read_parquet(spark: SparkSession, path: str, layer: Table) -> DataFrame:
    paths = VersionedTable(spark, path).folders() or [path]
    inferred_df = spark.read.parquet(*paths)
    validate_parquet_footers(inferred_df, layer, paths)
    srid_type = {name.lower(): dtype for name, dtype in inferred_df.dtypes}.get(
        "srid", "int"
    )
    return with_columns(
        spark.read.schema(f"{layer.ddl}, srid {srid_type}").parquet(*paths),
        srid="int(srid)",
    )


def _read_csv(spark: SparkSession, path: str, layer: Table) -> DataFrame:
    error_message = f"{layer.name} at {path} has records that do not fit its schema"
    records = _require_valid_records(
        read_extract(spark, path, layer), f"{RAW_RECORD} IS NOT NULL", error_message
    )
    return with_columns(records.drop(RAW_RECORD), srid=_NULL_SRID)


def _feature_geometry_expr() -> Sql:
    """Build a struct of a Feature's geometry ``type`` and 2D ``pieces``, which are null unless it has polygons or lines."""

    def parse_coordinates(depth: int) -> Sql:
        return f"from_json(feature.geometry.coordinates, '{'array<' * depth}double{'>' * depth}')"

    coordinates = f"""CASE feature.geometry.type
        WHEN 'Polygon' THEN array({parse_coordinates(3)}) WHEN 'MultiPolygon' THEN {parse_coordinates(4)}
        WHEN 'LineString' THEN array(array({parse_coordinates(2)}))
        WHEN 'MultiLineString' THEN transform({parse_coordinates(3)}, path -> array(path)) END"""
    points = wkt.transform_points(
        coordinates, named_struct(x="get(point, 0)", y="get(point, 1)")
    )
    return named_struct(type="upper(feature.geometry.type)", pieces=points)


def _read_geojsonl(spark: SparkSession, path: str, layer: Table) -> DataFrame:
    """Read newline-delimited GeoJSON. ``shape`` holds only the geometry type until ``geom`` is serialised to WKT."""
    lines = spark.read.text(path).where("trim(value) != ''")
    features = lines.selectExpr(
        f"explode(array(from_json(value, '{_GEOJSON_FEATURE_SCHEMA}'))) AS feature"
    )
    column_exprs = []
    invalid_conditions = ["NOT feature.type <=> 'Feature'"]
    for column, dtype in layer.columns.items():
        if column != "shape":
            matches = f"map_values(map_filter(feature.properties, (name, text) -> lower(name) = '{column}'))"
            raw_value = f"get({matches}, 0)"
            typed_value = f"try_cast(get({matches}, 0) AS {dtype})"
            column_exprs.append(f"{typed_value} AS {column}")
            invalid_conditions.append(
                f"NOT array_size({matches}) <=> 1 OR {raw_value} IS NOT NULL AND {typed_value} IS NULL"
            )
    crs_name = "feature.crs.properties.name"
    epsg_code = rf"coalesce(try_cast(regexp_extract({crs_name}, r'(?i)EPSG.*?(\d+)$') AS int), 0)"
    records = features.selectExpr(
        *column_exprs,
        "feature.geometry.type AS shape",
        f"{_feature_geometry_expr()} AS geom",
        f"CASE WHEN {crs_name} LIKE '%CRS84' THEN {projection.WGS84_SRID} WHEN {crs_name} IS NOT NULL THEN {epsg_code} END AS srid",
        f"{' OR '.join(invalid_conditions)} AS is_unfit",
    )
    error_message = f"{layer.name} at {path} has lines that are no Features or whose properties do not fit its schema"
    return _require_valid_records(records, "is_unfit", error_message).drop("is_unfit")


_READERS = {"parquet": _read_parquet, "csv": _read_csv, "geojsonl": _read_geojsonl}


def infer_layer_format(path: str) -> str:
    """Infer a layer's file format from its path extension."""
    for file_format in _READERS:
        if path.rstrip("/").lower().endswith(f".{file_format}"):
            return file_format
    raise SourceError(
        f"cannot read the layer {path}: the path must end in .{' or .'.join(_READERS)}"
    )


def _resolve_srid(
    df: DataFrame, explicit_srid: int | None, default_srid: int, source_description: str
) -> int:
    """Resolve a single SRID from the data and the caller, raising on conflicting or unsupported values."""
    data_srids = {
        row.srid
        for row in df.where("srid IS NOT NULL")
        .select("srid")
        .distinct()
        .take(len(SUPPORTED_SRIDS))
    }
    srid, *conflicting_srids = sorted(data_srids | ({explicit_srid} - {None})) or [
        default_srid
    ]
    if conflicting_srids:
        raise SourceError(
            f"{source_description} is said to be both in EPSG:{srid} and in EPSG:{conflicting_srids[0]}"
        )
    if srid not in SUPPORTED_SRIDS:
        raise SourceError(
            f"{source_description} is in the unknown grid EPSG:{srid}; known are {', '.join(map(str, SUPPORTED_SRIDS))}"
        )
    return srid


def load_layer(
    spark: SparkSession,
    path: str,
    layer: Table,
    srid: int | None = None,
    convert: bool = False,
) -> DataFrame:
    """Read a layer with its declared schema, choosing the reader by file extension.

    A missing zone would silently change every report, so a file with an unknown extension, a missing
    column or a malformed record is rejected.

    ``srid`` sets the source CRS and must match any declared in the file's ``srid`` column or ``crs`` member.
    If neither is given, GeoJSON defaults to WGS 84 and other formats to the warehouse CRS. Unsupported SRIDs are
    rejected, as are WGS 84 and Web Mercator unless ``convert`` is set. Conversion reprojects every point to the
    warehouse CRS and rounds to the millimetre, so vertices shared between zones stay shared. Unparseable shapes
    remain unparseable.
    """
    file_format = infer_layer_format(path)
    source_description = f"{layer.name} at {path}"
    df = _READERS[file_format](spark, path, layer)
    is_parsed = "geom" in df.columns
    source_srid = _resolve_srid(
        df, srid, projection.WGS84_SRID if is_parsed else SRID, source_description
    )
    if source_srid != SRID and not convert:
        raise SourceError(
            f"{source_description} is in EPSG:{source_srid}, not EPSG:{SRID}; import it with conversion first"
        )
    if source_srid == SRID and not is_parsed:
        return df.select(*layer.columns)

    coordinates = (
        "geom.pieces"
        if source_srid == SRID
        else wkt.transform_points(
            "geom.pieces", projection.project_to_grid("point", source_srid)
        )
    )
    projected_df = with_columns_evaluated_once(
        df if is_parsed else with_geometry(df, layer.kind), moved=coordinates
    )
    wkt_df = with_columns(
        projected_df,
        shape=f"coalesce({wkt.to_wkt('geom.type', 'moved')}, shape)",
        is_moved="moved IS NOT NULL",
    )
    error_message = f"{source_description} has points that are not on the globe in EPSG:{source_srid}; are they in that grid, east first?"
    is_out_of_bounds = "is_moved AND contains(shape, 'NaN')"
    return _require_valid_records(
        wkt_df.select(*layer.columns, "is_moved"), is_out_of_bounds, error_message
    ).drop("is_moved")
