"""Audit the boundary layers for gaps and overlaps that drop or duplicate report rows."""

from pyspark.sql import DataFrame, SparkSession

from landtally.functions import rules
from landtally.functions.measures import M2_PER_HECTARE
from landtally.operators.coverage import coverage
from landtally.operators.frames import named_columns, union_all
from landtally.operators.shapes import with_geometry
from landtally.reports.boundaries import Boundaries, organisation_filter
from landtally.sources.schemas import CONSULTATION_AREAS, LANDSCAPE_UNITS
from landtally.sources.warehouse import Warehouse


def boundary_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each organisation's land: overlapping area, area outside all landscape units, and features dropped there.

    Reports omit features that intersect no landscape unit, and list a road once for each area that it intersects.
    """
    warehouse = Warehouse(spark, folder)
    areas_df = with_geometry(
        warehouse.table(CONSULTATION_AREAS).where(organisation_filter(None)),
        CONSULTATION_AREAS.kind,
    )
    coverage_df = coverage(
        warehouse.zones(CONSULTATION_AREAS, organisation_filter(None)),
        warehouse.zones(LANDSCAPE_UNITS),
    )
    boundaries = Boundaries(warehouse, None, [CONSULTATION_AREAS, LANDSCAPE_UNITS])
    unzoned_df = boundaries.locate(
        warehouse.feature_texts(where=rules.ACTIVE).drop("map_label")
    ).where("size(units) = 0")
    metrics_df = union_all(
        [
            areas_df.selectExpr(
                "contact_organization_name AS zone_name",
                "geom IS NULL AS is_unreadable",
            ),
            coverage_df,
            unzoned_df.selectExpr(
                "explode(array_distinct(land)) AS zone_name", "true AS is_unzoned"
            ),
        ]
    )
    area_columns = {
        "land_ha": "covered_m2",
        "doubled_ha": "doubled_m2",
        "unzoned_ha": "outside_m2",
    }
    aggregates = named_columns(
        areas="count(is_unreadable)",
        unreadable_areas="count_if(is_unreadable)",
        **{
            ha_col: f"round(coalesce(sum({m2_col}), 0D) / {M2_PER_HECTARE}, 2)"
            for ha_col, m2_col in area_columns.items()
        },
        unzoned_features="count(is_unzoned)",
    )
    return metrics_df.groupBy(
        *named_columns(contact_organization_name="zone_name")
    ).agg(*aggregates)
