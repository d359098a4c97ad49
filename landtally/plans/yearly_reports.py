"""Entry points for the individual yearly reports and for exporting the map features of all five."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from landtally.functions.projection import WEB_MERCATOR_SRID
from landtally.operators.frames import with_columns, create_empty_df, union_all
from landtally.reports.builder import Reports
from landtally.reports.outputs import YearOutputs, counted_labels
from landtally.reports.scope import (
    DEFAULT_ORGANISATION,
    DEFAULT_YEAR,
    DEFAULT_REPORT_OPTIONS,
    ReportOptions,
    Scope,
)
from landtally.session import run_concurrently
from landtally.sinks.geojson import parse_features
from landtally.sources.datasets import (
    DATASETS,
    HARVEST,
    RECREATION_AREAS,
    ROADS,
    SPECIAL_USE,
    TRAILS,
    Dataset,
)
from landtally.sources.warehouse import Warehouse
from landtally.workspace import new_scratch_path


def yearly_report(
    spark: SparkSession,
    folder: str,
    dataset: Dataset,
    *,
    year: int = DEFAULT_YEAR,
    organisation: str = DEFAULT_ORGANISATION,
    nation_layer: str | None = None,
    options: ReportOptions = DEFAULT_REPORT_OPTIONS,
    tolerance_m: float = 0.0,
    output: str | None = None,
) -> DataFrame:
    """Write one dataset's report, sorted by label, and return the rows read back from the output.

    ``nation_layer`` is the path of a layer file that overrides the warehouse's nation areas. Shapes within
    ``tolerance_m`` of each other are treated as intersecting; it is shorthand for ``options.tolerance_m``.
    """
    options = replace(options, tolerance_m=tolerance_m or options.tolerance_m)
    warehouse = Warehouse(spark, folder).with_nation_layer(nation_layer)
    rows = Reports(warehouse, Scope((year,), organisation, options), [dataset]).rows()
    return YearOutputs(
        warehouse, output or new_scratch_path(spark, "report"), year
    ).write_table(dataset, rows)


def harvest_report(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """Cutting authorisations issued or amended on the organisation's land in the year, one row per label."""
    return yearly_report(spark, folder, HARVEST, **parameters)


def road_report(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """Report road sections awarded or changed on the organisation's land in the year, joined to their lines."""
    return yearly_report(spark, folder, ROADS, **parameters)


def road_report_distinct(
    spark: SparkSession,
    folder: str,
    *,
    options: ReportOptions = DEFAULT_REPORT_OPTIONS,
    **parameters,
) -> DataFrame:
    """Build the road report with duplicate rows removed."""
    return yearly_report(
        spark,
        folder,
        ROADS,
        options=replace(options, distinct_road_rows=True),
        **parameters,
    )


def special_use_report(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """Report special-use permits entered on the organisation's land in the year, one row per label."""
    return yearly_report(spark, folder, SPECIAL_USE, **parameters)


def recreation_area_report(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """Report recreation sites established on the organisation's land in the year, one row per label."""
    return yearly_report(spark, folder, RECREATION_AREAS, **parameters)


def recreation_line_report(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """Report trails established on the organisation's land in the year, one row per label."""
    return yearly_report(spark, folder, TRAILS, **parameters)


def map_features_export(
    spark: SparkSession,
    folder: str,
    *,
    year: int = DEFAULT_YEAR,
    organisation: str = DEFAULT_ORGANISATION,
    nation_layer: str | None = None,
    options: ReportOptions = DEFAULT_REPORT_OPTIONS,
    srid: int = WEB_MERCATOR_SRID,
    output: str | None = None,
) -> DataFrame:
    """Write every reported label as a GeoJSON Feature and return a summary of each Feature read back from the files.

    A rerun overwrites a dataset's features for the year. No folder is created for an empty dataset. Pass the same
    ``nation_layer`` and ``options`` as for the report tables to keep the two outputs consistent.
    """
    warehouse = Warehouse(spark, folder).with_nation_layer(nation_layer)
    outputs = YearOutputs(warehouse, output or new_scratch_path(spark, "maps"), year)
    labels, counts = counted_labels(
        Reports(warehouse, Scope((year,), organisation, options))
    )

    def export_dataset(dataset: Dataset) -> DataFrame:
        if counts[dataset.name]:
            return with_columns(
                outputs.write_map(dataset, labels, srid), dataset=f"'{dataset.name}'"
            )
        outputs.map(dataset).clear()
        return create_empty_df(spark, "value string, dataset string")

    bbox_exprs = [
        f"array_{bound}(transform(positions, position -> position[{axis_index}])) AS {axis}{bound}"
        for bound in ("min", "max")
        for axis_index, axis in enumerate("xy")
    ]
    exported_dfs = run_concurrently(
        spark, [partial(export_dataset, dataset) for dataset in DATASETS]
    )
    return parse_features(union_all(exported_dfs)).selectExpr(
        "dataset",
        "properties.map_label AS map_label",
        "geometry_type",
        "size(positions) AS points",
        *bbox_exprs,
        *(f"properties.{name} AS {name}" for name in ("new_amend", "fn", "issue_date")),
        "size(properties) AS property_count",
    )
