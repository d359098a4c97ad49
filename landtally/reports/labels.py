"""Aggregate candidate rows into one report row per label, for every dataset except roads.

A label's summary is its ``first`` row plus sets collected from all its rows. Summaries of the same
label are mergeable, so a stream can update a report incrementally without reprocessing earlier rows.
"""

from pyspark.sql import DataFrame

from landtally.functions import measures, rules, wkt
from landtally.operators.frames import columns_except, with_columns, named_columns
from landtally.reports import layout
from landtally.reports.boundaries import Boundaries
from landtally.reports.layout import LABEL_KEY
from landtally.reports.scope import ReportOptions


def summarise_labels(candidates: DataFrame, boundaries: Boundaries) -> DataFrame:
    """Aggregate the candidates that intersect an organisation's land and one of its units into one summary per label."""
    located = boundaries.locate(
        with_columns(candidates, is_polygon=f"shape_kind = '{wkt.POLYGON}'"),
        measure=True,
    )
    area_expr = f"IF(is_polygon, round(area_m2 / {measures.M2_PER_HECTARE}, 2), NULL)"
    qualified = boundaries.qualify(
        with_columns(located, area_ha=area_expr).drop("is_polygon", "area_m2")
    )
    per_year = qualified.selectExpr("* EXCEPT (appearances)", "inline(appearances)")
    value_cols = columns_except(per_year, *LABEL_KEY, "unit_name", "harvest_areas")
    return (
        with_columns(
            per_year,
            harvest_area_id=f"explode({rules.harvest_area_ids_or_zero('harvest_areas')})",
        )
        .groupBy(*LABEL_KEY)
        .agg(
            *named_columns(
                first=f"min_by(struct({', '.join(value_cols)}), objectid)",
                unit_names="collect_set(unit_name)",
                harvest_area_ids="collect_set(harvest_area_id)",
                all_nations=rules.array_union_agg("nations"),
            )
        )
    )


def merge(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries into one summary per label."""
    set_aggs = {
        name: rules.array_union_agg(name)
        for name in ("unit_names", "harvest_area_ids", "all_nations")
    }
    return summaries.groupBy(*LABEL_KEY).agg(
        *named_columns(first="min_by(first, first.objectid)", **set_aggs)
    )


def report_rows(summaries: DataFrame, options: ReportOptions) -> DataFrame:
    """Convert each summary to a report row."""
    flattened = summaries.selectExpr(
        "* EXCEPT (first, unit_names)",
        "first.*",
        f"{rules.format_units('unit_names')} AS landscape_unit",
    )
    return layout.complete(flattened, options)
