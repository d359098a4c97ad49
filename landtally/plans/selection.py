"""Select the authorisations for a reporting year and explain why others are excluded."""

from pyspark.sql import DataFrame, SparkSession

from landtally.functions import rules, years
from landtally.operators.frames import with_columns, named_columns, union_all
from landtally.operators.shapes import with_geometry
from landtally.operators.skew import with_group_totals
from landtally.reports.boundaries import Boundaries
from landtally.reports.candidates import (
    ROAD_SECTION_EXPRS,
    candidates,
    filter_current_road_lines,
)
from landtally.reports.scope import DEFAULT_ORGANISATION, DEFAULT_YEAR, Scope
from landtally.sources.datasets import HARVEST
from landtally.sources.schemas import (
    CONSULTATION_AREAS,
    HARVEST_AMEND,
    HARVEST_AUTH,
    LANDSCAPE_UNITS,
    ROAD_LINES,
    ROAD_SECTIONS,
)
from landtally.sources.warehouse import Warehouse
from landtally.sources.year_store import LabelSubset
from landtally.workspace import checkpoint


def _get_first_amendments(subset: LabelSubset, year: int) -> DataFrame:
    return (
        subset.rows(HARVEST_AMEND, [year])
        .where(years.in_year("amend_status_date", year))
        .groupBy("forest_file_id", "cutting_permit_id", "map_label")
        .agg(*named_columns(amend_date="min(amend_status_date)"))
    )


def first_amendment_in_year(
    spark: SparkSession, folder: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return each cutting permit's first amendment date within the reporting year."""
    return Warehouse(spark, folder).by_label(
        HARVEST_AMEND, lambda subset: _get_first_amendments(subset, year)
    )


def harvest_selection(
    spark: SparkSession, folder: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """The active cutting authorisations issued or amended in the year, classified, wherever they lie.

    Two pairs of ids can spell the same label; a block then has a row for each pair.
    """

    def join_first_amendments(subset: LabelSubset) -> DataFrame:
        blocks = subset.rows(HARVEST_AUTH).where(rules.ACTIVE).drop("shape")
        return subset.joins.lookup(blocks, _get_first_amendments(subset, year), "left")

    return (
        Warehouse(spark, folder)
        .by_label(HARVEST_AUTH, join_first_amendments)
        .where(f"amend_date IS NOT NULL OR {years.in_year('issue_date', year)}")
        .selectExpr(
            "objectid",
            "map_label",
            "forest_file_id",
            "cutting_permit_id",
            "issue_date",
            "amend_date",
            f"{rules.classify_permit('amend_date', 'issue_date')} AS new_amend",
            f"{rules.region(HARVEST.district)} AS region",
            f"{rules.format_tenure(HARVEST.start, HARVEST.expiry)} AS tenure_length_yrs",
        )
    )


def _get_road_join_inputs(
    subset: LabelSubset, year: int
) -> tuple[DataFrame, DataFrame]:
    """Return current road lines flagged ``is_changed`` and active sections flagged ``is_awarded`` for the year."""
    lines = filter_current_road_lines(subset.rows(ROAD_LINES))
    sections = subset.rows(ROAD_SECTIONS).where(rules.ACTIVE)
    line_columns = named_columns(
        line_objectid="objectid", is_changed=years.in_year("change_timestamp4", year)
    )
    section_columns = named_columns(
        section_objectid="objectid",
        is_awarded=years.in_year("award_date", year),
        **ROAD_SECTION_EXPRS,
    )
    return (
        lines.select(
            "map_label", "change_timestamp4", "entry_timestamp", *line_columns
        ),
        sections.select("map_label", "award_date", *section_columns),
    )


def select_road_rows(warehouse: Warehouse, year: int) -> DataFrame:
    """Return the ``source_table`` and ``objectid`` of each row in ``road_selection`` without materialising its pairs."""

    def select_matching_rows(subset: LabelSubset) -> DataFrame:
        lines, sections = _get_road_join_inputs(subset, year)
        aggregations = named_columns(
            has_change="bool_or(is_changed)", has_award="bool_or(is_awarded)"
        )
        events = lines.selectExpr("map_label", "is_changed IS TRUE AS is_changed")
        events = union_all(
            [
                events,
                sections.selectExpr("map_label", "is_awarded IS TRUE AS is_awarded"),
            ]
        )
        label_flags = (
            events.groupBy("map_label")
            .agg(*aggregations)
            .dropna(subset=["has_change", "has_award"])
        )
        lines = subset.joins.lookup(lines, label_flags).where("is_changed OR has_award")
        sections = subset.joins.lookup(sections, label_flags).where(
            "is_awarded OR has_change"
        )
        line_ids = lines.select(
            *named_columns(
                source_table=f"'{ROAD_LINES.name}'", objectid="line_objectid"
            )
        )
        return line_ids.union(
            sections.selectExpr(f"'{ROAD_SECTIONS.name}'", "section_objectid")
        )

    return warehouse.by_label(ROAD_LINES, select_matching_rows)


def road_selection(
    spark: SparkSession, folder: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Select and classify (road line, active section) pairs whose line changed or section was awarded in the year."""

    def join_lines_to_sections(subset: LabelSubset) -> DataFrame:
        return subset.joins.either(
            *_get_road_join_inputs(subset, year), "is_changed", "is_awarded"
        )

    pairs = Warehouse(spark, folder).by_label(ROAD_LINES, join_lines_to_sections)
    return pairs.selectExpr(
        "line_objectid",
        "section_objectid",
        "map_label",
        "file_amend_section",
        f"{rules.classify_road('award_date', 'change_timestamp4')} AS new_amend",
        "region",
        "tenure_length_yrs",
        "entry_timestamp",
        "road_section_length_km",
    )


def harvest_exclusion_reasons(
    spark: SparkSession,
    folder: str,
    *,
    year: int = DEFAULT_YEAR,
    organisation: str = DEFAULT_ORGANISATION,
) -> DataFrame:
    """Return the first filter that excludes each cutting authorisation from the report, or ``reported`` if none does.

    A row that passes every filter is marked ``merged`` if another such row with its label has a lower ``objectid``.
    """
    warehouse = Warehouse(spark, folder)
    boundaries = Boundaries(
        warehouse, organisation, [CONSULTATION_AREAS, LANDSCAPE_UNITS]
    )
    candidate_rows = candidates(
        warehouse, HARVEST, Scope((year,), organisation)
    ).select("objectid", "map_label", "shape", "shape_kind")
    shapes = with_columns(
        with_geometry(warehouse.spread(candidate_rows, [HARVEST_AUTH])),
        is_readable="geom IS NOT NULL",
    )
    located_rows = checkpoint(boundaries.locate(shapes.drop("shape")))
    qualifying_rows = (
        boundaries.qualify(located_rows).select("objectid", "map_label").distinct()
    )
    outcome_expr = f"""CASE
        WHEN ({rules.ACTIVE}) IS NOT TRUE THEN 'not_active'
        WHEN is_readable IS NULL THEN 'outside_year'
        WHEN NOT is_readable THEN 'unreadable_shape'
        WHEN NOT is_on_land THEN 'off_land'
        WHEN first_objectid IS NULL THEN 'no_landscape_unit'
        WHEN first_objectid < objectid THEN 'merged'
        ELSE 'reported' END"""
    return (
        warehouse.table(HARVEST_AUTH)
        .join(
            located_rows.selectExpr(
                "objectid", "is_readable", "size(land) > 0 AS is_on_land"
            ),
            "objectid",
            "left",
        )
        .join(
            with_group_totals(
                qualifying_rows, ["map_label"], first_objectid="min(objectid)"
            ).drop("map_label"),
            "objectid",
            "left",
        )
        .selectExpr("objectid", "map_label", f"{outcome_expr} AS outcome")
    )
