"""Road report that joins mapped centre lines to authorised sections on the map label.

A line-section pair is included if the line changed or the section was awarded in the reporting year,
and the line is on the organisation's land. Nations come from the line; harvest areas and landscape
units come from the section. Lines and sections are matched to boundaries in a single pass and tags
are aggregated per label, so pairs are only generated for the final output.
"""

from pyspark.sql import DataFrame

from landtally.functions import rules
from landtally.functions.sql import Sql, quote, named_struct
from landtally.functions.wkt import LINE
from landtally.operators.collapse import value_counts_per_key, first_per_key
from landtally.operators.frames import (
    columns_except,
    with_columns,
    named_columns,
    union_all,
)
from landtally.operators.skew import pair_join_where_either, lookup_join, salts_per_key
from landtally.reports import layout
from landtally.reports.boundaries import Boundaries
from landtally.reports.candidates import ROAD_SECTION_EXPRS, filter_current_road_lines
from landtally.reports.scope import ReportOptions, Scope
from landtally.sources.datasets import ROADS
from landtally.sources.schemas import ROAD_LINES, ROAD_SECTIONS
from landtally.sources.warehouse import Warehouse
from landtally.sources.year_store import LabelSubset
from landtally.workspace import checkpoint, checkpoint_all

_ROAD = ["map_label", "organisation"]
_EVENT_COLUMNS = ["is_changed", "change_timestamp4", "is_awarded", "award_date"]
_LINE_COLUMNS = ["is_changed", "change_timestamp4", "entry_timestamp"]
_SECTION_COLUMNS = [
    "is_awarded",
    "award_date",
    "file_type_description",
    "file_status_code",
    "file_type_code",
    *ROAD_SECTION_EXPRS,
]


def collect_unit_names(
    located_sections: DataFrame, boundaries: Boundaries
) -> DataFrame:
    """Collect landscape unit names into a ``bag`` per organisation and label.

    A name is counted once per combination of section, unit it intersects and area that unit intersects.
    """
    section_units = located_sections.selectExpr(
        "map_label", "explode(units.zone_id) AS unit_id"
    )
    return value_counts_per_key(
        section_units.join(boundaries.contact_lookup(), "unit_id"),
        _ROAD,
        "unit_name",
        times="areas",
    )


def _select_roads_with_events(
    subset: LabelSubset, scope: Scope, year: int
) -> DataFrame:
    """Select candidate lines and sections for labels with a change or award in the year.

    Labels are identified before any geometry is read, so only their shapes are processed downstream.
    """
    is_changed, is_awarded = (
        scope.in_year(column, year) for column in ("change_timestamp4", "award_date")
    )
    changes = filter_current_road_lines(subset.rows(ROAD_LINES, [year])).where(
        is_changed
    )
    awards = subset.rows(ROAD_SECTIONS, [year]).where(
        f"{rules.ACTIVE} AND {is_awarded}"
    )
    events = changes.selectExpr("map_label", "false AS is_award").union(
        awards.selectExpr("map_label", "true")
    )
    join_event_labels = subset.joins.selecting(
        events.groupBy("map_label").agg(*named_columns(has_award="bool_or(is_award)"))
    )

    lines = with_columns(
        filter_current_road_lines(subset.rows(ROAD_LINES)),
        is_changed=f"{is_changed} IS TRUE",
        role="'line'",
    )
    sections = with_columns(
        subset.rows(ROAD_SECTIONS),
        **ROAD_SECTION_EXPRS,
        is_awarded=f"{is_awarded} IS TRUE",
        role=f"IF({rules.ACTIVE}, 'active section', 'other section')",
    )
    common_columns = "objectid", "map_label", "role", "shape"
    candidate_lines = join_event_labels(lines).where("is_changed OR has_award")
    return union_all(
        [
            candidate_lines.select(*common_columns, *_LINE_COLUMNS),
            join_event_labels(sections).select(*common_columns, *_SECTION_COLUMNS),
        ]
    )


def road_candidates(warehouse: Warehouse, scope: Scope, year: int) -> DataFrame:
    """Return the union of lines eligible for pairing in the year and all sections of their labels, active or not."""
    candidates = warehouse.by_label(
        ROAD_LINES, lambda subset: _select_roads_with_events(subset, scope, year)
    )
    return warehouse.spread(
        with_columns(candidates, report_year=str(year)), [ROAD_LINES, ROAD_SECTIONS]
    )


def _compute_road_tags(
    lines: DataFrame, sections: DataFrame, boundaries: Boundaries
) -> DataFrame:
    """Return the first line and the tags shared by all rows of each organisation and label."""
    line_tags = lines.groupBy(*_ROAD).agg(
        *named_columns(
            first_line=f"min_by(struct(objectid, {', '.join(_LINE_COLUMNS)}), objectid)",
            nations="min_by(nations, objectid)",
            all_nations=rules.array_union_agg("nations"),
            has_change="bool_or(is_changed)",
        )
    )
    section_tags = (
        sections.where("role = 'active section'")
        .selectExpr(
            "map_label",
            "is_awarded",
            f"explode({rules.harvest_area_ids_or_zero('harvest_areas')}) AS id",
        )
        .groupBy("map_label")
        .agg(
            *named_columns(
                all_ids="collect_set(id)",
                awarded_ids="collect_set(id) FILTER (WHERE is_awarded)",
            )
        )
    )
    tags = line_tags.join(collect_unit_names(sections, boundaries), _ROAD, "left").join(
        section_tags, "map_label"
    )
    ids_expr = "IF(has_change, all_ids, awarded_ids) AS harvest_area_ids"
    units_expr = f"{rules.format_road_units('bag')} AS landscape_unit"
    return tags.selectExpr(
        *_ROAD, "first_line", "nations", "all_nations", ids_expr, units_expr
    )


def _classify_pairs(pairs: DataFrame) -> DataFrame:
    """Filter to pairs changed or awarded in the year and replace their event columns with ``new_amend``."""
    classified = with_columns(
        pairs.where("is_changed OR is_awarded"),
        new_amend=rules.classify_road("award_date", "change_timestamp4"),
    )
    return classified.drop(*_EVENT_COLUMNS)


def _aggregate_date_ranges(df: DataFrame, flag_col: str, date_col: str) -> DataFrame:
    """Merge rows that differ only in ``date_col`` and the in-year flag ``flag_col``.

    The date becomes a struct of min/max arrays: ``counted`` covers the flagged rows, and ``overall`` covers all
    rows and includes a null if any date is null.
    """
    date_bounds = named_struct(
        counted=f"array(min({date_col}) FILTER (WHERE {flag_col}), max({date_col}) FILTER (WHERE {flag_col}))",
        overall=f"array(min({date_col}), max({date_col}), IF(count({date_col}) < count(*), NULL, max({date_col})))",
    )
    aggregations = named_columns(
        **{flag_col: f"bool_or({flag_col})", date_col: date_bounds}
    )
    return df.groupBy(*columns_except(df, flag_col, date_col)).agg(*aggregations)


def _join_distinct_pairs(lines: DataFrame, sections: DataFrame) -> DataFrame:
    """Join lines to sections, producing distinct report rows without generating duplicates first.

    Comparing date bounds is sufficient: any class produced by two dates is also produced by two of the bounds.
    """
    join_inputs = checkpoint_all(
        _aggregate_date_ranges(lines, "is_changed", "change_timestamp4"),
        _aggregate_date_ranges(sections, "is_awarded", "award_date"),
    )

    def build_classes_expr(condition: str, change_field: str, award_field: str) -> Sql:
        classes_per_change = f"transform(award_date.{award_field}, award -> {rules.classify_road('award', 'change')})"
        return f"IF({condition}, flatten(transform(change_timestamp4.{change_field}, change -> {classes_per_change})), array())"

    class_exprs = build_classes_expr(
        "is_changed", "counted", "overall"
    ), build_classes_expr("is_awarded", "overall", "counted")
    pairs = pair_join_where_either(*join_inputs, _ROAD, "is_changed", "is_awarded")
    return with_columns(
        pairs, new_amend=f"explode(array_union({', '.join(class_exprs)}))"
    ).drop(*_EVENT_COLUMNS)


class RoadReport:
    """Road report for one year, built from ``road_candidates``. The constructor runs the boundary spatial join."""

    def __init__(
        self, selected: DataFrame, boundaries: Boundaries, options: ReportOptions
    ):
        self._options = options
        located = checkpoint(
            boundaries.locate(with_columns(selected, shape_kind=quote(LINE)))
        )
        lines_on_land = with_columns(
            located.where("role = 'line'"), organisation="explode(array_distinct(land))"
        )
        self._lines = lines_on_land.selectExpr(
            *_ROAD,
            "objectid",
            *_LINE_COLUMNS,
            "size(filter(land, name -> name = organisation)) AS areas_met",
        )
        sections = located.where("role = 'active section'").selectExpr(
            "map_label",
            "report_year",
            "objectid AS section_objectid",
            *_SECTION_COLUMNS,
            "size(harvest_areas) AS harvest_areas_met",
        )
        tags = _compute_road_tags(
            lines_on_land, located.where("role != 'line'"), boundaries
        )
        self._has_hot_label = salts_per_key(located, ["map_label"]) is not None
        self._sections = checkpoint(
            lookup_join(sections, tags, ["map_label"], may_be_hot=self._has_hot_label)
        )

    def _printed(self, classified: DataFrame) -> DataFrame:
        return layout.complete(
            with_columns(classified, dataset=f"'{ROADS.name}'"), self._options
        )

    def labels(self) -> DataFrame:
        """Return one row per label, pairing its first line with that line's first matching section."""
        pairs = _classify_pairs(
            self._sections.selectExpr(
                "* EXCEPT (first_line, harvest_areas_met)", "first_line.*"
            )
        )
        return self._printed(
            first_per_key(pairs, _ROAD, "section_objectid").drop("section_objectid")
        )

    def labels_with_row_counts(self) -> DataFrame:
        """Return ``labels`` with a ``report_rows`` count, computed without generating duplicate rows."""
        if self._options.distinct_road_rows:
            return self.labels().join(
                self.rows().groupBy(*_ROAD).agg(*named_columns(report_rows="count(*)")),
                _ROAD,
            )
        sections = self._sections.selectExpr(
            *_ROAD, "is_awarded", "greatest(harvest_areas_met, 1) AS copies"
        )
        count_expr = """sum(IF(is_changed, areas_met, 0)) * sum(copies)
            + sum(IF(NOT is_changed, areas_met, 0)) * sum(IF(is_awarded, copies, 0))"""
        row_counts = (
            union_all([self._lines, sections])
            .groupBy(*_ROAD)
            .agg(*named_columns(report_rows=count_expr))
        )
        return self.labels().join(row_counts, _ROAD)

    def rows(self) -> DataFrame:
        """Return each pair once per consultation area its line intersects and harvest area its section intersects."""
        lines = self._lines
        sections = self._sections.drop("first_line")
        internal_columns = (
            "objectid",
            "section_objectid",
            "areas_met",
            "harvest_areas_met",
        )
        if self._options.distinct_road_rows:
            return self._printed(
                _join_distinct_pairs(
                    lines.drop(*internal_columns), sections.drop(*internal_columns)
                )
            )
        pairs = _classify_pairs(
            pair_join_where_either(
                lines, sections, _ROAD, "is_changed", "is_awarded", self._has_hot_label
            )
        )
        exploded = with_columns(
            pairs,
            copy="explode(sequence(1, areas_met * greatest(harvest_areas_met, 1)))",
        )
        return self._printed(exploded.drop("copy", *internal_columns))
