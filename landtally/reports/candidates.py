"""Select each report's candidate rows by status and date, before any spatial processing.

All datasets except roads share an output structure: ``dataset``, ``objectid``, ``map_label``, the
report's attributes, the unparsed shape, and ``appearances``, an array with the ``report_year``,
``new_amend`` and ``first_amend_date`` of each reporting year in which the row qualifies. A row that
qualifies in several years therefore goes through the spatial join only once.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from landtally.functions import rules
from landtally.functions.sql import Sql, named_struct
from landtally.operators.frames import named_columns
from landtally.operators.label_joins import SHUFFLE_JOINS, ShuffleLabelJoins
from landtally.reports.scope import Scope
from landtally.sources import schemas
from landtally.sources.datasets import HARVEST, SPECIAL_USE, TRAILS, Dataset
from landtally.sources.tenures import with_label
from landtally.sources.warehouse import Warehouse
from landtally.sources.year_store import LabelSubset

_NULL_TIMESTAMP = "CAST(NULL AS timestamp_ntz)"


def _build_candidates(
    df: DataFrame,
    dataset: Dataset,
    scope: Scope,
    appearance_fn: Callable[[int], Sql],
    *attributes: Sql,
) -> DataFrame:
    """Build candidate rows. ``appearance_fn`` returns SQL for a year's ``appearances`` entry, null if there is none."""
    appearance_exprs = [appearance_fn(year) for year in scope.years]
    tenure_expr = (
        rules.format_tenure(dataset.start, dataset.expiry)
        if dataset.expiry
        else rules.NO_TENURE_TEXT
    )
    return df.where(f"coalesce({', '.join(appearance_exprs)}) IS NOT NULL").selectExpr(
        f"'{dataset.name}' AS dataset",
        "objectid",
        "map_label",
        f"{rules.region(dataset.district)} AS region",
        f"{tenure_expr} AS tenure_length_yrs",
        "file_status_code",
        *attributes,
        f"array_compact(array({', '.join(appearance_exprs)})) AS appearances",
        "shape",
        f"'{dataset.table.kind}' AS shape_kind",
    )


def _classify_by_amendment_number(year: int, condition: Sql) -> Sql:
    appearance_struct = named_struct(
        report_year=str(year),
        new_amend=rules.classify_amendment("amendment_id"),
        first_amend_date=_NULL_TIMESTAMP,
    )
    return f"IF({condition}, {appearance_struct}, NULL)"


def label_amendments(amendments: DataFrame) -> DataFrame:
    """Return the ``map_label`` and ``amend_status_date`` of each row in the amendment log."""
    return with_label(amendments, schemas.HARVEST_AMEND).select(
        "map_label", "amend_status_date"
    )


def select_harvest_candidates(
    blocks: DataFrame,
    amendments: DataFrame,
    scope: Scope,
    joins: ShuffleLabelJoins = SHUFFLE_JOINS,
) -> DataFrame:
    """Select active blocks issued or amended in a reporting year. ``amendments`` is joined on its ``map_label``."""
    first_amendment_aggs = {
        f"amended_{year}": f"min(amend_status_date) FILTER (WHERE {scope.in_year('amend_status_date', year)})"
        for year in scope.years
    }
    first_amendments = (
        amendments.where(scope.in_any_year("amend_status_date"))
        .groupBy("map_label")
        .agg(*named_columns(**first_amendment_aggs))
    )

    def build_appearance_expr(year: int) -> Sql:
        amended_col = f"amended_{year}"
        appearance_struct = named_struct(
            report_year=str(year),
            new_amend=rules.classify_permit(amended_col, "issue_date"),
            first_amend_date=amended_col,
        )
        return f"IF({amended_col} IS NOT NULL OR {scope.in_year('issue_date', year)}, {appearance_struct}, NULL)"

    rows = joins.selecting(first_amendments)(
        blocks.where(rules.ACTIVE), or_else=scope.in_any_year("issue_date")
    )
    return _build_candidates(
        rows,
        HARVEST,
        scope,
        build_appearance_expr,
        "file_type_description",
        "file_type_code",
        "issue_date",
    )


def select_special_use_candidates(
    sites: DataFrame,
    permits: DataFrame,
    scope: Scope,
    joins: ShuffleLabelJoins = SHUFFLE_JOINS,
) -> DataFrame:
    """Select active, non-retired sites whose permit was entered in a reporting year, excluding data repairs."""
    entered_aggs = {
        f"entered_{year}": f"bool_or({scope.in_year('entry_timestamp', year)})"
        for year in scope.years
    }
    permit_flags = (
        with_label(permits, schemas.SPECIAL_USE_PERMIT)
        .where(f"{rules.EDITED_BY_STAFF} AND {scope.in_any_year('entry_timestamp')}")
        .groupBy("map_label")
        .agg(*named_columns(**entered_aggs))
    )
    rows = joins.selecting(permit_flags)(
        sites.where(f"{rules.ACTIVE} AND {rules.NOT_RETIRED}")
    )
    return _build_candidates(
        rows,
        SPECIAL_USE,
        scope,
        lambda year: _classify_by_amendment_number(year, f"entered_{year}"),
    )


def select_recreation_candidates(
    projects: DataFrame, dataset: Dataset, scope: Scope
) -> DataFrame:
    """Select active recreation sites or trails established in a reporting year."""
    rows = projects.where(f"{rules.ACTIVE} AND {scope.in_any_year(dataset.start)}")
    attributes = (
        ["project_type", "feature_length AS length_km"]
        if dataset == TRAILS
        else ["project_type"]
    )
    return _build_candidates(
        rows,
        dataset,
        scope,
        lambda year: _classify_by_amendment_number(
            year, scope.in_year(dataset.start, year)
        ),
        *attributes,
    )


def candidates(warehouse: Warehouse, dataset: Dataset, scope: Scope) -> DataFrame:
    """Return the candidate rows for any dataset except roads."""

    def select_blocks(subset: LabelSubset) -> DataFrame:
        amendments = label_amendments(subset.rows(schemas.HARVEST_AMEND, scope.years))
        return select_harvest_candidates(
            subset.rows(dataset.table), amendments, scope, subset.joins
        )

    def select_sites(subset: LabelSubset) -> DataFrame:
        permits = subset.rows(schemas.SPECIAL_USE_PERMIT, scope.years)
        return select_special_use_candidates(
            subset.rows(dataset.table), permits, scope, subset.joins
        )

    if dataset in (HARVEST, SPECIAL_USE):
        return warehouse.by_label(
            dataset.table, select_blocks if dataset == HARVEST else select_sites
        )
    return select_recreation_candidates(
        warehouse.table(dataset.table, scope.years), dataset, scope
    )


def filter_current_road_lines(lines: DataFrame) -> DataFrame:
    """Keep non-retired road lines that were last edited by staff, and add their ``map_label``."""
    return with_label(
        lines.where(f"{rules.NOT_RETIRED} AND {rules.EDITED_BY_STAFF}"),
        schemas.ROAD_LINES,
    )


# Report columns that depend only on the road section, regardless of which of its label's lines it is joined to.
ROAD_SECTION_EXPRS = {
    "file_amend_section": rules.ROAD_AMENDMENT_TEXT,
    "region": rules.region("geographic_district_code"),
    "tenure_length_yrs": rules.format_tenure("award_date", "expiry_date"),
    "road_section_length_km": "road_section_length",
}
