"""Output columns of each report, in reporting template order, and their constant values."""

from pyspark.sql import DataFrame

from landtally.functions import rules
from landtally.operators.frames import with_columns
from landtally.reports.scope import ReportOptions
from landtally.sources.datasets import (
    HARVEST,
    RECREATION_AREAS,
    ROADS,
    SPECIAL_USE,
    TRAILS,
    Dataset,
)

# Composite key that identifies a label across the reports of all organisations and years.
LABEL_KEY = ["map_label", "dataset", "report_year", "organisation"]

# Constant values defined by the template.
ANSWER_PLACEHOLDER = "Enter Yes or No"
CONSTANT_COLUMNS = {
    "agency": "FOR",
    "legislation": "Forest Act and FRPA",
    "spatial": "Yes",
    "did_engage_occur": ANSWER_PLACEHOLDER,
}

# Data types of the columns that some datasets have no source for, or that staff fill in manually.
_OPTIONAL_COLUMN_TYPES = {
    "file_amend_section": "string",
    "file_type_description": "string",
    "project_type": "string",
    "file_type_code": "string",
    "issue_date": "timestamp_ntz",
    "entry_timestamp": "timestamp_ntz",
    "first_amend_date": "timestamp_ntz",
    "area_ha": "double",
    "road_section_length_km": "double",
    "length_km": "double",
    "lat_long": "string",
    "if_no_engage": "string",
}


def _build_template_columns(
    description_col: str,
    date_col: str,
    size_col: str,
    id_cols: tuple[str, ...] = ("map_label",),
) -> list[str]:
    return [
        "region",
        "landscape_unit",
        *id_cols,
        "agency",
        "legislation",
        description_col,
        "file_status_code",
        "file_type_code",
        "new_amend",
        date_col,
        "tenure_length_yrs",
        size_col,
        "spatial",
        "lat_long",
        "is_iha",
        "iha_id",
        "did_engage_occur",
        "if_no_engage",
        "fn",
        "amend_date",
    ]


REPORT_COLUMNS = {
    HARVEST.name: _build_template_columns(
        "file_type_description", "issue_date", "area_ha"
    ),
    ROADS.name: _build_template_columns(
        "file_type_description",
        "entry_timestamp",
        "road_section_length_km",
        ("map_label", "file_amend_section"),
    ),
    SPECIAL_USE.name: _build_template_columns(
        "file_type_description", "issue_date", "area_ha"
    ),
    RECREATION_AREAS.name: _build_template_columns(
        "project_type", "entry_timestamp", "area_ha"
    ),
    TRAILS.name: _build_template_columns(
        "project_type", "entry_timestamp", "length_km"
    ),
}


def complete(tagged_df: DataFrame, options: ReportOptions) -> DataFrame:
    """Add every column used by any report. The input must have ``harvest_area_ids``, ``nations`` and ``all_nations``."""
    missing_cols = {
        name: f"CAST(NULL AS {data_type})"
        for name, data_type in _OPTIONAL_COLUMN_TYPES.items()
        if name not in tagged_df.columns
    }
    area_ids_expr = (
        "array_remove(harvest_area_ids, 0L)"
        if options.drop_zero_id
        else "harvest_area_ids"
    )
    nations_col = "all_nations" if options.nations_from_all_shapes else "nations"
    filled_df = with_columns(
        tagged_df,
        **missing_cols,
        **{name: f"'{value}'" for name, value in CONSTANT_COLUMNS.items()},
        iha_id=rules.format_harvest_areas(area_ids_expr),
        nations=nations_col,
        fn=rules.format_nations(nations_col),
    )
    return with_columns(
        filled_df,
        is_iha=rules.yes_if_present("iha_id"),
        amend_date=(
            "first_amend_date"
            if options.keep_amend_date
            else "CAST(NULL AS timestamp_ntz)"
        ),
    ).drop("harvest_area_ids", "all_nations")


def format_report(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one dataset's rows in the published format: the template's columns, sorted by label."""
    columns = REPORT_COLUMNS[dataset.name]
    tiebreak_cols = (
        ["file_amend_section", "entry_timestamp", "new_amend"]
        if dataset == ROADS
        else []
    )
    return (
        df.where(f"dataset = '{dataset.name}'")
        .select(*columns)
        .orderBy("map_label", *tiebreak_cols)
    )
