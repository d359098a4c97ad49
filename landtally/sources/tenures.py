"""Join keys and event-time columns of the tenure tables."""

from pyspark.sql import DataFrame

from landtally.functions import rules
from landtally.functions.sql import Sql
from landtally.operators.frames import with_columns
from landtally.sources import schemas
from landtally.sources.datasets import DATASETS

# Expressions that derive the label for tables without a map_label column.
_LABEL_EXPRS = {
    schemas.HARVEST_AMEND.name: rules.PERMIT_LABEL,
    schemas.ROAD_LINES.name: rules.ROAD_LABEL,
    schemas.SPECIAL_USE_PERMIT.name: "forest_file_id",
}

# Timestamp column that assigns each table's rows to a reporting year.
EVENT_TIME_COLUMNS = {
    schemas.HARVEST_AMEND.name: "amend_status_date",
    schemas.ROAD_LINES.name: "change_timestamp4",
    schemas.SPECIAL_USE_PERMIT.name: "entry_timestamp",
    **{dataset.table.name: dataset.start for dataset in DATASETS if dataset.start},
}

# Table pairs that the reports join on label.
JOINED_TABLES = (
    (schemas.HARVEST_AMEND, schemas.HARVEST_AUTH),
    (schemas.ROAD_LINES, schemas.ROAD_SECTIONS),
    (schemas.SPECIAL_USE_POLY, schemas.SPECIAL_USE_PERMIT),
)


def label_expr(table: schemas.Table) -> Sql:
    return _LABEL_EXPRS.get(table.name, "map_label")


def with_label(df: DataFrame, table: schemas.Table) -> DataFrame:
    """Add ``map_label`` if missing. An existing column is left as is so that Spark preserves its partitioning."""
    return (
        df
        if "map_label" in df.columns
        else with_columns(df, map_label=label_expr(table))
    )
