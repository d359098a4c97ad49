"""Yearly reports on custom datasets defined by an SQL statement or a DataFrame."""

import logging
import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from landtally.functions import wkt
from landtally.functions.sql import quote, named_struct
from landtally.operators.bloom import SelectiveLookup
from landtally.operators.frames import with_columns
from landtally.operators.shapes import readable
from landtally.reports import labels
from landtally.reports.boundaries import Boundaries
from landtally.reports.outputs import YearOutputs
from landtally.reports.scope import (
    DEFAULT_ORGANISATION,
    DEFAULT_YEAR,
    DEFAULT_REPORT_OPTIONS,
    ReportOptions,
)
from landtally.session import run_concurrently
from landtally.sinks.geojson import as_features
from landtally.sources.datasets import DATASETS
from landtally.sources.schemas import SourceError
from landtally.sources.statements import run_statement
from landtally.sources.warehouse import Warehouse
from landtally.workspace import checkpoint_with_metrics, new_scratch_path

log = logging.getLogger(__name__)

# Road lines retired during the year, limited to labels whose lines are all retired.
CLOSED_ROADS_SQL = """
WITH labelled AS (
    SELECT *, concat(coalesce(forest_file_id, ''), ' ', coalesce(road_section_id, '')) AS map_label FROM road_lines),
closed AS (
    SELECT map_label, count(*) AS revisions FROM labelled GROUP BY map_label HAVING count(retirement_date) = count(*))
SELECT objectid, map_label, retirement_date, update_userid AS retired_by, revisions, shape
FROM labelled JOIN closed USING (map_label)
WHERE retirement_date >= :year_start AND retirement_date <= :year_end
"""

_REQUIRED_COLUMNS = ("objectid", "map_label", "shape")
_TAG_COLUMNS = ("landscape_unit", "is_iha", "iha_id", "fn")


def _validate_schema(rows: DataFrame, dataset: str) -> None:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", dataset) or dataset in (
        builtin.name for builtin in DATASETS
    ):
        raise SourceError(
            f"{dataset!r} cannot name a further dataset: it is taken or is no plain word"
        )
    column_names = [column.lower() for column in rows.columns]
    if missing := [name for name in _REQUIRED_COLUMNS if name not in column_names]:
        raise SourceError(
            f"the statement for {dataset} lacks the column(s) {', '.join(missing)}"
        )
    if duplicates := sorted(
        {
            name
            for name in column_names
            if [*column_names, *_TAG_COLUMNS].count(name) > 1
        }
    ):
        raise SourceError(
            f"the report of {dataset} would have the column(s) {', '.join(duplicates)} twice"
        )
    if rows.dtypes[column_names.index("shape")][1] != "string":
        raise SourceError(
            f"the statement for {dataset} must give shape as well-known text"
        )


def report_rows(
    warehouse: Warehouse,
    rows: DataFrame,
    dataset: str,
    output: str,
    *,
    year: int = DEFAULT_YEAR,
    organisation: str = DEFAULT_ORGANISATION,
    kind: str | None = None,
    options: ReportOptions = DEFAULT_REPORT_OPTIONS,
) -> DataFrame:
    """Write the report table and map features for any DataFrame with ``objectid``, ``map_label`` and ``shape``.

    Rows are filtered and tagged as in the recreation reports. For each label, the selected row with the lowest
    ``objectid`` supplies the map geometry and all other columns, which keep their names and types. Ties are broken by
    content hash, independently of row order. Only geometries of type ``kind`` are parsed (default: polygons and lines).

    Returns the table as read back from storage. If no rows are selected, logs a warning and writes no files. Raises
    ``SourceError`` for a missing or duplicate column, or a null id or label.
    """
    _validate_schema(rows, dataset)
    # Alias the input columns so they cannot collide with the report's internal columns.
    aliases = {
        name: name.lower() if name.lower() in _REQUIRED_COLUMNS else f"own_{i}"
        for i, name in enumerate(rows.columns)
    }
    content_hash = f"sha2(to_json(array({', '.join(f'string({alias})' for alias in aliases.values())})), 256)"
    rows = with_columns(rows.toDF(*aliases.values()), content=content_hash)
    if not rows.where("objectid IS NULL OR map_label IS NULL").isEmpty():
        raise SourceError(
            f"the statement for {dataset} gives a row with a null objectid or map_label"
        )

    shape_kind = (
        quote(kind)
        if kind
        else f"IF(shape RLIKE '(?i)^[^(]*{wkt.POLYGON}', '{wkt.POLYGON}', '{wkt.LINE}')"
    )
    candidates = rows.selectExpr(
        f"{quote(dataset)} AS dataset",
        "struct(objectid, content) AS objectid",
        "map_label",
        f"array({named_struct(report_year=str(year))}) AS appearances",
        "shape",
        f"{shape_kind} AS shape_kind",
    )
    boundaries = Boundaries(warehouse, organisation, tolerance=options.tolerance_m)
    tags = labels.report_rows(
        labels.summarise_labels(candidates, boundaries), options
    ).select("objectid.content", *_TAG_COLUMNS)
    first_rows = (
        SelectiveLookup(tags, ["content"]).join(rows).dropDuplicates(["content"])
    )
    report_df, metrics = checkpoint_with_metrics(first_rows, labels="count(*)")

    extra_columns = {
        name: alias for name, alias in aliases.items() if alias not in _REQUIRED_COLUMNS
    }
    output_columns = {
        "map_label": "map_label",
        "objectid": "objectid",
        **extra_columns,
        **dict(zip(_TAG_COLUMNS, _TAG_COLUMNS)),
    }
    table = report_df.select(*output_columns.values()).toDF(*output_columns)
    outputs = YearOutputs(warehouse, output, year)
    if not metrics["labels"]:
        log.warning(
            "%s has nothing to report; no table or map features are written", dataset
        )
        outputs.table(dataset).clear()
        outputs.map(dataset).clear()
        return table
    features = as_features(
        readable(with_columns(report_df, shape_kind=shape_kind)), output_columns
    )
    write_table = partial(outputs.table(dataset).write, table.orderBy("map_label"))
    return run_concurrently(
        warehouse.spark, [write_table, partial(outputs.map(dataset).write, features)]
    )[0]


def report_statement(
    warehouse: Warehouse,
    statement: str,
    dataset: str,
    output: str,
    *,
    year: int = DEFAULT_YEAR,
    options: ReportOptions = DEFAULT_REPORT_OPTIONS,
    **kwargs,
) -> DataFrame:
    """Run an SQL statement against the warehouse and pass the result to ``report_rows``."""
    rows = run_statement(warehouse, statement, year, options.include_last_day)
    return report_rows(
        warehouse, rows, dataset, output, year=year, options=options, **kwargs
    )


def statement_report(
    spark: SparkSession, folder: str, *, output: str | None = None, **kwargs
) -> DataFrame:
    """Report the roads closed on the organisation's land during the year, as defined by ``CLOSED_ROADS_SQL``."""
    warehouse = Warehouse(spark, folder)
    output = output or new_scratch_path(spark, "statement-report")
    return report_statement(
        warehouse, CLOSED_ROADS_SQL, "closed_road", output, kind=wkt.LINE, **kwargs
    )
