"""Data quality checks for source issues that would silently change the reports."""

from pyspark.sql import Column, DataFrame, SparkSession

from landtally.functions import rules, years
from landtally.functions.measures import M_PER_KM
from landtally.functions.sql import Sql, double
from landtally.operators.distance import compute_hausdorff_distance
from landtally.operators.frames import (
    with_columns,
    create_literal_df,
    named_columns,
    union_all,
)
from landtally.operators.shapes import readable, with_geometry
from landtally.operators.skew import pair_join
from landtally.sources import schemas
from landtally.sources.datasets import DATASETS, ROADS, TRAILS, Dataset
from landtally.sources.tenures import EVENT_TIME_COLUMNS, JOINED_TABLES, label_expr
from landtally.sources.warehouse import Warehouse
from landtally.workspace import checkpoint_all

_ROW_QUALITY_CHECKS = (
    "unknown_status",
    "null_district",
    "null_date",
    "expiry_before_start",
    "unreadable_shapes",
)


def _map_label_expr(table: schemas.Table) -> Sql:
    return f"{label_expr(table)} AS map_label"


def _build_audit_rows(warehouse: Warehouse, dataset: Dataset) -> DataFrame:
    hash_inputs = ", ".join(
        f"string({column})" for column in dataset.table.columns if column != "objectid"
    )
    has_null_start = f"{dataset.start} IS NULL" if dataset.start else "false"
    expires_before_start = (
        f"{dataset.expiry} < {dataset.start}" if dataset.expiry else "false"
    )
    return warehouse.table(dataset.table).selectExpr(
        f"'{dataset.name}' AS dataset",
        "objectid",
        "map_label",
        "life_cycle_status_code AS status",
        f"unhex(sha2(to_json(array({hash_inputs})), 256)) AS content",
        f"({rules.HAS_KNOWN_STATUS}) IS NOT TRUE AS unknown_status",
        f"{dataset.district} IS NULL AS null_district",
        f"{has_null_start} AS null_date",
        f"{expires_before_start} AS expiry_before_start",
        "shape",
        f"'{dataset.table.kind}' AS shape_kind",
    )


def source_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate rows, labels with conflicting statuses, and null or invalid values in each feature table."""
    warehouse = Warehouse(spark, folder)
    audit_rows = union_all(
        _build_audit_rows(warehouse, dataset) for dataset in DATASETS
    )
    parsed_rows = with_geometry(
        warehouse.spread(audit_rows, [dataset.table for dataset in DATASETS])
    )

    def sum_columns(*columns: str) -> list[Column]:
        return named_columns(**{column: f"sum({column})" for column in columns})

    per_row_hash = (
        with_columns(parsed_rows, unreadable_shapes="geom IS NULL")
        .groupBy("dataset", "map_label", "status", "content")
        .agg(
            *named_columns(
                total_rows="count(*)",
                repeated_rows="count(*) - 1",
                **{check: f"count_if({check})" for check in _ROW_QUALITY_CHECKS},
            )
        )
    )
    aggregations = sum_columns("total_rows", "repeated_rows", *_ROW_QUALITY_CHECKS)
    per_label = per_row_hash.groupBy("dataset", "map_label").agg(
        *aggregations, *named_columns(statuses="count(DISTINCT struct(status))")
    )
    per_dataset = per_label.groupBy("dataset").agg(
        *sum_columns("total_rows"),
        *named_columns(
            labels="count(*)",
            repeated_rows="sum(repeated_rows)",
            conflicting_labels="count_if(statuses > 1)",
        ),
        *sum_columns(*_ROW_QUALITY_CHECKS),
    )
    all_datasets = create_literal_df(
        spark, ({"dataset": f"'{dataset.name}'"} for dataset in DATASETS)
    )
    return all_datasets.join(per_dataset, "dataset", "left").fillna(0)


def unmatched_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Find labels with no match in the table they are joined to, which can therefore never be reported."""
    warehouse = Warehouse(spark, folder)
    labels = union_all(
        warehouse.table(table).selectExpr(
            f"{join_index} AS link", f"{side} AS side", _map_label_expr(table)
        )
        for join_index, tables in enumerate(JOINED_TABLES)
        for side, table in enumerate(tables)
    )
    table_name_pairs = ", ".join(
        f"array('{left.name}', '{right.name}')" for left, right in JOINED_TABLES
    )
    return (
        labels.groupBy("link", "map_label")
        .agg(
            *named_columns(
                side="min(side)", other_side="max(side)", source_rows="count(*)"
            )
        )
        .where("side = other_side")
        .selectExpr(
            f"array({table_name_pairs})[link][side] AS source_table",
            f"array({table_name_pairs})[link][1 - side] AS missing_from",
            "map_label",
            "source_rows",
        )
        # A cutting permit with no amendments is not a data quality issue.
        .where(f"source_table != '{schemas.HARVEST_AUTH.name}'")
    )


def year_end_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise events that fall between reporting years, because each year ends at 00:00 on 31 August."""
    warehouse = Warehouse(spark, folder)
    gap_events = union_all(
        warehouse.table(table)
        .where(years.in_reporting_year_gap(time_column))
        .selectExpr(
            f"'{table.name}' AS source_table",
            f"year({time_column}) AS report_year",
            _map_label_expr(table),
            f"{time_column} AS moment",
        )
        for table, time_column in zip(
            map(schemas.table_named, EVENT_TIME_COLUMNS), EVENT_TIME_COLUMNS.values()
        )
    )
    aggregations = named_columns(
        lost_events="count(*)", first_lost="min(moment)", last_lost="max(moment)"
    )
    return gap_events.groupBy("source_table", "report_year", "map_label").agg(
        *aggregations
    )


def stated_length_check(
    spark: SparkSession, folder: str, *, tolerance: float = 0.05
) -> DataFrame:
    """Compare the stated length of each road section and trail with the length of its geometry."""
    warehouse = Warehouse(spark, folder)
    lines = union_all(
        warehouse.feature_texts([dataset], columns=[f"{length_column} AS stated_km"])
        for dataset, length_column in (
            (ROADS, "road_section_length"),
            (TRAILS, "feature_length"),
        )
    )
    verdict_expr = f"""CASE
        WHEN measured_km IS NULL THEN 'no_shape'
        WHEN (abs(stated_km) < double('Infinity')) IS NOT TRUE THEN 'not_stated'
        WHEN abs(stated_km - measured_km) <= {double(tolerance)} * measured_km THEN 'agrees'
        WHEN stated_km > measured_km THEN 'overstated'
        ELSE 'understated' END"""
    measured_lines = with_columns(
        with_geometry(lines), measured_km=f"geom.length / {M_PER_KM}"
    )
    return measured_lines.selectExpr(
        "dataset",
        "objectid",
        "map_label",
        "stated_km",
        "measured_km",
        f"{verdict_expr} AS verdict",
    )


def road_line_section_offset(
    spark: SparkSession, folder: str, *, displaced_beyond_m: float = 100.0
) -> DataFrame:
    """Compute the Hausdorff distance between each non-retired road line and each active section with its label."""
    warehouse = Warehouse(spark, folder)
    current_lines = (
        warehouse.table(schemas.ROAD_LINES)
        .where(rules.NOT_RETIRED)
        .selectExpr("objectid", _map_label_expr(schemas.ROAD_LINES), "shape")
    )
    lines = readable(
        warehouse.spread(current_lines, [schemas.ROAD_LINES]), schemas.ROAD_LINES.kind
    )
    sections = warehouse.features([ROADS], rules.ACTIVE)
    lines, sections = checkpoint_all(
        lines.withColumnRenamed("objectid", "line_objectid"),
        sections.selectExpr(
            "objectid AS section_objectid", "map_label", "geom AS other_geom"
        ),
    )
    return (
        compute_hausdorff_distance(pair_join(lines, sections, ["map_label"]))
        .selectExpr(
            "line_objectid",
            "section_objectid",
            "map_label",
            "round(`offset`, 2) AS offset_m",
        )
        .selectExpr("*", f"offset_m > {double(displaced_beyond_m)} AS displaced")
    )
