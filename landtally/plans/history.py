"""Permit amendment history, road revision history and monthly tenure counts."""

from pyspark.sql import DataFrame, SparkSession

from landtally.functions import rules, years
from landtally.functions.sql import Sql, clamp, named_struct
from landtally.operators.frames import (
    with_columns,
    create_literal_df,
    named_columns,
    union_all,
)
from landtally.operators.timeline import build_timeline
from landtally.sinks.tables import VersionedTable
from landtally.sources.datasets import HARVEST, ROADS
from landtally.sources.schemas import HARVEST_AMEND, ROAD_LINES
from landtally.sources.warehouse import Warehouse
from landtally.workspace import new_scratch_path


def amendment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Number each cutting permit's amendments chronologically, with the gap between them and their reporting year."""
    permit_keys = ["forest_file_id", "cutting_permit_id"]
    timeline = build_timeline(
        Warehouse(spark, folder).table(HARVEST_AMEND),
        permit_keys,
        "amend_status_date",
        copies="count(*)",
    )
    return with_columns(
        timeline, report_year=years.report_year("amend_status_date")
    ).selectExpr(
        *permit_keys,
        "amend_status_date",
        "copies",
        "position AS amendment_number",
        "previous_time AS previous_date",
        f"{years.seconds_between('previous_time', 'amend_status_date')} AS gap_seconds",
        "report_year",
        f"report_year IS NOT NULL AND NOT report_year <=> {years.report_year('previous_time')} AS first_in_year",
    )


def road_revision_history(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Write road revisions as an SCD Type 2 table to support point-in-time queries of the network."""
    road_keys = ["forest_file_id", "road_section_id"]
    versions = build_timeline(
        Warehouse(spark, folder).table(ROAD_LINES),
        road_keys,
        "update_timestamp",
        objectid="max(objectid)",
        retired="max_by(retirement_date, objectid)",
    )
    validity_periods = with_columns(
        versions, ends="least(next_time, retired)"
    ).selectExpr(
        *road_keys,
        "update_timestamp AS valid_from",
        "IF(ends < update_timestamp, update_timestamp, ends) AS valid_to",
        "position AS version_number",
        "objectid",
        "ends IS NULL AS is_current",
    )
    return VersionedTable(
        spark, output or new_scratch_path(spark, "road-history")
    ).write(validity_periods)


def tenures_in_force_monthly(
    spark: SparkSession, folder: str, *, first_year: int = 2016, last_year: int = 2025
) -> DataFrame:
    """Count the active cutting and road authorisations in force at the start of each month, by region.

    Each tenure emits +1 in its first month and -1 after its last. A running sum of these deltas gives
    the counts without exploding tenures into one row per month. To count each label once, a tenure adds
    to the label count only in months not covered by that label's earlier tenures.
    """
    warehouse = Warehouse(spark, folder)
    datasets = (HARVEST, ROADS)
    num_months = 12 * (last_year - first_year + 1)

    def ceil_month_index(timestamp: Sql) -> Sql:
        is_after_month_start = f"int({timestamp} > CAST(trunc(date({timestamp}), 'MONTH') AS timestamp_ntz))"
        return clamp(
            f"coalesce(12 * (year({timestamp}) - {first_year}) + month({timestamp}) - 1 + {is_after_month_start}, {num_months})",
            "0",
            str(num_months),
        )

    tenures = union_all(
        warehouse.table(dataset.table)
        .where(rules.ACTIVE)
        .selectExpr(
            f"'{dataset.name}' AS dataset",
            f"{rules.region(dataset.district)} AS region",
            "map_label",
            f"{ceil_month_index(dataset.start)} AS opens",
            f"{ceil_month_index(dataset.expiry)} AS closes",
        )
        for dataset in datasets
    )
    preceding_window = """PARTITION BY map_label, dataset, region ORDER BY opens, closes
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    intervals = with_columns(
        tenures.where("opens < closes").groupBy(*tenures.columns).count(),
        uncovered_from=f"least(greatest(opens, max(closes) OVER ({preceding_window})), closes)",
    )
    deltas = [
        named_struct(month="opens", features="count", labels="0L"),
        named_struct(month="uncovered_from", features="0L", labels="1L"),
        named_struct(month="closes", features="-count", labels="-1L"),
    ]
    series_keys = [
        {"dataset": f"'{dataset.name}'", "region": f"'{region}'"}
        for dataset in datasets
        for region in rules.REGIONS
    ]
    calendar = create_literal_df(spark, series_keys).selectExpr(
        "*",
        f"explode(sequence(0, {num_months - 1})) AS month",
        "0L AS features",
        "0L AS labels",
    )
    cumulative_window = "OVER (PARTITION BY dataset, region ORDER BY month)"
    return (
        calendar.unionByName(
            intervals.selectExpr(
                "dataset", "region", f"inline(array({', '.join(deltas)}))"
            )
        )
        .where(f"month < {num_months}")
        .groupBy("dataset", "region", "month")
        .agg(*named_columns(features="sum(features)", labels="sum(labels)"))
        .selectExpr(
            "dataset",
            "region",
            f"add_months(make_date({first_year}, 1, 1), month) AS month_start",
            f"sum(features) {cumulative_window} AS features",
            f"sum(labels) {cumulative_window} AS labels",
        )
    )
