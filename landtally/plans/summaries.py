"""Rollups, comparisons and samples of the yearly reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from landtally.operators.frames import (
    with_columns,
    create_literal_df,
    named_columns,
    union_all,
)
from landtally.operators.sampling import stratified_sample
from landtally.plans.quality import year_end_gap_audit
from landtally.reports.builder import Reports
from landtally.reports.scope import (
    DEFAULT_ORGANISATION,
    DEFAULT_YEAR,
    ReportOptions,
    Scope,
)
from landtally.session import run_concurrently
from landtally.sources.datasets import HARVEST
from landtally.sources.warehouse import Warehouse
from landtally.workspace import broadcast_if_small, checkpoint


def report_summary_rollup(
    spark: SparkSession,
    folder: str,
    *,
    year: int = DEFAULT_YEAR,
    organisation: str = DEFAULT_ORGANISATION,
) -> DataFrame:
    """Roll up the five reports by dataset, region and new/amended status, with subtotals and a grand total.

    Duplicate road rows are counted once. The grand total row is returned even if all reports are empty.
    """
    scope = Scope((year,), organisation, ReportOptions(distinct_road_rows=True))
    group_cols = ["dataset", "region", "new_amend"]
    metrics = {
        "report_rows": "count(*)",
        "labels": "1L",
        "iha_labels": "max(bigint(is_iha = 'YES'))",
        "area_ha": "sum(area_ha)",
        "length_km": "sum(coalesce(road_section_length_km, length_km))",
    }
    rows = Reports(Warehouse(spark, folder), scope, with_nations=False).rows()
    base_totals = rows.groupBy("map_label", *group_cols).agg(*named_columns(**metrics))
    levels = with_columns(
        base_totals, summary_level=f"explode(sequence(0, {len(group_cols)}))"
    )
    rollup_keys = {
        name: f"IF(summary_level >= {level}, {name}, NULL)"
        for level, name in enumerate(group_cols, start=1)
    }
    label_aggs = {
        name: f"max({name})" if name.endswith("labels") else f"sum({name})"
        for name in metrics
    }
    per_label = levels.groupBy(
        "map_label", "summary_level", *named_columns(home="dataset", **rollup_keys)
    ).agg(*named_columns(**label_aggs))
    zero_row = create_literal_df(
        spark,
        [
            {
                "summary_level": "0",
                "report_rows": "0L",
                "labels": "0L",
                "iha_labels": "0L",
            }
        ],
    )
    sums = named_columns(**{name: f"sum({name})" for name in metrics})
    return (
        union_all([per_label, zero_row])
        .groupBy("summary_level", *group_cols)
        .agg(*sums)
    )


def year_over_year_changes(
    spark: SparkSession,
    folder: str,
    *,
    year: int = DEFAULT_YEAR,
    organisation: str = DEFAULT_ORGANISATION,
) -> DataFrame:
    """Compare the year's harvest report with the previous year's, returning one row per label."""
    scope = Scope((year - 1, year), organisation)
    rows = Reports(
        Warehouse(spark, folder), scope, [HARVEST], with_nations=False
    ).rows()
    compare_cols = ("new_amend", "area_ha", "iha_id")
    period_aggs = {
        period: f"max(struct({', '.join(compare_cols)})) FILTER (WHERE report_year = {report_year})"
        for period, report_year in zip(("previous", "current"), scope.years)
    }
    change_expr = """CASE WHEN previous IS NULL THEN 'added' WHEN current IS NULL THEN 'dropped'
        WHEN previous = current THEN 'same' ELSE 'changed' END"""
    value_exprs = [
        f"{period}.{name} AS {period}_{name}"
        for name in compare_cols
        for period in period_aggs
    ]
    return (
        rows.groupBy("map_label")
        .agg(*named_columns(**period_aggs))
        .selectExpr("map_label", f"{change_expr} AS change_type", *value_exprs)
    )


def year_end_gap_labels(
    spark: SparkSession,
    folder: str,
    *,
    year: int = DEFAULT_YEAR,
    organisation: str = DEFAULT_ORGANISATION,
) -> DataFrame:
    """Return the labels that each report would gain if the reporting year included all of 31 August.

    Only labels with a date on that day can differ, so the spatial join is limited to their shapes.
    """
    warehouse = Warehouse(spark, folder)
    gap_events = year_end_gap_audit(spark, folder).where(f"report_year = {year}")
    gap_labels = broadcast_if_small(gap_events.select("map_label").distinct())

    def get_reported_labels(options: ReportOptions) -> DataFrame:
        reports = Reports(
            warehouse,
            Scope((year,), organisation, options),
            with_nations=False,
            only_labels=gap_labels,
        )
        return reports.labels().select("dataset", "map_label")

    with_last_day, baseline = run_concurrently(
        spark,
        [
            partial(get_reported_labels, ReportOptions(include_last_day=include))
            for include in (True, False)
        ],
    )
    return with_last_day.subtract(baseline)


def engagement_audit_sample(
    spark: SparkSession,
    folder: str,
    *,
    year: int = DEFAULT_YEAR,
    organisation: str = DEFAULT_ORGANISATION,
    rate: float = 0.05,
    seed: int = 1,
) -> DataFrame:
    """Return a deterministic harvest report sample, stratified by region, new/amended status and harvest area flag."""
    strata = ["region", "new_amend", "is_iha"]
    rows = Reports(
        Warehouse(spark, folder),
        Scope((year,), organisation),
        [HARVEST],
        with_nations=False,
    ).rows()
    return stratified_sample(
        checkpoint(rows.select("map_label", *strata)), strata, "map_label", rate, seed
    )
