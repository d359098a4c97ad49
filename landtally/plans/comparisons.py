"""Compare the annual reports label by label across different sources or tolerances."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from landtally.operators.frames import (
    with_columns,
    named_columns,
    create_empty_df,
    union_all,
)
from landtally.reports.builder import Reports
from landtally.reports.outputs import YearOutputs
from landtally.reports.scope import (
    DEFAULT_ORGANISATION,
    DEFAULT_YEAR,
    ReportOptions,
    Scope,
)
from landtally.session import run_concurrently
from landtally.sources.datasets import DATASETS
from landtally.sources.warehouse import Warehouse

_LABEL_KEYS = ["dataset", "map_label"]
_COMPARISON_STRUCT = "struct(report_rows, landscape_unit, iha_id)"


def _read_output_labels(outputs: YearOutputs, struct_col: str) -> DataFrame:
    """Return one row per label in an output folder's report tables, with the compared fields in ``struct_col``."""
    table_dfs = [
        with_columns(outputs.table(dataset).read(), dataset=f"'{dataset.name}'").select(
            *_LABEL_KEYS, "landscape_unit", "iha_id"
        )
        for dataset in DATASETS
        if outputs.table(dataset).has_files()
    ]
    empty_df = create_empty_df(
        outputs.spark,
        "dataset string, map_label string, landscape_unit string, iha_id string",
    )
    aggregates = named_columns(
        report_rows="count(*)",
        landscape_unit="max(landscape_unit)",
        iha_id="max(iha_id)",
    )
    return (
        union_all([empty_df, *table_dfs])
        .groupBy(*_LABEL_KEYS)
        .agg(*aggregates)
        .selectExpr(*_LABEL_KEYS, f"{_COMPARISON_STRUCT} AS {struct_col}")
    )


def report_drift(pinned: YearOutputs, live: YearOutputs) -> DataFrame:
    """Return each label written by either run, and whether the ``live`` run added, dropped or changed it.

    A label counts as changed if its row count, landscape units or harvest area ids differ.
    """
    drift = """CASE WHEN pinned IS NULL THEN 'added' WHEN live IS NULL THEN 'dropped'
        WHEN pinned = live THEN 'same' ELSE 'changed' END"""
    runs = ("pinned", "live")
    return (
        _read_output_labels(pinned, "pinned")
        .join(_read_output_labels(live, "live"), _LABEL_KEYS, "full")
        .selectExpr(
            *_LABEL_KEYS,
            f"{drift} AS drift",
            *(f"coalesce({run}.report_rows, 0) AS {run}_rows" for run in runs),
            *(
                f"{run}.{field} AS {run}_{field}"
                for field in ("landscape_unit", "iha_id")
                for run in runs
            ),
        )
    )


def report_tolerance_audit(
    spark: SparkSession,
    folder: str,
    *,
    tolerances_m: Sequence[float] = (0.005, 10.0),
    year: int = DEFAULT_YEAR,
    organisation: str = DEFAULT_ORGANISATION,
) -> DataFrame:
    """Return the labels of the five reports at each distance tolerance, compared with a zero-tolerance baseline.

    For each tolerance, a label's ``effect`` is 'added' if it is missing from the baseline, and 'changed' if its
    row count, landscape units or harvest area ids differ from the baseline.
    """
    warehouse = Warehouse(spark, folder)

    def build_labels(tolerance: float) -> DataFrame:
        scope = Scope((year,), organisation, ReportOptions(tolerance_m=tolerance))
        labels_df = Reports(
            warehouse, scope, with_nations=False
        ).labels_with_row_counts()
        return with_columns(labels_df, tolerance_mm=f"int({round(1000 * tolerance)})")

    baseline_df, *tolerance_dfs = run_concurrently(
        spark, [partial(build_labels, tolerance) for tolerance in (0.0, *tolerances_m)]
    )
    effect = f"CASE WHEN usual IS NULL THEN 'added' WHEN usual = {_COMPARISON_STRUCT} THEN 'same' ELSE 'changed' END"
    return (
        union_all(tolerance_dfs)
        .join(
            baseline_df.selectExpr(*_LABEL_KEYS, f"{_COMPARISON_STRUCT} AS usual"),
            _LABEL_KEYS,
            "left",
        )
        .selectExpr(
            "tolerance_mm",
            *_LABEL_KEYS,
            f"{effect} AS effect",
            "report_rows",
            "landscape_unit",
            "iha_id",
        )
    )
