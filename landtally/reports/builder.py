"""Build all reports in a scope together so that they share the boundary index and the spatial joins against it."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from landtally.operators.frames import with_columns, union_all
from landtally.reports import labels
from landtally.reports.boundaries import Boundaries
from landtally.reports.candidates import candidates
from landtally.reports.roads import RoadReport, road_candidates
from landtally.reports.scope import ReportOptions, Scope
from landtally.session import run_concurrently
from landtally.sources.datasets import DATASETS, ROADS, Dataset
from landtally.sources.schemas import BOUNDARY_LAYERS, NATION_AREAS
from landtally.sources.warehouse import Warehouse
from landtally.workspace import checkpoint


def _union_candidates(
    warehouse: Warehouse, scope: Scope, datasets: Sequence[Dataset]
) -> DataFrame:
    unioned = union_all(candidates(warehouse, dataset, scope) for dataset in datasets)
    return warehouse.spread(unioned, [dataset.table for dataset in datasets])


class _LabelLevelReports:
    """Reports with one row per label, computed for all their datasets and years in a single pass."""

    def __init__(
        self, selected: DataFrame, boundaries: Boundaries, options: ReportOptions
    ):
        self._rows = labels.report_rows(
            checkpoint(labels.summarise_labels(selected, boundaries)), options
        )

    def labels(self) -> DataFrame:
        return self._rows

    def labels_with_row_counts(self) -> DataFrame:
        return with_columns(self._rows, report_rows="1L")

    def rows(self) -> DataFrame:
        return self._rows


class Reports:
    """The union of several reports. All spatial processing runs eagerly in the constructor.

    Rows have every column of every report layout, plus ``organisation``, ``report_year``, ``dataset``
    and ``nations`` (the names that make up ``fn``). If ``with_nations`` is false, the nation layer is not read
    and both ``nations`` and ``fn`` are empty. ``only_labels`` restricts the reports to its ``map_label`` values.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        scope: Scope,
        datasets: Sequence[Dataset] = DATASETS,
        with_nations: bool = True,
        only_labels: DataFrame | None = None,
    ):
        layers = [
            layer for layer in BOUNDARY_LAYERS if with_nations or layer != NATION_AREAS
        ]
        report_specs = [
            (RoadReport, partial(road_candidates, warehouse, scope, year))
            for year in scope.years
            if ROADS in datasets
        ]
        if non_road_datasets := [dataset for dataset in datasets if dataset != ROADS]:
            report_specs.append(
                (
                    _LabelLevelReports,
                    partial(_union_candidates, warehouse, scope, non_road_datasets),
                )
            )
        report_types, selectors = zip(*report_specs)

        # Candidate selection does not depend on the boundaries, so run it while the index is being built.
        spark = warehouse.spark
        boundaries, *candidate_dfs = run_concurrently(
            spark,
            [
                partial(
                    Boundaries,
                    warehouse,
                    scope.organisation,
                    layers,
                    scope.options.tolerance_m,
                ),
                *selectors,
            ],
        )
        if only_labels is not None:
            candidate_dfs = [
                df.join(only_labels, "map_label", "left_semi") for df in candidate_dfs
            ]
        # Likewise, the spatial join does not need to wait for the lookup of units on the organisation's land.
        build_tasks = [
            partial(report_type, df, boundaries, scope.options)
            for report_type, df in zip(report_types, candidate_dfs)
        ]
        _, *self._parts = run_concurrently(
            spark, [boundaries.contact_lookup, *build_tasks]
        )

    def labels(self) -> DataFrame:
        """Return one row per label, with the ``objectid`` of its representative shape (a line, for roads)."""
        return union_all(report.labels() for report in self._parts)

    def labels_with_row_counts(self) -> DataFrame:
        """Return ``labels`` with each label's row count in ``report_rows``."""
        return union_all(report.labels_with_row_counts() for report in self._parts)

    def rows(self) -> DataFrame:
        """Return the rows of all reports. Only the road report can have multiple rows per label."""
        return union_all(report.rows() for report in self._parts)
