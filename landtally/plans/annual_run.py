"""The annual run: write all five report tables and their map features for one year and organisation.

Progress is recorded in the output folder, so restarting an interrupted run resumes it::

    tables/<dataset>_<year>      the report table
    maps/<dataset>_<year>        its GeoJSON Features
    rejects/shapes_<year>        source shapes that could not be parsed
    _run_<year>/                 metadata for the sources, each attempt and each completed dataset
    _run_<year>/labels           computed reports (except roads), cached for the next attempt

All datasets in a run are built from the same warehouse state. Given a snapshots folder, a run pins its sources there
and can be resumed or replayed regardless of later changes to them. Otherwise it only records the state of the source
files, and refuses to resume if they have changed.
"""

import logging
import threading
from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from landtally.files import HadoopFolder
from landtally.operators.frames import create_literal_df, named_columns, union_all
from landtally.operators.shapes import unreadable
from landtally.reports.builder import Reports
from landtally.reports.outputs import YearOutputs, counted_labels
from landtally.reports.scope import (
    DEFAULT_ORGANISATION,
    DEFAULT_YEAR,
    DEFAULT_REPORT_OPTIONS,
    ReportOptions,
    Scope,
)
from landtally.session import run_concurrently
from landtally.sinks.tables import VersionedTable
from landtally.sources.datasets import DATASETS, ROADS, Dataset
from landtally.sources.schemas import TABLES
from landtally.sources.snapshots import Snapshot, SnapshotStore
from landtally.sources.warehouse import Warehouse
from landtally.workspace import checkpoint, new_scratch_path

log = logging.getLogger(__name__)

_SOURCES_FILE = "sources.json"


class _DatasetReport(NamedTuple):
    """A dataset's label count and its ``labels`` and ``rows`` DataFrames, which may also contain other datasets."""

    label_count: int
    labels: DataFrame
    rows: DataFrame


class RunAttempt:
    """A single attempt to process a run's pending datasets. Reports are computed lazily."""

    def __init__(
        self,
        number: int,
        pending: Sequence[Dataset],
        build_reports: Callable[[Sequence[Dataset]], Reports],
        outputs: YearOutputs,
        metadata_folder: HadoopFolder,
    ):
        self._number = number
        self._pending = pending
        self._build = build_reports
        self._outputs = outputs
        self._notes = metadata_folder
        self._kept_labels = VersionedTable(
            outputs.spark, f"{metadata_folder.path}/labels"
        )
        self._reported: dict[str, _DatasetReport] = {}
        self._working_out = threading.Lock()

    def _build_reports(self, datasets: Sequence[Dataset]) -> None:
        """Build reports and cache their labels. The road report is not cached because it has more rows than labels."""
        reports = self._build(datasets)
        labels_df, label_counts = counted_labels(reports)
        if cacheable_counts := {
            dataset.name: label_counts[dataset.name]
            for dataset in datasets
            if dataset != ROADS
        }:
            self._kept_labels.write(
                labels_df.where(col("dataset").isin(*cacheable_counts)),
                partition_by=["dataset"],
                **cacheable_counts,
            )
        for dataset in datasets:
            rows_df = reports.rows() if dataset == ROADS else labels_df
            self._reported[dataset.name] = _DatasetReport(
                label_counts[dataset.name], labels_df, rows_df
            )

    def _take_up_kept_labels(self, datasets: Sequence[Dataset]) -> None:
        label_counts = self._kept_labels.remarks()
        if cached_names := [
            dataset.name for dataset in datasets if dataset.name in label_counts
        ]:
            labels_df = checkpoint(
                self._kept_labels.read().where(col("dataset").isin(cached_names))
            )
            self._reported |= {
                name: _DatasetReport(label_counts[name], labels_df, labels_df)
                for name in cached_names
            }

    def _lacking(self, datasets: Sequence[Dataset]) -> list[Dataset]:
        return [dataset for dataset in datasets if dataset.name not in self._reported]

    def work_out(self, datasets: Sequence[Dataset]) -> None:
        """Load the reports cached by an earlier attempt, and build the rest using one shared boundary index."""
        with self._working_out:
            if missing := self._lacking(datasets):
                self._take_up_kept_labels(missing)
            if missing := self._lacking(datasets):
                self._build_reports(missing)

    def _report(self, dataset: Dataset) -> _DatasetReport:
        """Return a dataset's report, computing it if needed. Roads get their own pass; all other datasets share one."""
        self.work_out(
            [other for other in self._pending if (other == ROADS) == (dataset == ROADS)]
        )
        return self._reported[dataset.name]

    def write_table(self, dataset: Dataset) -> None:
        """Write a dataset's report table, unless it is empty or an earlier attempt already wrote it."""
        if dataset in self._pending and not self._outputs.table(dataset).has_files():
            if (report := self._report(dataset)).label_count:
                self._outputs.write_table(dataset, report.rows)

    def write_map(self, dataset: Dataset) -> None:
        """Write a dataset's map features, unless it is empty or an earlier attempt already wrote them."""
        if dataset in self._pending and not self._outputs.map(dataset).has_files():
            if (report := self._report(dataset)).label_count:
                self._outputs.write_map(dataset, report.labels)

    def finish(self, dataset: Dataset) -> None:
        """Write a dataset's missing outputs, then mark it as completed."""
        if dataset in self._pending and not self._report(dataset).label_count:
            log.warning(
                "%s has nothing to report; no table or map features are written",
                dataset.name,
            )
        run_concurrently(
            self._outputs.spark,
            [partial(self.write_table, dataset), partial(self.write_map, dataset)],
        )
        self._notes.write_note(f"{dataset.name}.json", {"finished_in": self._number})


class AnnualRun:
    """A resumable run that writes to one output folder. ``snapshots`` is the folder where it pins its sources."""

    def __init__(
        self,
        warehouse: Warehouse,
        output: str,
        year: int = DEFAULT_YEAR,
        organisation: str = DEFAULT_ORGANISATION,
        options: ReportOptions = DEFAULT_REPORT_OPTIONS,
        snapshots: str | None = None,
    ):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._snapshots = snapshots
        self._year = year
        self._scope = Scope((year,), organisation, options)
        self._parameters = {"organisation": organisation, **asdict(options)}
        self._replayed: Snapshot | None = None
        self.outputs = YearOutputs(warehouse, output, year)
        self.rejects = VersionedTable(
            self._spark, f"{self.outputs.folder}/rejects/shapes_{year}"
        )
        self._notes = HadoopFolder(self._spark, f"{self.outputs.folder}/_run_{year}")

    @classmethod
    def replaying(cls, snapshot: Snapshot, output: str) -> Self:
        """Create a replay of the run that pinned ``snapshot``, with the same parameters and another output folder."""
        year, organisation, options = (
            snapshot.remarks[key] for key in ("year", "organisation", "options")
        )
        run = cls(
            snapshot.warehouse, output, year, organisation, ReportOptions(**options)
        )
        if run._notes.has(_SOURCES_FILE) and run.snapshot_name() != snapshot.name:
            raise ValueError(f"{output} holds this year's run from other sources")
        run._replayed = snapshot
        return run

    def snapshot_name(self) -> str | None:
        """Return the name of the snapshot recorded as this run's source, if any."""
        return (
            self._notes.read_note(_SOURCES_FILE).get("snapshot")
            if self._notes.has(_SOURCES_FILE)
            else None
        )

    def _first_sources(self) -> Warehouse:
        """Validate the sources, snapshot them if requested, and record them in the run metadata."""
        self._warehouse.verify()
        snapshot = self._replayed
        if self._snapshots:
            metadata = {
                "organisation": self._scope.organisation,
                "options": asdict(self._scope.options),
            }
            snapshot = SnapshotStore(self._spark, self._snapshots).pin(
                self._warehouse, year=self._year, **metadata
            )
            log.info("the sources are pinned as snapshot %s", snapshot.name)
        if snapshot is None:
            self._notes.write_note(
                _SOURCES_FILE, {"files": self._warehouse.file_states()}
            )
            return self._warehouse
        self._notes.write_note(
            _SOURCES_FILE, {"snapshots": snapshot.folder, "snapshot": snapshot.name}
        )
        return snapshot.warehouse

    def _recorded_sources(self) -> Warehouse:
        """Return the sources that the first attempt read, or raise ``SourceError`` if they are no longer available."""
        metadata = self._notes.read_note(_SOURCES_FILE)
        if "snapshot" not in metadata:
            self._warehouse.require_unchanged(
                metadata["files"], "since the run began; start it again in a new folder"
            )
            return self._warehouse
        snapshot_store = SnapshotStore(
            self._spark, self._snapshots or metadata["snapshots"]
        )
        return (self._replayed or snapshot_store.open(metadata["snapshot"])).warehouse

    def pending(self) -> Sequence[Dataset]:
        """Return the datasets that no attempt has completed."""
        metadata_files = self._notes.names()
        initial_params = (
            self._notes.read_note("attempt-1.json")
            if "attempt-1.json" in metadata_files
            else self._parameters
        )
        if asdict(DEFAULT_REPORT_OPTIONS) | initial_params != self._parameters:
            raise ValueError(
                f"{self.outputs.folder} holds this year's run with other parameters"
            )
        return [
            dataset
            for dataset in DATASETS
            if f"{dataset.name}.json" not in metadata_files
        ]

    def _set_unreadable_shapes_aside(self, sources: Warehouse) -> None:
        if not self.rejects.has_files():
            self.rejects.write(unreadable(sources.shape_texts(TABLES)))

    def begin_attempt(self) -> RunAttempt:
        """Validate the sources, quarantine unparseable shapes and return a new attempt for the pending datasets."""
        datasets = self.pending()
        sources = (
            self._recorded_sources()
            if self._notes.has(_SOURCES_FILE)
            else self._first_sources()
        )
        attempt_number = 1 + sum(
            name.startswith("attempt-") for name in self._notes.names()
        )
        self._notes.write_note(f"attempt-{attempt_number}.json", self._parameters)
        self._set_unreadable_shapes_aside(sources)
        outputs = YearOutputs(sources, self.outputs.folder, self._year)
        return RunAttempt(
            attempt_number,
            datasets,
            partial(Reports, sources, self._scope),
            outputs,
            self._notes,
        )

    def complete(self) -> None:
        """Process all pending datasets. This is a no-op if the run is already complete."""
        if datasets := self.pending():
            attempt = self.begin_attempt()
            attempt.work_out(datasets)
            run_concurrently(
                self._spark, [partial(attempt.finish, dataset) for dataset in datasets]
            )

    def _finished_in(self, dataset: Dataset) -> int | None:
        marker_file = f"{dataset.name}.json"
        return (
            self._notes.read_note(marker_file)["finished_in"]
            if marker_file in self._notes.names()
            else None
        )

    def summary(self) -> DataFrame:
        """Return one row per dataset, with counts computed from the output folder."""
        table_metrics = {
            "report_rows": "1L",
            "new_rows": "bigint(new_amend = 'New')",
            "iha_rows": "bigint(is_iha = 'YES')",
        }
        map_metrics = {"map_features": "1L"}
        zero_metrics = dict.fromkeys([*table_metrics, *map_metrics], "0L")
        status_rows, metric_dfs = [], []
        for dataset in DATASETS:
            name_literal = f"'{dataset.name}'"
            status_rows.append(
                {
                    "dataset": name_literal,
                    **zero_metrics,
                    "finished_in": f"int({self._finished_in(dataset) or 'NULL'})",
                }
            )
            for sink, metrics in (
                (self.outputs.table(dataset), table_metrics),
                (self.outputs.map(dataset), map_metrics),
            ):
                if sink.has_files():
                    metric_dfs.append(
                        sink.read().select(
                            *named_columns(dataset=name_literal, **metrics)
                        )
                    )
        aggregates = named_columns(
            **{name: f"sum({name})" for name in zero_metrics},
            written="sum(report_rows) > 0",
            finished_in="max(finished_in)",
        )
        return (
            union_all([create_literal_df(self._spark, status_rows), *metric_dfs])
            .groupBy("dataset")
            .agg(*aggregates)
        )


def annual_report_run(
    spark: SparkSession,
    folder: str,
    *,
    year: int = DEFAULT_YEAR,
    organisation: str = DEFAULT_ORGANISATION,
    nation_layer: str | None = None,
    options: ReportOptions = DEFAULT_REPORT_OPTIONS,
    output: str | None = None,
    snapshots: str | None = None,
) -> DataFrame:
    """Write the year's five report tables and their map features, and return the output counts.

    ``nation_layer`` is the path of a layer file that overrides the warehouse's nation areas. If
    ``output`` contains an interrupted run, that run is resumed. If a ``snapshots`` folder is given,
    the sources are pinned there first.
    """
    warehouse = Warehouse(spark, folder).with_nation_layer(nation_layer)
    run = AnnualRun(
        warehouse,
        output or new_scratch_path(spark, "annual-run"),
        year,
        organisation,
        options,
        snapshots,
    )
    run.complete()
    return run.summary().drop("finished_in")


def replay_run(
    spark: SparkSession, snapshots: str, name: str, output: str
) -> DataFrame:
    """Regenerate the tables and map features of the run that pinned a snapshot, and return the output counts.

    Raises ``SourceError`` if the snapshot is missing or has been modified.
    """
    run = AnnualRun.replaying(SnapshotStore(spark, snapshots).open(name), output)
    run.complete()
    return run.summary().drop("finished_in")
