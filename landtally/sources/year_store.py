"""A partitioned, bucketed copy of the warehouse, optimised for yearly runs and usable as any job's warehouse.

Each tenure table is partitioned by the reporting year of its event time, so reading one year skips the others.
Tables joined on label share the same bucketing, so their joins need no shuffle. Each bucket is read by a single task,
so labels that are hot (skewed) in either table are stored separately, in unbucketed files that tasks read in parallel::

    _editions/000001.json
    e000001-3f2a9c1e/road_lines/ordinary/report_year=2025/part-*_00007.c000.parquet
    e000001-3f2a9c1e/road_lines/hot/report_year=2025/part-*.parquet
    e000001-3f2a9c1e/landscape_units/part-*.parquet

Past years rarely change, so a new version shuffles and writes only the changed partitions and inherits the rest from
the previous version. A single manifest commits all tables at once, so joined tables always agree on buckets and hot
labels. Spark only gets bucketing metadata from its catalog, so each table is registered there as an external table
on first read.
"""

import hashlib
import math
import threading
import uuid
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from landtally.files import HadoopFolder
from landtally.functions import years
from landtally.functions.sql import quote
from landtally.limits import BUCKET_BYTES, HOT_KEY_ROWS
from landtally.operators.frames import (
    with_columns,
    named_columns,
    create_empty_df,
    union_all,
)
from landtally.operators.label_joins import (
    SHUFFLE_JOINS,
    BucketedLabelJoins,
    ShuffleLabelJoins,
)
from landtally.operators.skew import lookup_join
from landtally.session import run_concurrently
from landtally.sources.schemas import (
    RECREATION_LINES,
    RECREATION_POLY,
    TENURE_TABLES,
    TIME,
    SourceError,
    Table,
)
from landtally.sources.tenures import EVENT_TIME_COLUMNS, JOINED_TABLES, with_label
from landtally.workspace import prepare_lookup_with_count

_TABLE_GROUPS = (*JOINED_TABLES, (RECREATION_POLY,), (RECREATION_LINES,))

# Small tables get one bucket per core, unless the buckets would be smaller than this.
_MIN_BUCKET_BYTES = 1024 * 1024

# Changing the bucket count rewrites every year, so keep it until it is off target by more than this factor.
_BUCKET_TOLERANCE_FACTOR = 2

_ORDINARY, _HOT = "ordinary", "hot"
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

_TABLE_REGISTRATION_LOCK = threading.Lock()


class YearPartition(NamedTuple):
    """Metadata for one year partition of a table.

    ``share`` is the label subset (ordinary or hot), ``year`` is None for undated rows, and ``edition`` is the version
    that wrote the partition.
    """

    share: str
    year: int | None
    rows: int
    checksum: int
    edition: str

    @property
    def content(self) -> tuple:
        return self.share, self.year, self.rows, self.checksum


class LabelSubset(NamedTuple):
    """A subset of labels, with its reader (``rows``) and join strategy (``joins``).

    ``rows(table)`` returns all rows of the table for these labels, with ``map_label``. ``rows(table, years)`` may
    prune rows whose event time is outside those reporting years, which include all of 31 August.
    """

    rows: Callable[..., DataFrame]
    joins: ShuffleLabelJoins


def _stored_ddl(table: Table) -> str:
    return Table(
        table.name,
        table.columns
        | {"map_label": "string", "period": "string", "report_year": "int"},
    ).ddl


def _catalog_name(path: str) -> str:
    return f"landtally_{hashlib.sha256(path.encode()).hexdigest()[:32]}"


def _add_partition_columns(df: DataFrame, table: Table) -> DataFrame:
    """Add ``map_label``, ``report_year`` and ``period``: 'undated', 'gap' for the rest of 31 August, or 'year'."""
    event_time = EVENT_TIME_COLUMNS.get(table.name, f"CAST(NULL AS {TIME})")
    return with_columns(
        with_label(df, table),
        period=f"CASE WHEN {event_time} IS NULL THEN 'undated' WHEN {years.in_reporting_year_gap(event_time)} THEN 'gap' ELSE 'year' END",
        report_year=years.report_year(event_time, include_last_day=True),
    )


def _filter_years(
    df: DataFrame, report_years: Sequence[int | None] | None
) -> DataFrame:
    if report_years is None:
        return df
    in_years = col("report_year").isin(
        [year for year in report_years if year is not None]
    )
    return df.where(
        in_years | isnull("report_year") if None in report_years else in_years
    )


def _year_partition_folder(part: YearPartition) -> str:
    return f"report_year={_NULL_PARTITION_VALUE if part.year is None else part.year}"


class StoreVersion:
    """One version of the store's tables. Tenure tables also have ``map_label``, ``period`` and ``report_year``."""

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        name: str,
        layouts: dict[str, dict[str, Any]],
    ):
        self.name = name
        self._spark = spark
        self._store = store
        self._layouts = layouts

    def path(self, table: Table) -> str:
        return f"{self._store}/{self.name}/{table.name}"

    def paths(self, table: Table) -> list[str]:
        """Return the table's own folder and the partition folders inherited from earlier versions."""
        inherited_parts = [
            part for part in self.parts(table) if part.edition != self.name
        ]
        return [
            self.path(table),
            *(self._part_path(table, part) for part in inherited_parts),
        ]

    def parts(self, table: Table) -> list[YearPartition]:
        return [
            YearPartition(**part)
            for part in self._layouts.get(table.name, {}).get("parts", ())
        ]

    def buckets(self, table: Table) -> int:
        return self._layouts[table.name]["buckets"]

    def _share_path(self, table: Table, subset: str, version: str) -> str:
        return f"{self._store}/{version}/{table.name}/{subset}"

    def _part_path(self, table: Table, part: YearPartition) -> str:
        return f"{self._share_path(table, part.share, part.edition)}/{_year_partition_folder(part)}"

    def _homes(self, table: Table, subset: str) -> dict[str, list[YearPartition]]:
        """Group a subset's partitions by base path. Raise if one is missing, since Spark would read it as empty."""
        parts_by_base_path = {}
        for part in self.parts(table):
            if part.share == subset:
                parts_by_base_path.setdefault(
                    self._share_path(table, subset, part.edition), []
                ).append(part)
        for base_path, parts in parts_by_base_path.items():
            if missing := set(map(_year_partition_folder, parts)).difference(
                HadoopFolder(self._spark, base_path).names()
            ):
                raise SourceError(f"the year store has lost {base_path}/{min(missing)}")
        return parts_by_base_path

    def _ordinary(
        self, table: Table, report_years: Sequence[int] | None = None
    ) -> DataFrame:
        path = self._share_path(table, _ORDINARY, self.name)
        inherited_partition_specs = "".join(
            f" PARTITION (report_year = {'NULL' if part.year is None else part.year})"
            f" LOCATION {quote(self._part_path(table, part))}"
            for base_path, parts in self._homes(table, _ORDINARY).items()
            for part in parts
            if base_path != path
        )
        name = _catalog_name(path)
        with _TABLE_REGISTRATION_LOCK:
            if not self._spark.catalog.tableExists(name):
                self._spark.sql(
                    f"""CREATE TABLE {name} ({_stored_ddl(table)}) USING parquet PARTITIONED BY (report_year)
                    CLUSTERED BY (map_label) SORTED BY (map_label) INTO {self.buckets(table)} BUCKETS
                    LOCATION {quote(path)}"""
                )
                self._spark.catalog.recoverPartitions(name)
            if inherited_partition_specs:
                self._spark.sql(
                    f"ALTER TABLE {name} ADD IF NOT EXISTS{inherited_partition_specs}"
                )
        return _filter_years(self._spark.table(name), report_years)

    def _hot(
        self, table: Table, report_years: Sequence[int] | None = None
    ) -> DataFrame:
        def read_partitions(base_path: str, parts: list[YearPartition]) -> DataFrame:
            reader = self._spark.read.schema(_stored_ddl(table)).option(
                "basePath", base_path
            )
            return reader.parquet(*(self._part_path(table, part) for part in parts))

        dfs = [
            read_partitions(base_path, parts)
            for base_path, parts in self._homes(table, _HOT).items()
        ]
        return _filter_years(
            union_all(dfs or [create_empty_df(self._spark, _stored_ddl(table))]),
            report_years,
        )

    def shares(self, table: Table) -> list[LabelSubset]:
        """Return the label subsets of a table and its joined tables: ordinary, then hot if there are hot labels."""
        ordinary = LabelSubset(self._ordinary, BucketedLabelJoins(self.buckets(table)))
        return (
            [ordinary, LabelSubset(self._hot, SHUFFLE_JOINS)]
            if self._layouts[table.name]["hot_labels"]
            else [ordinary]
        )


class YearStore:
    """Manages the store versions in a folder. The latest is current; retention policies must preserve its ``paths``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = HadoopFolder(spark, folder)
        self._notes = HadoopFolder(spark, f"{self._folder.path}/_editions")

    def _noted(self) -> list[str]:
        return [name for name in self._notes.names() if name.endswith(".json")]

    def latest(self) -> StoreVersion | None:
        """Return the latest version, or None if the folder contains no store."""
        if not (manifest_names := self._noted()):
            return None
        manifest = self._notes.read_note(manifest_names[-1])
        return StoreVersion(
            self._spark,
            self._folder.absolute_path(),
            manifest["folder"],
            manifest["layouts"],
        )

    def _bucket_count(self, size: int, current: int | None) -> int:
        min_buckets = min(
            self._spark.sparkContext.defaultParallelism,
            math.ceil(size / _MIN_BUCKET_BYTES),
        )
        target = max(math.ceil(size / BUCKET_BYTES.of(self._spark)), min_buckets, 1)
        target = min(
            target, int(self._spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        )
        return (
            current
            if current
            and current / _BUCKET_TOLERANCE_FACTOR
            <= target
            <= current * _BUCKET_TOLERANCE_FACTOR
            else target
        )

    def _write_family(
        self,
        table_group: Sequence[Table],
        tables: dict[str, DataFrame],
        size: int,
        version: str,
        previous: StoreVersion | None,
    ) -> dict[str, Any]:
        """Write a group of tables that are joined on label, and return each table's layout."""
        num_buckets = self._bucket_count(
            size, previous.buckets(table_group[0]) if previous else None
        )
        # Null labels never match in a join, but they can still skew a bucket.
        keyed_dfs = {
            name: with_columns(df, label_key="coalesce(map_label, '')")
            for name, df in tables.items()
        }
        label_counts_df = (
            union_all(df.select("label_key") for df in keyed_dfs.values())
            .groupBy("label_key")
            .count()
        )
        hot_labels_df, num_hot_labels = prepare_lookup_with_count(
            label_counts_df.where(f"count > {HOT_KEY_ROWS.of(self._spark)}").drop(
                "count"
            )
        )

        def write_subset(table: Table, subset: str) -> list[YearPartition]:
            """Write changed partitions. If a label moves between hot and ordinary, its years are rewritten in both."""
            df = tables[table.name]
            path = f"{self._folder.absolute_path()}/{version}/{table.name}/{subset}"
            if num_hot_labels:
                join_type = "left_semi" if subset == _HOT else "left_anti"
                df = lookup_join(
                    keyed_dfs[table.name], hot_labels_df, ["label_key"], join_type
                ).drop("label_key")
            can_inherit = previous and (
                subset == _HOT or previous.buckets(table) == num_buckets
            )
            reusable_parts = (
                {part.content: part for part in previous.parts(table)}
                if can_inherit
                else {}
            )
            year_stats = (
                df.groupBy("report_year")
                .agg(*named_columns(rows="count(*)", checksum=table.checksum))
                .collect()
            )
            incoming_parts = (
                YearPartition(subset, year, count, int(checksum), version)
                for year, count, checksum in year_stats
            )
            parts = [reusable_parts.get(part.content, part) for part in incoming_parts]

            df = _filter_years(
                df, [part.year for part in parts if part.edition == version]
            )
            if subset == _HOT:
                df.hint("rebalance", "report_year").write.partitionBy(
                    "report_year"
                ).parquet(path)
            else:
                writer = (
                    df.repartition(num_buckets, "map_label")
                    .write.format("parquet")
                    .partitionBy("report_year")
                )
                writer.bucketBy(num_buckets, "map_label").sortBy(
                    "map_label"
                ).saveAsTable(_catalog_name(path), path=path)
            return parts

        def write_table(table: Table) -> dict[str, Any]:
            subsets = [_ORDINARY, _HOT] if num_hot_labels else [_ORDINARY]
            results = run_concurrently(
                self._spark,
                [partial(write_subset, table, subset) for subset in subsets],
            )
            parts = [
                part._asdict() for subset_parts in results for part in subset_parts
            ]
            return {
                "buckets": num_buckets,
                "hot_labels": num_hot_labels,
                "parts": parts,
            }

        return dict(
            zip(
                tables,
                run_concurrently(
                    self._spark, [partial(write_table, table) for table in table_group]
                ),
            )
        )

    def write(
        self,
        tables: Sequence[Table],
        read_table: Callable[[Table], DataFrame],
        size: Callable[[Table], int],
        pre_commit_check: Callable[[], None] = lambda: None,
    ) -> None:
        """Write a new version of ``tables``, which must include all tenure tables. Other tables are copied unchanged.

        Each tenure table is read more than once. ``pre_commit_check`` runs after the data is written; if it raises,
        the version is not committed.
        """
        version_number = len(self._noted()) + 1
        previous = self.latest()
        version = f"e{version_number:06d}-{uuid.uuid4().hex[:8]}"

        def write_group(table_group: Sequence[Table]) -> dict[str, Any]:
            dfs = {
                table.name: _add_partition_columns(read_table(table), table)
                for table in table_group
            }
            return self._write_family(
                table_group, dfs, sum(map(size, table_group)), version, previous
            )

        def copy_table(table: Table) -> dict[str, Any]:
            read_table(table).write.parquet(
                f"{self._folder.absolute_path()}/{version}/{table.name}"
            )
            return {}

        tasks = [partial(write_group, table_group) for table_group in _TABLE_GROUPS]
        tasks += [
            partial(copy_table, table) for table in tables if table not in TENURE_TABLES
        ]
        layouts = {
            name: layout
            for result in run_concurrently(self._spark, tasks)
            for name, layout in result.items()
        }
        pre_commit_check()
        self._notes.write_note(
            f"{version_number:06d}.json", {"folder": version, "layouts": layouts}
        )
