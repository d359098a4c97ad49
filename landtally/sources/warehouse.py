"""Read access to the warehouse tables used by every job."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession

from landtally.files import HadoopFolder
from landtally.functions.sql import Sql
from landtally.functions.wkt import POLYGON
from landtally.operators.frames import union_all
from landtally.operators.label_joins import SHUFFLE_JOINS
from landtally.operators.shapes import readable
from landtally.session import run_concurrently
from landtally.sinks.tables import VersionedTable
from landtally.sources.datasets import DATASETS, Dataset
from landtally.sources.layers import load_layer
from landtally.sources.listing import validate_parquet_footers, file_states
from landtally.sources.schemas import (
    BOUNDARY_LAYERS,
    NATION_AREAS,
    TABLES,
    TENURE_TABLES,
    ZONE_NAME_COLUMNS,
    SourceError,
    Table,
)
from landtally.sources.tenures import with_label
from landtally.sources.year_store import LabelSubset, YearStore

# Below this input size per core, a scan has too few splits to parse geometries on all cores.
_SMALL_INPUT_BYTES_PER_CORE = 4 * 1024 * 1024


class Warehouse:
    """A folder with one ``<table>.parquet`` file or folder per table, read with declared schemas.

    A table may also be a ``VersionedTable`` (as database extracts are), and the whole folder may be a ``YearStore``.
    Reading raises ``SourceError`` if the table is missing or any of its files lacks a declared column.

    ``layer_paths`` maps table names to layer files that override boundary layers. ``table_paths`` maps table names to
    alternative paths relative to the folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layer_paths: Mapping[str, str] | None = None,
        table_paths: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.layer_paths = dict(layer_paths or {})
        self._table_paths = dict(table_paths or {})
        self._edition = YearStore(spark, self.folder).latest()
        self._checked: set[str] = set()

    def with_nation_layer(self, path: str | None) -> "Warehouse":
        """Return a warehouse that reads nation areas from the layer file at ``path``, or ``self`` if none is given."""
        layer_paths = {**self.layer_paths, NATION_AREAS.name: path}
        return (
            Warehouse(self.spark, self.folder, layer_paths, self._table_paths)
            if path
            else self
        )

    def path(self, table: Table) -> str:
        if table.name in self.layer_paths:
            return self.layer_paths[table.name]
        if self._edition:
            return self._edition.path(table)
        return f"{self.folder}/{self._table_paths.get(table.name, f'{table.name}.parquet')}"

    def _paths(self, table: Table) -> list[str]:
        return (
            self._edition.paths(table)
            if self._edition and table in TENURE_TABLES
            else [self.path(table)]
        )

    def size(self, table: Table) -> int:
        return sum(HadoopFolder(self.spark, path).size() for path in self._paths(table))

    def _current_paths(self, table: Table) -> list[str]:
        return VersionedTable(self.spark, self.path(table)).folders() or self._paths(
            table
        )

    def table(self, table: Table, years: Sequence[int] | None = None) -> DataFrame:
        """Read a table. For a year store, ``years`` prunes the scan to those reporting years."""
        if table.name in self.layer_paths:
            return load_layer(self.spark, self.path(table), table)
        if self._edition and table in TENURE_TABLES:
            return self.by_label(
                table, lambda subset: subset.rows(table, years).select(*table.columns)
            )
        paths = self._current_paths(table)
        try:
            df = self.spark.read.schema(table.ddl).parquet(*paths)
        except AnalysisException as error:
            raise SourceError(
                f"cannot read {table.name} at {self.path(table)}: {error.getMessage()}"
            ) from None
        if not self._checked.issuperset(paths):
            validate_parquet_footers(df, table, paths)
            self._checked.update(paths)
        return df

    def by_label(
        self, table: Table, transform: Callable[[LabelSubset], DataFrame]
    ) -> DataFrame:
        """Apply a ``transform`` that processes each label of ``table`` and its joined table independently.

        For a year store, it runs once for the ordinary labels, which need no shuffle, and once for the hot labels.
        """
        if self._edition:
            return union_all(map(transform, self._edition.shares(table)))
        return transform(
            LabelSubset(
                lambda source_table, years=None: with_label(
                    self.table(source_table), source_table
                ),
                SHUFFLE_JOINS,
            )
        )

    def present_tables(self, tables: Sequence[Table] = TABLES) -> list[Table]:
        return [
            table
            for table in tables
            if HadoopFolder(self.spark, self.path(table)).exists()
        ]

    def file_states(self) -> dict[str, str]:
        """Return a fingerprint of each table's files, keyed by table name."""
        return file_states(
            self.spark,
            {table.name: self._current_paths(table) for table in self.present_tables()},
        )

    def require_unchanged(
        self, expected_states: Mapping[str, str], error_context: str
    ) -> None:
        """Raise ``SourceError`` if the current ``file_states`` differ from ``expected_states``."""
        current_states = self.file_states()
        if changed_tables := [
            table.name
            for table in TABLES
            if current_states.get(table.name) != expected_states.get(table.name)
        ]:
            raise SourceError(
                f"the files of {', '.join(changed_tables)} changed {error_context}"
            )

    def verify(self, tables: Sequence[Table] = TABLES) -> None:
        """Raise ``SourceError`` if a table lacks a declared column or contains a null ``map_label``."""
        run_concurrently(self.spark, [partial(self.table, table) for table in tables])
        null_label_dfs = [
            self.table(table)
            .where("map_label IS NULL")
            .selectExpr(f"'{table.name}' AS source_table", "objectid")
            for table in tables
            if "map_label" in table.columns
        ]
        invalid_row = (
            union_all(null_label_dfs).orderBy("source_table", "objectid").first()
            if null_label_dfs
            else None
        )
        if invalid_row:
            raise SourceError(
                f"{invalid_row.source_table} has a null map_label, first at objectid {invalid_row.objectid}"
            )

    def spread(self, df: DataFrame, tables: Iterable[Table]) -> DataFrame:
        """Repartition ``df`` across all cores if its source ``tables`` are small; large inputs are not shuffled."""
        num_cores = self.spark.sparkContext.defaultParallelism
        input_bytes = sum(map(self.size, tables))
        return (
            df.repartition(num_cores, "objectid")
            if input_bytes < num_cores * _SMALL_INPUT_BYTES_PER_CORE
            else df
        )

    def shape_texts(self, tables: Sequence[Table]) -> DataFrame:
        """Return ``source_table``, ``objectid`` and the unparsed geometry of every row in the given spatial tables."""
        spatial_tables = [table for table in tables if table.kind]
        df = union_all(
            self.table(table).selectExpr(
                f"'{table.name}' AS source_table",
                "objectid",
                "shape",
                f"'{table.kind}' AS shape_kind",
            )
            for table in spatial_tables
        )
        return self.spread(df, spatial_tables)

    def feature_texts(
        self,
        datasets: Sequence[Dataset] = DATASETS,
        where: Sql = "true",
        columns: Sequence[Sql] = (),
    ) -> DataFrame:
        """Union the feature tables as ``dataset``, ``objectid``, ``map_label``, ``columns`` and the unparsed geometry.

        Each table's district column is renamed to ``district_code``, which ``where`` and ``columns`` can reference.
        """
        df = union_all(
            self.table(dataset.table)
            .withColumnRenamed(dataset.district, "district_code")
            .where(where)
            .selectExpr(
                f"'{dataset.name}' AS dataset",
                "objectid",
                "map_label",
                *columns,
                "shape",
                f"'{dataset.table.kind}' AS shape_kind",
            )
            for dataset in datasets
        )
        return self.spread(df, (dataset.table for dataset in datasets))

    def features(
        self,
        datasets: Sequence[Dataset] = DATASETS,
        where: Sql = "true",
        columns: Sequence[Sql] = (),
    ) -> DataFrame:
        """Like ``feature_texts``, but parse the geometry into ``geom`` and drop rows that fail to parse."""
        return readable(self.feature_texts(datasets, where, columns))

    def layered_zones(self, *layers: tuple[Table, Sql | Column]) -> DataFrame:
        """Return the parseable zones for (boundary layer, filter) pairs, as ``layer`` plus the ``zones`` columns."""
        df = union_all(
            self.table(layer)
            .where(where)
            .selectExpr(
                f"'{layer.name}' AS layer",
                "objectid AS zone_id",
                f"{ZONE_NAME_COLUMNS[layer.name]} AS zone_name",
                "shape",
            )
            for layer, where in layers
        )
        return readable(df, POLYGON)

    def zones(self, layer: Table, where: Sql | Column = "true") -> DataFrame:
        """Return the parseable zones of one boundary layer as ``zone_id``, ``zone_name`` and ``geom``."""
        return self.layered_zones((layer, where)).drop("layer")

    def all_zones(self) -> DataFrame:
        """Return the parseable zones of all boundary layers."""
        return self.layered_zones(*((layer, "true") for layer in BOUNDARY_LAYERS))
