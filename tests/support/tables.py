"""Helpers for reading and writing a warehouse folder as plain Python rows."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from landtally.sources.schemas import TABLES, TRACED_OUTLINES
from tests.support import exact

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
FEATURE_TABLES = {
    "forest_auth": "harvest_auth",
    "forest_road": "road_sections",
    "spec_use": "special_use_poly",
    "recr_poly": "recreation_poly",
    "recr_line": "recreation_lines",
}
POLYGONS = ("forest_auth", "spec_use", "recr_poly")
LINES = ("forest_road", "recr_line")
LAYERS = ("consultation_areas", "landscape_units", "harvest_areas", "nation_areas")
SCHEMAS = {table.name: table for table in (*TABLES, TRACED_OUTLINES)}


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        [
            (column, ARROW_TYPES[data_type])
            for column, data_type in SCHEMAS[name].columns.items()
        ]
    )
    return pa.Table.from_pylist(rows, schema)


def write_warehouse(folder: Path, rows: Mapping[str, list[dict]]) -> str:
    """Write every table as Parquet. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_in_duckdb(query: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run a query against a warehouse folder and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def file_states(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file under a folder, keyed by path."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def group_by(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


class SpatialIndex:
    """Bounding-box index of rows with a parseable geometry. Shapes within ``tolerance`` count as intersecting."""

    def __init__(self, rows: Iterable[SimpleNamespace], tolerance: float = 0.0):
        self.rows = [row for row in rows if row.geom]
        self._tolerance = tolerance
        self._boxes = np.array([row.geom.box for row in self.rows]).reshape(-1, 4)

    def box_gaps(self, shape: exact.Shape) -> np.ndarray:
        axis_gaps = np.maximum(
            self._boxes[:, :2] - shape.box[2:], shape.box[:2] - self._boxes[:, 2:]
        )
        return np.hypot(*np.maximum(axis_gaps, 0).T)

    def around(
        self, shape: exact.Shape | None, reach: float = 0.0
    ) -> list[SimpleNamespace]:
        return (
            [self.rows[i] for i in np.flatnonzero(self.box_gaps(shape) <= reach + 1e-6)]
            if shape
            else []
        )

    def meeting(self, shape: exact.Shape | None) -> list[SimpleNamespace]:
        return [
            row
            for row in self.around(shape, self._tolerance)
            if exact.within_distance(shape, row.geom, self._tolerance)
        ]

    def overlapping(
        self, shape: exact.Shape | None
    ) -> list[tuple[SimpleNamespace, float]]:
        return [
            (row, overlap)
            for row in self.around(shape)
            if (overlap := exact.overlap(shape, row.geom)) > 0
        ]


class Tables:
    """Cached table rows from a warehouse folder. Spatial rows also get ``geom``, ``dataset`` and ``district``."""

    def __init__(self, folder: str, tolerance: float = 0.0):
        self.folder, self.tolerance = folder, tolerance

    @cache
    def __getitem__(self, name: str) -> list[SimpleNamespace]:
        rows = [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]
        dataset = {table: dataset for dataset, table in FEATURE_TABLES.items()}.get(
            name
        )
        for row in rows if SCHEMAS[name].kind else ():
            row.geom, row.dataset = exact.read(row.shape, SCHEMAS[name].kind), dataset
            row.district = next(
                (
                    value
                    for column, value in vars(row).items()
                    if column.endswith("district_code")
                ),
                None,
            )
        return sorted(rows, key=lambda row: getattr(row, "objectid", 0))

    def features(
        self, *datasets: str, active: bool = False, readable: bool = False
    ) -> list[SimpleNamespace]:
        rows = [
            row
            for dataset in datasets or FEATURE_TABLES
            for row in self[FEATURE_TABLES[dataset]]
        ]
        return [
            row
            for row in rows
            if (row.geom or not readable)
            and (row.life_cycle_status_code == "ACTIVE" or not active)
        ]

    @cache
    def layer(self, name: str) -> SpatialIndex:
        return SpatialIndex(self[name], self.tolerance)

    @cache
    def important_areas(self, statuses: tuple[str, ...] = ("ACTIVE",)) -> SpatialIndex:
        areas = [
            row
            for row in self["harvest_areas"]
            if row.area_type == "Important Harvest Area"
        ]
        return SpatialIndex(
            [row for row in areas if row.status in statuses], self.tolerance
        )
