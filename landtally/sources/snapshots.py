"""Named warehouse snapshots, used to resume or reproduce a run after the warehouse has changed.

Live tables may be overwritten, so each snapshot stores its own copy. A table whose files are unchanged since the
previous snapshot reuses that snapshot's copy::

    000002-9b1f04c7.json              manifest: each table's copy path, source file fingerprint and row checksum
    copies/harvest_auth-5d20c3aa/
"""

import uuid
from functools import partial
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Observation, SparkSession

from landtally.files import HadoopFolder
from landtally.functions.sql import Sql
from landtally.operators.frames import named_columns
from landtally.session import run_concurrently
from landtally.sources.schemas import TABLES, SourceError, Table
from landtally.sources.warehouse import Warehouse


class Snapshot(NamedTuple):
    """A snapshot, with its tables exposed as ``warehouse`` and caller-supplied metadata in ``remarks``."""

    folder: str
    name: str
    warehouse: Warehouse
    remarks: dict[str, Any]


def _table_checksum_expr(table: Table) -> Sql:
    """Build a string aggregate of the row count and checksum, independent of row order and file layout."""
    return f"concat_ws(':', count(*), {table.checksum})"


class SnapshotStore:
    """Manages the snapshots in a folder. They remain valid if the whole folder is moved."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._notes = HadoopFolder(spark, folder)
        self.folder = self._notes.absolute_path()

    def names(self) -> list[str]:
        """Return the snapshot names, oldest first."""
        return [
            name.removesuffix(".json")
            for name in self._notes.names()
            if name.endswith(".json")
        ]

    def _digest(self, table: Table, copy_path: str) -> str:
        df = Warehouse(
            self._spark, self.folder, table_paths={table.name: copy_path}
        ).table(table)
        return df.selectExpr(_table_checksum_expr(table)).first()[0]

    def _is_intact(self, table: Table, entry: dict[str, str]) -> bool:
        try:
            return self._digest(table, entry["copy"]) == entry["digest"]
        except (SourceError, PySparkException, Py4JJavaError) as error:
            if isinstance(error, SourceError) or "FAILED_READ_FILE" in str(error):
                return False
            raise

    def _snapshot(self, name: str, manifest: dict[str, Any]) -> Snapshot:
        copy_paths = {
            table_name: entry["copy"]
            for table_name, entry in manifest["tables"].items()
        }
        return Snapshot(
            self.folder,
            name,
            Warehouse(self._spark, self.folder, table_paths=copy_paths),
            manifest["remarks"],
        )

    def pin(self, live: Warehouse, **remarks: Any) -> Snapshot:
        """Snapshot all tables. If any changes during the copy, raise ``SourceError`` without committing the snapshot."""
        snapshot_names = self.names()
        fingerprints = live.file_states()
        previous_entries = (
            self._notes.read_note(f"{snapshot_names[-1]}.json")["tables"]
            if snapshot_names
            else {}
        )

        def snapshot_table(table: Table) -> dict[str, str]:
            entry = previous_entries.get(table.name)
            fingerprint = fingerprints.get(table.name)
            if (
                entry
                and entry["source"] == fingerprint
                and self._is_intact(table, entry)
            ):
                return entry
            copy_path = f"copies/{table.name}-{uuid.uuid4().hex[:8]}"
            observation = Observation()
            live.table(table).observe(
                observation, *named_columns(digest=_table_checksum_expr(table))
            ).write.parquet(f"{self.folder}/{copy_path}")
            return {
                "copy": copy_path,
                "source": fingerprint,
                "digest": observation.get["digest"],
            }

        entries = run_concurrently(
            self._spark, [partial(snapshot_table, table) for table in TABLES]
        )
        live.require_unchanged(fingerprints, "while a snapshot was being taken")
        name = f"{len(snapshot_names) + 1:06d}-{uuid.uuid4().hex[:8]}"
        manifest = {
            "remarks": remarks,
            "tables": {table.name: entry for table, entry in zip(TABLES, entries)},
        }
        self._notes.write_note(f"{name}.json", manifest)
        return self._snapshot(name, manifest)

    def open(self, name: str) -> Snapshot:
        """Open a snapshot, verifying its checksums with a full scan. Raise ``SourceError`` if missing or modified."""
        if name not in self.names():
            raise SourceError(f"the snapshot {name} is missing from {self.folder}")
        try:
            manifest = self._notes.read_note(f"{name}.json")
            checks = [
                partial(self._is_intact, table, manifest["tables"][table.name])
                for table in TABLES
            ]
        except (ValueError, KeyError, Py4JJavaError):
            raise SourceError(
                f"the note of the snapshot {name} in {self.folder} was altered"
            ) from None
        if corrupt_tables := [
            table.name
            for table, is_intact in zip(TABLES, run_concurrently(self._spark, checks))
            if not is_intact
        ]:
            raise SourceError(
                f"in the snapshot {name} in {self.folder}, {', '.join(corrupt_tables)} is missing or altered"
            )
        return self._snapshot(name, manifest)
