"""Versioned tables that support replacement and merging without overwriting or deleting files.

Every write creates a new folder and then commits a numbered manifest to the table's ``_log``::

    forest_auth_2025/
        _log/000001.json          manifest for version 1: data folders, schema and commit metadata
        v000001-3f2a9c1e/part-*.parquet

Readers use the latest manifest. A failed write leaves an orphaned folder that is never read, so the
write is safe to retry. Old versions stay readable until a retention policy removes them.
"""

import uuid
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from landtally.files import HadoopFolder
from landtally.functions.sql import Sql, identifier
from landtally.operators.frames import with_columns, create_empty_df, union_all

# Number of appended folders in one tier that are compacted into a single folder in the next tier.
_FOLDERS_PER_TIER = 8


def safe_folder_name(text: Sql, if_null: str = "unnamed") -> Sql:
    """Build an expression that maps any text to a unique folder name that is safe on every file system."""
    slug = f"left(regexp_replace(lower({text}), '[^a-z0-9]+', '-'), 60)"
    return f"coalesce(concat({slug}, '-', left(sha2({text}, 256), 12)), '{if_null}')"


def _manifest_filename(version: int) -> str:
    return f"{version:06d}.json"


class VersionedTable:
    """A table with a version history. Reads default to the latest version."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.file_format = file_format
        self._log = HadoopFolder(spark, f"{self.path}/_log")

    def latest_version(self) -> int:
        """Return the latest version, or 0 if the table has never been written.

        Versions are contiguous, so an exponential search avoids listing a long log.
        """
        upper_bound = 1
        while self._log.has(_manifest_filename(upper_bound)):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                upper_bound // 2 + 1,
                key=lambda n: not self._log.has(_manifest_filename(n)),
            )
            - 1
        )

    def versions(self) -> list[int]:
        return list(range(1, self.latest_version() + 1))

    def _note(self, version: int | None = None) -> dict[str, Any]:
        version = version or self.latest_version()
        if version == 0:
            return {"version": 0, "folders": [], "remarks": {}}
        return self._log.read_note(_manifest_filename(version))

    def _store(
        self,
        rows: DataFrame,
        base_manifest: dict[str, Any],
        partition_by: Sequence[str] = (),
    ) -> str:
        folder = f"v{base_manifest['version'] + 1:06d}-{uuid.uuid4().hex[:8]}"
        rows.write.format(self.file_format).partitionBy(*partition_by).save(
            f"{self.path}/{folder}"
        )
        return folder

    def _commit(self, base_manifest: dict[str, Any], **updates: Any) -> None:
        """Commit the version after ``base_manifest``. Fails if a concurrent writer has already committed it."""
        version = base_manifest["version"] + 1
        self._log.write_note(
            _manifest_filename(version),
            {**base_manifest, "version": version, **updates},
        )

    def _load(self, manifest: dict[str, Any], folders: Iterable[str]) -> DataFrame:
        if manifest["version"] == 0:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        schema = StructType.fromJson(manifest["schema"])
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.load(paths, self.file_format, schema).select(
            *map(identifier, schema.names)
        )

    def folders(self) -> list[str]:
        """Return the data folder paths of the latest version."""
        return [f"{self.path}/{folder}" for folder in self._note()["folders"]]

    def has_files(self) -> bool:
        """Return whether the table has been written and not cleared since."""
        return bool(self._note()["folders"])

    def remarks(self) -> dict[str, Any]:
        """Return the commit metadata of the latest version."""
        return self._note()["remarks"]

    def read(self, version: int | None = None) -> DataFrame:
        manifest = self._note(version)
        return self._load(manifest, manifest["folders"])

    def write(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **remarks: Any
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and return them read back from storage."""
        manifest = self._note()
        folder = self._store(rows, manifest, partition_by)
        self._commit(
            manifest, folders=[folder], schema=rows.schema.jsonValue(), remarks=remarks
        )
        return self.read()

    def append(self, rows: DataFrame, **remarks: Any) -> None:
        """Append ``rows`` to the table.

        Recent folders are merged by tiered compaction, so both the folder count and the write amplification
        grow only logarithmically with the number of appends.
        """
        manifest = self._note()
        retained, tiers, to_compact, tier = (
            list(manifest["folders"]),
            manifest.get("tiers", {}),
            [],
            0,
        )
        while [tiers.get(folder) for folder in retained[1 - _FOLDERS_PER_TIER :]] == [
            tier
        ] * (_FOLDERS_PER_TIER - 1):
            to_compact += [retained.pop() for _ in range(_FOLDERS_PER_TIER - 1)]
            tier += 1
        output_df = (
            rows.unionByName(self._load(manifest, to_compact)).hint("rebalance")
            if to_compact
            else rows
        )
        tiers = {folder: tiers.get(folder) for folder in retained} | {
            self._store(output_df, manifest): tier
        }
        self._commit(
            manifest,
            folders=list(tiers),
            tiers=tiers,
            schema=rows.schema.jsonValue(),
            remarks=remarks,
        )

    def clear(self) -> None:
        """Truncate the table. This is a no-op if the table has no files."""
        manifest = self._note()
        if manifest["folders"]:
            self._commit(manifest, folders=[], remarks={})


class PartitionedTable(VersionedTable):
    """A table partitioned by an integer column, whose partitions can be replaced independently."""

    def __init__(self, spark: SparkSession, path: str, column: str):
        super().__init__(spark, path)
        self.column = column

    def replace(self, rows: DataFrame, partition_values: Iterable[int]) -> None:
        """Replace the given partitions with ``rows``. A listed partition with no rows becomes empty."""
        manifest = self._note()
        folder = self._store(rows, manifest, [self.column])
        partition_folders = {
            **manifest.get("homes", {}),
            **{str(value): folder for value in partition_values},
        }
        self._commit(
            manifest,
            folders=sorted(set(partition_folders.values())),
            homes=partition_folders,
            schema=rows.schema.jsonValue(),
        )

    def read(self, version: int | None = None) -> DataFrame:
        manifest = self._note(version)

        def read_active_partitions(folder: str) -> DataFrame:
            partition_values = [
                int(value)
                for value, partition_folder in manifest["homes"].items()
                if partition_folder == folder
            ]
            return self._load(manifest, [folder]).where(
                col(self.column).isin(partition_values)
            )

        return (
            union_all(map(read_active_partitions, manifest["folders"]))
            if manifest["folders"]
            else self._load(manifest, [])
        )


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Each upsert adds a delta layer, and reads take each key from the latest layer that contains it. Once
    there are ``most_layers`` layers, they are compacted into one. Key comparisons are null-safe.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], most_layers: int = 16
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.most_layers = most_layers

    def _newest(self, df: DataFrame) -> DataFrame:
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY _layer DESC)"
        return (
            with_columns(df, _recency=row_number_expr)
            .where("_recency = 1")
            .drop("_recency")
        )

    def read(
        self, version: int | None = None, only_keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key, optionally restricted to the keys in ``only_keys_of``."""
        manifest = self._note(version)
        df = self._load(manifest, manifest["folders"])
        if only_keys_of is not None:
            keys_df = only_keys_of.selectExpr(
                *(f"{key} AS _wanted_{key}" for key in self.keys)
            )
            df = df.join(
                keys_df,
                expr(" AND ".join(f"{key} <=> _wanted_{key}" for key in self.keys)),
                "left_semi",
            )
        return (self._newest(df) if len(manifest["folders"]) > 1 else df).drop("_layer")

    def upsert(self, changes: DataFrame, **remarks: Any) -> None:
        """Insert ``changes``, replacing existing rows with the same key. ``changes`` must have one row per key."""
        manifest = self._note()
        layer_df = with_columns(changes, _layer=str(manifest["version"] + 1))
        retained = manifest["folders"]
        if len(retained) >= self.most_layers:
            layer_df = self._newest(
                layer_df.unionByName(self._load(manifest, retained))
            )
            retained = []
        folders = [*retained, self._store(layer_df, manifest)]
        self._commit(
            manifest,
            folders=folders,
            schema=layer_df.schema.jsonValue(),
            remarks=remarks,
        )
