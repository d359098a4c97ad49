"""List folders and read or write small JSON metadata files on any file system that Spark can write to."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def stored_columns(spark: SparkSession, uri: str) -> list[str]:
    """Read the column names from a Parquet file's footer without triggering a Spark job."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        getattr(spark._jvm, "java.net.URI")(uri)
    )
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(spark._jsc.hadoopConfiguration(), path)
    return [
        field.getName()
        for field in footer.getFileMetaData().getSchema().getFields().toArray()
    ]


class HadoopFolder:
    """A folder accessed through the session's Hadoop configuration. This class never deletes files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, for libraries that do not know the session's default file system."""
        return self._system.makeQualified(self._root).toUri().toASCIIString()

    def absolute_path(self) -> str:
        """Return the fully qualified path, which Spark resolves regardless of the working directory."""
        return self._system.makeQualified(self._root).toString()

    def exists(self) -> bool:
        return self._system.exists(self._root)

    def has(self, name: str) -> bool:
        return self._system.exists(self._hadoop_path(self._root, name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist yet."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._root)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._system.getContentSummary(self._root).getLength()

    def write_note(self, name: str, content: dict[str, Any]) -> None:
        """Write a JSON metadata file atomically. An existing file is never overwritten."""
        target_path = self._hadoop_path(self._root, name)
        temp_path = self._hadoop_path(self._root, f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another run")

    def read_note(self, name: str) -> dict[str, Any]:
        stream = self._system.open(self._hadoop_path(self._root, name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
