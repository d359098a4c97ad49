"""Schema validation and change detection for a table's data files."""

import string
from collections.abc import Iterable, Iterator, Mapping
from functools import cache
from itertools import islice
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from landtally.files import stored_columns
from landtally.limits import MAX_DRIVER_FOOTERS
from landtally.operators.frames import with_columns, named_columns, union_all
from landtally.operators.skew import get_target_parallelism
from landtally.sources.schemas import SourceError, Table

_MAX_REPORTED_ERRORS = 20


def _list_data_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Recursively list the ``uri``, ``length`` and ``modified`` time of each data file without opening it."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
    )
    file_metadata = files.selectExpr(
        "_metadata.file_path AS uri", "length", "modificationTime AS modified"
    )
    return file_metadata.coalesce(get_target_parallelism(files))


def file_states(spark: SparkSession, paths: Mapping[str, list[str]]) -> dict[str, str]:
    """Return a fingerprint for each name that has files. It changes when a file is added, removed or rewritten."""
    files = union_all(
        with_columns(_list_data_files(spark, folders), name=f"'{name}'")
        for name, folders in paths.items()
    )
    fingerprint_expr = "concat_ws('-', count(*), sum(length), hex(bit_xor(xxhash64(uri, length, modified))))"
    return dict(
        files.groupBy("name").agg(*named_columns(state=fingerprint_expr)).collect()
    )


def _find_suspect_files(
    spark: SparkSession, paths: list[str], columns: set[str]
) -> Iterator[str]:
    """Check footers on the executors and return the URIs of files that are unreadable or missing any of ``columns``."""

    def filter_suspect_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        resolve_filesystem = cache(FileSystem.from_uri)

        def has_required_columns(uri: str) -> bool:
            parent, _, name = uri.rpartition("/")
            try:
                filesystem, folder = resolve_filesystem(
                    quote(parent, safe=string.punctuation)
                )
                file_columns = pq.read_schema(
                    f"{folder}/{unquote(name)}", filesystem=filesystem
                ).names
            except (OSError, pa.ArrowException):
                return False
            return columns <= set(map(str.lower, file_columns))

        for batch in batches:
            yield batch.filter(
                pa.array(
                    [not has_required_columns(uri) for uri in batch["uri"].to_pylist()],
                    pa.bool_(),
                )
            )

    suspect_files = (
        _list_data_files(spark, paths)
        .select("uri")
        .mapInArrow(filter_suspect_files, "uri string")
    )
    # Force a shuffle so footers are read in parallel; toLocalIterator alone would run one task at a time.
    return (row.uri for row in suspect_files.hint("rebalance").toLocalIterator())


def _iter_schema_errors(
    spark: SparkSession, table: Table, uris: Iterable[str]
) -> Iterator[str]:
    for uri in uris:
        try:
            table.require_columns(stored_columns(spark, uri), uri)
        except SourceError as error:
            yield str(error)
        except Py4JJavaError as error:
            yield f"{table.name} at {uri} has no readable footer: {error.java_exception.getMessage()}"


def validate_parquet_footers(df: DataFrame, table: Table, paths: list[str]) -> None:
    """Raise a ``SourceError`` listing the files in ``df``, a Parquet scan of ``paths``, that lack a declared column.

    Spark would read a missing column as null, and reports would silently drop those rows. When there are many files,
    footers are checked on the executors first. Files that fail that check are rechecked on the driver with the
    session's own file systems and credentials.
    """
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if len(files) > MAX_DRIVER_FOOTERS.of(spark):
        files = _find_suspect_files(spark, paths, set(table.columns))
    if errors := sorted(
        islice(_iter_schema_errors(spark, table, files), _MAX_REPORTED_ERRORS + 1)
    ):
        raise SourceError(
            "\n".join(
                errors[:_MAX_REPORTED_ERRORS]
                + ["and more files"] * (len(errors) > _MAX_REPORTED_ERRORS)
            )
        )
