"""Read and write CSV extracts of warehouse tables.

The dialect is RFC 4180 in UTF-8 with a header. An empty field is null and a quoted empty field is an
empty string. Leading and trailing whitespace, line breaks and microseconds are preserved, so a round
trip is lossless. Multiline CSV is not splittable, so each file is read by a single task: deliver large
tables as multiple files.
"""

import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import input_file_name

from landtally.sources.schemas import Table
from landtally.workspace import checkpoint

RAW_RECORD = "raw_record"

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_extract(df: DataFrame, path: str, append: bool = False) -> None:
    """Write ``df`` as a new CSV extract, or append it to an existing one."""
    writer = df.write.mode("append" if append else "errorifexists")
    writer.options(
        **_CSV_OPTIONS, lineSep="\n", timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(path)


def _create_csv_reader(spark: SparkSession, path: str) -> DataFrameReader:
    """Create a CSV reader configured for the line ending used by the extract's header.

    With auto-detection, the parser would also normalise line breaks inside quoted fields. The null marker
    is a sentinel that never occurs in the data; it only stops Spark from reading quoted empty strings as null.
    """
    header = spark.read.text(path, lineSep="\n").first()
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine="true", nullValue=uuid.uuid4().hex
    )
    return (
        reader
        if header and header.value.endswith("\r")
        else reader.option("lineSep", "\n")
    )


def read_extract(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read an extract with the declared schema, keeping the text of malformed records in ``raw_record``.

    Columns are matched by name and undeclared columns are ignored. The read fails if the header is missing a
    declared column or if headers differ between the extract's files.
    """
    reader = _create_csv_reader(spark, path)
    header = reader.csv(path).columns
    table.require_columns(header, path)
    fields = [
        f"`{name}` {table.columns.get(name.lower(), 'string')}" for name in header
    ]
    records = reader.csv(
        path,
        schema=", ".join([*fields, f"{RAW_RECORD} string"]),
        enforceSchema=False,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=RAW_RECORD,
    )
    return records.select(*table.columns, RAW_RECORD)


def load_extract(
    spark: SparkSession, path: str, table: Table, output: str
) -> tuple[DataFrame, DataFrame]:
    """Load an extract into ``output`` and return the valid and quarantined records, read back from storage.

    The table is written as ``<name>.parquet``, so ``output`` can be opened as a warehouse. Records with a
    field that fails type conversion go to ``quarantine/<name>`` with their raw text and source file.
    """
    records = checkpoint(
        read_extract(spark, path, table).withColumn("source_file", input_file_name())
    )
    valid_df = records.where(f"{RAW_RECORD} IS NULL").select(*table.columns)
    malformed_df = records.where(f"{RAW_RECORD} IS NOT NULL").select(
        "source_file", RAW_RECORD
    )
    written_dfs = []
    for df, target_path in (
        (valid_df, f"{output}/{table.name}.parquet"),
        (malformed_df, f"{output}/quarantine/{table.name}"),
    ):
        df.write.parquet(target_path)
        written_dfs.append(spark.read.schema(df.schema).parquet(target_path))
    return written_dfs[0], written_dfs[1]
