"""Base class and shared helpers for reading input streams and starting or resuming streaming jobs.

Rows can reach the warehouse months late and must not be dropped, so no job uses a watermark. State therefore
grows with the number of keys; ``landtally.session`` configures RocksDB to keep it off-heap.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from landtally.sinks.tables import KeyedTable
from landtally.sources.schemas import Table
from landtally.sources.warehouse import Warehouse


def read_table_stream(
    spark: SparkSession, path: str, table: Table, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that land in ``path``, using the table's declared schema."""
    return (
        spark.readStream.schema(table.ddl)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def first_sightings(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting the first occurrence of each row. Nulls compare as equal.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so a heavily duplicated row would
    overload one task. To avoid that skew, each Arrow batch is deduplicated map-side first.
    """
    return stream.mapInArrow(_deduplicate_batches, stream.schema).dropDuplicates()


def create_upsert_writer(agg_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Create a writer that upserts the rows of a streaming aggregation updated by each micro-batch.

    The rows hold running totals, so replaying a batch after a failure is idempotent.
    """
    return agg_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: table.upsert(batch_df, batch=batch_id)
    )


class StreamJob(ABC):
    """A streaming job that stores its output tables and checkpoint in one folder and resumes from it on restart.

    The tables in ``feeds`` are the streaming inputs; boundary layers are read from the warehouse at startup.
    """

    feeds: tuple[Table, ...]

    def __init__(self, warehouse: Warehouse, output: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.output = output.rstrip("/")

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer from one input stream per table in ``feeds``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result over all rows processed so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep running with trigger interval ``every``, e.g. '5 minutes'."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self._writer(*streams)
            .option("checkpointLocation", f"{self.output}/_progress")
            .trigger(**trigger)
            .start()
        )
