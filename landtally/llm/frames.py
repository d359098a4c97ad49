"""Helpers for applying NumPy functions to text DataFrames and joining the results back to the source rows."""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landtally.llm.hashing import run_starts
from landtally.workspace import broadcast_if_small, new_scratch_path

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, Any]

# Content-based row key: tolerates null or duplicate ids and is deterministic across task retries.
ROW_KEY_EXPR = (
    "concat_ws(':', CAST(doc_id AS BIGINT), hex(xxhash64(CAST(text AS STRING))))"
)

SLICE_BYTES = 1 << 20


def select_texts(documents: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and the SQL expressions in ``extra_exprs``."""
    text_expr = "make_valid_utf8(CAST(text AS STRING)) AS text"
    return documents.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", text_expr, *extra_exprs
    )


def select_keyed_texts(documents: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the same columns as ``select_texts``, plus ``row_key``."""
    return select_texts(documents, f"{ROW_KEY_EXPR} AS row_key", *extra_exprs)


def pack_keyed_rows(documents: DataFrame) -> DataFrame:
    """Add ``row_key`` and nest the input columns in a ``document`` struct to avoid collisions with operator columns."""
    return documents.selectExpr(f"{ROW_KEY_EXPR} AS row_key", "struct(*) AS document")


def exclude_by_row_key(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is not in ``excluded``."""
    excluded_keys = broadcast_if_small(excluded.select("row_key"))
    return (
        pack_keyed_rows(documents)
        .join(excluded_keys, "row_key", "left_anti")
        .select("document.*")
    )


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Truncate lineage by materializing to Parquet in shared scratch storage, so later reads can prune columns."""
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def slice_batches(
    batches: Batches, size: int = SLICE_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``size`` bytes of ``column``, to bound memory usage."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        )
        for start, end in pairwise(
            [*run_starts(np.cumsum(lengths) // size), len(batch)]
        ):
            yield batch.slice(start, end - start)


def _to_arrow_array(values: Any, data_type: pa.DataType | None = None) -> pa.Array:
    if isinstance(values, np.ndarray):
        values = pa.array(
            values.view(np.int64) if values.dtype == np.uint64 else values
        )
    if not isinstance(values, (pa.Array, pa.ChunkedArray)):
        return pa.array(values, data_type)
    return values if data_type is None else values.cast(data_type)


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [_to_arrow_array(columns[field.name], field.type) for field in arrow_schema],
        schema=arrow_schema,
    )


def lists_from_counts(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flattened ``values`` and the list lengths in ``counts``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), _to_arrow_array(values)
    )


def to_uint64_hashes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Reinterpret a bigint column as unsigned 64-bit hashes."""
    return column.to_numpy().view(np.uint64)


def _release_freed_memory() -> None:
    """Return freed memory to the OS. Workers are reused, so their allocators would otherwise retain peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def map_batches(
    rows: DataFrame, step: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a ``step`` that yields columns by name, as NumPy arrays, Arrow arrays or lists."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in step(batches)
        )
        _release_freed_memory()

    return rows.mapInArrow(process_partition, schema)


def map_texts(
    rows: DataFrame,
    step: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``step`` to slices of rows with a ``text`` column. Any ``schema`` columns it omits are passed through."""

    def process_slices(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, size):
            yield {**dict(zip(batch.column_names, batch.columns)), **step(batch)}

    return map_batches(rows, process_slices, schema)


def map_groups(
    groups: GroupedData, step: Callable[[Batches], Columns], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with a ``step`` that iterates over a group's batches and returns columns by name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _to_record_batch(step(batches), arrow_schema)

    return groups.applyInArrow(process_group, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    step: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``keys`` and apply ``step`` to each cogroup. Cogroups must be bounded in size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_cogroup(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        columns = step(left_table, right_table)
        return pa.table(
            [
                _to_arrow_array(columns[field.name], field.type)
                for field in arrow_schema
            ],
            schema=arrow_schema,
        )

    # Re-alias the columns to avoid ambiguous references when both DataFrames derive from the same table.
    return (
        left.groupBy(*keys)
        .cogroup(right.toDF(*right.columns).groupBy(*keys))
        .applyInArrow(process_cogroup, schema)
    )


class BloomFilter:
    """A Bloom filter over the single bigint column of ``hashes``, capped at 16 MB regardless of row count.

    Used to discard most rows before a shuffle. The false positive rate rises as the filter saturates, so always follow
    it with an exact check.
    """

    _MOST_WORDS = 1 << 21

    def __init__(self, hashes: DataFrame):
        self._words = np.zeros(
            min(1 << (hashes.count() // 2).bit_length(), self._MOST_WORDS), np.uint64
        )
        mask_expr = " | ".join(
            f"shiftleft(1L, CAST(shiftright(key, {shift}) & 63 AS INT))"
            for shift in (0, 6, 12)
        )
        word_idx = expr(f"shiftright(key, 18) & {len(self._words) - 1} AS word")
        word_masks = (
            hashes.toDF("key")
            .groupBy(word_idx)
            .agg(expr(f"bit_or({mask_expr}) AS bits"))
            .toArrow()
        )
        self._words[word_masks["word"].to_numpy()] = to_uint64_hashes(
            word_masks["bits"]
        )

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        masks = np.bitwise_or.reduce(
            [np.uint64(1) << ((hashes >> shift) & 63) for shift in (0, 6, 12)]
        )
        return (
            self._words[((hashes >> 18) & (len(self._words) - 1)).view(np.int64)]
            & masks
            == masks
        )
