"""Regroup exploded rows into arrays without a shuffle.

Explodes and broadcast joins keep the rows derived from one source row contiguous, in the task that read it. Spark
does not track this, so a ``groupBy`` would shuffle them all.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import ArrayType, StructField, StructType

from landtally.batches.ragged import to_bool_mask
from landtally.operators.frames import columns_except

ORIGIN_ROW_COLUMN = "origin_row"
_PASSED_COLUMN = "passed_test"


def with_origin_row_id(df: DataFrame) -> DataFrame:
    """Add a row id as ``ORIGIN_ROW_COLUMN``. Ids never leave their task, so a retry may safely assign different ones."""
    return df.withColumn(ORIGIN_ROW_COLUMN, monotonically_increasing_id())


def _is_first_row_of_origin(batch: pa.RecordBatch) -> np.ndarray:
    return np.diff(batch[ORIGIN_ROW_COLUMN].to_numpy(), prepend=-1) != 0


def filter_and_nest(
    df: DataFrame,
    column: str,
    predicate: Callable[..., np.ndarray],
    *predicate_columns: str,
) -> DataFrame:
    """Return one row per origin row id, collecting ``column`` into an array from the rows that satisfy ``predicate``.

    The predicate receives the ``predicate_columns`` of an Arrow batch, which are then dropped. All other columns must
    be constant within an origin, and there must be no shuffle between ``with_origin_row_id`` and this call. Each batch
    is filtered on arrival, so the ``predicate_columns``, which may be large, are neither copied nor buffered when an
    origin spans several batches.
    """
    passthrough_columns = columns_except(
        df, ORIGIN_ROW_COLUMN, column, *predicate_columns
    )
    array_field = StructField(column, ArrayType(df.schema[column].dataType))

    def filter_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        mask = predicate(*(batch[name] for name in predicate_columns))
        flagged = batch.select(
            [ORIGIN_ROW_COLUMN, *passthrough_columns, column]
        ).append_column(_PASSED_COLUMN, pa.array(mask))
        # Copy with take(): a batch arrives in a single buffer, and a slice would keep all of it alive.
        return flagged.take(np.flatnonzero(mask | _is_first_row_of_origin(batch)))

    def group_by_origin(batch: pa.RecordBatch) -> pa.RecordBatch:
        group_starts = np.flatnonzero(_is_first_row_of_origin(batch))
        passed_idx = np.flatnonzero(to_bool_mask(batch[_PASSED_COLUMN]))
        offsets = np.append(
            np.searchsorted(passed_idx, group_starts), len(passed_idx)
        ).astype(np.int32)
        list_array = pa.ListArray.from_arrays(offsets, batch[column].take(passed_idx))
        return pa.record_batch(
            [
                *(batch[name].take(group_starts) for name in passthrough_columns),
                list_array,
            ],
            names=[*passthrough_columns, column],
        )

    def nest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in map(filter_batch, batches):
            buffered = pa.concat_batches([*pending, batch])
            origin_ids = buffered[ORIGIN_ROW_COLUMN].to_numpy()
            if last_group_start := int(np.searchsorted(origin_ids, origin_ids[-1])):
                yield group_by_origin(buffered[:last_group_start])
            pending = [buffered[last_group_start:]]
        yield from map(group_by_origin, pending)

    return df.mapInArrow(
        nest_batches,
        StructType([*(df.schema[name] for name in passthrough_columns), array_field]),
    )
