"""Working through a batch in steps of bounded size.

Spark fills a batch by rows, whether each has five points or thousands, and the helpers need dozens of times their input
as working memory. A Python worker keeps the most that it ever needed, and every Python step of a task has its own.
"""

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landtally.batches.ragged import list_lengths, parent_indices, slice_by_weight

_STEP_BYTES = 1024 * 1024
_VALUE_BYTES = 8


def _row_bytes(column: pa.Array) -> np.ndarray | int:
    """About how many bytes each row has; a single number if the type fixes it."""
    if pa.types.is_struct(column.type):
        return sum(map(_row_bytes, column.flatten()))
    if isinstance(column, pa.ListArray | pa.LargeListArray):
        counts = list_lengths(column)
        items = _row_bytes(column.flatten())
        return (
            counts * items
            if np.isscalar(items)
            else np.bincount(parent_indices(counts), items, len(column))
        )
    if isinstance(column, pa.StringArray | pa.LargeStringArray):
        return pc.binary_length(column).fill_null(0).to_numpy()
    return _VALUE_BYTES


def _iter_slice_results(
    function: Callable[..., pa.Array], columns: tuple[pa.Array, ...]
) -> Iterator[pa.Array]:
    for step in slice_by_weight(
        sum(map(_row_bytes, columns), np.zeros(len(columns[0]))), _STEP_BYTES
    ):
        yield function(*(column[step] for column in columns))


def in_steps(function: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """A ``function`` of columns that treats each row on its own, given a bounded number of bytes and a row at once."""

    @wraps(function)
    def stepwise(*columns: pa.Array) -> pa.Array:
        result = pa.concat_arrays(list(_iter_slice_results(function, columns)))
        pa.default_memory_pool().release_unused()
        return result

    return stepwise


def streamed(function: Callable[..., pa.Array]) -> Callable[..., Iterator[pa.Array]]:
    """``in_steps`` for large results: an iterator UDF that hands each step's rows to Spark before it takes the next.

    The ``function`` must take several columns, and a projection can have only one such UDF.
    """

    def stepwise(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            yield from _iter_slice_results(function, columns)
            pa.default_memory_pool().release_unused()

    stepwise.__name__ = function.__name__
    return stepwise
