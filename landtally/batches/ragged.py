"""Helpers for ragged arrays: variable-length lists stored as one flat array and a count per list."""

from itertools import pairwise

import numpy as np
import pyarrow as pa


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for a null."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def start_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flat array."""
    return np.cumsum(counts) - counts


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand and concatenate integer ranges, returning each element's range index and value."""
    counts = np.maximum(counts, 0)
    range_idx = parent_indices(counts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - start_offsets(counts))[range_idx],
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Return one or more consecutive slices, each with a total weight below ``limit`` excluding its last element."""
    split_points = np.flatnonzero(np.diff(start_offsets(weights) // limit)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(weights)])
    ]


def struct_field_arrays(structs: pa.Array) -> list[np.ndarray]:
    """Return one NumPy array per field of a struct array."""
    return [field.to_numpy(zero_copy_only=False) for field in structs.flatten()]


def to_bool_mask(booleans: pa.Array) -> np.ndarray:
    """Convert Arrow booleans to a NumPy mask, treating null as false."""
    return booleans.fill_null(False).to_numpy(zero_copy_only=False)


def to_struct_array(**columns: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(
        [pa.array(column) for column in columns.values()], names=list(columns)
    )


def to_list_array(values: pa.Array, parent_idx: np.ndarray, num_lists: int) -> pa.Array:
    """Group ``values``, which must be sorted by ``parent_idx``, into ``num_lists`` lists."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_idx, np.arange(num_lists + 1)).astype(np.int32), values
    )
