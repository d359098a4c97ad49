"""Union a small number of polygons within one cell, each represented as ramps (see ``functions.integrals``)."""

from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from landtally.batches.ragged import (
    to_list_array,
    to_struct_array,
    list_lengths,
    struct_field_arrays,
    parent_indices,
    expand_ranges,
)

_RAMP_PAIRS_PER_SWEEP = 1_000_000

# Ramps that diverge by less than this within a slab are treated as not crossing in that slab.
_TOLERANCE_M = 1e-9


class _Ramps(NamedTuple):
    row: np.ndarray
    lo: np.ndarray
    hi: np.ndarray
    depth: np.ndarray
    slope: np.ndarray
    weight: np.ndarray

    def pick(self, indices: np.ndarray) -> Self:
        return _Ramps(*(column[indices] for column in self))


def _split_into_slabs(ramps: _Ramps) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each row into vertical slabs within which no ramp ends or crosses another.

    Returns the x coordinates of the slab boundaries, plus a slab index and ramp index for every ramp
    that spans a slab, ordered bottom to top within each slab.
    (row, x) pairs are encoded as complex numbers because NumPy sorts those lexicographically.
    """
    starts = ramps.row + 1j * ramps.lo
    ends = ramps.row + 1j * ramps.hi
    breakpoints = np.union1d(starts, ends)
    while True:
        first_slab = np.searchsorted(breakpoints, starts)
        x = breakpoints.imag
        ramp_idx, slab_idx = expand_ranges(
            first_slab, np.searchsorted(breakpoints, ends) - first_slab
        )
        order = np.lexsort(
            (
                -(
                    ramps.depth[ramp_idx]
                    + ramps.slope[ramp_idx] * (x[slab_idx] + x[slab_idx + 1]) / 2
                ),
                slab_idx,
            )
        )
        ramp_idx = ramp_idx[order]
        slab_idx = slab_idx[order]

        slope_diff = np.diff(ramps.slope[ramp_idx])
        with np.errstate(all="ignore"):
            crossing_x = -np.diff(ramps.depth[ramp_idx]) / slope_diff
            edge_distance = np.minimum(
                crossing_x - x[slab_idx[1:]], x[slab_idx[1:] + 1] - crossing_x
            )
            crosses = (np.diff(slab_idx) == 0) & (
                edge_distance * np.minimum(np.abs(slope_diff), 1) > _TOLERANCE_M
            )
        if not crosses.any():
            return x, slab_idx, ramp_idx
        breakpoints = np.union1d(
            breakpoints, ramps.row[ramp_idx[1:]][crosses] + 1j * crossing_x[crosses]
        )


def _boundary_ramps(
    ramps: _Ramps, is_covered: Callable[[np.ndarray], np.ndarray]
) -> _Ramps:
    """Return the ramps at which ``is_covered`` changes for the cumulative weight, sweeping each slab upward."""
    x, slab_idx, ramp_idx = _split_into_slabs(ramps)
    weight = ramps.weight[ramp_idx]
    prefix_sum = np.cumsum(weight) - weight
    weight_below = prefix_sum - prefix_sum[np.searchsorted(slab_idx, slab_idx)]
    delta = is_covered(weight_below + weight).astype(float) - is_covered(weight_below)

    boundary_idx = np.flatnonzero(delta)
    boundary_idx = boundary_idx[
        np.lexsort((slab_idx[boundary_idx], ramp_idx[boundary_idx]))
    ]
    ramp_idx = ramp_idx[boundary_idx]
    slab_idx = slab_idx[boundary_idx]
    delta = delta[boundary_idx]
    continues_run = (
        (np.diff(ramp_idx, prepend=-1) == 0)
        & (np.diff(slab_idx, prepend=-1) == 1)
        & (np.diff(delta, prepend=0) == 0)
    )
    starts_run = ~continues_run
    ends_run = ~np.roll(continues_run, -1)
    return ramps.pick(ramp_idx[starts_run])._replace(
        lo=x[slab_idx[starts_run]],
        hi=x[slab_idx[ends_run] + 1],
        weight=delta[starts_run],
    )


def union_of_ramps(
    ramp_lists: pa.Array,
    is_covered: Callable[[np.ndarray], np.ndarray] = lambda n: n > 0,
) -> pa.Array:
    """For each list of ramps, return the ramps of the region where their total weight satisfies ``is_covered``."""
    sizes = list_lengths(ramp_lists)
    ramps = _Ramps(parent_indices(sizes), *struct_field_arrays(ramp_lists.flatten()))
    chunk_starts = (
        np.flatnonzero(np.diff(np.cumsum(sizes**2)[ramps.row] // _RAMP_PAIRS_PER_SWEEP))
        + 1
    )
    boundaries = [
        _boundary_ramps(ramps.pick(chunk), is_covered)
        for chunk in np.split(np.arange(sizes.sum()), chunk_starts)
    ]
    merged = _Ramps(*map(np.concatenate, zip(*boundaries)))._asdict()
    row = merged.pop("row")
    return to_list_array(to_struct_array(**merged), row, len(ramp_lists))
