"""Douglas-Peucker line simplification, vectorised over all lines in an Arrow batch."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, flatten

from landtally.batches.ragged import (
    to_list_array,
    list_lengths,
    struct_field_arrays,
    start_offsets,
    parent_indices,
)
from landtally.operators.frames import with_columns


def _douglas_peucker(
    points: np.ndarray, keep_mask: np.ndarray, tolerance: float
) -> np.ndarray:
    """Repeatedly retain the furthest point between consecutive retained points until none exceeds the tolerance.

    Points are complex numbers. The endpoints of every line must already be set in ``keep_mask``.
    """
    candidates = np.flatnonzero(~keep_mask)
    while candidates.size:
        anchors = np.flatnonzero(keep_mask)
        segment_ids = np.searchsorted(anchors, candidates)
        chord, offset = (
            points[end] - points[anchors[segment_ids - 1]]
            for end in (anchors[segment_ids], candidates)
        )
        projection = np.clip(
            (offset * chord.conj()).real / np.maximum(np.abs(chord) ** 2, 1e-300), 0, 1
        )
        distance = np.abs(offset - projection * chord)
        furthest = np.lexsort((-distance, segment_ids))[
            np.flatnonzero(np.diff(segment_ids, prepend=-1))
        ]
        split_indices = furthest[distance[furthest] > tolerance]
        keep_mask[candidates[split_indices]] = True
        candidates = candidates[
            np.isin(segment_ids, segment_ids[split_indices]) & ~keep_mask[candidates]
        ]
    return keep_mask


def simplify(lines: DataFrame, tolerance: float) -> DataFrame:
    """Add ``simplified``: the parts of each line ``geom``, simplified to within ``tolerance``."""

    @arrow_udf("array<array<struct<x: double, y: double>>>")
    def simplify_batch(shapes: pa.Array) -> pa.Array:
        paths = shapes.flatten()
        points = paths.flatten()
        point_counts = list_lengths(paths)
        x, y = struct_field_arrays(points)
        keep_mask = np.zeros(len(points), dtype=bool)
        keep_mask[start_offsets(point_counts)] = keep_mask[
            np.cumsum(point_counts) - 1
        ] = True
        keep_mask = _douglas_peucker(x + 1j * y, keep_mask, tolerance)
        return to_list_array(
            to_list_array(
                points.filter(keep_mask),
                parent_indices(point_counts)[keep_mask],
                len(paths),
            ),
            parent_indices(list_lengths(shapes)),
            len(shapes),
        )

    simplified_df = lines.withColumn(
        "simplified", simplify_batch(flatten("geom.pieces"))
    )
    return with_columns(
        simplified_df, simplified="transform(simplified, path -> array(path))"
    )
