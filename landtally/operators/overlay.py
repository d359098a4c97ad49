"""Intersection area and length of two shapes, computed from their tile pairs.

Each tile pair is exploded into segment pairs, and their terms are summed per shape pair. The explode
and the partial aggregation run in one generated loop, so segment pairs are never shuffled.
"""

from pyspark.sql import DataFrame

from landtally.functions import integrals, sides, tiles
from landtally.functions.measures import MIN_MEASURE
from landtally.functions.sql import Sql, double
from landtally.operators.frames import named_columns
from landtally.operators.loops import Loop
from landtally.operators.spatial_join import pair_columns

# Floating-point cancellation error allowed, relative to the largest term. Only matters for continent-sized shapes.
_RELATIVE_TOLERANCE = 2e-15


def loop_over_tile_pairs(pairs: DataFrame) -> Loop:
    """Return a loop over tile pairs, with ``tile`` and ``other`` as its variables."""
    return Loop(pairs).unpack("tile", tiles.FIELDS).unpack("other", tiles.FIELDS)


def loop_over_ramps(loop: Loop, name: str, tile: str, clip_tile: str) -> Loop:
    """Loop over the ramps of the polygon ``tile`` within the bounding box of ``clip_tile``."""
    return (
        loop.each(f"{name}_side", tiles.closed_segments(tile), sides.FIELDS)
        .each(name, integrals.ramps(f"{name}_side", clip_tile), integrals.RAMP_FIELDS)
        .where(integrals.counts(name))
    )


def _positive_totals(
    pairs: DataFrame, loop: Loop, term: Sql, output_col: str
) -> DataFrame:
    keys = pair_columns(pairs)
    totals = (
        loop.select(*keys, term=term)
        .groupBy(*keys)
        .agg(*named_columns(**{output_col: "sum(term)"}, largest="max(abs(term))"))
    )
    return totals.where(
        f"{output_col} > greatest({double(MIN_MEASURE)}, largest * {double(_RELATIVE_TOLERANCE)})"
    ).drop("largest")


def compute_intersection_area(pairs: DataFrame) -> DataFrame:
    """Return one row per polygon pair with a positive intersection area, given in ``common_m2``."""
    loop = loop_over_ramps(
        loop_over_ramps(loop_over_tile_pairs(pairs), "theirs", "other", "tile"),
        "ours",
        "tile",
        "tile",
    )
    loop = loop.where(integrals.ramps_overlap("ours", "theirs"))
    return _positive_totals(
        pairs, loop, integrals.ramp_intersection_area("ours", "theirs"), "common_m2"
    )


def compute_intersection_length(pairs: DataFrame) -> DataFrame:
    """Return one row per line-polygon pair with a positive intersection length, boundary included, in ``common_m``."""
    loop = (
        loop_over_tile_pairs(pairs)
        .each("written", "tile.sides", sides.FIELDS)
        .let("forward", sides.normalize_direction("written"), sides.FIELDS)
        .let(
            "stretch", integrals.stretch("forward", "tile"), integrals.SUBSEGMENT_FIELDS
        )
        .where("stretch.t0 < stretch.t1")
        .each("edge", tiles.closed_segments("other"), sides.FIELDS)
        .where(integrals.may_affect_length("edge", "stretch", "tile.south"))
        .let(
            "passed",
            integrals.edge_crossing("stretch", "edge"),
            integrals.CROSSING_FIELDS,
        )
    )
    return _positive_totals(
        pairs,
        loop,
        integrals.length_inside("stretch", "edge", "passed", "tile.south"),
        "common_m",
    )
