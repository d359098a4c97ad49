"""Dissolve polygons and compute the area they cover within zones, counting overlaps once.

Within a grid cell a polygon is a list of ramps (see ``functions.integrals``), and so is the union
of several. Union is associative, so a dense cell is reduced a few polygons at a time, like any
partial aggregate, and no task ever compares all of its polygons pairwise.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from landtally.batches.union import union_of_ramps
from landtally.functions import integrals, tiles
from landtally.functions.sql import double, named_struct
from landtally.limits import DENSE_CELL_ROWS
from landtally.operators.frames import (
    columns_except,
    with_columns,
    named_columns,
    union_all,
)
from landtally.operators.loops import Loop
from landtally.operators.overlay import loop_over_ramps
from landtally.operators.shapes import CELL_KEYS, Box, tile_shapes
from landtally.operators.skew import lookup_join, get_target_parallelism
from landtally.operators.spatial_join import FEATURE_CELL_M, ZoneIndex
from landtally.workspace import checkpoint, checkpoint_with_metrics

# A strip is the part of a cell from ``strip_lo`` to ``strip_hi`` metres east of its west edge.
_STRIP_KEYS = [*CELL_KEYS, "strip_lo", "strip_hi"]

_MERGE_FAN_IN = 8
_RAMPS_PER_STRIP = 512


def _union_strips(strips: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute the geometric union of the ramps, grouped by strip and any ``extra_keys``."""
    keys = [*_STRIP_KEYS, *extra_keys]
    grouped = (
        strips.repartition(get_target_parallelism(strips), *keys)
        .groupBy(*keys)
        .agg(*named_columns(ramps="flatten(collect_list(ramps))"))
    )

    @arrow_udf(integrals.RAMPS_TYPE)
    def union_udf(ramp_lists: pa.Array) -> pa.Array:
        return union_of_ramps(ramp_lists)

    return grouped.select(*_STRIP_KEYS, union_udf("ramps").alias("ramps"))


def ramps_per_cell(tiled_polygons: DataFrame) -> DataFrame:
    """Replace each polygon's ``tile`` with its ``ramps``, expressed relative to the whole cell."""
    group_keys = columns_except(tiled_polygons, "tile")
    cell_frame = dict(
        xmin="tile.west",
        xmax="tile.west + tile.size",
        ymax="tile.south + tile.size",
        south="tile.south",
    )
    tile_loop = (
        Loop(tiled_polygons)
        .unpack("tile", tiles.FIELDS)
        .let("frame", named_struct(**cell_frame), tuple(cell_frame))
    )
    ramp_struct = named_struct(
        **{field: f"ramp.{field}" for field in integrals.RAMP_FIELDS}
    )
    ramps = loop_over_ramps(tile_loop, "ramp", "tile", "frame").select(
        *group_keys, ramp=ramp_struct
    )
    return ramps.groupBy(*group_keys).agg(
        *named_columns(ramps=f"CAST(collect_list(ramp) AS {integrals.RAMPS_TYPE})")
    )


def _to_strips(shapes: DataFrame, extent: Box) -> DataFrame:
    """Return one full-width strip per polygon and cell, with its ``ramps``."""
    cell_ramps = ramps_per_cell(tile_shapes(shapes, FEATURE_CELL_M, extent=extent))
    return cell_ramps.selectExpr(
        *CELL_KEYS, "0D AS strip_lo", f"{double(FEATURE_CELL_M)} AS strip_hi", "ramps"
    )


def _split_strips(strips: DataFrame) -> DataFrame:
    """Split each strip into ``parts`` of equal width, so that unions of scattered polygons have few ramps."""
    bounds = [
        f"strip_lo + (strip_hi - strip_lo) * {part} / parts"
        for part in ("part", "(part + 1)")
    ]
    substrips = with_columns(
        with_columns(strips, part="explode(sequence(0, parts - 1))"),
        strip_lo=bounds[0],
        strip_hi=bounds[1],
    )
    clipped_ramp = named_struct(
        lo="greatest(r.lo, strip_lo)",
        hi="least(r.hi, strip_hi)",
        depth="r.depth",
        slope="r.slope",
        weight="r.weight",
    )
    ramps_in_strip = f"transform(filter(ramps, r -> r.lo < strip_hi AND r.hi > strip_lo), r -> {clipped_ramp})"
    return with_columns(substrips, ramps=f"IF(parts = 1, ramps, {ramps_in_strip})")


def _dissolve(strips: DataFrame) -> DataFrame:
    """Return one row per strip, with the ramps of the union of its polygons."""
    max_polygons = max(DENSE_CELL_ROWS.of(strips.sparkSession) // 2, 1)
    sparse_dfs = []
    while True:
        strips = checkpoint(strips)
        strip_stats = strips.groupBy(*_STRIP_KEYS).agg(
            *named_columns(
                polygons="count(*)",
                parts=f"int(avg(size(ramps)) / {_RAMPS_PER_STRIP}) + 1",
            )
        )
        dense_strips, metrics = checkpoint_with_metrics(
            strip_stats.where(f"polygons > {max_polygons}"), strips="count(*)"
        )
        if not metrics["strips"]:
            return _union_strips(union_all([*sparse_dfs, strips]))
        flagged = lookup_join(strips, dense_strips, _STRIP_KEYS, "left")
        sparse_dfs.append(flagged.where("polygons IS NULL").select(*strips.columns))
        salted = with_columns(
            flagged.where("polygons IS NOT NULL"),
            hand=f"pmod(hash(ramps), ceil(polygons / {_MERGE_FAN_IN}))",
        )
        strips = _union_strips(_split_strips(salted.distinct()), "hand")


def compute_covered_area(shapes: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Return the zone columns and ``covered_m2``, the zone's area covered by at least one polygon."""
    cell_size = double(FEATURE_CELL_M)
    west = f"cell_x * {cell_size}"
    south = f"cell_y * {cell_size}"
    cell_bbox = {
        "xmin": west,
        "ymin": south,
        "xmax": f"{west} + {cell_size}",
        "ymax": f"{south} + {cell_size}",
    }
    dissolved = _dissolve(_to_strips(shapes, zones.extent)).selectExpr(
        "ramps", f"{named_struct(**cell_bbox)} AS tile"
    )
    # The zone's ramps may extend to the south edge of its own, larger cell; the dissolved ramps never do.
    frame = {
        "xmin": "tile.xmin",
        "xmax": "tile.xmax",
        "ymax": "tile.ymax",
        "south": "other.south",
    }
    pairs = Loop(
        with_columns(zones.pair_boxes(dissolved), frame=named_struct(**frame))
    ).unpack("frame", tuple(frame))
    area_terms = (
        loop_over_ramps(pairs.unpack("other", tiles.FIELDS), "theirs", "other", "frame")
        .each("ours", "ramps", integrals.RAMP_FIELDS)
        .where(integrals.ramps_overlap("ours", "theirs"))
        .select(*zones.columns, term=integrals.ramp_intersection_area("ours", "theirs"))
    )
    return area_terms.groupBy(*zones.columns).agg(
        *named_columns(covered_m2="sum(term)")
    )
