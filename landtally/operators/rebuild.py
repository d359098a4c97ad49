"""Rebuild polygons from their segments, to repair self-intersecting rings and clip to zones.

Spark finds the segment intersections, splits the segments into fragments there and cancels coincident
fragments. Only the last step, tracing each shape's fragments into rings, runs on Arrow batches, and
only for the shapes that need rebuilding. A segment's ``owner`` is the bitmask of its operand.
"""

import logging

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, inline

from landtally.batches.rings import trace_polygons
from landtally.functions import sides, wkt
from landtally.functions.sql import Sql, double, let, named_struct
from landtally.operators.crossings import crossing_point, loop_over_candidate_side_pairs
from landtally.operators.frames import columns_except, with_columns, named_columns
from landtally.operators.overlay import compute_intersection_area
from landtally.operators.skew import lookup_join, get_target_parallelism
from landtally.operators.spatial_join import ZoneIndex, relate
from landtally.workspace import broadcast_if_small, checkpoint, checkpoint_with_metrics

log = logging.getLogger(__name__)

# Round crossing points so that three segments through the same point get identical coordinates.
_CROSSING_DECIMALS = 7

# Operand bitmasks for a polygon and for the single zone it is clipped to.
_POLYGON, _ZONE = 1, 2


def _split_sides_into_fragments(
    df: DataFrame, keys: list[str], indexed_segments: Sql
) -> DataFrame:
    """Split each row's segments at their intersections and keep the fragments on an operand's boundary.

    A fragment's ``mask`` is the XOR of the owners of all segments that cover it.
    """
    is_earlier = sides.precedes("one", "another")
    forward = crossing_point("one", "another")
    backward = crossing_point("another", "one")
    crossing = {
        axis: f"round(IF({is_earlier}, {forward[axis]}, {backward[axis]}), {_CROSSING_DECIMALS})"
        for axis in "xy"
    }
    endpoints = [(f"another.x{end}", f"another.y{end}") for end in "12"]
    candidate_points = [
        named_struct(x="crossing.x", y="crossing.y", applies="contact.crosses"),
        *(
            named_struct(x=x, y=y, applies=sides.holds("one", x, y))
            for x, y in endpoints
        ),
    ]
    split_points = (
        loop_over_candidate_side_pairs(df, indexed_segments)
        .let(
            "contact",
            named_struct(crosses=sides.cross_properly("one", "another")),
            ["crosses"],
        )
        .let(
            "crossing",
            named_struct(
                **{
                    axis: f"IF(contact.crosses, {crossing[axis]}, NULL)"
                    for axis in "xy"
                }
            ),
            ("x", "y"),
        )
        .each("stop", f"array({', '.join(candidate_points)})", ("x", "y", "applies"))
        .where("stop.applies")
        .select(
            *keys,
            mask="one.owner",
            ring="one.ring",
            number="one.number",
            x="stop.x",
            y="stop.y",
            progress=f"(stop.x - one.x1) * {sides.dx('one')} + (stop.y - one.y1) * {sides.dy('one')}",
        )
    )
    segment_window = f"OVER (PARTITION BY {', '.join(keys)}, mask, ring, number ORDER BY progress, x, y)"
    subsegments = with_columns(
        split_points,
        step=named_struct(
            x1="x",
            y1="y",
            x2=f"lead(x) {segment_window}",
            y2=f"lead(y) {segment_window}",
        ),
    )
    fragments = subsegments.where(sides.has_length("step")).selectExpr(
        *keys, "mask", f"inline(array({sides.normalize_direction('step')}))"
    )
    return (
        fragments.groupBy(*keys, *sides.FIELDS)
        .agg(*named_columns(mask="bit_xor(mask)"))
        .where("mask != 0")
    )


def _rebuild_polygons(
    df: DataFrame,
    keys: list[str],
    indexed_segments: Sql,
    inside_mask: int,
    inset: float = 0.0,
) -> DataFrame:
    """Return ``keys``, ``is_traced`` and ``geom``, the region whose enclosing segments' owners XOR to ``inside_mask``.

    ``geom`` is null if the region has no area or if tracing failed; failures are logged. Rows whose segments all
    cancel are dropped.
    """

    @arrow_udf(f"struct<geoms: array<{wkt.GEOM_TYPE}>, is_traced: boolean>")
    def trace_fragments(fragment_lists: pa.Array) -> pa.Array:
        return trace_polygons(fragment_lists, inside_mask, inset)

    segments_df = df.selectExpr(*keys, f"{indexed_segments} AS all_sides").repartition(
        get_target_parallelism(df), *keys
    )
    grouped_fragments = (
        _split_sides_into_fragments(segments_df, keys, "all_sides")
        .groupBy(*keys)
        .agg(
            *named_columns(
                listed="sort_array(collect_list(struct(x1, y1, x2, y2, mask)))"
            )
        )
    )
    results = grouped_fragments.select(*keys, inline(array(trace_fragments("listed"))))
    rebuilt, metrics = checkpoint_with_metrics(
        results.selectExpr(*keys, "is_traced", "get(geoms, 0) AS geom"),
        failures="count_if(NOT is_traced)",
    )
    if metrics["failures"]:
        log.warning(
            "%d rebuilt shapes could not be traced and are null", metrics["failures"]
        )
    return rebuilt


def repair_polygons(shapes: DataFrame) -> DataFrame:
    """Rebuild polygons as valid geometries using the even-odd rule. ``is_traced`` flags whether tracing succeeded."""
    return _rebuild_polygons(
        shapes, columns_except(shapes, "geom"), sides.indexed_segments("geom"), _POLYGON
    )


def with_zone_sides(
    pairs: DataFrame, zones: DataFrame, zone_keys: list[str], margin: float = 0.0
) -> DataFrame:
    """Add ``zone_sides`` to polygon-zone pairs: the zone segments needed for containment tests around the polygon.

    Rays are cast south, so these are the segments that intersect or lie below the polygon's bounding box, expanded by
    ``margin``. Their direction is normalised so that zones sharing a border get identical crossing points on it.
    """
    owner_mask = (
        f"shiftleft(shiftrightunsigned(xxhash64({', '.join(zone_keys)}), 2), 1)"
    )
    endpoint_fields = {field: f"ends.{field}" for field in sides.FIELDS}
    normalized_segment = named_struct(
        **{field: f"s.{field}" for field in sides.INDEXED_FIELDS} | endpoint_fields
    )
    outline = f"transform({sides.indexed_segments('geom', owner_mask)}, s -> {let('ends', sides.normalize_direction('s'), normalized_segment)})"
    outlines = broadcast_if_small(zones.selectExpr(*zone_keys, f"{outline} AS outline"))
    west, east, north = (
        f"geom.{bound} {double(margin)}" for bound in ("xmin -", "xmax +", "ymax +")
    )
    bbox_filter = sides.bbox_intersects("s", west, "double('-Infinity')", east, north)
    joined = lookup_join(pairs, outlines, zone_keys)
    return with_columns(joined, zone_sides=f"filter(outline, s -> {bbox_filter})").drop(
        "outline"
    )


def clip_to_zone(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Intersect each polygon with a single zone, given the ``zone_sides`` added by ``with_zone_sides``."""
    fields = {field: f"s.{field}" for field in sides.INDEXED_FIELDS} | {
        "owner": f"{_ZONE}L"
    }
    all_segments = f"concat({sides.indexed_segments('geom')}, transform(zone_sides, s -> {named_struct(**fields)}))"
    return _rebuild_polygons(pairs, keys, all_segments, _POLYGON ^ _ZONE)


def subtract_zones(pairs: DataFrame, keys: list[str], clearance: float) -> DataFrame:
    """Subtract all zones in ``zone_sides`` (see ``with_zone_sides``) from each polygon, leaving a ``clearance`` gap."""
    return _rebuild_polygons(
        pairs,
        keys,
        f"concat({sides.indexed_segments('geom')}, zone_sides)",
        _POLYGON,
        clearance,
    )


def clip(shapes: DataFrame, key: str, zones: DataFrame) -> DataFrame:
    """Clip polygons to each zone they overlap, returning their columns, ``zone_id``, ``common_m2`` and the new ``geom``.

    ``key`` uniquely identifies a row of ``shapes``. A polygon strictly inside the zone, not touching its
    boundary, is returned unchanged. If a clipped polygon cannot be traced, its row is kept with a null ``geom``.
    """
    shapes = checkpoint(shapes)
    zones = zones.select("zone_id", "geom")
    keys = [key, "zone_id"]
    pairs = ZoneIndex(zones).pair_shapes(shapes.select(key, "geom"))
    relations = (
        relate(pairs)
        .groupBy(*keys)
        .agg(
            *named_columns(
                is_disturbed="bool_or(is_divided)", rings_inside="sum(starts_inside)"
            )
        )
    )
    flagged = with_columns(
        compute_intersection_area(pairs)
        .join(relations, keys)
        .join(shapes.hint("merge"), key),
        is_cut="is_disturbed OR rings_inside < size(flatten(geom.pieces))",
    )
    overlaps = checkpoint(flagged.drop("is_disturbed", "rings_inside"))

    clipped_geoms = clip_to_zone(
        with_zone_sides(
            overlaps.where("is_cut").select(*keys, "geom"), zones, ["zone_id"]
        ),
        keys,
    )
    clipped_rows = (
        overlaps.where("is_cut")
        .drop("geom")
        .join(clipped_geoms.drop("is_traced"), keys, "left")
    )
    return overlaps.where("NOT is_cut").unionByName(clipped_rows).drop("is_cut")
