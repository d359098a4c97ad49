"""A spatially partitioned Parquet table of shapes that supports data skipping in window queries."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit, struct

from landtally.functions import measures, tiles
from landtally.functions.projection import z_order_key
from landtally.functions.sql import Sql, double, named_struct
from landtally.operators.frames import columns_except, with_columns
from landtally.operators.shapes import Box, with_geometry
from landtally.operators.skew import get_target_parallelism
from landtally.operators.spatial_join import relate
from landtally.sinks.tables import VersionedTable

REGION_SIZE_M = 262_144.0

# How far a shape can extend from its centre and still be assigned to the centre's region.
_REGION_MARGIN_M = REGION_SIZE_M / 8

_REGION_COLUMNS = ["region_x", "region_y"]


def _region_index_expr(axis: str) -> Sql:
    is_compact = f"greatest(box.xmax - box.xmin, box.ymax - box.ymin) < {double(2 * _REGION_MARGIN_M)}"
    return f"IF({is_compact}, floor({measures.centre('box', axis)} / {double(REGION_SIZE_M)}), NULL)"


def _window_pruning_predicate(window: Box) -> Sql:
    """Build a predicate that prunes partitions by region and skips row groups by bounding box statistics."""
    region_filters, bbox_filters = [], []
    for axis, low, high in (
        ("x", window.xmin, window.xmax),
        ("y", window.ymin, window.ymax),
    ):
        first = math.floor((low - _REGION_MARGIN_M) / REGION_SIZE_M)
        last = math.floor((high + _REGION_MARGIN_M) / REGION_SIZE_M)
        region_filters.append(f"region_{axis} BETWEEN {first} AND {last}")
        bbox_filters.append(
            f"box.{axis}min <= {double(high)} AND box.{axis}max >= {double(low)}"
        )
    return f"((region_x IS NULL OR {' AND '.join(region_filters)}) AND {' AND '.join(bbox_filters)})"


class ShapeStore:
    """WKT shapes and their bounding boxes, partitioned by square region and sorted in Z-order.

    Very large shapes go in a separate partition that every search scans.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path)

    def write(self, texts: DataFrame) -> None:
        """Replace the store's contents with the parseable rows of ``texts``, which needs ``shape`` and ``shape_kind``."""
        bbox = named_struct(**{bound: f"geom.{bound}" for bound in Box._fields})
        parsed = with_geometry(with_columns(texts, kind="shape_kind")).where(
            "geom IS NOT NULL"
        )
        indexed = with_columns(
            with_columns(parsed, box=bbox).drop("geom"),
            region_x=_region_index_expr("x"),
            region_y=_region_index_expr("y"),
            place=z_order_key(measures.centre("box", "x"), measures.centre("box", "y")),
            tie_break=f"xxhash64({', '.join(columns_except(texts, 'shape', 'shape_kind'))})",
        )
        # Range partitioning evens out file sizes, and the tie-breaker avoids skew when many shapes share a location.
        partitioned = indexed.repartitionByRange(
            get_target_parallelism(texts), *_REGION_COLUMNS, "place", "tie_break"
        )
        self._table.write(
            partitioned.sortWithinPartitions(*_REGION_COLUMNS, "place").drop(
                "place", "tie_break"
            ),
            _REGION_COLUMNS,
        )

    def search(self, windows: Mapping[str, Box]) -> DataFrame:
        """Return each stored row once per window it intersects, with ``window_name`` and a ``wholly_inside`` flag."""
        pruned = self._table.read().where(
            " OR ".join(map(_window_pruning_predicate, windows.values()))
        )
        window_structs = [
            struct(
                lit(name).alias("window_name"),
                expr(tiles.from_box(*map(double, window))).alias("other"),
            )
            for name, window in windows.items()
        ]
        candidates = pruned.select("*", inline(array(*window_structs))).where(
            tiles.boxes_meet("box", "other")
        )
        is_inside = " AND ".join(
            f"box.{axis}min >= other.{axis}min AND box.{axis}max <= other.{axis}max"
            for axis in "xy"
        )
        columns = [
            "window_name",
            *columns_except(pruned, *_REGION_COLUMNS, "kind", "box"),
        ]

        # Only shapes that extend beyond the window need parsing and an exact intersection test.
        partial_overlaps = candidates.where(f"NOT ({is_inside})").repartition(
            get_target_parallelism(pruned), *columns
        )
        pairs = with_columns(
            with_geometry(with_columns(partial_overlaps, shape_kind="kind")),
            tile=tiles.whole("geom"),
        )
        intersecting = (
            relate(pairs).where("meets").selectExpr(*columns, "false AS wholly_inside")
        )
        return (
            candidates.where(is_inside)
            .selectExpr(*columns, "true AS wholly_inside")
            .unionByName(intersecting)
        )
