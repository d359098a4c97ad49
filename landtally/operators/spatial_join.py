"""Spatial joins implemented as equi-joins on grid cells.

Both sides are split into tiles and joined on the cell key. The result is a DataFrame of *tile pairs*:
rows with the columns of both sides, the cell key, the left tile as ``tile`` and the right tile as
``other``. ``meeting`` and the overlay operators reduce tile pairs to shape pairs. The columns of each
side must uniquely identify its rows, and the two sides must not share column names.

* ``ZoneIndex`` joins features with boundary layers. It estimates the size of its tiles and broadcasts
  them, so features are matched map-side; an index too large to broadcast falls back to a shuffle join.
  Features may be passed unparsed, which saves a Python step.
* ``pair_shapes`` shuffle-joins two large tables.

Coordinates are unbounded. Shapes too large for the grid are joined on coarser grids.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    expr,
    greatest,
    inline,
    least,
    when,
)

from landtally.batches.ragged import to_bool_mask
from landtally.batches.refine import are_within_distance, gaps_between, relate_tiles
from landtally.batches.steps import in_steps
from landtally.functions import tiles
from landtally.functions.sides import COORDINATE_TOLERANCE_M
from landtally.functions.sql import Sql, clamp, double, named_struct
from landtally.limits import BROADCAST_BYTES, DENSE_CELL_ROWS
from landtally.operators.frames import (
    columns_except,
    with_columns,
    with_columns_evaluated_once,
    named_columns,
    union_all,
)
from landtally.operators.nesting import filter_and_nest, with_origin_row_id
from landtally.operators.quadtree import plan_grids, spans_few_cells
from landtally.operators.shapes import (
    CELL_KEYS,
    LEVEL_FACTOR,
    Box,
    Grid,
    get_attribute_columns,
    cut_ordinary_shapes,
    grid_level,
    tile_and_measure,
    tile_on_grids,
    tile_shapes,
    with_geometry,
)
from landtally.operators.skew import lookup_join, salt_sides, get_target_parallelism
from landtally.session import run_concurrently
from landtally.workspace import checkpoint, checkpoint_with_metrics

# Cell sizes in metres. Powers of two keep cell edges exact and nest the finer grid in the coarser one.
ZONE_CELL_M = 16384.0
FEATURE_CELL_M = 1024.0

MAX_GRIDS = 16

_BOXES_INTERSECT = tiles.boxes_meet("tile", "other")
_IS_COVERED = "size(other.sides) = 0"
_MEETS_COVER = "size(tile.starts) > 0"
_ENTERS_COVER = "array_contains(tile.starts.flat, false)"
_SKEWED_CELL_BYTES = 64
_RELATION_TYPE = "struct<meets: boolean, is_divided: boolean, starts_inside: bigint, enters: boolean, boundary_m: double>"


def _compute_cell_stats(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compute each cell's row count per side, subcell size (``pitch``) and estimated occupied subcells (``patches``).

    The subcell size is twice the root mean square of the bounding box sizes, which limits the row growth
    from exploding to subcells to a small factor, however much the sizes vary.
    """
    boxes_df = union_all(
        df.selectExpr(
            *CELL_KEYS,
            f"{is_left} AS is_left",
            *(f"{tile_col}.{edge}" for edge in Box._fields),
        )
        for df, tile_col, is_left in ((left, "tile", True), (right, "other", False))
    )
    subcell_size = (
        "greatest(2 * sqrt(avg(power(greatest(xmax - xmin, ymax - ymin), 2))), 0.01D)"
    )
    return boxes_df.groupBy(*CELL_KEYS).agg(
        *named_columns(
            lefts="double(count_if(is_left))",
            rights="double(count_if(NOT is_left))",
            pitch=subcell_size,
            patches=f"nanvl((1 + stddev_pop(xmin) / {subcell_size}) * (1 + stddev_pop(ymin) / {subcell_size}), 1D)",
        )
    )


def _find_skewed_cells(left: DataFrame, right: DataFrame) -> DataFrame | None:
    """Return the cells with too many rows or pairs, with their ``pitch`` and salt counts, or None if there are none.

    No grid can separate bounding boxes that lie on top of each other, so the larger side is salted
    until no join key exceeds its target share of all pairs. A cell that is empty on one side gets a
    salt count of zero.
    """
    spark = left.sparkSession
    row_threshold = DENSE_CELL_ROWS.of(spark)
    skewed_cells_df, metrics = checkpoint_with_metrics(
        _compute_cell_stats(left, right).where(
            f"greatest(lefts * rights, lefts + rights) > {row_threshold**2}"
        ),
        cells="count(*)",
        pairs="sum(lefts * rights / patches)",
    )
    if metrics["cells"] == 0:
        return None
    max_pairs_per_key = max(
        row_threshold**2, metrics["pairs"] / (4 * get_target_parallelism(left))
    )
    num_salts = (
        f"int(ceil(lefts * rights / power(patches, 2) / {double(max_pairs_per_key)}))"
    )
    salt_plan_df = skewed_cells_df.selectExpr(
        *CELL_KEYS,
        "pitch",
        f"IF(lefts >= rights, {num_salts}, 1) AS left_salts",
        f"IF(lefts >= rights, 1, {num_salts}) AS right_salts",
    )
    can_broadcast = metrics["cells"] * _SKEWED_CELL_BYTES <= BROADCAST_BYTES.of(spark)
    return broadcast(salt_plan_df) if can_broadcast else salt_plan_df.hint("merge")


def _explode_to_subcells(
    df: DataFrame, skewed_cells_df: DataFrame, tile_col: str
) -> DataFrame:
    """Explode each row of a skewed cell into one row per ``pitch``-wide subcell that its bounding box intersects."""
    df = lookup_join(df, skewed_cells_df, CELL_KEYS, "left").fillna(
        {"left_salts": 1, "right_salts": 1}
    )
    df = df.where("left_salts > 0 AND right_salts > 0")
    for axis in "xy":
        subcells = f"sequence(floor({tile_col}.{axis}min / pitch), floor({tile_col}.{axis}max / pitch))"
        df = with_columns(
            df,
            **{f"patch_{axis}": f"explode(IF(pitch IS NULL, array(0L), {subcells}))"},
        )
    return df


def join_tiles(left: DataFrame, right: DataFrame) -> DataFrame:
    """Shuffle-join checkpointed ``tile`` rows with ``other`` rows in the same cell whose bounding boxes intersect.

    In a skewed cell, rows are compared only within subcells. To avoid duplicates, a pair is kept only in the
    subcell that contains the lower-left corner of the boxes' intersection (Dittrich and Seeger, ICDE 2000).
    """
    skewed_cells_df = _find_skewed_cells(left, right)
    if skewed_cells_df is None:
        return left.join(right.hint("merge"), CELL_KEYS).where(_BOXES_INTERSECT)

    left = _explode_to_subcells(left, skewed_cells_df, "tile")
    right = _explode_to_subcells(right, skewed_cells_df, "other")
    left, right = salt_sides(left, right, "left_salts", "left_salt")
    right, left = salt_sides(right, left, "right_salts", "right_salt")
    plan_columns = ["pitch", "left_salts", "right_salts"]
    subcell_keys = ["patch_x", "patch_y", "left_salt", "right_salt"]
    join_keys = [*CELL_KEYS, *subcell_keys]
    num_partitions = get_target_parallelism(left)
    is_reference_subcell = " AND ".join(
        f"patch_{axis} = floor(greatest(tile.{axis}min, other.{axis}min) / pitch)"
        for axis in "xy"
    )
    return (
        left.repartition(num_partitions, *join_keys)
        .join(
            right.drop(*plan_columns)
            .repartition(num_partitions, *join_keys)
            .hint("merge"),
            join_keys,
        )
        .where(f"{_BOXES_INTERSECT} AND (pitch IS NULL OR {is_reference_subcell})")
        .drop(*plan_columns, *subcell_keys)
    )


def _join_coarse_tiles(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join tiles on a coarse grid. Each ``tile`` box is clipped to that of ``other`` to keep measurements precise."""
    pairs_df = join_tiles(
        checkpoint(left), checkpoint(right).withColumnRenamed("tile", "other")
    )
    tile = col("tile")
    for edge, bound_fn in zip(Box._fields, (greatest, greatest, least, least)):
        tile = tile.withField(edge, bound_fn(f"tile.{edge}", f"other.{edge}"))
    return pairs_df.withColumn("tile", tile)


def pair_shapes(
    left: DataFrame,
    right: DataFrame,
    cell_size: float = FEATURE_CELL_M,
    cut: Callable[[DataFrame, float], DataFrame] = tile_shapes,
) -> DataFrame:
    """Return the tile pairs of two large shape tables. Two shapes are joined at the grid level of the larger one.

    ``cut`` splits shapes into rows, each with a cell of the given size and a ``tile`` with a bounding box in that cell.
    """
    (left_tiles_df, left_levels), (right_tiles_df, right_levels) = run_concurrently(
        left.sparkSession,
        [partial(cut_ordinary_shapes, side, cell_size, cut) for side in (left, right)],
    )

    def tile_at_level(shapes_df: DataFrame, comparison: str, level: int) -> DataFrame:
        return cut(
            shapes_df.where(f"{grid_level(cell_size)} {comparison} {level}"),
            cell_size * LEVEL_FACTOR**level,
        )

    return union_all(
        [
            join_tiles(
                left_tiles_df, right_tiles_df.withColumnRenamed("tile", "other")
            ),
            *(
                _join_coarse_tiles(
                    tile_at_level(left, "=", level), tile_at_level(right, "<=", level)
                )
                for level in left_levels
            ),
            *(
                _join_coarse_tiles(
                    tile_at_level(left, "<", level), tile_at_level(right, "=", level)
                )
                for level in right_levels
            ),
        ]
    )


def pair_columns(pairs_df: DataFrame) -> list[str]:
    """Return the tile pair columns that came from the two input tables."""
    return columns_except(pairs_df, *CELL_KEYS, "tile", "other")


def gaps(left_segments: Sql, right_segments: Sql) -> Column:
    """Compute the ``least`` and ``greatest`` distance from a point on either segment array to the other array."""
    distance_udf = arrow_udf(
        in_steps(gaps_between), "struct<least: double, greatest: double>"
    )
    return distance_udf(expr(left_segments), expr(right_segments))


def _apply_gap_tolerance(related_df: DataFrame, tolerance: float) -> DataFrame:
    """Set ``meets`` for disjoint tiles whose segments come within ``tolerance`` of each other."""
    nearby_segments = (
        f"filter(other.sides, side -> {tiles.is_near('side', 'tile', tolerance)})"
    )
    candidates_df = with_columns_evaluated_once(
        related_df, near_sides=f"IF(meets, NULL, {nearby_segments})"
    )
    min_distance = gaps(
        "IF(array_size(near_sides) > 0, tile.sides, NULL)", "near_sides"
    )["least"]
    return candidates_df.withColumn(
        "meets", col("meets") | (min_distance <= tolerance + 2 * COORDINATE_TOLERANCE_M)
    ).drop("near_sides")


def relate(
    pairs_df: DataFrame, in_depth: Sql = "false", tolerance: float = 0.0
) -> DataFrame:
    """Add spatial relation columns to tile pairs. A relation holds for two shapes iff it holds in one of their cells.

    * ``meets``: the tiles intersect, because their segments do or a ring or line of one is inside the other.
      With a ``tolerance``, being within that distance is enough; ``other`` must have been tiled with that ``reach``.
    * ``is_divided``: the boundary of ``other`` intersects the shape.
    * ``starts_inside``: the number of the shape's rings or lines that start inside ``other``.

    For rows where ``in_depth`` is true and ``other`` is a polygon, also compute:

    * ``enters``: the overlap has positive area (polygons) or length (lines, including along the boundary).
    * ``boundary_m``: the length of the shape's segments that run along the boundary of ``other`` in the cell.
    """
    # Most features lie in cells fully covered by a zone. Those pairs are resolved in SQL, and the UDF gets null tiles.
    covered_relation = named_struct(
        meets=_MEETS_COVER,
        is_divided="false",
        starts_inside="bigint(size(tile.starts))",
        enters=f"({in_depth}) IS TRUE AND {_ENTERS_COVER}",
        boundary_m="0D",
    )
    unresolved_tiles = [
        expr(f"IF({_IS_COVERED}, NULL, {tile_col})") for tile_col in ("tile", "other")
    ]
    udf_relation = arrow_udf(in_steps(relate_tiles), _RELATION_TYPE)(
        *unresolved_tiles, expr(in_depth)
    )
    related_df = pairs_df.select(
        "*",
        inline(
            array(
                when(expr(_IS_COVERED), expr(covered_relation)).otherwise(udf_relation)
            )
        ),
    )
    return _apply_gap_tolerance(related_df, tolerance) if tolerance else related_df


def meeting(pairs_df: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Return one row per intersecting shape pair (see ``relate``). Touching counts; lying inside a hole does not."""
    return (
        relate(pairs_df, tolerance=tolerance)
        .where("meets")
        .select(*pair_columns(pairs_df))
        .distinct()
    )


def _match_tile_batch(
    ours: pa.Array, theirs: pa.Array, must_overlap: pa.Array, reach: float
) -> pa.Array:
    relation = relate_tiles(ours, theirs, must_overlap)
    is_match = np.where(
        to_bool_mask(must_overlap),
        to_bool_mask(relation.field("enters")),
        to_bool_mask(relation.field("meets")),
    )
    if reach:
        disjoint_idx = np.flatnonzero(~(is_match | to_bool_mask(must_overlap)))
        is_match[disjoint_idx] = are_within_distance(
            ours.take(disjoint_idx),
            theirs.take(disjoint_idx),
            reach + 2 * COORDINATE_TOLERANCE_M,
        )
    return pa.array(is_match)


def _is_match(
    settled: pa.Array,
    ours: pa.Array,
    theirs: pa.Array,
    must_overlap: pa.Array,
    reach: float = 0.0,
) -> np.ndarray:
    """Return a mask of the tile pairs that are within ``reach``, or that overlap where ``must_overlap`` is set.

    A non-null ``settled`` value is a precomputed result; the tiles of such a pair are null.
    """

    @in_steps
    def match_masked_rows(mask: pa.Array, *columns: pa.Array) -> pa.Array:
        return _match_tile_batch(*(column.filter(mask) for column in columns), reach)

    is_match = to_bool_mask(settled)
    is_unresolved = settled.is_null()
    is_match[to_bool_mask(is_unresolved)] = to_bool_mask(
        match_masked_rows(is_unresolved, ours, theirs, must_overlap)
    )
    return is_match


class ZoneIndex:
    """A spatial index of a boundary layer's tiles, built once and joined with any number of feature tables.

    Each zone is tiled on one of the index's ``grids``, none of which spans more than a few hundred cells. This bounds
    the tile count per zone, and also per feature, since features are tiled only within the grids. A typical layer has
    one grid of ``cell_size``; ``quadtree`` plans up to ``most_grids`` for a layer with very large or scattered zones.

    With a ``reach``, features are also paired with zones within that distance, and ``tag`` treats those as matches.
    """

    def __init__(
        self,
        zones: DataFrame,
        cell_size: float = ZONE_CELL_M,
        reach: float = 0.0,
        most_grids: int = MAX_GRIDS,
    ):
        if not 0 <= reach < math.inf:
            raise ValueError(
                f"a distance must be finite and not negative, unlike {reach}"
            )
        self.reach = reach
        self.columns = columns_except(zones, "geom")
        self._zones = zones

        # Most layers fit a single grid, so tile the zones in the same pass that checks whether this one does.
        level = grid_level(cell_size)
        observation = Observation()
        extent_aggs = {
            edge: f"coalesce({edge[1:]}(geom.{edge}), 0D)" for edge in Box._fields
        }
        base_level_df = zones.observe(
            observation,
            *named_columns(**extent_aggs, level=f"coalesce(max({level}), 0)"),
        ).where(f"{level} = 0")
        self._store(tile_shapes(base_level_df, cell_size, reach=reach))
        extent = Box(*map(observation.get.get, Box._fields))
        max_level = observation.get["level"]
        self.extent = extent.grown(reach)
        self.grids = [Grid(0, cell_size, self.extent)]
        if max_level or not spans_few_cells(extent, cell_size):
            valid_zones_df = checkpoint(zones.where("geom IS NOT NULL"))
            grids, grid_number = plan_grids(
                valid_zones_df, cell_size, extent, max_level, most_grids
            )
            self.grids = [
                grid._replace(extent=grid.extent.grown(reach)) for grid in grids
            ]
            tile_dfs = [
                tile_on_grids(
                    valid_zones_df.where(f"{grid_number} = {grid.number}"),
                    [grid],
                    reach=reach,
                )
                for grid in self.grids
            ]
            self._store(union_all(tile_dfs))

    def _store(self, tiles_df: DataFrame) -> None:
        attribute_bytes = f"octet_length(to_json(struct({', '.join(self.columns)})))"
        self.tiles, metrics = checkpoint_with_metrics(
            tiles_df.withColumnRenamed("tile", "other"),
            size=f"sum(160 + {attribute_bytes} + 48 * size(other.sides) + 32 * size(other.starts))",
        )
        self.is_broadcast = (metrics["size"] or 0) <= BROADCAST_BYTES.of(
            tiles_df.sparkSession
        )

    def _join_broadcast(self, tiles_df: DataFrame, how: str) -> DataFrame:
        zone_tiles_df = broadcast(
            self.tiles.withColumnsRenamed({"cell_x": "zone_x", "cell_y": "zone_y"})
        )
        join_condition = expr(
            f"cell_x = zone_x AND cell_y = zone_y AND {_BOXES_INTERSECT}"
        )
        return tiles_df.join(zone_tiles_df, join_condition, how).drop(
            "zone_x", "zone_y"
        )

    def _pair_tiles(self, tiles_df: DataFrame) -> DataFrame:
        if self.is_broadcast:
            return self._join_broadcast(tiles_df, "inner")
        return join_tiles(checkpoint(tiles_df), self.tiles)

    def pair_boxes(self, df: DataFrame) -> DataFrame:
        """Return tile pairs for rows whose ``tile`` is only a bounding box within one cell of the requested size."""

        def build_cell_key(grid: Grid) -> Sql:
            padded_extent = grid.extent.grown(2 * grid.cell_size)
            size = double(grid.cell_size)
            x, y = (
                clamp(f"tile.{axis}min", *map(double, padded_extent[i::2]))
                for i, axis in enumerate("xy")
            )
            return named_struct(
                cell_x=f"floor({x} / {size}) + {grid.first_column}L",
                cell_y=f"floor({y} / {size})",
            )

        return self._pair_tiles(
            df.selectExpr(
                "*", f"inline(array({', '.join(map(build_cell_key, self.grids))}))"
            )
        )

    def pair_shapes(self, features: DataFrame) -> DataFrame:
        """Return the tile pairs of features and zones."""
        return self._pair_tiles(tile_on_grids(features, self.grids))

    def pair_zones(self, where: Sql, **columns: Sql) -> DataFrame:
        """Self-join the zones into tile pairs. The left side is filtered by ``where`` and projected to ``columns``."""
        if len(self.grids) > 1:
            return self.pair_shapes(
                self._zones.where(where).select(*named_columns(**columns), "geom")
            )
        return self._pair_tiles(
            self.tiles.where(where).select(
                *CELL_KEYS, *named_columns(**columns, tile="other")
            )
        )

    def _tag_in_place(self, tiles_df: DataFrame, must_overlap: Sql) -> DataFrame:
        pairs_df = self._join_broadcast(tiles_df, "left")
        is_resolved = f"other IS NULL OR {_IS_COVERED}"
        is_match = (
            f"other IS NOT NULL AND IF({must_overlap}, {_ENTERS_COVER}, {_MEETS_COVER})"
        )
        predicate_inputs = {
            "settled": f"IF({is_resolved}, ({is_match}) IS TRUE, NULL)",
            **{
                tile_col: f"IF({is_resolved}, NULL, {tile_col})"
                for tile_col in ("tile", "other")
            },
            "must_overlap": must_overlap,
        }
        zone_struct = f"struct({', '.join(self.columns)})"
        candidates_df = pairs_df.select(
            *columns_except(tiles_df, *CELL_KEYS, "tile"),
            *named_columns(zones=zone_struct, **predicate_inputs),
        )
        tagged_df = filter_and_nest(
            candidates_df,
            "zones",
            partial(_is_match, reach=self.reach),
            *predicate_inputs,
        )
        return with_columns(tagged_df, zones="array_distinct(zones)")

    def tag(self, features: DataFrame, must_overlap: Sql = "false") -> DataFrame:
        """Return one row per feature with a ``zones`` column: the distinct zones that it intersects.

        For zones where ``must_overlap`` is true, touching is not enough. The array is empty for a
        feature that is unparseable or unmatched, and is never larger than the boundary layer.
        If the index is broadcast, features are tagged map-side with no shuffle.
        """
        if self.is_broadcast:
            return self._tag_in_place(
                tile_on_grids(with_origin_row_id(features), self.grids, outer=True),
                must_overlap,
            )
        key_columns = get_attribute_columns(features)
        pairs_df = union_all(
            [self.pair_shapes(features), features.select(*key_columns)]
        )
        matched_zone = f"IF(IF({must_overlap}, enters, meets), struct({', '.join(self.columns)}), NULL)"
        matches_df = relate(pairs_df, must_overlap, self.reach).selectExpr(
            *key_columns, f"{matched_zone} AS zone"
        )
        # collect_set uses sort-based aggregation, which is much faster when the first key has high cardinality.
        group_keys = [
            *named_columns(sort_key=f"xxhash64({', '.join(key_columns)})"),
            *key_columns,
        ]
        return (
            matches_df.groupBy(*group_keys)
            .agg(*named_columns(zones="collect_set(zone)"))
            .drop("sort_key")
        )

    def tag_and_measure(
        self, raw_features: DataFrame, must_overlap: Sql = "false"
    ) -> DataFrame:
        """Apply ``tag`` to unparsed features and add ``area_m2``, which is null iff the shape cannot be parsed.

        On a typical layer this uses one fewer Python worker per task than parsing the features first.
        """
        if self.is_broadcast and [grid.number for grid in self.grids] == [0]:
            _, cell_size, extent = self.grids[0]
            return self._tag_in_place(
                tile_and_measure(with_origin_row_id(raw_features), cell_size, extent),
                must_overlap,
            )
        return self.tag(
            with_columns(
                with_geometry(raw_features).drop("shape"), area_m2="geom.area"
            ),
            must_overlap,
        )


def spatial_join(
    features: DataFrame,
    zones: DataFrame,
    how: str = "inner",
    cell_size: float = ZONE_CELL_M,
    eps: float = 0.0,
) -> DataFrame:
    """Join features with the zones that they intersect, dropping ``geom``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. With a tolerance ``eps``, shapes also match if
    the minimum distance between them is at most that many metres.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unknown join type {how!r}")
    index = ZoneIndex(zones, cell_size, eps)
    if how == "inner" and not index.is_broadcast:
        return meeting(index.pair_shapes(features), eps)
    tagged_df = index.tag(features)
    if how in ("inner", "left"):
        return tagged_df.selectExpr(
            "*", "inline(zones)" if how == "inner" else "inline_outer(zones)"
        ).drop("zones")
    return tagged_df.where(
        "size(zones) > 0" if how == "left_semi" else "size(zones) = 0"
    ).drop("zones")
