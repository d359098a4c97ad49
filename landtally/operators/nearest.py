"""Nearest-neighbour join against a table of lines, with no distance limit.

Target segments are sorted in Z-order and split into equal-sized blocks, indexed by a bounding box tree with
one table per level. All probes traverse the tree together, one join per level. At each level the distance
to a known target point gives an upper bound for the probe, and boxes beyond that bound are pruned. A remote
probe thus visits a few boxes per level instead of everything within a growing radius. Where the Z-order curve
jumps, a block's bounding box covers space far from its segments, so each block has a few tight leaf boxes.

Each probe is then shuffled to its best candidate block, which gives an exact distance. Its geometry is
returned and shuffled again only if other blocks lie within that distance. A block returns only its best
matches, so the number of output rows stays small however many targets overlap.
"""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from landtally.batches.closest import find_nearest_segments
from landtally.batches.refine import Tiles
from landtally.batches.sides import Segments
from landtally.functions import sides, tiles
from landtally.functions.projection import z_order_key
from landtally.functions.sql import Sql, double, let, named_struct
from landtally.limits import BROADCAST_BYTES, HOT_KEY_ROWS, EDGES_PER_TASK
from landtally.operators.frames import (
    with_columns,
    with_columns_evaluated_once,
    named_columns,
    create_empty_df,
)
from landtally.operators.skew import lookup_join, salt_sides, get_target_parallelism
from landtally.workspace import broadcast_if_small, checkpoint

_FAN_OUT = 16
_NODE_BYTES = 96

# Block size as a fraction of the edges that fit in a task, since the task also builds the block's search tree.
_BLOCK_SHARE = 1 / 64

# A block's Z-order range is as long as two to four of the quadtree cells that group its segments into leaf boxes.
_CELL_BITS = 2

# A tree node's bounding box, and one target point inside it.
_BOX_COLUMNS = ("xmin", "ymin", "xmax", "ymax", "x", "y")

_CANDIDATE_SCHEMA = "probe bigint, target bigint, distance double"
_INFINITY_SQL = "double('Infinity')"


def _piece_boxes(probes: DataFrame) -> DataFrame:
    """Return the bounding box and one vertex of each piece of each probe geometry."""
    bbox = {
        "xmin": "array_min(points.x)",
        "ymin": "array_min(points.y)",
        "xmax": "array_max(points.x)",
        "ymax": "array_max(points.y)",
        "x": "points[int(size(points) / 2)].x",
        "y": "points[int(size(points) / 2)].y",
    }
    bbox_struct = let(
        "points",
        "flatten(piece)",
        named_struct(**{f"probe_{name}": expr for name, expr in bbox.items()}),
    )
    return probes.selectExpr(
        "probe", f"inline(transform(geom.pieces, piece -> {bbox_struct}))"
    )


def _rank_sides_by_z_order(targets: DataFrame) -> tuple[DataFrame, int]:
    """Return the target segments with their global Z-order ``rank``, and the total segment count."""
    segments = targets.selectExpr("target", f"inline({sides.from_geometry('geom')})")
    keyed = checkpoint(
        with_columns(
            segments, place=z_order_key("(x1 / 2 + x2 / 2)", "(y1 / 2 + y2 / 2)")
        )
    )
    ordered = keyed.repartitionByRange(
        get_target_parallelism(targets), "place", "target"
    ).sortWithinPartitions("place", "target")
    numbered = checkpoint(
        with_columns(
            ordered, task="spark_partition_id()", number="monotonically_increasing_id()"
        )
    )
    partition_stats = sorted(
        numbered.groupBy("task").agg(F.min("number"), F.count("*")).collect()
    )
    start_ranks = [0, *accumulate(count for _, _, count in partition_stats)]
    offsets = ", ".join(
        f"{partition_id}, {rank - first_id}L"
        for (partition_id, first_id, _), rank in zip(partition_stats, start_ranks)
    )
    return (
        with_columns(numbered, rank=f"number + map({offsets or '0, 0L'})[task]"),
        start_ranks[-1],
    )


def _build_leaf_boxes(blocked: DataFrame, block_size: int) -> DataFrame:
    """Build the tree's leaves: one bounding box per block and non-empty Z-order ``cell``, with the block id as ``rank``."""
    shift = f"greatest(length(bin(max(place) - min(place))) - {_CELL_BITS}, 0)"
    block_shifts = broadcast_if_small(
        blocked.groupBy("block").agg(*named_columns(shift=shift))
    )
    bounds = {f"{axis}min": f"min(least({axis}1, {axis}2))" for axis in "xy"}
    bounds |= {f"{axis}max": f"max(greatest({axis}1, {axis}2))" for axis in "xy"}
    representative_point = {
        axis: f"min_by({axis}1, pmod(rank - {block_size // 2}, {block_size}))"
        for axis in "xy"
    }
    by_cell = blocked.join(block_shifts, "block").groupBy(
        "block", *named_columns(cell="shiftright(place, shift)")
    )
    return checkpoint(
        by_cell.agg(*named_columns(**bounds, **representative_point)).withColumnRenamed(
            "block", "rank"
        )
    )


def _build_tree_level(leaves: DataFrame, blocks_per_node: int) -> DataFrame:
    """Build one tree level: a bounding box per ``blocks_per_node`` blocks, with its ``child`` id and parent ``node``."""
    bounds = {bound: f"{bound[1:]}({bound})" for bound in _BOX_COLUMNS[:4]}
    representative_point = {
        axis: f"min_by({axis}, struct(pmod(rank - {blocks_per_node // 2}, {blocks_per_node}), -cell))"
        for axis in "xy"
    }
    boxes = leaves.groupBy(*named_columns(child=f"rank DIV {blocks_per_node}")).agg(
        *named_columns(**bounds, **representative_point)
    )
    return with_columns(boxes, node=f"child DIV {_FAN_OUT}")


def _join_child_boxes(
    visits: DataFrame, boxes: DataFrame, max_box_count: float
) -> DataFrame:
    """Join each visited ``node`` to its child ``boxes``, broadcasting them if ``max_box_count`` rows would fit."""
    if max_box_count * _NODE_BYTES <= BROADCAST_BYTES.of(visits.sparkSession):
        return visits.join(broadcast(boxes), "node")
    return lookup_join(checkpoint(visits), boxes.hint("merge"), ["node"])


def _may_contain_nearest(slack: float) -> Sql:
    return f"gap <= at_most + {double(slack)}"


def _with_box_distances(visits: DataFrame, slack: float) -> DataFrame:
    """Add the distances to each box and its known point, and drop boxes beyond the probe's upper bound, ``at_most``."""
    axis_gaps = [
        f"greatest({axis}min - probe_{axis}max, probe_{axis}min - {axis}max, 0D)"
        for axis in "xy"
    ]
    with_distances = with_columns(
        visits,
        gap=f"sqrt(power({axis_gaps[0]}, 2) + power({axis_gaps[1]}, 2))",
        to_known_point="sqrt(power(x - probe_x, 2) + power(y - probe_y, 2))",
    )
    return with_distances.where(_may_contain_nearest(slack))


def _prune_and_descend(
    visits: DataFrame, probe_columns: list[str], slack: float
) -> DataFrame:
    """Prune boxes that cannot contain the nearest target, and descend into the rest.

    The probe's upper bound from the parent level, ``at_most``, rules out most boxes before it is tightened.
    """
    upper_bound = "min(least(at_most, to_known_point)) OVER (PARTITION BY probe)"
    bounded = with_columns(_with_box_distances(visits, slack), at_most=upper_bound)
    return bounded.where(_may_contain_nearest(slack)).selectExpr(
        *probe_columns, "child AS node"
    )


def _find_candidate_blocks(
    probes: DataFrame, leaves: DataFrame, block_count: int, slack: float
) -> DataFrame:
    """Pair each ``probe`` with every ``block`` that may contain its nearest target.

    ``gap`` is the distance to the block's nearest leaf, ``turn`` is the block's position in the probe's search
    order, and ``next_gap`` is the gap of the next block in that order, if any.
    """
    unbounded = with_columns(_piece_boxes(probes), at_most=_INFINITY_SQL)
    probe_boxes = unbounded.repartition(get_target_parallelism(probes), "probe")

    blocks_per_node = 1
    while blocks_per_node * _FAN_OUT < block_count:
        blocks_per_node *= _FAN_OUT
    top_level_boxes = [
        named_struct(
            child=f"{box.child}L", **{name: double(box[name]) for name in _BOX_COLUMNS}
        )
        for box in _build_tree_level(leaves, blocks_per_node).take(_FAN_OUT)
    ]
    visits = _prune_and_descend(
        probe_boxes.selectExpr("*", f"inline(array({', '.join(top_level_boxes)}))"),
        probe_boxes.columns,
        slack,
    )
    while blocks_per_node > 1:
        blocks_per_node //= _FAN_OUT
        visits = _prune_and_descend(
            _join_child_boxes(
                visits,
                _build_tree_level(leaves, blocks_per_node),
                block_count / blocks_per_node,
            ),
            probe_boxes.columns,
            slack,
        )
    visits = _join_child_boxes(
        visits,
        leaves.selectExpr("rank AS node", *_BOX_COLUMNS),
        block_count * (2**_CELL_BITS + 1),
    )
    by_block = _with_box_distances(visits, slack).groupBy(
        "probe", *named_columns(block="node")
    )
    blocks = by_block.agg(*named_columns(gap="min(gap)", promise="min(to_known_point)"))
    window = "OVER (PARTITION BY probe ORDER BY gap, promise, block)"
    return with_columns(
        blocks, turn=f"row_number() {window}", next_gap=f"lead(gap) {window}"
    ).drop("promise")


def _search(
    visits: DataFrame, shapes: DataFrame, blocked: DataFrame, tie: float
) -> DataFrame:
    """Search each visited ``block`` for the nearest ``target`` and ``distance`` within ``at_most`` of each ``probe``.

    If a block ``next_gap`` away could still tie or beat the probe's best match, that row also carries the probe's
    ``tile`` from ``shapes``.
    """

    def search_block(probe_table: pa.Table, segment_table: pa.Table) -> pa.Table:
        *endpoints, target_ids = (
            column.to_numpy()
            for column in segment_table.select([*sides.FIELDS, "target"]).sort_by(
                "target"
            )
        )
        probe_tiles = probe_table["tile"].combine_chunks()
        probe_idx, segment_idx, distance = find_nearest_segments(
            Tiles(probe_tiles),
            probe_table["at_most"].to_numpy(),
            Segments(*endpoints),
            tie,
        )
        needs_second_pass = (np.diff(probe_idx, prepend=-1) != 0) & (
            probe_table["next_gap"].to_numpy()[probe_idx] <= distance + 2 * tie
        )
        matches = {
            "probe": probe_table["probe"].take(probe_idx),
            "target": target_ids[segment_idx],
            "distance": distance,
        }
        return pa.table(
            {
                **matches,
                "tile": probe_tiles.take(pa.array(probe_idx, mask=~needs_second_pass)),
            }
        )

    visits = checkpoint(visits)
    num_partitions = get_target_parallelism(shapes)
    salt_counts = visits.groupBy("block").agg(
        *named_columns(salts=f"ceil(count(*) / {HOT_KEY_ROWS.of(shapes.sparkSession)})")
    )
    salt_counts = broadcast_if_small(salt_counts)
    salted_probes, replicated_segments = salt_sides(
        visits.join(salt_counts, "block"),
        blocked.join(salt_counts, "block"),
        "salts",
        "salt",
    )
    salted_probes = (
        salted_probes.join(shapes.hint("merge"), "probe")
        .repartition(num_partitions, "block", "salt")
        .groupBy("block", "salt")
    )
    replicated_segments = replicated_segments.selectExpr(
        "block AS home", "salt AS copy", "target", *sides.FIELDS
    ).repartition(num_partitions, "home", "copy")
    cogrouped = salted_probes.cogroup(replicated_segments.groupBy("home", "copy"))
    return cogrouped.applyInArrow(
        search_block,
        StructType.fromDDL(_CANDIDATE_SCHEMA).add(
            "tile", shapes.schema["tile"].dataType
        ),
    )


def find_nearest_candidates(
    probes: DataFrame, targets: DataFrame, tie: float
) -> DataFrame:
    """Return a few (``probe``, ``target``, ``distance``) rows per probe, including all that ``find_nearest`` needs."""
    ranked, segment_count = _rank_sides_by_z_order(targets)
    if segment_count == 0:
        return create_empty_df(probes.sparkSession, _CANDIDATE_SCHEMA)
    block_size = max(
        int(EDGES_PER_TASK.of(probes.sparkSession) * _BLOCK_SHARE), _FAN_OUT
    )
    blocked = with_columns(ranked, block=f"rank DIV {block_size}")
    leaves = _build_leaf_boxes(blocked, block_size)
    block_count = -(-segment_count // block_size)
    candidate_blocks = checkpoint(
        _find_candidate_blocks(probes, leaves, block_count, 2 * tie)
    )

    shapes = with_columns_evaluated_once(probes, tile=tiles.whole("geom")).drop("geom")
    first_pass_visits = candidate_blocks.where("turn = 1").select(
        "probe", "block", "next_gap", *named_columns(at_most=_INFINITY_SQL)
    )
    first_pass = checkpoint(_search(first_pass_visits, shapes, blocked, tie))

    unresolved = first_pass.where("tile IS NOT NULL")
    upper_bounds = unresolved.groupBy("probe").agg(
        *named_columns(at_most="min(distance)")
    )
    remaining_blocks = (
        candidate_blocks.where("turn > 1")
        .join(upper_bounds, "probe")
        .where(_may_contain_nearest(2 * tie))
    )
    second_pass_visits = remaining_blocks.selectExpr(
        "probe", "block", "double(NULL) AS next_gap", "at_most"
    )
    second_pass = _search(
        second_pass_visits, unresolved.select("probe", "tile"), blocked, tie
    )
    return first_pass.drop("tile").unionByName(second_pass.drop("tile"))


def find_nearest(probes: DataFrame, targets: DataFrame, tie: float = 1e-6) -> DataFrame:
    """Return each ``probe`` with its nearest ``target`` line and minimum ``distance``, or no rows without targets.

    Each input needs its bigint id column (``probe`` or ``target``) and ``geom``; ``probes`` is read several times.
    Targets within ``tie`` of the minimum distance are tied, and ties are broken by the lowest id.
    """
    candidates = find_nearest_candidates(probes.select("probe", "geom"), targets, tie)
    tied = with_columns(
        candidates, least="min(distance) OVER (PARTITION BY probe)"
    ).where(f"distance <= least + {double(tie)}")
    return tied.groupBy("probe").agg(
        *named_columns(target="min(target)", distance="min(distance)")
    )
