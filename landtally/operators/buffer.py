"""Estimate the area within a buffer distance of any line, per zone.

The plane is sampled on a fixed lattice, with 64 sample points of a row packed into one machine word. Each segment
sets the bits of the points near it, and ``bit_or`` merges all segments before the shuffle, so downstream work is
bounded by the covered area regardless of line density. Rows and columns are offset from each other
by the golden ratio, so that axis-aligned lines do not line up with the sample points.

An east-west edge can still be off by a word or two. Each row's offsets start at a height derived
from a hash of its index, so the errors of different edges are independent, regardless of line spacing, and
accumulate only like a random walk. That is negligible over many thousands of words. Zones with fewer words are
resampled on a lattice sixteen times as dense.
"""

import math

from pyspark.sql import DataFrame

from landtally.functions import sides, tiles
from landtally.functions.sql import Sql, clamp, double, named_struct
from landtally.operators.distance import compute_min_distance
from landtally.operators.frames import columns_except, with_columns, named_columns
from landtally.operators.loops import Loop
from landtally.operators.shapes import Box, cells_between
from landtally.operators.spatial_join import ZONE_CELL_M, ZoneIndex
from landtally.workspace import broadcast_if_small, checkpoint

_GOLDEN_RATIO = (1 + math.sqrt(5)) / 2
_WORD_KEYS = ("word_column", "word_row")

_COARSE_ROWS_PER_RADIUS = 6
_FINE_ROWS_PER_RADIUS = 24
_MIN_WORDS_FOR_CONVERGENCE = 16384


class _Lattice:
    """A sampling lattice with a row height of at most ``spacing`` and four sample points per row height."""

    def __init__(self, spacing: float):
        self.row_height = 2.0 ** math.floor(math.log2(spacing))
        self.probe_gap = self.row_height / 4
        self.word_width = 64 * self.probe_gap

    def word(self, column: Sql, row: Sql) -> Sql:
        """Return a struct with the ``x`` of a word's first sample point and the ``y`` shared by all its points."""
        x_offset = f"pmod({row} * {double(_GOLDEN_RATIO)}, 1D)"
        y_offset = f"pmod({column} * {double(_GOLDEN_RATIO)} + hash({row}) / {double(2**32)}, 1D)"
        return named_struct(
            x=f"{column} * {double(self.word_width)} + {x_offset} * {double(self.probe_gap)}",
            y=f"({row} + {y_offset}) * {double(self.row_height)}",
        )

    def bits_from(self, x: Sql) -> Sql:
        """Return a bitmask of the sample points of ``word`` that are at or east of ``x``."""
        first_bit = f"ceil({clamp(f'({x} - word.x) * {double(1 / self.probe_gap)}', '0D', '64D')})"
        return f"IF({first_bit} = 64, 0L, shiftleft(-1L, int({first_bit})))"


def _furthest_reach(radius: float, sign: str) -> Sql:
    """Return the east (+) or west (-) limit of the buffer of ``side`` on the row of ``word``, or NaN if they are disjoint."""
    dx, dy = sides.dx("side"), sides.dy("side")
    normal_offset = (
        f"{double(radius)} * {dx} * signum({dy}) / ({sides.length('side')} + 1e-300D)"
    )
    fraction = clamp(
        f"coalesce(try_divide(word.y - side.y1 {sign} {normal_offset}, {dy}), signum(0 {sign} {dx}))",
        "0D",
        "1D",
    )
    return f"{sides.x_at('side', fraction)} {sign} sqrt({double(radius**2)} - power(word.y - {sides.y_at('side', fraction)}, 2))"


def _covered_words(
    lines: DataFrame, radius: float, lattice: _Lattice, extent: Box
) -> DataFrame:
    """Return ``word_column``, ``word_row`` and ``bits`` for the words with a sample point within ``radius`` of a line."""
    radius_sql = double(radius)
    width_sql = double(lattice.word_width)
    column_range = cells_between(
        f"least(side.x1, side.x2) - {radius_sql}",
        f"greatest(side.x1, side.x2) + {radius_sql}",
        lattice.word_width,
        extent.xmin,
        extent.xmax,
    )
    y_at_column_edges = ", ".join(
        f"side.y1 + try_divide({sides.dy('side')} * ({edge} - side.x1), {sides.dx('side')})"
        for edge in (
            f"word_column * {width_sql} - {radius_sql}",
            f"(word_column + 1) * {width_sql} + {radius_sql}",
        )
    )
    row_range = cells_between(
        f"greatest(least(side.y1, side.y2), least({y_at_column_edges})) - {radius_sql}",
        f"least(greatest(side.y1, side.y2), greatest({y_at_column_edges})) + {radius_sql}",
        lattice.row_height,
        extent.ymin,
        extent.ymax,
    )
    segment_masks = (
        Loop(lines.selectExpr(f"explode({sides.from_geometry('geom')}) AS side"))
        .unpack("side", sides.FIELDS)
        .count("word_column", column_range)
        .count("word_row", row_range)
        .let("word", lattice.word(*_WORD_KEYS), ("x", "y"))
        .let(
            "near",
            named_struct(
                west=_furthest_reach(radius, "-"), east=_furthest_reach(radius, "+")
            ),
            ("west", "east"),
        )
        .where("NOT isnan(near.west) AND NOT isnan(near.east)")
        .select(
            *_WORD_KEYS,
            bits=f"{lattice.bits_from('near.west')} & ~{lattice.bits_from('near.east')}",
        )
    )
    return (
        segment_masks.groupBy(*_WORD_KEYS)
        .agg(*named_columns(bits="bit_or(bits)"))
        .where("bits != 0")
    )


def _estimate_area_on_lattice(
    lines: DataFrame, radius: float, zone_index: ZoneIndex, lattice: _Lattice
) -> DataFrame:
    words = with_columns(
        _covered_words(lines, radius, lattice, zone_index.extent),
        word=lattice.word(*_WORD_KEYS),
    )
    bbox = named_struct(
        xmin="word.x",
        ymin="word.y",
        xmax=f"word.x + {double(63 * lattice.probe_gap)}",
        ymax="word.y",
    )

    # Even-odd rule: each edge toggles the sample points whose test path (see ``functions.tiles``) it crosses.
    crossing_x = f"edge.x1 + try_divide({sides.dx('edge')} * (word.y - edge.y1), {sides.dy('edge')})"
    toggle_masks = [
        f"IF((edge.y1 < word.y) != (edge.y2 < word.y), {lattice.bits_from(crossing_x)}, 0L)"
    ] + [
        f"IF((edge.y{end} < word.y) != (edge.y{end} < other.south), {lattice.bits_from(f'edge.x{end}')}, 0L)"
        for end in "12"
    ]
    inside_counts = (
        Loop(zone_index.pair_boxes(with_columns(words, tile=bbox)))
        .unpack("word", ("x", "y"))
        .unpack("other", tiles.FIELDS)
        .each("edge", tiles.closed_segments("other"), sides.FIELDS)
        .select(*_WORD_KEYS, "zone_id", flips=f"bits & ({' ^ '.join(toggle_masks)})")
        .groupBy(*_WORD_KEYS, "zone_id")
        .agg(*named_columns(probes="bit_count(bit_xor(flips))"))
    )
    return inside_counts.groupBy("zone_id").agg(
        *named_columns(
            buffered_m2=f"sum(probes) * {double(lattice.probe_gap * lattice.row_height)}"
        )
    )


def estimate_buffered_area(
    lines: DataFrame, radius: float, zones: DataFrame
) -> DataFrame:
    """Return ``zone_id`` and ``buffered_m2``, the estimated area of each zone within ``radius`` of a line.

    The columns of ``lines`` must uniquely identify its rows. Zones with no buffered area are omitted.
    """
    coarse, fine = (
        _Lattice(radius / rows)
        for rows in (_COARSE_ROWS_PER_RADIUS, _FINE_ROWS_PER_RADIUS)
    )
    zones = zones.select("zone_id", "geom")
    cell_size = max(ZONE_CELL_M, coarse.word_width)
    min_area = _MIN_WORDS_FOR_CONVERGENCE * coarse.word_width * coarse.row_height
    coarse_areas = _estimate_area_on_lattice(
        lines, radius, ZoneIndex(zones, cell_size), coarse
    )
    converged = checkpoint(coarse_areas.where(f"buffered_m2 >= {min_area}"))

    unconverged_index = ZoneIndex(
        zones.join(converged, "zone_id", "left_anti"), cell_size, reach=radius
    )
    key_columns = columns_except(lines, "geom")
    nearby_keys = broadcast_if_small(
        compute_min_distance(unconverged_index.pair_shapes(lines), radius)
        .select(*key_columns)
        .distinct()
    )
    return converged.unionByName(
        _estimate_area_on_lattice(
            lines.join(nearby_keys, key_columns, "left_semi"),
            radius,
            unconverged_index,
            fine,
        )
    )
