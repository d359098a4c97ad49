"""Planar geometry using exact rational arithmetic, without grids, tiles or tolerances."""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from functools import cache, cached_property
from itertools import pairwise

import numpy as np

Point = tuple[Fraction, Fraction]
Side = tuple[Point, Point]

WKT_NESTING_DEPTHS = {
    "LINESTRING": 1,
    "MULTILINESTRING": 2,
    "POLYGON": 2,
    "MULTIPOLYGON": 3,
}


class Shape:
    def __init__(self, keyword: str, pieces: list[list[list[Point]]]):
        self.keyword = keyword
        self.pieces = pieces
        self.solid = keyword.endswith("POLYGON")
        self.rings = [ring for part in pieces for ring in part]
        self.points = [point for ring in self.rings for point in ring]
        self.sides = [side for ring in self.rings for side in pairwise(ring)]
        self.ends = np.array(self.sides, dtype=float)
        self.low, self.high = self.ends.min(axis=1), self.ends.max(axis=1)
        self.box = (*self.low.min(axis=0).tolist(), *self.high.max(axis=0).tolist())

    def numbers_in(
        self, xmin: float, ymin: float, xmax: float, ymax: float
    ) -> list[int]:
        """Return the indices of the segments whose bounding boxes intersect the given box, padded by 1e-6."""
        mask = (self.low <= (xmax + 1e-6, ymax + 1e-6)) & (
            self.high >= (xmin - 1e-6, ymin - 1e-6)
        )
        return np.flatnonzero(mask[:, 0] & mask[:, 1]).tolist()

    def sides_in(self, *bbox: float) -> list[Side]:
        return [self.sides[index] for index in self.numbers_in(*bbox)]

    @cached_property
    def area(self) -> Fraction:
        return sum(
            abs(ring_area(part[0])) - sum(abs(ring_area(hole)) for hole in part[1:])
            for part in self.pieces
        )

    @cached_property
    def length(self) -> float:
        return math.fsum(map(length, self.sides))


def _parse_nested(tokens: list[str], depth: int) -> list | Point:
    if depth == 0:
        coords = tokens.pop(), tokens.pop()
        if not all(math.isfinite(float(coord)) for coord in coords):
            raise ValueError(coords)
        return Fraction(coords[0]), Fraction(coords[1])
    items, delimiter = [], tokens.pop()
    while delimiter == ("," if items else "("):
        items.append(_parse_nested(tokens, depth - 1))
        delimiter = tokens.pop()
    if delimiter != ")" or not items:
        raise ValueError(delimiter)
    return items


@cache
def read(text: str | None, kind: str) -> Shape | None:
    """Parse WKT into a Shape. Return None if it is missing, malformed or not of geometry type ``kind``."""
    try:
        tokens = re.findall(r"[(),]|[^\s(),]+", text or "")[::-1]
        keyword = tokens.pop().upper()
        body = _parse_nested(tokens, WKT_NESTING_DEPTHS[keyword])
    except (IndexError, KeyError, ValueError):
        return None
    if tokens or not keyword.endswith(kind):
        return None
    parts = body if keyword.startswith("MULTI") else [body]
    if kind == "POLYGON":
        return (
            Shape(keyword, parts)
            if all(
                len(ring) >= 4 and ring[0] == ring[-1]
                for part in parts
                for ring in part
            )
            else None
        )
    return (
        Shape(keyword, [[line] for line in parts])
        if all(len(line) >= 2 for line in parts)
        else None
    )


def cross(a: Point, b: Point, c: Point) -> Fraction:
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def ring_area(ring: Sequence[Point]) -> Fraction:
    return sum(cross(ring[0], a, b) for a, b in pairwise(ring)) / 2


def length(side: Side) -> float:
    return math.hypot(side[1][0] - side[0][0], side[1][1] - side[0][1])


def bounding_box(side: Side) -> tuple[float, ...]:
    (x1, y1), (x2, y2) = ((float(x), float(y)) for x, y in side)
    return min(x1, x2), min(y1, y2), max(x1, x2), max(y1, y2)


def along(side: Side, fraction: Fraction) -> Point:
    (x1, y1), (x2, y2) = side
    return x1 + fraction * (x2 - x1), y1 + fraction * (y2 - y1)


def holds(side: Side, point: Point) -> bool:
    return min(side) <= point <= max(side) and cross(*side, point) == 0


def crossing(side_a: Side, side_b: Side) -> Point | None:
    """Return the proper intersection of two segments (endpoints excluded), or None if there is none."""
    start_cross = cross(*side_b, side_a[0])
    end_cross = cross(*side_b, side_a[1])
    if (
        start_cross * end_cross < 0
        and cross(*side_a, side_b[0]) * cross(*side_a, side_b[1]) < 0
    ):
        return along(side_a, start_cross / (start_cross - end_cross))
    return None


def candidate_side_pairs(a: Shape, b: Shape) -> Iterator[tuple[int, int]]:
    for b_index in b.numbers_in(*a.box):
        for a_index in a.numbers_in(*bounding_box(b.sides[b_index])):
            yield a_index, b_index


@cache
def outlines_meet(a: Shape, b: Shape) -> bool:
    pairs = ((a.sides[i], b.sides[j]) for i, j in candidate_side_pairs(a, b))
    return any(
        crossing(s, t) or any(holds(s, p) for p in t) or any(holds(t, p) for p in s)
        for s, t in pairs
    )


def on_boundary(shape: Shape, point: Point) -> bool:
    return any(
        holds(side, point) for side in shape.sides_in(*bounding_box((point, point)))
    )


def inside(shape: Shape, point: Point) -> bool:
    """Test point-in-polygon by casting a ray eastward and applying the even-odd rule."""
    x, y = map(float, point)
    straddling = [
        (a, b)
        for a, b in shape.sides_in(x, y, math.inf, y)
        if (a[1] > point[1]) != (b[1] > point[1])
    ]
    return (
        shape.solid
        and sum((cross(a, b, point) > 0) == (b[1] > a[1]) for a, b in straddling) % 2
        == 1
    )


@cache
def meet(a: Shape, b: Shape) -> bool:
    return outlines_meet(a, b) or any(
        inside(other, ring[0])
        for shape, other in ((a, b), (b, a))
        for ring in shape.rings
    )


def _length_where(a: Shape, b: Shape, predicate: Callable[[Point], bool]) -> float:
    total = 0.0
    for side in a.sides:
        candidates = b.sides_in(*bounding_box(side))
        split_points = {
            *side,
            *(point for other in candidates for point in other if holds(side, point)),
        }
        split_points.update(
            filter(None, (crossing(side, other) for other in candidates))
        )
        total += sum(
            length(span)
            for span in pairwise(sorted(split_points))
            if predicate(along(span, Fraction(1, 2)))
        )
    return total


def shared_boundary_length(a: Shape, b: Shape) -> float:
    return _length_where(a, b, lambda point: on_boundary(b, point))


def area_where(
    shapes: Sequence[Shape],
    predicate: Callable[[list[bool]], bool],
    bounding_shapes: Sequence[Shape],
) -> float:
    """Return the area of the region where ``predicate`` holds, using a plane sweep.

    ``predicate`` receives one containment flag per shape in ``shapes``. The region it selects must lie entirely
    within ``bounding_shapes``.
    """
    xs = [x for shape in bounding_shapes for x, _ in shape.points]
    xmin, xmax = min(xs), max(xs)
    sides = [
        (min(side), max(side), shape_index)
        for shape_index, shape in enumerate(shapes)
        for side in shape.sides_in(float(xmin), -math.inf, float(xmax), math.inf)
    ]
    event_xs = {point[0] for side in sides for point in side[:2]}
    for a in bounding_shapes:
        for b in shapes:
            event_xs.update(
                point[0]
                for i, j in candidate_side_pairs(a, b)
                if (point := crossing(a.sides[i], b.sides[j]))
            )
    pending, active, total = sorted(sides, reverse=True), [], 0.0
    for left, right in pairwise(sorted(x for x in event_xs if xmin <= x <= xmax)):
        while pending and pending[-1][0][0] <= left:
            active.append(pending.pop())
        active = [side for side in active if side[1][0] >= right]
        mid_x = (left + right) / 2
        intercepts = sorted(
            (along((a, b), (mid_x - a[0]) / (b[0] - a[0]))[1], shape_index)
            for a, b, shape_index in active
        )
        in_shape = [False] * len(shapes)
        for (low, shape_index), (high, _) in pairwise(intercepts):
            in_shape[shape_index] = not in_shape[shape_index]
            if predicate(in_shape):
                total += float((high - low) * (right - left))
    return total


@cache
def overlap(a: Shape, polygon: Shape) -> float:
    """Return the size of the intersection with ``polygon``: its area if ``a`` is a polygon, its length if a line."""
    if not meet(a, polygon):
        return 0.0
    is_enclosed = not outlines_meet(a, polygon) and all(
        inside(polygon, ring[0]) for ring in a.rings
    )
    if is_enclosed and not any(inside(a, ring[0]) for ring in polygon.rings):
        return float(a.area) if a.solid else a.length
    if a.solid:
        return area_where([a, polygon], all, [a])
    return _length_where(
        a, polygon, lambda point: on_boundary(polygon, point) or inside(polygon, point)
    )


def distances(points: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Return the distance from each point to the nearest of the segments defined by ``endpoints``."""
    directions = endpoints[:, 1] - endpoints[:, 0]
    offsets = points[:, None] - endpoints[:, 0]
    fractions = np.clip(
        (offsets * directions).sum(axis=2)
        / np.maximum((directions**2).sum(axis=1), 1e-300),
        0,
        1,
    )
    return np.linalg.norm(offsets - fractions[..., None] * directions, axis=2).min(
        axis=1
    )


def point_distances(a: Shape, b: Shape) -> np.ndarray:
    """Return the distance from every vertex of each shape to the nearest segment of the other."""
    return np.concatenate(
        [
            distances(np.array(shape.points, dtype=float), other.ends)
            for shape, other in ((a, b), (b, a))
        ]
    )


def distance(a: Shape, b: Shape) -> float:
    return 0.0 if meet(a, b) else float(point_distances(a, b).min())


def _squared_distance_to_side(point: Point, side: Side) -> Fraction:
    (x, y), ((x1, y1), (x2, y2)) = point, side
    dot_product = (x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)
    squared_length = (x2 - x1) ** 2 + (y2 - y1) ** 2
    closest = along(side, min(max(Fraction(dot_product, squared_length or 1), 0), 1))
    return (x - closest[0]) ** 2 + (y - closest[1]) ** 2


def within_distance(a: Shape, b: Shape, tolerance: float) -> bool:
    """Return whether the minimum distance between two shapes, interiors included, is at most ``tolerance``.

    The tolerance is compared as its exact decimal value rather than its binary floating-point approximation.
    """
    if (intersects := meet(a, b)) or not tolerance:
        return intersects
    margins = np.array([-tolerance, -tolerance, tolerance, tolerance])
    return any(
        _squared_distance_to_side(point, side) <= Fraction(str(tolerance)) ** 2
        for shape, other in ((a, b), (b, a))
        for candidate in shape.sides_in(*(other.box + margins))
        for side in other.sides_in(*(bounding_box(candidate) + margins))
        for point in candidate
    )


def self_crossings(shape: Shape) -> list[tuple[Point, bool]]:
    """Return each proper self-intersection point and whether its two segments belong to the same ring."""
    ring_indices = [index for index, ring in enumerate(shape.rings) for _ in ring[1:]]
    candidates = (
        (crossing(shape.sides[i], shape.sides[j]), ring_indices[i] == ring_indices[j])
        for i, j in candidate_side_pairs(shape, shape)
        if i < j
    )
    return [(point, same_ring) for point, same_ring in candidates if point]


def centroid(shape: Shape) -> tuple[float, float]:
    if shape.solid:
        weighted_parts = []
        for part in shape.pieces:
            for ring_index, ring in enumerate(part):
                sign = 1 if (ring_area(ring) > 0) == (ring_index == 0) else -1
                weighted_parts += [
                    (sign * cross(ring[0], a, b), (ring[0], a, b))
                    for a, b in pairwise(ring)
                ]
    else:
        weighted_parts = [(Fraction(length(side)), side) for side in shape.sides]
    total_weight = sum(weight for weight, _ in weighted_parts)
    if total_weight <= 0:
        return float(shape.points[0][0]), float(shape.points[0][1])
    x, y = (
        sum(
            weight * sum(p[axis] for p in vertices) / len(vertices)
            for weight, vertices in weighted_parts
        )
        / total_weight
        for axis in (0, 1)
    )
    return float(x), float(y)


def to_lon_lat(x: float, y: float) -> tuple[float, float]:
    """Convert an EPSG:3005 point to longitude and latitude using Snyder's iterative inverse Albers formula."""
    semi_major_axis = 6378137.0
    flattening = 1 / 298.257222101
    e_squared = flattening * (2 - flattening)
    e = math.sqrt(e_squared)

    def q(phi: float) -> float:
        s = math.sin(phi)
        return (1 - e_squared) * (
            s / (1 - e_squared * s * s) - math.log((1 - e * s) / (1 + e * s)) / (2 * e)
        )

    def m(phi: float) -> float:
        return math.cos(phi) / math.sqrt(1 - e_squared * math.sin(phi) ** 2)

    origin_lat, parallel_1, parallel_2 = map(math.radians, (45, 50, 58.5))
    n = (m(parallel_1) ** 2 - m(parallel_2) ** 2) / (q(parallel_2) - q(parallel_1))
    c = m(parallel_1) ** 2 + n * q(parallel_1)
    east = x - 1_000_000
    south = semi_major_axis * math.sqrt(c - n * q(origin_lat)) / n - y
    target_q = (c - (math.hypot(east, south) * n / semi_major_axis) ** 2) / n
    phi = math.asin(target_q / 2)
    for _ in range(5):
        phi += (
            (1 - e_squared * math.sin(phi) ** 2) ** 2
            / (2 * math.cos(phi))
            * (target_q - q(phi))
            / (1 - e_squared)
        )
    return -126 + math.degrees(math.atan2(east, south)) / n, math.degrees(phi)


def to_web_mercator(longitude: float, latitude: float) -> tuple[float, float]:
    return 6378137 * math.radians(longitude), 6378137 * math.log(
        math.tan(math.pi / 4 + math.radians(latitude) / 2)
    )
