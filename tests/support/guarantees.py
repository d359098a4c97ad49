"""Invariant checks for jobs whose output is approximate or has more than one valid result."""

import math
from collections import Counter
from datetime import datetime
from itertools import product

import numpy as np

from tests.support import exact
from tests.support.compare import assert_same_rows
from tests.support.expected_analyses import (
    centre,
    crossed_polygon_audit,
    get_active_features,
    get_row_label,
    find_overlaps,
)
from tests.support.expected_reports import (
    ORGANISATION,
    join_distinct,
    count_intersecting_areas,
    select_columns,
    report,
)
from tests.support.tables import LAYERS, LINES, POLYGONS, SpatialIndex, group_by


def assert_valid_cover(text: str, sources: list[exact.Shape]) -> None:
    """Assert that the WKT is a valid polygon covering exactly the intersection of the source shapes."""
    shape = exact.read(text, "POLYGON")
    assert shape and not exact.self_crossings(shape), text
    mismatch_area = exact.area_where(
        [shape, *sources],
        lambda inside: inside[0] != all(inside[1:]),
        [shape, sources[0]],
    )
    assert mismatch_area <= 1e-6 * shape.length, text
    assert math.isclose(
        exact.area_where([shape], all, [shape]), shape.area, rel_tol=1e-9
    ), text
    if shape.pieces != sources[0].pieces:
        assert all(len(set(ring)) == len(ring) - 1 for ring in shape.rings), text
        assert len({frozenset(edge) for edge in shape.sides}) == len(shape.sides), text


def crossed_polygon_repair(rows, tables):
    shapes = {
        (row.dataset, row.objectid): row.geom for row in tables.features(*POLYGONS)
    }
    areas = {
        audit_row[:2]: exact.area_where(
            [shapes[audit_row[:2]]], all, [shapes[audit_row[:2]]]
        )
        for audit_row in crossed_polygon_audit(tables)
    }
    assert_same_rows(
        ((*row[:2], row.repaired_ha) for row in rows),
        ((*key, m2 / 10_000) for key, m2 in areas.items()),
    )
    for row in rows:
        if areas[row[:2]]:
            assert_valid_cover(row.repaired_shape, [shapes[row[:2]]])
        else:
            assert row.repaired_shape is None


def nation_clipped_shapes(rows, tables):
    overlaps = find_overlaps(
        get_active_features(tables, "forest_auth"), tables.layer("nation_areas")
    )
    assert_same_rows(
        ((*row[:3], row.clipped_ha) for row in rows),
        ((b.objectid, b.map_label, z.objectid, m2 / 10_000) for b, z, m2 in overlaps),
    )
    sources = {
        (block.objectid, zone.objectid): (block.geom, zone.geom, m2)
        for block, zone, m2 in overlaps
    }
    for row in rows:
        block, zone, m2 = sources[row.objectid, row.nation_objectid]
        clipped = exact.read(row.clipped_shape, "POLYGON")
        assert clipped.box == row[-4:]
        if clipped.pieces != block.pieces or m2 != float(block.area):
            assert_valid_cover(row.clipped_shape, [block, zone])


def _assert_cleaned(rows, tables, polygons: dict) -> None:
    def get_tags(shape):
        units = [
            unit.landscape_unit_name
            for unit in tables.layer("landscape_units").meeting(shape)
        ]
        nations = {
            area.fn_area_r
            for area, m2 in tables.layer("nation_areas").overlapping(shape)
            if m2 > 1e-6
        }
        return join_distinct(units, "; "), join_distinct(nations - {None}, " & ")

    def get_key(row):
        return row[: row.__fields__.index("map_label")]

    assert sorted(map(get_key, rows)) == sorted(polygons)
    for row in rows:
        source, cleaned = polygons[get_key(row)], exact.read(
            row.cleaned_shape, "POLYGON"
        )
        shape = source.geom
        is_pending = getattr(source, "life_cycle_status_code", "") in ("PENDING", None)
        is_valid = not is_pending and not exact.self_crossings(shape)
        if row.outcome == "snapped":
            assert row.slivers_removed > 0 and not exact.self_crossings(cleaned)
            assert all(
                exact.on_boundary(shape, point) or exact.inside(shape, point)
                for point in cleaned.points
            )
        else:
            assert row.outcome in ("unchanged", "refused")
            assert cleaned.pieces == shape.pieces and row.slivers_removed == 0
        if is_valid:
            assert (row.landscape_unit_before, row.fn_before) == get_tags(shape)
            assert (row.landscape_unit_after, row.fn_after) == get_tags(
                cleaned if row.slivers_removed else shape
            )
        if is_valid and row.slivers_removed:
            overlapped = [
                zone
                for layer in LAYERS
                for zone, m2 in tables.layer(layer).overlapping(shape)
                if m2 > 1e-6
            ]
            assert (
                sum(not exact.meet(cleaned, zone.geom) for zone in overlapped)
                == row.slivers_removed
            )
            assert (
                exact.distances(np.array(cleaned.points, dtype=float), shape.ends).max()
                <= 1.002
            )
            assert 0 < shape.area - cleaned.area <= 1.002 * shape.length


def boundary_sliver_cleanup(rows, tables):
    polygons = tables.features(*POLYGONS, readable=True)
    _assert_cleaned(
        rows, tables, {(row.dataset, row.objectid): row for row in polygons}
    )


def traced_outline_cleanup(rows, tables):
    _assert_cleaned(
        rows,
        tables,
        {(row.objectid,): row for row in tables["traced_outlines"] if row.geom},
    )


def _douglas_peucker_count(points: np.ndarray) -> int:
    vertex_count, spans = 2, [(0, len(points) - 1)]
    while spans:
        first, last = spans.pop()
        distances = exact.distances(
            points[first : last + 1], points[None, [first, last]]
        )
        if distances.max() > 10:
            vertex_count += 1
            spans += [
                (first, first + distances.argmax()),
                (first + distances.argmax(), last),
            ]
    return vertex_count


def _is_within_tolerance(line: list, simplified: list) -> bool:
    """Return whether ``simplified`` is a subsequence of ``line`` with each dropped point within 10 m of its segment."""
    points, reachable_indices = np.array(line, dtype=float), (
        {0} if simplified[0] == line[0] else set()
    )
    indices_by_point = group_by(range(len(line)), line.__getitem__)
    for point in simplified[1:]:
        reachable_indices = {
            last
            for first, last in product(reachable_indices, indices_by_point[point])
            if first < last
            and exact.distances(
                points[first : last + 1], points[None, [first, last]]
            ).max()
            <= 10 + 1e-9
        }
    return len(line) - 1 in reachable_indices


def simplified_map_lines(rows, tables):
    shapes = {
        (row.dataset, row.objectid): row.geom
        for row in get_active_features(tables, *LINES)
    }
    assert_same_rows(
        (row[:4] for row in rows),
        ((*key, len(shape.pieces), len(shape.points)) for key, shape in shapes.items()),
    )
    for row in rows:
        simplified = exact.read(row.simplified_shape, "LINESTRING")
        assert len(simplified.points) == row.kept_points
        assert all(
            _is_within_tolerance(*lines)
            for lines in zip(shapes[row[:2]].rings, simplified.rings, strict=True)
        )
    baseline_count = sum(
        _douglas_peucker_count(np.array(line, dtype=float))
        for shape in shapes.values()
        for line in shape.rings
    )
    assert sum(row.kept_points for row in rows) <= 1.2 * baseline_count


def _sample_points_near(
    lines: list[exact.Shape], radius: float, gap: float
) -> np.ndarray:
    """Return the points of a rotated square grid, spaced ``gap`` apart, that lie within ``radius`` of any line."""
    rotation = np.array(
        [[math.cos(0.4), math.sin(0.4)], [-math.sin(0.4), math.cos(0.4)]]
    )
    samples = [np.empty(0, dtype=complex)]
    for start, end in (segment for line in lines for segment in line.ends @ rotation):
        split_points = np.linspace(
            start, end, int(np.linalg.norm(end - start) / 200) + 2
        )
        for subsegment in np.stack([split_points[:-1], split_points[1:]], axis=1):
            axis_ranges = (
                np.arange(low, high + 1)
                for low, high in zip(
                    (subsegment.min(axis=0) - radius) // gap,
                    (subsegment.max(axis=0) + radius) // gap,
                )
            )
            grid_points = (
                np.stack(np.meshgrid(*axis_ranges), axis=-1).reshape(-1, 2) * gap
            )
            samples.append(
                grid_points[exact.distances(grid_points, subsegment[None]) <= radius]
                @ (1, 1j)
            )
    distinct = np.unique(np.concatenate(samples))
    return np.column_stack([distinct.real, distinct.imag]) @ rotation.T


def road_buffer_footprint(rows, tables):
    units = tables.layer("landscape_units").rows
    roads = SpatialIndex(get_active_features(tables, "forest_road"))
    gap = 3.0
    assert_same_rows(
        (row[:3] for row in rows),
        (
            (unit.objectid, unit.landscape_unit_name, unit.geom.area / 10_000)
            for unit in units
        ),
    )
    estimates = {row.unit_objectid: row.disturbed_ha for row in rows}
    for unit in units:
        nearby_lines = [
            line
            for line in {road.geom for road in roads.around(unit.geom, 100)}
            if exact.distance(line, unit.geom) <= 100
        ]
        x, y = _sample_points_near(nearby_lines, 50, gap).T
        is_inside = np.zeros(len(x), dtype=bool)
        for (x1, y1), (x2, y2) in unit.geom.ends:
            is_inside ^= ((y1 > y) != (y2 > y)) & (
                ((x2 - x1) * (y - y1) > (y2 - y1) * (x - x1)) == (y2 > y1)
            )
        hectares = is_inside.sum() * gap**2 / 10_000
        assert abs(estimates[unit.objectid] - hectares) <= (
            max(0.02 * hectares, 0.1) if nearby_lines else 0
        ), (unit.objectid, hectares)


def approx_amended_permits(rows, tables):
    amendments = [row for row in tables["harvest_amend"] if row.amend_status_date]
    periods = group_by(
        product(amendments, range(3)),
        lambda pair: (*pair[0].amend_status_date.timetuple()[: pair[1]], None, None)[
            :2
        ],
    )
    assert_same_rows(
        (row[:3] for row in rows),
        ((*period, len(members)) for period, members in periods.items()),
    )
    for row in rows:
        permit_count = len(
            {get_row_label("harvest_amend", member) for member, _ in periods[row[:2]]}
        )
        assert abs(row.permits_estimate - permit_count) <= max(2, 0.05 * permit_count)


def approx_block_size_quantiles(rows, tables):
    groups = group_by(
        get_active_features(tables, *POLYGONS), lambda row: (row.dataset, row.district)
    )
    sizes = {
        key: np.sort([float(row.geom.area / 10_000) for row in members])
        for key, members in groups.items()
    }
    assert_same_rows(
        ((*row[:3], row.max_ha) for row in rows),
        ((*key, len(values), values[-1]) for key, values in sizes.items()),
    )
    for row in rows:
        assert row.p50_ha <= row.p90_ha <= row.p99_ha <= row.max_ha
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:6]):
            ranks = np.flatnonzero(np.abs(sizes[row[:2]] - estimate) < 1e-8) + 1
            assert (
                np.abs(ranks - quantile * row.features).min() <= 0.01 * row.features + 1
            )


def approx_busiest_files(rows, tables):
    for table in ("harvest_amend", "road_lines"):
        counts = Counter(
            row.forest_file_id
            for row in tables[table]
            if row.forest_file_id is not None
        )
        heavy_hitters, total = [
            row for row in rows if row.source_table == table
        ], counts.total()
        assert {
            file_id for file_id, count in counts.items() if count >= 0.002 * total
        } <= {row.forest_file_id for row in heavy_hitters}
        for row in heavy_hitters:
            assert (
                row.total_rows == total and counts[row.forest_file_id] >= 0.001 * total
            )
            assert abs(row.rows_estimate - counts[row.forest_file_id]) <= 0.001 * total


def engagement_audit_sample(rows, tables):
    population = select_columns(
        report(tables, "forest_auth"), "map_label region new_amend is_iha"
    )
    stratum_sizes = Counter(row[1:] for row in population)
    assert len({row[:4] for row in rows} & set(population)) == len(rows)
    assert Counter(row[1:] for row in rows) == {
        (*stratum, size, math.ceil(size / 20)): math.ceil(size / 20)
        for stratum, size in stratum_sizes.items()
    }


def district_from_location(rows, tables):
    blocks = tables.features("forest_auth", readable=True)
    training_labels = [
        row.district.upper()
        for row in blocks
        if row.district is not None and row.objectid % 5
    ]
    expected = [
        (
            row.objectid,
            row.map_label,
            "missing" if row.district is None else "held_out",
            row.district and row.district.upper(),
        )
        for row in blocks
        if row.district is None or row.objectid % 5 == 0
    ]
    assert_same_rows((row[:4] for row in rows), expected)
    assert {row.predicted_code for row in rows} <= (set(training_labels) or {None})
    assert all(
        row.predicted_region == ("South" if row.predicted_code == "DSI" else "North")
        for row in rows
    )
    if len(training_labels) >= 1000:
        assert (
            np.mean(
                [
                    row.predicted_code == row.actual_code
                    for row in rows
                    if row.row_role == "held_out"
                ]
            )
            >= 0.85
        )


def amendment_likelihood(rows, tables):
    amended_labels = {
        get_row_label("harvest_amend", row) for row in tables["harvest_amend"]
    }
    issued = [
        members[0]
        for members in group_by(
            tables["harvest_auth"], lambda row: row.map_label
        ).values()
        if members[0].issue_date
    ]
    scored = [row for row in issued if row.issue_date >= datetime(2024, 9, 1)]
    assert_same_rows(
        (row[:3] for row in rows),
        (
            (row.map_label, row.objectid, row.map_label in amended_labels)
            for row in scored
        ),
    )
    assert all(0 <= row.score <= 1 for row in rows)
    if len(issued) - len(scored) >= 500:
        positives, negatives = (
            np.array([row.score for row in rows if row.was_amended == outcome])
            for outcome in (True, False)
        )
        assert (np.sign(positives[:, None] - negatives).mean() + 1) / 2 >= 0.63


def best_kmeans_cost(points: np.ndarray, num_clusters: int) -> float:
    """Return the lowest within-cluster sum of squared distances across ten converged k-means++ runs."""
    rng, costs = np.random.default_rng(7), []
    for _ in range(10):
        centroids = rng.choice(points, 1)
        while len(centroids) < num_clusters:
            weights = np.abs(points[:, None] - centroids).min(axis=1) ** 2
            centroids = np.append(
                centroids, rng.choice(points, p=weights / weights.sum())
            )
        assignments = None
        while not np.array_equal(
            assignments,
            assignments := np.abs(points[:, None] - centroids).argmin(axis=1),
        ):
            centroids = np.array(
                [
                    (
                        points[assignments == k].mean()
                        if k in assignments
                        else centroids[k]
                    )
                    for k in range(num_clusters)
                ]
            )
        costs.append((np.abs(points - centroids[assignments]) ** 2).sum())
    return min(costs)


def field_work_areas(rows, tables):
    blocks = [
        row
        for row in get_active_features(tables, "forest_auth")
        if count_intersecting_areas(tables, row, ORGANISATION)
    ]
    assert_same_rows(
        (row[:3] for row in rows), ((row.objectid, *centre(row.geom)) for row in blocks)
    )
    if rows:
        points, centroids = (
            np.array([complex(*row[offset : offset + 2]) for row in rows])
            for offset in (1, 4)
        )
        num_clusters = min(12, len(set(points)))
        assert sorted(
            area
            for area, _ in {
                (row.work_area, centroid) for row, centroid in zip(rows, centroids)
            }
        ) == list(range(1, num_clusters + 1))
        assert np.all(
            np.abs(points - centroids)
            <= np.abs(points[:, None] - np.unique(centroids)).min(axis=1) + 1e-6
        )
        assert (np.abs(points - centroids) ** 2).sum() <= 1.25 * best_kmeans_cost(
            points, num_clusters
        ) + 1e-9
