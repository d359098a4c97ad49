"""Plain Python reference implementations that compute the expected output rows of the non-report jobs."""

import heapq
import math
import re
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from functools import cache
from itertools import combinations, product

import numpy as np

from tests.support import exact
from tests.support.compare import RoundedMeasure
from tests.support.expected_reports import (
    is_staff_edit,
    format_iha_ids,
    in_year,
    join_distinct,
    label,
    nations,
    region,
)
from tests.support.tables import (
    FEATURE_TABLES,
    LAYERS,
    LINES,
    POLYGONS,
    SCHEMAS,
    SpatialIndex,
    group_by,
)

TENURE_DATE_COLUMNS = {
    "forest_auth": ("issue_date", "current_expiry_date_calc"),
    "forest_road": ("award_date", "expiry_date"),
}


def by_label(rows) -> dict:
    return group_by(rows, lambda row: (row.dataset, row.map_label))


def feature_identifiers(row) -> tuple:
    return row.dataset, row.objectid, row.map_label


def get_active_features(tables, *datasets):
    return tables.features(*datasets, active=True, readable=True)


def report_year(time: datetime) -> int | None:
    return next(
        (year for year in (time.year, time.year + 1) if in_year(time, year)), None
    )


def get_row_label(table: str, row) -> str:
    if table in ("harvest_amend", "road_lines"):
        return label(
            row.forest_file_id,
            row.cutting_permit_id if table == "harvest_amend" else row.road_section_id,
        )
    return row.forest_file_id if table == "special_use_permit" else row.map_label


def connected_components(nodes, links) -> dict:
    """Map each node to the smallest node in its connected component."""
    adjacency = group_by(
        [*links, *(link[::-1] for link in links)], lambda link: link[0]
    )
    component_ids = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = start
                stack += [neighbour for _, neighbour in adjacency[node]]
    return component_ids


def shape_ingest(tables):
    for table in (*FEATURE_TABLES.values(), "road_lines"):
        for row in tables[table]:
            if shape := row.geom:
                counts = (
                    len(shape.pieces),
                    len(shape.rings) - len(shape.pieces),
                    len(shape.points),
                )
                yield table, row.objectid, "ok", shape.keyword, *counts, *shape.box
            else:
                yield table, row.objectid, (
                    "missing" if row.shape is None else "rejected"
                ), *[None] * 8


def shape_text_export(tables):
    def normalise_wkt(row) -> str:
        body = re.sub(r"\s*([(),])\s*", r"\1", row.shape[row.shape.index("(") :])
        rounded = re.sub(
            r"[^\s(),]+",
            lambda match: f"{Decimal(match[0]).quantize(Decimal('0.01'), ROUND_HALF_UP) + 0:f}",
            body,
        )
        return f"{row.geom.keyword} {' '.join(rounded.split()).replace(',', ', ')}"

    return [
        (row.dataset, row.objectid, row.geom and normalise_wkt(row))
        for row in tables.features()
    ]


def polygon_area_hectares(tables):
    return [
        (
            *feature_identifiers(row),
            row.geom and row.geom.area,
            row.geom and RoundedMeasure(row.geom.area / 10_000),
        )
        for row in tables.features(*POLYGONS)
    ]


@cache
def crossed_polygon_audit(tables):
    self_intersecting = [
        (row, crossings)
        for row in tables.features(*POLYGONS, readable=True)
        if (crossings := exact.self_crossings(row.geom))
    ]
    return [
        (
            *feature_identifiers(row),
            sum(same_ring for _, same_ring in crossings),
            sum(not same_ring for _, same_ring in crossings),
            *min(crossings)[0],
        )
        for row, crossings in self_intersecting
    ]


def duplicate_outlines(tables):
    def outline_key(row):
        return row.dataset, frozenset(
            frozenset(side) for side in row.geom.sides if side[0] != side[1]
        )

    for rows in group_by(
        tables.features(*POLYGONS, readable=True), outline_key
    ).values():
        if len(rows) > 1:
            yield from (
                (
                    *feature_identifiers(row),
                    rows[0].objectid,
                    len(rows),
                    len(by_label(rows)),
                )
                for row in rows
            )


def source_quality_audit(tables):
    for dataset, table in FEATURE_TABLES.items():
        rows = tables[table]
        start_col, end_col = TENURE_DATE_COLUMNS.get(
            dataset, ("project_established_date", "none")
        )
        date_ranges = [
            (getattr(row, start_col, datetime.min), getattr(row, end_col, None))
            for row in rows
        ]
        distinct_rows = {
            repr([getattr(row, column) for column in SCHEMAS[table].columns][1:])
            for row in rows
        }
        yield (
            dataset,
            len(rows),
            len(by_label(rows)),
            len(rows) - len(distinct_rows),
            sum(
                len({row.life_cycle_status_code for row in label_rows}) > 1
                for label_rows in by_label(rows).values()
            ),
            sum(
                row.life_cycle_status_code not in ("ACTIVE", "RETIRED", "PENDING")
                for row in rows
            ),
            sum(row.district is None for row in rows),
            sum(start is None for start, _ in date_ranges),
            sum(bool(start and end and end < start) for start, end in date_ranges),
            sum(row.geom is None for row in rows),
        )


def unmatched_labels(tables):
    table_pairs = [
        ("road_lines", "road_sections"),
        ("special_use_poly", "special_use_permit"),
    ]
    for source, target in [
        ("harvest_amend", "harvest_auth"),
        *table_pairs,
        *(pair[::-1] for pair in table_pairs),
    ]:
        target_labels = {get_row_label(target, row) for row in tables[target]}
        label_counts = Counter(get_row_label(source, row) for row in tables[source])
        yield from (
            (source, target, map_label, count)
            for map_label, count in label_counts.items()
            if map_label not in target_labels
        )


def stated_length_check(tables):
    for row in tables.features(*LINES):
        stated_km = (
            row.road_section_length
            if row.dataset == "forest_road"
            else row.feature_length
        )
        measured_km = row.geom and row.geom.length / 1000
        if not row.geom:
            status = "no_shape"
        elif stated_km is None or not math.isfinite(stated_km):
            status = "not_stated"
        else:
            status = (
                "agrees"
                if abs(stated_km - measured_km) <= 0.05 * measured_km
                else "overstated" if stated_km > measured_km else "understated"
            )
        yield *feature_identifiers(row), stated_km, measured_km, status


def road_line_section_offset(tables):
    sections_by_label = group_by(
        get_active_features(tables, "forest_road"), lambda row: row.map_label
    )
    for line in tables["road_lines"]:
        for section in (
            sections_by_label.get(get_row_label("road_lines", line), [])
            if line.geom and line.retirement_date is None
            else ()
        ):
            offset = RoundedMeasure(
                exact.point_distances(line.geom, section.geom).max()
            )
            yield line.objectid, section.objectid, section.map_label, offset, offset > 100


def year_end_gap_audit(tables):
    timestamp_columns = {
        "harvest_auth": "issue_date",
        "harvest_amend": "amend_status_date",
        "road_lines": "change_timestamp4",
        "road_sections": "award_date",
        "special_use_permit": "entry_timestamp",
        "recreation_poly": "project_established_date",
        "recreation_lines": "project_established_date",
    }
    events = [
        (table, get_row_label(table, row), getattr(row, column))
        for table, column in timestamp_columns.items()
        for row in tables[table]
    ]
    gap_events = group_by(
        (event for event in events if event[2] and not report_year(event[2])),
        lambda event: (event[0], event[2].year, event[1]),
    )
    return [
        (*key, len(events), min(events)[2], max(events)[2])
        for key, events in gap_events.items()
    ]


def group_dated_amendments(tables) -> dict:
    return group_by(
        (row for row in tables["harvest_amend"] if row.amend_status_date),
        lambda row: (row.forest_file_id, row.cutting_permit_id),
    )


def amendment_history(tables):
    for permit_key, rows in group_dated_amendments(tables).items():
        previous_time, seen_years = None, {None}
        for sequence_number, (time, row_count) in enumerate(
            sorted(Counter(row.amend_status_date for row in rows).items()), start=1
        ):
            year = report_year(time)
            yield (
                *permit_key,
                time,
                row_count,
                sequence_number,
                previous_time,
                previous_time and (time - previous_time) // timedelta(seconds=1),
                year,
                year not in seen_years,
            )
            previous_time = time
            seen_years.add(year)


def road_revision_history(tables):
    dated_rows = (row for row in tables["road_lines"] if row.update_timestamp)
    for section_key, rows in group_by(
        dated_rows, lambda row: (row.forest_file_id, row.road_section_id)
    ).items():
        versions = sorted({row.update_timestamp: row for row in rows}.items())
        for version, (valid_from, row) in enumerate(versions, start=1):
            end_times = [
                time
                for time in (
                    *(time for time, _ in versions[version : version + 1]),
                    row.retirement_date,
                )
                if time
            ]
            yield *section_key, valid_from, (
                max(valid_from, min(end_times)) if end_times else None
            ), version, row.objectid, not end_times


def tenures_in_force_monthly(tables):
    for (dataset, (start_col, end_col)), region_name in product(
        TENURE_DATE_COLUMNS.items(), ("North", "South")
    ):
        rows = [
            row
            for row in tables.features(dataset, active=True)
            if region(row) == region_name and getattr(row, start_col)
        ]
        for month in (
            datetime(year, month_number, 1)
            for year in range(2016, 2026)
            for month_number in range(1, 13)
        ):
            labels = [
                row.map_label
                for row in rows
                if getattr(row, start_col)
                <= month
                < (getattr(row, end_col) or datetime.max)
            ]
            yield dataset, region_name, month.date(), len(labels), len(set(labels))


def feature_consultation_pairs(tables):
    areas = tables.layer("consultation_areas")
    return [
        (*feature_identifiers(row), area.objectid, area.contact_organization_name)
        for row in tables.features()
        for area in areas.meeting(row.geom)
    ]


def organisations(tables, row) -> Counter:
    names = (
        area.contact_organization_name
        for area in tables.layer("consultation_areas").meeting(row.geom)
    )
    return Counter(name for name in names if name is not None)


def expiring_tenures(tables):
    expiries = [
        (row, getattr(row, TENURE_DATE_COLUMNS[row.dataset][1]))
        for row in get_active_features(tables, *TENURE_DATE_COLUMNS)
    ]
    notices = [
        (organisation, row.dataset, row.map_label, expiry_date)
        for row, expiry_date in expiries
        if in_year(expiry_date, 2026)
        for organisation in organisations(tables, row)
    ]
    return [
        (*key, len(rows), min(rows)[3], max(rows)[3])
        for key, rows in group_by(notices, lambda notice: notice[:3]).items()
    ]


def shared_consultation_matrix(tables):
    orgs_per_feature = [
        sorted(organisations(tables, row)) for row in get_active_features(tables)
    ]
    org_counts = Counter(name for names in orgs_per_feature for name in names)
    pair_counts = Counter(
        pair for names in orgs_per_feature for pair in combinations(names, 2)
    )
    return [
        (
            a,
            b,
            shared,
            org_counts[a],
            org_counts[b],
            shared / (org_counts[a] + org_counts[b] - shared),
        )
        for (a, b), shared in pair_counts.items()
    ]


def label_landscape_units(tables):
    for key, rows in by_label(tables.features(active=True)).items():
        units_per_row = [
            tables.layer("landscape_units").meeting(row.geom) for row in rows
        ]
        names = {unit.landscape_unit_name for units in units_per_row for unit in units}
        yield *key, len(rows), join_distinct(names, "; "), len(
            names
        ), units_per_row.count([])


def label_harvest_area_ids(tables, statuses=("ACTIVE",)):
    iha_ids_by_label = {
        key: format_iha_ids(tables.important_areas(statuses), rows)
        for key, rows in by_label(tables.features(active=True)).items()
    }
    return [
        (*key, iha_ids, "YES" if iha_ids else "NO")
        for key, iha_ids in iha_ids_by_label.items()
    ]


def label_nation_names(tables):
    for key, rows in by_label(get_active_features(tables)).items():
        first_row_nations = nations(tables, rows[0])
        all_nations = {name for row in rows for name in nations(tables, row)}
        yield *key, join_distinct(first_row_nations, " & "), join_distinct(
            all_nations, " & "
        ), len(all_nations) - len(first_row_nations)


def touch_only_contacts(tables):
    for row, layer in product(get_active_features(tables), LAYERS):
        for zone in tables.layer(layer).meeting(row.geom):
            if exact.overlap(row.geom, zone.geom) == 0:
                shared_length = exact.shared_boundary_length(row.geom, zone.geom)
                yield *feature_identifiers(row), layer, zone.objectid, (
                    "side" if shared_length else "point"
                ), shared_length


def find_overlaps(rows, zones: SpatialIndex) -> list[tuple]:
    return [
        (row, zone, overlap_size)
        for row in rows
        for zone, overlap_size in zones.overlapping(row.geom)
    ]


def sum_overlaps_per_zone(rows, zones: SpatialIndex, unit_divisor: int) -> dict:
    """Return the overlapping row count and total overlap for each zone with a parseable geometry."""
    overlaps_by_zone = group_by(
        find_overlaps(rows, zones), lambda overlap: overlap[1].objectid
    )
    return {
        zone.objectid: (
            len(overlaps_by_zone[zone.objectid]),
            sum(o[2] for o in overlaps_by_zone[zone.objectid]) / unit_divisor,
        )
        for zone in zones.rows
    }


def nation_overlay_area(tables):
    overlaps = find_overlaps(
        get_active_features(tables, *POLYGONS), tables.layer("nation_areas")
    )
    return [
        (
            row.dataset,
            row.objectid,
            zone.objectid,
            zone.fn_area_r,
            m2 / 10_000,
            m2 / row.geom.area,
        )
        for row, zone, m2 in overlaps
    ]


def nation_overlay_length(tables):
    overlaps = find_overlaps(
        get_active_features(tables, *LINES), tables.layer("nation_areas")
    )
    return [
        (
            row.dataset,
            row.objectid,
            zone.objectid,
            zone.fn_area_r,
            metres / 1000,
            metres / row.geom.length,
        )
        for row, zone, metres in overlaps
    ]


def harvest_area_pressure(tables):
    areas = tables.important_areas()
    block_totals = sum_overlaps_per_zone(
        get_active_features(tables, "forest_auth"), areas, 10_000
    )
    road_totals = sum_overlaps_per_zone(
        get_active_features(tables, "forest_road"), areas, 1000
    )
    return [
        (
            a.objectid,
            a.treaty_side_agreement_id,
            a.geom.area / 10_000,
            *block_totals[a.objectid],
            *road_totals[a.objectid],
        )
        for a in areas.rows
    ]


def landscape_unit_road_density(tables):
    def version_key(row):
        return -math.inf if row.amendment_id is None else row.amendment_id, row.objectid

    units = tables.layer("landscape_units")
    road_totals = sum_overlaps_per_zone(
        [
            max(rows, key=version_key)
            for rows in by_label(get_active_features(tables, "forest_road")).values()
        ],
        units,
        1000,
    )
    for unit in units.rows:
        km2, (count, km) = unit.geom.area / 1_000_000, road_totals[unit.objectid]
        yield unit.objectid, unit.landscape_unit_name, km2, count, km, (
            km / km2 if km2 else None
        )


def landscape_unit_harvest_history(tables):
    blocks = [
        row
        for row in tables["harvest_auth"]
        if row.life_cycle_status_code in ("ACTIVE", "RETIRED") and row.issue_date
    ]
    overlaps_by_unit = group_by(
        find_overlaps(blocks, tables.layer("landscape_units")),
        lambda o: (o[1].objectid, o[1].landscape_unit_name),
    )
    for unit_key, overlaps in overlaps_by_unit.items():
        issued_areas = [(row.issue_date.year, m2 / 10_000) for row, _, m2 in overlaps]
        for year, count in Counter(year for year, _ in issued_areas).items():
            yield (
                *unit_key,
                year,
                count,
                *(
                    sum(
                        ha
                        for issue_year, ha in issued_areas
                        if start_year <= issue_year <= year
                    )
                    for start_year in (year, 0, year - 4)
                ),
            )


def group_contiguous_blocks(blocks) -> list[list]:
    block_index = SpatialIndex(blocks)
    component_ids = connected_components(
        [row.objectid for row in blocks],
        [(a.objectid, b.objectid) for a in blocks for b in block_index.meeting(a.geom)],
    )
    return list(group_by(blocks, lambda row: component_ids[row.objectid]).values())


def dissolved_harvest_footprint(tables):
    for overlaps in group_by(
        find_overlaps(
            get_active_features(tables, "forest_auth"), tables.layer("landscape_units")
        ),
        lambda o: o[1].objectid,
    ).values():
        unit, dissolved_area = overlaps[0][1], 0.0
        for rows in group_contiguous_blocks([row for row, _, _ in overlaps]):
            shapes = list({row.geom for row in rows})
            if len(shapes) == 1:
                dissolved_area += exact.overlap(shapes[0], unit.geom)
            else:
                dissolved_area += exact.area_where(
                    [unit.geom, *shapes],
                    lambda in_shape: in_shape[0] and any(in_shape[1:]),
                    shapes,
                )
        yield (
            unit.objectid,
            unit.landscape_unit_name,
            len(overlaps),
            sum(m2 for _, _, m2 in overlaps) / 10_000,
            dissolved_area / 10_000,
        )


def roads_through_harvest_blocks(tables):
    overlaps = find_overlaps(
        get_active_features(tables, "forest_road"),
        SpatialIndex(get_active_features(tables, "forest_auth")),
    )
    return [
        (road.objectid, road.map_label, block.objectid, block.map_label, metres)
        for road, block, metres in overlaps
    ]


def tenure_conflicts(tables):
    overlaps = find_overlaps(
        get_active_features(tables, "spec_use", "recr_poly"),
        SpatialIndex(get_active_features(tables, "forest_auth")),
    )
    return [
        (
            block.objectid,
            block.map_label,
            *feature_identifiers(site),
            m2 / 10_000,
            m2 / site.geom.area,
        )
        for site, block, m2 in overlaps
    ]


def near_harvest_areas(tables):
    for row in get_active_features(tables):
        for area in tables.important_areas().around(row.geom, 500):
            if 0 < (metres := exact.distance(row.geom, area.geom)) <= 500 + 1e-9:
                yield *feature_identifiers(row), area.objectid, metres


def nearest_road_to_block(tables):
    roads = SpatialIndex(get_active_features(tables, "forest_road"))
    for block in get_active_features(tables, "forest_auth"):
        if not roads.rows:
            yield block.objectid, block.map_label, None, None, None
            continue
        upper_bound = exact.distance(
            block.geom, roads.rows[roads.box_gaps(block.geom).argmin()].geom
        )
        candidates = [
            (exact.distance(block.geom, road.geom), road)
            for road in roads.around(block.geom, upper_bound + 1)
        ]
        min_distance = min(metres for metres, _ in candidates)
        road = next(
            road for metres, road in candidates if metres <= min_distance + 1e-6
        )
        yield block.objectid, block.map_label, road.objectid, road.map_label, min_distance


def trail_road_crossings(tables):
    roads = SpatialIndex(get_active_features(tables, "forest_road"))
    for trail in get_active_features(tables, "recr_line"):
        for road in roads.around(trail.geom):
            for i, j in exact.candidate_side_pairs(trail.geom, road.geom):
                pair = trail.geom.sides[i], road.geom.sides[j]
                if point := exact.crossing(*pair):
                    trail_angle, road_angle = (
                        math.degrees(math.atan2(b[1] - a[1], b[0] - a[0]))
                        for a, b in pair
                    )
                    yield trail.objectid, i + 1, road.objectid, j + 1, *point, 90 - abs(
                        (trail_angle - road_angle) % 180 - 90
                    )


def web_mercator_points(tables):
    for row in tables.features(readable=True):
        for vertex_number, point in enumerate(row.geom.points, start=1):
            lon_lat = exact.to_lon_lat(*map(float, point))
            yield row.dataset, row.objectid, vertex_number, *lon_lat, *exact.to_web_mercator(
                *lon_lat
            )


def label_lat_long(tables):
    for key, rows in by_label(get_active_features(tables)).items():
        centroid = exact.centroid(rows[0].geom)
        yield *key, rows[0].objectid, *centroid, *exact.to_lon_lat(*centroid)[::-1]


def map_tile_index(tables):
    half_extent, entries = math.pi * 6378137, []
    for row in get_active_features(tables):
        projected = np.array(
            [
                exact.to_web_mercator(*exact.to_lon_lat(*map(float, point)))
                for point in row.geom.points
            ]
        )
        for zoom in (6, 9, 12):
            tile_coords = np.floor(
                (half_extent + projected * (1, -1)) / (2 * half_extent) * 2**zoom
            ).astype(int)
            tile_ranges = (
                range(low, high + 1)
                for low, high in zip(tile_coords.min(axis=0), tile_coords.max(axis=0))
            )
            entries += [
                (zoom, x, y, row.dataset, row.map_label)
                for x, y in product(*tile_ranges)
            ]
    return [
        (*key, len(rows), len(set(rows)))
        for key, rows in group_by(entries, lambda entry: entry[:4]).items()
    ]


def map_window_lookup(tables):
    windows = {
        "district": (600, 500, 900, 750),
        "valley": (850, 700, 950, 800),
        "corridor": (500, 900, 1700, 910),
    }
    features = SpatialIndex(tables.features())
    for name, bounds_km in windows.items():
        west, south, east, north = (1000 * bound for bound in bounds_km)
        window_polygon = exact.read(
            f"POLYGON (({west} {south}, {east} {south}, {east} {north}, {west} {north}, {west} {south}))",
            "POLYGON",
        )
        for row in features.meeting(window_polygon):
            yield name, *feature_identifiers(row), all(
                west <= x <= east and south <= y <= north for x, y in row.geom.points
            )


def group_by_endpoint(sections) -> dict:
    return group_by(
        ((row.geom.points[end], row) for row in sections for end in (0, -1)),
        lambda pair: pair[0],
    )


def road_networks(tables):
    sections = get_active_features(tables, "forest_road")
    links = [
        (incident[0][1].objectid, row.objectid)
        for incident in group_by_endpoint(sections).values()
        for _, row in incident
    ]
    network_ids = connected_components([row.objectid for row in sections], links)
    for network_id, rows in group_by(
        sections, lambda row: network_ids[row.objectid]
    ).items():
        totals = (
            len(rows),
            sum(row.geom.length for row in rows) / 1000,
            any(row.file_type_code == "R20" for row in rows),
        )
        yield from ((row.objectid, row.map_label, network_id, *totals) for row in rows)


def distance_to_public_road(tables):
    sections = get_active_features(tables, "forest_road")
    sections_by_endpoint = group_by_endpoint(sections)
    distances = {}
    queue = sorted(
        (0.0, row.geom.points[end])
        for row in sections
        if row.file_type_code == "R20"
        for end in (0, -1)
    )
    while queue:
        metres, point = heapq.heappop(queue)
        if point not in distances:
            distances[point] = metres
            for (_, row), end in product(sections_by_endpoint[point], (0, -1)):
                heapq.heappush(queue, (metres + row.geom.length, row.geom.points[end]))
    for row in sections:
        endpoint_distances = [
            distances[row.geom.points[end]]
            for end in (0, -1)
            if row.geom.points[end] in distances
        ]
        yield row.objectid, row.map_label, min(endpoint_distances, default=None), bool(
            endpoint_distances
        )


def harvest_openings(tables):
    for rows in group_contiguous_blocks(get_active_features(tables, "forest_auth")):
        totals = (
            rows[0].objectid,
            len(rows),
            len(by_label(rows)),
            sum(row.geom.area for row in rows) / 10_000,
        )
        yield from ((row.objectid, row.map_label, *totals) for row in rows)


def centre(shape: exact.Shape) -> tuple[Fraction, Fraction]:
    xs, ys = zip(*shape.points)
    return (min(xs) + max(xs)) / 2, (min(ys) + max(ys)) / 2


def activity_hotspots(tables):
    points = {
        (row.dataset, row.objectid): centre(row.geom)
        for row in get_active_features(tables)
    }
    cells = group_by(
        points, lambda key: tuple(coordinate // 250 for coordinate in points[key])
    )
    neighbours = {
        key: [
            other
            for dx, dy in product((-1, 0, 1), repeat=2)
            for other in cells.get((x // 250 + dx, y // 250 + dy), [])
            if (points[other][0] - x) ** 2 + (points[other][1] - y) ** 2 <= 250**2
        ]
        for key, (x, y) in points.items()
    }
    core_keys = {
        key for key, neighbour_keys in neighbours.items() if len(neighbour_keys) >= 5
    }
    cluster_ids = connected_components(
        core_keys,
        [
            (key, other)
            for key in core_keys
            for other in neighbours[key]
            if other in core_keys
        ],
    )
    for key, neighbour_keys in neighbours.items():
        cluster_id = min(
            (cluster_ids[other] for other in neighbour_keys if other in core_keys),
            default=None,
        )
        yield *key, len(neighbour_keys), (
            "core" if key in core_keys else "border" if cluster_id else "noise"
        ), *(cluster_id or (None, None))


def road_lines_upsert(tables):
    def version_key(row):
        return (
            -math.inf if row.revision_count is None else row.revision_count,
            row.update_timestamp or datetime.min,
            row.objectid,
        )

    for section_key, rows in group_by(
        tables["road_lines"], lambda row: (row.forest_file_id, row.road_section_id)
    ).items():
        if (row := max(rows, key=version_key)).retirement_date is None:
            yield *section_key, row.objectid, row.revision_count, row.update_timestamp, row.update_userid, row.shape


def boundary_change_retag(tables):
    pairs = zip(
        label_harvest_area_ids(tables, ("ACTIVE", "RETIRED")),
        label_harvest_area_ids(tables),
    )
    return [(*old[:3], new[2], old[3] != new[3]) for old, new in pairs if old != new]


def stream_first_amendment(tables):
    for permit_key, rows in group_dated_amendments(tables).items():
        for year, timestamps in group_by(
            (row.amend_status_date for row in rows), report_year
        ).items():
            if year:
                yield *permit_key, year, min(timestamps), max(timestamps), len(
                    timestamps
                )


def stream_amendment_monthly_counts(tables):
    dated_rows = [
        row for rows in group_dated_amendments(tables).values() for row in rows
    ]
    for month, rows in group_by(
        dated_rows,
        lambda row: date(row.amend_status_date.year, row.amend_status_date.month, 1),
    ).items():
        late_rows = [
            row
            for row in rows
            if row.entry_timestamp
            and row.entry_timestamp - row.amend_status_date > timedelta(hours=720)
        ]
        yield (
            month,
            len(rows),
            len(
                {
                    (row.forest_file_id, row.cutting_permit_id, row.amend_status_date)
                    for row in rows
                }
            ),
            len(late_rows),
        )


def stream_road_alerts(tables):
    for row in tables["road_lines"]:
        if (
            row.retirement_date is None
            and is_staff_edit(row)
            and in_year(row.change_timestamp4, 2025)
        ):
            for organisation, area_count in organisations(tables, row).items():
                yield row.objectid, organisation, get_row_label(
                    "road_lines", row
                ), row.change_timestamp4, area_count


def stream_special_use_match(tables):
    staff_permits = [
        row
        for row in tables["special_use_permit"]
        if is_staff_edit(row) and in_year(row.entry_timestamp, 2025)
    ]
    permits_by_file_id = group_by(staff_permits, lambda row: row.forest_file_id)
    for row in tables.features("spec_use", active=True):
        for time in {
            permit.entry_timestamp
            for permit in permits_by_file_id[row.map_label]
            if row.retirement_date is None
        }:
            yield row.objectid, row.map_label, time, (
                "New" if row.amendment_id == 0 else "Amended"
            ), region(row)


def stream_edit_sessions(tables):
    edits = [
        row
        for row in tables["road_lines"]
        if row.update_userid is not None and row.update_timestamp
    ]
    for user_id, rows in group_by(
        sorted(edits, key=lambda row: row.update_timestamp),
        lambda row: row.update_userid,
    ).items():
        sessions = []
        for row in rows:
            if not sessions or row.update_timestamp - sessions[-1][
                -1
            ].update_timestamp > timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(row)
        for session in sessions:
            retired_count = sum(row.retirement_date is not None for row in session)
            yield (
                user_id,
                session[0].update_timestamp,
                session[-1].update_timestamp,
                len(session),
                retired_count,
                not is_staff_edit(session[0]),
            )


def boundary_coverage_audit(tables):
    units = tables.layer("landscape_units")
    consultation_areas = tables.layer("consultation_areas")
    unzoned_counts = Counter(
        organisation
        for row in tables.features(active=True)
        if not units.meeting(row.geom)
        for organisation in {
            area.contact_organization_name
            for area in consultation_areas.meeting(row.geom)
        }
    )
    named_areas = [
        row
        for row in tables["consultation_areas"]
        if row.contact_organization_name is not None
    ]
    for organisation, areas in group_by(
        named_areas, lambda row: row.contact_organization_name
    ).items():
        org_shapes = [area.geom for area in areas if area.geom]
        shapes = [
            *org_shapes,
            *{unit.geom for shape in org_shapes for unit in units.around(shape)},
        ]
        predicates = (
            lambda in_shape: any(in_shape[: len(org_shapes)]),
            lambda in_shape: sum(in_shape[: len(org_shapes)]) > 1,
            lambda in_shape: any(in_shape[: len(org_shapes)])
            and not any(in_shape[len(org_shapes) :]),
        )
        hectares = [
            RoundedMeasure(
                exact.area_where(shapes, predicate, shapes) / 10_000
                if org_shapes
                else 0
            )
            for predicate in predicates
        ]
        yield organisation, len(areas), len(areas) - len(
            org_shapes
        ), *hectares, unzoned_counts[organisation]
