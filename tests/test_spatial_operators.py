"""Tests for the spatial operators, using geometries whose expected results can be computed by hand."""

import math
import random
import re
from collections import Counter

import pytest

from landtally import limits
from landtally.catalogue import discover_batch_jobs
from landtally.functions.wkt import LINE, POLYGON
from landtally.operators import nearest as nearest_module
from landtally.operators.buffer import estimate_buffered_area
from landtally.operators.crossings import find_self_crossings
from landtally.operators.dissolve import compute_covered_area
from landtally.operators.nearest import find_nearest_candidates, find_nearest
from landtally.operators.overlay import (
    compute_intersection_area,
    compute_intersection_length,
)
from landtally.operators.rebuild import repair_polygons
from landtally.operators.shapes import readable, with_geometry
from landtally.operators.spatial_join import ZoneIndex, meeting, spatial_join
from landtally.plans.slivers import boundary_sliver_cleanup
from landtally.plans.tags import label_landscape_units, label_nation_names
from tests.support import exact
from tests.support.counterparts import assert_job_output
from tests.support.plans import get_formatted_plan
from tests.support.tables import Tables, write_warehouse


def ring(west, south, east, north) -> str:
    return f"({west} {south}, {east} {south}, {east} {north}, {west} {north}, {west} {south})"


def box(*bounds) -> str:
    return f"POLYGON ({ring(*bounds)})"


POLYGON_WITH_HOLE = f"POLYGON ({ring(0, 0, 100, 100)}, {ring(40, 40, 60, 60)})"
POLYGONS = {
    "crossing": box(90, 90, 110, 110),
    "shared side": box(100, 10, 120, 20),
    "shared corner": box(-10, -10, 0, 0),
    "inside": box(10, 10, 20, 30),
    "around": box(-500, -500, 500, 500),
    "filling the hole": box(40, 40, 60, 60),
    "second piece inside": f"MULTIPOLYGON (({ring(900, 900, 910, 910)}), ({ring(70, 70, 75, 75)}))",
    "in the hole": box(45, 45, 55, 55),
    "apart": box(101, 0, 110, 10),
    "unreadable": "POLYGON EMPTY",
}


def shapes(spark, key_col: str, wkt_by_key: dict, geom_type: str = POLYGON):
    key_type = "string" if isinstance(next(iter(wkt_by_key)), str) else "bigint"
    return with_geometry(
        spark.createDataFrame(
            list(wkt_by_key.items()), f"{key_col} {key_type}, shape string"
        ),
        geom_type,
    ).drop("shape")


@pytest.fixture(scope="module")
def frame(spark):
    return shapes(spark, "zone_id", {1: POLYGON_WITH_HOLE})


def test_join_types(spark, frame):
    features_df = shapes(spark, "name", POLYGONS)
    unmatched = {"in the hole", "apart", "unreadable"}

    def run_join(how: str) -> list:
        return sorted(spatial_join(features_df, frame, how, cell_size=16).collect())

    assert run_join("inner") == [
        (name, 1) for name in sorted(POLYGONS.keys() - unmatched)
    ]
    assert run_join("left") == [
        (name, None if name in unmatched else 1) for name in sorted(POLYGONS)
    ]
    assert run_join("left_semi") == [
        (name,) for name in sorted(POLYGONS.keys() - unmatched)
    ]
    assert run_join("left_anti") == [(name,) for name in sorted(unmatched)]
    with pytest.raises(ValueError, match="full"):
        run_join("full")


@pytest.mark.parametrize("eps", [0, 0.5])
def test_join_with_small_layer_avoids_shuffle(spark, frame, eps):
    assert not re.search(
        r"\bExchange",
        get_formatted_plan(
            spatial_join(shapes(spark, "name", POLYGONS), frame, eps=eps)
        ),
    )


@pytest.mark.parametrize("batch_rows", [1, 7])
def test_tag_handles_feature_tiles_split_across_arrow_batches(
    spark, frame, configure, batch_rows
):
    index = ZoneIndex(frame.union(shapes(spark, "zone_id", {2: POLYGON_WITH_HOLE})), 32)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    tagged_df = index.tag(shapes(spark, "name", POLYGONS), must_overlap="zone_id = 2")
    expected = dict.fromkeys(POLYGONS, [1]) | dict.fromkeys(
        ("in the hole", "apart", "unreadable"), []
    )
    expected |= dict.fromkeys(
        ("crossing", "inside", "around", "second piece inside"), [1, 2]
    )
    assert sorted(
        tagged_df.selectExpr("name", "sort_array(zones.zone_id)").collect()
    ) == sorted(expected.items())


@pytest.mark.parametrize("cell_size", [20, 4096])
def test_overlay_excludes_touching_polygons_but_includes_boundary_lines(
    spark, frame, cell_size
):
    index = ZoneIndex(frame, cell_size)
    areas_df = compute_intersection_area(
        index.pair_shapes(shapes(spark, "name", POLYGONS))
    ).drop("zone_id")
    assert dict(areas_df.collect()) == pytest.approx(
        {"crossing": 100, "inside": 200, "around": 9600, "second piece inside": 25}
    )

    lines = {
        "through the hole": "LINESTRING (-10 50, 110 50)",
        "all around": f"LINESTRING {ring(0, 0, 100, 100)}",
        "around the hole": f"LINESTRING {ring(40, 40, 60, 60)}",
        "there and back": "LINESTRING (10 10, 30 10, 10 10)",
        "grazing a corner": "LINESTRING (90 110, 110 90)",
    }
    lengths_df = compute_intersection_length(
        index.pair_shapes(shapes(spark, "name", lines, LINE))
    ).drop("zone_id")
    expected = {
        "through the hole": 80,
        "all around": 400,
        "around the hole": 80,
        "there and back": 40,
    }
    assert dict(lengths_df.collect()) == pytest.approx(expected)


def test_join_handles_outlier_coordinate(spark, frame):
    outlier_df = shapes(spark, "name", {"stray": "LINESTRING (10 10, 1e15 2e15)"}, LINE)
    assert spatial_join(outlier_df, frame).collect() == [("stray", 1)]


def test_join_handles_zones_of_any_location_and_size(spark):
    spike = "POLYGON ((200 0, 300 0, 250 1e15, 200 0))"
    zones = {
        1: POLYGON_WITH_HOLE,
        2: box(4e7, 0, 4e7 + 9, 9),
        3: spike,
        4: box(1e300, 0, 2e300, 1),
    }
    feature_wkts = (
        box(1, 1, 2, 2),
        box(4e7 + 9, 9, 4e7 + 20, 20),
        box(240, 5e6, 260, 5e6 + 1),
        box(45, 45, 55, 55),
    )
    joined_df = spatial_join(
        shapes(spark, "name", dict(zip("abcd", feature_wkts))),
        shapes(spark, "zone_id", zones),
    )
    assert sorted(joined_df.collect()) == [("a", 1), ("b", 2), ("c", 3)]


@pytest.mark.parametrize("most_grids", [1, 3, 16])
def test_outlier_zones_use_separate_grids_without_changing_matches(spark, most_grids):
    rng = random.Random(4)
    zones = {
        n: box(x, y, x + 90, y + 70)
        for n in range(30)
        for x, y in [rng.sample(range(-300, 300), 2)]
    }
    zones |= {
        30: "POLYGON ((0 0, 50 0, 20 7e9, 0 0))",
        31: box(4e7, 0, 4e7 + 9, 9),
        32: box(-6e6, -9e5, -200, 0),
    }
    feature_wkts = {
        str(n): box(x, y, x + 30, y + 9)
        for n in range(80)
        for x, y in [rng.sample(range(-400, 400), 2)]
    }
    feature_wkts |= {
        "far": box(4e7, 9, 4e7 + 1, 10),
        "huge": box(100, 5, 5e7, 6),
        "unreadable": None,
    }
    index = ZoneIndex(
        shapes(spark, "zone_id", zones | {33: None}), 16, most_grids=most_grids
    )

    cell_sizes = {
        row.zone_id: row.size
        for row in index.tiles.select("zone_id", "other.size").collect()
    }
    assert len(index.grids) == min(most_grids, 4) and (
        {cell_sizes[n] for n in range(30)} == {16}
    ) == (most_grids > 1)
    geoms = {
        key: exact.read(wkt, POLYGON) for key, wkt in (zones | feature_wkts).items()
    }
    tagged_df = index.tag(shapes(spark, "name", feature_wkts)).selectExpr(
        "name", "sort_array(zones.zone_id)"
    )
    assert dict(tagged_df.collect()) == {
        name: [
            zone_id
            for zone_id in zones
            if geoms[name] and exact.meet(geoms[name], geoms[zone_id])
        ]
        for name in feature_wkts
    }


def test_computes_areas_for_zones_on_different_grids(spark):
    zones_df = shapes(
        spark,
        "zone_id",
        {1: box(0, 0, 150, 50), 2: box(50, -9e6, 9e6, 9e6), 3: box(4e7, 0, 4e7 + 9, 9)},
    )
    index = ZoneIndex(zones_df)
    blocks_df = shapes(
        spark, "objectid", {1: box(0, 0, 100, 100), 2: box(4e7, 0, 4e7 + 2, 3)}
    )
    assert len(index.grids) == 3
    for areas_df in (
        compute_covered_area(blocks_df, index),
        compute_intersection_area(index.pair_shapes(blocks_df)).drop("objectid"),
    ):
        assert dict(areas_df.collect()) == pytest.approx({1: 5000, 2: 5000, 3: 6})
    intersecting_df = meeting(index.pair_zones("zone_id != 2", own_id="zone_id")).where(
        "own_id != zone_id"
    )
    assert sorted(intersecting_df.collect()) == [(1, 2)]


@pytest.mark.parametrize(
    ("eps", "is_huge"), [(0, False), (0.005, False), (0.005, True), (12, False)]
)
def test_join_matches_geometries_within_tolerance(spark, frame, request, eps, is_huge):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    nearby_wkts = {
        "3 mm beside": box(100.003, 10, 120, 20),
        "5 mm beside": box(-9, 10, -0.005, 20),
        "6 mm beside": box(10, 100.006, 20, 120),
        "5 mm off a corner": box(100.003, 100.004, 110, 110),
        "4 mm off a corner both ways": box(-9, -9, -0.004, -0.004),
        "3 mm within the hole": box(40.003, 45, 50, 55),
        "slanting past a corner": "POLYGON ((-50.007 50, 50 -50.007, -50 -50, -50.007 50))",
        "a cell away": box(112, 0, 200, 9),
    }
    feature_wkts = POLYGONS | nearby_wkts
    zone = exact.read(POLYGON_WITH_HOLE, POLYGON)
    geoms = {name: exact.read(wkt, POLYGON) for name, wkt in feature_wkts.items()}
    expected = sorted(
        name
        for name, geom in geoms.items()
        if geom and exact.within_distance(geom, zone, eps)
    )
    assert ("3 mm beside" in expected, "6 mm beside" in expected) == (
        eps > 0,
        eps > 0.005,
    )
    for how in ("inner", "left_semi"):
        joined_df = spatial_join(
            shapes(spark, "name", feature_wkts), frame, how, cell_size=8, eps=eps
        )
        assert sorted(row.name for row in joined_df.collect()) == expected


def test_join_rejects_negative_tolerance(frame):
    with pytest.raises(ValueError, match="not negative"):
        spatial_join(frame, frame, eps=-1)


def features(*wkts: str) -> list[dict]:
    return [
        {
            "objectid": object_id,
            "map_label": f"L{object_id}",
            "life_cycle_status_code": "ACTIVE",
            "shape": wkt,
        }
        for object_id, wkt in enumerate(wkts)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "tenure_conflicts",
        "harvest_openings",
        "roads_through_harvest_blocks",
        "trail_road_crossings",
    ],
)
def test_jobs_handle_features_of_any_location_and_size(spark, tmp_path, name):
    eastings = (1e6, 4e7, -3e9)
    outlier_wkt = (
        "POLYGON ((1000020 20, 7000000 20, 7000000 6000000, 1000020 60, 1000020 20))"
    )
    rows_by_table = {
        "harvest_auth": features(
            *(
                box(x + offset, 0, x + offset + 100, 100)
                for x in eastings
                for offset in (0, 100)
            ),
            outlier_wkt,
            box(5e6, 9, 5e6 + 50, 20),
        ),
        "special_use_poly": features(
            *(box(x + 10, 10, x + 50, 50) for x in eastings),
            box(6e6, 1e6, 6e6 + 30, 1e6 + 30),
            box(-9e6, 0, 2e6, 16),
        ),
        "road_sections": features(
            *(f"LINESTRING ({x - 50} 30, {x + 150} 40)" for x in eastings),
            "LINESTRING (0 4, 5e7 4)",
        ),
        "recreation_lines": features(
            *(f"LINESTRING ({x} -9, {x + 9} 99)" for x in eastings),
            "LINESTRING (7 -8e6, 7 8e6)",
        ),
    }
    tables = Tables(write_warehouse(tmp_path, rows_by_table))
    assert_job_output(
        name, discover_batch_jobs()[name](spark, tables.folder).collect(), tables
    )


def test_repair_splits_bowtie_into_two_polygons(spark):
    repaired = (
        repair_polygons(
            shapes(spark, "name", {"eight": "POLYGON ((0 0, 10 10, 10 0, 0 10, 0 0))"})
        )
        .first()
        .geom
    )
    assert (repaired.type, len(repaired.pieces), repaired.area) == (
        "MULTIPOLYGON",
        2,
        50,
    )


def test_self_intersection_between_distant_segments_of_long_ring_is_reported_once(
    spark,
):
    zigzag_coords = ", ".join(f"{x} {x % 2}" for x in range(3001))
    wkt = f"POLYGON (({zigzag_coords}, 3000 50, 1200.5 50, 1200.5 -9, 0 -9, 0 0))"
    assert find_self_crossings(shapes(spark, "name", {"saw": wkt})).collect() == [
        ("saw", True, 1200.5, 0.5)
    ]


def test_dissolve_is_exact_for_dense_cell_of_overlapping_and_disjoint_polygons(spark):
    overlapping = [box(600 + i / 4, 600, 700 + i / 4, 650) for i in range(201)]
    disjoint = [
        box(7 * x, 7 * y, 7 * x + 2, 7 * y + 3) for x in range(70) for y in range(70)
    ]
    index = ZoneIndex(shapes(spark, "zone_id", {1: box(-10, -10, 2000, 2000)}))
    covered_area = (
        compute_covered_area(
            shapes(spark, "objectid", dict(enumerate(overlapping + disjoint))), index
        )
        .first()
        .covered_m2
    )
    assert covered_area == pytest.approx(150 * 50 + 6 * len(disjoint))


def test_buffer_estimate_is_accurate_for_axis_aligned_lines(spark):
    roads = {
        1: "LINESTRING (100 500, 3100 500)",
        2: "LINESTRING (5500 100, 5500 3100)",
        3: "LINESTRING (9000 500, 9000 500)",
    }
    zones = {
        1: box(0, 0, 4000, 4000),
        2: box(4000, 0, 5500, 4000),
        3: box(8000, 0, 9900, 4000),
    }
    estimates_df = estimate_buffered_area(
        shapes(spark, "road", roads, LINE), 50, shapes(spark, "zone_id", zones)
    )
    circle_area = math.pi * 50**2
    assert dict(estimates_df.collect()) == pytest.approx(
        {1: 300_000 + circle_area, 2: 150_000 + circle_area / 2, 3: circle_area},
        rel=0.01,
        abs=500,
    )


def test_buffer_estimate_along_small_zone_boundaries_is_within_tenth_of_hectare(spark):
    rng = random.Random(1)
    cases = [(840034, 660320, 800, 0, False), (840203, 620141, 1100, -29, False)]
    for i in range(400):
        offset = rng.choice([0, rng.randint(-49, 49), rng.randint(50, 900)])
        origin = 5000 * (i % 20) + rng.randrange(999), 5000 * (i // 20) + rng.randrange(
            999
        )
        cases.append((*origin, rng.randint(100, 3000), offset, i % 4 == 0))
    zones, roads, expected = {}, {}, {}
    for zone_id, (x, y, length, offset, is_vertical) in enumerate(cases):
        zones[zone_id] = (
            box(x, y, x + 1000, y + length)
            if is_vertical
            else box(x, y, x + length, y + 1000)
        )
        endpoints = [
            (x + offset, y + along) if is_vertical else (x + along, y + offset)
            for along in (-200, length + 200)
        ]
        roads[zone_id] = (
            f"LINESTRING ({', '.join(f'{east} {north}' for east, north in endpoints)})"
        )
        expected[zone_id] = length * min(offset + 50, 100)
    estimates_df = estimate_buffered_area(
        shapes(spark, "road", roads, LINE), 50, shapes(spark, "zone_id", zones)
    )
    assert dict(estimates_df.collect()) == pytest.approx(expected, abs=300)


def test_buffer_estimate_error_does_not_accumulate_across_parallel_roads(spark):
    rng = random.Random(5)
    cases = [
        (938118, 600207, 200, 200, 100, False),
        (1_938_118, 600207, 200, 200, 640, False),
    ]
    for i in range(36):
        origin = 40_000 * (i % 6) + rng.randrange(999), 40_000 * (
            i // 6
        ) + rng.randrange(999)
        cases.append(
            (
                *origin,
                rng.choice([0, 200, 700]),
                (128, 200, 256)[i % 3],
                100,
                i % 2 == 0,
            )
        )
    zones, roads, expected = {}, [], {}
    for zone_id, (x, y, length, spacing, num_roads, is_vertical) in enumerate(cases):
        for offset in range(0, num_roads * spacing, spacing):
            endpoints = [
                (x + offset, y + along) if is_vertical else (x + along, y + offset)
                for along in (0, length)
            ]
            roads.append(
                f"LINESTRING ({', '.join(f'{east} {north}' for east, north in endpoints)})"
            )
        zones[zone_id] = box(x - 99, y - 99, endpoints[1][0] + 99, endpoints[1][1] + 99)
        expected[zone_id] = num_roads * (100 * length + math.pi * 50**2)
    estimates_df = estimate_buffered_area(
        shapes(spark, "road", dict(enumerate(roads)), LINE),
        50,
        shapes(spark, "zone_id", zones),
    )
    assert dict(estimates_df.collect()) == pytest.approx(expected, rel=0.005)


def test_nearest_candidates_per_probe_do_not_grow_with_target_density(spark):
    rng = random.Random(2)

    def random_point(x_offset: int) -> tuple[float, float]:
        return x_offset + rng.randrange(30_000) / 100, rng.randrange(30_000) / 100

    blocks = {
        n: box(x, y, x + 40, y + 40)
        for n, (x, y) in enumerate(random_point(5000 * (n % 2)) for n in range(60))
    }
    for num_lines in (500, 4000):
        lines = {
            n: "LINESTRING ({} {}, {} {}, {} {})".format(
                *random_point(0), *random_point(0), *random_point(0)
            )
            for n in range(num_lines)
        }
        candidates = find_nearest_candidates(
            shapes(spark, "probe", blocks), shapes(spark, "target", lines, LINE), 1e-6
        ).collect()
        assert max(Counter(row.probe for row in candidates).values()) <= 2
        for probe in (0, 1):
            block = exact.read(blocks[probe], "POLYGON")
            distance, target = min(
                (exact.distance(block, exact.read(lines[n], "LINESTRING")), n)
                for n in lines
            )
            nearest = min(
                (row.distance, row.target) for row in candidates if row.probe == probe
            )
            assert nearest == (pytest.approx(distance), target)


def test_nearest_finds_distant_targets_and_breaks_ties_by_lowest_id(spark):
    probes_df = shapes(
        spark,
        "probe",
        {1: POLYGON_WITH_HOLE, 2: box(2e6, 0, 2e6 + 10, 10), 3: box(1000, 0, 1010, 10)},
    )
    lines = {
        9: "LINESTRING (45 50, 52 50)",
        7: "LINESTRING (1030 -5, 1030 50)",
        5: "LINESTRING (980 -5, 980 50)",
    }
    lines |= {
        100 + i: f"LINESTRING ({-1000 * i} 0, {-1000 * i} 9)" for i in range(1, 300)
    }
    assert sorted(
        find_nearest(probes_df, shapes(spark, "target", lines, LINE)).collect()
    ) == [(1, 9, 5), (2, 7, 2e6 - 1030), (3, 5, 20)]


def test_nearest_second_pass_searches_only_unresolved_probes(
    spark, configure, monkeypatch
):
    configure({limits.EDGES_PER_TASK.key: "30"})
    origins = {20 * x + y: (1000 * x, 1000 * y) for x in range(20) for y in range(20)}
    lines = {n: f"LINESTRING ({x} {y}, {x + 10} {y})" for n, (x, y) in origins.items()}
    blocks = {n: box(x, y + 5, x + 10, y + 15) for n, (x, y) in origins.items()}
    midway_blocks = {
        1000 + n: box(x + 400, y, x + 610, y + 10)
        for n, (x, y) in origins.items()
        if y == 0
    }
    input_counts = []
    original_search = nearest_module._search

    def search_spy(visits_df, probes_df, *args):
        input_counts.append((visits_df.count(), probes_df.count()))
        return original_search(visits_df, probes_df, *args)

    monkeypatch.setattr(nearest_module, "_search", search_spy)
    actual = find_nearest(
        shapes(spark, "probe", blocks | midway_blocks),
        shapes(spark, "target", lines, LINE),
    ).collect()
    assert sorted(actual) == [(n, n, 5) for n in blocks] + [
        (n, n - 1000, 390) for n in midway_blocks
    ]
    first_pass, second_pass = input_counts
    assert (
        first_pass == (420, 420)
        and 0 < min(second_pass)
        and max(second_pass) < len(blocks) / 5
    )


def test_nearest_groups_duplicate_ids_and_skips_null_ids(spark, configure):
    configure({limits.EDGES_PER_TASK.key: "30"})
    lines = {n: f"LINESTRING ({1000 * n} 0, {1000 * n} 10)" for n in range(100)}
    rows = [
        (1, box(100, 0, 110, 10)),
        (1, box(90_020, 0, 90_030, 10)),
        (None, box(0, 0, 9, 9)),
        (2, "POLYGON EMPTY"),
    ]
    rows += [(3, box(15_400, 0, 15_600, 10))] * 2
    probes_df = readable(
        spark.createDataFrame(rows, "probe bigint, shape string"), POLYGON
    )
    targets_df = shapes(spark, "target", lines, LINE)
    assert sorted(find_nearest(probes_df, targets_df).collect()) == [
        (1, 90, 20),
        (3, 15, 400),
    ]
    assert (
        find_nearest(probes_df.limit(0), targets_df).isEmpty()
        and find_nearest(probes_df, targets_df.limit(0)).isEmpty()
    )


def test_sliver_cleanup_snaps_only_polygons_with_sliver_overlaps(spark, tmp_path):
    units = {
        "West": "POLYGON ((0 0, 1000 0, 1000.3 500, 1000 1000, 0 1000, 0 0))",
        "East": "POLYGON ((1000 0, 2000 0, 2000 1000, 1000 1000, 1000.3 500, 1000 0))",
    }
    expected_by_wkt = {
        box(900, 400, 1000.6, 600): ("snapped", "East; West", "West"),
        box(999.2, 50, 1000.7, 90): ("snapped", "East; West", "West"),
        box(1000.2, 450, 1100, 550): ("snapped", "East; West", "East"),
        f"MULTIPOLYGON (({ring(900, 0, 950, 50)}), ({ring(1000.3, 9, 1000.8, 12)}))": (
            "snapped",
            "East; West",
            "West",
        ),
        box(900, 100, 999.5, 200): ("unchanged", "West", "West"),
        box(900, 700, 1050, 800): ("unchanged", "East; West", "East; West"),
        "POLYGON ((800 850, 1003 900, 800 950, 800 850))": (
            "unchanged",
            "East; West",
            "East; West",
        ),
        "POLYGON ((800 200, 1000.6 300, 1000.6 200, 800 310, 800 200))": (
            "refused",
            "East; West",
            "East; West",
        ),
    }
    layers = {
        table: [
            {"objectid": object_id, column: name, "shape": units[name]}
            for object_id, name in enumerate(units)
        ]
        for table, column in (
            ("landscape_units", "landscape_unit_name"),
            ("nation_areas", "fn_area_r"),
        )
    }
    before_dir = write_warehouse(
        tmp_path / "before", {**layers, "harvest_auth": features(*expected_by_wkt)}
    )
    cleaned = sorted(boundary_sliver_cleanup(spark, before_dir).collect())
    assert [
        (row.outcome, row.landscape_unit_before, row.landscape_unit_after)
        for row in cleaned
    ] == [*expected_by_wkt.values()]

    cleaned_features = features(*(row.cleaned_shape for row in cleaned))
    after_dir = write_warehouse(
        tmp_path / "after", {**layers, "harvest_auth": cleaned_features}
    )
    tags_df = label_landscape_units(spark, after_dir).join(
        label_nation_names(spark, after_dir), "map_label"
    )
    assert sorted(tags_df.select("map_label", "landscape_unit", "fn").collect()) == [
        (row.map_label, row.landscape_unit_after, row.fn_after) for row in cleaned
    ]
