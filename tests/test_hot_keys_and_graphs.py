"""Tests for operators that must handle skewed keys, long graph paths and high-degree nodes."""

import heapq
import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import pairwise

import pytest

from landtally import limits
from landtally.operators import skew
from landtally.operators.components import connected_components
from landtally.operators.kmeans import kmeans
from landtally.operators.routes import distance_to_sources
from landtally.operators.sampling import stratified_sample
from landtally.operators.skew import (
    pair_join_where_either,
    lookup_join,
    pair_join,
    salts_per_key,
)
from landtally.plans.models import amendment_likelihood
from landtally.plans.selection import road_selection
from landtally.plans.yearly_reports import road_report
from landtally.workspace import broadcast_if_small
from tests.support.tables import write_warehouse


@pytest.fixture
def rows(spark):
    return spark.range(300).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id % 40, 7)) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, rows, as_if_huge, how):
    lookup_df = spark.range(30).selectExpr("id % 20 AS key", "id AS found")
    assert Counter(lookup_join(rows, lookup_df, ["key"], how).collect()) == Counter(
        rows.join(lookup_df, "key", how).collect()
    )


def test_key_skewed_on_both_sides_is_spread_across_partitions(
    rows, as_if_huge, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    right_df = rows.withColumnRenamed("id", "other_id")
    joined_df = pair_join(rows, right_df, ["key"])
    assert Counter(joined_df.collect()) == Counter(rows.join(right_df, "key").collect())
    rows_per_partition = Counter(
        row.task
        for row in joined_df.selectExpr("key", "spark_partition_id() AS task").collect()
        if row.key == 0
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 2


def test_hot_key_is_detected_by_row_fraction_in_small_table(spark, configure):
    configure({"spark.sql.shuffle.partitions": "20"})
    df = spark.range(20_000)
    assert salts_per_key(df.selectExpr("id % 5000 AS key"), ["key"]) is None
    skewed_df = df.selectExpr("IF(id % 3 = 0, 0, id) AS key")
    assert skewed_df.where(
        f"{salts_per_key(skewed_df, ['key'])} > 4"
    ).distinct().collect() == [(0,)]


def test_broadcast_lookup_join_does_not_evaluate_input_eagerly(spark):
    failing_df = spark.range(10_000).selectExpr(
        "bigint(raise_error('read too early')) AS id"
    )
    assert lookup_join(
        failing_df, broadcast_if_small(spark.range(3)), ["id"]
    ).columns == ["id"]


def test_identical_lines_of_hot_road_label_are_spread_across_salts(
    spark, tmp_path, monkeypatch
):
    salt_counts = []
    original_salt_sides = skew.salt_sides

    def salt_sides_spy(*args):
        salted_df, replicated_df = original_salt_sides(*args)
        if "areas_met" in salted_df.columns:
            salt_counts.append(salted_df.select(args[-1]).distinct().count())
        return salted_df, replicated_df

    monkeypatch.setattr(skew, "salt_sides", salt_sides_spy)
    line = dict(
        forest_file_id="R1",
        road_section_id="1",
        update_userid="jlee",
        shape="LINESTRING (1 1, 2 2)",
    )
    area = dict(
        objectid=1,
        contact_organization_name="Osk",
        shape="POLYGON ((0 0, 9 0, 9 9, 0 0))",
    )
    section = dict(
        objectid=1,
        map_label="R1 1",
        life_cycle_status_code="ACTIVE",
        award_date=datetime(2025, 1, 1),
    )
    lines = [dict(line, objectid=object_id) for object_id in range(3000)]
    folder = write_warehouse(
        tmp_path,
        {"consultation_areas": [area], "road_lines": lines, "road_sections": [section]},
    )
    assert road_report(spark, folder, organisation="Osk").count() == 3000
    assert salt_counts and min(salt_counts) > 1


def test_pair_join_where_either_matches_filtered_join(rows, as_if_huge):
    right_df = rows.withColumnRenamed("id", "other_id")
    predicates = ("nullif(id % 5, 1) = 0", "nullif(other_id % 7, 1) = 0")
    expected_df = rows.join(right_df, "key").where(" OR ".join(predicates))
    assert Counter(
        pair_join_where_either(rows, right_df, ["key"], *predicates).collect()
    ) == Counter(expected_df.collect())


def test_hot_road_label_join_generates_only_selected_pairs(spark, tmp_path):
    # An unfiltered join on this label would produce ten billion rows.
    line = {"forest_file_id": "R1", "road_section_id": "1", "update_userid": "jlee"}
    rows = {
        "road_lines": [{"objectid": object_id, **line} for object_id in range(100_000)],
        "road_sections": [
            {
                "objectid": object_id,
                "map_label": "R1 1",
                "life_cycle_status_code": "ACTIVE",
            }
            for object_id in range(100_000)
        ],
    }
    rows["road_lines"][0]["change_timestamp4"] = rows["road_sections"][0][
        "award_date"
    ] = datetime(2025, 1, 1)
    selected_df = road_selection(spark, write_warehouse(tmp_path, rows))
    assert selected_df.count() == 199_999
    joins = [
        line
        for line in selected_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .splitlines()
        if "Join" in line
    ]
    assert (
        len(joins) == 1 and "left_passes" in joins[0] and "award_date" not in joins[0]
    )


def test_amendment_model_handles_high_cardinality_type_codes(spark, tmp_path):
    blocks = [
        dict(
            objectid=n,
            map_label=f"A{n} 1",
            file_type_code=f"T{n % 80}",
            issue_date=datetime(2020 + n // 160, 1, 1),
        )
        for n in range(880)
    ]
    amendments = [
        {"forest_file_id": f"A{n}", "cutting_permit_id": "1"} for n in range(0, 880, 2)
    ]
    folder = write_warehouse(
        tmp_path, {"harvest_auth": blocks, "harvest_amend": amendments}
    )
    confusion_matrix = Counter(
        (row.was_amended, row.score > 0.5)
        for row in amendment_likelihood(spark, folder).collect()
    )
    assert confusion_matrix == {(True, True): 40, (False, False): 40}


def test_connected_components_of_shuffled_path_and_star_graphs(spark, configure):
    configure({limits.EDGES_PER_TASK.key: "500"})
    path_nodes = random.Random(1).sample(range(2000), 2000)
    edges = (
        [(a, b, 0) for a, b in pairwise(path_nodes)]
        + [(9999, leaf, 0) for leaf in range(5000, 6000)]
        + [(-1, -1, 0)]
    )
    components = dict(
        connected_components(
            spark.createDataFrame(edges, "source long, target long, place long")
        ).collect()
    )
    assert components == {
        **dict.fromkeys(path_nodes, 0),
        **dict.fromkeys([9999, *range(5000, 6000)], 5000),
        -1: -1,
    }


def test_shortest_paths_cross_partitions_of_large_network(spark, configure):
    configure({limits.EDGES_PER_TASK.key: "15"})
    ring = (
        [(float(x), 0.0) for x in range(20)]
        + [(float(x), 1.0) for x in reversed(range(20))]
        + [(0.0, 0.0)]
    )
    links = [
        (link_id, *a, *b, 10.0, link_id == 0, 0, 40)
        for link_id, (a, b) in enumerate(pairwise(ring))
    ]
    links.append((99, 50.0, 50.0, 51.0, 50.0, 1.0, False, 99, 1))
    columns = [
        "link",
        "x1",
        "y1",
        "x2",
        "y2",
        "length",
        "is_source",
        "network",
        "network_links",
    ]
    expected = {
        link_id: 10.0 * min(link_id - 1, 39 - link_id) for link_id in range(1, 40)
    }
    assert dict(
        distance_to_sources(spark.createDataFrame(links, columns)).collect()
    ) == {0: 0, **expected, 99: None}


def dijkstra(links: list[tuple]) -> dict:
    adjacency, distances = defaultdict(list), {}
    for a, b, length, _ in links:
        adjacency[a].append((b, length))
        adjacency[b].append((a, length))
    queue = sorted(
        (0.0, endpoint)
        for *endpoints, _, is_source in links
        if is_source
        for endpoint in endpoints
    )
    while queue:
        distance, node = heapq.heappop(queue)
        if distances.setdefault(node, distance) == distance:
            for neighbour, length in adjacency.pop(node, ()):
                heapq.heappush(queue, (distance + length, neighbour))
    return {
        link_id: min(distances[a], distances[b])
        for link_id, (a, b, *_) in enumerate(links)
    }


@pytest.mark.parametrize(
    ("width", "height", "task_edges"),
    [(20_000, 1, 1000), (14, 14, 150)],
    ids=["comb", "grid"],
)
def test_shortest_paths_across_many_partitions_match_dijkstra(
    spark, configure, width, height, task_edges
):
    configure({limits.EDGES_PER_TASK.key: str(task_edges)})
    rng = random.Random(2)
    links = [
        (
            (float(x), float(y)),
            (x + dx, y + dy),
            float(rng.randint(0, 99)),
            x == y == 0 or rng.random() < 1e-4,
        )
        for x in range(width)
        for y in range(height)
        for dx, dy in ((1.0, 0.0), (0.0, 1.0))
    ]
    columns = [
        "link",
        "x1",
        "y1",
        "x2",
        "y2",
        "length",
        "is_source",
        "network",
        "network_links",
    ]
    links_df = spark.createDataFrame(
        [(n, *a, *b, *rest, 0, len(links)) for n, (a, b, *rest) in enumerate(links)],
        columns,
    )
    assert dict(distance_to_sources(links_df).collect()) == dijkstra(links)


def test_kmeans_caps_cluster_count_at_distinct_point_count(spark):
    points_df = spark.createDataFrame(
        [(0.0, 0.0)] * 5 + [(0.01, 0.0), (1e6, 1e6)], "x double, y double"
    )
    assert {(row.x, row.centre_x) for row in kmeans(points_df, 12).collect()} == {
        (0, 0),
        (0.01, 0.01),
        (1e6, 1e6),
    }


def test_stratified_sample_depends_on_seed_but_not_row_order(spark):
    population_df = spark.range(1001).selectExpr(
        "id", "IF(id = 0, 'rare', 'common') AS stratum"
    )

    def sample_ids(df, seed: int) -> set[int]:
        return {
            row.id
            for row in stratified_sample(df, ["stratum"], "id", 0.07, seed).collect()
        }

    first = sample_ids(population_df, 1)
    second = sample_ids(population_df, 2)
    assert len(first) == len(second) == 71 and 0 in first
    assert len(first & second) < 20
    assert (
        sample_ids(population_df.orderBy(-population_df.id).repartition(2), 1) == first
    )
