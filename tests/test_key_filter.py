"""Tests for the Bloom filter that drops non-matching rows before a join's shuffle."""

from collections import Counter
from datetime import datetime

import pytest

from landtally import limits
from landtally.operators.bloom import BloomFilter, SelectiveLookup
from landtally.reports.candidates import candidates
from landtally.reports.roads import road_candidates
from landtally.reports.scope import Scope
from landtally.sources.datasets import HARVEST
from landtally.sources.warehouse import Warehouse
from tests.support.plans import get_formatted_plan, count_shuffled_rows
from tests.support.tables import write_warehouse

TIER_CONFIGS = {
    "broadcast": {},
    "filter": {limits.BROADCAST_BYTES.key: "0"},
    "crowded filter": {
        limits.BROADCAST_BYTES.key: "0",
        limits.KEY_FILTER_BYTES.key: "200",
    },
    "shuffle": {limits.BROADCAST_BYTES.key: "0", limits.KEY_FILTER_BYTES.key: "0"},
}


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).selectExpr(
        "string(id DIV 7) AS file", "id % 7 AS section", "id % 20 = 0 AS is_key"
    )
    filtered_df = BloomFilter(
        df.where("is_key").drop("is_key"), blocks=10_000 // 32
    ).sift(df)
    counts = dict(filtered_df.groupBy("is_key").count().collect())
    assert (
        filtered_df.columns == df.columns
        and counts[True] == 10_000
        and counts.get(False, 0) < 0.003 * 190_000
    )
    assert ") Exchange" not in get_formatted_plan(
        filtered_df
    ) and "Python" not in get_formatted_plan(filtered_df)


def test_bloom_filter_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="hash differently"):
        BloomFilter(spark.range(3), blocks=1).sift(
            spark.range(3).selectExpr("int(id) AS id")
        )


@pytest.mark.parametrize("tier", TIER_CONFIGS)
def test_every_join_strategy_matches_plain_join(spark, configure, tier):
    configure(TIER_CONFIGS[tier])
    df = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, 0, nullif(id, 7)) AS key")
    lookup_df = spark.range(150).selectExpr(
        "nullif(id % 140 * 5, 10) AS key", "id AS found"
    )
    selective_lookup = SelectiveLookup(lookup_df, ["key"])
    assert Counter(selective_lookup.join(df).collect()) == Counter(
        df.join(lookup_df, "key").collect()
    )
    predicate = "found IS NOT NULL OR id < 50"
    joined_df = selective_lookup.join(df, or_else="id < 50")
    assert Counter(joined_df.where(predicate).collect()) == Counter(
        df.join(lookup_df, "key", "left").where(predicate).collect()
    )
    assert ("filter_block" in get_formatted_plan(joined_df)) == ("filter" in tier)


def test_geometries_of_non_candidate_labels_are_filtered_before_shuffle(
    spark, tmp_path, configure, monkeypatch
):
    configure(TIER_CONFIGS["filter"] | {"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(Warehouse, "spread", lambda self, rows, tables: rows)

    def make_rows(date_col: str, in_year_ids: range) -> list[dict]:
        defaults = {
            "life_cycle_status_code": "ACTIVE",
            "update_userid": "jlee",
            "shape": "LINESTRING (0 0, 1 1)",
        }
        keys = [
            {"objectid": n, "forest_file_id": f"F{n}", "map_label": f"F{n} "}
            for n in range(2000)
        ]
        return [
            {
                **defaults,
                **key,
                date_col: datetime(
                    2025 if key["objectid"] in in_year_ids else 2020, 1, 1
                ),
            }
            for key in keys
        ]

    rows = {
        "road_lines": make_rows("change_timestamp4", range(30)),
        "road_sections": make_rows("award_date", range(20, 50)),
        "harvest_amend": make_rows("amend_status_date", range(30)),
        "harvest_auth": make_rows("issue_date", range(20, 50)),
    }
    warehouse = Warehouse(spark, write_warehouse(tmp_path, rows))
    roads_df = road_candidates(warehouse, Scope(), 2025)
    blocks_df = candidates(warehouse, HARVEST, Scope())
    for candidates_df, num_tables in (roads_df, 2), (blocks_df, 1):
        assert sorted(row.objectid for row in candidates_df.collect()) == sorted(
            list(range(50)) * num_tables
        )
        assert (
            50 * num_tables
            <= count_shuffled_rows(candidates_df, "shape")
            < 60 * num_tables
        )
