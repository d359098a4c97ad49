"""Tests for change detection between two versions of the warehouse."""

from datetime import datetime

import pytest

from landtally.cli import main
from landtally.plans.changes import diff_sources, with_change_causes
from landtally.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows
from tests.support.plans import get_formatted_plan
from tests.support.tables import write_warehouse

MARCH = datetime(2025, 3, 1)
A_MICROSECOND_LATER = datetime(2025, 3, 1, microsecond=1)
AMENDMENT = {
    "forest_file_id": "A1",
    "cutting_permit_id": "1",
    "amend_status_date": MARCH,
}

ROWS_BEFORE = {
    "harvest_auth": [
        {"objectid": 1, "map_label": "A1 1", "issue_date": MARCH},
        {"objectid": 2, "map_label": "A1 1", "shape": "POLYGON EMPTY"},
        {"objectid": 3, "map_label": "moved from", "file_type_code": "B1"},
        {"objectid": 4, "map_label": "untouched"},
        {"objectid": 5, "map_label": "swapped", "file_status_code": "GS"},
    ],
    "harvest_amend": [AMENDMENT, {}, {"forest_file_id": "A2"}],
    "road_lines": [{"objectid": 1, "forest_file_id": "R1 a", "road_section_id": "b"}],
    "special_use_permit": [{"forest_file_id": "S1", "entry_timestamp": MARCH}],
    "nation_areas": [{"objectid": 1}],
}
ROWS_AFTER = {
    "harvest_auth": [
        {"objectid": 5, "map_label": "swapped", "file_type_code": "GS"},
        {"objectid": 4, "map_label": "untouched"},
        {"objectid": 3, "map_label": "moved to", "file_type_code": "B2"},
        {"objectid": 2, "map_label": "A1 1", "shape": "polygon empty"},
        {"objectid": 1, "map_label": "A1 1", "issue_date": A_MICROSECOND_LATER},
        {"objectid": 6, "map_label": "A1 1", "admin_district_code": "DSI"},
    ],
    "harvest_amend": [{}, AMENDMENT, AMENDMENT, AMENDMENT],
    "road_lines": [{"objectid": 1, "forest_file_id": "R1", "road_section_id": "a b"}],
    "special_use_permit": [
        {"forest_file_id": "S1", "entry_timestamp": A_MICROSECOND_LATER}
    ],
    "nation_areas": [{"objectid": 1, "shape": ""}],
}
EXPECTED_CHANGES = [
    ("harvest_auth", "A1 1", 1, 0, 2, "issue_date, shape"),
    ("harvest_auth", "moved from", 0, 1, 0, None),
    ("harvest_auth", "moved to", 1, 0, 0, None),
    ("harvest_auth", "swapped", 0, 0, 1, "file_status_code, file_type_code"),
    ("harvest_amend", "A1 1", 2, 0, 0, None),
    ("harvest_amend", "A2 ", 0, 1, 0, None),
    ("road_lines", "R1 a b", 0, 0, 1, "forest_file_id, road_section_id"),
    ("special_use_permit", "S1", 1, 1, 0, None),
    ("nation_areas", None, 0, 0, 1, "shape"),
]


@pytest.fixture(scope="module")
def states(spark, tmp_path_factory) -> list[Warehouse]:
    return [
        Warehouse(spark, write_warehouse(tmp_path_factory.mktemp("state"), rows))
        for rows in (ROWS_BEFORE, ROWS_AFTER)
    ]


def test_detects_added_removed_and_altered_rows(spark, states, tmp_path):
    assert (
        main(
            [
                "changes",
                *(state.folder for state in states),
                "--save",
                f"{tmp_path}/changes",
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/changes").collect(), EXPECTED_CHANGES
    )


def test_tables_with_same_path_are_not_scanned(states):
    changes_df = diff_sources(states[0], states[0])
    assert changes_df.collect() == [] and "parquet" not in get_formatted_plan(
        changes_df
    )


def test_change_cause_lists_only_source_tables_of_dataset(spark, states):
    expected_causes = {
        (
            "forest_auth",
            "A1 1",
        ): "harvest_amend: 2 added; harvest_auth: 1 added, 2 altered (issue_date, shape)",
        ("forest_auth", "untouched"): None,
        ("forest_road", "A1 1"): None,
        (
            "forest_road",
            "R1 a b",
        ): "road_lines: 1 altered (forest_file_id, road_section_id)",
        ("spec_use", "S1"): "special_use_permit: 1 added, 1 removed",
    }
    labels_df = spark.createDataFrame(
        list(expected_causes), "dataset string, map_label string"
    )
    assert {
        row[:2]: row.cause
        for row in with_change_causes(labels_df, diff_sources(*states)).collect()
    } == expected_causes
