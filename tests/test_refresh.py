"""Tests that incrementally updated tables match a full rebuild."""

import pyarrow.parquet as pq

from landtally.plans.refresh import (
    CurrentRoadsTable,
    EngagementRecord,
    HarvestAreaTagTable,
    HarvestReportDraft,
)
from landtally.sources.schemas import HARVEST_AMEND, HARVEST_AREAS, ROAD_LINES
from landtally.sources.warehouse import Warehouse
from tests.support.counterparts import assert_job_output


def test_draft_refresh_matches_full_report_and_is_idempotent(spark, awkward, tmp_path):
    warehouse = Warehouse(spark, awkward.folder)
    amendments_df = warehouse.table(HARVEST_AMEND)
    draft = HarvestReportDraft(warehouse, str(tmp_path))
    draft.create(amendments_df.where("amend_status_date >= '2025-04-01'"))
    for _ in range(2):
        draft.refresh(amendments_df.where("amend_status_date < '2025-04-01'"))
        assert_job_output(
            "harvest_report",
            draft.table.read().drop("first_amend_date").collect(),
            awkward,
        )
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("v000003-*/*.parquet")
        )
        == 0
    )


def test_answers_persist_across_rebuild_and_stale_updates_are_ignored(spark, tmp_path):
    def make_report_df(*labels: str):
        rows = [(label, "Enter Yes or No", None) for label in labels]
        return spark.createDataFrame(
            rows, "map_label string, did_engage_occur string, if_no_engage string"
        )

    def make_answers_df(*rows: tuple):
        return spark.createDataFrame(
            list(rows),
            "map_label string, answer_number long, answer string, reason string",
        )

    record = EngagementRecord(spark, str(tmp_path))
    record.publish(make_report_df("A", "B", "C"))
    # These answers are synthetic test data.
    record.merge(
        make_answers_df(
            ("A", 1, "Yes", None),
            ("A", 5, "No", "late"),
            ("B", 2, "Yes", "x"),
            ("B", 9, None, None),
            ("Z", 3, "Yes", None),
        )
    )
    record.merge(
        make_answers_df(
            ("A", 4, "Yes", None), ("Z", 3, "Yes", None), ("C", 6, "Maybe", None)
        )
    )
    assert sorted(record.publish(make_report_df("A", "B", "D")).collect()) == [
        ("A", "No", "late", 5),
        ("B", "Yes", None, 2),
        ("D", "Enter Yes or No", None, None),
    ]
    rejected_rows = sorted(record.rejects.read().select("map_label", "fault").collect())
    assert rejected_rows == [
        ("B", "missing_answer"),
        ("C", "unknown_answer"),
        ("Z", "label_not_reported"),
    ]


def test_retagging_after_areas_are_retired_matches_full_rebuild(
    spark, awkward, tmp_path
):
    warehouse = Warehouse(spark, awkward.folder)
    layer_df = warehouse.table(HARVEST_AREAS)
    tags = HarvestAreaTagTable(warehouse, str(tmp_path))
    previous_layer_df = layer_df.replace("RETIRED", "ACTIVE", "status")
    tags.create(previous_layer_df)
    assert_job_output(
        "boundary_change_retag",
        tags.retag(previous_layer_df, layer_df).collect(),
        awkward,
    )
    assert_job_output("label_harvest_area_ids", tags.table.read().collect(), awkward)


def test_road_upsert_handles_out_of_order_and_duplicate_revisions(
    spark, awkward, tmp_path
):
    lines_df = Warehouse(spark, awkward.folder).table(ROAD_LINES)
    roads = CurrentRoadsTable(spark, str(tmp_path))
    for batch_filter in (
        "revision_count = 2",
        "revision_count IS NULL",
        "revision_count < 2",
    ):
        roads.merge(lines_df.where(batch_filter))
    versions = roads.table.versions()
    roads.merge(lines_df)
    assert roads.table.versions() == versions
    assert_job_output("road_lines_upsert", roads.read().collect(), awkward)
