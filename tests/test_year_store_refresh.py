"""Tests for incremental year store refresh, which writes only the year partitions that changed."""

import shutil
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from landtally import limits
from landtally.plans.selection import harvest_selection
from landtally.plans.storing import build_year_store, refresh_year_store
from landtally.sources.schemas import HARVEST_AMEND, HARVEST_AUTH, SourceError
from landtally.sources.warehouse import Warehouse
from landtally.sources.year_store import YearStore
from tests.support.compare import assert_same_rows
from tests.support.counterparts import assert_job_output
from tests.support.plans import get_formatted_plan
from tests.support.tables import Tables, write_warehouse


def make_amendments(file_id: str, *years: int | None) -> list[dict]:
    dates = [year and datetime(year, 3, 1) for year in years]
    return [
        {"forest_file_id": file_id, "cutting_permit_id": "1", "amend_status_date": date}
        for date in dates
    ]


BLOCKS = [
    {
        "objectid": object_id,
        "map_label": f"{file_id} 1",
        "life_cycle_status_code": "ACTIVE",
    }
    for object_id, file_id in enumerate(("calm", "other", "hot", "warming"))
]
UNCHANGED_AMENDMENTS = (
    make_amendments("calm", None, 2018)
    + make_amendments("hot", *[2019] * 6, None)
    + make_amendments("warming", 2020)
)
AMENDMENTS_BEFORE = UNCHANGED_AMENDMENTS + make_amendments("calm", 2021, 2022)
AMENDMENTS_AFTER = (
    UNCHANGED_AMENDMENTS
    + make_amendments("other", 2022, 2025)
    + make_amendments("warming", *[2025] * 6)
)


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory) -> SimpleNamespace:
    """Build a store, then refresh it with one year dropped, one changed, one added and a new hot key."""
    base_dir = tmp_path_factory.mktemp("refresh")
    source_before, source_after = (
        Warehouse(
            spark,
            write_warehouse(
                base_dir / name, {"harvest_auth": BLOCKS, "harvest_amend": rows}
            ),
        )
        for name, rows in (
            ("earlier", AMENDMENTS_BEFORE),
            ("later", AMENDMENTS_AFTER[::-1]),
        )
    )
    spark.conf.set(limits.HOT_KEY_ROWS.key, "5")
    spark.conf.set(limits.BUCKET_BYTES.key, "1500")
    try:
        initial_store = build_year_store(source_before, f"{base_dir}/the store")
        year_statuses = refresh_year_store(source_after, initial_store.folder).collect()
    finally:
        spark.conf.unset(limits.HOT_KEY_ROWS.key)
        spark.conf.unset(limits.BUCKET_BYTES.key)
    return SimpleNamespace(
        earlier=source_before,
        later=source_after,
        first=initial_store,
        store=initial_store.folder,
        years=year_statuses,
    )


def test_refresh_reports_change_status_per_year(refreshed):
    expected_amend_rows = [
        (None, 2, 2, "same"),
        (2018, 1, 1, "same"),
        (2019, 6, 6, "same"),
        (2020, 1, 1, "same"),
        (2021, 1, 0, "dropped"),
        (2022, 1, 1, "changed"),
        (2025, 0, 7, "added"),
    ]
    expected_auth_row = ("harvest_auth", None, 4, 4, "same")
    assert_same_rows(
        refreshed.years,
        [expected_auth_row, *(("harvest_amend", *row) for row in expected_amend_rows)],
    )


def test_refresh_writes_only_partitions_with_changes_or_new_hot_keys(refreshed):
    written_partitions = {
        "/".join(path.parts[-3:])
        for path in Path(refreshed.store).glob("e000002-*/*/*/report_year=*")
    }
    expected_amend_partitions = (
        ("ordinary", 2022),
        ("ordinary", 2025),
        ("hot", 2020),
        ("hot", 2025),
    )
    assert written_partitions == {
        *(
            f"harvest_amend/{share}/report_year={year}"
            for share, year in expected_amend_partitions
        ),
        *(
            f"harvest_auth/{share}/report_year=__HIVE_DEFAULT_PARTITION__"
            for share in ("ordinary", "hot")
        ),
    }


def test_both_editions_match_their_sources_after_relocation(spark, refreshed, tmp_path):
    relocated_store = Warehouse(
        spark, str(shutil.copytree(refreshed.store, tmp_path / "moved"))
    )
    for table in (HARVEST_AMEND, HARVEST_AUTH):
        assert_same_rows(
            relocated_store.table(table).collect(),
            refreshed.later.table(table).collect(),
        )
        assert_same_rows(
            refreshed.first.table(table).collect(),
            refreshed.earlier.table(table).collect(),
        )
    assert_job_output(
        "harvest_selection",
        harvest_selection(spark, relocated_store.folder).collect(),
        Tables(refreshed.later.folder),
    )


def test_reused_partitions_support_pruning_and_bucketed_joins(spark, refreshed):
    ordinary_share, _ = YearStore(spark, refreshed.store).latest().shares(HARVEST_AMEND)
    amended_labels_df = ordinary_share.rows(HARVEST_AMEND, [2018, 2025]).select(
        "map_label"
    )
    joined_df = ordinary_share.joins.lookup(
        ordinary_share.rows(HARVEST_AUTH), amended_labels_df
    )
    assert "Exchange" not in get_formatted_plan(
        joined_df
    ) and "PartitionFilters: [report_year" in get_formatted_plan(joined_df)
    assert sorted(row.map_label for row in joined_df.collect()) == ["calm 1", "other 1"]


@pytest.mark.parametrize("year", [2018, 2019, 2022])
def test_missing_year_partition_raises_source_error(spark, refreshed, tmp_path, year):
    store_copy = shutil.copytree(
        refreshed.store,
        tmp_path / "copy",
        ignore=shutil.ignore_patterns(f"report_year={year}"),
    )
    with pytest.raises(SourceError, match=f"has lost .*report_year={year}"):
        Warehouse(spark, str(store_copy)).table(HARVEST_AMEND)


def test_rewrites_all_bucketed_partitions_when_more_buckets_are_needed(
    spark, refreshed, configure, tmp_path
):
    configure({limits.HOT_KEY_ROWS.key: "5", limits.BUCKET_BYTES.key: "400"})
    store = build_year_store(
        refreshed.later, str(shutil.copytree(refreshed.store, tmp_path / "copy"))
    )
    edition = YearStore(spark, store.folder).latest()
    rewrite_statuses = {
        (part.share, part.edition == edition.name)
        for part in edition.parts(HARVEST_AMEND)
    }
    assert rewrite_statuses == {("ordinary", True), ("hot", False)}
    assert_job_output(
        "harvest_selection",
        harvest_selection(spark, store.folder).collect(),
        Tables(refreshed.later.folder),
    )


def test_concurrent_source_modification_prevents_edition_commit(
    spark, tmp_path, monkeypatch
):
    source = Warehouse(spark, write_warehouse(tmp_path / "live", {}))

    def touch_source_file(*args) -> dict:
        (tmp_path / "live" / "road_lines.parquet").touch()
        return {}

    monkeypatch.setattr(YearStore, "_write_family", touch_source_file)
    with pytest.raises(
        SourceError, match="road_lines changed while the year store was being written"
    ):
        build_year_store(source, f"{tmp_path}/store")
    assert YearStore(spark, f"{tmp_path}/store").latest() is None
