"""Tests for the year store, a copy of the warehouse partitioned by reporting year and bucketed by label."""

import re
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest

from landtally import limits
from landtally.cli import main
from landtally.plans.annual_run import annual_report_run
from landtally.plans.selection import (
    first_amendment_in_year,
    harvest_selection,
    road_selection,
)
from landtally.plans.storing import build_year_store
from landtally.reports.candidates import candidates
from landtally.reports.roads import road_candidates
from landtally.reports.scope import ReportOptions, Scope
from landtally.sources.datasets import DATASETS, ROADS
from landtally.sources.schemas import (
    HARVEST_AMEND,
    ROAD_LINES,
    ROAD_SECTIONS,
    TABLES,
    SourceError,
)
from landtally.sources.warehouse import Warehouse
from landtally.sources.year_store import YearStore
from tests.support.compare import assert_same_rows
from tests.support.counterparts import assert_job_output
from tests.support.plans import get_formatted_plan, count_shuffled_rows
from tests.support.tables import to_arrow_table, write_warehouse


@pytest.fixture(scope="module")
def stores(spark, awkward, tmp_path_factory) -> dict[str, str]:
    """A store without hot labels, and a copy of it to which an edition with hot labels was added."""
    unskewed_path, skewed_path = (
        str(tmp_path_factory.mktemp("stores") / name)
        for name in ("calm", "with hot labels")
    )
    spark.conf.set(limits.BUCKET_BYTES.key, "5000")
    try:
        assert (
            main(["store", "--warehouse", awkward.folder, "--output", unskewed_path])
            == 0
        )
        spark.conf.set(limits.HOT_KEY_ROWS.key, "20")
        build_year_store(
            Warehouse(spark, awkward.folder),
            shutil.copytree(unskewed_path, skewed_path),
        )
    finally:
        spark.conf.unset(limits.BUCKET_BYTES.key)
        spark.conf.unset(limits.HOT_KEY_ROWS.key)
    return {"calm": unskewed_path, "hot": skewed_path}


def test_rebuilt_store_matches_source_without_duplicating_rows(spark, awkward, stores):
    store = Warehouse(spark, stores["hot"])
    source = Warehouse(spark, awkward.folder)
    for table in TABLES:
        assert store.table(table).dtypes == source.table(table).dtypes
        assert_same_rows(store.table(table).collect(), source.table(table).collect())


def test_annual_run_accepts_store_as_warehouse(spark, awkward, stores):
    assert_job_output(
        "annual_report_run", annual_report_run(spark, stores["hot"]).collect(), awkward
    )


@pytest.mark.parametrize(
    "job", [first_amendment_in_year, harvest_selection, road_selection]
)
def test_unskewed_keys_are_joined_without_shuffle(spark, awkward, stores, job):
    assert "Exchange" not in get_formatted_plan(job(spark, stores["calm"]))
    for store_path in stores.values():
        assert_job_output(job.__name__, job(spark, store_path).collect(), awkward)


@pytest.mark.parametrize("dataset", DATASETS, ids=lambda dataset: dataset.name)
def test_report_candidates_match_source_without_shuffling_geometry(
    spark, awkward, stores, configure, monkeypatch, dataset
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "11"}
    )
    monkeypatch.setattr(Warehouse, "spread", lambda self, rows, tables: rows)
    scope = Scope((2024, 2025), options=ReportOptions(include_last_day=True))

    def select_candidates(warehouse_path: str):
        warehouse = Warehouse(spark, warehouse_path)
        return (
            road_candidates(warehouse, scope, 2024)
            if dataset == ROADS
            else candidates(warehouse, dataset, scope)
        )

    assert count_shuffled_rows(select_candidates(stores["calm"]), "shape") == 0
    assert_same_rows(
        select_candidates(stores["hot"]).collect(),
        select_candidates(awkward.folder).collect(),
    )


def test_hot_keys_are_salted_and_excluded_from_buckets(spark, stores, as_if_huge):
    ordinary_share, hot_share = (
        YearStore(spark, stores["hot"]).latest().shares(ROAD_LINES)
    )
    ordinary_counts, hot_counts = (
        Counter(
            row.map_label
            for table in (ROAD_LINES, ROAD_SECTIONS)
            for row in share.rows(table).collect()
        )
        for share in (ordinary_share, hot_share)
    )
    assert (
        max(ordinary_counts.values()) <= 20 < min(hot_counts.values())
        and not ordinary_counts & hot_counts
    )
    assert "left_salt" in get_formatted_plan(road_selection(spark, stores["hot"]))


def test_prunes_year_partitions_when_store_is_not_in_catalog(
    spark, awkward, stores, tmp_path
):
    store_copy = shutil.copytree(stores["calm"], tmp_path / "copy")
    other_year_files = [
        path
        for path in store_copy.glob("*/harvest_amend/*/*/*.parquet")
        if path.parent.name != "report_year=2025"
    ]
    for path in other_year_files:
        path.write_text("corrupted on purpose for the test")
    amendments_df = first_amendment_in_year(spark, str(store_copy))
    assert other_year_files and re.search(
        r"PartitionFilters: .*report_year#\d+ = 2025", get_formatted_plan(amendments_df)
    )
    assert "Exchange" not in get_formatted_plan(amendments_df)
    assert_job_output(
        "harvest_selection",
        harvest_selection(spark, str(store_copy)).collect(),
        awkward,
    )


def test_failed_write_preserves_previous_edition(spark, awkward, stores, tmp_path):
    store_copy = str(shutil.copytree(stores["calm"], tmp_path / "copy"))
    source = Warehouse(spark, awkward.folder)

    def failing_read(table):
        if table == ROAD_LINES:
            raise OSError("lost")
        return source.table(table).limit(0)

    with pytest.raises(OSError, match="lost"):
        YearStore(spark, store_copy).write(TABLES, failing_read, source.size)
    assert Warehouse(spark, store_copy).table(HARVEST_AMEND).count() == len(
        awkward["harvest_amend"]
    )


def test_missing_table_raises_source_error(spark, stores, tmp_path):
    store_copy = shutil.copytree(
        stores["calm"],
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("harvest_amend"),
    )
    with pytest.raises(SourceError, match="has lost .*harvest_amend"):
        harvest_selection(spark, str(store_copy))


def test_missing_source_column_fails_build_before_writing(spark, tmp_path):
    warehouse_path = write_warehouse(tmp_path / "warehouse", {})
    pq.write_table(
        to_arrow_table("road_lines", []).drop_columns("revision_count"),
        f"{warehouse_path}/road_lines.parquet",
    )
    with pytest.raises(
        SourceError, match="road_lines.parquet lacks the column.s. revision_count"
    ):
        build_year_store(Warehouse(spark, warehouse_path), f"{tmp_path}/store")
    assert not (tmp_path / "store").exists()
