"""Tests for snapshots and for runs whose source tables change mid-run."""

import json
import shutil
from collections import Counter
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from landtally.cli import main
from landtally.plans.annual_run import AnnualRun, replay_run
from landtally.plans.comparisons import report_drift
from landtally.sources.datasets import HARVEST
from landtally.sources.schemas import TABLES, SourceError
from landtally.sources.snapshots import SnapshotStore
from landtally.sources.warehouse import Warehouse
from tests.support import expected_reports
from tests.support.awkward import generate_edge_case_rows
from tests.support.compare import assert_same_rows
from tests.support.counterparts import assert_job_output
from tests.support.tables import Tables, to_arrow_table, write_warehouse

CHANGED_TABLES = ("road_sections", "recreation_poly")


def change(folder) -> None:
    for name in CHANGED_TABLES:
        pq.write_table(
            to_arrow_table(name, generate_edge_case_rows(seed=2)[name]),
            f"{folder}/{name}.parquet",
        )


@pytest.fixture(scope="module")
def runs(spark, awkward, tmp_path_factory) -> SimpleNamespace:
    """Create two runs: one resumed from its snapshot after the warehouse changed, and one on the changed warehouse."""
    folder = tmp_path_factory.mktemp("pinned")
    live_dir = str(shutil.copytree(awkward.folder, folder / "live"))
    AnnualRun(
        Warehouse(spark, live_dir), f"{folder}/first", snapshots=f"{folder}/pins"
    ).begin_attempt().finish(HARVEST)
    change(live_dir)
    assert main(["annual", "--warehouse", live_dir, "--output", f"{folder}/first"]) == 0
    assert (
        main(
            [
                "annual",
                "--warehouse",
                live_dir,
                "--output",
                f"{folder}/second",
                "--snapshots",
                f"{folder}/pins",
            ]
        )
        == 0
    )
    first, second = (
        AnnualRun(Warehouse(spark, live_dir), f"{folder}/{name}")
        for name in ("first", "second")
    )
    return SimpleNamespace(
        first=first, second=second, live=live_dir, pins=folder / "pins"
    )


def test_run_resumes_from_snapshot_and_next_run_shows_drift(
    spark, awkward, runs, tmp_path
):
    assert_job_output(
        "annual_report_run", runs.first.summary().drop("finished_in").collect(), awkward
    )
    drift_rows = report_drift(runs.first.outputs, runs.second.outputs).collect()
    assert_same_rows(
        drift_rows, expected_reports.report_drift(awkward, Tables(runs.live))
    )
    assert {row.drift for row in drift_rows} == {"added", "dropped", "changed", "same"}
    assert (
        main(
            [
                "drift",
                runs.first.outputs.folder,
                runs.second.outputs.folder,
                "--save",
                f"{tmp_path}/drift",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/drift").count() == sum(
        row.drift != "same" for row in drift_rows
    )


def test_every_drifted_label_is_attributed_to_a_changed_table(spark, runs, tmp_path):
    output_dirs = runs.first.outputs.folder, runs.second.outputs.folder
    assert (
        main(
            [
                "drift",
                *output_dirs,
                "--snapshots",
                str(runs.pins),
                "--save",
                f"{tmp_path}/causes",
            ]
        )
        == 0
    )
    assert {
        row.cause.partition(":")[0]
        for row in spark.read.parquet(f"{tmp_path}/causes").collect()
    } == set(CHANGED_TABLES)


def test_new_snapshot_copies_only_changed_tables(spark, runs):
    names = [runs.first.snapshot_name(), runs.second.snapshot_name()]
    assert SnapshotStore(spark, str(runs.pins)).names() == names
    first, second = (
        json.loads((runs.pins / f"{name}.json").read_text())["tables"] for name in names
    )
    assert {
        table for table in first if first[table]["copy"] != second[table]["copy"]
    } == set(CHANGED_TABLES)


def test_replay_rejects_missing_or_modified_snapshot(spark, runs, tmp_path):
    snapshot_dir = shutil.copytree(
        runs.pins, tmp_path / "pins", ignore=shutil.ignore_patterns("*.crc", "nation_*")
    )
    name = runs.first.snapshot_name()
    with pytest.raises(SourceError, match="snapshot other is missing"):
        replay_run(spark, str(snapshot_dir), "other", f"{tmp_path}/out")

    amendments_path = next(snapshot_dir.glob("copies/harvest_amend-*/*.parquet"))
    rows = pq.read_table(amendments_path).to_pylist()
    pq.write_table(
        to_arrow_table(
            "harvest_amend", [rows[0] | {"cutting_permit_id": "other"}, *rows[1:]]
        ),
        amendments_path,
    )
    next(snapshot_dir.glob("copies/road_lines-*/*.parquet")).write_text(
        "corrupted on purpose for the test"
    )
    with pytest.raises(
        SourceError,
        match=", nation_areas, harvest_amend, road_lines is missing or altered",
    ):
        replay_run(spark, str(snapshot_dir), name, f"{tmp_path}/out")
    (snapshot_dir / f"{name}.json").write_text("{}")
    with pytest.raises(SourceError, match="note .* was altered"):
        replay_run(spark, str(snapshot_dir), name, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_run_without_snapshot_fails_when_sources_change(spark, tmp_path):
    live_dir = write_warehouse(tmp_path / "live", {})
    AnnualRun(Warehouse(spark, live_dir), f"{tmp_path}/out").begin_attempt()
    change(live_dir)
    with pytest.raises(
        SourceError,
        match="files of road_sections, recreation_poly changed since the run began",
    ):
        AnnualRun(Warehouse(spark, live_dir), f"{tmp_path}/out").complete()


def test_concurrent_source_change_aborts_snapshot(spark, tmp_path, monkeypatch):
    source = Warehouse(spark, write_warehouse(tmp_path / "live", {}))
    store = SnapshotStore(spark, f"{tmp_path}/pins")
    file_states = [source.file_states()]
    change(source.folder)
    file_states.insert(0, source.file_states())
    monkeypatch.setattr(source, "file_states", file_states.pop)
    with pytest.raises(SourceError, match="changed while a snapshot was being taken"):
        store.pin(source)
    assert store.names() == []


def test_snapshot_does_not_reread_copies_and_checksums_match_for_edge_case_rows(
    spark, tmp_path, monkeypatch
):
    duplicate_rows = [{"objectid": 1, "map_label": "A1 1", "shape": ""}] * 2
    rows = {
        "harvest_auth": duplicate_rows,
        "harvest_amend": [{}, {}],
        "road_lines": [{"objectid": None, "revision_count": 1}],
    }
    (tmp_path / "nations.csv").write_text(
        "objectid,fn_area_r,shape\n1,,POLYGON EMPTY\n"
    )
    source = Warehouse(
        spark, write_warehouse(tmp_path / "live", rows)
    ).with_nation_layer(f"{tmp_path}/nations.csv")
    store = SnapshotStore(spark, f"{tmp_path}/pins")
    folders_read = []
    read_table = Warehouse.table
    monkeypatch.setattr(
        Warehouse,
        "table",
        lambda self, table: folders_read.append(self.folder) or read_table(self, table),
    )

    name = store.pin(source).name
    assert folders_read == [source.folder] * len(TABLES)
    snapshot_warehouse = store.open(name).warehouse
    for table in TABLES:
        assert Counter(snapshot_warehouse.table(table).collect()) == Counter(
            source.table(table).collect()
        )
