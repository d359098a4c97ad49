"""Tests for the annual run: restarts, options and output files."""

import json
from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest

from landtally.cli import main
from landtally.plans import annual_run
from landtally.plans.annual_run import AnnualRun, annual_report_run
from landtally.plans.comparisons import report_tolerance_audit
from landtally.plans.yearly_reports import harvest_report, map_features_export
from landtally.reports import layout
from landtally.reports.scope import ReportOptions
from landtally.sources.datasets import DATASETS, HARVEST, ROADS, SPECIAL_USE
from landtally.sources.schemas import SourceError
from landtally.sources.warehouse import Warehouse
from tests.support import expected_reports
from tests.support.awkward import polygon_wkt, rectangle
from tests.support.compare import assert_same_rows
from tests.support.counterparts import assert_job_output
from tests.support.tables import to_arrow_table, file_states, write_warehouse

ORGANISATION = "O'Tam ${Société}"


def box(*bounds) -> str:
    return polygon_wkt([rectangle(*bounds)])


@pytest.fixture
def two_labels(tmp_path) -> str:
    """Write a warehouse with one label that has blocks in two nations and one issued at noon on the year's last day."""
    block = {
        "life_cycle_status_code": "ACTIVE",
        "issue_date": datetime(2020, 1, 1),
        "map_label": "A1 1",
    }
    harvest_area = {
        "area_type": "Important Harvest Area",
        "status": "ACTIVE",
        "treaty_side_agreement_id": "12.7",
    }
    rows = {
        "consultation_areas": [
            {
                "objectid": 1,
                "contact_organization_name": ORGANISATION,
                "shape": box(0, 0, 20, 20),
            }
        ],
        "landscape_units": [
            {"objectid": 1, "landscape_unit_name": "Ridge", "shape": box(0, 0, 20, 20)}
        ],
        "harvest_areas": [{"objectid": 1, **harvest_area, "shape": box(0, 0, 1, 1)}],
        "nation_areas": [
            {"objectid": 1, "fn_area_r": "West", "shape": box(0, 0, 10, 20)},
            {"objectid": 2, "fn_area_r": "East", "shape": box(10, 0, 20, 20)},
        ],
        "harvest_auth": [
            {**block, "objectid": 1, "shape": box(1, 1, 2, 2)},
            {**block, "objectid": 2, "shape": box(15, 1, 16, 2)},
            {**block, "objectid": 3, "shape": "POLYGON EMPTY"},
            {
                **block,
                "objectid": 4,
                "shape": box(5, 5, 6, 6),
                "map_label": "A2 1",
                "issue_date": datetime(2025, 8, 31, 12),
            },
        ],
        "harvest_amend": [
            {
                "forest_file_id": "A1",
                "cutting_permit_id": "1",
                "amend_status_date": datetime(2025, 2, 3),
            }
        ],
    }
    return write_warehouse(tmp_path / "warehouse", rows)


@pytest.fixture
def built(monkeypatch) -> list[list[str]]:
    """Record the dataset names passed to each ``Reports`` instance that an annual run creates."""
    calls, original_reports = [], annual_run.Reports

    def reports_spy(warehouse, scope, datasets):
        calls.append([dataset.name for dataset in datasets])
        return original_reports(warehouse, scope, datasets)

    monkeypatch.setattr(annual_run, "Reports", reports_spy)
    return calls


def test_attempt_builds_reports_lazily_and_only_once(
    spark, two_labels, tmp_path, built
):
    attempt = AnnualRun(
        Warehouse(spark, two_labels), f"{tmp_path}/out", organisation=ORGANISATION
    ).begin_attempt()
    attempt.finish(HARVEST)
    attempt.finish(SPECIAL_USE)
    assert built == [[dataset.name for dataset in DATASETS if dataset != ROADS]]


def test_cli_run_skips_empty_datasets_and_quarantines_invalid_geometries(
    spark, two_labels, tmp_path, caplog
):
    (tmp_path / "nations.csv").write_text(
        f'objectid,fn_area_r,shape\n1,Whole,"{box(0, 0, 20, 20)}"\n'
    )
    cli_args = [
        "--organisation",
        ORGANISATION,
        "--nation-layer",
        f"{tmp_path}/nations.csv",
        "--output",
        f"{tmp_path}/out",
    ]
    assert main(["annual", "--warehouse", two_labels, *cli_args]) == 0

    assert "forest_road has nothing to report" in caplog.text
    assert [path.name for path in (tmp_path / "out").glob("[mt]*/*")] == [
        "forest_auth_2025"
    ] * 2
    run = AnnualRun(
        Warehouse(spark, two_labels), f"{tmp_path}/out", organisation=ORGANISATION
    )
    assert run.rejects.read().collect() == [("harvest_auth", 3, "POLYGON EMPTY")]
    (feature,) = (
        json.loads(row.value) for row in run.outputs.map(HARVEST).read().collect()
    )
    assert list(feature["properties"]) == layout.REPORT_COLUMNS[HARVEST.name]
    assert {
        "fn": "Whole",
        "issue_date": "2020-01-01 00:00:00",
        "amend_date": None,
    }.items() <= feature["properties"].items()
    (ring,) = feature["geometry"]["coordinates"]
    assert (feature["type"], feature["geometry"]["type"], ring[0]) == (
        "Feature",
        "Polygon",
        ring[-1],
    )


def test_report_options_override_default_rules(spark, two_labels):
    def collect_report(options: ReportOptions) -> list:
        report_df = harvest_report(
            spark, two_labels, organisation=ORGANISATION, options=options
        )
        return sorted(
            report_df.select("map_label", "iha_id", "fn", "amend_date").collect()
        )

    assert collect_report(ReportOptions()) == [("A1 1", "0; 12", "West", None)]
    overrides = ReportOptions(
        include_last_day=True,
        drop_zero_id=True,
        keep_amend_date=True,
        nations_from_all_shapes=True,
    )
    assert collect_report(overrides) == [
        ("A1 1", "12", "East & West", datetime(2025, 2, 3)),
        ("A2 1", None, "West", None),
    ]


def test_tolerance_bridges_gaps_for_intersection_but_not_overlap(spark, tmp_path):
    block = {
        "objectid": 1,
        "life_cycle_status_code": "ACTIVE",
        "issue_date": datetime(2025, 1, 1),
        "map_label": "A1 1",
    }
    harvest_area = {
        "area_type": "Important Harvest Area",
        "status": "ACTIVE",
        "treaty_side_agreement_id": "4",
    }
    west = {"objectid": 1, "shape": "POLYGON ((0 0, 100 0, 100 100, 0 100, 0 0))"}
    east = {
        "objectid": 2,
        "shape": "POLYGON ((100.003 0, 200 0, 200 100, 100.003 100, 100.003 0))",
    }
    rows = {
        "consultation_areas": [{**west, "contact_organization_name": ORGANISATION}],
        "landscape_units": [{**east, "landscape_unit_name": "Ridge"}],
        "harvest_areas": [west | harvest_area],
        "nation_areas": [{**west, "fn_area_r": "West"}, {**east, "fn_area_r": "East"}],
        "harvest_auth": [east | block],
    }
    build_report = partial(
        harvest_report,
        spark,
        write_warehouse(tmp_path, rows),
        organisation=ORGANISATION,
    )
    assert build_report(tolerance_m=0.002).isEmpty()
    assert build_report(tolerance_m=0.005).select(
        "landscape_unit", "iha_id", "fn"
    ).collect() == [("Ridge", "4", "East")]


def test_large_tolerance_audit_matches_exact_distance_reference(spark, awkward):
    audit_rows = report_tolerance_audit(
        spark, awkward.folder, tolerances_m=[200]
    ).collect()
    assert_same_rows(
        audit_rows, expected_reports.report_tolerance_audit(awkward, [200])
    )
    assert {row.effect for row in audit_rows} == {"added", "changed", "same"}


def test_missing_column_fails_run_before_writing_output(spark, tmp_path, capsys):
    folder = write_warehouse(tmp_path / "warehouse", {})
    pq.write_table(
        to_arrow_table("road_lines", []).drop_columns("update_userid"),
        f"{folder}/road_lines.parquet",
    )
    assert main(["annual", "--warehouse", folder, "--output", f"{tmp_path}/out"]) == 1
    assert "lacks the column(s) update_userid" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_null_label_fails_run(spark, tmp_path):
    with pytest.raises(
        SourceError, match="recreation_poly has a null map_label, first at objectid 8"
    ):
        annual_report_run(
            spark, write_warehouse(tmp_path, {"recreation_poly": [{"objectid": 8}]})
        )


def test_cli_lists_jobs_and_runs_job_with_parameters(
    spark, two_labels, tmp_path, capsys
):
    assert main(["list"]) == 0
    assert "run harvest_report: Cutting authorisations" in capsys.readouterr().out
    assert (
        main(
            [
                "run",
                "harvest_selection",
                "--warehouse",
                two_labels,
                "--set",
                "year=2020",
                "--save",
                f"{tmp_path}/saved",
            ]
        )
        == 0
    )
    assert sorted(
        row.objectid for row in spark.read.parquet(f"{tmp_path}/saved").collect()
    ) == [1, 2, 3]
