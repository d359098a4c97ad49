"""Tests for reports and maps built with a nation layer loaded from a custom path."""

from landtally.plans.yearly_reports import harvest_report, map_features_export
from landtally.reports.scope import ReportOptions
from landtally.sources.datasets import HARVEST
from tests.support.awkward import generate_edge_case_rows
from tests.support.compare import assert_same_rows
from tests.support.tables import Tables, write_warehouse


def build_tables_with_changed_boundaries(folder) -> Tables:
    """Write the edge-case tables, dropping half the nation areas and giving the rest one name with an " & " delimiter."""
    rows = generate_edge_case_rows()
    rows["nation_areas"] = [
        {**area, "fn_area_r": "Osk & Lum"} for area in rows["nation_areas"][::2]
    ]
    return Tables(write_warehouse(folder, rows))


def test_report_matches_map_export_for_same_layer_and_options(spark, awkward, tmp_path):
    layer_path = (
        f"{build_tables_with_changed_boundaries(tmp_path).folder}/nation_areas.parquet"
    )
    params = {
        "nation_layer": layer_path,
        "options": ReportOptions(nations_from_all_shapes=True),
    }
    report_rows = (
        harvest_report(spark, awkward.folder, **params)
        .select("map_label", "fn")
        .collect()
    )
    features_df = map_features_export(spark, awkward.folder, **params).where(
        f"dataset = '{HARVEST.name}'"
    )
    assert_same_rows(features_df.select("map_label", "fn").collect(), report_rows)
    assert any("Osk & Lum" in (row.fn or "") for row in report_rows)
