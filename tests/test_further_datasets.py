"""Tests for reports on custom datasets defined by a SQL statement."""

import json
from datetime import date

import pytest
from landtally.plans.further_datasets import report_statement
from landtally.sources.schemas import SourceError
from landtally.sources.warehouse import Warehouse
from tests.support.expected_reports import report

RECREATION_SITES_SQL = """SELECT * FROM Recreation_Poly
WHERE life_cycle_status_code = 'ACTIVE' AND project_established_date BETWEEN :year_start AND :year_end"""


def test_empty_result_is_logged_and_not_written(spark, awkward, tmp_path, caplog):
    result_df = report_statement(
        Warehouse(spark, awkward.folder),
        RECREATION_SITES_SQL,
        "sites",
        str(tmp_path),
        year=1999,
    )
    assert (
        result_df.isEmpty()
        and "sites has nothing to report" in caplog.text
        and not list(tmp_path.iterdir())
    )


@pytest.mark.parametrize(
    ("statement", "dataset", "message"),
    [
        (
            "SELECT objectid FROM road_lines",
            "roads",
            "lacks the column.s. map_label, shape",
        ),
        ("SELECT absent FROM road_lines", "roads", "statement failed.*absent"),
        ("SELECT * FROM nowhere", "roads", "statement failed.*nowhere"),
        (
            "SELECT *, int(map_label) FROM road_sections",
            "roads",
            "statement failed.*CAST_INVALID_INPUT",
        ),
        (
            "CREATE TABLE made (objectid bigint) USING parquet",
            "roads",
            "statement failed",
        ),
        ("SELECT *, 1 AS FN FROM road_sections", "roads", "column.s. fn twice"),
        (
            "SELECT objectid, map_label, 1 AS shape FROM road_sections",
            "roads",
            "well-known text",
        ),
        (
            "SELECT objectid, string(NULL) AS map_label, shape FROM road_lines",
            "roads",
            "null objectid or map_label",
        ),
        (RECREATION_SITES_SQL, "../sites", "cannot name"),
        (RECREATION_SITES_SQL, "recr_poly", "cannot name"),
    ],
)
def test_invalid_statement_or_dataset_name_fails_before_writing_output(
    spark, awkward, tmp_path, statement, dataset, message
):
    with pytest.raises(SourceError, match=message):
        report_statement(
            Warehouse(spark, awkward.folder), statement, dataset, str(tmp_path)
        )
    assert not list(tmp_path.iterdir())
