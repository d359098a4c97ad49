"""Tests that compare batch jobs with their equivalent SQL statements run in DuckDB."""

from importlib.resources import files

import pytest

from landtally.catalogue import discover_batch_jobs
from landtally.plans import sql
from tests.support.compare import assert_same_rows
from tests.support.tables import run_in_duckdb

STATEMENT_NAMES = sorted(
    entry.name.removesuffix(".sql")
    for entry in files(sql).iterdir()
    if entry.name.endswith(".sql")
)


@pytest.mark.parametrize("name", STATEMENT_NAMES)
def test_job_output_matches_duckdb(spark, sample_folder, awkward, name):
    for warehouse_dir in (sample_folder, awkward.folder):
        result_df = discover_batch_jobs()[name](spark, warehouse_dir)
        expected_columns, expected_rows = run_in_duckdb(
            sql.statement(name), warehouse_dir
        )
        assert result_df.columns == expected_columns
        assert_same_rows(result_df.collect(), expected_rows)
