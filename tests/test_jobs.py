"""Tests that compare batch jobs with their pure-Python reference implementations."""

import pytest

from landtally.catalogue import discover_batch_jobs
from tests.support.counterparts import assert_job_output
from tests.support.tables import Tables, write_warehouse

JOBS = discover_batch_jobs()

# These jobs need the sample data: the edge-case rows are grid-aligned, so they produce no boundary slivers,
# and they include almost no closed roads.
SAMPLE_TESTED_JOBS = ("traced_outline_cleanup", "statement_report")

JOBS_WITH_LARGE_TABLE_PATHS = (
    "activity_hotspots",
    "amendment_history",
    "dissolved_harvest_footprint",
    "harvest_openings",
    "harvest_report",
    "harvest_selection",
    "nearest_road_to_block",
    "road_report",
    "road_report_distinct",
    "road_revision_history",
    "statement_report",
    "tenure_conflicts",
    "trail_road_crossings",
    "warehouse_year_store",
)

JOBS_WITH_COUNT_DEPENDENT_STEPS = (
    "amendment_likelihood",
    "approx_busiest_files",
    "boundary_coverage_audit",
    "boundary_sliver_cleanup",
    "distance_to_public_road",
    "field_work_areas",
    "nearest_road_to_block",
    "report_summary_rollup",
    "road_buffer_footprint",
    "source_quality_audit",
    "tenure_conflicts",
    "tenures_in_force_monthly",
    "warehouse_year_store",
)


@pytest.mark.parametrize("name", JOBS_WITH_LARGE_TABLE_PATHS)
def test_salted_and_shuffled_code_paths_match_reference(
    spark, awkward, as_if_huge, name
):
    assert_job_output(name, JOBS[name](spark, awkward.folder).collect(), awkward)


@pytest.mark.parametrize("name", JOBS_WITH_COUNT_DEPENDENT_STEPS)
def test_job_handles_empty_tables(spark, tmp_path, name):
    empty_tables = Tables(write_warehouse(tmp_path, {}))
    assert_job_output(
        name, JOBS[name](spark, empty_tables.folder).collect(), empty_tables
    )


@pytest.fixture(scope="module")
def sample(sample_folder) -> Tables:
    return Tables(sample_folder)


@pytest.mark.parametrize(
    "name", ["district_from_location", "amendment_likelihood", "field_work_areas"]
)
def test_model_meets_quality_threshold_and_is_independent_of_partitioning(
    spark, sample, configure, name
):
    rows = JOBS[name](spark, sample.folder).collect()
    assert_job_output(name, rows, sample)
    configure(
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert sorted(JOBS[name](spark, sample.folder).collect()) == sorted(rows)
