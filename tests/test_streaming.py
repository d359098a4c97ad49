"""Tests that each streaming job matches its batch equivalent, even when a crash replays a micro-batch."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from landtally.cli import main
from landtally.sinks.tables import VersionedTable
from landtally.sources.warehouse import Warehouse
from landtally.streaming.amendments import FirstAmendments, MonthlyAmendmentCounts
from landtally.streaming.job import StreamJob, first_sightings, read_table_stream
from landtally.streaming.roads import EditSessions, RoadAlerts
from landtally.streaming.sites import RecreationReport, SpecialUseMatches
from tests.support.counterparts import assert_job_output
from tests.support.expected_reports import is_staff_edit, in_year


def write_landing_files(
    source_tables, landing_dir, job_type: type[StreamJob], *parts: int
) -> None:
    """Split each of the job's input tables into three parts and write the given parts to the landing directory."""
    for table in job_type.feeds:
        rows = pq.read_table(f"{source_tables.folder}/{table.name}.parquet")
        (landing_dir / table.name).mkdir(parents=True, exist_ok=True)
        for part in parts:
            pq.write_table(
                rows.take(list(range(part, len(rows), 3))),
                landing_dir / table.name / f"{part}.parquet",
            )


def run_with_simulated_crash(
    spark, source_tables, base_dir, job_type: type[StreamJob]
) -> StreamJob:
    def run_job() -> StreamJob:
        job = job_type(Warehouse(spark, source_tables.folder), f"{base_dir}/output")
        job.start(
            *(
                read_table_stream(spark, f"{base_dir}/landing/{table.name}", table, 1)
                for table in job.feeds
            )
        ).awaitTermination()
        return job

    write_landing_files(source_tables, base_dir / "landing", job_type, 0, 1)
    run_job()
    # Delete the second micro-batch's commit log entry to simulate a crash just after its output was written.
    for commit_file in (base_dir / "output/_progress/commits").glob("*1*"):
        commit_file.unlink()
    write_landing_files(source_tables, base_dir / "landing", job_type, 2)
    return run_job()


@pytest.mark.parametrize(
    ("job_type", "counterpart"),
    [
        (FirstAmendments, "stream_first_amendment"),
        (MonthlyAmendmentCounts, "stream_amendment_monthly_counts"),
        (EditSessions, "stream_edit_sessions"),
        (SpecialUseMatches, "stream_special_use_match"),
        (RecreationReport, "recreation_area_report"),
    ],
)
def test_stream_output_is_exactly_once_after_crash(
    spark, awkward, tmp_path, job_type, counterpart
):
    assert_job_output(
        counterpart,
        run_with_simulated_crash(spark, awkward, tmp_path, job_type).read().collect(),
        awkward,
    )


def test_hot_key_is_deduplicated_before_shuffle(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    for part in range(2):
        file_ids = ["A1"] * 50_000 + [None, None, f"B{part}"]
        pq.write_table(
            pa.table({"file": file_ids}), tmp_path / "landing" / f"{part}.parquet"
        )
    stream_df = (
        spark.readStream.schema("file string")
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/landing")
    )
    writer = first_sightings(stream_df).writeStream.trigger(availableNow=True)
    query = writer.start(f"{tmp_path}/seen", checkpointLocation=f"{tmp_path}/progress")
    query.awaitTermination()
    output_rows = spark.read.parquet(f"{tmp_path}/seen").sort("file").collect()
    assert [row.file for row in output_rows] == [None, "A1", "B0", "B1"]
    state_operators = [progress.stateOperators[0] for progress in query.recentProgress]
    assert (
        0
        < sum(
            operator.customMetrics["numDroppedDuplicateRows"]
            for operator in state_operators
        )
        < 20
    )


def test_alerts_are_emitted_once_and_unparseable_geometries_are_quarantined(
    spark, awkward, tmp_path
):
    job = run_with_simulated_crash(spark, awkward, tmp_path, RoadAlerts)
    assert_job_output("stream_road_alerts", job.read().collect(), awkward)
    changed_roads = [
        row
        for row in awkward["road_lines"]
        if is_staff_edit(row)
        and not row.retirement_date
        and in_year(row.change_timestamp4, 2025)
    ]
    assert sorted(row.objectid for row in job.rejects.read().collect()) == [
        row.objectid for row in changed_roads if not row.geom
    ]


def test_alerts_table_is_compacted_over_many_micro_batches(spark, awkward, tmp_path):
    road_lines = pq.read_table(f"{awkward.folder}/road_lines.parquet")
    (tmp_path / "landing").mkdir()
    for part in range(50):
        pq.write_table(
            road_lines.take(list(range(part, len(road_lines), 50))),
            tmp_path / "landing" / f"{part}.parquet",
        )
    job = RoadAlerts(Warehouse(spark, awkward.folder), f"{tmp_path}/output")
    job.start(
        read_table_stream(spark, f"{tmp_path}/landing", job.feeds[0], 1)
    ).awaitTermination()
    assert_job_output("stream_road_alerts", job.read().collect(), awkward)
    alerts_table = VersionedTable(spark, f"{tmp_path}/output/alerts")
    assert len(alerts_table.folders()) <= 10 < alerts_table.latest_version() < 50


def test_cli_runs_streaming_job(spark, awkward, tmp_path):
    write_landing_files(awkward, tmp_path, FirstAmendments, 0, 1, 2)
    path_args = [
        "--warehouse",
        awkward.folder,
        "--landing",
        str(tmp_path),
        "--output",
        f"{tmp_path}/output",
    ]
    assert main(["stream", "first_amendments", *path_args]) == 0
    result_df = FirstAmendments(
        Warehouse(spark, awkward.folder), f"{tmp_path}/output"
    ).read()
    assert_job_output("stream_first_amendment", result_df.collect(), awkward)
