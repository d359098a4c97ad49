"""Tests for CSV extracts, layer files, the warehouse reader and the shared working directory."""

from datetime import datetime
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from landtally.limits import MAX_DRIVER_FOOTERS
from landtally.plans.yearly_reports import harvest_report
from landtally.sources import listing
from landtally.sources.extracts import load_extract, write_extract
from landtally.sources.layers import load_layer
from landtally.sources.schemas import (
    NATION_AREAS,
    SPECIAL_USE_PERMIT,
    SourceError,
    table_named,
)
from landtally.sources.warehouse import Warehouse
from landtally.workspace import new_scratch_path, get_shared_folder
from tests.support.compare import assert_same_rows
from tests.support.expected_reports import in_year
from tests.support.tables import to_arrow_table, write_warehouse

HEADER = "forest_file_id,entry_timestamp,update_timestamp,update_userid"
ZONES = [
    (1, ' Łu "ʔa", ', "POLYGON ((0 0, 200 0, 200 100, 0 0))"),
    (2, None, "POLYGON EMPTY"),
    (3, "", None),
]


def test_extract_round_trip_preserves_edge_case_strings(spark, tmp_path):
    values = [
        "",
        None,
        " ",
        " a ",
        '"',
        '""',
        "\\",
        '\\"',
        "a,b",
        "a\nb",
        "a\rb",
        "a\r\nb",
        "\n",
        "\r",
        "#1",
        "NULL",
        "\\N",
        "é😀",
    ]
    rows = [(value, datetime(2025, 3, 9, 2, 30, 0, 1), None, value) for value in values]
    write_extract(
        spark.createDataFrame(rows, SPECIAL_USE_PERMIT.ddl), f"{tmp_path}/extract"
    )
    valid_df, malformed_df = load_extract(
        spark, f"{tmp_path}/extract", SPECIAL_USE_PERMIT, str(tmp_path)
    )
    assert_same_rows(valid_df.collect(), rows)
    assert malformed_df.isEmpty()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_load_extract_resolves_columns_by_name_and_quarantines_malformed_records(
    spark, tmp_path, line_end
):
    # The second and third records are intentionally malformed.
    lines = [
        "UPDATE_USERID,remark,update_timestamp,entry_timestamp,forest_file_id",
        "jlee,x,,2025-01-02 03:04:05,S1",
        "jlee,x,soon,,S2",
        "S3",
    ]
    (tmp_path / "extract.csv").write_bytes(line_end.join([*lines, ""]).encode())
    valid_df, malformed_df = load_extract(
        spark, f"{tmp_path}/extract.csv", SPECIAL_USE_PERMIT, str(tmp_path)
    )
    assert valid_df.collect() == [("S1", datetime(2025, 1, 2, 3, 4, 5), None, "jlee")]
    assert sorted(row.raw_record.strip() for row in malformed_df.collect()) == sorted(
        lines[2:]
    )


def test_load_extract_rejects_missing_schema_column(spark, tmp_path):
    (tmp_path / "extract.csv").write_text(
        HEADER.removesuffix(",update_userid") + "\nS1,,\n"
    )
    with pytest.raises(SourceError, match="lacks the column.*update_userid"):
        load_extract(
            spark, f"{tmp_path}/extract.csv", SPECIAL_USE_PERMIT, str(tmp_path)
        )


def test_load_layer_rejects_unknown_format_wrong_crs_and_malformed_records(
    spark, tmp_path
):
    with pytest.raises(SourceError, match="must end in .parquet or .csv"):
        load_layer(spark, f"{tmp_path}/nations.csv.bak", NATION_AREAS)
    spark.createDataFrame(ZONES, NATION_AREAS.ddl).selectExpr(
        "*", "4326 AS srid"
    ).write.parquet(f"{tmp_path}/degrees.parquet")
    with pytest.raises(SourceError, match="EPSG:4326"):
        load_layer(spark, f"{tmp_path}/degrees.parquet", NATION_AREAS)
    (tmp_path / "nations.csv").write_text("objectid,fn_area_r,shape\nfirst,Osk,\n")
    with pytest.raises(SourceError, match="do not fit"):
        load_layer(spark, f"{tmp_path}/nations.csv", NATION_AREAS)


@pytest.mark.parametrize("without_tasks", ["0", "16"])
def test_schema_validation_reports_every_file_missing_a_column_or_footer(
    spark, tmp_path, configure, monkeypatch, without_tasks
):
    configure({MAX_DRIVER_FOOTERS.key: without_tasks})
    table_dir = tmp_path / "ä b" / "special_use_permit.parquet"
    table_dir.mkdir(parents=True)
    permits = to_arrow_table("special_use_permit", [{"forest_file_id": "S1"}])
    for part in range(5):
        pq.write_table(
            permits.rename_columns(HEADER.upper().split(",")),
            table_dir / f"part {part}.parquet",
        )
    driver_reads = []
    original_read = listing.stored_columns
    monkeypatch.setattr(
        listing,
        "stored_columns",
        lambda *args: driver_reads.append(args) or original_read(*args),
    )
    assert (
        Warehouse(spark, str(table_dir.parent)).table(SPECIAL_USE_PERMIT).count() == 5
    )
    assert len(driver_reads) == (0 if without_tasks == "0" else 5)

    pq.write_table(permits.drop("update_userid"), table_dir / "part-8.parquet")
    (table_dir / "part-9.parquet").write_text("corrupted on purpose for the test")
    with pytest.raises(
        SourceError,
        match="8.parquet lacks the column.s. update_userid\n.*9.parquet has no readable",
    ):
        Warehouse(spark, str(table_dir.parent)).table(SPECIAL_USE_PERMIT)


def test_job_fails_on_missing_column_or_table(spark, tmp_path):
    warehouse_dir = write_warehouse(tmp_path, {})
    pq.write_table(
        to_arrow_table("harvest_auth", []).drop("life_cycle_status_code"),
        tmp_path / "harvest_auth.parquet",
    )
    with pytest.raises(
        SourceError, match="harvest_auth.*lacks the column.*life_cycle_status_code"
    ):
        harvest_report(spark, warehouse_dir)
    with pytest.raises(SourceError, match="cannot read"):
        harvest_report(spark, f"{warehouse_dir}/elsewhere")


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "work").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/work-"
    )


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
