"""Partition the warehouse by reporting year and label so that yearly runs read and shuffle less data."""

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from landtally.operators.frames import with_columns, named_columns, union_all
from landtally.plans.selection import harvest_selection, select_road_rows
from landtally.reports.scope import DEFAULT_YEAR
from landtally.sources.schemas import (
    BOUNDARY_LAYERS,
    HARVEST_AUTH,
    ROAD_LINES,
    ROAD_SECTIONS,
    TENURE_TABLES,
    TRACED_OUTLINES,
    Table,
)
from landtally.sources.warehouse import Warehouse
from landtally.sources.year_store import YearStore
from landtally.workspace import checkpoint, new_scratch_path


def build_year_store(source: Warehouse, output: str) -> Warehouse:
    """Validate every file in ``source`` and replace the contents of the ``YearStore`` at ``output`` with its rows.

    Boundary layers and traced outlines are copied if present, so ``output`` can be used in place of the source.
    Years that are already stored and unchanged are not rewritten. If a source file changes during the write, a
    ``SourceError`` is raised and the store is left unchanged.
    """
    tables = [
        *TENURE_TABLES,
        *source.present_tables([*BOUNDARY_LAYERS, TRACED_OUTLINES]),
    ]
    source.verify(tables)
    check_unchanged = partial(
        source.require_unchanged,
        source.file_states(),
        "while the year store was being written",
    )
    YearStore(source.spark, output).write(
        tables, source.table, source.size, check_unchanged
    )
    return Warehouse(source.spark, output)


def refresh_year_store(source: Warehouse, output: str) -> DataFrame:
    """Refresh the store at ``output`` from ``source`` and report which reporting years changed.

    Returns one row per ``source_table`` and ``report_year`` (null for undated rows) that has rows before or after the
    refresh, with the previous count (``earlier_rows``) and the count read back (``stored_rows``). ``change`` is 'added',
    'dropped', 'same' or, if any value in any row differs, 'changed'. A change in a closed year may require a reissue.
    """
    year_store = YearStore(source.spark, output)
    previous_version = year_store.latest()
    store = build_year_store(source, output)
    signed_versions = (
        [(-1, previous_version), (1, year_store.latest())]
        if previous_version
        else [(1, year_store.latest())]
    )
    partition_stats = [
        (
            table.name,
            partition.year,
            partition.rows * (sign < 0),
            Decimal(sign * partition.checksum),
        )
        for sign, version in signed_versions
        for table in TENURE_TABLES
        for partition in version.parts(table)
    ]
    schema = "source_table string, report_year int, earlier_rows bigint, checksum decimal(38)"

    def read_stored_rows(table: Table) -> DataFrame:
        rows = store.by_label(table, lambda subset: subset.rows(table))
        return rows.selectExpr(
            f"'{table.name}' AS source_table", "report_year", "true AS is_stored"
        )

    aggs = named_columns(
        earlier_rows="coalesce(sum(earlier_rows), 0)",
        stored_rows="count(is_stored)",
        gap="sum(checksum)",
    )
    change_expr = """CASE WHEN earlier_rows = 0 THEN 'added' WHEN stored_rows = 0 THEN 'dropped'
        WHEN earlier_rows = stored_rows AND gap = 0 THEN 'same' ELSE 'changed' END"""
    combined = union_all(
        [
            source.spark.createDataFrame(partition_stats, schema),
            *map(read_stored_rows, TENURE_TABLES),
        ]
    )
    return with_columns(
        combined.groupBy("source_table", "report_year").agg(*aggs), change=change_expr
    ).drop("gap")


def _select_report_rows(store: Warehouse, year: int) -> DataFrame:
    """Return the distinct ``source_table`` and ``objectid`` of the rows in the year's harvest or road selection."""
    blocks = harvest_selection(store.spark, store.folder, year=year)
    harvest_keys = blocks.selectExpr(
        f"'{HARVEST_AUTH.name}' AS source_table", "objectid"
    ).distinct()
    return harvest_keys.unionByName(select_road_rows(store, year))


def warehouse_year_store(
    spark: SparkSession,
    folder: str,
    *,
    year: int = DEFAULT_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Store the tenure tables by reporting year and label, and count the rows, labels and selected rows per partition.

    ``period`` is 'undated', 'gap' for the rest of 31 August, or 'year'. ``selected_rows`` counts the rows in the
    harvest or road selection for ``year``, computed from the store; it is null for the other tables.
    """
    store = build_year_store(
        Warehouse(spark, folder), output or new_scratch_path(spark, "year-store")
    )
    selected_keys = checkpoint(
        with_columns(_select_report_rows(store, year), selected="1L")
    )

    def flag_selected_rows(table: Table) -> DataFrame:
        rows = with_columns(
            store.by_label(table, lambda subset: subset.rows(table)),
            source_table=f"'{table.name}'",
        )
        output_cols = ["source_table", "period", "report_year", "map_label"]
        if table not in (HARVEST_AUTH, ROAD_LINES, ROAD_SECTIONS):
            return rows.select(*output_cols)
        joined = rows.join(selected_keys, ["source_table", "objectid"], "left")
        return joined.selectExpr(*output_cols, "coalesce(selected, 0) AS selected")

    aggs = named_columns(
        stored_rows="count(*)",
        labels="count(DISTINCT map_label)",
        selected_rows="sum(selected)",
    )
    return (
        union_all(map(flag_selected_rows, TENURE_TABLES))
        .groupBy("source_table", "period", "report_year")
        .agg(*aggs)
    )
