"""Diff the source tables between two warehouse states to explain why two runs' reports differ.

The warehouse has no change log, so both states are unioned and grouped by row key. Each compared value is reduced to a
64-bit hash to avoid shuffling shapes. Aggregating by row before aggregating by label spreads a hot label over all tasks.
"""

from functools import partial

from pyspark.sql import DataFrame

from landtally.functions.sql import Sql
from landtally.operators.frames import (
    with_columns,
    named_columns,
    create_empty_df,
    union_all,
)
from landtally.session import run_concurrently
from landtally.sources.datasets import DATASETS
from landtally.sources.schemas import TABLES, ZONE_NAME_COLUMNS, Table
from landtally.sources.tenures import JOINED_TABLES, label_expr
from landtally.sources.warehouse import Warehouse

_CHANGES_SCHEMA = (
    "source_table string, map_label string, added_rows bigint, removed_rows bigint, altered_rows bigint,"
    " altered_columns string"
)


def _diff_table(earlier: Warehouse, later: Warehouse, table: Table) -> DataFrame:
    key_columns = ["objectid"] if "objectid" in table.columns else list(table.columns)
    label = ZONE_NAME_COLUMNS.get(table.name) or label_expr(table)
    value_columns = sorted(table.columns.keys() - {*key_columns, label})
    value_hashes = named_columns(
        **{column: f"xxhash64({column}, {column} IS NULL)" for column in value_columns}
    )
    unioned_df = union_all(
        warehouse.table(table).select(
            *key_columns, *named_columns(map_label=label, sign=sign), *value_hashes
        )
        for warehouse, sign in ((earlier, "-1"), (later, "1"))
    )
    change_flags = named_columns(
        **{
            column: f"sum(sign) = 0 AND bit_xor({column}) != 0"
            for column in value_columns
        }
    )
    is_altered = " OR ".join(["false", *value_columns])
    altered_columns = "".join(
        f", IF(bool_or({column}), '{column}', NULL)" for column in value_columns
    )
    aggregates = named_columns(
        added_rows="sum(greatest(balance, 0))",
        removed_rows="sum(greatest(-balance, 0))",
        altered_rows=f"count_if({is_altered})",
        altered_columns=f"nullif(concat_ws(', '{altered_columns}), '')",
    )
    row_diff_df = unioned_df.groupBy("map_label", *key_columns).agg(
        *named_columns(balance="sum(sign)"), *change_flags
    )
    label_diff_df = (
        row_diff_df.where(f"balance != 0 OR {is_altered}")
        .groupBy("map_label")
        .agg(*aggregates)
    )
    return with_columns(label_diff_df, source_table=f"'{table.name}'")


def diff_sources(earlier: Warehouse, later: Warehouse) -> DataFrame:
    """Return each ``source_table`` and ``map_label`` whose rows differ between two warehouses, snapshots or year stores.

    A row with the same ``objectid`` and label but other changed values counts in ``altered_rows``, and
    ``altered_columns`` lists the changed columns in ascending order. All other changes count in ``added_rows`` or
    ``removed_rows``. A row that moved to another label counts in both, as does an edited row in a table without ids,
    where each duplicate counts separately. Comparisons are null-safe. In a boundary layer, the label is the zone name.

    Tables with the same path on both sides, such as unchanged tables shared between snapshots, are skipped.
    """
    tables_to_diff = [
        table for table in TABLES if earlier.path(table) != later.path(table)
    ]
    diff_dfs = run_concurrently(
        later.spark,
        [partial(_diff_table, earlier, later, table) for table in tables_to_diff],
    )
    return union_all([create_empty_df(later.spark, _CHANGES_SCHEMA), *diff_dfs])


def _dataset_for_table_sql(source_table: Sql) -> Sql:
    dataset_by_table = {dataset.table.name: dataset.name for dataset in DATASETS}
    for table_group in JOINED_TABLES:
        (dataset_name,) = (
            dataset_by_table[table.name]
            for table in table_group
            if table.name in dataset_by_table
        )
        dataset_by_table |= {table.name: dataset_name for table in table_group}
    when_clauses = " ".join(
        f"WHEN '{table}' THEN '{dataset}'"
        for table, dataset in dataset_by_table.items()
    )
    return f"CASE {source_table} {when_clauses} END"


def with_change_causes(labels_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Add a ``cause`` column that summarises the source row changes for each ``dataset`` and ``map_label``.

    For example: 'harvest_amend: 2 added; harvest_auth: 1 altered (issue_date)'. The cause is null if none of the label's
    source rows changed; its report row can then differ only because of the boundary layers or the run parameters.
    """
    count_exprs = (
        "nullif(added_rows, 0) || ' added', nullif(removed_rows, 0) || ' removed',"
        " nullif(altered_rows, 0) || ' altered (' || altered_columns || ')'"
    )
    cause = f"array_join(sort_array(collect_list(source_table || ': ' || concat_ws(', ', {count_exprs}))), '; ')"
    dataset_changes_df = with_columns(
        changes_df, dataset=_dataset_for_table_sql("source_table")
    ).where("dataset IS NOT NULL")
    return labels_df.join(
        dataset_changes_df.groupBy("dataset", "map_label").agg(
            *named_columns(cause=cause)
        ),
        ["dataset", "map_label"],
        "left",
    )
