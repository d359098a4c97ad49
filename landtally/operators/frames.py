"""Helper functions for composing DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from landtally.functions.sql import Sql, let, named_struct


def named_columns(**expressions: Sql) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``select`` and ``agg``."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in expressions.items()]


def with_columns(rows: DataFrame, **expressions: Sql) -> DataFrame:
    """Add or replace columns."""
    columns = {name: f"`{name}`" for name in rows.columns}
    columns.update({name: f"{expr} AS `{name}`" for name, expr in expressions.items()})
    return rows.selectExpr(*columns.values())


def with_columns_evaluated_once(rows: DataFrame, **expressions: Sql) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Catalyst copies a projected expression into every filter that it pushes below the projection.
    It cannot do so with the output of a generator, so the values are passed through one. Struct
    columns are passed to it whole, because Catalyst can lose track of a generator's other columns
    when it prunes a struct down to the fields that are used.
    """
    struct_expr = named_struct(**expressions)
    for field in rows.schema:
        if isinstance(field.dataType, StructType) and f"{field.name}." in struct_expr:
            struct_expr = let(field.name, field.name, struct_expr)
    return rows.selectExpr("*", f"inline(array({struct_expr}))")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Sql]]
) -> DataFrame:
    """Create a small DataFrame from SQL literals, e.g. the groups that a summary must include even when empty."""
    return spark.sql(
        f"SELECT inline(array({', '.join(named_struct(**row) for row in rows)}))"
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that can be read without launching a task."""
    fields = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    return spark.sql("SELECT 0 WHERE false").select(
        *(lit(None).cast(f.dataType).alias(f.name) for f in fields)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def columns_except(rows: DataFrame, *excluded: str) -> list[str]:
    return [column for column in rows.columns if column not in excluded]
