"""Reduce each key to one row. Only aggregates are used, so partial aggregation shrinks hot keys before the shuffle."""

from pyspark.sql import DataFrame

from landtally.functions.sql import Sql, named_struct
from landtally.operators.frames import columns_except, named_columns


def _pick_row_per_key(
    df: DataFrame, keys: list[str], agg_func: str, order_by: tuple[Sql, ...]
) -> DataFrame:
    agg_expr = f"{agg_func}(struct({', '.join(columns_except(df, *keys))}), struct({', '.join(order_by)}))"
    return (
        df.groupBy(*keys)
        .agg(*named_columns(chosen=agg_expr))
        .selectExpr(*keys, "chosen.*")
    )


def first_per_key(df: DataFrame, keys: list[str], *order_by: Sql) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``. Nulls sort lowest, and null keys form their own group."""
    return _pick_row_per_key(df, keys, "min_by", order_by)


def last_per_key(df: DataFrame, keys: list[str], *order_by: Sql) -> DataFrame:
    """Return the last row per key, ordered by ``order_by``. Nulls sort lowest, and null keys form their own group."""
    return _pick_row_per_key(df, keys, "max_by", order_by)


def value_counts_per_key(
    df: DataFrame, keys: list[str], column: str, times: Sql = "1"
) -> DataFrame:
    """Return the value counts of ``column`` per key as ``bag``, an array of ``struct<name, times>``.

    Duplicates are counted rather than collected, so the array has one entry per distinct value.
    """
    counts = df.groupBy(*keys, column).agg(*named_columns(times=f"sum({times})"))
    return counts.groupBy(*keys).agg(
        *named_columns(bag=f"collect_list({named_struct(name=column, times='times')})")
    )
