"""Salted equi-joins that stay parallel when the join keys are skewed.

Adaptive query execution splits a skewed partition only when both sides of the join come directly from
a shuffle and the partition is large in bytes. That excludes joins with a freshly computed aggregate,
and small keys with a high fan-out, so these joins salt hot keys explicitly. Detecting hot keys
requires a second scan of the input: checkpoint an input that is expensive to compute, and pass
``may_be_hot=False`` if an earlier check of the same rows found none.
"""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from landtally.functions.sql import Sql
from landtally.limits import HOT_KEY_ROWS
from landtally.operators.frames import with_columns, named_columns
from landtally.session import run_concurrently

# Salt at most this many keys, or one per task if that is more. Any other key has less than one task's share of the rows.
_MAX_HOT_KEYS = 256
_SAMPLE_HITS_PER_HOT_KEY = 200
_SAMPLE_NOISE_HITS = 3


def get_target_parallelism(rows: DataFrame) -> int:
    """Return the number of tasks needed to fully utilise the cluster."""
    spark = rows.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def salts_per_key(rows: DataFrame, keys: list[str]) -> Sql | None:
    """Return SQL for the number of salt values that each row's key needs, or None if no key is hot.

    A key is hot if its row count exceeds ``HOT_KEY_ROWS`` or one task's share of all rows. Counts are
    estimated from a sample. They only affect how rows are distributed; every row is still processed.
    """
    limit = HOT_KEY_ROWS.of(rows.sparkSession)
    num_tasks = get_target_parallelism(rows)
    sample_fraction = min(1.0, _SAMPLE_HITS_PER_HOT_KEY / limit)
    key_hash = f"xxhash64({', '.join(keys)})"
    sample_counts_df = (
        rows.selectExpr(f"{key_hash} AS key_hash")
        .sample(sample_fraction, seed=0)
        .rollup("key_hash")
        .count()
    )
    counts = dict(
        sample_counts_df.orderBy(desc("count"), "key_hash").take(
            1 + max(_MAX_HOT_KEYS, num_tasks)
        )
    )
    samples_per_salt = min(limit * sample_fraction, counts.pop(None, 0) / num_tasks)
    hot_keys = {
        key: count
        for key, count in counts.items()
        if count > max(samples_per_salt, _SAMPLE_NOISE_HITS)
    }
    if not hot_keys:
        return None
    salts = ", ".join(
        f"{key}L, {min(math.ceil(count / samples_per_salt), count, 4 * num_tasks)}"
        for key, count in hot_keys.items()
    )
    return f"IF({key_hash} IN ({', '.join(f'{key}L' for key in hot_keys)}), map({salts})[{key_hash}], 1)"


def is_marked_for_broadcast(rows: DataFrame) -> bool:
    return (
        rows._jdf.queryExecution().analyzed().simpleString(1)
        == "ResolvedHint (strategy=broadcast)"
    )


def salt_sides(
    split: DataFrame, copied: DataFrame, salts: Sql, salt: str
) -> tuple[DataFrame, DataFrame]:
    """Assign each row of ``split`` one of ``salts`` values in column ``salt``, and replicate ``copied`` for each value.

    The salt is a deterministic hash of the row, so a retried task sends it to the same partition. Identical
    rows get the same salt, so the input should still include its unique ID column.
    """
    return (
        with_columns(split, **{salt: f"IF({salts} > 1, pmod(hash(*), {salts}), 0)"}),
        with_columns(copied, **{salt: f"explode(sequence(0, {salts} - 1))"}),
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    may_be_hot: bool = True,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup`` table with few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. A broadcast lookup avoids the shuffle, so hot key
    detection is skipped.
    """
    salts = (
        salts_per_key(rows, keys)
        if may_be_hot and not is_marked_for_broadcast(lookup)
        else None
    )
    if salts is None:
        return rows.join(lookup, keys, how)
    rows, lookup = salt_sides(rows, lookup, salts, "key_salt")
    return rows.join(lookup, [*keys, "key_salt"], how).drop("key_salt")


def pair_join(
    left: DataFrame, right: DataFrame, keys: list[str], may_be_hot: bool = True
) -> DataFrame:
    """Inner join two DataFrames, salting hot keys on either or both sides."""
    if not may_be_hot:
        return left.join(right, keys)
    left_salts, right_salts = run_concurrently(
        left.sparkSession,
        [partial(salts_per_key, side, keys) for side in (left, right)],
    )
    salt_cols = []
    if left_salts:
        left, right = salt_sides(left, right, left_salts, "left_salt")
        salt_cols.append("left_salt")
    if right_salts:
        right, left = salt_sides(right, left, right_salts, "right_salt")
        salt_cols.append("right_salt")
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)


def pair_join_where_either(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_condition: Sql,
    right_condition: Sql,
    may_be_hot: bool = True,
) -> DataFrame:
    """Return the ``pair_join`` pairs whose left row satisfies ``left_condition`` or right row ``right_condition``.

    The conditions are encoded in the join key, so other pairs are never generated.
    """
    left = with_columns(left, left_passes=f"({left_condition}) IS TRUE")
    right = with_columns(
        right,
        left_passes=f"explode(IF({right_condition}, array(true, false), array(true)))",
    )
    return pair_join(left, right, [*keys, "left_passes"], may_be_hot).drop(
        "left_passes"
    )


def with_group_totals(rows: DataFrame, keys: list[str], **aggregates: Sql) -> DataFrame:
    """Add per-group aggregates to each row, like a window function but without sending a whole group to one task."""
    return lookup_join(
        rows, rows.groupBy(*keys).agg(*named_columns(**aggregates)), keys
    )
