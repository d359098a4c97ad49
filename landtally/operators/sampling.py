"""Exact, deterministic stratified sampling."""

from fractions import Fraction

from pyspark.sql import DataFrame

from landtally.operators.frames import with_columns, named_columns

_HASH_BUCKET_BITS = 12


def stratified_sample(
    df: DataFrame, strata: list[str], key: str, rate: float, seed: int
) -> DataFrame:
    """Sample a fraction ``rate`` of each stratum, rounded up, and add its ``stratum_rows`` and ``sampled_rows`` counts.

    Selects the rows with the lowest seeded hashes of their unique ``key``. The hash range is split into
    buckets, whose row counts determine how many rows to take from each, so no task sorts a whole
    stratum. The ``strata`` columns must not be null, and ``df`` is scanned twice.
    """
    key_hash = f"xxhash64(xxhash64({seed}L), {key})"
    hashed_df = with_columns(
        df, ticket=key_hash, lot=f"shiftright({key_hash}, {64 - _HASH_BUCKET_BITS})"
    )
    partition_clause = f"PARTITION BY {', '.join(strata)}"
    fraction = Fraction(str(rate))
    bucket_counts = with_columns(
        hashed_df.groupBy(*strata, "lot").agg(*named_columns(lot_rows="count(*)")),
        stratum_rows=f"sum(lot_rows) OVER ({partition_clause})",
        rows_before=f"sum(lot_rows) OVER ({partition_clause} ORDER BY lot) - lot_rows",
    )
    quotas = with_columns(
        bucket_counts,
        sampled_rows=f"(stratum_rows * {fraction.numerator} + {fraction.denominator - 1}) DIV {fraction.denominator}",
    )
    ranked_df = with_columns(
        hashed_df.join(quotas.where("rows_before < sampled_rows"), [*strata, "lot"]),
        rank=f"rows_before + row_number() OVER ({partition_clause}, lot ORDER BY ticket, {key})",
    )
    return ranked_df.where("rank <= sampled_rows").select(
        *df.columns, "stratum_rows", "sampled_rows"
    )
