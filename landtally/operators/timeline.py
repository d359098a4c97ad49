"""Order events by time within each key, without sorting a hot key in a single task."""

from pyspark.sql import DataFrame

from landtally.functions.sql import Sql
from landtally.operators.frames import with_columns, named_columns
from landtally.operators.skew import salts_per_key


def build_timeline(
    df: DataFrame, keys: list[str], time_col: str, **aggregates: Sql
) -> DataFrame:
    """Return one row per key and distinct non-null ``time_col`` value, with ``aggregates`` computed per group.

    Adds ``position``, the 1-based row number within the key, and the key's ``previous_time`` and
    ``next_time``. Null is treated as a regular key. A hot key is partitioned by day, and the values
    are corrected across day boundaries using a summary with one row per day.
    """
    timestamped_df = df.where(f"{time_col} IS NOT NULL")
    num_salts = salts_per_key(timestamped_df, keys)
    day_bucket = (
        f"IF({num_salts} > 1, date({time_col}), NULL)" if num_salts else "date(NULL)"
    )
    events_df = with_columns(
        timestamped_df.groupBy(*keys, time_col).agg(*named_columns(**aggregates)),
        owner=f"struct({', '.join(keys)})",
        day=day_bucket,
    )

    intraday_window = f"OVER (PARTITION BY owner, day ORDER BY {time_col})"
    ordered_df = with_columns(
        events_df,
        position=f"bigint(row_number() {intraday_window})",
        previous_time=f"lag({time_col}) {intraday_window}",
        next_time=f"lead({time_col}) {intraday_window}",
    )
    if num_salts is None:
        return ordered_df.drop("owner", "day")

    cross_day_window = "OVER (PARTITION BY owner ORDER BY day)"
    day_boundaries_df = (
        events_df.where("day IS NOT NULL")
        .groupBy("owner", "day")
        .agg(
            *named_columns(
                moments="count(*)",
                earliest=f"min({time_col})",
                latest=f"max({time_col})",
            )
        )
        .selectExpr(
            "owner",
            "day",
            f"sum(moments) {cross_day_window} - moments AS moments_before",
            f"lag(latest) {cross_day_window} AS time_before",
            f"lead(earliest) {cross_day_window} AS time_after",
        )
    )
    return with_columns(
        ordered_df.join(day_boundaries_df, ["owner", "day"], "left"),
        position="position + coalesce(moments_before, 0)",
        previous_time="coalesce(previous_time, time_before)",
        next_time="coalesce(next_time, time_after)",
    ).drop("owner", "day", "moments_before", "time_before", "time_after")
