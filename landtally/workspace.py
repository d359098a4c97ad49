"""Helpers for truncating lineage and storing intermediate tables in a shared checkpoint directory.

Everything is written under the directory configured in ``spark.checkpoint.dir``, so intermediate
results survive executor loss.
"""

import tempfile
import threading
import uuid
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from landtally.limits import BROADCAST_BYTES, ConfigLimit
from landtally.session import run_concurrently

_SHARED_FOLDER_LOCK = threading.Lock()

_HASH_ROW_OVERHEAD_BYTES = 48
_BROADCAST_HEAP_FRACTION = 1 / 16


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    with _SHARED_FOLDER_LOCK:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if sc.master != "local" and not sc.master.startswith("local["):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="landtally-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` in the shared checkpoint directory and return it with its lineage truncated."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_as_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Checkpoint ``rows`` as Parquet, which stores coordinates far more compactly than Spark's row format."""
    path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_all(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(checkpoint, df) for df in dfs]
    )


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and evaluate SQL ``aggregates`` over them in the same pass."""
    observation = Observation()
    metric_cols = [F.expr(expr).alias(name) for name, expr in aggregates.items()]
    checkpointed_df = checkpoint(rows.observe(observation, *metric_cols))
    return checkpointed_df, observation.get


def get_max_broadcast_bytes(
    spark: SparkSession, limit: ConfigLimit = BROADCAST_BYTES
) -> int:
    """Return the maximum broadcast size in bytes. Broadcasts are built on the driver, so its heap also caps this."""
    driver_heap_bytes = (
        getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()
    )
    return min(limit.of(spark), int(driver_heap_bytes * _BROADCAST_HEAP_FRACTION))


def prepare_lookup_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a lookup table and return it with its row count.

    The result carries a broadcast hint if it is small enough, and a sort-merge join hint otherwise.
    """
    size_expr = f"coalesce(sum({_HASH_ROW_OVERHEAD_BYTES} + octet_length(to_json(struct(*)))), 0)"
    lookup_df, metrics = checkpoint_with_metrics(rows, size=size_expr, count="count(*)")
    is_small = metrics["size"] <= get_max_broadcast_bytes(rows.sparkSession)
    return broadcast(lookup_df) if is_small else lookup_df.hint("merge"), metrics[
        "count"
    ]


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint a lookup table and mark it for broadcast if its measured size is within the limit."""
    return prepare_lookup_with_count(rows)[0]
