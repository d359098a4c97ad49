"""Spark session configuration and concurrent job execution."""

import os
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A single row can represent a lot of geometry, so even small shuffles benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128KB",
    # Static size estimates ignore tiling and unnesting, so only broadcast based on runtime statistics.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16MB",
    # Tag sets are small, so keep many groups in memory before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "100000",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _get_spark_submit_conf() -> dict[str, str]:
    """Return the ``spark-submit`` configuration, or an empty dict if it did not launch this process."""
    if "PYSPARK_GATEWAY_PORT" not in os.environ:
        return {}
    SparkContext._ensure_initialized()
    return dict(SparkConf().getAll())


def get_or_create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and settings passed to ``spark-submit`` override the defaults."""
    submit_conf = _get_spark_submit_conf()
    defaults = {
        key: value
        for key, value in DEFAULT_SPARK_CONF.items()
        if key not in submit_conf
    }
    builder = SparkSession.builder.appName("landtally").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently[Result](
    spark: SparkSession, steps: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently so their Spark jobs share the cluster instead of queueing.

    Waits for all steps to finish before raising the first failure, if any.
    """

    def run_in_session(step: Callable[[], Result]) -> Result:
        getattr(
            spark._jvm, "org.apache.spark.sql.classic.SparkSession"
        ).setActiveSession(spark._jsparkSession)
        return step()

    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_in_session), step)
            for step in steps
        ]
    return [future.result() for future in futures]
