"""Size thresholds at which operators switch strategy. They affect speed and memory, never results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    """An integer limit that can be overridden in the Spark configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size in bytes of a broadcast table; larger tables use a shuffle join.
BROADCAST_BYTES = ConfigLimit("spark.landtally.broadcastBytes", 128 * 1024 * 1024)

# Size in bytes of the Bloom filter that is broadcast in place of a larger lookup table.
KEY_FILTER_BYTES = ConfigLimit("spark.landtally.keyFilterBytes", 512 * 1024 * 1024)

# Bytes of source files per bucket of the year store.
BUCKET_BYTES = ConfigLimit("spark.landtally.bucketBytes", 512 * 1024 * 1024)

# Maximum number of files in a table for its footers to be read on the driver, without launching tasks.
MAX_DRIVER_FOOTERS = ConfigLimit("spark.landtally.footersWithoutTasks", 16)

# Row count above which a join key is salted across several tasks, regardless of table size.
HOT_KEY_ROWS = ConfigLimit("spark.landtally.hotKeyRows", 10_000)

# Row count above which a grid cell is subdivided before its rows are compared.
DENSE_CELL_ROWS = ConfigLimit("spark.landtally.crowdedCellRows", 64)

# Number of points per region; snap rounding compares segments within each region.
REGION_POINTS = ConfigLimit("spark.landtally.regionPoints", 20_000)

# Maximum number of graph edges that one task may hold in memory.
EDGES_PER_TASK = ConfigLimit("spark.landtally.taskEdges", 500_000)
