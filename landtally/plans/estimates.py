"""Approximate statistics for tables too large to aggregate exactly on every run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from landtally.functions import measures, rules
from landtally.functions.sql import double
from landtally.operators.frames import with_columns, named_columns, union_all
from landtally.sinks.tables import VersionedTable
from landtally.sources.datasets import POLYGON_DATASETS
from landtally.sources.schemas import HARVEST_AMEND, ROAD_LINES, Table
from landtally.sources.warehouse import Warehouse
from landtally.workspace import new_scratch_path

# A sketch keeps 2 ** 14 hashes: at most 128 KB, with a standard error of 0.8%.
_SKETCH_SIZE_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def approx_amended_permits(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct permits amended per month, per year and overall.

    Stores one theta sketch per month and unions the stored sketches for longer periods. A sketch
    depends only on the set of permits, so row order and duplicates do not affect it.
    """
    monthly_sketches = (
        Warehouse(spark, folder)
        .table(HARVEST_AMEND)
        .where("amend_status_date IS NOT NULL")
        .groupBy(
            *named_columns(
                amend_year="year(amend_status_date)",
                amend_month="month(amend_status_date)",
            )
        )
        .agg(
            *named_columns(
                amendments="count(*)",
                permits=f"theta_sketch_agg({rules.PERMIT_LABEL}, {_SKETCH_SIZE_BITS})",
            )
        )
    )
    stored_sketches = VersionedTable(
        spark, output or new_scratch_path(spark, "permit-sketches")
    ).write(monthly_sketches)
    estimate_expr = (
        f"theta_sketch_estimate(theta_union_agg(permits, {_SKETCH_SIZE_BITS}))"
    )
    return stored_sketches.rollup("amend_year", "amend_month").agg(
        *named_columns(amendments="sum(amendments)", permits_estimate=estimate_expr)
    )


def approx_block_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 and the maximum area of active polygons per dataset and district."""
    polygons = Warehouse(spark, folder).features(
        POLYGON_DATASETS, rules.ACTIVE, ["district_code"]
    )
    quantiles_expr = (
        f"percentile_approx(size_ha, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    return (
        with_columns(polygons, size_ha=measures.hectares("geom"))
        .groupBy("dataset", "district_code")
        .agg(
            *named_columns(
                features="count(*)", sizes=quantiles_expr, max_ha="max(size_ha)"
            )
        )
        .selectExpr(
            "dataset",
            "district_code",
            "features",
            "sizes[0] AS p50_ha",
            "sizes[1] AS p90_ha",
            "sizes[2] AS p99_ha",
            "max_ha",
        )
    )


def _count_heavy_hitter_candidates(
    warehouse: Warehouse, table: Table, support: float
) -> DataFrame:
    """Count rows per file that may reach the ``support`` frequency, grouping all other files under a null id."""
    file_id = col("forest_file_id")
    file_ids_df = warehouse.table(table).select(file_id).where(file_id.isNotNull())
    candidate_ids = file_ids_df.freqItems(["forest_file_id"], support).first()[0]
    return file_ids_df.groupBy(
        lit(table.name).alias("source_table"),
        when(file_id.isin(candidate_ids), file_id).alias("file"),
    ).count()


def approx_busiest_files(
    spark: SparkSession, folder: str, *, share: float = 0.002
) -> DataFrame:
    """Find heavy hitters: tenure files with at least ``share`` of the rows in the amendment or road log.

    A frequent-items pass yields at most ``2 / share`` candidates, and only those are counted. Files
    with as little as ``0.75 * share`` of the rows may also be returned.
    """
    warehouse = Warehouse(spark, folder)
    return (
        union_all(
            _count_heavy_hitter_candidates(warehouse, table, share / 2)
            for table in (HARVEST_AMEND, ROAD_LINES)
        )
        .selectExpr(
            "source_table",
            "file AS forest_file_id",
            "count AS rows_estimate",
            "sum(count) OVER (PARTITION BY source_table) AS total_rows",
        )
        .where(
            f"forest_file_id IS NOT NULL AND rows_estimate >= total_rows * {double(0.75 * share)}"
        )
    )
