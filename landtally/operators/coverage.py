"""Coverage statistics per zone name: covered area, overlap area and area outside another layer.

Within a grid cell a zone is a list of ramps (see ``functions.integrals``), whose weights sum to the number of zones
covering a point. Each metric is the area where that count satisfies a predicate. Per-cell groups contain only zones
from boundary layers, so their size does not grow with the data.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, transform

from landtally.batches.union import union_of_ramps
from landtally.functions.integrals import RAMPS_TYPE
from landtally.operators.dissolve import ramps_per_cell
from landtally.operators.frames import with_columns, named_columns
from landtally.operators.shapes import CELL_KEYS
from landtally.operators.skew import get_target_parallelism
from landtally.operators.spatial_join import ZoneIndex
from landtally.workspace import checkpoint


def _build_coverage_outline(
    ramps: Column | str, is_covered: Callable[[np.ndarray], np.ndarray]
) -> Column:
    @arrow_udf(RAMPS_TYPE)
    def outline_udf(ramp_lists: pa.Array) -> pa.Array:
        return union_of_ramps(ramp_lists, is_covered)

    return outline_udf(ramps)


def _ramp_area_sql(ramps: str) -> str:
    trapezoid_area = (
        "r.weight * (r.hi - r.lo) * (r.depth + r.slope * (r.lo + r.hi) / 2)"
    )
    return f"sum(aggregate({ramps}, 0D, (total, r) -> total + {trapezoid_area}))"


def coverage(zones: DataFrame, other_zones: DataFrame) -> DataFrame:
    """Compute ``covered_m2``, ``doubled_m2`` and ``outside_m2`` for each ``zone_name``.

    These are the areas covered by at least one of its zones, by two or more, and by its zones but no ``other_zones``.
    Both inputs need ``zone_id``, ``zone_name`` and ``geom``. Zones with crossing rings follow the even-odd rule.
    """
    layers = with_columns(zones, is_other="false").unionByName(
        with_columns(other_zones, is_other="true", zone_name="''")
    )
    index = ZoneIndex(layers, most_grids=1)
    tiles = index.tiles.withColumnRenamed("other", "tile").repartition(
        get_target_parallelism(zones), *CELL_KEYS
    )
    normalised = ramps_per_cell(tiles).withColumn(
        "ramps", _build_coverage_outline("ramps", lambda winding: winding % 2 == 1)
    )
    grouped = normalised.groupBy(*CELL_KEYS, "is_other", "zone_name").agg(
        *named_columns(ramps="flatten(collect_list(ramps))")
    )
    merged = checkpoint(
        grouped.withColumns(
            {
                "covered": _build_coverage_outline("ramps", lambda count: count > 0),
                "doubled": _build_coverage_outline("ramps", lambda count: count > 1),
            }
        ).drop("ramps")
    )
    negated_ramps = transform(
        "covered", lambda ramp: ramp.withField("weight", -ramp.weight)
    ).alias("taken_away")
    joined = merged.where("NOT is_other").join(
        merged.where("is_other").select(*CELL_KEYS, negated_ramps), CELL_KEYS, "left"
    )
    outside = _build_coverage_outline(
        expr("concat(covered, coalesce(taken_away, array()))"),
        lambda net_count: net_count > 0,
    )
    area_aggregates = named_columns(
        **{
            f"{name}_m2": _ramp_area_sql(name)
            for name in ("covered", "doubled", "outside")
        }
    )
    return (
        joined.withColumn("outside", outside).groupBy("zone_name").agg(*area_aggregates)
    )
