"""Distance metrics for shapes that have already been joined into pairs."""

from pyspark.sql import DataFrame

from landtally.functions import sides
from landtally.functions.sql import double
from landtally.operators.frames import columns_except, named_columns
from landtally.operators.skew import get_target_parallelism
from landtally.operators.spatial_join import gaps, pair_columns, relate


def compute_min_distance(pairs: DataFrame, reach: float | None = None) -> DataFrame:
    """Aggregate tile pairs into the minimum ``distance`` per pair of shapes, which is 0 if they intersect.

    If the tiles were joined with a search radius, pass it as ``reach``: pairs further apart are filtered out.
    """
    keys = pair_columns(pairs)
    tile_distance = gaps("IF(meets, NULL, tile.sides)", "IF(meets, NULL, other.sides)")[
        "least"
    ]
    min_distances = (
        relate(pairs)
        .withColumn("gap", tile_distance)
        .groupBy(*keys)
        .agg(*named_columns(distance="min(IF(meets, 0D, gap))"))
    )
    if reach is None:
        return min_distances
    pairs_in_range = min_distances.where(
        f"distance <= {double(reach + 2 * sides.COORDINATE_TOLERANCE_M)}"
    )
    return pairs_in_range.selectExpr(
        *keys, f"least(distance, {double(reach)}) AS distance"
    )


def compute_hausdorff_distance(pairs: DataFrame) -> DataFrame:
    """Replace ``geom`` and ``other_geom`` with ``offset``, their discrete Hausdorff distance.

    This is the maximum distance from a vertex of either shape to the nearest segment of the other.
    """
    keys = columns_except(pairs, "geom", "other_geom")
    hausdorff_distance = gaps(
        sides.from_geometry("geom"), sides.from_geometry("other_geom")
    )["greatest"]
    return pairs.repartition(get_target_parallelism(pairs), *keys).select(
        *keys, hausdorff_distance.alias("offset")
    )
