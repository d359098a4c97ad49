"""Deterministic k-means clustering of planar points.

Spark aggregates the points on a grid of about a thousand cells. Several k-means++ restarts (Arthur and
Vassilvitskii, SODA 2007) run on that bounded summary, and Spark refines the lowest-cost result on all
points. Coordinates are summed as decimals, so the result does not depend on how rows are partitioned.
"""

import numpy as np
from pyspark.sql import DataFrame

from landtally.functions.sql import Sql, double
from landtally.operators.frames import with_columns, named_columns
from landtally.workspace import checkpoint_with_metrics

_INITIAL_GRID_SIDE = 32
_CELLS_PER_CLUSTER = 20
_NUM_RESTARTS = 20
_MIN_GAIN = 0.005

_CENTROID_AGGREGATES = {
    axis: f"coalesce(double(try_avg(try_cast({axis} AS decimal(28, 10)))), min({axis}))"
    for axis in "xy"
}


def _to_complex_points(rows: list) -> np.ndarray:
    return np.array([complex(row.x, row.y) for row in rows])


def _summarise_on_grid(
    points: DataFrame, width: float, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and point count of each grid cell.

    Halving the cell size at most quadruples the number of cells, which bounds the size of the summary.
    """
    cell_size = max(width, 1.0) / _INITIAL_GRID_SIDE
    while True:
        cell_keys = named_columns(
            **{f"cell_{axis}": f"rint({axis} / {double(cell_size)})" for axis in "xy"}
        )
        aggregates = named_columns(
            **_CENTROID_AGGREGATES,
            weight="count(*)",
            is_mixed="min(x) < max(x) OR min(y) < max(y)",
        )
        cells = sorted(points.groupBy(*cell_keys).agg(*aggregates).collect())
        if len(cells) >= _CELLS_PER_CLUSTER * num_clusters or not any(
            cell.is_mixed for cell in cells
        ):
            return _to_complex_points(cells), np.array(
                [cell.weight for cell in cells], dtype=float
            )
        cell_size /= 2 if len(cells) > num_clusters else 8


def _run_kmeans_once(
    cells: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run k-means++ to convergence on the grid summary and return the cost and centroids."""
    centroids = rng.choice(cells, size=1, p=weights / weights.sum())
    while len(centroids) < num_clusters:
        sampling_weights = weights * np.abs(cells[:, None] - centroids).min(axis=1) ** 2
        centroids = np.append(
            centroids, rng.choice(cells, p=sampling_weights / sampling_weights.sum())
        )
    cost = np.inf
    while True:
        distances = np.abs(cells[:, None] - centroids)
        previous_cost = cost
        cost = weights @ distances.min(axis=1) ** 2
        if not cost < previous_cost:
            return cost, centroids
        member_weights = (
            distances.argmin(axis=1) == np.arange(num_clusters)[:, None]
        ) * weights
        cluster_weights = member_weights.sum(axis=1)
        centroids = np.where(
            cluster_weights > 0,
            member_weights @ cells / np.maximum(cluster_weights, 1),
            centroids,
        )


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the 1-based index of the nearest centroid as ``cluster``, and the ``squared`` distance to it."""
    squared_distances = ", ".join(
        f"power(x - {double(centroid.real)}, 2) + power(y - {double(centroid.imag)}, 2)"
        for centroid in centroids
    )
    with_distances = with_columns(points, each=f"array({squared_distances})")
    return with_columns(
        with_distances,
        cluster="int(array_position(each, array_min(each)))",
        squared="array_min(each)",
    ).drop("each")


def _refine_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm on all points until the cost reduction is negligible and no cluster is empty."""
    aggregates = named_columns(
        **_CENTROID_AGGREGATES,
        weight="count(*)",
        cost="try_sum(try_cast(squared AS decimal(38, 2)))",
        outlier="max(struct(squared, x, y))",
    )
    while True:
        clusters = sorted(
            _assign_clusters(points, centroids)
            .groupBy("cluster")
            .agg(*aggregates)
            .collect()
        )
        if len(clusters) < len(centroids):
            empty_index = min(
                set(range(len(centroids)))
                - {cluster.cluster - 1 for cluster in clusters}
            )
            centroids[empty_index] = _to_complex_points(
                [max(cluster.outlier for cluster in clusters)]
            )[0]
            continue
        means = _to_complex_points(clusters)
        cost_reduction = np.abs(means - centroids) ** 2 @ [
            cluster.weight for cluster in clusters
        ]
        cost = float(sum(cluster.cost or 0 for cluster in clusters))
        if cost_reduction <= _MIN_GAIN * cost:
            return centroids
        centroids = means


def kmeans(points: DataFrame, num_clusters: int, seed: int = 1) -> DataFrame:
    """Add a 1-based ``cluster`` and its ``centre_x`` and ``centre_y`` to rows with ``x`` and ``y``.

    Every point is assigned to a nearest centroid and no cluster is empty, so the result has fewer than
    ``num_clusters`` clusters if there are not enough distinct points.
    """
    points, metrics = checkpoint_with_metrics(
        points, width="greatest(max(x) - min(x), max(y) - min(y))"
    )
    centroids = np.zeros(1, dtype=complex)
    if metrics["width"] is not None:
        cells, weights = _summarise_on_grid(points, metrics["width"], num_clusters)
        num_clusters, rng = min(
            num_clusters, len(np.unique(cells))
        ), np.random.default_rng(seed)
        _, best_centroids = min(
            (
                _run_kmeans_once(cells, weights, num_clusters, rng)
                for _ in range(_NUM_RESTARTS)
            ),
            key=lambda run: run[0],
        )
        centroids = _refine_centroids(points, np.sort(best_centroids))

    def centroid_lookup_sql(coordinates: np.ndarray) -> Sql:
        return f"element_at(array({', '.join(map(double, coordinates))}), cluster)"

    return with_columns(
        _assign_clusters(points, centroids),
        centre_x=centroid_lookup_sql(centroids.real),
        centre_y=centroid_lookup_sql(centroids.imag),
    ).drop("squared")
