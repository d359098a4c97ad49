"""Connected components by iterative graph contraction.

Edges are range-partitioned by the locality key ``place``, and each task computes the components of its own edges.
Only nodes that appear in several partitions need more work: they link the local components, which form
a much smaller graph for the next pass. The number of passes depends on how fast that graph shrinks,
not on its diameter, and the edges of a high-degree node are spread over as many tasks as needed.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from landtally.limits import EDGES_PER_TASK
from landtally.operators.frames import with_columns
from landtally.operators.skew import lookup_join, get_target_parallelism
from landtally.workspace import checkpoint_with_metrics


def label_local_components(
    sources: np.ndarray, targets: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node, numbered from 0, with the smallest node in its component."""
    root = np.arange(num_nodes)
    while not np.array_equal(root[sources], root[targets]):
        endpoint_roots = root[sources], root[targets]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def _merge_partition_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Label each node in one partition's edges with the smallest node in its partition-local component."""
    edge_batches = list(batches)
    if edge_batches:
        edges = pd.concat(edge_batches)
        codes, nodes = pd.factorize(
            np.concatenate([edges["source"], edges["target"]]), sort=True
        )
        locality_keys = np.empty(len(nodes), dtype=np.int64)
        locality_keys[codes] = np.tile(edges["place"], 2)
        root = label_local_components(
            codes[: len(edges)], codes[len(edges) :], len(nodes)
        )
        yield pd.DataFrame(
            {"node": nodes, "component": nodes[root], "place": locality_keys[root]}
        )


def _compute_components(
    edges: DataFrame, edge_count: int, min_partitions: int
) -> DataFrame:
    num_partitions = max(
        min_partitions, math.ceil(edge_count / EDGES_PER_TASK.of(edges.sparkSession))
    )
    node_type = edges.schema["source"].dataType.simpleString()
    partitioned = (
        edges.repartitionByRange(num_partitions, "place", "source", "target")
        if num_partitions > 1
        else edges.coalesce(1)
    )
    contracted = partitioned.mapInPandas(
        _merge_partition_edges, f"node {node_type}, component {node_type}, place bigint"
    )
    # A node has at most one row per task, so this window is never large.
    node_window = "OVER (PARTITION BY node ORDER BY component)"
    ranked, metrics = checkpoint_with_metrics(
        with_columns(
            contracted,
            least=f"first(component) {node_window}",
            sighting=f"row_number() {node_window}",
        ),
        links="count_if(component != least)",
    )
    labelled = ranked.where("sighting = 1").select("node", "component")
    if not metrics["links"]:
        return labelled

    component_edges = ranked.where("component != least").selectExpr(
        "component AS source", "least AS target", "place"
    )
    merged = _compute_components(component_edges, metrics["links"], 1).selectExpr(
        "node AS component", "component AS merged"
    )
    return lookup_join(labelled, merged, ["component"], "left").selectExpr(
        "node", "coalesce(merged, component) AS component"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has an edge, with its ``component`` identified by the smallest node in it.

    ``edges`` has ``source`` and ``target`` (integers or strings) and ``place``, a bigint locality key under
    which connected edges tend to sort close together. ``place`` only affects performance.
    """
    checkpointed, metrics = checkpoint_with_metrics(
        edges.select("source", "target", "place"), edges="count(*)"
    )
    return _compute_components(
        checkpointed, metrics["edges"], get_target_parallelism(edges)
    )


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, the smallest node in each row's component. ``node_col`` must be unique in ``df``."""
    components = connected_components(edges).toDF(node_col, output_col)
    return with_columns(
        df.join(components, node_col, "left"),
        **{output_col: f"coalesce({output_col}, {node_col})"},
    )
