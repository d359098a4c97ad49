"""Multi-source shortest paths over a network of links connected at identical endpoints.

Links are partitioned into blocks of bounded size. A network that fits in one block is solved directly. A larger one is
partitioned spatially, and the nodes shared between blocks are called portals. Each block contracts its chains and dead
ends, leaving a much smaller network between the portals, which is solved recursively. Only if a network does not
shrink, such as a street grid, do its blocks iteratively exchange portal distances until they converge.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landtally.batches.paths import (
    Edges,
    contract_graph,
    relax_edges,
    compute_shortest_distances,
)
from landtally.functions.projection import z_order_key
from landtally.limits import EDGES_PER_TASK
from landtally.operators.frames import with_columns, named_columns
from landtally.operators.skew import get_target_parallelism
from landtally.workspace import checkpoint, checkpoint_with_metrics

# A node has at most one row per block, so the window partitions stay small.
_JUNCTION_WINDOW = "OVER (PARTITION BY x, y)"
_UNKNOWN_DISTANCE = "double('Infinity')"

# known1 and known2 hold the shortest distance found so far at each endpoint.
_LINK_SCHEMA = "x1 double, y1 double, x2 double, y2 double, length double, known1 double, known2 double"
_EXPLODE_ENDPOINTS_SQL = "inline(array(struct(x1 AS x, y1 AS y, known1 AS distance), struct(x2 AS x, y2 AS y, known2 AS distance)))"


class _Block:
    """A block's links and portals indexed by integer node ID, with the shortest known distance per node."""

    def __init__(self, links: pd.DataFrame, portals: pd.DataFrame):
        coords = [
            (pdf[f"x{end}"] + 1j * pdf[f"y{end}"])
            for pdf, end in ((links, 1), (links, 2), (portals, ""))
        ]
        self.places, node_ids = np.unique(np.concatenate(coords), return_inverse=True)
        start, end, self.portals = np.split(node_ids, [len(links), 2 * len(links)])
        self.links, self.known = Edges(start, end, links["length"].to_numpy()), np.full(
            len(self.places), np.inf
        )
        np.minimum.at(
            self.known,
            node_ids,
            np.concatenate([links["known1"], links["known2"], portals["distance"]]),
        )

    def as_rows(self, links: Edges) -> pd.DataFrame:
        columns = {"length": links.length}
        for end, node_ids in ((1, links.start), (2, links.end)):
            coords = self.places[node_ids]
            columns |= {
                f"x{end}": coords.real,
                f"y{end}": coords.imag,
                f"known{end}": self.known[node_ids],
            }
        return pd.DataFrame(columns)


def _contract_block(links: pd.DataFrame, portals: pd.DataFrame) -> pd.DataFrame:
    """Contract a block to the links between its portals. An isolated portal keeps its known distance in a self-loop."""
    block = _Block(links, portals)
    core, _ = contract_graph(
        block.links, block.known, np.isin(np.arange(len(block.known)), block.portals)
    )
    isolated_portals = np.setdiff1d(
        block.portals[np.isfinite(block.known[block.portals])], core[:2]
    )
    remaining_edges = Edges(
        *map(
            np.append,
            core,
            (isolated_portals, isolated_portals, np.zeros(len(isolated_portals))),
        )
    )
    return block.as_rows(remaining_edges).assign(block=links["block"].iloc[0])


def _relax_block(links: pd.DataFrame, portals: pd.DataFrame) -> pd.DataFrame:
    """Relax a block's edges, starting from updated portals and from link endpoints with a known distance."""
    block = _Block(links, portals)
    reached_nodes = [
        node_ids[np.isfinite(links[column])]
        for node_ids, column in zip(block.links, ("known1", "known2"))
    ]
    relax_edges(
        block.links,
        block.known,
        np.concatenate([block.portals[portals["is_news"]], *reached_nodes]),
    )
    return portals.assign(distance=block.known[block.portals]).drop(columns="is_news")


def _finalise_block(links: pd.DataFrame, portals: pd.DataFrame) -> pd.DataFrame:
    block = _Block(links, portals)
    compute_shortest_distances(block.links, block.known)
    return block.as_rows(block.links).assign(link=links["link"].to_numpy())


def _apply_per_block(
    links: DataFrame, portals: DataFrame, func: Callable, schema: str
) -> DataFrame:
    num_partitions = get_target_parallelism(links)
    blocks = links.repartition(num_partitions, "block").groupBy("block")
    cogrouped = blocks.cogroup(
        portals.repartition(num_partitions, "home").groupBy("home")
    )
    return cogrouped.applyInPandas(func, schema)


def _propagate_portal_distances(links: DataFrame, portals: DataFrame) -> DataFrame:
    """Exchange portal distances between blocks until they converge, and return the final portals."""
    portals = with_columns(portals, is_news="true")
    while True:
        portals, metrics = checkpoint_with_metrics(portals, news="count_if(is_news)")
        if not metrics["news"]:
            return portals.drop("is_news")
        active_blocks = portals.where("is_news").select("home").distinct()
        relaxed = _apply_per_block(
            links.join(active_blocks.toDF("block"), "block", "left_semi"),
            portals.join(active_blocks, "home", "left_semi"),
            _relax_block,
            "home int, x double, y double, distance double",
        )
        min_distance = f"min(distance) {_JUNCTION_WINDOW}"
        portals = relaxed.unionByName(
            portals.drop("is_news").join(active_blocks, "home", "left_anti")
        )
        portals = portals.selectExpr(
            "home",
            "x",
            "y",
            f"{min_distance} AS best",
            f"{min_distance} < distance AS is_news",
        )
        portals = portals.withColumnRenamed("best", "distance")


def _solve_link_distances(links: DataFrame, min_blocks: int) -> DataFrame:
    """Compute the final ``known1`` and ``known2`` for ``links``, which must already be checkpointed."""
    limit = EDGES_PER_TASK.of(links.sparkSession)
    spatial_key = expr(
        f"IF(network_links > {limit}, struct({z_order_key('x1', 'y1')}, link), NULL)"
    )
    num_blocks = max(min_blocks, math.ceil(links.count() / limit))
    partitioned = links.repartitionByRange(num_blocks, "network", spatial_key)
    block_links = checkpoint(with_columns(partitioned, block="spark_partition_id()"))

    large_networks = block_links.where(f"network_links > {limit}")
    endpoints = (
        large_networks.selectExpr("block AS home", _EXPLODE_ENDPOINTS_SQL)
        .drop("distance")
        .distinct()
    )
    shared_nodes = (
        with_columns(
            endpoints, blocks=f"count(*) {_JUNCTION_WINDOW}", distance=_UNKNOWN_DISTANCE
        )
        .where("blocks > 1")
        .drop("blocks")
    )
    portals, metrics = checkpoint_with_metrics(shared_nodes, portals="count(*)")
    if metrics["portals"]:
        contracted = _apply_per_block(
            large_networks, portals, _contract_block, f"{_LINK_SCHEMA}, block int"
        )
        core = checkpoint(
            with_columns(
                contracted,
                link="xxhash64(x2, y2)",
                network="0",
                network_links=f"{limit + 1}",
            )
        )
        if core.count() > large_networks.count() / 2:
            portals = _propagate_portal_distances(core, portals)
        else:
            node_distances = (
                _solve_link_distances(core, 1)
                .selectExpr(_EXPLODE_ENDPOINTS_SQL)
                .groupBy("x", "y")
                .agg(*named_columns(distance="min(distance)"))
            )
            portals = portals.drop("distance").join(node_distances, ["x", "y"])
    return _apply_per_block(
        block_links, portals, _finalise_block, f"{_LINK_SCHEMA}, link bigint"
    )


def distance_to_sources(links: DataFrame) -> DataFrame:
    """Return each ``link`` with the shortest ``distance`` from either endpoint to a source endpoint, null if unreachable.

    ``links`` must have a bigint ``link`` ID, endpoints ``x1``, ``y1``, ``x2``, ``y2``, a ``length``, an
    ``is_source`` flag, its connected component in ``network`` and that component's link count in ``network_links``.
    """
    initial_distance = f"IF(is_source, 0D, {_UNKNOWN_DISTANCE})"
    solved = _solve_link_distances(
        checkpoint(
            with_columns(links, known1=initial_distance, known2=initial_distance).drop(
                "is_source"
            )
        ),
        get_target_parallelism(links),
    )
    return solved.selectExpr(
        "link", f"nullif(least(known1, known2), {_UNKNOWN_DISTANCE}) AS distance"
    )
