"""Shortest-path distances within one block of a graph, vectorised over each frontier of nodes."""

from typing import NamedTuple, Self

import numpy as np

from landtally.batches.ragged import start_offsets, expand_ranges


class Edges(NamedTuple):
    """Undirected edges between nodes numbered from 0."""

    start: np.ndarray
    end: np.ndarray
    length: np.ndarray

    def pick(self, selector: np.ndarray) -> Self:
        return Edges(*(column[selector] for column in self))

    def shortest(self) -> Self:
        """Drop self-loops and deduplicate parallel edges, keeping the shortest."""
        ordered = Edges(
            np.minimum(self.start, self.end),
            np.maximum(self.start, self.end),
            self.length,
        )
        ordered = ordered.pick(np.lexsort(ordered[::-1]))
        is_first = (np.diff(ordered.start, prepend=-1) != 0) | (
            np.diff(ordered.end, prepend=-1) != 0
        )
        return ordered.pick(is_first & (ordered.start != ordered.end))

    def both_ways(self) -> Self:
        """Return each edge in both directions, sorted by start node."""
        arcs = Edges(
            np.append(self.start, self.end),
            np.append(self.end, self.start),
            np.tile(self.length, 2),
        )
        return arcs.pick(np.argsort(arcs.start, kind="stable"))


def contract_graph(
    edges: Edges, distances: np.ndarray, is_protected: np.ndarray
) -> tuple[Edges, list[Edges]]:
    """Contract unprotected nodes of degree at most two in bulk, so that chains and trees shrink geometrically.

    The ``distances`` of contracted nodes propagate to their neighbours in place. Returns the remaining edges and, per
    pass, the outgoing edges of the nodes it removed.
    """
    removed_arcs, rng = [], np.random.default_rng(0)
    while True:
        edges = edges.shortest()
        arcs = edges.both_ways()
        nodes, start_idx, degree = np.unique(
            arcs.start, return_inverse=True, return_counts=True
        )
        # If two adjacent nodes are both eligible, the one with the higher random priority is contracted first.
        priority = np.where(
            (degree <= 2) & ~is_protected[nodes], rng.permutation(len(nodes)), -1
        )
        should_contract = priority >= 0
        should_contract[
            start_idx[priority[np.searchsorted(nodes, arcs.end)] > priority[start_idx]]
        ] = False
        if np.count_nonzero(should_contract) <= len(nodes) // 100:
            return edges, removed_arcs
        outgoing = arcs.pick(should_contract[start_idx])
        np.minimum.at(
            distances, outgoing.end, distances[outgoing.start] + outgoing.length
        )
        pair_idx = np.flatnonzero(np.diff(outgoing.start) == 0)
        shortcuts = Edges(
            outgoing.end[pair_idx],
            outgoing.end[pair_idx + 1],
            outgoing.length[pair_idx] + outgoing.length[pair_idx + 1],
        )
        remaining = edges.pick(
            ~np.isin(edges.start, outgoing.start) & ~np.isin(edges.end, outgoing.start)
        )
        edges = Edges(*map(np.append, remaining, shortcuts))
        removed_arcs.append(outgoing)


def relax_edges(edges: Edges, distances: np.ndarray, frontier: np.ndarray) -> None:
    """Relax edges outwards from the ``frontier`` nodes until convergence, updating ``distances`` in place."""
    arcs = edges.both_ways()
    degree = np.bincount(arcs.start, minlength=len(distances))
    offsets = start_offsets(degree)
    while len(frontier):
        outgoing = arcs.pick(expand_ranges(offsets[frontier], degree[frontier])[1])
        tentative = distances[outgoing.start] + outgoing.length
        is_shorter = tentative < distances[outgoing.end]
        np.minimum.at(distances, outgoing.end[is_shorter], tentative[is_shorter])
        frontier = np.unique(outgoing.end[is_shorter])


def compute_shortest_distances(edges: Edges, distances: np.ndarray) -> None:
    """Compute shortest ``distances`` in place: contract the graph, relax the core, then back-fill contracted nodes."""
    core_edges, removed_arcs = contract_graph(
        edges, distances, np.zeros(len(distances), bool)
    )
    relax_edges(core_edges, distances, np.flatnonzero(np.isfinite(distances)))
    for outgoing in reversed(removed_arcs):
        np.minimum.at(
            distances, outgoing.start, distances[outgoing.end] + outgoing.length
        )
