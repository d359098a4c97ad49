"""Find near-duplicate embeddings using spherical k-means cells and blockwise cosine similarity.

Identical vectors are collapsed into one node. Each node is assigned to its few nearest cells, and only nodes that share
a cell are compared. Dense cells are split recursively (see ``cell_tree``). Each cell is then partitioned into blocks,
and each pair of blocks is a task of bounded size. Tasks return link counts and a spanning forest instead of all pairs.

The number of cells to probe depends on the data distribution, so it is calibrated against links found by brute-force
search for a sample of nodes. Alternatively, exact mode assigns a node to every cell that distance bounds cannot prune,
which guarantees full recall.

Near-duplicate centroids are merged, so a large cluster of near duplicates maps to one cell instead of many. The nodes
within half the threshold angle of a centroid form its **core**. All nodes in a core link to each other, so their links
are counted without pairwise comparison and such a cluster is processed in linear time.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from landtally.batches.ragged import list_lengths, expand_ranges
from landtally.llm.cell_tree import IS_CORE, CellTree, split_dense_cells
from landtally.llm.directions import (
    MAX_PRODUCT_ELEMENTS,
    iter_centroid_similarities,
    l2_normalize,
    embeddings_to_matrix,
    nearest_cells,
    probes_for_recall,
    required_probes,
)
from landtally.llm.frames import (
    Batches,
    Columns,
    lists_from_counts,
    map_batches,
    map_groups,
    stored,
)
from landtally.operators.components import connected_components, label_local_components
from landtally.operators.frames import with_columns, named_columns
from landtally.operators.skew import lookup_join, with_group_totals
from landtally.workspace import broadcast_if_small, checkpoint

# Maximum number of elements in a broadcast matrix of vectors.
_MAX_CENTROID_VALUES = 1 << 24
_SAMPLE_ROWS_PER_TASK = 1 << 13
_MIN_GAIN = 0.02
# Centroid similarities are single precision, so comparisons allow this margin for rounding error.
_COSINE_TOLERANCE = 1e-4

_IS_VALID_VECTOR = (
    "vec_id IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    " AND exists(embedding, x -> x != 0)"
)
_FINGERPRINT = "concat_ws(':', hex(xxhash64(embedding)), hex(xxhash64(1, embedding)))"


def _sum_vectors_by_cell(centroids: Broadcast, batches: Batches) -> Iterator[Columns]:
    sums = np.zeros(centroids.value.shape)
    for _, unit_vectors, cosines in iter_centroid_similarities(
        batches, centroids.value
    ):
        np.add.at(sums, cosines.argmax(axis=1), unit_vectors)
    nonzero_indices = np.flatnonzero(sums)
    yield {"slot": nonzero_indices, "total": sums.ravel()[nonzero_indices]}


def _fit_centroids(
    nodes: DataFrame, probes: int, sample_per_cell: int, fanout: int
) -> np.ndarray:
    """Fit spherical k-means on a sample until the relative gain in total cosine similarity is at most ``_MIN_GAIN``."""
    num_nodes, width = nodes.selectExpr(
        "count(*)", "coalesce(mode(size(embedding), true), 1)"
    ).first()
    # This cell count balances the cost of cell assignment against the cost of pairwise comparison.
    optimal_cells = int(probes * math.sqrt(num_nodes / 2))
    num_cells = max(
        1,
        min(
            optimal_cells,
            num_nodes // sample_per_cell,
            fanout,
            _MAX_CENTROID_VALUES // width,
        ),
    )
    sample_modulus = max(1, num_nodes // (num_cells * sample_per_cell))
    sample = nodes.where(f"pmod(hash(fingerprint), {sample_modulus}) = 0").select(
        "fingerprint", "embedding"
    )
    sample = checkpoint(sample).coalesce(
        num_nodes // sample_modulus // _SAMPLE_ROWS_PER_TASK + 1
    )
    seeds = (
        sample.where(f"size(embedding) = {width}")
        .orderBy("fingerprint")
        .limit(num_cells)
        .toArrow()["embedding"]
    )
    if len(seeds) < 2:
        return np.ones((1, width), np.float32)

    centroids = l2_normalize(embeddings_to_matrix(seeds.combine_chunks(), width))
    objective = 0.0
    while True:
        centroids_bc = nodes.sparkSession.sparkContext.broadcast(centroids)
        partial_sums = map_batches(
            sample,
            partial(_sum_vectors_by_cell, centroids_bc),
            "slot bigint, total double",
        )
        totals = (
            partial_sums.groupBy("slot")
            .agg(*named_columns(total="sum(total)"))
            .toArrow()
        )
        sums = np.bincount(
            totals["slot"].to_numpy(), totals["total"].to_numpy(), centroids.size
        ).reshape(-1, width)
        norms = np.linalg.norm(sums, axis=1)
        centroids = np.where(norms[:, None] > 0, l2_normalize(sums), centroids)
        if norms.sum() <= objective * (1 + _MIN_GAIN):
            return centroids
        objective = norms.sum()


def _deduplicate_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    keep_mask = np.ones(len(centroids), bool)
    chunk_size = MAX_PRODUCT_ELEMENTS // len(centroids) + 1
    for start in range(0, len(centroids), chunk_size):
        for i, cosines in enumerate(
            centroids[start : start + chunk_size] @ centroids[: start + chunk_size].T,
            start,
        ):
            keep_mask[i] = not (keep_mask[:i] & (cosines[:i] >= threshold)).any()
    return centroids[keep_mask]


def _pick_sample_neighbours(
    asked: Broadcast, threshold: float, batches: Batches
) -> Iterator[Columns]:
    """For each query node with a neighbour in this partition, yield the neighbour with the lowest hash (``draw``)."""
    query_hashes, queries = asked.value
    sentinel = np.iinfo(np.int64).max
    min_hashes = np.full(len(queries), sentinel)
    neighbours = np.zeros_like(queries)
    for rows, unit_vectors, cosines in iter_centroid_similarities(batches, queries):
        row_hashes = rows["draw"].to_numpy()[:, None]
        matched = np.flatnonzero(cosines.max(axis=0) >= threshold)
        candidate_hashes = np.where(
            (cosines[:, matched] >= threshold) & (row_hashes != query_hashes[matched]),
            row_hashes,
            sentinel,
        )
        is_new_min = candidate_hashes.min(axis=0) < min_hashes[matched]
        min_hashes[matched[is_new_min]] = candidate_hashes.min(axis=0)[is_new_min]
        neighbours[matched[is_new_min]] = unit_vectors[
            candidate_hashes.argmin(axis=0)[is_new_min]
        ]
    query_indices = np.flatnonzero(min_hashes < sentinel)
    neighbour_vectors = lists_from_counts(
        neighbours[query_indices].ravel(),
        np.full(len(query_indices), neighbours.shape[1]),
    )
    yield {
        "query": query_indices,
        "draw": min_hashes[query_indices],
        "partner": neighbour_vectors,
    }


def _sample_links(
    nodes: DataFrame, width: int, threshold: float, sample_size: int
) -> np.ndarray:
    """Find one link per sampled node, if it has any, by brute force and return the unit vectors of both endpoints."""
    hashed_nodes = nodes.where(f"size(embedding) = {width}").selectExpr(
        "xxhash64(fingerprint) AS draw", "embedding"
    )
    sample = (
        hashed_nodes.orderBy("draw")
        .limit(min(sample_size, _MAX_CENTROID_VALUES // width))
        .toArrow()
    )
    if len(sample) == 0:
        return np.zeros((0, 2, width), np.float32)
    queries = l2_normalize(
        embeddings_to_matrix(sample["embedding"].combine_chunks(), width)
    )
    queries_bc = nodes.sparkSession.sparkContext.broadcast(
        (sample["draw"].to_numpy(), queries)
    )
    candidates = map_batches(
        hashed_nodes,
        partial(_pick_sample_neighbours, queries_bc, threshold),
        "query int, draw long, partner array<float>",
    )
    links = (
        candidates.groupBy("query")
        .agg(*named_columns(partner="min_by(partner, draw)"))
        .toArrow()
    )
    neighbours = (
        links["partner"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    )
    return np.stack([queries[links["query"].to_numpy()], neighbours], axis=1)


def _assign_cells_in_batches(
    centroids: Broadcast, threshold: float, probes: int | None, batches: Batches
) -> Iterator[Columns]:
    """Add each node's assigned ``cells`` and ``core``, the cell whose core contains it (-1 if none).

    A core node's neighbours find it in its own cell, unless they belong to another core. It is therefore assigned only
    to cells whose core could contain a neighbour.

    If ``probes`` is None, recall is exact: of any two linked nodes, one is at most half their distance from the
    hyperplane separating their cells, and is also assigned to the other's cell.
    """
    centres = centroids.value
    max_angle = math.acos(threshold)
    for rows, _, cosines in iter_centroid_similarities(batches, centres):
        nearest_cell = cosines.argmax(axis=1)
        max_cosine = cosines.max(axis=1)
        has_expected_width = list_lengths(rows["embedding"]) == centres.shape[1]
        in_core = has_expected_width & (
            max_cosine >= math.cos(max_angle / 2) + _COSINE_TOLERANCE
        )
        is_near_core = cosines >= math.cos(1.5 * max_angle) - _COSINE_TOLERANCE
        if probes is None:
            centroid_distances = np.sqrt(
                np.maximum(2 - 2 * centres[nearest_cell] @ centres.T, 0)
                + _COSINE_TOLERANCE
            )
            probe_mask = is_near_core | (
                max_cosine[:, None] - cosines
                <= math.sin(max_angle / 2) * centroid_distances + _COSINE_TOLERANCE
            )
            probe_mask[~has_expected_width] = np.arange(len(centres)) == 0
        else:
            probe_mask = np.zeros(cosines.shape, bool)
            np.put_along_axis(probe_mask, nearest_cells(cosines, probes), True, 1)
        probe_mask[in_core] &= is_near_core[in_core]
        cell_lists = lists_from_counts(
            np.nonzero(probe_mask)[1], probe_mask.sum(axis=1)
        )
        yield dict(
            zip(rows.column_names, rows.columns),
            cells=cell_lists,
            core=np.where(in_core, nearest_cell, -1),
        )


def _assign_to_cells(
    nodes: DataFrame, centroids: np.ndarray, threshold: float, probes: int | None
) -> DataFrame:
    assign_cells = partial(
        _assign_cells_in_batches,
        nodes.sparkSession.sparkContext.broadcast(centroids),
        threshold,
        probes,
    )
    return stored(
        map_batches(
            nodes,
            assign_cells,
            f"{nodes.schema.toDDL()}, cells array<bigint>, core int",
        ),
        "filed-vectors",
    )


def _assign_to_tree_cells(
    nodes: DataFrame,
    centroids: np.ndarray,
    tree: CellTree,
    probes: int,
    sample_size: int,
) -> DataFrame:
    """Assign nodes to the root ``centroids`` and their subcells, calibrating the probe count on sampled links."""
    endpoints = _sample_links(nodes, tree.width, tree.threshold, sample_size)
    min_probes = required_probes(endpoints, centroids)
    probes = max(probes, probes_for_recall(min_probes.min(axis=1), tree.recall))
    links = {
        "link": np.arange(len(endpoints)),
        "ends": lists_from_counts(
            endpoints.ravel(), np.full(len(endpoints), 2 * tree.width)
        ),
        "cells": lists_from_counts(
            np.nonzero(min_probes <= probes)[1], (min_probes <= probes).sum(axis=1)
        ),
    }
    return split_dense_cells(
        tree,
        _assign_to_cells(nodes, centroids, tree.threshold, probes),
        pa.table(links),
    )


def _compare_blocks(threshold: float, group: Batches) -> Columns:
    """Compare two blocks of a cell and return each linked node's neighbour count and local component root.

    A pair that shares several cells is counted only in the lowest-numbered one. Pairs in the same core are skipped.
    """
    rows = pa.concat_batches(list(group))
    cell, width, low_block, high_block = (
        rows[name][0].as_py() for name in ("cell", "width", "low", "high")
    )
    block, copies, core = (
        rows[name].to_numpy() for name in ("block", "copies", "core")
    )
    matrix = embeddings_to_matrix(rows["embedding"], width)
    cell_counts = list_lengths(rows["cells"])
    cells = np.full((len(rows), cell_counts.max()), cell)
    cells[expand_ranges(np.zeros_like(cell_counts), cell_counts)] = (
        rows["cells"].flatten().to_numpy()
    )
    squared_norms = np.einsum("ij,ij->i", matrix, matrix)
    left = np.flatnonzero(block == low_block)
    right = np.flatnonzero(block == high_block)
    link_counts = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    right_matrix = matrix[right]

    for left_chunk in np.array_split(
        left, len(left) * len(right) // MAX_PRODUCT_ELEMENTS + 1
    ):
        # When comparing a block with itself, skip rows that earlier chunks already compared with this one.
        offset = left_chunk[0] if low_block == high_block and len(left_chunk) else 0
        right_chunk = right[offset:]
        dot_products = matrix[left_chunk] @ right_matrix[offset:].T
        cutoffs = (threshold - _COSINE_TOLERANCE) * np.sqrt(
            squared_norms[left_chunk, None]
        )
        candidates = np.flatnonzero(
            dot_products * squared_norms[right_chunk] ** -0.5 >= cutoffs
        )
        src = left_chunk[candidates // len(right_chunk)]
        dst = right_chunk[candidates % len(right_chunk)]
        is_link = (
            dot_products.ravel()[candidates]
            / np.sqrt(squared_norms[src] * squared_norms[dst])
            >= threshold
        )
        is_link &= ((src < dst) | (low_block != high_block)) & (
            (core[src] != core[dst]) | (core[src] < 0)
        )
        src, dst = src[is_link], dst[is_link]
        for lower_cells in np.where(cells < cell, cells, -1).T:
            is_lowest = (cells[dst] != lower_cells[src, None]).all(axis=1)
            src, dst = src[is_lowest], dst[is_lowest]
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        roots = label_local_components(roots[src], roots[dst], len(rows))[roots]

    linked = np.flatnonzero(link_counts)
    fingerprints = rows["fingerprint"]
    return {
        "source": fingerprints.take(linked),
        "target": fingerprints.take(roots[linked]),
        "links": link_counts[linked],
    }


def _links_between_blocks(
    filed: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Compare every pair of blocks in each cell, except pairs of core blocks. Core blocks have negative IDs."""
    members = filed.selectExpr(
        "*", "size(embedding) AS width", "explode(cells) AS cell"
    )
    num_core_blocks, num_non_core_blocks = (
        f"ceil(count_if({predicate}) / {block_rows})"
        for predicate in (IS_CORE, f"NOT {IS_CORE}")
    )
    block_counts = members.groupBy("cell").agg(
        *named_columns(inner=num_core_blocks, outer=num_non_core_blocks)
    )
    block_members = with_columns(
        lookup_join(
            members, broadcast_if_small(block_counts.where("outer > 0")), ["cell"]
        ),
        block=f"IF({IS_CORE}, -1 - pmod(xxhash64(fingerprint), inner), pmod(xxhash64(fingerprint), outer))",
        other=f"explode(sequence(IF({IS_CORE}, 0, -inner), outer - 1))",
    )
    block_pairs = with_columns(
        block_members, low="least(block, other)", high="greatest(block, other)"
    ).drop("inner", "outer", "other")
    tasks = block_pairs.groupBy("cell", "width", "low", "high")
    return map_groups(
        tasks,
        partial(_compare_blocks, threshold),
        "source string, target string, links bigint",
    )


def _links_within_cores(filed: DataFrame) -> DataFrame:
    members = filed.where("core >= 0").select("fingerprint", "core", "copies")
    cores = with_group_totals(
        members, ["core"], vectors="sum(copies)", hub="min(fingerprint)"
    )
    return cores.selectExpr(
        "fingerprint AS source", "hub AS target", "vectors - copies AS links"
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    probes: int = 4,
    block_rows: int = 2048,
    sample_per_cell: int = 32,
    recall: float = 0.995,
    recall_sample: int = 4096,
    fanout: int = 1024,
    cell_rows: int = 8192,
) -> DataFrame:
    """Cluster near-duplicate ``vectors`` (``vec_id``, ``embedding``) by cosine similarity.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row. Two vectors are linked if they
    share a cell and their double-precision cosine similarity is at least ``threshold`` (inclusive). ``component_id`` is
    the minimum ID in the connected component, and the vector with that ID is kept.

    Each vector is assigned to its ``probes`` nearest cells, or more if needed to reach ``recall`` on the links found by
    brute force for ``recall_sample`` vectors. A ``recall`` of 1 finds every link, at worst-case quadratic cost.
    Centroids are also fitted on a sample, of about ``sample_per_cell`` vectors per cell.

    The root of the index has at most ``fanout`` cells. Unless ``recall`` is 1, a cell with more than ``cell_rows``
    non-core vectors is split into at most ``fanout`` subcells, recursively for as long as splitting reduces the cost.
    Each level retains a ``recall`` fraction of the sampled links that reach it.

    Vectors that are null, empty or all zero, or contain a null or non-finite element, have no links. Vectors of
    different dimensions are never linked. A row with a null ID has no links or component and is not kept. Rows that
    share an ID are treated as separate vectors. Empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError("the threshold and the recall must be above 0 and at most 1")
    fingerprinted = vectors.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id",
        "embedding",
        f"IF({_IS_VALID_VECTOR}, {_FINGERPRINT}, NULL) AS fingerprint",
    )
    by_fingerprint = fingerprinted.where("fingerprint IS NOT NULL").groupBy(
        "fingerprint"
    )
    nodes = stored(
        by_fingerprint.agg(
            *named_columns(
                node="min(vec_id)", copies="count(*)", embedding="first(embedding)"
            )
        ),
        "vectors",
    )
    centroids = _deduplicate_centroids(
        _fit_centroids(nodes, probes, sample_per_cell, fanout), threshold
    )
    if recall < 1:
        # Below the root, a link can be found in any cell that its endpoints share, so fewer probes are needed.
        tree = CellTree(
            centroids.shape[1],
            threshold,
            recall,
            (probes + 1) // 2,
            fanout,
            cell_rows,
            sample_per_cell,
        )
        assignments = _assign_to_tree_cells(
            nodes, centroids, tree, probes, recall_sample
        )
    else:
        assignments = _assign_to_cells(nodes, centroids, threshold, None)
    links = checkpoint(
        _links_between_blocks(assignments, threshold, block_rows).unionByName(
            _links_within_cores(assignments)
        )
    )

    components = connected_components(
        with_columns(links, place="xxhash64(target)")
    ).toDF("fingerprint", "group")
    link_counts = links.groupBy(*named_columns(fingerprint="source")).agg(
        *named_columns(links="sum(links)")
    )
    linked_nodes = checkpoint(
        nodes.select("fingerprint", "node")
        .join(components, "fingerprint")
        .join(link_counts, "fingerprint")
    )
    labelled_nodes = with_group_totals(
        linked_nodes, ["group"], leader="min(node)"
    ).drop("node")
    node_stats = nodes.drop("embedding").join(labelled_nodes, "fingerprint", "left")
    return lookup_join(
        checkpoint(fingerprinted.drop("embedding")), node_stats, ["fingerprint"], "left"
    ).selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(leader, node, vec_id) AS component_id",
        "coalesce(vec_id = coalesce(leader, node, vec_id), false) AS kept",
    )
