"""Hierarchical k-means that splits the dense cells of an embedding index into child cells, level by level.

Only the root centroids are broadcast. Lower-level centroids are a table with one row per split cell, each fitted by one
task and cogrouped with that cell's vectors, so the number of cells grows with the data and no process holds them all.

A sample of true near-duplicate pairs is routed down the tree with the vectors to calibrate each level's probe count.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from landtally.llm.directions import (
    iter_centroid_similarities,
    l2_normalize,
    nearest_cells,
    probes_for_recall,
    required_probes,
)
from landtally.llm.frames import (
    Batches,
    Columns,
    lists_from_counts,
    map_cogroups,
    map_groups,
    stored,
)
from landtally.llm.hashing import mix64
from landtally.operators.frames import with_columns, named_columns
from landtally.operators.skew import lookup_join
from landtally.workspace import checkpoint, prepare_lookup_with_count

# The low bits of a cell id hold the id of its top-level ancestor cell.
_ROOT_MASK = (1 << 24) - 1
IS_CORE = f"core = (cell & {_ROOT_MASK})"

_KMEANS_ITERATIONS = 3
_ROWS_PER_BATCH = 1024


def _child_cell_ids(cell: int, count: int) -> np.ndarray:
    """Derive child cell ids by hashing, so tree depth is unlimited. A collision only merges the two cells."""
    hashes = mix64(
        mix64(np.full(count, cell)) + np.arange(1, count + 1, dtype=np.uint64)
    )
    return (hashes >> 1).view(np.int64) & ~_ROOT_MASK | cell & _ROOT_MASK


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()


def _cell_sizes(members: DataFrame) -> DataFrame:
    return members.groupBy("cell").agg(
        *named_columns(nodes="count(*)", outer=f"count_if(NOT {IS_CORE})")
    )


def _estimate_comparisons(sizes: DataFrame) -> float:
    return sizes.selectExpr("sum(outer * (nodes - outer / 2))").first()[0]


@dataclass(frozen=True)
class CellTree:
    """Per-cell task logic for vectors of dimension ``width``, with the settings of ``find_near_duplicate_vectors``."""

    width: int
    threshold: float
    recall: float
    least_probes: int
    fanout: int
    cell_rows: int
    sample_per_cell: int

    def fit(self, batches: Batches) -> Columns:
        """Fit spherical k-means on one cell's sample.

        Returns no row if the average vector has more near-duplicates than a child cell would have vectors.
        """
        rows = pa.concat_batches(list(batches)).sort_by("draw")
        sample = np.vstack(
            [
                vectors
                for _, vectors, _ in iter_centroid_similarities(
                    [rows], np.ones((1, self.width), np.float32)
                )
            ]
        )
        centroids = sample[: rows["children"][0].as_py()]
        blocks = np.array_split(sample, len(sample) // _ROWS_PER_BATCH + 1)
        if sum(
            np.count_nonzero(block @ centroids.T >= self.threshold) for block in blocks
        ) > len(sample) + len(centroids):
            return {"cell": [], "nodes": [], "outer": [], "centroids": []}
        for _ in range(_KMEANS_ITERATIONS):
            sums = np.zeros(centroids.shape, np.float32)
            for block in blocks:
                np.add.at(sums, (block @ centroids.T).argmax(axis=1), block)
            centroids = np.where(
                sums.any(axis=1, keepdims=True), l2_normalize(sums), centroids
            )
        cell_stats = {name: rows[name][:1] for name in ("cell", "nodes", "outer")}
        return {
            **cell_stats,
            "centroids": lists_from_counts(
                centroids.ravel(), np.array([centroids.size])
            ),
        }

    def _children(self, cell_split: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        centroids = _flatten_to_numpy(cell_split["centroids"]).reshape(-1, self.width)
        return centroids, _child_cell_ids(cell_split["cell"][0].as_py(), len(centroids))

    def meetings(self, pairs: pa.Table, cell_split: pa.Table) -> Columns:
        """Return the probes ``needed`` to co-locate each pair in its best child cell, and in any other that needs few."""
        centroids, child_ids = self._children(cell_split)
        probe_counts = required_probes(
            _flatten_to_numpy(pairs["ends"]).reshape(-1, 2, self.width), centroids
        )
        pair_idx, child_idx = np.nonzero(
            probe_counts
            <= np.maximum(
                probe_counts.min(axis=1, keepdims=True), math.isqrt(self.fanout)
            )
        )
        return {
            "link": pairs["link"].to_numpy()[pair_idx],
            "cell": child_ids[child_idx],
            "needed": probe_counts[pair_idx, child_idx],
        }

    def file(self, probes: int, members: pa.Table, cell_split: pa.Table) -> Columns:
        centroids, child_ids = self._children(cell_split)
        cells_per_row = min(probes, len(centroids))
        nearest = [
            nearest_cells(cosines, cells_per_row)
            for *_, cosines in iter_centroid_similarities(
                members.to_batches(), centroids
            )
        ]
        row_idx = np.repeat(np.arange(len(members)), cells_per_row)
        cells = child_ids[np.vstack(nearest).ravel()] if nearest else []
        return {
            "fingerprint": members["fingerprint"].take(row_idx),
            "core": members["core"].take(row_idx),
            "cell": cells,
        }


def _compute_cell_splits(
    tree: CellTree, members: DataFrame, dense_cells: DataFrame
) -> DataFrame:
    """Return the row counts and child ``centroids`` of each dense cell that can be split."""
    candidates = with_columns(
        lookup_join(members.where(f"NOT {IS_CORE}"), dense_cells, ["cell"]),
        draw="xxhash64(fingerprint, cell)",
        children=f"least({tree.fanout}, ceil(outer / {tree.sample_per_cell}))",
    )
    sample = candidates.where(
        f"pmod(draw, outer) < children * {tree.sample_per_cell}"
    ).drop("fingerprint", "core")
    schema = "cell bigint, nodes bigint, outer bigint, centroids array<float>"
    return stored(map_groups(sample.groupBy("cell"), tree.fit, schema), "centroids")


def _assign_to_children(
    tree: CellTree, members: DataFrame, cell_splits: DataFrame, probes: int
) -> DataFrame:
    """Assign each vector of a split cell to its nearest children, one row per assignment. Large cells are salted."""
    num_salts = f"ceil(nodes / {tree.cell_rows})"
    salted_members = with_columns(
        members, part=f"pmod(xxhash64(fingerprint), {num_salts})"
    ).drop("nodes", "outer")
    replicated_splits = cell_splits.selectExpr(
        "cell", "centroids", f"explode(sequence(0L, {num_salts} - 1)) AS part"
    )
    schema = "fingerprint string, core int, cell bigint"
    return stored(
        map_cogroups(
            salted_members,
            replicated_splits,
            ["cell", "part"],
            partial(tree.file, probes),
            schema,
        ),
        "filings",
    )


def split_dense_cells(
    tree: CellTree, indexed_vectors: DataFrame, sampled_pairs: pa.Table
) -> DataFrame:
    """Replace the dense cells in each vector's ``cells`` with its nearest descendant cells.

    ``sampled_pairs`` has a pair id ``link``, both unit vectors in ``ends`` and the ``cells`` that they share.
    Splitting stops when no cell is dense, or when a level would not halve the comparisons in the cells it splits.
    """
    pair_cells = None
    while True:
        members = indexed_vectors.selectExpr(
            "fingerprint", "embedding", "core", "explode(cells) AS cell"
        )
        dense_cells, count = prepare_lookup_with_count(
            _cell_sizes(members).where(f"outer > {tree.cell_rows}")
        )
        if not count:
            return indexed_vectors
        cell_splits = _compute_cell_splits(tree, members, dense_cells)
        parent_cells, count = prepare_lookup_with_count(cell_splits.drop("centroids"))
        if not count:
            return indexed_vectors

        if pair_cells is None:
            pairs = indexed_vectors.sparkSession.createDataFrame(sampled_pairs)
            pair_cells = pairs.selectExpr("link", "explode(cells) AS cell")
        affected_pairs = pair_cells.join(parent_cells, "cell", "left_semi").join(
            pairs.select("link", "ends"), "link"
        )
        schema = "link bigint, cell bigint, needed int"
        pair_probes = checkpoint(
            map_cogroups(affected_pairs, cell_splits, ["cell"], tree.meetings, schema)
        )
        min_probes = (
            pair_probes.groupBy("link")
            .agg(*named_columns(needed="min(needed)"))
            .toArrow()["needed"]
            .to_numpy()
        )
        probes = max(tree.least_probes, probes_for_recall(min_probes, tree.recall))
        if 2 * probes**2 > tree.fanout:
            return indexed_vectors

        child_members = _assign_to_children(
            tree, lookup_join(members, parent_cells, ["cell"]), cell_splits, probes
        )
        if 2 * _estimate_comparisons(
            _cell_sizes(child_members)
        ) > _estimate_comparisons(cell_splits):
            return indexed_vectors
        unsplit_members = lookup_join(
            members.drop("embedding"), parent_cells, ["cell"], "left_anti"
        )
        cells = (
            child_members.unionByName(unsplit_members)
            .groupBy("fingerprint")
            .agg(*named_columns(cells="sort_array(collect_set(cell))"))
        )
        indexed_vectors = stored(
            indexed_vectors.drop("cells").join(cells, "fingerprint"), "filed-vectors"
        )
        pair_cells = pair_probes.where(f"needed <= {probes}").drop("needed")
