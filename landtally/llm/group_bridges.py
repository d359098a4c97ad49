"""Find the edges between groups of shingle sets, where each group is already known to be connected.

Each set probes with its ``slack + 1`` rarest segments. Many edited copies of one text produce dense candidate pairs, so
the pairs are never materialized: segments only determine which blocks of sets are compared. Each task filters a pair
of blocks by the Hamming bound on their bit sketches, verifies the remaining pairs, and returns only the edges that
merge groups.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from landtally.batches.ragged import (
    list_lengths,
    struct_field_arrays,
    start_offsets,
    to_bool_mask,
)
from landtally.llm.frames import (
    Batches,
    Columns,
    to_uint64_hashes,
    lists_from_counts,
    map_batches,
    map_groups,
)
from landtally.llm.parity_sketch import (
    ShingleSets,
    get_size_band,
    build_bit_sketches,
    build_segmented_sketches,
)
from landtally.operators.frames import with_columns, named_columns
from landtally.operators.skew import lookup_join, pair_join, with_group_totals
from landtally.workspace import broadcast_if_small, checkpoint

_SHINGLES_PER_BLOCK = 1 << 18


def find_bridge_candidates(
    sets: DataFrame, components: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the sets that share enough shingles with other groups to have a cross-group edge.

    ``reach`` is an upper bound on the size of a matching set.
    """
    numerator, denominator = threshold.as_integer_ratio()
    set_components = sets.select("set_id").join(
        components.toDF("set_id", "component"), "set_id", "left"
    )
    members = broadcast_if_small(
        with_columns(set_components, component="coalesce(component, set_id)")
    )
    shingles = sets.join(members, "set_id").selectExpr(
        "set_id", "component", "n_shingles", "explode(shingles) AS key"
    )
    cross_group_keys = (
        shingles.groupBy("key")
        .agg(*named_columns(contested="min(component) != max(component)"))
        .where("contested")
    )
    return (
        shingles.join(
            broadcast_if_small(cross_group_keys.select("key")), "key", "left_semi"
        )
        .groupBy("set_id", "component", "n_shingles")
        .agg(*named_columns(shared="count(*)"))
        .where(f"{denominator} * shared >= {numerator} * n_shingles")
        .selectExpr(
            "* EXCEPT (shared)",
            f"{numerator + denominator} * shared DIV {numerator} - n_shingles AS reach",
        )
    )


def _compute_segment_keys(threshold: Fraction, batches: Batches) -> Iterator[Columns]:
    """Yield each sketch's join keys and the number of keys it must probe with.

    Two similar sets can match solely on empty segments only if neither has more non-empty segments than its slack.
    These few sparse sets also use their shingles as join keys.
    """
    for batch in (
        full_batch.slice(start, 256)
        for full_batch in batches
        for start in range(0, len(full_batch), 256)
    ):
        sets = ShingleSets(
            to_uint64_hashes(batch["shingles"].flatten()),
            list_lengths(batch["shingles"]),
        )
        sketches = build_segmented_sketches(sets, threshold)
        yield {
            "set_id": batch["set_id"].take(sketches.owner),
            "band": sketches.band,
            "probes": sketches.slack + 1,
            "keys": lists_from_counts(sketches.keys, sketches.filled),
        }
        sparse_idx = np.unique(sketches.owner[sketches.filled <= sketches.slack])
        yield {
            "set_id": batch["set_id"].take(sparse_idx),
            "band": np.zeros_like(sparse_idx),
            "probes": sets.sizes[sparse_idx],
            "keys": batch["shingles"].take(sparse_idx),
        }


def _find_probed_segments(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return a row per probed segment and set containing it, with ``is_probe`` marking the sets that probe with it.

    For any pair, the set in the smaller group is the probe side. Segments that cannot produce a match count toward the
    required number of probes at no cost.
    """
    group_ranks = candidates.groupBy("component").agg(
        *named_columns(rank="struct(count(*) AS members, component)")
    )
    ranked = broadcast_if_small(
        lookup_join(candidates, group_ranks, ["component"]).drop("component")
    )
    segment_keys = map_batches(
        sets.join(ranked, "set_id", "left_semi").select("set_id", "shingles"),
        partial(_compute_segment_keys, threshold),
        "set_id bigint, band int, probes bigint, keys array<bigint>",
    )
    segments = checkpoint(segment_keys.join(ranked, "set_id")).selectExpr(
        "* EXCEPT (keys)", "explode(keys) AS key"
    )
    key_stats = segments.groupBy("key").agg(
        *named_columns(holders="count(*)", top="max(rank)", smallest="min(n_shingles)")
    )
    rarity_expr = "row_number() OVER (PARTITION BY set_id, band ORDER BY IF(promising, holders, 0), key)"
    with_stats = with_columns(
        lookup_join(segments, key_stats, ["key"]),
        promising="top > rank AND smallest <= reach",
    )
    flagged = checkpoint(
        with_columns(with_stats, rarity=rarity_expr).selectExpr(
            "key",
            "holders",
            "top",
            "set_id",
            "rank",
            "reach",
            "rarity <= probes AND promising AS is_probe",
        )
    )
    return lookup_join(
        flagged,
        flagged.where("is_probe").select("key").distinct(),
        ["key"],
        "left_semi",
    )


def _compare_blocks(threshold: Fraction, task: Batches) -> Columns:
    """Compare a task's probe sets with its other sets and return enough verified edges to merge all matching groups."""
    rows, (numerator, denominator) = (
        pa.concat_batches(list(task)),
        threshold.as_integer_ratio(),
    )
    sets = ShingleSets(
        to_uint64_hashes(rows["shingles"].flatten()), list_lengths(rows["shingles"])
    )
    shingles = np.split(sets.shingles, start_offsets(sets.sizes)[1:])
    max_match_size = rows["reach"].to_numpy()
    is_probe = to_bool_mask(rows["is_probe"])
    rank = np.unique(
        np.stack(struct_field_arrays(rows["rank"])), axis=1, return_inverse=True
    )[1]
    group_ids, edges = rank.copy(), []
    for band in np.unique(get_size_band(sets.sizes[is_probe])):
        probes = np.flatnonzero(is_probe & (get_size_band(sets.sizes) == band))
        candidates = np.flatnonzero(
            ~is_probe
            & (sets.sizes <= max_match_size[probes].max())
            & (max_match_size >= sets.sizes[probes].min())
        )
        candidate_sketches = build_bit_sketches(sets.pick(candidates), band)
        for probe, sketch in zip(probes, build_bit_sketches(sets.pick(probes), band)):
            eligible = np.flatnonzero(
                (rank[candidates] > rank[probe])
                & (group_ids[candidates] != group_ids[probe])
            )
            distances = np.bitwise_count(candidate_sketches[eligible] ^ sketch).sum(
                axis=1, dtype=np.int64
            )
            excess = (denominator + numerator) * distances - (
                denominator - numerator
            ) * (sets.sizes[probe] + sets.sizes[candidates[eligible]])
            pending = candidates[eligible][excess <= 0][np.argsort(excess[excess <= 0])]
            while len(pending):
                candidate, pending = pending[0], pending[1:]
                overlap = len(
                    np.intersect1d(
                        shingles[probe], shingles[candidate], assume_unique=True
                    )
                )
                if (denominator + numerator) * overlap >= numerator * (
                    sets.sizes[probe] + sets.sizes[candidate]
                ):
                    edges.append((probe, candidate))
                    group_ids[group_ids == group_ids[probe]] = group_ids[candidate]
                    pending = pending[group_ids[pending] != group_ids[candidate]]
    source, target = rows["set_id"].to_numpy()[
        np.array(edges, np.int64).reshape(-1, 2).T
    ]
    return {"source": source, "target": target, "place": target}


def find_cross_group_edges(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Partition the sets that contain probed segments into blocks, and compare the blocks that share such a segment.

    Each set is assigned to a block of the largest group containing its most frequent segment, which co-locates likely
    matches.
    """
    probed_segments = checkpoint(_find_probed_segments(candidates, sets, threshold))
    assignments = probed_segments.groupBy("set_id", "rank", "reach").agg(
        *named_columns(
            home="max(struct(holders, top)).top.component", is_probe="bool_or(is_probe)"
        )
    )
    with_block_counts = with_group_totals(
        checkpoint(assignments),
        ["home"],
        blocks=f"ceil(sum(reach) / {_SHINGLES_PER_BLOCK})",
    )
    set_blocks = checkpoint(
        with_columns(
            with_block_counts, block="xxhash64(home, pmod(xxhash64(set_id), blocks))"
        ).drop("home", "blocks")
    )
    segment_blocks = probed_segments.select("key", "set_id", "is_probe").join(
        set_blocks.select("set_id", "block"), "set_id"
    )
    block_keys = checkpoint(
        segment_blocks.groupBy("key", "block").agg(
            *named_columns(is_probe="bool_or(is_probe)")
        )
    )
    probe_side = block_keys.where("is_probe").drop("is_probe")
    index_side = block_keys.selectExpr("key", "block AS other")
    block_pairs = checkpoint(
        pair_join(probe_side, index_side, ["key"]).select("block", "other").distinct()
    )
    task_members = pair_join(
        set_blocks.where("is_probe"), block_pairs, ["block"]
    ).unionByName(
        pair_join(
            with_columns(set_blocks, is_probe="false").withColumnRenamed(
                "block", "other"
            ),
            block_pairs,
            ["other"],
        )
    )
    tasks = (
        sets.select("set_id", "shingles")
        .join(broadcast_if_small(task_members), "set_id")
        .groupBy("block", "other")
    )
    return map_groups(
        tasks,
        partial(_compare_blocks, threshold),
        "source bigint, target bigint, place bigint",
    )
