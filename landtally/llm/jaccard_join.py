"""An exact self-join on the Jaccard similarity of word shingles, using parity sketches.

Documents with identical shingle sets collapse into one node. The distinct sets go through three stages, none of which
introduces false negatives:

1. **Pigeonhole join.** Sketch segments are joined by value within their size band. A set with more unmatched segments
   than its slack cannot match any other set and is pruned. This eliminates most of a corpus while shuffling only a few
   bytes per segment.
2. **Star clustering.** For a few of its segments, each remaining set is verified against the most representative set
   containing that segment. This connects a near-duplicate group of any size with a linear number of comparisons.
3. **Cross-group edges.** Sets that still share enough shingles with *other* groups are joined to them on their
   segments, filtered by the Hamming distance of their bit sketches, and verified.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by, to_json

from landtally.batches.ragged import start_offsets, expand_ranges
from landtally.llm.frames import (
    Columns,
    pack_keyed_rows,
    select_keyed_texts,
    lists_from_counts,
    map_texts,
    stored,
    exclude_by_row_key,
)
from landtally.llm.group_bridges import find_cross_group_edges, find_bridge_candidates
from landtally.llm.parity_sketch import build_segmented_sketches, shingle_sets
from landtally.llm.pigeonhole_join import compute_set_profiles, find_candidate_rows
from landtally.operators.components import connected_components
from landtally.operators.frames import with_columns, named_columns
from landtally.operators.skew import lookup_join, with_group_totals
from landtally.workspace import broadcast_if_small, checkpoint, checkpoint_with_metrics

_STAR_SEGMENTS = 8


def _compute_set_features(
    width: int, threshold: Fraction, batch: pa.RecordBatch
) -> Columns:
    sets = shingle_sets(batch["text"], width)
    sketches = build_segmented_sketches(sets, threshold)
    sketch_idx, key_idx = expand_ranges(
        start_offsets(sketches.filled), np.minimum(sketches.filled, _STAR_SEGMENTS)
    )
    return {
        "n_shingles": sets.sizes,
        "shingles": lists_from_counts(*sets),
        "star_keys": lists_from_counts(
            sketches.keys[key_idx],
            np.bincount(sketches.owner[sketch_idx], minlength=len(batch)),
        ),
    }


def _materialize_shingle_sets(
    texts: DataFrame, candidates: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Materialize the shingle set of each row in ``candidates`` and assign it a unique ``set_id``."""
    sets = map_texts(
        texts.join(broadcast_if_small(candidates), "row_key").withColumnRenamed(
            "doc_id", "node"
        ),
        partial(_compute_set_features, width, threshold),
        "node bigint, row_key string, oddity double, n_shingles bigint, shingles array<bigint>,"
        " star_keys array<bigint>",
    )
    return stored(
        with_columns(sets, set_id="monotonically_increasing_id()"), "shingle-sets"
    )


def _star_candidate_pairs(sets: DataFrame) -> DataFrame:
    set_keys = sets.selectExpr("set_id", "node", "oddity", "explode(star_keys) AS key")
    centres = set_keys.groupBy("key").agg(
        *named_columns(centre="min(struct(oddity, node, set_id)).set_id")
    )
    pairs = lookup_join(set_keys, centres, ["key"]).where("set_id != centre")
    return pairs.select("set_id", "centre").distinct()


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs that meet the threshold as edges. AQE splits the skewed partition of a star's centre."""
    numerator, denominator = threshold.as_integer_ratio()
    set_shingles = sets.select("set_id", "shingles")
    return (
        set_shingles.join(broadcast_if_small(pairs), "set_id")
        .join(set_shingles.toDF("centre", "others"), "centre")
        .where(
            f"{numerator + denominator}L * size(array_intersect(shingles, others))"
            f" >= {numerator}L * (size(shingles) + size(others))"
        )
        .selectExpr("set_id AS source", "centre AS target", "centre AS place")
    )


def _find_set_components(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the connected components of the sets that have at least one edge."""
    star_components = checkpoint(
        connected_components(
            _verify_pairs(_star_candidate_pairs(sets), sets, threshold)
        )
    )
    candidates, metrics = checkpoint_with_metrics(
        find_bridge_candidates(sets, star_components, threshold), count="count(*)"
    )
    if not metrics["count"]:
        return star_components
    cross_group_edges, metrics = checkpoint_with_metrics(
        find_cross_group_edges(candidates, sets, threshold), count="count(*)"
    )
    if not metrics["count"]:
        return star_components
    star_edges = star_components.selectExpr(
        "node AS source", "component AS target", "component AS place"
    )
    return connected_components(star_edges.unionByName(cross_group_edges))


def cluster_by_jaccard(
    documents: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``row_key`` for each row.

    A document's shingles are its distinct ``width``-word n-grams, after splitting on whitespace and lowercasing ASCII
    letters; a shorter text is a single shingle. Two documents match if their Jaccard similarity is greater than or
    equal to ``threshold``, and ``component_id`` is the minimum id in the resulting connected component.

    A text that is null or has no words never matches. Neither does a row with a null id, whose ``component_id`` is
    null. Rows that share an id are treated as separate documents.
    """
    if not 0.5 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must be above 0.5 and at most 1, and the width at least 1"
        )
    ratio = Fraction(threshold).limit_denominator(10_000)
    texts = select_keyed_texts(documents)
    profiles = checkpoint(compute_set_profiles(texts, width, ratio))
    nodes = checkpoint(
        profiles.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            *named_columns(
                node="min(doc_id)",
                row_key="min_by(row_key, doc_id)",
                sketches="first(sketches)",
            )
        )
    )
    sets = _materialize_shingle_sets(
        texts, find_candidate_rows(nodes, texts, width, ratio), width, ratio
    )
    matched_sets = sets.select("set_id", "node", "row_key").join(
        _find_set_components(sets, ratio).toDF("set_id", "group"), "set_id"
    )
    canonical_ids = with_group_totals(
        checkpoint(matched_sets), ["group"], leader="min(node)"
    ).select("row_key", "leader")
    labelled_nodes = nodes.join(canonical_ids.distinct(), "row_key", "left").select(
        "fingerprint", "leader", "node"
    )
    return lookup_join(
        profiles.drop("sketches"), labelled_nodes, ["fingerprint"], "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "IF(doc_id IS NULL, NULL, coalesce(leader, node, doc_id)) AS component_id",
        "row_key",
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the document with the lowest id in each ``cluster_by_jaccard`` cluster, preserving all columns.

    Rows with the same id and text are deduplicated to one row. Documents with no match are all kept.
    """
    duplicate_keys = checkpoint(
        cluster_by_jaccard(documents, width, threshold)
        .groupBy("row_key")
        .agg(*named_columns(leads="every(doc_id <=> component_id)", repeats="count(*)"))
        .where("NOT leads OR repeats > 1")
    )
    exact_duplicates = pack_keyed_rows(documents).join(
        broadcast_if_small(duplicate_keys.where("leads").select("row_key")), "row_key"
    )
    deduplicated = exact_duplicates.groupBy("row_key").agg(
        min_by("document", to_json("document")).alias("document")
    )
    return exclude_by_row_key(documents, duplicate_keys).union(
        deduplicated.select("document.*")
    )
