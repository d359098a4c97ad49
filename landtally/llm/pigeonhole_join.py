"""Self-join on the sketch segments of a corpus, used to prune sets that cannot have a near-duplicate.

Segments are packed into a few bytes each and shuffled to buckets by value. Each bucket finds the segments shared by
multiple sketches and emits only a match count per sketch, so pairs of sets are never materialized.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from landtally.batches.ragged import to_struct_array
from landtally.llm.frames import (
    Batches,
    Columns,
    lists_from_counts,
    map_groups,
    map_texts,
    slice_batches,
)
from landtally.llm.hashing import HashIndex, mix64, run_starts, count_values
from landtally.llm.parity_sketch import (
    SegmentedSketches,
    build_segmented_sketches,
    shingle_sets,
)
from landtally.llm.words import text_bytes
from landtally.operators.frames import named_columns

_PACKED_SLICE_BYTES = 4 << 20
_TEXT_BYTES_PER_BUCKET = 8 << 20
_MIN_BUCKETS = 128

# Shuffle record for a segment: the low 32 bits of its key (the high bits select the bucket) and its sketch id.
_SEGMENT_DTYPE = np.dtype([("key", "<u4"), ("holder", "<u8")])
_MAX_BUFFERED_SEGMENTS = 1 << 21
# Sentinel ``holder`` value meaning that some other sketch also contains the segment.
_OTHER_SKETCH_ID = 0


def _sketch_ids(fingerprints: np.ndarray, sketches: SegmentedSketches) -> np.ndarray:
    return mix64(fingerprints[sketches.owner, 0] + sketches.band.astype(np.uint64))


def _profile_batch(width: int, threshold: Fraction, batch: pa.RecordBatch) -> Columns:
    sets = shingle_sets(batch["text"], width)
    fingerprints = sets.fingerprints()
    sketches = build_segmented_sketches(sets, threshold)
    sketch_ids = _sketch_ids(fingerprints, sketches).view(np.int64)
    sketch_stats = to_struct_array(
        sketch_id=sketch_ids, filled=sketches.filled, slack=sketches.slack
    )
    return {
        "n_shingles": sets.sizes,
        "fingerprint": [fingerprint.tobytes() for fingerprint in fingerprints],
        "sketches": lists_from_counts(
            sketch_stats, np.bincount(sketches.owner, minlength=len(batch))
        ),
    }


def compute_set_profiles(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Replace each ``text`` with the ``n_shingles``, ``fingerprint`` and ``sketches`` metadata of its shingle set."""
    schema = (
        "doc_id bigint, row_key string, n_shingles bigint, fingerprint binary,"
        " sketches array<struct<sketch_id: bigint, filled: bigint, slack: bigint>>"
    )
    return map_texts(texts, partial(_profile_batch, width, threshold), schema)


def _extract_segments(
    texts: pa.Array, width: int, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Sketch the texts and return the key and sketch id of every non-empty segment."""
    sets = shingle_sets(texts, width)
    sketches = build_segmented_sketches(sets, threshold)
    return sketches.keys, np.repeat(
        _sketch_ids(sets.fingerprints(), sketches), sketches.filled
    )


def _pack_segments(
    width: int, threshold: Fraction, buckets: int, batch: pa.RecordBatch
) -> Columns:
    """Partition the batch's segments into buckets and return one packed row per bucket.

    To avoid skew, a hot key (more than two occurrences in this batch) is sent to its own bucket only once, and its
    matches are partitioned by sketch id instead. A passage in many documents thus adds one entry per batch to a bucket.
    """
    distinct_texts = slice_batches([pa.record_batch({"text": batch["text"].unique()})])
    extracted = [
        _extract_segments(chunk["text"], width, threshold) for chunk in distinct_texts
    ]
    keys, sketch_ids = map(np.concatenate, zip(*extracted))
    distinct_keys, counts = count_values(keys)
    hot_keys = distinct_keys[counts > 2]
    is_hot = HashIndex(hot_keys).find(keys) >= 0

    partition_keys = np.concatenate(
        [np.where(is_hot, sketch_ids, keys), sketch_ids[is_hot], hot_keys]
    )
    segments = np.full(len(partition_keys), _OTHER_SKETCH_ID, _SEGMENT_DTYPE)
    segments["key"], segments["holder"][: len(keys)] = (
        np.concatenate([keys, keys[is_hot], hot_keys]),
        sketch_ids,
    )
    bucket_ids = ((partition_keys >> 32) % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts = run_starts(bucket_ids[order])
    bucket_segments = np.split(segments[order], starts)[1:]
    packed = {
        name: [group[name].tobytes() for group in bucket_segments]
        for name in _SEGMENT_DTYPE.names
    }
    return {"bucket": bucket_ids[order[starts]], **packed}


def _has_duplicate_key(segments: np.ndarray) -> np.ndarray:
    run_lengths = np.diff(run_starts(segments["key"]), append=len(segments))
    return np.repeat(run_lengths > 1, run_lengths)


def _deduplicate_segments(segments: np.ndarray) -> np.ndarray:
    """Sort segments by key and drop duplicates. Most keys are unique, so only ties need a secondary sort."""
    keys_with_index = np.sort(
        segments["key"].astype(np.uint64) << 32
        | np.arange(len(segments), dtype=np.uint64)
    )
    segments = segments[keys_with_index.astype(np.uint32)]
    is_tied = _has_duplicate_key(segments)
    segments[is_tied] = segments[is_tied][
        np.lexsort((segments["holder"][is_tied], segments["key"][is_tied]))
    ]
    return segments[run_starts(segments["key"], segments["holder"])]


def _count_matched_segments(packs: Batches) -> Columns:
    """Count, for each sketch, the segments in this bucket that it shares with another sketch."""
    buffered = [np.empty(0, _SEGMENT_DTYPE)]
    for batch in packs:
        if sum(map(len, buffered[1:])) > _MAX_BUFFERED_SEGMENTS:
            buffered = [_deduplicate_segments(np.concatenate(buffered))]
        columns = [
            text_bytes(batch[name])[0].view(_SEGMENT_DTYPE[name])
            for name in _SEGMENT_DTYPE.names
        ]
        buffered.append(np.rec.fromarrays(columns, _SEGMENT_DTYPE))
    segments = _deduplicate_segments(np.concatenate(buffered))
    return dict(
        zip(
            ("sketch_id", "matched"),
            count_values(segments["holder"][_has_duplicate_key(segments)]),
        )
    )


def find_candidate_rows(
    profiles: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the ``row_key`` of each profile that has a sketch with at most ``slack`` unmatched segments.

    ``oddity`` is the lowest fraction of unmatched segments among those sketches.
    """
    total_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    pack_batch = partial(
        _pack_segments,
        width,
        threshold,
        max(_MIN_BUCKETS, total_bytes // _TEXT_BYTES_PER_BUCKET),
    )
    packed = map_texts(
        texts.select("text"),
        pack_batch,
        "bucket bigint, key binary, holder binary",
        _PACKED_SLICE_BYTES,
    )
    match_counts = map_groups(
        packed.groupBy("bucket"),
        _count_matched_segments,
        "sketch_id bigint, matched bigint",
    )
    return (
        profiles.selectExpr("row_key", "inline(sketches)")
        .join(
            match_counts.groupBy("sketch_id").agg(
                *named_columns(matched="sum(matched)")
            ),
            "sketch_id",
            "left",
        )
        .where("filled - coalesce(matched, 0) <= slack")
        .groupBy("row_key")
        .agg(
            *named_columns(oddity="greatest(min(1 - coalesce(matched, 0) / filled), 0)")
        )
    )
