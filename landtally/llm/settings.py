"""Group texts with their exact and near duplicates, so that corpus statistics count each independent text once.

A **context group** (the ``setting`` column) is a connected component of similar texts. Two texts are similar if they
share roughly half or more of their word bigrams, which is far looser than a deduplication threshold. Similarity is
estimated with MinHash LSH: each text in a band bucket is compared with the text that has the bucket's minimum key.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from landtally.batches.ragged import start_offsets
from landtally.llm.frames import Columns, lists_from_counts
from landtally.llm.hashing import GOLDEN_RATIO_64, mix64
from landtally.llm.words import ALNUM_WORD_PATTERN, split_words
from landtally.operators.bloom import SelectiveLookup
from landtally.operators.components import with_component
from landtally.operators.frames import named_columns
from landtally.operators.skew import lookup_join
from landtally.workspace import checkpoint

_BANDS, _BAND_WIDTH = 16, 3
_MINHASH_MULTIPLIERS = mix64(np.arange(1, _BANDS * _BAND_WIDTH + 1)).astype(
    np.uint32
) | np.uint32(1)


def compute_signatures(texts: pa.Array) -> Columns:
    """Return each text's word count (``words``) and MinHash ``signature``, which is empty for texts with no words."""
    words = split_words(texts, ALNUM_WORD_PATTERN)
    starts = start_offsets(words.counts)[words.counts > 0]
    prev_hashes = np.roll(words.hashes, 1)
    prev_hashes[starts] = 0
    bigram_hashes = mix64(prev_hashes * GOLDEN_RATIO_64 + words.hashes).astype(
        np.uint32
    )
    minhashes = np.column_stack(
        [
            np.minimum.reduceat(bigram_hashes * multiplier, starts) ^ multiplier
            for multiplier in _MINHASH_MULTIPLIERS
        ]
    )
    signatures = lists_from_counts(
        minhashes.view(np.int32).ravel(), len(_MINHASH_MULTIPLIERS) * (words.counts > 0)
    )
    return {"words": words.counts, "signature": signatures}


def with_context_groups(texts: DataFrame) -> DataFrame:
    """Replace the ``signature`` of each distinct ``text_key`` with ``setting``, the minimum key in its context group."""
    signatures = texts.select("text_key", "signature").where("size(signature) > 0")
    band_exprs = ", ".join(
        f"xxhash64(slice(signature, {1 + band * _BAND_WIDTH}, {_BAND_WIDTH}))"
        for band in range(_BANDS)
    )
    band_hashes = signatures.selectExpr(
        "text_key", f"explode(array({band_exprs})) AS band"
    )
    shared_buckets = (
        band_hashes.groupBy("band")
        .agg(*named_columns(target="min(text_key)", texts="count(*)"))
        .where("texts > 1")
    )
    collisions = (
        SelectiveLookup(shared_buckets, ["band"])
        .join(band_hashes)
        .where("text_key != target")
    )
    candidate_pairs = checkpoint(
        collisions.select("text_key", "target").distinct().join(signatures, "text_key")
    )
    links = (
        lookup_join(candidate_pairs, signatures.toDF("target", "other"), ["target"])
        .where("2 * size(array_intersect(signature, other)) >= size(signature)")
        .selectExpr("text_key AS source", "target", "target AS place")
    )
    return with_component(texts.drop("signature"), "text_key", links, "setting")
