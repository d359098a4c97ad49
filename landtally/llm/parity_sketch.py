"""Shingle sets and their parity sketches.

A parity sketch XORs each shingle into one position. Shingles that two sets share cancel out, and each of the
others changes one position, so the Hamming distance of two sketches is at most the size of the symmetric
difference. Two forms are used:

* a **bit sketch** has one bit per position and is small enough for pairwise comparison;
* a **segmented sketch** has a 64-bit segment per position, so collisions are rare and segments can serve as join
  keys. If two sets differ by at most ``slack`` shingles, they agree on at least one of any ``slack + 1`` segments.

The number of segments depends on the size **band**, which spans one power of two to the next. A pair is compared in
the band of its smaller set, so a set is also sketched for each lower band that could contain a similar set.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from landtally.batches.ragged import start_offsets, parent_indices, expand_ranges
from landtally.llm.hashing import distinct_per_list, hash_ngrams, mix64, run_starts
from landtally.llm.words import WHITESPACE_WORD_PATTERN, split_words

_MIN_BAND = 5
_BITS_PER_SHINGLE = 4


class ShingleSets(NamedTuple):
    """Sorted sets of shingle hashes, stored as one flat array plus the size of each set."""

    shingles: np.ndarray
    sizes: np.ndarray

    def pick(self, indices: np.ndarray) -> "ShingleSets":
        return ShingleSets(
            self.shingles[
                expand_ranges(start_offsets(self.sizes)[indices], self.sizes[indices])[
                    1
                ]
            ],
            self.sizes[indices],
        )

    def fingerprints(self) -> np.ndarray:
        """Return two 64-bit checksums per set, which together identify it."""
        ends = np.cumsum(self.sizes)
        prefix_sums = [
            np.append(np.uint64(0), np.cumsum(values))
            for values in (self.shingles, mix64(self.shingles))
        ]
        return np.stack(
            [sums[ends] - sums[ends - self.sizes] for sums in prefix_sums], axis=1
        )


class SegmentedSketches(NamedTuple):
    """The set index, band, slack and non-empty segment count of each sketch, with all ``keys`` in one flat array."""

    owner: np.ndarray
    band: np.ndarray
    slack: np.ndarray
    filled: np.ndarray
    keys: np.ndarray


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash the distinct ``width``-word shingles of each text. A shorter text yields one, or none if it has no words."""
    words = split_words(texts, WHITESPACE_WORD_PATTERN)
    padded_sizes = words.counts + width - 1
    padded = np.zeros(padded_sizes.sum(), np.uint64)
    padded[expand_ranges(start_offsets(padded_sizes), words.counts)[1]] = words.hashes
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return ShingleSets(
        *distinct_per_list(
            hash_ngrams(padded, width)[
                expand_ranges(start_offsets(padded_sizes), counts)[1]
            ],
            counts,
        )
    )


def get_size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the exponent of the smallest power of two greater than each size, with a minimum of ``_MIN_BAND``."""
    return np.maximum(np.frexp(sizes)[1], _MIN_BAND).astype(np.int64)


def build_segmented_sketches(
    sets: ShingleSets, threshold: Fraction
) -> SegmentedSketches:
    """Sketch each non-empty set for every band in which it can reach the Jaccard ``threshold``."""
    numerator, denominator = threshold.as_integer_ratio()
    min_band = get_size_band(-(-sets.sizes * numerator // denominator))
    set_idx, band = expand_ranges(
        min_band, (get_size_band(sets.sizes) - min_band + 1) * (sets.sizes > 0)
    )
    sizes = sets.sizes[set_idx]
    max_size = (1 << band) - 1
    slack = np.minimum(sizes, max_size) * (denominator - numerator) // numerator
    # Use 1.5x the segments that the pigeonhole principle requires, so that empty segments can be ignored.
    num_segments = (
        16 + 3 * max_size * (denominator - numerator) // (2 * numerator)
    ).astype(np.uint64)

    sketch_idx, shingle_idx = expand_ranges(start_offsets(sets.sizes)[set_idx], sizes)
    shingles = sets.shingles[shingle_idx]
    starts = run_starts(sketch_idx, ((shingles >> 32) * num_segments[sketch_idx]) >> 32)
    keys = mix64(
        np.bitwise_xor.reduceat(shingles, starts)
        + band.astype(np.uint64)[sketch_idx[starts]]
    )
    return SegmentedSketches(
        set_idx,
        band,
        slack,
        np.bincount(sketch_idx[starts], minlength=len(set_idx)),
        keys,
    )


def build_bit_sketches(sets: ShingleSets, band: int) -> np.ndarray:
    """Return a row of 64-bit words per set, with enough bits for the sets in ``band`` and their candidate matches."""
    num_words = (_BITS_PER_SHINGLE << band) // 64
    sketches = np.zeros((len(sets.sizes), num_words), np.uint64)
    word_idx = (sets.shingles >> 6).view(np.int64) % num_words
    np.bitwise_xor.at(
        sketches,
        (parent_indices(sets.sizes), word_idx),
        np.uint64(1) << (sets.shingles & 63),
    )
    return sketches
