"""Vectorized 64-bit hashing and hash lookups."""

from collections.abc import Iterable, Iterator

import numpy as np

from landtally.batches.ragged import start_offsets, expand_ranges

# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_COUNT_BUFFER_SIZE = 1 << 22
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], dtype=np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to an integer array."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def leading_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Read the first eight bytes of each span of ``data`` as a zero-padded, little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return windows[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span of ``data``."""
    lengths = ends - starts
    hashes = (
        mix64(leading_bytes(data, starts, ends))
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) // 8
    span_idx, chunk_idx = expand_ranges(np.ones_like(long_spans), extra_chunk_counts)
    chunks = leading_bytes(
        data, starts[long_spans][span_idx] + 8 * chunk_idx, ends[long_spans][span_idx]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(mix64(chunks) + chunk_idx.astype(np.uint64) * GOLDEN_RATIO_64),
        start_offsets(extra_chunk_counts),
    )
    return mix64(hashes)


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    num_ngrams = max(len(hashes) - width + 1, 0)
    ngrams = hashes[:num_ngrams].copy()
    for offset in range(1, width):
        ngrams *= GOLDEN_RATIO_64
        ngrams += hashes[offset : offset + num_ngrams]
    return mix64(ngrams)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    sorted_values = np.sort(values)
    starts = run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def iter_partial_counts(
    arrays: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield partial counts of the hashes in ``arrays``, flushing only when the buffer is full or the input ends."""
    buffer = [np.empty(0, np.uint64)]
    for hashes in arrays:
        if sum(map(len, buffer)) >= _COUNT_BUFFER_SIZE:
            yield count_values(np.concatenate(buffer))
            buffer = []
        buffer.append(hashes)
    yield count_values(np.concatenate(buffer))


def distinct_per_list(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each list in the flattened ``values``. Return the remaining values and list lengths."""
    values, ends = values.copy(), np.cumsum(counts)
    for start, end in zip((ends - counts).tolist(), ends.tolist()):
        values[start:end].sort()
    distinct_idx = run_starts(
        values, np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    )
    return values[distinct_idx], np.diff(np.searchsorted(distinct_idx, ends), prepend=0)


class HashIndex:
    """An index over sorted, distinct hash ``keys``, bucketed by their high bits for constant-time lookups."""

    def __init__(self, keys: np.ndarray):
        bits = max(16, (2 * len(keys)).bit_length())
        self._shift = 64 - bits
        self._keys = np.append(keys, np.uint64(2**64 - 1))
        bucket_sizes = np.bincount(
            (keys >> self._shift).view(np.int64), minlength=1 << bits
        )
        self._first = start_offsets(bucket_sizes).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of each hash in the keys, or -1 if it is not found."""
        positions = self._first[(hashes >> self._shift).view(np.int64)].astype(np.int64)
        pending = np.flatnonzero(self._keys[positions] < hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._keys[positions[pending]] < hashes[pending]]
        return np.where(
            (self._keys[positions] == hashes) & (positions < len(self._keys) - 1),
            positions,
            -1,
        )
