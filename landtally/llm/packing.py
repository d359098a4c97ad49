"""Varint encoding of integer lists as compact binary values, with seven payload bits per byte.

A Spark array costs eight bytes per element in every shuffle and is converted element by element. As varints, most
counts and gaps fit in one byte, and the JVM only has to copy them.
"""

import numpy as np
import pyarrow as pa

from landtally.llm.words import split_bytes, text_bytes

_VARINT_PAYLOAD_BITS = 7
_CONTINUATION_BIT = 1 << _VARINT_PAYLOAD_BITS


def pack_lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Encode lists of non-negative integers, given as flattened ``values`` and ``lengths``, as one binary value each."""
    max_bytes = max(
        1, -(-int(values.max(initial=0)).bit_length() // _VARINT_PAYLOAD_BITS)
    )
    encoded = np.zeros((len(values), max_bytes), np.uint8)
    byte_counts = np.zeros(len(values), np.uint8)
    pending = slice(None)
    for byte_idx in range(max_bytes):
        has_more = values >= _CONTINUATION_BIT
        encoded[pending, byte_idx] = values.astype(
            np.uint8
        ) % _CONTINUATION_BIT + has_more * np.uint8(_CONTINUATION_BIT)
        byte_counts[pending] += 1
        values = values[has_more] >> _VARINT_PAYLOAD_BITS
        pending = np.flatnonzero(encoded[:, byte_idx] >= _CONTINUATION_BIT)
    offsets = np.append(0, np.cumsum(byte_counts, dtype=np.int64))[
        np.append(0, np.cumsum(lengths, dtype=np.int64))
    ]
    return split_bytes(
        encoded[np.arange(max_bytes, dtype=np.uint8) < byte_counts[:, None]], offsets
    )


def unpack_lists(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``packed`` into flattened values and list lengths. A null decodes to an empty list."""
    data, offsets = text_bytes(
        packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    )
    ends = np.flatnonzero(data < _CONTINUATION_BIT)
    values = data[ends].astype(np.int64)
    pending = np.flatnonzero(data[ends - 1] >= _CONTINUATION_BIT)
    lookback = 1
    while len(pending):
        values[pending] = (
            values[pending] << _VARINT_PAYLOAD_BITS
            | data[ends[pending] - lookback] % _CONTINUATION_BIT
        )
        lookback += 1
        pending = pending[data[ends[pending] - lookback] >= _CONTINUATION_BIT]
    return values, np.diff(np.searchsorted(ends, offsets))
