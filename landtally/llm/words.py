"""Tokenize a batch of texts into hashed or dictionary-encoded words."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from landtally.llm.hashing import hash_spans

# A word is either anything between ASCII whitespace, or a run of letters, digits and non-ASCII characters.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ALNUM_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


class Words(NamedTuple):
    """The words of a batch of texts as flattened arrays, with the word count of each text."""

    hashes: np.ndarray
    counts: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class IndexedWords(NamedTuple):
    """The words of a batch of texts as indices into ``vocabulary``, with the word count of each text."""

    vocabulary: pa.Array
    numbers: np.ndarray
    counts: np.ndarray
    data: np.ndarray
    starts: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Null texts are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_runs(
    classes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and per-text counts of the runs of equal non-zero ``classes`` within each text."""
    is_boundary = np.zeros(len(classes) + 1, bool)
    np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    nonzero_runs = np.flatnonzero(classes[boundaries[:-1]] != 0)
    starts = boundaries[nonzero_runs]
    return (
        starts,
        boundaries[nonzero_runs + 1],
        np.diff(np.searchsorted(starts, offsets)),
    )


def match_bytes(data: np.ndarray, pattern: str) -> np.ndarray:
    """Return a mask of the bytes that match ``pattern`` when read as single characters."""
    table = bytes(
        match is not None
        for match in map(re.compile(pattern).match, map(chr, range(256)))
    )
    return np.frombuffer(data.tobytes().translate(table), bool)


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive ``offsets``, which must be ascending."""
    buffers = [None, pa.py_buffer(np.asarray(offsets, np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _find_lowercase_word_spans(texts: pa.Array, pattern: str) -> tuple[np.ndarray, ...]:
    data, offsets = text_bytes(texts)
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    return data, *find_runs(match_bytes(data, pattern), offsets)


def split_words(texts: pa.Array, pattern: str) -> Words:
    """Split ``texts`` into hashed words, lowercasing ASCII only. ``pattern`` is one of the two word patterns above."""
    data, starts, ends, counts = _find_lowercase_word_spans(texts, pattern)
    return Words(hash_spans(data, starts, ends), counts, data, starts, ends)


def index_words(texts: pa.Array, pattern: str) -> IndexedWords:
    """Like ``split_words``, but dictionary-encode the words instead of hashing them."""
    data, starts, ends, counts = _find_lowercase_word_spans(texts, pattern)
    words_and_separators = split_bytes(
        data, np.append(np.column_stack([starts, ends]), len(data))
    )
    encoded = words_and_separators.take(
        np.arange(0, len(words_and_separators), 2)
    ).dictionary_encode()
    return IndexedWords(
        encoded.dictionary, encoded.indices.to_numpy(), counts, data, starts
    )
