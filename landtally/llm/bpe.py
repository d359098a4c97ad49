"""Batch encoding and decoding with a byte-level BPE tokenizer file.

Such a tokenizer never merges across an **anchor**: a space followed by a visible character. The spans between
anchors can be encoded independently, which allows caching them and repairing text that was split at other positions.
"""

import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from landtally.batches.ragged import start_offsets
from landtally.llm.hashing import GOLDEN_RATIO_64, leading_bytes
from landtally.llm.words import text_bytes

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Each worker caches 2 ** cache_bits spans, at 48 bytes each.
DEFAULT_CACHE_BITS = 19

# The split pattern of the byte-level pre-tokenizer.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# tiktoken is several times faster, but is only used for short spans of code points below U+0500, whose character
# classes are the same in all Unicode versions. This is the UTF-8 lead byte of U+0500.
_MIN_AMBIGUOUS_LEAD_BYTE = 0xD4
_MAX_FAST_PATH_LENGTH = 256

_MAX_CACHED_BYTES = 23
_MAX_CACHED_IDS = 11


def _build_byte_decoder() -> dict[int, int]:
    """Map each character of a byte-level vocabulary to the byte it represents."""
    printable = [byte for byte in range(256) if re.match(r"[!-~¡-¬®-ÿ]", chr(byte))]
    non_printable = sorted(set(range(256)) - set(printable))
    return {byte: byte for byte in printable} | {
        256 + index: byte for index, byte in enumerate(non_printable)
    }


def _range_indices(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges that begin at ``starts`` and have lengths ``counts``."""
    return np.repeat(starts - start_offsets(counts), counts) + np.arange(counts.sum())


class ByteBpeTokenizer:
    """Encodes and decodes exactly as the ``tokenizers`` library does, without adding special tokens."""

    def __init__(self, definition: str, cache_bits: int = DEFAULT_CACHE_BITS):
        config = json.loads(definition)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        is_plain_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer["use_regex"]
            and not pre_tokenizer["add_prefix_space"]
        )
        has_whitespace_tokens = any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
        if (
            model["type"] != "BPE"
            or config["normalizer"]
            or not is_plain_byte_level
            or has_whitespace_tokens
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        self._definition = definition
        self._cache_bits = cache_bits
        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        byte_decoder = _build_byte_decoder()
        bytes_by_id = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in model["vocab"].items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        vocab = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]
        self._spellings = pa.array(vocab, pa.large_binary())
        self.id_type = np.dtype("<u2" if len(vocab) <= 1 << 16 else "<u4")
        self.token_bytes = np.array([len(token) for token in vocab])

        self._visible = np.arange(256) > 0x20
        self._visible[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(token.encode()[0] for token in self.special_ids),
            ]
        ] = False
        self.starts_at_anchor = np.array(
            [len(s) > 1 and s[0] == 0x20 and self._visible[s[1]] for s in vocab]
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _fast_tokenizer(self) -> tiktoken.Encoding:
        special = set(self.special_ids.values())
        ranks = {
            token: rank
            for rank, token in enumerate(self._spellings.to_pylist())
            if token and rank not in special
        }
        return tiktoken.Encoding(
            "byte-bpe",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.special_ids,
        )

    @cached_property
    def _cache(self) -> tuple[np.ndarray, np.ndarray]:
        """Direct-mapped cache. Each slot holds a span packed into three uint64s, and its token count followed by its ids."""
        num_slots = 1 << self._cache_bits
        return np.zeros((num_slots, 3), np.uint64), np.zeros(
            (num_slots, 1 + _MAX_CACHED_IDS), self.id_type
        )

    def _encode_stretches(
        self, data: np.ndarray, lengths: np.ndarray, is_anchored: np.ndarray
    ) -> np.ndarray:
        """Encode concatenated spans into token ids. Consecutive anchored spans are batched into one tokenizer call."""
        starts = start_offsets(lengths)
        is_fast_path = (lengths <= _MAX_FAST_PATH_LENGTH) & (
            np.maximum.reduceat(data, starts) < _MIN_AMBIGUOUS_LEAD_BYTE
        )
        batch_starts = np.flatnonzero(
            np.append(True, ~is_anchored[1:] | (is_fast_path[1:] != is_fast_path[:-1]))
        )
        bounds = [*starts[batch_starts].tolist(), len(data)]
        raw = data.tobytes()
        ids = []
        for start, end, use_fast_path in zip(
            bounds, bounds[1:], is_fast_path[batch_starts].tolist()
        ):
            text = raw[start:end].decode()
            if use_fast_path:
                ids.append(
                    self._fast_tokenizer.encode_to_numpy(
                        text, allowed_special="all", disallowed_special=()
                    )
                )
            else:
                ids.append(
                    np.array(
                        self._tokenizer.encode(text, add_special_tokens=False).ids,
                        np.uint32,
                    )
                )
        return np.concatenate(ids).astype(self.id_type)

    def _remember(
        self, slots: np.ndarray, keys: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> None:
        cached_keys, cached_ids = self._cache
        cacheable = np.flatnonzero(
            (keys[:, 2] >> 56 <= _MAX_CACHED_BYTES) & (counts <= _MAX_CACHED_IDS)
        )
        slots, first_indices = np.unique(slots[cacheable], return_index=True)
        selected = cacheable[first_indices]
        cached_keys[slots], cached_ids[slots, 0] = keys[selected], counts[selected]
        target_indices = _range_indices(
            slots * cached_ids.shape[1] + 1, counts[selected]
        )
        cached_ids.reshape(-1)[target_indices] = ids[
            _range_indices(start_offsets(counts)[selected], counts[selected])
        ]

    def _cache_keys(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each span's cache slot and key: its leading bytes and length packed into three uint64s."""
        lengths = ends - starts
        keys = np.zeros((len(starts), 3), np.uint64)
        keys[:, 0] = leading_bytes(data, starts, ends)
        for part in (1, 2):
            long_spans = np.flatnonzero(
                (lengths > 8 * part) & (lengths <= _MAX_CACHED_BYTES)
            )
            keys[long_spans, part] = leading_bytes(
                data, starts[long_spans] + 8 * part, ends[long_spans]
            )
        keys[:, 2] |= np.minimum(lengths, 255).astype(np.uint64) << 56
        hashes = (keys[:, 2] * GOLDEN_RATIO_64 + keys[:, 1]) * GOLDEN_RATIO_64 + keys[
            :, 0
        ]
        return (
            (hashes ^ (hashes >> 29)) * GOLDEN_RATIO_64 >> (64 - self._cache_bits)
        ).view(np.int64), keys

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        data, offsets = text_bytes(texts)
        spaces = np.flatnonzero(data[:-1] == 0x20)
        is_anchor = np.zeros(len(data) + 1, bool)
        is_anchor[spaces] = self._visible[data[spaces + 1]]
        is_anchor[offsets - 1] = False
        is_boundary = is_anchor.copy()
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)

        slots, keys = self._cache_keys(data, bounds[:-1], bounds[1:])
        key_diff = self._cache[0].take(slots, axis=0) ^ keys
        entries = self._cache[1].take(slots, axis=0)
        misses = np.flatnonzero(key_diff[:, 0] | key_diff[:, 1] | key_diff[:, 2])
        counts = entries[:, 0].astype(np.int64)
        id_offsets = np.arange(1, entries.size, entries.shape[1])
        id_buffer = entries.reshape(-1)
        if len(misses):
            starts = bounds[misses]
            lengths = bounds[misses + 1] - bounds[misses]
            new_ids = self._encode_stretches(
                data[_range_indices(starts, lengths)], lengths, is_anchor[starts]
            )
            ends = np.searchsorted(
                np.cumsum(self.token_bytes[new_ids]), np.cumsum(lengths), "right"
            )
            counts[misses] = np.diff(ends, prepend=0)
            id_offsets[misses] = len(id_buffer) + ends - counts[misses]
            id_buffer = np.concatenate([id_buffer, new_ids])
            self._remember(slots[misses], keys[misses], new_ids, counts[misses])
        tokens_per_text = np.diff(
            np.append(0, np.cumsum(counts))[np.searchsorted(bounds, offsets)]
        )
        return id_buffer[_range_indices(id_offsets, counts)], tokens_per_text

    def spell(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Decode each list of token ids to raw bytes."""
        data, offsets = text_bytes(self._spellings.take(ids))
        bounds = offsets[np.append(0, np.cumsum(counts))]
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(counts),
            [None, pa.py_buffer(bounds), pa.py_buffer(data)],
        )

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Decode each list of token ids to text. Invalid UTF-8 bytes become replacement characters."""
        return [
            raw.decode(errors="replace") for raw in self.spell(ids, counts).to_pylist()
        ]


def broadcast_tokenizer(
    spark: SparkSession, path: str | None = None, cache_bits: int = DEFAULT_CACHE_BITS
) -> Broadcast:
    """Load and broadcast the tokenizer at ``path``, by default ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    return spark.sparkContext.broadcast(
        ByteBpeTokenizer(file.read_text(encoding="utf-8"), cache_bits)
    )
