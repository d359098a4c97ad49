"""Tokenise texts into single-script words and hash their character n-grams."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landtally.batches.ragged import start_offsets, expand_ranges
from landtally.llm.hashing import hash_spans
from landtally.llm.words import find_runs

# Inclusive code point ranges of each script's Unicode blocks. All other letters map to OTHER_SCRIPT.
SCRIPT_RANGES = {
    "latin": [(0x0041, 0x02AF), (0x0300, 0x036F), (0x1E00, 0x1EFF)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "tamil": [(0x0B80, 0x0BFF)],
    "telugu": [(0x0C00, 0x0C7F)],
    "thai": [(0x0E00, 0x0E7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "ethiopic": [(0x1200, 0x139F)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x2FA1F)],
}
# Script IDs start at 1 and follow the order above; 0 is reserved for word separators.
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
NUM_SCRIPT_IDS = OTHER_SCRIPT + 1

NGRAM_LENGTHS = (1, 2, 3)
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script ID. Combining marks count as word characters of their script."""
    is_letter = np.strings.isalpha(np.arange(0x110000, dtype="<u4").view("<U1"))
    table = (is_letter * OTHER_SCRIPT).astype(np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        code_points = [
            code_point
            for first, last in blocks
            for code_point in range(first, last + 1)
        ]
        table[
            [
                code_point
                for code_point in code_points
                if unicodedata.category(chr(code_point))[0] in "LM"
            ]
        ] = script_id
    return table


class ScriptWords(NamedTuple):
    """The words of a batch, as spans into its lowercased code ``points``. ``offsets`` marks the text boundaries."""

    points: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray
    scripts: np.ndarray
    hashes: np.ndarray

    def features(
        self, word_indices: np.ndarray, hash_bits: int
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Hash the character n-grams of the selected words into feature buckets.

        Returns one array per n-gram length, with a bucket for each position, and the number of positions per word.
        Words are padded at both ends. The leading pad's unigram is uninformative, so the whole-word hash replaces it.
        """
        lengths = self.ends[word_indices] - self.starts[word_indices]
        parent_words, positions = expand_ranges(self.starts[word_indices], lengths)
        padded = np.zeros(len(positions) + 2 * len(word_indices) + 2, np.uint32)
        padded[np.arange(len(positions)) + 2 * parent_words + 1] = self.points[
            positions
        ]
        is_ngram_start = np.ones(len(padded) - 2, bool)
        is_ngram_start[np.cumsum(lengths + 2) - 1] = False
        ngram_hashes = np.zeros(len(is_ngram_start), np.uint32)
        buckets = []
        for n in NGRAM_LENGTHS:
            ngram_hashes = (
                (ngram_hashes ^ ngram_hashes >> 15)
                + padded[n - 1 :][: len(is_ngram_start)]
                + n
            ) * _NGRAM_HASH_MULTIPLIER
            buckets.append(
                (ngram_hashes[is_ngram_start] >> (32 - hash_bits)).astype(np.int64)
            )
        buckets[0][start_offsets(lengths + 1)] = self.hashes[word_indices] >> (
            64 - hash_bits
        )
        return buckets, lengths + 1


def split_words_by_script(texts: pa.Array, script_table: np.ndarray) -> ScriptWords:
    """Split each text into runs of same-script letters, using a lookup table from ``build_script_table``."""
    lowercased = pc.utf8_lower(texts.fill_null("")).to_pylist()
    code_points = np.frombuffer("".join(lowercased).encode("utf-32-le"), "<u4")
    offsets = np.cumsum([0, *map(len, lowercased)])
    script_ids = script_table.take(code_points)
    starts, ends, counts = find_runs(script_ids, offsets)
    hashes = hash_spans(
        (code_points ^ code_points >> 16).astype("<u2").view(np.uint8),
        2 * starts,
        2 * ends,
    )
    return ScriptWords(
        code_points, offsets, starts, ends, counts, script_ids[starts], hashes
    )
