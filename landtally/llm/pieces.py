"""Pre-tokenization: split a batch of texts into the pieces that a byte-level BPE tokenizer encodes separately."""

import numpy as np
import pyarrow as pa
import tiktoken

from landtally.llm.words import split_bytes, text_bytes

# Each match of this pattern is one piece. The constants below mirror its contractions and character classes.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_CHAR_CLASS_PATTERNS = (r"\p{L}", r"\p{N}", r"\s")
_WHITESPACE_CLASS = 1 + _CHAR_CLASS_PATTERNS.index(r"\s")


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to 1-based character class id, or 0 if no class matches.

    Regex engines support different Unicode versions, so the table is built with tiktoken's own engine.
    """
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    class_table = np.zeros(0x110000, np.uint8)
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for class_id, pattern in enumerate(_CHAR_CLASS_PATTERNS, start=1):
        matcher = tiktoken.Encoding(
            "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        class_table[
            _code_points(bytes(matcher.encode_ordinary(all_chars)).decode())
        ] = class_id
    return class_table


def pretokenize(
    texts: pa.Array, class_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return all matches of ``PRETOKENIZE_PATTERN`` as bytes, and the offsets that delimit each text's matches."""
    data, offsets = text_bytes(texts)
    code_points = _code_points(data.tobytes().decode())
    char_offsets = np.append(np.flatnonzero(data >> 6 != 0b10), len(data))
    char_classes = class_table[code_points]
    text_starts = np.searchsorted(char_offsets, offsets)

    is_start = np.zeros(len(code_points) + 1, bool)
    is_start[1:-1] = char_classes[1:] != char_classes[:-1]
    is_start[text_starts] = False
    # The last whitespace character before non-whitespace is its own piece or, if it is a space, prefixes the next one.
    last_whitespace = np.flatnonzero((char_classes == _WHITESPACE_CLASS) & is_start[1:])
    is_start[last_whitespace] = is_start[text_starts] = True
    is_start[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    remaining_chars = (
        text_starts[np.searchsorted(text_starts, apostrophes, "right")] - apostrophes
    )
    for suffix in _CONTRACTIONS:
        matches = apostrophes[remaining_chars > len(suffix)]
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

    starts = np.flatnonzero(is_start)
    return split_bytes(data, char_offsets[starts]), np.searchsorted(starts, text_starts)
