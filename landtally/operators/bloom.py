"""Bloom filter pre-filtering that drops unmatched rows before a join shuffles them.

A report needs a tenth of a table's labels, and the geometries of the remaining rows account for most of the table's
bytes. Spark only injects its own runtime filter when the lookup is a simple filtered scan of a few megabytes.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from landtally.functions.sql import Sql
from landtally.limits import KEY_FILTER_BYTES
from landtally.operators.frames import named_columns
from landtally.operators.skew import is_marked_for_broadcast, lookup_join
from landtally.workspace import (
    get_max_broadcast_bytes,
    checkpoint,
    prepare_lookup_with_count,
)

_FILTER_WORD_COLUMNS = [f"filter_word_{word_idx}" for word_idx in range(8)]
_HASHED_BLOCK_BYTES = 112

# The false positive rate is about 0.1% at the target number of keys per block, and about two in three for a full block.
_KEYS_PER_BLOCK, _KEYS_OF_A_FULL_BLOCK = 32, 192


class BloomFilter:
    """A split-block Bloom filter (Putze, Sanders and Singler, 2007) over the rows of ``keys``.

    A key sets one bit in each of the eight words of its block. The filter is a table of at most ``blocks`` rows, built
    by partial aggregation and probed by a broadcast join, so probing stays in whole-stage codegen and needs no shuffle.
    """

    def __init__(self, keys: DataFrame, blocks: int):
        self._types = dict(keys.dtypes)
        key_columns = ", ".join(keys.columns)
        self._block = f"pmod(xxhash64({key_columns}, true), {blocks})"
        self._bits = {
            word: f"shiftleft(1L, int(shiftright(xxhash64({key_columns}), {6 * word_idx}) & 63))"
            for word_idx, word in enumerate(_FILTER_WORD_COLUMNS)
        }
        word_aggs = named_columns(
            **{word: f"bit_or({bit})" for word, bit in self._bits.items()}
        )
        self._table = broadcast(
            checkpoint(
                keys.groupBy(*named_columns(filter_block=self._block)).agg(*word_aggs)
            )
        )

    def sift(self, df: DataFrame, or_else: Sql = "false") -> DataFrame:
        """Keep the rows whose key is in the filter or that satisfy ``or_else``, plus a few false positives."""
        if not self._types.items() <= set(df.dtypes):
            raise TypeError(
                f"keys of other types hash differently; the rows must have {self._types}"
            )
        may_match = " AND ".join(
            f"{word} & {bit} != 0" for word, bit in self._bits.items()
        )
        probed = df.join(self._table, expr(f"filter_block = {self._block}"), "left")
        return probed.where(f"({may_match}) OR ({or_else})").drop(
            "filter_block", *_FILTER_WORD_COLUMNS
        )


class SelectiveLookup:
    """A ``lookup`` with few rows per key, materialized for joins with tables in which most keys do not match.

    The lookup is broadcast if its measured size allows. Otherwise a size-bounded ``BloomFilter`` is applied before a
    shuffle join that salts hot keys. The filter is skipped when there are too many keys for it to be selective.
    """

    def __init__(self, lookup: DataFrame, keys: list[str]):
        self._keys, self._filter = keys, None
        self._lookup, row_count = prepare_lookup_with_count(lookup)
        max_blocks = (
            get_max_broadcast_bytes(lookup.sparkSession, KEY_FILTER_BYTES)
            // _HASHED_BLOCK_BYTES
        )
        if (
            not is_marked_for_broadcast(self._lookup)
            and row_count < max_blocks * _KEYS_OF_A_FULL_BLOCK
        ):
            self._filter = BloomFilter(
                self._lookup.select(*keys),
                min(math.ceil(row_count / _KEYS_PER_BLOCK), max_blocks),
            )

    def join(self, df: DataFrame, or_else: Sql | None = None) -> DataFrame:
        """Inner join with the lookup. With ``or_else``, left join; unmatched rows that fail it may be dropped."""
        filtered = self._filter.sift(df, or_else or "false") if self._filter else df
        return lookup_join(
            filtered, self._lookup, self._keys, "left" if or_else else "inner"
        )
