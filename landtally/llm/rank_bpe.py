"""tiktoken-compatible byte-level BPE from a token rank file, run as DuckDB queries inside each partition.

Each task opens an in-memory database with the merge table. A word is expanded to one row per token position, and a
recursive query merges the leftmost lowest-rank pair in every word until no merges remain. Decoding concatenates the
tokens' bytes in position order. Texts are never shuffled, and each task keeps a size-limited cache of encoded words so
that repeated words are not re-encoded.
"""

import base64
import os
from collections.abc import Callable, Generator, Iterator
from contextlib import closing, suppress
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from landtally.batches.ragged import list_lengths, to_bool_mask, expand_ranges
from landtally.llm.frames import (
    Batches,
    Columns,
    lists_from_counts,
    map_batches,
    slice_batches,
    select_texts,
)
from landtally.llm.hashing import run_starts
from landtally.llm.pieces import build_char_class_table, pretokenize
from landtally.llm.words import text_bytes

DEFAULT_FILE = "byte_bpe_multi_50k.tiktoken"

# A rank and two positions are packed into one 64-bit integer, so min() selects the leftmost lowest-rank pair.
_RANK_BITS = 21
_RANK_MASK = (1 << _RANK_BITS) - 1

_MERGE_PAIRS_SQL = f"""
WITH RECURSIVE tokens(word, start, stop, token, next_token, is_final) AS (
    SELECT word, start, start + 1, token, next_token, false FROM single_bytes
    UNION ALL (
        WITH lowest AS (
            SELECT word, min((((rank::BIGINT << {_RANK_BITS}) | start) << {_RANK_BITS}) | stop) AS packed
            FROM tokens JOIN merges USING (token, next_token)
            WHERE NOT is_final
            GROUP BY word),
        pairs AS (
            SELECT word,
                (packed >> {2 * _RANK_BITS})::INTEGER AS merged,
                ((packed >> {_RANK_BITS}) & {_RANK_MASK})::INTEGER AS left_start,
                (packed & {_RANK_MASK})::INTEGER AS right_start
            FROM lowest)
        SELECT word,
            IF(start = right_start, left_start, start),
            stop,
            IF(start = right_start, merged, token),
            IF(stop = left_start, merged, next_token),
            merged IS NULL
        FROM tokens LEFT JOIN pairs USING (word)
        WHERE NOT is_final AND start IS DISTINCT FROM left_start))
SELECT word, token FROM tokens WHERE is_final ORDER BY word, start
"""

# Token bytes are hex-encoded because a token may not be valid UTF-8 and string_agg only accepts text.
_DECODE_RUNS_SQL = """
SELECT text,
    unhex(string_agg(list_aggregate(list_select(getvariable('spellings'), places), 'string_agg', ''), '' ORDER BY run))
FROM runs GROUP BY text ORDER BY text
"""

_SLICE_BYTES = 2 << 20
_POSITIONS_PER_QUERY = 1 << 18
_REMEMBERED_BYTES = 32 << 20
_WINDOW_BYTES = 128
_IDS_PER_RUN = 64
_ID_LIST_TYPE = pa.list_(pa.int32())


def load_ranks(path: str | None = None) -> dict[str, Any]:
    """Load the ``RankTokenizer`` lookup tables from a file with a base64 token and its rank (token id) on each line."""
    lines = (
        Path(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }
    if (
        any(bytes([byte]) not in ranks for byte in range(256))
        or max(ranks.values()) > _RANK_MASK
    ):
        raise ValueError(
            f"a rank file must have a token for every byte and no rank above {_RANK_MASK}"
        )
    merges = [
        (ranks[token[:split_idx]], ranks[token[split_idx:]], rank)
        for token, rank in ranks.items()
        for split_idx in range(1, len(token))
        if token[:split_idx] in ranks and token[split_idx:] in ranks
    ]
    token_by_rank = {rank: token for token, rank in ranks.items()}
    return {
        "spellings": pa.array(
            [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)],
            pa.large_binary(),
        ),
        "merges": pa.table(
            [*np.array(merges, np.int32).reshape(-1, 3).T],
            ["token", "next_token", "rank"],
        ),
        "classes": build_char_class_table(),
    }


def _encode_in_windows(
    word: bytes, ids: list[int], token_lengths: np.ndarray
) -> Generator[bytes, list[int], None]:
    """Encode a long word into ``ids`` in place, yielding short spans and receiving their encodings via ``send``.

    A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is (Berglund and van der Merwe,
    2023). Each span therefore overlaps the previous tokens, doubling the overlap until its first token is unchanged.
    """
    for start in range(0, len(word), _WINDOW_BYTES):
        overlap = 2
        while True:
            span_ids = yield word[
                start - token_lengths[ids[-overlap:]].sum() : start + _WINDOW_BYTES
            ]
            if overlap >= len(ids) or span_ids[0] == ids[-overlap]:
                break
            overlap *= 2
        ids[-overlap:] = span_ids


class RankTokenizer:
    """Encodes and decodes batches of texts using a private, single-threaded, in-memory DuckDB database."""

    def __init__(self, spellings: pa.Array, merges: pa.Table, classes: np.ndarray):
        self._spellings = spellings
        self._classes = classes
        self._token_bytes = pc.binary_length(spellings).fill_null(0).to_numpy()
        self._byte_ids = self._ids_of(
            pa.array([bytes([byte]) for byte in range(256)], pa.large_binary())
        ).to_numpy()
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(merges).create("merges")
        self._database.register(
            "vocabulary",
            pa.table({"token": np.arange(len(spellings)), "spelling": spellings}),
        )
        self._database.execute(
            "SET VARIABLE spellings = (SELECT list(hex(spelling) ORDER BY token) FROM vocabulary)"
        )
        self._forget()

    def close(self) -> None:
        self._database.close()

    def _ids_of(self, tokens: pa.Array) -> pa.Array:
        return pc.index_in(tokens, self._spellings)

    def _forget(self) -> None:
        """Reset the cache to the vocabulary, whose words tiktoken encodes whole even if no merges produce them."""
        self._known_words = self._spellings.drop_null()
        self._known_ids = lists_from_counts(
            self._ids_of(self._known_words), np.ones(len(self._known_words), int)
        )

    def _query(self, sql: str, **tables: Columns) -> pa.Table:
        for name, columns in tables.items():
            self._database.register(name, pa.table(columns))
        return self._database.sql(sql).to_arrow_table()

    def _contract(self, spans: pa.Array) -> pa.Array:
        """Apply BPE merges to each span and return its token ids. The cost is quadratic in the span length."""
        encoded = [pa.array([], _ID_LIST_TYPE)]
        for batch in slice_batches(
            [pa.record_batch({"text": spans})], _POSITIONS_PER_QUERY
        ):
            data, offsets = text_bytes(batch["text"])
            word_idx, start = (
                arr.astype(np.int32)
                for arr in expand_ranges(np.zeros(len(batch), int), np.diff(offsets))
            )
            tokens = self._byte_ids[data]
            next_tokens = pa.array(np.roll(tokens, -1), mask=np.roll(start, -1) == 0)
            positions = {
                "word": word_idx,
                "start": start,
                "token": tokens,
                "next_token": next_tokens,
            }
            word_idx, tokens = (
                column.to_numpy()
                for column in self._query(_MERGE_PAIRS_SQL, single_bytes=positions)
            )
            encoded.append(lists_from_counts(tokens, np.bincount(word_idx)))
        return pa.concat_arrays(encoded)

    def _walk(
        self, words: list[bytes], span_cache: dict[bytes, list[int]]
    ) -> list[list[int]]:
        """Encode long words window by window, batching spans across words and memoizing them in ``span_cache``."""
        encoded = [[] for _ in words]
        encoders = [
            _encode_in_windows(word, ids, self._token_bytes)
            for word, ids in zip(words, encoded)
        ]
        pending = {encoder: next(encoder) for encoder in encoders}
        while pending:
            uncached = list(set(pending.values()) - span_cache.keys())
            span_cache.update(
                zip(
                    uncached,
                    self._contract(pa.array(uncached, pa.large_binary())).to_pylist(),
                )
            )
            ready, pending = pending, {}
            for encoder, span in ready.items():
                with suppress(StopIteration):
                    while span in span_cache:
                        span = encoder.send(span_cache[span])
                    pending[encoder] = span
        return encoded

    def _contract_long(self, words: list[bytes]) -> pa.Array:
        """Encode long words. A first pass over adjacent window pairs caches nearly all spans in a few queries."""
        span_cache, stride = {}, _WINDOW_BYTES
        self._walk(
            [
                word[i : i + 2 * stride]
                for word in words
                for i in range(0, len(word) - stride, stride)
            ],
            span_cache,
        )
        return pa.array(self._walk(words, span_cache), _ID_LIST_TYPE)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``words``, encoding and caching any that are not already cached."""
        if self._known_words.nbytes + self._known_ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        cache_idx = np.full(len(words), -1)
        cache_to_word_idx = pc.index_in(self._known_words, words)
        cache_idx[cache_to_word_idx.drop_null().to_numpy()] = np.flatnonzero(
            to_bool_mask(cache_to_word_idx.is_valid())
        )
        is_long = pc.binary_length(words).to_numpy() > _WINDOW_BYTES
        short_idx = np.flatnonzero((cache_idx < 0) & ~is_long)
        long_idx = np.flatnonzero((cache_idx < 0) & is_long)
        uncached_idx = np.append(short_idx, long_idx)
        cache_idx[uncached_idx] = len(self._known_words) + np.arange(len(uncached_idx))
        encoded = self._contract(words.take(short_idx)), self._contract_long(
            words.take(long_idx).to_pylist()
        )
        self._known_words = pa.concat_arrays(
            [self._known_words, words.take(uncached_idx)]
        )
        self._known_ids = pa.concat_arrays([self._known_ids, *encoded])
        return self._known_ids.take(cache_idx)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        pieces, offsets = pretokenize(texts, self._classes)
        words = pieces.dictionary_encode()
        ids_per_piece = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids_per_piece.offsets.take(offsets), ids_per_piece.values
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes. Null lists yield empty bytes, and null or unknown ids are skipped."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        counts = list_lengths(id_lists)
        text_idx, run_idx = expand_ranges(
            np.zeros_like(counts), np.maximum(-(-counts // _IDS_PER_RUN), 1)
        )
        run_lengths = np.minimum(
            counts[text_idx] - run_idx * _IDS_PER_RUN, _IDS_PER_RUN
        )
        vocab_indices = lists_from_counts(
            np.maximum(ids.astype(np.int64), -1) + 1, run_lengths
        )
        _, decoded = self._query(
            _DECODE_RUNS_SQL,
            runs={"text": text_idx, "run": run_idx, "places": vocab_indices},
        )
        return decoded.combine_chunks().fill_null(b"")


def _map_with_tokenizer(
    rows: DataFrame,
    path: str | None,
    step: Callable[[RankTokenizer, Batches], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    broadcast_tables = rows.sparkSession.sparkContext.broadcast(load_ranks(path))

    def process_partition(batches: Batches) -> Iterator[Columns]:
        with closing(RankTokenizer(**broadcast_tables.value)) as tokenizer:
            yield from step(tokenizer, batches)

    return map_batches(rows, process_partition, f"doc_id bigint, {schema}")


def map_encoded(
    documents: DataFrame,
    step: Callable[[RankTokenizer, pa.Array], Columns],
    schema: str,
    path: str | None = None,
) -> DataFrame:
    """Like ``encode_by_ranks``, but ``step`` maps the token ids to the columns of ``schema`` within the same task."""

    def encode_batches(tokenizer: RankTokenizer, batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            yield {
                "doc_id": batch["doc_id"],
                **step(tokenizer, tokenizer.encode(batch["text"])),
            }

    return _map_with_tokenizer(select_texts(documents), path, encode_batches, schema)


def encode_by_ranks(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Return each ``doc_id`` with the ``token_ids`` of its full text, encoded using the rank file at ``path``.

    The file defaults to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR`` and must be trained with ``pieces.PRETOKENIZE_PATTERN``.
    Special tokens are encoded as ordinary text. When pairs have equal rank, the leftmost is merged first.

    Null or empty text yields no ids. Encoding time is linear in word length. Each input row produces one output row,
    including duplicates and rows with a null id. Empty input produces no rows, and other columns are never read.
    """
    return map_encoded(
        documents,
        lambda tokenizer, ids: {"token_ids": ids},
        "token_ids array<int>",
        path,
    )


def decode_by_ranks(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """Return each ``doc_id`` with its ``token_ids`` decoded to bytes in the ``decoded`` column.

    The result is the original text in UTF-8 if the ids encode a complete text. A null or empty list yields empty bytes,
    and null or unknown ids are skipped. Rows are handled as in ``encode_by_ranks``.
    """

    def decode_batches(tokenizer: RankTokenizer, batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            starts = run_starts(
                np.cumsum(list_lengths(batch["token_ids"])) // _POSITIONS_PER_QUERY
            )
            for chunk in map(batch.slice, starts, np.diff(starts, append=len(batch))):
                yield {
                    "doc_id": chunk["doc_id"],
                    "decoded": tokenizer.decode(chunk["token_ids"]),
                }

    rows = encoded.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id",
        "CAST(token_ids AS ARRAY<BIGINT>) AS token_ids",
    )
    return _map_with_tokenizer(rows, path, decode_batches, "decoded binary")
