"""BPE encoding that deduplicates the chunks shared between documents, and decoding.

Content-defined chunking with a rolling hash picks boundaries that depend only on the preceding bytes, so duplicates
and quoted passages produce the same chunks at any offset. Documents without a shared chunk are encoded without a
shuffle. The rest are shuffled as chunks: identical chunks are co-located and encoded once, then regrouped by document.
A boundary may fall inside a word, so the tokens around it are re-encoded, extending outwards to the first positions
where the chunk's encoding is guaranteed to match that of the whole text.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from landtally.batches.ragged import (
    list_lengths,
    start_offsets,
    parent_indices,
    expand_ranges,
)
from landtally.limits import HOT_KEY_ROWS
from landtally.llm.bpe import ByteBpeTokenizer, broadcast_tokenizer
from landtally.llm.frames import (
    ROW_KEY_EXPR,
    Batches,
    Columns,
    BloomFilter,
    lists_from_counts,
    map_batches,
    map_texts,
    slice_batches,
    select_texts,
)
from landtally.llm.hashing import run_starts, hash_spans
from landtally.llm.words import text_bytes
from landtally.operators.frames import with_columns
from landtally.operators.skew import get_target_parallelism
from landtally.workspace import checkpoint_with_metrics

# The rolling hash covers sixteen bytes, built by doubling the window four times.
_WINDOW_STEPS = (1, 2, 4, 8)
_ROLLING_HASH_BASE = 0x9E3779B1

# Salting is not worthwhile for a chunk with this many occurrences or fewer.
_MIN_HOT_CHUNK_COUNT = 256


class TokenColumns(NamedTuple):
    """Per-document output columns: a ``schema`` and a function of the tokenizer, token ids and token counts."""

    schema: str
    compute: Callable[[ByteBpeTokenizer, np.ndarray, np.ndarray], Columns]

    def followed_by(self, other: "TokenColumns") -> "TokenColumns":
        first, second = self.compute, other.compute
        return TokenColumns(
            f"{self.schema}, {other.schema}",
            lambda *args: {**first(*args), **second(*args)},
        )


TOKEN_IDS = TokenColumns(
    "token_ids array<int>",
    lambda _, ids, counts: {"token_ids": lists_from_counts(ids, counts)},
)


class Chunks(NamedTuple):
    """Chunk ``i`` is ``data[cuts[i]:cuts[i + 1]]`` and belongs to text ``owner[i]``."""

    data: np.ndarray
    cuts: np.ndarray
    owner: np.ndarray
    hashes: np.ndarray


def split_into_chunks(texts: pa.Array, chunk_bytes: int) -> Chunks:
    """Split texts at character boundaries into chunks of about ``chunk_bytes``, using a polynomial rolling hash."""
    data, offsets = text_bytes(texts)
    rolling_hash = data * np.uint32(_ROLLING_HASH_BASE)
    for step in _WINDOW_STEPS:
        rolling_hash[step:] += rolling_hash[:-step] * np.uint32(
            pow(_ROLLING_HASH_BASE, step, 1 << 32)
        )
    split_points = (
        np.flatnonzero(rolling_hash[:-1] >= (1 << 32) - (1 << 32) // chunk_bytes) + 1
    )
    # A text's chunk boundaries must not depend on the previous text in the batch.
    min_chunk_bytes = max(2 * _WINDOW_STEPS[-1], chunk_bytes // 8)
    split_points = split_points[
        split_points - offsets[np.searchsorted(offsets, split_points, "right") - 1]
        >= min_chunk_bytes
    ]
    split_points = split_points[np.diff(split_points, prepend=0) >= min_chunk_bytes]
    while (
        is_continuation_byte := (data.take(split_points, mode="wrap") & 0xC0) == 0x80
    ).any():
        split_points += is_continuation_byte
    bounds = np.union1d(split_points, offsets)
    text_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
    return Chunks(data, bounds, text_idx, hash_spans(data, bounds[:-1], bounds[1:]))


class _ChunkFilters(NamedTuple):
    """Bloom filters for shared chunks, which occur more than once, and hot chunks, which are too frequent for one task."""

    chunk_bytes: int
    shared: BloomFilter
    hot: BloomFilter

    def cut(self, batch: pa.RecordBatch) -> tuple[Chunks, np.ndarray, np.ndarray]:
        """Return a batch's chunks, a mask of the shared chunks, and a mask of the texts that contain one."""
        chunks = split_into_chunks(batch["text"], self.chunk_bytes)
        is_shared = self.shared.may_hold(chunks.hashes)
        return (
            chunks,
            is_shared,
            np.bincount(chunks.owner[is_shared], minlength=len(batch)) > 0,
        )


def _build_chunk_filters(texts: DataFrame, chunk_bytes: int) -> _ChunkFilters:
    def hash_candidate_chunks(batch: pa.RecordBatch) -> Columns:
        chunks = split_into_chunks(batch["text"], chunk_bytes)
        return {"chunk_hash": chunks.hashes[np.diff(chunks.cuts) >= chunk_bytes // 2]}

    hashes = map_texts(texts.select("text"), hash_candidate_chunks, "chunk_hash bigint")
    duplicates, metrics = checkpoint_with_metrics(
        hashes.groupBy("chunk_hash").count().where("count > 1"), uses="sum(count)"
    )
    rows_per_task = max(
        (metrics["uses"] or 0) // get_target_parallelism(texts), _MIN_HOT_CHUNK_COUNT
    )
    hot_chunks = duplicates.where(
        f"count > {min(rows_per_task, HOT_KEY_ROWS.of(texts.sparkSession))}"
    )
    return _ChunkFilters(
        chunk_bytes,
        BloomFilter(duplicates.select("chunk_hash")),
        BloomFilter(hot_chunks.select("chunk_hash")),
    )


def _encode_unshared(
    tokenizer: Broadcast,
    sharing: Broadcast,
    output: TokenColumns,
    batch: pa.RecordBatch,
) -> Columns:
    unshared = batch.filter(~sharing.value.cut(batch)[2])
    return {
        "doc_id": unshared["doc_id"],
        **output.compute(tokenizer.value, *tokenizer.value.encode(unshared["text"])),
    }


def _build_chunk_rows(sharing: Broadcast, batch: pa.RecordBatch) -> Columns:
    """Return one row per chunk for the texts that have a shared chunk. Adjacent unshared chunks are merged."""
    chunks, is_shared, has_shared_chunk = sharing.value.cut(batch)
    starts = run_starts(
        chunks.owner, np.where(is_shared, np.arange(len(is_shared)), -1)
    )
    keep_mask = has_shared_chunk[chunks.owner[starts]]
    ends = np.append(starts, len(is_shared))[1:][keep_mask]
    starts = starts[keep_mask]
    text_idx = chunks.owner[starts]
    byte_starts = chunks.cuts[starts]
    byte_ends = chunks.cuts[ends]
    hashes = hash_spans(chunks.data, byte_starts, byte_ends)
    raw = chunks.data.tobytes()
    return {
        "doc_id": batch["doc_id"].take(text_idx),
        "home": batch["home"].take(text_idx),
        "position": byte_starts - chunks.cuts[np.searchsorted(chunks.owner, text_idx)],
        "chunk_hash": hashes,
        "scattered": ~is_shared[starts] | sharing.value.hot.may_hold(hashes),
        "text": [
            raw[start:end]
            for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
        ],
    }


def _encode_distinct(tokenizer: Broadcast, batch: pa.RecordBatch) -> Columns:
    distinct = batch["text"].dictionary_encode()
    ids, counts = tokenizer.value.encode(distinct.dictionary)
    packed = pa.array(
        [part.tobytes() for part in np.split(ids, start_offsets(counts))[1:]],
        pa.binary(),
    )
    return {"ids": packed.take(distinct.indices)}


def repair_chunk_boundaries(
    tokenizer: ByteBpeTokenizer,
    ids: np.ndarray,
    chunk_counts: np.ndarray,
    chunks_per_text: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Convert the token ids of separately encoded non-empty chunks into the ids and token counts of the whole texts.

    The window re-encoded around a chunk boundary expands, across whole chunks if needed, until both ends are anchors.
    """
    chunk_starts = start_offsets(chunk_counts)
    text_starts = chunk_starts[start_offsets(chunks_per_text)]
    is_boundary = np.append(tokenizer.starts_at_anchor[ids], True)
    is_boundary[text_starts] = True
    bounds = np.flatnonzero(is_boundary)
    id_offsets = bounds[:-1].copy()
    counts = np.diff(bounds)
    split_spans = np.unique(
        np.searchsorted(bounds, chunk_starts[~is_boundary[chunk_starts]]) - 1
    )
    windows = tokenizer.spell(
        ids[expand_ranges(id_offsets[split_spans], counts[split_spans])[1]],
        counts[split_spans],
    )
    repaired_ids, counts[split_spans] = tokenizer.encode(windows)
    id_offsets[split_spans] = len(ids) + start_offsets(counts[split_spans])
    tokens_per_text = np.add.reduceat(counts, np.searchsorted(bounds, text_starts))
    return (
        np.concatenate([ids, repaired_ids])[expand_ranges(id_offsets, counts)[1]],
        tokens_per_text,
    )


def _rebatch_by_document(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by the document key ``home`` so that no document is split between batches."""
    pending = []
    for batch in slice_batches(batches, column="ids"):
        last_doc_start = pc.index(batch["home"], batch["home"][-1]).as_py()
        if last_doc_start or (pending and pending[-1]["home"][-1] != batch["home"][0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_doc_start)])
            pending = []
        pending.append(batch.slice(last_doc_start))
    if pending:
        yield pa.concat_batches(pending)


def _reassemble_documents(
    tokenizer: Broadcast, output: TokenColumns, batches: Batches
) -> Iterator[Columns]:
    for batch in _rebatch_by_document(batches):
        doc_key = batch["home"].dictionary_encode().indices.to_numpy()
        position = batch["position"].to_numpy()
        # Duplicate rows have the same document key and chunks, so the nth copy of each chunk goes to the nth row.
        group_starts = run_starts(doc_key, position)
        copy_idx = (
            np.arange(len(batch))
            - group_starts[parent_indices(np.diff(group_starts, append=len(batch)))]
        )
        order = np.lexsort((position, copy_idx, doc_key))
        data, offsets = text_bytes(batch["ids"].take(order))
        id_type = tokenizer.value.id_type
        doc_starts = np.flatnonzero(position[order] == 0)
        ids, counts = repair_chunk_boundaries(
            tokenizer.value,
            data.view(id_type),
            np.diff(offsets) // id_type.itemsize,
            np.diff(doc_starts, append=len(batch)),
        )
        yield {
            "doc_id": batch["doc_id"].take(order[doc_starts]),
            **output.compute(tokenizer.value, ids, counts),
        }


def encode_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    chunk_bytes: int = 256,
    output: TokenColumns = TOKEN_IDS,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``token_ids``, identical to the result of encoding its text without chunking.

    ``output`` can replace the ids with columns computed from them in the same task. Null or empty text produces no
    ids. The literal text of a special token is encoded as that token. A chunk that is too frequent for one task is
    salted and encoded once per task.
    """
    spark = documents.sparkSession
    texts = select_texts(documents)
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    sharing = spark.sparkContext.broadcast(_build_chunk_filters(texts, chunk_bytes))
    schema = f"doc_id bigint, {output.schema}"
    key_schema = "doc_id bigint, home string, position bigint"

    chunks = map_texts(
        with_columns(texts, home=f"concat({ROW_KEY_EXPR}, ':', spark_partition_id())"),
        partial(_build_chunk_rows, sharing),
        f"{key_schema}, chunk_hash bigint, scattered boolean, text binary",
    )
    salted = with_columns(
        chunks,
        salt=f"IF(scattered, pmod(hash(home, position), {get_target_parallelism(texts)}), 0)",
    )
    by_chunk_hash = salted.repartition("chunk_hash", "salt").sortWithinPartitions(
        "chunk_hash"
    )
    encoded = map_texts(
        by_chunk_hash, partial(_encode_distinct, tokenizer), f"{key_schema}, ids binary"
    )
    by_document = encoded.repartition("home").sortWithinPartitions("home", "position")
    reassembled = map_batches(
        by_document, partial(_reassemble_documents, tokenizer, output), schema
    )
    return map_texts(
        texts, partial(_encode_unshared, tokenizer, sharing, output), schema
    ).unionByName(reassembled)


def decode_documents(
    encoded: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``text`` decoded from its ``token_ids``, including special tokens.

    A null array decodes to an empty string; null and out-of-vocabulary ids are skipped.
    """
    tokenizer = broadcast_tokenizer(encoded.sparkSession, tokenizer_path)
    valid_ids_expr = f"filter(token_ids, id -> id BETWEEN 0 AND {len(tokenizer.value.token_bytes) - 1}) AS token_ids"

    def decode(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            ids = batch["token_ids"]
            yield {
                "doc_id": batch["doc_id"],
                "text": tokenizer.value.decode(
                    ids.flatten().to_numpy(), list_lengths(ids)
                ),
            }

    return map_batches(
        encoded.selectExpr("doc_id", valid_ids_expr),
        decode,
        "doc_id bigint, text string",
    )
