"""Write a corpus as binary shards of token ids, pre-shuffled into training order.

Documents, each followed by the end-of-text token, are concatenated into one stream and split into fixed-length
sequences. A keyed permutation computes each sequence's **slot** (its position in training order), so there is no
global sort. Each shard holds a range of slots at a fixed stride: a reader scans the files sequentially and can resume
at any slot with one seek.

Texts are tokenized twice, the first time only to count tokens. That is cheaper than persisting the ids between the two
passes, and the ids are shuffled only once, directly to their shard.
"""

import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from landtally.batches.ragged import start_offsets, expand_ranges
from landtally.files import HadoopFolder
from landtally.llm.bpe import broadcast_tokenizer
from landtally.llm.frames import (
    Batches,
    Columns,
    select_keyed_texts,
    map_batches,
    map_texts,
)
from landtally.llm.hashing import mix64
from landtally.operators.frames import with_columns, named_columns
from landtally.operators.skew import get_target_parallelism
from landtally.workspace import broadcast_if_small, checkpoint

_FEISTEL_ROUNDS = 8
# The stream is split into this many ranges of roughly equal size; the prefix sum of their totals runs in one task.
_NUM_STREAM_RANGES = 1 << 14
# Tokenization dominates the run time, so use a larger cache than usual.
_CACHE_BITS = 20
_LAYOUT_FILE = "layout.json"


class ShardLayout(NamedTuple):
    """The metadata needed to read a set of shards."""

    tokens: int
    sequence_length: int
    shard_sequences: int
    id_type: str
    end_id: int
    key: str

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.id_type).itemsize

    def slots_of(self, shard: int) -> range:
        return range(
            shard * self.shard_sequences,
            min((shard + 1) * self.shard_sequences, self.sequences),
        )


def shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def permute(indices: np.ndarray, count: int, key: str) -> np.ndarray:
    """Map ``indices`` through the pseudorandom permutation of ``range(count)`` seeded by ``key``.

    A Feistel network permutes a domain whose size is the smallest power of four that covers ``count``. Out-of-range
    results are permuted again until they are in range (cycle walking), which takes under four passes on average.
    """
    half_bits = max(1, ((count - 1).bit_length() + 1) // 2)
    mask = (1 << half_bits) - 1
    round_keys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * _FEISTEL_ROUNDS), "<u8"
    )
    slots = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right + round_key) & mask)
        slots[pending] = left << half_bits | right
        pending = pending[slots[pending] >= count]
    return slots.astype(np.int64)


def _assign_token_offsets(texts: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Compute each distinct row's ``n_tokens`` and ``first_token`` offset in the stream, which is ordered by row hash."""
    token_counts = map_texts(
        texts,
        lambda batch: {"n_tokens": tokenizer.value.encode(batch["text"])[1] + 1},
        "doc_id bigint, row_key string, n_tokens bigint",
    )
    bucketed = checkpoint(
        with_columns(
            token_counts.distinct(),
            stretch=f"pmod(xxhash64(row_key), {_NUM_STREAM_RANGES})",
        )
    )
    totals = bucketed.groupBy("stretch").agg(*named_columns(total="sum(n_tokens)"))
    starts = totals.selectExpr(
        "stretch", "sum(total) OVER (ORDER BY stretch) - total AS start"
    )
    local_offset = (
        "sum(n_tokens) OVER (PARTITION BY stretch ORDER BY row_key) - n_tokens"
    )
    return with_columns(
        bucketed.join(broadcast(starts), "stretch"),
        first_token=f"start + {local_offset}",
    ).drop("stretch", "start")


def _split_into_fragments(
    tokenizer: Broadcast, layout: ShardLayout, batch: pa.RecordBatch
) -> Columns:
    """Split each document's tokens at sequence boundaries and tag each fragment with its sequence's slot."""
    ids, counts = tokenizer.value.encode(batch["text"])
    ids, counts = np.insert(ids, np.cumsum(counts), layout.end_id), counts + 1
    doc_starts = batch["first_token"].to_numpy()
    seq_len = layout.sequence_length
    doc_idx, sequence_ids = expand_ranges(
        doc_starts // seq_len,
        (doc_starts + counts - 1) // seq_len - doc_starts // seq_len + 1,
    )
    fragment_starts = np.maximum(doc_starts[doc_idx], sequence_ids * seq_len)
    return {
        "doc_id": batch["doc_id"].take(doc_idx),
        "sequence_id": sequence_ids,
        "slot": permute(sequence_ids, layout.sequences, layout.key),
        "position": fragment_starts % seq_len,
        "ids": [
            part.tobytes()
            for part in np.split(
                ids, fragment_starts + (start_offsets(counts) - doc_starts)[doc_idx]
            )[1:]
        ],
    }


def _write_atomically(folder: str, name: str, content: np.ndarray) -> None:
    """Write a file atomically. Skip it if it exists, since an earlier attempt would have written the same bytes."""
    fs, root = FileSystem.from_uri(folder)
    if fs.get_file_info(f"{root}/{name}").is_file:
        return
    temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        stream.write(content.reshape(-1).view(np.uint8))
    fs.move(temp_path, f"{root}/{name}")


def _write_shard(
    folder: str, layout: ShardLayout, shard: int, fragments: Iterable[tuple]
) -> Columns:
    """Assemble one shard from its fragments, write it and return the metadata of its sequences."""
    tokens = np.full(
        (layout.shard_sequences, layout.sequence_length), layout.end_id, layout.id_type
    )
    sequence_ids, token_counts = np.zeros((2, layout.shard_sequences), np.int64)
    docs_by_position = [{} for _ in range(layout.shard_sequences)]
    for doc_id, sequence_id, slot, position, id_bytes in fragments:
        row = slot % layout.shard_sequences
        ids = np.frombuffer(id_bytes, layout.id_type)
        tokens[row, position : position + len(ids)] = ids
        sequence_ids[row], token_counts[row] = sequence_id, max(
            token_counts[row], position + len(ids)
        )
        docs_by_position[row][position] = doc_id
    count = len(layout.slots_of(shard))
    _write_atomically(folder, shard_name(shard), tokens[:count])
    return {
        "slot": np.array(layout.slots_of(shard)),
        "sequence_id": sequence_ids[:count],
        "shard": [shard_name(shard)] * count,
        "byte_offset": np.arange(count) * layout.stride,
        "n_tokens": token_counts[:count],
        "doc_ids": [
            [docs[position] for position in sorted(docs)]
            for docs in docs_by_position[:count]
        ],
        "sha256": [hashlib.sha256(sequence).hexdigest() for sequence in tokens[:count]],
    }


def _write_shards(
    folder: str, layout: ShardLayout, batches: Batches
) -> Iterator[Columns]:
    """Write a partition's shards, holding one in memory at a time. Fragments must arrive grouped by shard."""
    fragments = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for shard, shard_fragments in groupby(
        fragments, lambda row: row[2] // layout.shard_sequences
    ):
        yield _write_shard(folder, layout, shard, shard_fragments)


def _partition_by_shard_range(
    fragments: DataFrame, layout: ShardLayout, shards_per_task: int
) -> DataFrame:
    """Repartition into ranges of consecutive shards. Slots are dense, so the bounds are known without sampling."""
    range_size = max(
        1, min(shards_per_task, layout.shards // get_target_parallelism(fragments))
    )
    shard_expr = f"slot DIV {layout.shard_sequences}"
    partitioned = fragments.repartitionById(
        max(-(-layout.shards // range_size), 1),
        expr(f"CAST({shard_expr} DIV {range_size} AS INT)"),
    )
    return (
        partitioned.sortWithinPartitions(expr(shard_expr))
        if range_size > 1
        else partitioned
    )


def write_training_shards(
    documents: DataFrame,
    folder: str,
    key: str = "epoch-0",
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    tokenizer_path: str | None = None,
    end_token: str = "<|endoftext|>",
    shards_per_task: int = 16,
) -> DataFrame:
    """Write the shards to a new ``folder`` on storage shared by all executors, and return one row per sequence.

    The rows have ``slot``, ``sequence_id``, ``shard``, ``byte_offset``, ``n_tokens``, ``doc_ids`` and the ``sha256``
    of the stored bytes. They are saved in ``sequences.parquet``; ``documents.parquet`` records each document's offset
    in the stream. ``layout.json`` is written last and marks the folder as complete. The output depends only on the
    rows and the arguments, not on partitioning. Once there are enough shards to keep the cluster busy, a task writes
    up to ``shards_per_task`` of them, so that small shards do not create too many shuffle partitions.

    No token is dropped: the last sequence is padded with end tokens. A null or empty text becomes a single end token.
    Rows are deduplicated on id and text. An empty table produces a layout with no shards.
    """
    spark = documents.sparkSession
    texts = select_keyed_texts(documents)
    output_dir = HadoopFolder(spark, folder)
    if output_dir.names():
        raise FileExistsError(f"{folder} is not empty")
    tokenizer = broadcast_tokenizer(spark, tokenizer_path, _CACHE_BITS)
    _assign_token_offsets(texts, tokenizer).write.parquet(
        f"{output_dir.path}/documents.parquet"
    )
    doc_offsets = spark.read.parquet(f"{output_dir.path}/documents.parquet")
    total_tokens = doc_offsets.selectExpr("coalesce(sum(n_tokens), 0)").first()[0]
    end_id = tokenizer.value.special_ids[end_token]
    layout = ShardLayout(
        total_tokens,
        sequence_length,
        shard_sequences,
        tokenizer.value.id_type.str,
        end_id,
        key,
    )

    fragments = map_texts(
        texts.join(
            broadcast_if_small(doc_offsets.select("row_key", "first_token")), "row_key"
        ).drop("row_key"),
        partial(_split_into_fragments, tokenizer, layout),
        "doc_id bigint, sequence_id bigint, slot bigint, position int, ids binary",
    )
    map_batches(
        _partition_by_shard_range(fragments, layout, shards_per_task),
        partial(_write_shards, output_dir.uri(), layout),
        "slot bigint, sequence_id bigint, shard string, byte_offset bigint, n_tokens bigint, doc_ids array<bigint>,"
        " sha256 string",
    ).write.parquet(f"{output_dir.path}/sequences.parquet")
    output_dir.write_note(_LAYOUT_FILE, layout._asdict())
    return spark.read.parquet(f"{output_dir.path}/sequences.parquet")


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield the sequences of a completed folder in training order, starting at ``first_slot``."""
    fs, root = FileSystem.from_uri(folder)
    with fs.open_input_stream(f"{root}/{_LAYOUT_FILE}") as layout_file:
        layout = ShardLayout(**json.loads(layout_file.read()))
    for shard in range(first_slot // layout.shard_sequences, layout.shards):
        slots = layout.slots_of(shard)
        num_skipped = min(max(first_slot - slots.start, 0), len(slots))
        with fs.open_input_file(f"{root}/{shard_name(shard)}") as file:
            file.seek(num_skipped * layout.stride)
            for _ in slots[num_skipped:]:
                yield np.frombuffer(file.read(layout.stride), layout.id_type)
