"""Benchmark decontamination: detect benchmark items in documents using greedy string tiling.

A **tile** is a contiguous run of words shared by an item and a document. Tiles never overlap and may appear in any
order, so an item is detected even if its sentences were reordered, split up or lightly edited.

A **seed** is any n-gram of ``min_match`` words in the benchmark. Shared seeds give an upper bound on tile coverage,
and only pairs whose bound meets the threshold are tiled. For a small benchmark the seeds are broadcast, so no text is
shuffled. For a larger one they stay in a table that is joined to the document seeds, excluding common phrases that
would cause a many-to-many join explosion.
"""

from collections import defaultdict, deque
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from landtally.batches.ragged import start_offsets, parent_indices, expand_ranges
from landtally.llm.frames import (
    Columns,
    BloomFilter,
    select_keyed_texts,
    lists_from_counts,
    map_texts,
    stored,
    exclude_by_row_key,
)
from landtally.llm.hashing import (
    GOLDEN_RATIO_64,
    HashIndex,
    distinct_per_list,
    hash_ngrams,
    run_starts,
    count_values,
)
from landtally.llm.words import ALNUM_WORD_PATTERN, split_words
from landtally.operators.frames import with_columns, named_columns
from landtally.operators.skew import lookup_join, pair_join
from landtally.workspace import broadcast_if_small, checkpoint

_MATCH = "struct<item_id: bigint, coverage: double, tiles: array<struct<item_word: int, document_word: int, length: int>>>"
_MATCHED_ROW_SCHEMA = f"doc_id bigint, row_key string, found {_MATCH}"
# A seed that occurs in at most this many items, or at most this many documents, produces few candidate pairs.
_RARE_SEED_MAX_FREQUENCY = 2


class Tile(NamedTuple):
    item_word: int
    document_word: int
    length: int


class _TilingSequence:
    """One of the two word sequences being tiled, with Karp-Rabin prefix sums and a mask of marked words."""

    def __init__(self, words: np.ndarray, marked: np.ndarray):
        self.words, self.marked = words, marked
        inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
        self._sums = np.append(
            np.uint64(0),
            np.cumsum(words * np.cumprod(np.full(len(words), GOLDEN_RATIO_64))),
        )
        self._rescale = np.cumprod(np.full(len(words), inverse))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of all windows of ``length`` unmarked words."""
        cumulative_marked = np.append(0, np.cumsum(self.marked))
        starts = np.flatnonzero(
            cumulative_marked[length:] == cumulative_marked[:-length]
        )
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._rescale[starts],
        )

    def is_free(self, start: int, length: int) -> bool:
        """Return whether the window is unmarked. Earlier tiles are at least as long, so checking both ends suffices."""
        return not (self.marked[start] or self.marked[start + length - 1])


def _longest_match_length(
    item: _TilingSequence, document: _TilingSequence, min_length: int, max_length: int
) -> int:
    """Binary search for the longest unmarked windows with equal hashes. Return ``min_length - 1`` if there are none."""
    best_length, length = min_length - 1, min_length
    while best_length < max_length:
        if set(item.windows(length)[1].tolist()).isdisjoint(
            document.windows(length)[1].tolist()
        ):
            max_length = length - 1
        else:
            best_length = length
        length = (best_length + max_length + 1) // 2
    return best_length


def _mark_matches(
    item: _TilingSequence, document: _TilingSequence, length: int
) -> Iterator[Tile]:
    doc_starts_by_hash = defaultdict(deque)
    for start, window_hash in zip(
        *(values.tolist() for values in document.windows(length))
    ):
        doc_starts_by_hash[window_hash].append(start)
    for start, window_hash in zip(
        *(values.tolist() for values in item.windows(length))
    ):
        candidates = (
            doc_starts_by_hash.get(window_hash, ())
            if item.is_free(start, length)
            else ()
        )
        while candidates and not document.is_free(candidates[0], length):
            candidates.popleft()
        for doc_start in candidates:
            item_span = slice(start, start + length)
            doc_span = slice(doc_start, doc_start + length)
            if document.is_free(doc_start, length) and np.array_equal(
                item.words[item_span], document.words[doc_span]
            ):
                item.marked[item_span] = document.marked[doc_span] = True
                yield Tile(start, doc_start, length)
                break


def greedy_string_tiling(
    item: np.ndarray,
    document: np.ndarray,
    candidate_positions: np.ndarray,
    min_match: int,
) -> list[Tile]:
    """Repeatedly mark the longest common run, breaking ties by earliest position in the item, then in the document.

    ``candidate_positions`` holds the sorted positions of the document words that can be part of a tile.
    """
    # Collapse each gap to a single marked word so the cost does not grow with the rest of the document.
    positions = np.insert(
        candidate_positions, np.flatnonzero(np.diff(candidate_positions) > 1) + 1, -1
    )
    sequences = _TilingSequence(item, np.zeros(len(item), bool)), _TilingSequence(
        document[positions], positions < 0
    )
    tiles, length = [], len(item) + 1
    while (
        length := _longest_match_length(*sequences, min_match, length - 1)
    ) >= min_match:
        tiles += _mark_matches(*sequences, length)
    return [
        tile._replace(document_word=int(positions[tile.document_word]))
        for tile in tiles
    ]


def _compute_tiling(
    item: np.ndarray,
    document: np.ndarray,
    shared_seed_starts: np.ndarray,
    min_match: int,
) -> dict:
    """Return an item's ``tiles`` and ``coverage``, given the document positions where its seeds start."""
    candidate_positions = count_values(
        np.add.outer(shared_seed_starts, np.arange(min_match)).ravel()
    )[0]
    tiles = greedy_string_tiling(item, document, candidate_positions, min_match)
    return {"coverage": sum(tile.length for tile in tiles) / len(item), "tiles": tiles}


class _SeedIndex:
    """A block of benchmark items with an inverted index from each distinct seed to its start positions."""

    def __init__(self, items: pa.Table, min_match: int):
        words = split_words(items["text"].combine_chunks(), ALNUM_WORD_PATTERN)
        self.min_match = min_match
        self._item_ids = items["item_id"].to_pylist()
        self._words = words.hashes
        self._lengths = words.counts
        self._firsts = start_offsets(words.counts)
        positions = expand_ranges(self._firsts, words.counts - min_match + 1)[1]
        seeds = hash_ngrams(words.hashes, min_match)[positions]
        distinct_seeds, self._uses = count_values(seeds)
        self.seeds, self._first_use, self._places = (
            HashIndex(distinct_seeds),
            start_offsets(self._uses),
            positions[np.argsort(seeds)],
        )

    def matches(
        self,
        document: np.ndarray,
        seed_starts: np.ndarray,
        seed_ids: np.ndarray,
        threshold: float,
    ) -> Iterator[dict]:
        """Yield items whose coverage meets ``threshold``, given the document's ``seed_ids`` and their positions."""
        distinct_seed_ids = count_values(seed_ids)[0]
        seed_idx, posting_idx = expand_ranges(
            self._first_use[distinct_seed_ids], self._uses[distinct_seed_ids]
        )
        order = np.argsort(self._places[posting_idx])
        seed_idx = distinct_seed_ids[seed_idx[order]]
        positions = self._places[posting_idx[order]]
        item_indices = np.searchsorted(self._firsts, positions, "right") - 1
        group_offsets = np.append(run_starts(item_indices), len(item_indices))
        covered_words = np.minimum(
            np.diff(positions, append=len(self._words)), self.min_match
        )
        max_coverage = (
            np.add.reduceat(covered_words, group_offsets[:-1])
            / self._lengths[item_indices[group_offsets[:-1]]]
        )
        for group in np.flatnonzero(max_coverage >= threshold):
            item_idx = item_indices[group_offsets[group]]
            shared_seed_starts = seed_starts[
                np.isin(
                    seed_ids, seed_idx[group_offsets[group] : group_offsets[group + 1]]
                )
            ]
            item_words = self._words[self._firsts[item_idx] :][
                : self._lengths[item_idx]
            ]
            tiling = _compute_tiling(
                item_words, document, shared_seed_starts, self.min_match
            )
            if tiling["coverage"] >= threshold:
                yield {"item_id": self._item_ids[item_idx], **tiling}


def _match_batch(
    shared_index: Broadcast, threshold: float, batch: pa.RecordBatch
) -> Columns:
    index = shared_index.value
    words = split_words(batch["text"], ALNUM_WORD_PATTERN)
    seed_ids = index.seeds.find(hash_ngrams(words.hashes, index.min_match))
    hits = np.flatnonzero(seed_ids >= 0)
    doc_ends = np.cumsum(words.counts)
    doc_starts = doc_ends - words.counts
    hit_starts, hit_ends = np.searchsorted(
        hits, [doc_starts, doc_ends - index.min_match + 1]
    )
    matched_rows, matches = [], []
    for row in np.flatnonzero(hit_ends > hit_starts):
        doc_hits = hits[hit_starts[row] : hit_ends[row]]
        for match in index.matches(
            words.hashes[doc_starts[row] : doc_ends[row]],
            doc_hits - doc_starts[row],
            seed_ids[doc_hits],
            threshold,
        ):
            matched_rows.append(row)
            matches.append(match)
    row_idx = np.array(matched_rows, np.int64)
    return {
        "doc_id": batch["doc_id"].take(row_idx),
        "row_key": batch["row_key"].take(row_idx),
        "found": matches,
    }


def _compute_seeds(texts: pa.Array, min_match: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the seeds of all texts as a flat array, and the seed count of each text."""
    words = split_words(texts, ALNUM_WORD_PATTERN)
    seed_counts = np.maximum(words.counts - min_match + 1, 0)
    return (
        hash_ngrams(words.hashes, min_match)[
            expand_ranges(start_offsets(words.counts), seed_counts)[1]
        ],
        seed_counts,
    )


def _extract_item_seeds(min_match: int, batch: pa.RecordBatch) -> Columns:
    return {"seeds": lists_from_counts(*_compute_seeds(batch["text"], min_match))}


def _extract_document_seeds(
    wanted: Broadcast, min_match: int, batch: pa.RecordBatch
) -> Columns:
    seeds, seed_counts = _compute_seeds(batch["text"], min_match)
    is_candidate = wanted.value.may_hold(seeds)
    candidate_counts = np.bincount(
        parent_indices(seed_counts)[is_candidate], minlength=len(batch)
    )
    return {
        "seeds": lists_from_counts(
            *distinct_per_list(seeds[is_candidate], candidate_counts)
        )
    }


def _tile_pairs(min_match: int, batch: pa.RecordBatch) -> Columns:
    tokenized = (
        split_words(batch[column], ALNUM_WORD_PATTERN)
        for column in ("item_text", "text")
    )
    items, documents = (
        np.split(words.hashes, np.cumsum(words.counts)[:-1]) for words in tokenized
    )
    tilings = []
    for item_id, item, document in zip(batch["item_id"].to_pylist(), items, documents):
        shared_seed_starts = np.flatnonzero(
            np.isin(hash_ngrams(document, min_match), hash_ngrams(item, min_match))
        )
        tilings.append(
            {
                "item_id": item_id,
                **_compute_tiling(item, document, shared_seed_starts, min_match),
            }
        )
    return {"found": tilings}


def _prefix_filter_seeds(
    item_seeds: DataFrame, document_seeds: DataFrame, min_match: int, threshold: float
) -> DataFrame:
    """Drop each item's most frequent seeds and count the occurrences (``uses``) of the rest.

    ``unseen`` is the number of item words covered by the dropped seeds. It is always too small to meet the threshold,
    so every match also shares at least one of the remaining seeds.
    """
    item_counts = item_seeds.groupBy("seed").agg(*named_columns(items="count(*)"))
    seed_counts = document_seeds.groupBy("seed").count().join(item_counts, "seed")
    seed_frequencies = seed_counts.selectExpr(
        "seed", "least(count, items) AS commonness"
    )
    seed_list_agg = named_columns(
        seeds="sort_array(collect_list(struct(place, seed, coalesce(commonness, 0) AS commonness)))"
    )
    seeds_by_item = (
        lookup_join(item_seeds, seed_frequencies, ["seed"], "left")
        .groupBy("item_key")
        .agg(*seed_list_agg)
    )

    covering_freqs_expr = f"slice(seeds, greatest(word - {min_match - 1}, 1), least(word, {min_match})).commonness"
    word_freqs_expr = f"transform(sequence(1, size(seeds) + {min_match - 1}), word -> array_max({covering_freqs_expr}))"
    with_word_freqs = with_columns(
        seeds_by_item, by_word=f"explode(array(sort_array({word_freqs_expr}, false)))"
    )
    cutoff_rank_expr = (
        f"least(greatest(int({threshold} * size(by_word)), 1), size(by_word))"
    )
    with_cutoff = with_columns(
        with_word_freqs,
        most=f"explode(array(greatest(element_at(by_word, {cutoff_rank_expr}), {_RARE_SEED_MAX_FREQUENCY})))",
    )
    filtered_seeds = with_columns(
        with_cutoff,
        unseen="explode(array(size(filter(by_word, common -> common > most))))",
    ).selectExpr(
        "item_key",
        "size(by_word) AS words",
        "unseen",
        "inline(filter(seeds, seed -> seed.commonness <= most))",
    )
    return stored(
        filtered_seeds.groupBy("item_key", "words", "unseen", "seed").agg(
            *named_columns(uses="count(*)")
        ),
        "telling-seeds",
    )


def _match_by_seed_join(
    texts: DataFrame, items: DataFrame, min_match: int, threshold: float
) -> DataFrame:
    """Match documents to items by joining on seeds. Works for a benchmark of any size."""
    items = stored(
        items.selectExpr(
            "*", "concat_ws(':', item_id, hex(xxhash64(text))) AS item_key"
        ),
        "items",
    )
    item_seed_lists = map_texts(
        items,
        partial(_extract_item_seeds, min_match),
        "item_key string, seeds array<bigint>",
    )
    item_seeds = stored(
        item_seed_lists.selectExpr("item_key", "posexplode(seeds) AS (place, seed)"),
        "item-seeds",
    )
    bloom_filter = texts.sparkSession.sparkContext.broadcast(
        BloomFilter(item_seeds.select("seed"))
    )
    document_seed_lists = map_texts(
        texts,
        partial(_extract_document_seeds, bloom_filter, min_match),
        "row_key string, seeds array<bigint>",
    )
    document_seeds = stored(
        document_seed_lists.selectExpr("row_key", "explode(seeds) AS seed"),
        "document-seeds",
    )
    # Upper bound on coverage: each occurrence of a shared seed covers at most ``min_match`` more words of the item.
    pairs = checkpoint(
        pair_join(
            document_seeds,
            _prefix_filter_seeds(item_seeds, document_seeds, min_match, threshold),
            ["seed"],
        )
        .groupBy("row_key", "item_key", "words", "unseen")
        .agg(*named_columns(uses="sum(uses)"))
        .where(f"(unseen + uses * {min_match}) / words >= {threshold}")
        .select("row_key", "item_key")
    )
    candidates = broadcast_if_small(
        lookup_join(pairs, items.withColumnRenamed("text", "item_text"), ["item_key"])
    )
    tiled_pairs = map_texts(
        texts.join(candidates, "row_key"),
        partial(_tile_pairs, min_match),
        _MATCHED_ROW_SCHEMA,
    )
    return tiled_pairs.where(f"found.coverage >= {threshold}")


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    threshold: float = 0.5,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return a row per document and item (``item_id``, ``text``) where the item's coverage is at least ``threshold``.

    The output has ``doc_id``, ``row_key``, ``item_id``, ``coverage`` (the fraction of item words in tiles) and
    ``tiles``, with zero-based word positions. Words are runs of letters and digits; punctuation and ASCII case are
    ignored. Items with fewer than ``min_match`` words, including null and empty ones, never match. Duplicate items
    count once. A benchmark smaller than ``block_bytes`` is broadcast and the corpus is scanned once; a larger one is
    joined and the corpus is scanned twice.
    """
    items = benchmark.selectExpr(
        "CAST(item_id AS BIGINT) AS item_id", "CAST(text AS STRING) AS text"
    ).distinct()
    texts = select_keyed_texts(documents)
    items = items.where("text IS NOT NULL")
    if (
        items.selectExpr("coalesce(sum(octet_length(text) + 8), 0)").first()[0]
        < block_bytes
    ):
        index = documents.sparkSession.sparkContext.broadcast(
            _SeedIndex(items.toArrow(), min_match)
        )
        matches = map_texts(
            texts, partial(_match_batch, index, threshold), _MATCHED_ROW_SCHEMA
        )
    else:
        matches = _match_by_seed_join(texts, items, min_match, threshold)
    return matches.select("doc_id", "row_key", "found.*")


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, **match_options: float
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matching ``item_ids`` and their highest ``coverage``.

    ``match_options`` are passed to ``find_benchmark_matches``. Clean documents have no items and a coverage of 0.
    """
    matches_by_row = (
        find_benchmark_matches(documents, benchmark, **match_options)
        .groupBy("row_key")
        .agg(
            *named_columns(
                item_ids="array_sort(collect_set(item_id))", coverage="max(coverage)"
            )
        )
    )
    joined = (
        select_keyed_texts(documents)
        .drop("text")
        .join(broadcast_if_small(matches_by_row), "row_key", "left")
    )
    return joined.selectExpr(
        "doc_id",
        "coverage IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(coverage, 0) AS coverage",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **match_options: float
) -> DataFrame:
    """Drop the documents matched by ``find_benchmark_matches``, preserving all columns."""
    return exclude_by_row_key(
        documents, find_benchmark_matches(documents, benchmark, **match_options)
    )
