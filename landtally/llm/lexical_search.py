"""Exact BM25 ranking of all documents for many queries (``items``), using integer arithmetic.

The inverted index is partitioned by term and queried as a pipeline (Moffat, Webber, Zobel and Baeza-Yates, 2007). Each
term is assigned to one *stage*. A *bundle* (a batch of queries) passes through the stages in order with sparse
*accumulators*: the partial scores of the documents matched so far. Each stage cogroups the accumulators with the
postings of its terms.

Rare terms are processed first to keep the shuffled accumulators small. The last stage handles the most frequent terms
and emits only the top-k documents. Postings and accumulators are also partitioned into *blocks* of documents, so a task
holds at most one bundle and one block in memory, regardless of term frequency. No pruning is applied.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from landtally.batches.ragged import list_lengths, start_offsets, parent_indices
from landtally.llm.frames import (
    Batches,
    Columns,
    BloomFilter,
    map_batches,
    map_cogroups,
    slice_batches,
    stored,
    select_texts,
)
from landtally.llm.hashing import hash_spans, count_values
from landtally.llm.packing import pack_lists, unpack_lists
from landtally.llm.words import (
    ALNUM_WORD_PATTERN,
    IndexedWords,
    index_words,
    text_bytes,
)
from landtally.operators.frames import with_columns, named_columns
from landtally.operators.skew import lookup_join
from landtally.workspace import broadcast_if_small, checkpoint, checkpoint_with_metrics

# Document frequency grows by this factor from one stage to the next.
_STAGE_FACTOR = 8

_ROUTING_KEYS = ["bundle", "block"]
_INDEX_SCHEMA = "block bigint, term string, df bigint, gaps binary, tfs binary, doc_ids array<bigint>, lengths array<bigint>"
_ACCUMULATOR_SCHEMA = (
    "bundle bigint, block bigint, doc_ids array<bigint>, norms array<bigint>,"
    " items array<bigint>, gaps binary, scores binary"
)


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters as scaled integers: ``k1`` in tenths and ``b`` in hundredths."""

    k1_tenths: int = 8
    b_percent: int = 75


@dataclass(frozen=True)
class SearchPipelineConfig:
    """Partitioning settings for the search. They do not affect the results.

    A task accumulates scores for about ``bundle_items`` queries and at most ``block_documents`` documents, whose source
    text is limited to roughly ``block_bytes``.
    """

    stages: int = 3
    bundle_items: int = 256
    block_documents: int = 8192
    block_bytes: int = 8 << 20


def _hash_terms(vocabulary: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(vocabulary)
    return hash_spans(data, offsets[:-1], offsets[1:])


def _term_frequencies(
    words: IndexedWords, term_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return term indices, text indices and term frequencies for the selected terms, sorted by term and text."""
    num_texts = len(words.counts)
    word_mask = term_mask[words.numbers]
    pair_keys, tfs = count_values(
        words.numbers[word_mask].astype(np.int64) * num_texts
        + parent_indices(words.counts)[word_mask]
    )
    return *np.divmod(pair_keys, num_texts), tfs


def _extract_item_terms(items: DataFrame) -> DataFrame:
    """Return one row per ``item`` and ``term``, with the term's ``hash`` and its frequency in the query (``times``)."""

    def tokenize(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            words = index_words(batch["text"], ALNUM_WORD_PATTERN)
            term_idx, item_idx, tfs = _term_frequencies(
                words, np.ones(len(words.vocabulary), bool)
            )
            terms = words.vocabulary.take(term_idx)
            yield {
                "item": batch["item"].take(item_idx),
                "term": terms,
                "hash": _hash_terms(terms),
                "times": tfs,
            }

    return map_batches(
        items, tokenize, "item bigint, term string, hash bigint, times bigint"
    )


def _index(
    documents: DataFrame, term_filter: BloomFilter, pipeline: SearchPipelineConfig
) -> DataFrame:
    """Build the inverted index for the terms that pass ``term_filter``.

    Each ``block`` has one postings row per term, plus a metadata row with a null term that lists its documents by id.
    """

    def iter_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, pipeline.block_bytes):
            for start in range(0, len(batch), pipeline.block_documents):
                yield batch.slice(start, pipeline.block_documents).sort_by("doc_id")

    def build_postings(batches: Batches) -> Iterator[Columns]:
        for block_id, batch in enumerate(
            iter_blocks(batches), TaskContext.get().partitionId() << 32
        ):
            words = index_words(batch["text"], ALNUM_WORD_PATTERN)
            metadata = {
                "block": [block_id],
                "doc_ids": [batch["doc_id"].to_pylist()],
                "lengths": [words.counts],
            }
            yield dict.fromkeys(("term", "df", "gaps", "tfs"), [None]) | metadata

            term_idx, doc_idx, tfs = _term_frequencies(
                words, term_filter.may_hold(_hash_terms(words.vocabulary))
            )
            (unique_terms, doc_freqs), gaps = count_values(term_idx), np.diff(
                doc_idx, prepend=0
            )
            gaps[start_offsets(doc_freqs)] = doc_idx[start_offsets(doc_freqs)]
            yield dict.fromkeys(("doc_ids", "lengths"), pa.nulls(len(unique_terms))) | {
                "block": np.full(len(unique_terms), block_id),
                "term": words.vocabulary.take(unique_terms),
                "df": doc_freqs,
                "gaps": pack_lists(gaps, doc_freqs),
                "tfs": pack_lists(tfs, doc_freqs),
            }

    return stored(
        map_batches(select_texts(documents), build_postings, _INDEX_SCHEMA), "postings"
    )


def _assign_term_stages(
    terms: DataFrame,
    postings: DataFrame,
    num_docs: int,
    num_bundles: int,
    num_stages: int,
) -> DataFrame:
    """Return one row per ``term`` and ``bundle``, with its ``stage`` and its (item, weight) pairs in ``uses``."""
    rarity_expr = f"int(log({_STAGE_FACTOR}, {num_docs}L / sum(df)))"
    term_stats = postings.groupBy("term").agg(
        *named_columns(
            idf=f"floor(1000 * ln({2 * num_docs + 2}L / (2 * sum(df) + 1)))",
            stage=f"{num_stages - 1} - {rarity_expr}",
        )
    )
    return (
        lookup_join(terms, term_stats, ["term"])
        .groupBy(
            "term",
            *named_columns(
                stage="greatest(stage, 0)",
                bundle=f"pmod(xxhash64(item), {num_bundles})",
            ),
        )
        .agg(*named_columns(uses="collect_list(struct(item, idf * times AS weight))"))
    )


def _accumulate_scores(
    carried: pa.Table, postings: pa.Table, k1_tenths: int
) -> tuple[np.ndarray, np.ndarray]:
    """Add ``postings`` to a block's accumulators and return the matched items and their item-by-document scores."""
    norms, previous_items = (
        carried[name][0].values.to_numpy() for name in ("norms", "items")
    )
    term_uses = postings["uses"].combine_chunks()
    term_items, weights = (field.to_numpy() for field in term_uses.flatten().flatten())
    items = np.union1d(previous_items, term_items)
    scores = np.zeros((len(items), len(norms)), np.int64)
    item_idx, doc_idx = np.divmod(
        np.cumsum(unpack_lists(carried["gaps"])[0]), len(norms)
    )
    scores[np.searchsorted(items, previous_items)[item_idx], doc_idx] = unpack_lists(
        carried["scores"]
    )[0]

    (gaps, doc_freqs), (tfs, _) = unpack_lists(postings["gaps"]), unpack_lists(
        postings["tfs"]
    )
    per_term = [np.split(values, np.cumsum(doc_freqs)) for values in (gaps, tfs)]
    per_term += [
        np.split(values, np.cumsum(list_lengths(term_uses)))
        for values in (np.searchsorted(items, term_items), weights)
    ]
    for term_gaps, tf, rows, weight in zip(*per_term):
        matched_docs = np.cumsum(term_gaps)
        impacts = 1_000_000_000 * tf // (1000 * tf + k1_tenths * norms[matched_docs])
        scores[rows[:, None], matched_docs] += weight[:, None] * impacts
    return items, scores


def _update_accumulators(
    carried: pa.Table, postings: pa.Table, k1_tenths: int
) -> Columns:
    items, scores = _accumulate_scores(carried, postings, k1_tenths)
    nonzero_idx = np.flatnonzero(scores)
    return dict(zip(carried.column_names, carried.columns)) | {
        "items": [items],
        "gaps": pack_lists(
            np.diff(nonzero_idx, prepend=0), np.array([len(nonzero_idx)])
        ),
        "scores": pack_lists(scores.ravel()[nonzero_idx], np.array([len(nonzero_idx)])),
    }


def _select_top_k(
    carried: pa.Table, postings: pa.Table, k1_tenths: int, top: int
) -> Columns:
    """Return each item's top-k documents in the block. Blocks are sorted by id, so a stable sort breaks ties by id."""
    items, scores = _accumulate_scores(carried, postings, k1_tenths)
    top_docs = np.argsort(-scores, axis=1, kind="stable")[:, :top]
    item_idx, rank_idx = np.nonzero(np.take_along_axis(scores, top_docs, axis=1))
    doc_idx = top_docs[item_idx, rank_idx]
    doc_ids = pc.list_flatten(carried["doc_ids"]).take(doc_idx)
    return {
        "item": items[item_idx],
        "doc_id": doc_ids,
        "score": scores[item_idx, doc_idx],
    }


def search_documents(
    documents: DataFrame,
    items: DataFrame,
    top: int = 10,
    bm25: Bm25Params = Bm25Params(),
    pipeline: SearchPipelineConfig = SearchPipelineConfig(),
) -> DataFrame:
    """Return the ``top`` documents per query ``text`` in ``items`` as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Let N be the number of
    documents, L their total length in terms, n the length of one document, df the document frequency and tf the term
    frequency. Each occurrence of a term in the query adds the following to the document's score, using floor division
    everywhere except inside the logarithm::

        floor(1000 ln((2 N + 2) / (2 df + 1))) * (1000000000 tf / (1000 tf + k1 (100 - b + b n N / L)))

    Only positive scores are returned. Ties are broken by ascending ``doc_id``, nulls last.

    A null or empty text has no terms: such documents are excluded from N and such queries return no results. Texts are
    never truncated. Duplicate documents are counted and ranked separately. Queries are deduplicated on id and text;
    those with different texts are evaluated separately even if their ids are equal or null. An empty input produces no
    rows, and other columns are never read.
    """
    distinct_items = items.selectExpr(
        "item_id", "make_valid_utf8(CAST(text AS STRING)) AS text"
    ).distinct()
    keyed_items, metrics = checkpoint_with_metrics(
        with_columns(distinct_items, item="monotonically_increasing_id()"),
        items="count(*)",
    )
    terms = checkpoint(_extract_item_terms(keyed_items.select("item", "text")))
    index = _index(documents, BloomFilter(terms.select("hash")), pipeline)
    blocks = index.where("term IS NULL")
    postings = index.where("term IS NOT NULL").drop("doc_ids", "lengths")

    doc_lengths = blocks.selectExpr("explode(lengths) AS n").where("n > 0")
    num_docs, total_length = doc_lengths.selectExpr(
        "count(*)", "coalesce(sum(n), 1)"
    ).first()
    num_bundles = max(1, math.ceil(metrics["items"] / pipeline.bundle_items))
    term_stages = broadcast_if_small(
        _assign_term_stages(terms, postings, num_docs, num_bundles, pipeline.stages)
    )
    routed_postings = lookup_join(postings, term_stages, ["term"])

    norm_expr = f"{100 - bm25.b_percent} + (CAST(n AS decimal(38)) * {bm25.b_percent} * {num_docs}L) DIV {total_length}L"
    block_norms = blocks.selectExpr(
        "block", "doc_ids", f"transform(lengths, n -> {norm_expr}) AS norms"
    )
    initial_state = {
        "items": "CAST(array() AS array<bigint>)",
        "gaps": "X''",
        "scores": "X''",
    }
    accumulators = with_columns(
        routed_postings.select(*_ROUTING_KEYS)
        .distinct()
        .join(block_norms.hint("merge"), "block"),
        **initial_state,
    )
    postings_by_stage = [
        routed_postings.where(f"stage = {n}").select(
            *_ROUTING_KEYS, "gaps", "tfs", "uses"
        )
        for n in range(pipeline.stages)
    ]
    for stage_postings in postings_by_stage[:-1]:
        accumulators = map_cogroups(
            accumulators,
            stage_postings,
            _ROUTING_KEYS,
            partial(_update_accumulators, k1_tenths=bm25.k1_tenths),
            _ACCUMULATOR_SCHEMA,
        )
    top_k_fn = partial(_select_top_k, k1_tenths=bm25.k1_tenths, top=top)
    candidates = map_cogroups(
        accumulators,
        postings_by_stage[-1],
        _ROUTING_KEYS,
        top_k_fn,
        "item bigint, doc_id bigint, score bigint",
    )

    ranked = with_columns(
        candidates,
        rank="row_number() OVER (PARTITION BY item ORDER BY score DESC, doc_id NULLS LAST)",
    )
    return (
        ranked.where(f"rank <= {top}")
        .join(keyed_items, "item")
        .select("item_id", "rank", "doc_id", "score")
    )
