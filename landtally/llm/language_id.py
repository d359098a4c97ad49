"""Span-level language identification for mixed-language text.

A word's script determines its candidate languages, which are scored by naive Bayes over hashed character n-grams.
Viterbi decoding then picks the labels that maximize the total score minus a penalty per language switch, so a loanword
takes the surrounding language while a quoted sentence gets its own label.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from landtally.batches.ragged import (
    to_struct_array,
    start_offsets,
    parent_indices,
    expand_ranges,
)
from landtally.llm.frames import (
    SLICE_BYTES,
    Batches,
    Columns,
    lists_from_counts,
    map_batches,
    map_texts,
    slice_batches,
    select_texts,
)
from landtally.llm.hashing import GOLDEN_RATIO_64, run_starts
from landtally.llm.scripts import (
    NGRAM_LENGTHS,
    NUM_SCRIPT_IDS,
    ScriptWords,
    build_script_table,
    split_words_by_script,
)
from landtally.operators.frames import named_columns

UNDETERMINED_LANG = "und"

# The model is broadcast, so training rejects models with more weights than this.
_MAX_WEIGHTS = 1 << 25

_MIN_SCRIPT_SHARE = 0.05
_POOLED_SMOOTHING_WEIGHT = 0.05
# Probability that a word is uninformative about the language. Caps the evidence any single word can contribute.
_FOREIGN_WORD_PROB = 0.01
_EXCLUDED_LOG_PROB = -1e4


class LanguageModel(NamedTuple):
    """Log-probabilities by language and feature bucket, and the candidate languages for each script."""

    languages: list[str]
    weights: np.ndarray
    candidates: np.ndarray
    scripts: np.ndarray

    def word_scores(self, words: ScriptWords) -> np.ndarray:
        """Return the log-probability of each language (rows) for each word (columns)."""
        _, unique_idx, inverse = np.unique(
            words.hashes, return_index=True, return_inverse=True
        )
        buckets, position_counts = words.features(
            unique_idx, self.weights.shape[1].bit_length() - 1
        )
        weight_sums = np.stack(
            [
                np.add.reduceat(
                    sum(map(row.take, buckets)), start_offsets(position_counts)
                )
                for row in self.weights
            ]
        )
        is_candidate = self.candidates[:, words.scripts[unique_idx]]
        # Each character appears in n-grams of every length, so divide by the number of lengths to avoid overcounting.
        log_likelihoods = np.where(
            is_candidate, weight_sums / len(NGRAM_LENGTHS), -np.inf
        )
        likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
        probs = (1 - _FOREIGN_WORD_PROB) * likelihoods / likelihoods.sum(
            axis=0
        ) + _FOREIGN_WORD_PROB / is_candidate.sum(axis=0)
        return np.where(is_candidate, np.log(probs), _EXCLUDED_LOG_PROB).take(
            inverse, axis=1
        )


def _count_features(
    languages: list[str], bits: int, scripts: Broadcast, batches: Batches
) -> Iterator[Columns]:
    """Yield one partition's counts per language: feature bucket counts followed by word counts per script."""
    stride = (1 << bits) + NUM_SCRIPT_IDS
    counts = np.zeros(len(languages) * stride, np.int64)
    for batch in slice_batches(batches):
        words = split_words_by_script(batch["text"], scripts.value)
        lang_idx = np.repeat(
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy(), words.counts
        )
        word_lang_hashes = words.hashes + lang_idx.astype(np.uint64) * GOLDEN_RATIO_64
        _, unique_idx, word_freqs = np.unique(
            word_lang_hashes, return_index=True, return_counts=True
        )
        lang_offsets = lang_idx[unique_idx].astype(np.int64) * stride
        buckets, position_counts = words.features(unique_idx, bits)
        for bucket in buckets:
            np.add.at(
                counts,
                np.repeat(lang_offsets, position_counts) + bucket,
                np.repeat(word_freqs, position_counts),
            )
        np.add.at(
            counts, lang_offsets + (1 << bits) + words.scripts[unique_idx], word_freqs
        )
    slots = np.flatnonzero(counts)
    yield {"slot": slots, "uses": counts[slots]}


def train_language_model(documents: DataFrame, bits: int = 18) -> LanguageModel:
    """Train a model on the rows of ``documents`` with a non-null ``lang``, hashing features to ``bits`` bits.

    The model has ``2 ** bits`` weights per language. Raises ``ValueError`` if there are too many languages: the limit
    is 128 at the default ``bits`` and doubles for each bit removed.
    """
    labelled_texts = (
        select_texts(documents, "CAST(lang AS STRING) AS lang").drop("doc_id").dropna()
    )
    max_languages = _MAX_WEIGHTS >> bits
    lang_rows = (
        documents.selectExpr("CAST(lang AS STRING) AS lang")
        .dropna()
        .distinct()
        .take(max_languages + 1)
    )
    if len(lang_rows) > max_languages:
        raise ValueError(
            f"lang has more than {max_languages} values; use fewer than {bits} bits"
        )
    languages = sorted(row.lang for row in lang_rows)
    scripts = build_script_table()

    count_features = partial(
        _count_features,
        languages,
        bits,
        documents.sparkSession.sparkContext.broadcast(scripts),
    )
    totals = (
        map_batches(labelled_texts, count_features, "slot int, uses bigint")
        .groupBy("slot")
        .agg(*named_columns(uses="sum(uses)"))
    )
    totals_table = totals.toArrow()
    counts = np.zeros((len(languages), (1 << bits) + NUM_SCRIPT_IDS), np.float32)
    counts.reshape(-1)[totals_table["slot"].to_numpy()] = totals_table[
        "uses"
    ].to_numpy()

    observed_langs = np.flatnonzero(counts.any(axis=1))
    feature_shares, script_shares = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts[observed_langs], [1 << bits])
    )
    pooled_shares = feature_shares.sum(axis=0) / max(len(observed_langs), 1) + 0.01 / (
        1 << bits
    )
    # If no language reaches a script's minimum share, fall back to those that use it at all, then to all languages.
    uses_script = script_shares >= _MIN_SCRIPT_SHARE
    uses_script |= (script_shares > 0) & ~uses_script.any(axis=0)
    weights = np.log(
        (1 - _POOLED_SMOOTHING_WEIGHT) * feature_shares
        + _POOLED_SMOOTHING_WEIGHT * pooled_shares
    )
    return LanguageModel(
        [languages[idx] for idx in observed_langs],
        weights,
        uses_script | ~uses_script.any(axis=0),
        scripts,
    )


def _viterbi_batched(
    scores: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Run Viterbi decoding vectorized across texts sorted by descending length. ``scores`` has one row per word."""
    starts = start_offsets(counts)
    active_counts = np.searchsorted(-counts, -np.arange(counts.max(initial=0)))
    path_scores = np.zeros((len(counts), scores.shape[1]))
    backpointers = np.zeros(len(scores), np.int64)
    switched = np.zeros(scores.shape, bool)
    for step, num_active in enumerate(active_counts.tolist()):
        word_idx = starts[:num_active] + step
        stay_scores = path_scores[:num_active]
        switch_scores = stay_scores.max(axis=1, keepdims=True) - penalty
        backpointers[word_idx], switched[word_idx] = (
            stay_scores.argmax(axis=1),
            switch_scores > stay_scores,
        )
        path_scores[:num_active] = (
            np.maximum(stay_scores, switch_scores) + scores[word_idx]
        )

    labels = np.zeros(len(scores), np.int64)
    current_states = path_scores.argmax(axis=1)
    for step in reversed(range(len(active_counts))):
        word_idx = starts[: active_counts[step]] + step
        states = current_states[: active_counts[step]]
        labels[word_idx] = states
        states[:] = np.where(switched[word_idx, states], backpointers[word_idx], states)
    return labels


def viterbi_labels(
    scores: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the best language for each word, given ``scores`` by language and word and positive word ``counts``.

    If no span of a text gains more than ``penalty`` over the text's best overall language, the optimal path stays in
    that language. A cumulative sum confirms this for most texts, so only the rest need full Viterbi decoding.
    """
    starts = start_offsets(counts)
    text_idx = parent_indices(counts)
    labels = np.add.reduceat(scores, starts, axis=1).argmax(axis=0)[text_idx]
    baseline_scores = scores[labels, np.arange(len(labels))]
    needs_decoding = np.zeros(len(counts), bool)
    for lang_scores in scores:
        gains = np.append(0, np.cumsum(lang_scores - baseline_scores))
        needs_decoding[
            text_idx[(gains - np.minimum.accumulate(gains))[1:] > penalty]
        ] = True
    mixed_texts = np.flatnonzero(needs_decoding)
    mixed_texts = mixed_texts[np.argsort(-counts[mixed_texts], kind="stable")]
    word_idx = expand_ranges(starts[mixed_texts], counts[mixed_texts])[1]
    labels[word_idx] = _viterbi_batched(
        np.ascontiguousarray(scores[:, word_idx].T), counts[mixed_texts], penalty
    )
    return labels


def _label_batch(
    shared_model: Broadcast, penalty: float, batch: pa.RecordBatch
) -> Columns:
    model = shared_model.value
    has_letters = np.array(
        [any(map(str.isalpha, text or "")) for text in batch["text"].to_pylist()]
    )
    if not model.languages or not has_letters.any():
        return {
            "lang_pred": [UNDETERMINED_LANG] * len(batch),
            "score": np.zeros(len(batch)),
            "spans": [[]] * len(batch),
        }
    words = split_words_by_script(batch["text"].filter(has_letters), model.scripts)
    scores = model.word_scores(words)
    text_idx = parent_indices(words.counts)
    word_lengths = words.ends - words.starts
    labels = viterbi_labels(scores, words.counts, penalty)

    shape = len(words.counts), len(model.languages)
    dominant_lang = (
        np.bincount(text_idx * shape[1] + labels, word_lengths, shape[0] * shape[1])
        .reshape(shape)
        .argmax(axis=1)
    )
    confidence = np.bincount(
        text_idx,
        word_lengths
        * np.exp(scores[dominant_lang[text_idx], np.arange(len(text_idx))]),
    ) / np.bincount(text_idx, word_lengths)
    lang_names = pa.array([*model.languages, UNDETERMINED_LANG])
    predicted = np.full(len(batch), len(model.languages))
    score = np.zeros(len(batch))
    predicted[has_letters], score[has_letters] = dominant_lang, np.clip(
        confidence, 0, 1
    )

    first_word = run_starts(text_idx, labels)
    last_word = np.append(first_word[1:], len(text_idx)) - 1
    text_offsets = words.offsets[text_idx[first_word]]
    span_starts = words.starts[first_word] - text_offsets
    span_ends = words.ends[last_word] - text_offsets
    spans = to_struct_array(
        start=span_starts, end=span_ends, lang=lang_names.take(labels[first_word])
    )
    spans_per_row = np.bincount(
        np.flatnonzero(has_letters)[text_idx[first_word]], minlength=len(batch)
    )
    return {
        "lang_pred": lang_names.take(predicted),
        "score": score,
        "spans": lists_from_counts(spans, spans_per_row),
    }


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Predict each row's language from its text alone, returning ``doc_id``, ``lang_pred``, ``score`` and ``spans``.

    ``spans`` contains the ``start``, ``end`` (in code points) and ``lang`` of each single-language span. ``lang_pred``
    is the language with the most letters, with ties broken alphabetically. ``score`` is the mean probability of that
    language over all letters. ``switch_penalty`` is in nats; a single word can contribute about six.

    A text that is null or has no letters is labelled ``und``, with a score of 0 and no spans. The same applies to every
    text if the model has no languages.
    """
    label_batch = partial(
        _label_batch,
        documents.sparkSession.sparkContext.broadcast(model),
        switch_penalty,
    )
    schema = "doc_id bigint, lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"
    return map_texts(
        select_texts(documents),
        label_batch,
        schema,
        8 * SLICE_BYTES // max(len(model.languages), 4),
    )
