"""Logistic regression classifier that detects document defects from style and lexicon features."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    xxhash64,
)

from landtally.batches.ragged import list_lengths, start_offsets, parent_indices
from landtally.llm.frames import (
    Batches,
    Columns,
    to_uint64_hashes,
    lists_from_counts,
    map_batches,
    map_texts,
    stored,
    select_texts,
)
from landtally.llm.hashing import HashIndex, distinct_per_list, hash_ngrams
from landtally.llm.words import ALNUM_WORD_PATTERN, Words, split_words, text_bytes
from landtally.operators.frames import named_columns
from landtally.workspace import checkpoint

# Byte classes whose relative frequencies in a text are used as style features.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"\n",
    b".,;:?'\"()-",
    b"!",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_NUM_TOP_WORDS = 3
# Smoothing pseudo-count: each word is assumed to occur in this many extra documents at the base defect rate.
_WORD_PRIOR = 2
_RIDGE_PENALTY = 1.0
# Two transforms of each byte ratio, of the four word ratios and of each top word score, plus length and intercept.
_NUM_FEATURES = 2 * (len(_BYTE_CLASSES) + 4 + _NUM_TOP_WORDS) + 2


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum each list of a ragged array, given its flattened ``values`` and the list lengths in ``counts``."""
    return np.add.reduceat(
        np.append(values, values.dtype.type(0)), start_offsets(counts), dtype=np.int64
    ) * (counts > 0)


def extract_style_features(texts: pa.Array, words: Words) -> np.ndarray:
    """Return one row per text: ratios of byte classes, repeated words and bigrams, and short and long words, plus length."""
    data, offsets = text_bytes(texts)
    byte_counts = np.diff(offsets)
    raw_bytes = data.tobytes()
    counts = words.counts
    class_masks = (
        raw_bytes.translate(bytes(byte in byte_class for byte in range(256)))
        for byte_class in _BYTE_CLASSES
    )
    byte_ratios = [
        _sums(np.frombuffer(mask, np.uint8), byte_counts) / np.maximum(byte_counts, 1)
        for mask in class_masks
    ]

    prev_hashes = np.roll(words.hashes, 1)
    prev_hashes[start_offsets(counts)[counts > 0]] = 0
    lengths = words.ends - words.starts
    word_totals = [
        _sums(mask, counts)
        for mask in (words.hashes == prev_hashes, lengths <= 3, lengths > 20)
    ]
    word_totals.append(
        counts - distinct_per_list(words.hashes + 3 * prev_hashes, counts)[1]
    )
    ratios = np.column_stack(
        [*byte_ratios, *(total / np.maximum(counts, 1) for total in word_totals)]
    )
    return np.column_stack([ratios, np.sqrt(ratios), np.log1p(counts) / 10])


class Lexicon:
    """Words that predict a defect, with their labelled and positive document counts for each defect."""

    def __init__(
        self,
        words: np.ndarray,
        holders: np.ndarray,
        positive_counts: np.ndarray,
        base_rates: np.ndarray,
    ):
        order = np.argsort(words)
        self._index = HashIndex(words[order])
        self._holders = holders[order]
        self._flawed = positive_counts[order]
        self.base_rates = base_rates

    def features(
        self, hashes: np.ndarray, counts: np.ndarray, labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the scores, from 0 to 1, of the most predictive words for each defect and text.

        For training texts, pass ``labels`` to subtract them from the counts (leave-one-out) and avoid target leakage.
        """
        positions = self._index.find(hashes)
        word_idx, match_counts = distinct_per_list(
            positions[positions >= 0], _sums(positions >= 0, counts)
        )
        text_idx = parent_indices(match_counts)
        doc_counts = self._holders[word_idx]
        positive_counts = self._flawed[word_idx]
        if labels is not None:
            doc_counts = doc_counts - ~np.isnan(labels[text_idx])
            positive_counts = positive_counts - np.nan_to_num(labels[text_idx])
        rates = (positive_counts + _WORD_PRIOR * self.base_rates) / (
            doc_counts + _WORD_PRIOR
        )
        scores = np.maximum(
            2 * (rates - self.base_rates) / (1 - self.base_rates) - 1, 0
        )
        rank = np.arange(len(text_idx)) - start_offsets(match_counts)[text_idx]
        is_top = rank < _NUM_TOP_WORDS
        features = np.zeros((len(self.base_rates), len(counts), _NUM_TOP_WORDS))
        for defect, defect_scores in enumerate(scores.T):
            features[defect, text_idx[is_top], rank[is_top]] = defect_scores[
                np.lexsort((-defect_scores, text_idx))
            ][is_top]
        return np.concatenate([features, features**4], axis=2)


class Classifier(NamedTuple):
    """A trained model with per-defect weights for the style features, the word features and the intercept."""

    defects: list[str]
    lexicon: Lexicon
    weights: np.ndarray

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        """Return the log-odds of each defect (rows) for each text (columns)."""
        words = split_words(texts, ALNUM_WORD_PATTERN)
        style = extract_style_features(texts, words)
        word_features = self.lexicon.features(words.hashes, words.counts)
        return np.stack(
            [
                _build_design_matrix(style, features) @ weights
                for features, weights in zip(word_features, self.weights)
            ]
        )


def _build_design_matrix(style: np.ndarray, word_features: np.ndarray) -> np.ndarray:
    """Stack the features and an intercept. The 0-1 features are scaled up equally so ridge does not mute strong signals."""
    return np.column_stack([10 * style, 10 * word_features, np.ones(len(style))])


def fit_logistic(
    design: np.ndarray, targets: np.ndarray, base_rate: float
) -> np.ndarray:
    """Fit a ridge logistic regression with damped Newton steps, regularized towards always predicting ``base_rate``."""
    prior = np.append(
        np.zeros(design.shape[1] - 1), np.log(base_rate / (1 - base_rate))
    )

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (
            np.logaddexp(0, log_odds) - targets * log_odds
        ).sum() + _RIDGE_PENALTY / 2 * ((weights - prior) ** 2).sum()

    weights = prior
    while True:
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = design.T @ (targets - probs) - _RIDGE_PENALTY * (weights - prior)
        step = np.linalg.solve(
            (design.T * (probs * (1 - probs))) @ design
            + _RIDGE_PENALTY * np.eye(len(prior)),
            gradient,
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        if loss(weights) - loss(weights + step) < 1e-6:
            return weights + step
        weights = weights + step


def _featurise_examples(batch: pa.RecordBatch) -> Columns:
    words = split_words(batch["text"], ALNUM_WORD_PATTERN)
    # MinHash signature: the two smallest shingle hashes usually match for near-duplicates, and rarely for other texts.
    text_idx = parent_indices(words.counts)
    within_text = text_idx[4:] == text_idx[:-4]
    shingles, counts = distinct_per_list(
        hash_ngrams(words.hashes, 5)[within_text], np.maximum(words.counts - 4, 0)
    )
    signatures = _sums(words.hashes.view(np.int64), words.counts).view(np.uint64)
    starts = start_offsets(counts)[counts > 1]
    signatures[counts > 1] = shingles[starts] + shingles[starts + 1]
    style = extract_style_features(batch["text"], words)
    return {
        "family": signatures,
        "style": lists_from_counts(style.ravel(), np.full(len(batch), style.shape[1])),
        "words": lists_from_counts(*distinct_per_list(words.hashes, words.counts)),
    }


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, defects: list[str], max_examples: int
) -> DataFrame:
    """Sample ``style``, ``words`` and ``labels`` for up to ``max_examples`` documents, dropping same-label near-duplicates."""
    texts = select_texts(documents)
    valid_labels = labels.dropna(how="all", subset=defects).join(
        texts.select("doc_id"), "doc_id", "left_semi"
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(
        array(*(avg(col(name).cast("double")) for name in defects))
    )
    sample = (
        mean_labels.toDF("doc_id", "labels")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    schema = "doc_id bigint, labels array<double>, family bigint, style array<double>, words array<bigint>"
    features = map_texts(
        texts.join(broadcast(sample), "doc_id"), _featurise_examples, schema
    )
    examples = stored(
        features.withColumn("row", monotonically_increasing_id()), "labelled-documents"
    )
    representatives = (
        examples.groupBy("family", "labels")
        .agg(*named_columns(row="min_by(row, doc_id)"))
        .select("row")
    )
    return examples.join(
        broadcast(checkpoint(representatives.orderBy("row").limit(max_examples))),
        "row",
        "left_semi",
    )


def _lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length lists to a matrix, mapping nulls to NaN."""
    return (
        pc.list_flatten(lists)
        .to_numpy(zero_copy_only=False)
        .astype(float)
        .reshape(-1, width)
    )


def _fit_lexicon(examples: DataFrame, num_defects: int) -> Lexicon:
    labels = [f"labels[{defect}]" for defect in range(num_defects)]
    rates = examples.selectExpr(
        *(
            f"(coalesce(sum({label}), 0) + 0.1) / (count({label}) + 1)"
            for label in labels
        )
    )
    base_rates = np.array(rates.first(), float)
    # Keep a word if it has a positive score, at least when one clean document containing it is left out.
    margins = ", ".join(
        f"(flawed[{defect}] + {_WORD_PRIOR * base_rate}) / (holders[{defect}] + {_WORD_PRIOR - 1}) - {(1 + base_rate) / 2}"
        for defect, base_rate in enumerate(base_rates)
    )
    word_stats = (
        examples.selectExpr("explode(words) AS word", "labels")
        .groupBy("word")
        .agg(
            array(*(expr(f"count({label})") for label in labels)).alias("holders"),
            array(*(expr(f"coalesce(sum({label}), 0)") for label in labels)).alias(
                "flawed"
            ),
        )
        .where(
            f"array_max(flawed) >= {_WORD_PRIOR} AND array_max(array({margins})) > 0"
        )
        .toArrow()
    )
    doc_counts, positive_counts = (
        _lists_to_matrix(word_stats[name], num_defects)
        for name in ("holders", "flawed")
    )
    return Lexicon(
        to_uint64_hashes(word_stats["word"]), doc_counts, positive_counts, base_rates
    )


def _build_design_rows(lexicon: Broadcast, batches: Batches) -> Iterator[Columns]:
    """Yield each example's labels and its design matrix row for every defect."""
    for batch in (
        full_batch.slice(start, 512)
        for full_batch in batches
        for start in range(0, len(full_batch), 512)
    ):
        labels, style = (
            _lists_to_matrix(batch[name], len(batch[name][0]))
            for name in ("labels", "style")
        )
        word_features = lexicon.value.features(
            to_uint64_hashes(batch["words"].flatten()),
            list_lengths(batch["words"]),
            labels,
        )
        design = np.hstack(
            [_build_design_matrix(style, features) for features in word_features]
        )
        yield {
            "labels": batch["labels"],
            "design": lists_from_counts(
                design.ravel(), np.full(len(batch), design.shape[1])
            ),
        }


def train_classifier(
    documents: DataFrame, labels: DataFrame, max_labelled: int = 40_000
) -> Classifier:
    """Train a classifier on a sample of at most ``max_labelled`` labelled documents.

    ``labels`` has ``doc_id`` and one boolean column per defect. Null labels and labels of missing documents are ignored,
    and conflicting ones are averaged. Without labels, every document gets a low defect probability. The classifier
    keeps every word in the sample that predicts a defect, so ``max_labelled`` is the only bound on its size.
    """
    defects = [name for name in labels.columns if name != "doc_id"]
    examples = _sample_training_examples(documents, labels, defects, max_labelled)
    lexicon = _fit_lexicon(examples, len(defects))
    build_rows = partial(
        _build_design_rows, documents.sparkSession.sparkContext.broadcast(lexicon)
    )
    rows = map_batches(
        examples, build_rows, "labels array<double>, design array<double>"
    ).toArrow()

    designs = _lists_to_matrix(rows["design"], len(defects) * _NUM_FEATURES).reshape(
        -1, len(defects), _NUM_FEATURES
    )
    weights = []
    for defect, targets in enumerate(_lists_to_matrix(rows["labels"], len(defects)).T):
        has_label = ~np.isnan(targets)
        weights.append(
            fit_logistic(
                designs[has_label, defect],
                targets[has_label],
                lexicon.base_rates[defect],
            )
        )
    return Classifier(defects, lexicon, np.array(weights))
