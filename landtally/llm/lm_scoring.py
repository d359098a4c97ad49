"""Document scoring with a log-bilinear language model trained on a corpus.

The vocabulary is open and grows with the corpus, so each token is predicted in two steps. The neural model predicts its
**unit**: the token itself if it is frequent, otherwise a class of similarly spelled tokens. Within a class, a token's
probability comes from exact corpus counts, with add-0.5 smoothing that also covers the unknown token. Tokens frequent
enough to train on also get their own embeddings, which adjust those probabilities by context (``member_softmax``).

Every training token is counted and trained on. Model replicas are trained on shards of the corpus, and Spark averages
their parameters. Shard assignment and row order are derived from content hashes, so the model does not depend on the
input partitioning. Counts of frequent tokens are broadcast; the rest stay in a table and are joined.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landtally.batches.ragged import start_offsets, parent_indices, expand_ranges
from landtally.functions.sql import double
from landtally.llm.frames import (
    Batches,
    Columns,
    to_uint64_hashes,
    lists_from_counts,
    map_batches,
    map_groups,
    map_texts,
    slice_batches,
    stored,
    select_texts,
)
from landtally.llm.hashing import HashIndex, mix64, iter_partial_counts
from landtally.llm.log_bilinear import LogBilinear, Trainer
from landtally.llm.member_softmax import GROUP_SIZE, MemberSoftmax
from landtally.llm.words import WHITESPACE_WORD_PATTERN, split_words
from landtally.operators.frames import with_columns, named_columns
from landtally.operators.skew import lookup_join

_NUM_OUTPUT_UNITS = 2048
# The low bits of a token's hash encode its spelling class.
_NUM_SPELLING_CLASSES = 512
_EOS_TOKEN = np.uint64(0)
# Each phase trains on an inclusive range of the 16 text hash buckets. The short warm-up phases give all tasks a shared
# starting point, without which their embeddings could not be averaged.
_TRAINING_PHASES = ((0, 0), (1, 3), (4, 15))
# Target tokens per shard, raised to one per parameter for larger models so that a replica is smaller than its input.
_LEAST_SHARD_TOKENS = 1 << 20
_VALUES_PER_ROW = 1 << 16
_COPIES_PER_SUM = 64
_WEIGHTED_PARAMS_SCHEMA = "copy int, chunk int, weight bigint, values binary"


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token hashes, with an EOS token after each text, and the token count per text."""
    words = split_words(texts, WHITESPACE_WORD_PATTERN)
    first_byte = words.data[words.starts]
    second_byte = words.data[np.minimum(words.starts + 1, words.ends - 1)]
    spelling_key = (
        first_byte.astype(np.int64) << 9
        | second_byte.astype(np.int64) << 1
        | (words.data[words.ends - 1] < ord("0"))
    )
    tokens = (
        words.hashes
        - (words.hashes & (_NUM_SPELLING_CLASSES - 1))
        + (mix64(spelling_key) & (_NUM_SPELLING_CLASSES - 1))
    )
    return np.insert(tokens, np.cumsum(words.counts), _EOS_TOKEN), words.counts + 1


class Vocabulary:
    """Lookup table of the most frequent tokens' counts, units and member ids, plus each unit's smoothed count.

    Members of a spelling class are split into groups by descending count; ``shares`` has one row of priors per group.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        uses: np.ndarray,
        class_masses: np.ndarray,
        min_count: int,
    ):
        order = np.argsort(tokens)
        tokens, uses = tokens[order], uses[order]
        top_idx = np.argsort(-uses, kind="stable")[
            : _NUM_OUTPUT_UNITS - _NUM_SPELLING_CLASSES
        ]
        self._index = HashIndex(tokens)
        # The extra last entry is a sentinel for out-of-vocabulary tokens.
        self._uses = np.append(uses, 0)
        self._own_unit = np.full(len(tokens) + 1, -1, np.int16)
        self._own_unit[top_idx] = _NUM_SPELLING_CLASSES + np.arange(len(top_idx))
        top_masses = np.bincount(
            (tokens[top_idx] & (_NUM_SPELLING_CLASSES - 1)).view(np.int64),
            uses[top_idx] + 0.5,
            _NUM_SPELLING_CLASSES,
        )
        self.masses = np.append(class_masses + 0.5 - top_masses, uses[top_idx] + 0.5)

        member_idx = np.flatnonzero((self._own_unit[:-1] < 0) & (uses >= min_count))
        class_ids = (tokens[member_idx] & (_NUM_SPELLING_CLASSES - 1)).view(np.int64)
        member_idx = member_idx[np.lexsort((-uses[member_idx], class_ids))]
        class_sizes = np.bincount(class_ids)
        groups_per_class = -(-class_sizes // GROUP_SIZE)
        self._member = np.full(len(tokens) + 1, -1, np.int32)
        self._member[member_idx] = expand_ranges(
            start_offsets(groups_per_class) * GROUP_SIZE, class_sizes
        )[1]
        self.shares = np.zeros((groups_per_class.sum(), GROUP_SIZE), np.float32)
        self.shares.ravel()[self._member[member_idx]] = uses[member_idx] + 0.5
        self.shares /= self.shares.sum(axis=1, keepdims=True)

    def read(
        self, tokens: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's unit trigram, corpus count (0 if not found) and member id (-1 if none).

        The context of each text is left-padded with two EOS tokens.
        """
        token_idx = self._index.find(tokens)
        units = np.maximum(
            self._own_unit[token_idx],
            (tokens & (_NUM_SPELLING_CLASSES - 1)).view(np.int64),
        )
        trigrams = np.stack([np.roll(units, 2), np.roll(units, 1), units], axis=1)
        trigrams[start_offsets(lengths), 0] = units[-1]
        return trigrams, self._uses[token_idx], self._member[token_idx]


class Network(NamedTuple):
    """The two factors of a token's probability: the unit model and the within-group softmax."""

    units: LogBilinear
    members: MemberSoftmax

    def values(self) -> np.ndarray:
        return np.append(self.units.parameters, self.members.vectors)

    def with_values(self, values: np.ndarray) -> "Network":
        unit_params, member_params = np.split(values, [len(self.units.parameters)])
        member_model = self.members._replace(
            vectors=member_params.reshape(self.members.vectors.shape)
        )
        return Network(
            LogBilinear(self.units.unigram, self.units.width, unit_params), member_model
        )


class CorpusModel(NamedTuple):
    """A trained model. ``rare`` has the ``token`` and count (``uses``) of tokens that do not fit in ``vocabulary``."""

    network: Network
    vocabulary: Broadcast
    rare: DataFrame
    tokens: int
    types: int


def _count_tokens(batches: Batches) -> Iterator[Columns]:
    for tokens, counts in iter_partial_counts(
        _tokenize(batch["text"])[0] for batch in slice_batches(batches)
    ):
        yield {"token": tokens, "uses": counts}


def _train_replica(
    vocabulary: Broadcast, start: Broadcast, batches: Batches
) -> Iterator[Columns]:
    shard_id = TaskContext.get().partitionId()
    trainer = Trainer(start.value.units, shard_id)
    member_model = start.value.with_values(start.value.values()).members
    squared_grads = np.ones_like(member_model.shares)
    for batch in slice_batches(batches):
        trigrams, _, member_ids = vocabulary.value.read(*_tokenize(batch["text"]))
        trainer.learn(trigrams)
        member_model.learn(
            member_ids[member_ids >= 0],
            trainer.model.predicted(trigrams[member_ids >= 0]),
            squared_grads,
        )
    params = Network(trainer.model, member_model).values()
    for chunk_id, offset in enumerate(
        range(0, len(params) if trainer.trigrams_seen else 0, _VALUES_PER_ROW)
    ):
        serialized = params[offset : offset + _VALUES_PER_ROW].tobytes()
        yield {
            "copy": [shard_id],
            "chunk": [chunk_id],
            "weight": [trainer.trigrams_seen],
            "values": [serialized],
        }


def _weighted_mean(batches: Batches) -> Columns:
    weighted_sum, total_weight = 0.0, 0
    for row in (row for batch in batches for row in batch.to_pylist()):
        weighted_sum += row["weight"] * np.frombuffer(row["values"], np.float32).astype(
            float
        )
        total_weight += row["weight"]
    mean = (weighted_sum / total_weight).astype(np.float32)
    return {
        "copy": [row["copy"]],
        "chunk": [row["chunk"]],
        "weight": [total_weight],
        "values": [mean.tobytes()],
    }


def _average_replicas(copies: DataFrame, count: int) -> np.ndarray:
    """Return the weighted mean of ``count`` replicas using tree aggregation, or an empty array if none saw any data."""
    while count > 1:
        grouped = with_columns(copies, copy=f"int(copy DIV {_COPIES_PER_SUM})").groupBy(
            "copy", "chunk"
        )
        copies = map_groups(grouped, _weighted_mean, _WEIGHTED_PARAMS_SCHEMA)
        count = math.ceil(count / _COPIES_PER_SUM)
    return np.frombuffer(
        b"".join(copies.toArrow().sort_by("chunk")["values"].to_pylist()), np.float32
    )


def _train_network(
    texts: DataFrame, vocabulary: Broadcast, width: int, tokens: int
) -> Network:
    unit_masses = vocabulary.value.masses
    member_priors = vocabulary.value.shares
    member_model = MemberSoftmax(
        member_priors, np.zeros((len(member_priors), width, GROUP_SIZE), np.float32)
    )
    network = Network(LogBilinear(unit_masses / unit_masses.sum(), width), member_model)
    for first_bucket, last_bucket in _TRAINING_PHASES:
        phase_texts = texts.where(
            f"pmod(xxhash64(text), 16) BETWEEN {first_bucket} AND {last_bucket}"
        )
        num_shards = 1 + tokens * (last_bucket - first_bucket + 1) // (
            16 * max(_LEAST_SHARD_TOKENS, member_model.vectors.size)
        )
        hashed = with_columns(phase_texts, draw="xxhash64(doc_id, text)")
        sharded = hashed.repartitionById(
            num_shards, expr(f"int(pmod(draw, {num_shards}))")
        ).sortWithinPartitions("draw")
        network_bc = texts.sparkSession.sparkContext.broadcast(network)
        mean_params = _average_replicas(
            map_batches(
                sharded,
                partial(_train_replica, vocabulary, network_bc),
                _WEIGHTED_PARAMS_SCHEMA,
            ),
            num_shards,
        )
        network = network.with_values(mean_params) if len(mean_params) else network
        network_bc.unpersist()
    return network


def train_corpus_model(
    documents: DataFrame,
    width: int = 16,
    frequent_tokens: int = 1 << 19,
    min_count: int = 16,
) -> CorpusModel:
    """Train on all ``documents``, with a ``width``-dimensional embedding per token seen at least ``min_count`` times.

    The model is broadcast, so its vocabulary is capped at the ``frequent_tokens`` most frequent tokens. Rarer tokens
    keep their exact counts and share the embeddings of their spelling class. If the corpus is empty, every token is
    unknown.
    """
    texts = select_texts(documents)
    partial_counts = map_batches(
        texts.select("text"), _count_tokens, "token bigint, uses bigint"
    )
    token_counts = stored(
        partial_counts.groupBy("token").agg(*named_columns(uses="sum(uses)")),
        "token-counts",
    )

    # A histogram with a few hundred frequency buckets per spelling class is bounded, yet enough to choose the cutoff.
    bucketed = with_columns(
        token_counts,
        level="floor(8 * log2(uses))",
        spelling=f"token & {_NUM_SPELLING_CLASSES - 1}",
    )
    bucket_stats = bucketed.groupBy("level", "spelling").agg(
        *named_columns(types="count(*)", uses="sum(uses)", most="max(uses)")
    )
    histogram = bucket_stats.toArrow().sort_by(
        [("level", "descending"), ("most", "descending")]
    )
    type_counts, bucket_totals, max_counts, class_ids = (
        histogram[name].to_numpy() for name in ("types", "uses", "most", "spelling")
    )
    cutoff = int(max_counts[np.cumsum(type_counts) > frequent_tokens].max(initial=0))

    frequent_counts = token_counts.where(f"uses > {cutoff}").toArrow()
    class_masses = np.bincount(
        class_ids, bucket_totals + 0.5 * type_counts, _NUM_SPELLING_CLASSES
    )
    vocabulary = Vocabulary(
        to_uint64_hashes(frequent_counts["token"]),
        frequent_counts["uses"].to_numpy(),
        class_masses,
        min_count,
    )
    vocabulary_bc = documents.sparkSession.sparkContext.broadcast(vocabulary)
    rare_counts = token_counts.where(f"uses <= {cutoff}")
    num_tokens = int(bucket_totals.sum())
    return CorpusModel(
        _train_network(texts, vocabulary_bc, width, num_tokens),
        vocabulary_bc,
        rare_counts,
        num_tokens,
        int(type_counts.sum()),
    )


def _score_batch(
    vocabulary: Broadcast, network: Broadcast, batch: pa.RecordBatch
) -> Columns:
    """Return partial scores per text, treating out-of-vocabulary tokens as unknown and listing them in ``others``."""
    tokens, lengths = _tokenize(batch["text"])
    (trigrams, corpus_counts, member_ids), (unit_model, member_model) = (
        vocabulary.value.read(tokens, lengths),
        network.value,
    )
    log_per_count = (
        unit_model.log_probabilities(trigrams)
        - np.log(vocabulary.value.masses)[trigrams[:, 2]]
    )
    log_per_count[member_ids >= 0] += member_model.log_gains(
        member_ids[member_ids >= 0], unit_model.predicted(trigrams[member_ids >= 0])
    )
    oov_counts = np.bincount(
        parent_indices(lengths)[corpus_counts == 0], minlength=len(batch)
    )
    return {
        "n_tokens": lengths,
        "n_frequent": lengths - oov_counts,
        "log_counts": np.add.reduceat(
            np.log10(corpus_counts + 0.5), start_offsets(lengths)
        ),
        "log_per_count": np.add.reduceat(log_per_count, start_offsets(lengths))
        / math.log(10),
        "others": lists_from_counts(tokens[corpus_counts == 0], oov_counts),
    }


def score_documents(documents: DataFrame, model: CorpusModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score`` and ``score`` for each row.

    Tokens are whitespace-delimited words with A to Z lowercased, followed by one EOS token; a null or empty text has
    only the EOS token. ``score`` is the text's log10 probability under the model, and ``unigram_score`` is its log10
    probability under the smoothed unigram counts alone.
    """
    score_fn = partial(
        _score_batch,
        model.vocabulary,
        documents.sparkSession.sparkContext.broadcast(model.network),
    )
    schema = (
        "doc_id bigint, n_tokens bigint, n_frequent bigint, log_counts double, log_per_count double,"
        " others array<bigint>"
    )
    partial_scores = stored(
        with_columns(
            map_texts(select_texts(documents), score_fn, schema),
            row="monotonically_increasing_id()",
        ),
        "scores",
    )
    rare_adjustments = (
        lookup_join(
            partial_scores.selectExpr("row", "explode(others) AS token"),
            model.rare,
            ["token"],
        )
        .groupBy("row")
        .agg(*named_columns(n_rare="count(*)", gain="sum(log10(2 * uses + 1))"))
    )
    log_total = math.log10(model.tokens + 0.5 * (model.types + 1))
    return partial_scores.join(rare_adjustments, "row", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_frequent + coalesce(n_rare, 0) AS n_known",
        f"log_counts + coalesce(gain, 0) - n_tokens * {double(log_total)} AS unigram_score",
        "log_counts + coalesce(gain, 0) + log_per_count AS score",
    )
