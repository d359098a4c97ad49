"""Collocation mining: find phrases whose words co-occur far more often than apart, such as names and fixed expressions.

All n-grams are counted exactly, keyed by their text, in weighted automata (see ``count_automata``):

1. The sorted n-grams are partitioned into *ranges* of roughly equal size. A boundary may fall anywhere, including
   among the n-grams that start with the same very common word or bigram.
2. Each shard of texts sorts its n-grams and builds one automaton per language and range. Only these are shuffled.
3. The automata of each range are merged, summing their weights, and rare n-grams are pruned. Every part of a frequent
   phrase is also frequent, so pruning keeps all the counts needed later.
4. Each phrase is split in two at every position. The parts are routed to their ranges and composed with the automata
   there to look up their counts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from landtally.batches.ragged import start_offsets, parent_indices, expand_ranges
from landtally.functions.sql import named_struct
from landtally.llm.count_automata import (
    NO_STATE,
    CountAutomata,
    encode_ngrams,
    ngrams_to_phrases,
    ngrams_to_sequences,
)
from landtally.llm.frames import (
    Batches,
    Columns,
    map_batches,
    map_cogroups,
    map_groups,
    slice_batches,
    stored,
)
from landtally.llm.hashing import run_starts
from landtally.llm.words import match_bytes, index_words
from landtally.operators.frames import with_columns, named_columns
from landtally.operators.skew import lookup_join, salt_sides, get_target_parallelism
from landtally.workspace import broadcast_if_small, checkpoint_with_metrics

UNDETERMINED_LANG = "und"

# Tokenization patterns. A phrase never spans a clause delimiter.
CLAUSE_DELIMITER_PATTERN = r"[.,;:!?\x0A-\x0D]"
WORD_PATTERN = r"[^.,;:!?\x09-\x0D\x20]+"

_SAMPLES_PER_RANGE = 32
_BOUNDARY_WORD_BYTES = 12
_TOP_K_FAN_IN = 8
_RANGE_KEYS = ["lang", "range"]


@dataclass(frozen=True)
class PhraseRules:
    """Criteria for selecting phrases.

    * ``max_words`` and ``min_count``: a candidate has 2 to ``max_words`` words and occurs at least ``min_count`` times.
    * ``subsumed_percent``: drop a candidate if a longer one containing it has at least this percentage of its count.
    * ``top``: the number of phrases to return per language.
    """

    max_words: int = 3
    min_count: int = 10
    subsumed_percent: int = 50
    top: int = 2000


@dataclass(frozen=True)
class PartitionSizes:
    """Partitioning settings. None of them affects the results.

    * ``shard_bytes``: the amount of text whose n-grams are sorted at once.
    * ``range_bytes``: the target amount of text per range, unless that would create more than ``most_ranges`` ranges.
      Range boundaries are broadcast and take at most 16 bytes per word.
    * ``parts_per_task``: the maximum number of phrase parts looked up at once.
    """

    shard_bytes: int = 4 << 20
    range_bytes: int = 4 << 20
    most_ranges: int = 1 << 21
    parts_per_task: int = 250_000


def _ngram_windows(
    texts: pa.Array, max_words: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, the longest n-gram starting at each word, and the word count of each text."""
    words = index_words(texts, WORD_PATTERN)
    clause_ids = np.searchsorted(
        np.flatnonzero(match_bytes(words.data, CLAUSE_DELIMITER_PATTERN)), words.starts
    ) + parent_indices(words.counts)
    windows = np.full((max_words, len(clause_ids)), NO_STATE, np.int32)
    for offset in range(min(max_words, len(clause_ids))):
        end = len(clause_ids) - offset
        windows[offset, :end] = np.where(
            clause_ids[offset:] == clause_ids[:end], words.numbers[offset:], NO_STATE
        )
    return words.vocabulary, windows, words.counts


def _sample_range_boundaries(
    texts: DataFrame, max_words: int, sizes: PartitionSizes
) -> pa.Array:
    """Return range boundaries as word lists, evenly spaced through a sorted sample of the n-grams."""

    def sample_ngrams(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            vocabulary, windows, word_counts = _ngram_windows(batch["text"], max_words)
            text_idx = parent_indices(batch["draws"].to_numpy() * (word_counts > 0))
            sample_idx = start_offsets(word_counts)[text_idx] + np.random.default_rng(
                windows.size
            ).integers(word_counts[text_idx])
            yield {
                "words": ngrams_to_sequences(
                    pc.binary_slice(vocabulary, 0, _BOUNDARY_WORD_BYTES),
                    windows[:, sample_idx],
                )
            }

    num_samples_expr = f"bigint(octet_length(text) / {sizes.range_bytes} * {_SAMPLES_PER_RANGE} + rand(0))"
    sampled_ngrams = map_batches(
        with_columns(texts, draws=num_samples_expr).where("draws > 0"),
        sample_ngrams,
        "words array<binary>",
    )
    sample, metrics = checkpoint_with_metrics(sampled_ngrams, size="count(*)")
    step = max(_SAMPLES_PER_RANGE, math.ceil(metrics["size"] / sizes.most_ranges))
    boundaries = sample.orderBy("words").where(
        f"monotonically_increasing_id() % {1 << 33} % {step} = {step // 2}"
    )
    return boundaries.toArrow()["words"].combine_chunks()


def _sort_keys(
    alphabet: pa.Array, ngrams: np.ndarray, boundaries: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return integer keys that order ``ngrams`` word by word, and comparable sorted keys for ``boundaries``."""
    boundary_alphabet, boundary_ngrams = encode_ngrams(boundaries, len(ngrams))
    ranks = (
        pc.rank(pa.concat_arrays([alphabet, boundary_alphabet]), tiebreaker="dense")
        .to_numpy()
        .astype(np.int32)
    )
    word_ranks, boundary_ranks = (
        np.append(part, np.int32(0)) for part in np.split(ranks, [len(alphabet)])
    )
    keys = np.zeros(ngrams.shape[1] + boundary_ngrams.shape[1], np.int64)
    base = len(ranks) + 1
    for word_ids, boundary_word_ids in zip(ngrams, boundary_ngrams):
        if (int(keys.max(initial=0)) + 1) * base >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys *= base
        keys += np.concatenate(
            [word_ranks[word_ids], boundary_ranks[boundary_word_ids]]
        )
    return keys[: ngrams.shape[1]], np.sort(keys[ngrams.shape[1] :])


def _count_sorted_ngrams(
    windows: np.ndarray,
    vocabulary: pa.Array,
    languages: np.ndarray,
    boundaries: pa.Array,
) -> tuple[np.ndarray, ...]:
    """Return the language, range, n-gram and count of each distinct prefix of ``windows``, sorted in that order."""
    starts = [np.flatnonzero(word_ids != NO_STATE) for word_ids in windows]
    ngrams, languages = np.hstack([windows[:, idx] for idx in starts]), np.concatenate(
        [languages[idx] for idx in starts]
    )
    for depth, num_shorter in enumerate(
        start_offsets(np.array([len(idx) for idx in starts]))
    ):
        ngrams[depth, :num_shorter] = NO_STATE
    keys, boundary_keys = _sort_keys(vocabulary, ngrams, boundaries)
    order = np.argsort(keys)
    order = order[np.argsort(languages[order], kind="stable")]
    group_starts = run_starts(languages[order], keys[order])
    counts = np.diff(group_starts, append=len(order))
    unique_idx = order[group_starts]
    return (
        languages[unique_idx],
        np.searchsorted(boundary_keys, keys[unique_idx], "right"),
        ngrams[:, unique_idx],
        counts,
    )


def _build_shard_automata(
    texts: DataFrame, boundaries: Broadcast, max_words: int, shard_bytes: int
) -> DataFrame:
    """Build an ``automaton`` of n-gram counts for each shard, ``lang`` and ``range``."""

    def build_automata(shard: pa.RecordBatch) -> Columns:
        vocabulary, windows, word_counts = _ngram_windows(shard["text"], max_words)
        encoded_langs = shard["lang"].dictionary_encode()
        word_lang_ids = np.repeat(
            encoded_langs.indices.to_numpy().astype(
                np.min_scalar_type(len(encoded_langs.dictionary))
            ),
            word_counts,
        )
        lang_ids, range_ids, ngrams, counts = _count_sorted_ngrams(
            windows, vocabulary, word_lang_ids, boundaries.value
        )
        group_starts = run_starts(lang_ids, range_ids)
        automata = CountAutomata.from_sorted(
            vocabulary,
            parent_indices(np.diff(group_starts, append=len(counts))),
            ngrams,
            counts,
        )
        return {
            "lang": encoded_langs.dictionary.take(lang_ids[group_starts]),
            "range": range_ids[group_starts],
            "automaton": automata.packed(),
        }

    schema = "lang string, range int, automaton array<binary>"
    return map_batches(
        texts,
        lambda batches: map(build_automata, slice_batches(batches, shard_bytes)),
        schema,
    )


def _merge_shard_automata(
    shard_automata: DataFrame, min_count: int, range_bytes: int, num_partitions: int
) -> DataFrame:
    """Return the word count (``words``) and ``automaton`` of frequent n-grams, if any, per ``lang`` and ``range``."""

    def merge_automata(batches: Batches) -> Columns:
        buffered = []
        for batch in batches:
            if sum(packed.nbytes for packed in buffered[1:]) > max(
                range_bytes, buffered[0].nbytes if buffered else 0
            ):
                buffered = [
                    CountAutomata.unpack(pa.concat_arrays(buffered))
                    .union()
                    .packed()
                    .cast(buffered[0].type)
                ]
            buffered.append(batch["automaton"])
        merged = CountAutomata.unpack(pa.concat_arrays(buffered)).union()
        frequent = CountAutomata.from_sorted(
            merged.alphabet, *merged.accepted(min_count)
        ).packed()
        group_key = {name: batch[name][:1] for name in _RANGE_KEYS}
        return {
            **group_key,
            "words": [merged.layers[0].weights.sum()],
            "automaton": frequent if len(frequent) else [None],
        }

    schema = "lang string, range int, words bigint, automaton array<binary>"
    return map_groups(
        shard_automata.repartition(num_partitions, *_RANGE_KEYS).groupBy(*_RANGE_KEYS),
        merge_automata,
        schema,
    )


def _parts(range_automata: DataFrame, boundaries: Broadcast) -> DataFrame:
    """Split each multi-word ``phrase`` in two at every ``cut``, returning a row per ``part`` with its ``range``."""

    def split_phrases(batches: Batches) -> Iterator[Columns]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            automata = CountAutomata.unpack(row["automaton"])
            _, ngrams, counts = automata.accepted()
            phrase_idx, cuts = expand_ranges(
                np.ones_like(counts), (ngrams != NO_STATE).sum(axis=0) - 1
            )
            depth = np.arange(len(ngrams))[:, None]
            padded = np.vstack([ngrams, np.full_like(ngrams, NO_STATE)])
            parts = np.hstack(
                [
                    np.where(depth < cuts, ngrams[:, phrase_idx], NO_STATE),
                    padded[depth + cuts, phrase_idx],
                ]
            )
            keys, boundary_keys = _sort_keys(automata.alphabet, parts, boundaries.value)
            yield {
                "lang": pa.repeat(row["lang"][0], len(keys)),
                "range": np.searchsorted(boundary_keys, keys, "right"),
                "phrase": ngrams_to_phrases(automata.alphabet, ngrams).take(
                    np.tile(phrase_idx, 2)
                ),
                "a": np.tile(counts[phrase_idx], 2),
                "cut": np.tile(cuts, 2),
                "is_first": np.repeat([True, False], len(cuts)),
                "part": ngrams_to_phrases(automata.alphabet, parts),
            }

    schema = "lang string, range int, phrase string, a bigint, cut int, is_first boolean, part string"
    return map_batches(range_automata, split_phrases, schema)


def _with_part_counts(
    parts: DataFrame, range_automata: DataFrame, parts_per_task: int
) -> DataFrame:
    """Add each part's count as ``f``. Skewed ranges are salted, replicating their automata across enough tasks."""
    parts_per_salt = min(
        parts_per_task, parts.count() // get_target_parallelism(parts) + 1
    )
    salt_counts = broadcast_if_small(
        parts.groupBy(*_RANGE_KEYS).agg(
            *named_columns(copies=f"int(ceil(count(*) / {parts_per_salt}))")
        )
    )
    salted_parts, salted_automata = salt_sides(
        lookup_join(parts, salt_counts, _RANGE_KEYS),
        range_automata.join(salt_counts, _RANGE_KEYS),
        "copies",
        "copy",
    )

    def look_up_counts(parts_table: pa.Table, automaton_table: pa.Table) -> Columns:
        automaton = CountAutomata.unpack(automaton_table["automaton"].combine_chunks())
        encoded_parts = encode_ngrams(
            pc.split_pattern(parts_table["part"].combine_chunks(), " "),
            len(automaton.layers),
        )
        return {
            **dict(zip(parts_table.column_names, parts_table.columns)),
            "f": automaton.compose(*encoded_parts),
        }

    schema = "lang string, phrase string, a bigint, cut int, is_first boolean, part string, f bigint"
    return map_cogroups(
        salted_parts, salted_automata, [*_RANGE_KEYS, "copy"], look_up_counts, schema
    )


def _score_phrases(parts: DataFrame, rules: PhraseRules) -> DataFrame:
    """Compute ``a``, ``l``, ``r`` and ``score`` for each ``phrase`` that is not subsumed by a longer one.

    Checking parts is sufficient: if any longer candidate subsumes a phrase, so does one with exactly one more word,
    and the phrase is one of its parts.
    """
    subsumed_condition = (
        f"contains(part, ' ') AND 100 * a >= {rules.subsumed_percent} * f"
    )
    flagged_parts = with_columns(
        parts,
        is_subsumed=f"explode(IF({subsumed_condition}, array(false, true), array(false)))",
    )
    count_exprs, cut_exprs = {}, []
    for cut in range(1, rules.max_words):
        for side, side_condition in (("l", "is_first"), ("r", "NOT is_first")):
            count_exprs[f"{side}{cut}"] = (
                f"max(f) FILTER (WHERE cut = {cut} AND {side_condition})"
            )
        score_expr = f"(CAST(a AS decimal(38)) * a * 1000000) DIV (CAST(l{cut} AS decimal(38)) * r{cut})"
        cut_exprs.append(
            f"IF(l{cut} IS NULL, NULL, {named_struct(score=score_expr, cut=str(cut), l=f'l{cut}', r=f'r{cut}')})"
        )
    return (
        flagged_parts.groupBy(
            "lang", *named_columns(phrase="IF(is_subsumed, part, phrase)")
        )
        .agg(
            *named_columns(
                a="max(a)", is_subsumed="bool_or(is_subsumed)", **count_exprs
            )
        )
        .where("NOT is_subsumed")
        .selectExpr(
            "lang", "phrase", "a", f"inline(array(least({', '.join(cut_exprs)}, NULL)))"
        )
    )


def _top_k_per_language(scored: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` phrases per language with their ``rank``, ranking within hash buckets before merging them."""

    def take_top_k(df: DataFrame, partition_by: str) -> DataFrame:
        rank_expr = f"bigint(row_number() OVER (PARTITION BY {partition_by} ORDER BY score DESC, a DESC, phrase))"
        return with_columns(df, rank=rank_expr).where(f"rank <= {top}")

    num_buckets = _TOP_K_FAN_IN ** math.ceil(
        math.log(get_target_parallelism(scored), _TOP_K_FAN_IN)
    )
    while num_buckets > 1:
        scored = take_top_k(scored, f"lang, pmod(xxhash64(phrase), {num_buckets})")
        num_buckets = num_buckets // _TOP_K_FAN_IN
    return take_top_k(scored, "lang")


def mine_collocations(
    documents: DataFrame,
    rules: PhraseRules = PhraseRules(),
    sizes: PartitionSizes = PartitionSizes(),
) -> DataFrame:
    """Return the top phrases per language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Texts are lowercased (A to Z only), split into clauses on ``CLAUSE_DELIMITER_PATTERN``, then into words on spaces
    and tabs. Per ``lang``, ``n`` is the total word count and ``a`` is the number of occurrences of the phrase within
    clauses, including overlaps. Splitting the phrase into parts that occur ``l`` and ``r`` times scores exactly
    floor(1000000 * a * a / (l * r)). The lowest-scoring split is used, with ties going to the earliest. Phrases are
    ranked by score, then ``a``, both descending, then by the phrase itself.

    Only ``text`` and ``lang`` are read. A null language is treated as ``und``, and a null or empty text has no words.
    Texts are never truncated, and duplicate rows are counted each time. Empty input, or a language with no candidates,
    produces no rows.
    """
    if rules.max_words < 2 or rules.min_count < 1:
        raise ValueError("a phrase has at least two words and occurs at least once")
    texts = documents.selectExpr(
        f"coalesce(make_valid_utf8(CAST(lang AS STRING)), '{UNDETERMINED_LANG}') AS lang",
        "make_valid_utf8(CAST(text AS STRING)) AS text",
    )
    boundaries = _sample_range_boundaries(texts, rules.max_words, sizes)
    num_partitions = max(get_target_parallelism(texts), len(boundaries))
    boundaries = texts.sparkSession.sparkContext.broadcast(boundaries)
    shard_automata = _build_shard_automata(
        texts, boundaries, rules.max_words, sizes.shard_bytes
    )
    range_automata = stored(
        _merge_shard_automata(
            shard_automata, rules.min_count, sizes.range_bytes, num_partitions
        ),
        "ngram-automata",
    )

    frequent_automata = range_automata.where("automaton IS NOT NULL").drop("words")
    parts = _with_part_counts(
        stored(_parts(frequent_automata, boundaries), "phrase-parts"),
        frequent_automata,
        sizes.parts_per_task,
    )
    word_totals = range_automata.groupBy("lang").agg(*named_columns(n="sum(words)"))
    top_phrases = _top_k_per_language(_score_phrases(parts, rules), rules.top)
    return top_phrases.join(word_totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
