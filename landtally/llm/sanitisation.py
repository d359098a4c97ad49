"""Redact personally identifiable information (PII) and the terms that indirectly disclose it.

**Protected entities** are the direct identifiers in the corpus plus any names supplied by the caller. Masking them is
not enough if another term is strongly associated with one. Over ``N`` texts, an entity ``c`` has information content
``IC(c) = log(N / n(c))``, of which a term ``t`` reveals ``PMI(c; t) = log(N n(c, t) / (n(c) n(t)))``. A term's
**disclosure** score is its maximum ``PMI / IC`` over all entities; at 1, the term alone identifies the entity. Terms at
or above a threshold are masked in every document, including those that do not mention the entity. This follows
Sanchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016).

All four counts are taken over **context groups** (the ``setting`` column; see ``settings``). A group is a text with its
exact and near duplicates, and contains the union of their terms and entities. This stops duplicates from inflating the
association between a text's rare words and its entity, or from diluting a real association found in other texts.

With millions of entity-term pairs, some co-occur by chance, especially for common entities such as those in footers. A
pair therefore counts only if it is statistically significant after correcting for multiple testing and text length.
"""

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    create_map,
    expr,
    lit,
    make_valid_utf8,
    size,
    try_element_at,
    when,
)

from landtally.batches.ragged import to_bool_mask, parent_indices
from landtally.functions.sql import double
from landtally.llm.frames import (
    Batches,
    Columns,
    BloomFilter,
    pack_keyed_rows,
    select_keyed_texts,
    lists_from_counts,
    map_batches,
    map_texts,
    slice_batches,
    stored,
    select_texts,
)
from landtally.llm.hashing import distinct_per_list, iter_partial_counts, hash_spans
from landtally.llm.identifiers import (
    PII_PREFILTER_PATTERN,
    Span,
    find_embedded_numbers,
    find_identifiers,
)
from landtally.llm.settings import compute_signatures, with_context_groups
from landtally.llm.words import ALNUM_WORD_PATTERN, index_words, split_words, text_bytes
from landtally.operators.bloom import SelectiveLookup
from landtally.operators.frames import named_columns, create_empty_df
from landtally.operators.skew import lookup_join, pair_join
from landtally.workspace import broadcast_if_small, checkpoint, checkpoint_with_metrics

_SANITISED_SCHEMA = "struct<text: string, spans: array<struct<kind: string, start: bigint, end: bigint>>>"
_SANITISED_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "spans": pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
        ),
    }
)
_REDACTION_PLACEHOLDER = "[REMOVED]"


@dataclass(frozen=True)
class SanitisationPolicy:
    """Configuration for the entities to protect and the thresholds for masking terms.

    ``names`` lists additional entities, matched case-insensitively as whole words. A term co-occurs with every entity
    in its context group. A pair counts if it occurs in at least ``min_settings`` groups and is significant at a
    family-wise error rate of ``false_alarm``. A term whose disclosure reaches ``generalise_at`` is replaced by its
    nearest non-disclosing ancestor in ``broader``, or else by a type placeholder; at ``remove_at`` it is fully redacted.
    """

    names: tuple[str, ...] = ()
    min_settings: int = 3
    false_alarm: float = 0.01
    generalise_at: float = 0.9
    remove_at: float = 0.99
    broader: Mapping[str, str] = field(default_factory=dict)

    def entities_in(self, text: str) -> list[Span]:
        spans = find_identifiers(text)
        spans += find_embedded_numbers(text, spans)
        if self.names:
            names_pattern = "|".join(
                map(re.escape, sorted(self.names, key=len, reverse=True))
            )
            spans += [
                Span("name", *match.span())
                for match in re.finditer(rf"(?i)(?<!\w)(?:{names_pattern})(?!\w)", text)
            ]
        return spans

    def may_have_entities(self, texts: pa.Array) -> np.ndarray:
        return to_bool_mask(
            texts.is_valid()
            if self.names
            else pc.match_substring_regex(texts, PII_PREFILTER_PATTERN)
        )


DEFAULT_POLICY = SanitisationPolicy()


def _find_non_entity_terms(text: str, entities: list[Span]) -> list[re.Match]:
    """Return matches for the words that do not overlap an entity, with ASCII letters lowercased."""
    entity_mask = bytearray(len(text))
    for span in entities:
        entity_mask[span.start : span.end] = b"\x01" * (span.end - span.start)
    words = re.finditer(ALNUM_WORD_PATTERN, text.encode().lower().decode())
    return [word for word in words if entity_mask.find(1, *word.span()) < 0]


def _hash_strings(strings: list[str]) -> np.ndarray:
    data, offsets = text_bytes(pa.array(strings, pa.string()))
    return hash_spans(data, offsets[:-1], offsets[1:])


def _normalise_entity(text: str, entity: Span) -> str:
    value = text[entity.start : entity.end]
    return f"{entity.kind}:{re.sub('[^0-9]', '', value) if entity.kind in ('card', 'phone') else value.lower()}"


def _profile_batch(policy: SanitisationPolicy, batch: pa.RecordBatch) -> Columns:
    """Return the hashes of each text's distinct ``entities``, plus the columns from ``compute_signatures``."""
    batch_entities = []
    counts = np.zeros(len(batch), np.int64)
    for row in np.flatnonzero(policy.may_have_entities(batch["text"])):
        text = batch["text"][row].as_py()
        row_entities = sorted(
            {_normalise_entity(text, entity) for entity in policy.entities_in(text)}
        )
        batch_entities += row_entities
        counts[row] = len(row_entities)
    return {
        "entities": lists_from_counts(_hash_strings(batch_entities), counts),
        **compute_signatures(batch["text"]),
    }


def _extract_terms(policy: SanitisationPolicy, batch: pa.RecordBatch) -> Columns:
    """Return each text's distinct ``terms`` and their hash ``keys``."""
    words = index_words(_strip_entities(batch["text"], policy), ALNUM_WORD_PATTERN)
    term_ids, counts = distinct_per_list(words.numbers, words.counts)
    data, offsets = text_bytes(words.vocabulary)
    keys = hash_spans(data, offsets[:-1], offsets[1:])
    return {
        "terms": lists_from_counts(words.vocabulary.take(term_ids), counts),
        "keys": lists_from_counts(keys[term_ids], counts),
    }


def _strip_entities(texts: pa.Array, policy: SanitisationPolicy) -> pa.Array:
    """Remove words that overlap an entity so they are not counted as terms."""
    stripped = texts.to_pylist()
    for row in np.flatnonzero(policy.may_have_entities(texts)):
        if entities := policy.entities_in(stripped[row]):
            stripped[row] = " ".join(
                term[0] for term in _find_non_entity_terms(stripped[row], entities)
            )
    return pa.array(stripped, texts.type)


def _filter_term_keys(
    wanted: Broadcast, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct term keys that pass the Bloom filter, and the number of keys per text."""
    words = split_words(texts, ALNUM_WORD_PATTERN)
    is_match = wanted.value.may_hold(words.hashes)
    return distinct_per_list(
        words.hashes[is_match],
        np.bincount(parent_indices(words.counts)[is_match], minlength=len(texts)),
    )


def _broadcast_term_filter(terms: DataFrame) -> Broadcast:
    return terms.sparkSession.sparkContext.broadcast(BloomFilter(terms.select("key")))


def _count_term_frequencies(
    texts: DataFrame,
    duplicate_texts: DataFrame,
    terms: DataFrame,
    policy: SanitisationPolicy,
) -> DataFrame:
    """Count the context groups (``with_term``) containing each ``key`` in ``terms``, plus Bloom filter false positives.

    Document frequencies are pre-aggregated per task. Only ``duplicate_texts`` are then grouped by context group, to
    subtract the overcount.
    """
    term_filter = _broadcast_term_filter(terms)

    def extract_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return _filter_term_keys(term_filter, _strip_entities(batch["text"], policy))

    def count_documents(batches: Batches) -> Iterator[Columns]:
        for keys, doc_counts in iter_partial_counts(
            extract_keys(batch)[0] for batch in slice_batches(batches)
        ):
            yield {"key": keys, "documents": doc_counts}

    key_lists = map_texts(
        duplicate_texts,
        lambda batch: {"keys": lists_from_counts(*extract_keys(batch))},
        "setting bigint, keys array<bigint>",
    )
    overcounts = (
        key_lists.selectExpr("setting", "explode(keys) AS key")
        .groupBy("setting", "key")
        .count()
        .where("count > 1")
    )
    partial_counts = map_batches(
        texts.select("text"), count_documents, "key bigint, documents bigint"
    )
    return (
        partial_counts.union(overcounts.selectExpr("key", "1 - count"))
        .groupBy("key")
        .agg(*named_columns(with_term="sum(documents)"))
    )


def _holders(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return (``row_key``, ``key``) for each of ``terms`` found in a document, plus Bloom filter false positives."""
    if terms.isEmpty():
        return create_empty_df(texts.sparkSession, "row_key string, key bigint")
    term_filter = _broadcast_term_filter(terms)

    def extract_keys(batch: pa.RecordBatch) -> Columns:
        return {
            "keys": lists_from_counts(*_filter_term_keys(term_filter, batch["text"]))
        }

    return map_texts(
        texts, extract_keys, "row_key string, keys array<bigint>"
    ).selectExpr("row_key", "explode(keys) AS key")


def _find_recurring_entities(
    mentions: DataFrame, total: int, total_words: int, policy: SanitisationPolicy
) -> DataFrame:
    """Return each recurring ``entity``, its context group count (``with_entity``) and its baseline ``chance``.

    ``chance`` is the probability that a random word falls in one of the entity's groups. Entities that occur in exactly
    the same groups, such as the entries of a directory, have the same disclosing terms, so only one representative is
    kept. Entities that occur in every group have zero information content and are dropped.
    """
    baseline_probability = f"greatest(sum(words) / {total_words}L, count(*) / {total}L)"
    return (
        mentions.groupBy("entity")
        .agg(
            *named_columns(
                with_entity="count(*)",
                chance=baseline_probability,
                where="bit_xor(xxhash64(setting))",
            )
        )
        .where(f"with_entity BETWEEN {policy.min_settings} AND {total - 1}L")
        .groupBy("where", "with_entity", "chance")
        .agg(*named_columns(entity="min(entity)"))
        .drop("where")
    )


def _score_disclosures(
    entities: DataFrame,
    terms: DataFrame,
    total: int,
    num_tests: int,
    policy: SanitisationPolicy,
) -> DataFrame:
    """Return the disclosing terms, scored by co-occurrence with entities. Marginal counts prune most pairs early."""
    information_content = f"ln({total}L / with_entity)"
    cooccurrences = (
        pair_join(entities, terms, ["setting"])
        .where(
            f"1 + ln(with_entity / with_term) / {information_content} >= {policy.generalise_at}"
        )
        .groupBy("entity", "with_entity", "chance", "term", "key", "with_term")
        .agg(*named_columns(share="count(*) / with_term", together="count(*)"))
        .where(f"together >= {policy.min_settings} AND share > chance")
    )
    # Chernoff bound: the probability of a share this high under independence is at most exp(-chernoff_exponent).
    kl_complement = (
        "IF(share < 1, (1 - share) * ln(try_divide(1 - share, 1 - chance)), 0)"
    )
    chernoff_exponent = f"with_term * (share * ln(share / chance) + {kl_complement})"
    return (
        cooccurrences.where(
            f"{chernoff_exponent} >= {double(math.log(num_tests / policy.false_alarm))}"
        )
        .groupBy("term", "key")
        .agg(*named_columns(disclosure=f"max(1 + ln(share) / {information_content})"))
        .where(f"disclosure >= {policy.generalise_at}")
    )


def find_disclosing_terms(
    documents: DataFrame, policy: SanitisationPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each ``term`` whose corpus-wide ``disclosure`` reaches the masking threshold, with its hash ``key``."""
    texts = select_texts(documents).selectExpr(
        "text", "xxhash64(coalesce(text, '')) AS text_key"
    )
    schema = (
        "text_key bigint, entities array<bigint>, words bigint, signature array<int>"
    )
    row_profiles = map_texts(texts, partial(_profile_batch, policy), schema)
    profiles = stored(
        with_context_groups(
            stored(row_profiles.groupBy(*row_profiles.columns).count(), "texts")
        ),
        "settings",
    )
    group_sizes = profiles.groupBy("setting").agg(
        *named_columns(words="max(words)", documents="sum(count)")
    )
    groups, metrics = checkpoint_with_metrics(
        group_sizes, total="count(*)", words="coalesce(sum(words), 0)"
    )
    total = metrics["total"]
    total_words = max(metrics["words"], 1)

    group_entities = profiles.selectExpr(
        "setting", "explode(entities) AS entity"
    ).distinct()
    mentions = checkpoint(
        lookup_join(group_entities, groups.drop("documents"), ["setting"])
    )
    entities, metrics = checkpoint_with_metrics(
        _find_recurring_entities(mentions, total, total_words, policy), count="count(*)"
    )
    if not metrics["count"]:
        return create_empty_df(
            documents.sparkSession, "term string, key bigint, disclosure double"
        )
    mentions = checkpoint(lookup_join(mentions.drop("words"), entities, ["entity"]))

    def get_group_texts(selected_groups: DataFrame) -> DataFrame:
        members = lookup_join(
            profiles.select("text_key", "setting"),
            selected_groups.select("setting").distinct(),
            ["setting"],
        )
        return SelectiveLookup(members, ["text_key"]).join(texts)

    schema = "setting bigint, terms array<string>, keys array<bigint>"
    term_lists = map_texts(
        get_group_texts(mentions), partial(_extract_terms, policy), schema
    )
    group_terms = stored(
        term_lists.selectExpr(
            "setting", "inline(arrays_zip(terms, keys)) AS (term, key)"
        ).distinct(),
        "terms",
    )
    recurring_keys = checkpoint(
        group_terms.groupBy("key")
        .count()
        .where(f"count >= {policy.min_settings}")
        .select("key")
    )
    frequencies = _count_term_frequencies(
        texts, get_group_texts(groups.where("documents > 1")), recurring_keys, policy
    )
    terms = stored(
        SelectiveLookup(frequencies.join(recurring_keys, "key"), ["key"]).join(
            group_terms
        ),
        "counted-terms",
    )
    num_tests = metrics["count"] * max(total_words // policy.min_settings, 1)
    return checkpoint(_score_disclosures(mentions, terms, total, num_tests, policy))


def _with_replacements(terms: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Add a ``replacement`` column with the substitute text for each disclosing term."""
    ancestors = sorted(set(policy.broader.values()))
    unsafe_ancestors = (
        {row.term for row in terms.where(col("term").isin(ancestors)).collect()}
        if ancestors
        else set()
    )
    map_entries = []
    for term in policy.broader:
        path = [term, policy.broader[term]]
        while path[-1] in unsafe_ancestors and path[-1] not in path[:-1]:
            path.append(policy.broader.get(path[-1]))
        map_entries += [term, None if path[-1] in unsafe_ancestors else path[-1]]
    generalised = coalesce(
        try_element_at(
            create_map(*(lit(name).cast("string") for name in map_entries)), "term"
        ),
        expr("IF(term RLIKE '^[0-9]+$', '[NUMBER]', '[TERM]')"),
    )
    should_redact = col("disclosure") >= policy.remove_at
    return terms.withColumn(
        "replacement",
        when(should_redact, _REDACTION_PLACEHOLDER).otherwise(generalised),
    )


def _sanitise_text(
    text: str, replacements: Mapping[str, str], policy: SanitisationPolicy
) -> dict:
    spans = policy.entities_in(text)
    masks = [(span.start, span.end, f"[{span.kind.upper()}]") for span in spans]
    for term in _find_non_entity_terms(text, spans) if replacements else ():
        if term[0] in replacements:
            spans.append(Span("term", *term.span()))
            masks.append((*term.span(), replacements[term[0]]))
    parts, cursor = [], 0
    for start, end, mask in sorted(masks):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return {"text": "".join([*parts, text[cursor:]]), "spans": spans}


def _sanitise_rows(documents: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return each row as a ``document`` struct with its ``sanitised`` result, or null if the prefilters skip it."""
    terms = _with_replacements(find_disclosing_terms(documents, policy), policy)
    term_occurrences = checkpoint(_holders(select_keyed_texts(documents), terms))
    terms_by_row = lookup_join(term_occurrences, terms, ["key"]).groupBy("row_key")
    replacements = terms_by_row.agg(
        *named_columns(
            replacements="map_from_entries(collect_set(struct(term, replacement)))"
        )
    )

    @arrow_udf(_SANITISED_SCHEMA)
    def sanitise(texts: pa.Array, replacement_maps: pa.Array) -> pa.Array:
        results = [None] * len(texts)
        for row in np.flatnonzero(
            policy.may_have_entities(texts) | to_bool_mask(replacement_maps.is_valid())
        ):
            results[row] = _sanitise_text(
                texts[row].as_py(), dict(replacement_maps[row].as_py() or ()), policy
            )
        return pa.array(results, _SANITISED_ARROW_TYPE)

    rows = pack_keyed_rows(documents).join(
        broadcast_if_small(replacements), "row_key", "left"
    )
    text = make_valid_utf8(col("document.text").cast("string"))
    return rows.select("document", sanitise(text, "replacements").alias("sanitised"))


def personal_data(
    documents: DataFrame, policy: SanitisationPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each row's ``doc_id``, its sanitised ``text`` and the ``spans`` masked in the original text.

    Each span has a ``kind`` and ``start`` and ``end`` offsets in code points. Spans are ordered by kind (``email``,
    ``ip``, ``card``, ``phone``, ``number``, ``name``, ``term``), then by start. Overlapping spans are all listed but
    share one mask. A null text stays null and has no spans. Duplicate rows are all sanitised, but count only once in
    the disclosure statistics.
    """
    return _sanitise_rows(documents, policy).selectExpr(
        "CAST(document.doc_id AS BIGINT) AS doc_id",
        "coalesce(sanitised.text, document.text) AS text",
        "coalesce(sanitised.spans, array()) AS spans",
    )


def sanitise_documents(
    documents: DataFrame,
    policy: SanitisationPolicy = DEFAULT_POLICY,
    length_column: str | None = None,
) -> DataFrame:
    """Return all documents with their original columns and ``text`` sanitised as in ``personal_data``.

    If given, ``length_column`` is set to the new character count where the text changed. Other rows are unchanged.
    """
    updated_document = col("document").withField("text", col("sanitised.text"))
    if length_column:
        length = F.length("sanitised.text").cast(
            documents.schema[length_column].dataType
        )
        updated_document = updated_document.withField(length_column, length)
    document = when(size("sanitised.spans") > 0, updated_document).otherwise(
        col("document")
    )
    return (
        _sanitise_rows(documents, policy)
        .select(document.alias("document"))
        .select("document.*")
    )
