"""Jobs that run the corpus operators with production settings over a folder of ``<table>.parquet`` files."""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from landtally.batches.ragged import start_offsets
from landtally.llm.bpe import ByteBpeTokenizer
from landtally.llm.chunked_encoding import TokenColumns, encode_documents
from landtally.llm.collocations import mine_collocations
from landtally.llm.decontamination import flag_contamination
from landtally.llm.frames import Columns
from landtally.llm.identifiers import PII_TYPES
from landtally.llm.jaccard_join import cluster_by_jaccard
from landtally.llm.language_id import identify_languages, train_language_model
from landtally.llm.lexical_search import search_documents
from landtally.llm.license_scan import scan_licenses
from landtally.llm.lm_scoring import score_documents, train_corpus_model
from landtally.llm.rank_bpe import RankTokenizer, map_encoded
from landtally.llm.sanitisation import personal_data
from landtally.llm.semantic_dedup import find_near_duplicate_vectors
from landtally.llm.site_quality import assess_quality
from landtally.llm.text_classifier import Classifier, train_classifier
from landtally.llm.training_order import write_training_shards
from landtally.workspace import new_scratch_path

# Documents have no URL, so build one with the source as the host and the language as the site section.
DOCUMENT_URL_SQL = "concat(coalesce(source, ''), '/', coalesce(lang, ''), '/')"

# Brute-force DuckDB reference query for `near_duplicate_groups`.
NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT one.doc_id AS source, other.doc_id AS target
    FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))),
reached(doc_id, node) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, target FROM reached JOIN links ON node = source),
components AS (SELECT doc_id, min(node) AS component_id FROM reached GROUP BY doc_id)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components USING (doc_id)
"""

# DuckDB reference query for `phrase_collocations`.
PHRASE_COLLOCATIONS_SQL = r"""
WITH
pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )) AS piece
    FROM documents),
split AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words, unnest([1, 2, 3]) AS size FROM pieces),
grams AS (SELECT lang, unnest([words[n:n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS words FROM split),
counts AS (SELECT lang, words, count(*) AS f FROM grams GROUP BY ALL),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang),
cuts AS (SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k FROM counts WHERE f >= 10),
scored AS (
    SELECT cuts.*, head.words AS head, tail.words AS tail, head.f AS l, tail.f AS r,
        (1000000::HUGEINT * a * a // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts
    JOIN counts head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN counts tail ON tail.lang = cuts.lang AND tail.words = cuts.words[k + 1:]),
subsumed AS (
    SELECT lang, head AS words FROM scored WHERE 100 * a >= 50 * l
    UNION SELECT lang, tail FROM scored WHERE 100 * a >= 50 * r),
kept AS (
    SELECT *, array_to_string(words, ' ') AS phrase FROM scored ANTI JOIN subsumed USING (lang, words)
    QUALIFY row_number() OVER (PARTITION BY lang, words ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM kept JOIN totals USING (lang)
QUALIFY rank <= 2000
"""

# DuckDB reference query for `benchmark_search`.
BENCHMARK_SEARCH_SQL = r"""
WITH
texts AS (SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT DISTINCT NULL, * FROM benchmark),
terms AS (
    SELECT doc_id, item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts),
postings AS (SELECT doc_id, term, count(*) AS tf FROM terms WHERE doc_id IS NOT NULL GROUP BY ALL),
norms AS (
    SELECT doc_id, 25 + 75 * sum(tf) * count(*) OVER () // sum(sum(tf)) OVER () AS m FROM postings GROUP BY doc_id),
weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM norms) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings GROUP BY term),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT item_id, term FROM terms WHERE doc_id IS NULL)
    JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
"""


def read_table(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table_name}.parquet")


def _in_fold_sql(num_folds: int, fold: int) -> str:
    """Return a SQL predicate that selects ``fold`` by the CRC32 of ``doc_id``. Null ids belong to no fold."""
    return f"coalesce(crc32(CAST(doc_id AS STRING)) % {num_folds} = {fold}, false)"


def train_defect_classifier(
    spark: SparkSession, documents: DataFrame, folder: str
) -> Classifier:
    """Train a classifier for ``low_quality`` and ``toxic`` text on the documents in the ``labels`` table."""
    label_exprs = "quality = 0 AS low_quality", "toxic = 1 AS toxic"
    labels = read_table(spark, folder, "labels").selectExpr("doc_id", *label_exprs)
    return train_classifier(documents, labels)


def _token_digests(
    tokenizer: ByteBpeTokenizer, ids: np.ndarray, counts: np.ndarray
) -> Columns:
    ids_per_text = np.split(ids.astype("<u4"), start_offsets(counts))[1:]
    return {
        "n_tokens": counts,
        "ids_sha256": [
            hashlib.sha256(text_ids).hexdigest() for text_ids in ids_per_text
        ],
        "decoded_sha256": [
            hashlib.sha256(text.encode()).hexdigest()
            for text in tokenizer.decode(ids, counts)
        ],
    }


TOKEN_DIGESTS = TokenColumns(
    "n_tokens bigint, ids_sha256 string, decoded_sha256 string", _token_digests
)


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95, its cluster, and whether deduplication keeps it."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's direct identifier counts and digest, and all spans to mask as ``kind:start:end``."""

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return personal_data(read_table(spark, folder)).selectExpr(
        "doc_id",
        *(
            f"CAST(size(filter(spans, span -> span.kind = '{kind}')) AS BIGINT) AS n_{kind}"
            for kind in PII_TYPES
        ),
        f"sha2({format_spans_sql(f'filter(spans, span -> span.kind IN {PII_TYPES})')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def training_shards(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Write the documents as shuffled binary shards, by default to shared scratch space, and list every sequence."""
    return write_training_shards(
        read_table(spark, folder), output or new_scratch_path(spark, "training-shards")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and language spans, holding out a quarter of the documents from training."""
    documents = read_table(spark, folder)
    held_out_sql = _in_fold_sql(4, 2)
    predictions = identify_languages(
        documents, train_language_model(documents.where(f"NOT {held_out_sql}"))
    )
    return predictions.selectExpr(
        "doc_id", f"{held_out_sql} AS held_out", "lang_pred", "score", "spans"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's unigram and neural model log10 probabilities, holding out a fifth from training."""
    documents = read_table(spark, folder)
    held_out_sql = _in_fold_sql(5, 1)
    model = train_corpus_model(documents.where(f"NOT {held_out_sql}"))
    return score_documents(documents, model).selectExpr(
        "doc_id",
        f"{held_out_sql} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.tokens}L AS train_tokens",
        "unigram_score AS base_score",
        "score",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's low-quality and toxicity probabilities given its text and site, and whether it is kept."""
    documents = read_table(spark, folder)
    quality_scores = assess_quality(
        documents, train_defect_classifier(spark, documents, folder), DOCUMENT_URL_SQL
    )
    return quality_scores.select(
        "doc_id", "kept", "score", "host", "section", "low_quality", "toxic"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return, for each document, the benchmark items that are at least 50% contained in it, in any order."""
    return flag_contamination(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Label each document with the minimum id in its connected component (Jaccard >= 0.75 on five-word shingles)."""
    return cluster_by_jaccard(read_table(spark, folder)).drop("row_key")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses detected in each document by name or notice text, and the best notice containment score."""
    return scan_licenses(read_table(spark, folder)).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(phrases) AS BIGINT) AS n_base",
        "CAST(array_min(phrases.word) AS BIGINT) AS first_word",
        "CAST(array_max(phrases.word) AS BIGINT) AS last_word",
        "array_join(array_sort(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(array_sort(array_union(phrases.label, notices.label)), ',') AS labels",
        "coalesce(array_max(notices.containment), 0) AS score",
    )


def bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids (32-bit little-endian) and decoded text."""
    return encode_documents(read_table(spark, folder), output=TOKEN_DIGESTS)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each language's 2,000 most cohesive bigrams and trigrams that occur at least ten times."""
    return mine_collocations(read_table(spark, folder))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    return search_documents(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )


def multilingual_bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``bpe_digests``, but using the multilingual rank-based tokenizer."""

    def compute_digests(tokenizer: RankTokenizer, ids: pa.Array) -> Columns:
        return {
            "n_tokens": ids.value_lengths(),
            "ids_sha256": [
                hashlib.sha256(text_ids.values.to_numpy().astype("<u4")).hexdigest()
                for text_ids in ids
            ],
            "decoded_sha256": [
                hashlib.sha256(text).hexdigest()
                for text in tokenizer.decode(ids).to_pylist()
            ],
        }

    return map_encoded(
        read_table(spark, folder),
        compute_digests,
        "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    )
