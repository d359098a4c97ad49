"""Run the jobs on the sample tables and check their output schemas and any independently computable values."""

import hashlib
import os
import struct

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from landtally.llm import queries
from landtally.llm.rank_bpe import load_ranks
from landtally.llm.training_order import read_sequences
from tests.llm.corpus import plain_words
from tests.llm.test_rank_bpe import build_tiktoken_encoding
from tests.llm.test_semantic_dedup import brute_force_dedup

DIGEST_SCHEMA = (
    "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
)


def collect_sorted_rows(df, schema_prefix: str) -> list[tuple]:
    assert ", ".join(map(" ".join, df.dtypes)).startswith(schema_prefix)
    return sorted(map(tuple, df.collect()))


def table(data_dir, name, *columns) -> list[tuple]:
    return sorted(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def compute_digests(data_dir, encode) -> list[tuple]:
    texts = table(data_dir, "documents", "doc_id", "text")
    return [
        (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(raw).hexdigest()
                for raw in (struct.pack(f"<{len(ids)}I", *ids), text_bytes)
            ),
        )
        for doc_id, ids, text_bytes in (
            (doc_id, encode(text), text.encode()) for doc_id, text in texts
        )
    ]


@pytest.mark.parametrize(
    ("job", "statement", "columns"),
    [
        (
            queries.phrase_collocations,
            queries.PHRASE_COLLOCATIONS_SQL,
            "lang string, rank bigint, phrase string, a bigint, l bigint, r bigint, n bigint, score bigint",
        ),
        (
            queries.benchmark_search,
            queries.BENCHMARK_SEARCH_SQL,
            "item_id bigint, rank int, doc_id bigint, score bigint",
        ),
    ],
    ids=["collocations", "search"],
)
def test_job_matches_reference_sql(spark, sample_folder, job, statement, columns):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{sample_folder}/{name}.parquet").create_view(name)
        assert (
            collect_sorted_rows(job(spark, sample_folder), columns)
            == sorted(conn.sql(statement).fetchall())
            != []
        )


def test_digests_match_tokenizers_library(spark, sample_folder):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    expected = compute_digests(
        sample_folder, lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    )
    assert (
        collect_sorted_rows(queries.bpe_digests(spark, sample_folder), DIGEST_SCHEMA)
        == expected
    )


def test_multilingual_digests_match_tiktoken(spark, sample_folder):
    expected = compute_digests(
        sample_folder, build_tiktoken_encoding(load_ranks()).encode_ordinary
    )
    assert (
        collect_sorted_rows(
            queries.multilingual_bpe_digests(spark, sample_folder), DIGEST_SCHEMA
        )
        == expected
    )


def test_embedding_near_duplicates_match_brute_force(spark, sample_folder):
    vectors = np.array(
        [
            vector
            for _, vector in table(sample_folder, "embeddings", "vec_id", "embedding")
        ]
    )
    result_df = queries.embedding_near_duplicates(spark, sample_folder)
    schema = "vec_id bigint, n_links bigint, component_id bigint, kept boolean"
    assert collect_sorted_rows(result_df, schema) == sorted(brute_force_dedup(vectors))


def test_flags_documents_containing_benchmark_items_as_contaminated(
    spark, sample_folder
):
    schema = (
        "doc_id bigint, contaminated boolean, item_ids array<bigint>, coverage double"
    )
    actual = collect_sorted_rows(
        queries.benchmark_contamination(spark, sample_folder), schema
    )
    texts, items = (
        [
            (key, f" {' '.join(plain_words(text))} ")
            for key, text in table(sample_folder, name, id_column, "text")
        ]
        for name, id_column in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    for (doc_id, contaminated, item_ids, coverage), (expected_id, text) in zip(
        actual, texts, strict=True
    ):
        assert doc_id == expected_id and contaminated == bool(item_ids) == (
            coverage >= 0.5
        )
        assert {item_id for item_id, item in items if item in text} <= set(item_ids)
    assert 0 < sum(row[1] for row in actual) < len(actual) / 10


def test_quality_filter_agrees_with_labels(spark, sample_folder):
    schema_prefix = "doc_id bigint, kept boolean, score double, host string, section string, low_quality struct<"
    kept_by_id = {
        row[0]: row[1]
        for row in collect_sorted_rows(
            queries.document_quality(spark, sample_folder), schema_prefix
        )
    }
    labels = table(sample_folder, "labels", "doc_id", "quality", "toxic")
    assert [(doc_id,) for doc_id in kept_by_id] == table(
        sample_folder, "documents", "doc_id"
    )
    assert (
        np.mean(
            [
                kept_by_id[doc_id] == (quality == 1 and toxic == 0)
                for doc_id, quality, toxic in labels
            ]
        )
        >= 0.97
    )


def test_shards_contain_every_listed_sequence(spark, sample_folder, tmp_path):
    slots = sorted(
        row.slot
        for row in queries.training_shards(
            spark, sample_folder, output=str(tmp_path)
        ).collect()
    )
    assert slots == list(range(sum(1 for _ in read_sequences(str(tmp_path))))) != []
