"""End-to-end corpus pipeline tests. The low-quality text, toxic term and email address are synthetic."""

import random

import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from landtally.llm.chunked_encoding import decode_documents
from landtally.llm.frames import stored
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def write_tables(spark, data_dir, rows, labels, items):
    rows_with_metadata = [
        (doc_id, text, "en" if doc_id else None, f"site{len(text or '') % 3}")
        for doc_id, text in rows
    ]
    df = documents(spark, rows_with_metadata, "lang", "source").selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(
        labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{data_dir}/labels.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text, texts = generate_text(rng, 30), {
        n: generate_text(rng, rng.randint(60, 150)) for n in range(240)
    }
    low_quality_ids = set(range(20))
    toxic_ids = set(range(20, 40))
    texts |= {n: texts[n].replace(" ", "$$$ ") for n in low_quality_ids} | {
        n: f"{texts[n]} dolt" for n in toxic_ids
    }
    texts |= {
        201: texts[200],
        202: f"{texts[200]} again",
        203: f"{texts[203]} {benchmark_text}",
        204: f"{texts[204]} a@b.org",
    }
    labels = [
        (n, int(n not in low_quality_ids), int(n in toxic_ids))
        for n in range(200)
        if n % 5
    ]
    docs = write_tables(
        spark,
        tmp_path,
        [*texts.items(), (205, texts[205])],
        labels,
        [(1, benchmark_text)],
    )

    expected_ids = set(texts)
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [low_quality_ids | toxic_ids, {201, 202}, {203}, set()]
    ):
        input_dtypes, docs = docs.dtypes, stored(
            stage(spark, docs, str(tmp_path)), name
        )
        expected_ids -= removed_ids
        assert (
            docs.dtypes == input_dtypes
            and {row.doc_id for row in docs.collect()} == expected_ids
        ), name
    assert docs.where("n_chars != length(text)").isEmpty()

    decoded = decode_documents(
        corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    )
    assert sorted(decoded.collect()) == [
        (n, texts[n].replace("a@b.org", "[EMAIL]")) for n in sorted(expected_ids)
    ]


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    write_tables(
        spark, tmp_path, make_edge_case_rows(), [(None, None, None)], [(None, None)]
    )
    decoded = decode_documents(corpus_pipeline.run(spark, str(tmp_path))).collect()
    assert sorted(decoded, key=str) == sorted(
        {(n, text or "") for n, text in make_edge_case_rows()}, key=str
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_missing_column_error_includes_column_name(spark, tmp_path):
    docs = write_tables(spark, tmp_path, [(1, "text")], [], [])
    with pytest.raises(AnalysisException, match="`source`"):
        corpus_pipeline.filter_quality(spark, docs.drop("source"), str(tmp_path))
    with pytest.raises(KeyError, match="n_chars"):
        corpus_pipeline.sanitise(spark, docs.drop("n_chars"), str(tmp_path))


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # The text deliberately contains an invalid UTF-8 byte.
    docs = spark.sql(
        "SELECT 1L AS doc_id, concat('a@b.org ', CAST(X'FF' AS STRING)) AS text, 9L AS n_chars"
    )
    encoded = corpus_pipeline.encode(
        spark, corpus_pipeline.sanitise(spark, docs, ""), ""
    )
    assert decode_documents(encoded).first().text == "[EMAIL] \N{REPLACEMENT CHARACTER}"
