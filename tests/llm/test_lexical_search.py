import math
import random
from collections import Counter

import pytest

from landtally.llm.lexical_search import (
    Bm25Params,
    SearchPipelineConfig,
    search_documents,
)
from tests.llm.corpus import (
    FRENCH_SYLLABLES,
    documents,
    make_edge_case_rows,
    plain_words,
    generate_text,
)

TINY_PIPELINE = SearchPipelineConfig(
    stages=4, bundle_items=4, block_documents=37, block_bytes=20_000
)


def brute_force_search(rows, items, top=10, k1=8, b=75):
    doc_tfs = [
        (doc_id, Counter(plain_words(text)))
        for doc_id, text in rows
        if plain_words(text)
    ]
    num_docs = len(doc_tfs)
    total_words = sum(tfs.total() for _, tfs in doc_tfs)
    doc_freqs = Counter(term for _, tfs in doc_tfs for term in tfs)
    expected = []
    for item_id, text in set(items):
        hits, query_tfs = [], Counter(plain_words(text))
        for doc_id, tfs in doc_tfs:
            length_norm = 100 - b + b * tfs.total() * num_docs // total_words
            score = sum(
                query_tfs[term]
                * math.floor(
                    1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
                )
                * (10**9 * tfs[term] // (1000 * tfs[term] + k1 * length_norm))
                for term in query_tfs.keys() & tfs.keys()
            )
            hits += [(doc_id, score)] * (score > 0)
        hits.sort(key=lambda row: (-row[1], row[0] is None, row[0] or 0))
        expected += [(item_id, rank, *row) for rank, row in enumerate(hits[:top], 1)]
    return Counter(expected)


def run_search(spark, rows, items, *search_args):
    queries_df = documents(spark, items).withColumnRenamed("doc_id", "item_id")
    return search_documents(
        documents(spark, rows).repartition(3), queries_df, *search_args
    )


@pytest.mark.parametrize(
    ("top", "bm25", "pipeline"),
    [
        (10, Bm25Params(), SearchPipelineConfig()),
        (4, Bm25Params(12, 40), TINY_PIPELINE),
    ],
)
def test_rankings_match_brute_force(spark, top, bm25, pipeline):
    rng = random.Random(2)
    rows = [
        (
            n,
            f"The {generate_text(rng, rng.randint(1, 80))}, {generate_text(rng, 3, FRENCH_SYLLABLES)}_{n % 7}",
        )
        for n in range(300)
    ]
    rows += [(n, rows[5][1]) for n in range(-30, 0)] + make_edge_case_rows()
    items = [
        (
            n,
            f"{generate_text(rng, 12)} THE the {generate_text(rng, 2, FRENCH_SYLLABLES).upper()}",
        )
        for n in range(12)
    ]
    items += [(12, rows[5][1]), (12, "3"), (13, "absent"), *make_edge_case_rows()]
    actual = Counter(
        map(tuple, run_search(spark, rows, items, top, bm25, pipeline).collect())
    )
    assert actual == brute_force_search(
        rows, items, top, bm25.k1_tenths, bm25.b_percent
    )


def test_breaks_ties_by_doc_id_across_blocks_with_nulls_last(spark):
    rows = [(doc_id, "same") for doc_id in (None, 7, 3, 3, 9)] + [(1, "other")]
    result_df = run_search(
        spark,
        rows,
        [(1, "same")],
        10,
        Bm25Params(),
        SearchPipelineConfig(stages=1, block_documents=2),
    )
    assert [row.doc_id for row in result_df.orderBy("rank").collect()] == [
        3,
        3,
        7,
        9,
        None,
    ]


def test_term_in_every_document_has_zero_idf(spark):
    rows = [(n, "all" if n else "all one") for n in range(600)]
    items = [(1, "all"), (2, "all one")]
    assert [row[:3] for row in run_search(spark, rows, items).collect()] == [(2, 1, 0)]


def test_plan_has_one_cogroup_per_stage(spark):
    plan = (
        run_search(spark, [(1, "a")], [(1, "a")], 10, Bm25Params(), TINY_PIPELINE)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        plan.count("FlatMapCoGroupsInArrow") == TINY_PIPELINE.stages
        and "NestedLoop" not in plan
        and "Cartesian" not in plan
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "?")], [(1, "a")])],
)
def test_returns_no_rows_when_input_has_no_terms(spark, rows, items):
    assert run_search(spark, rows, items).collect() == []
