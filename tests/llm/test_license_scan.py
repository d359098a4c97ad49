import random
import re
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pytest

from landtally.llm import license_scan
from landtally.llm.license_notices import (
    LICENSE_OVERRIDES,
    LICENSE_PHRASES,
    LICENSE_TEMPLATES,
)
from landtally.llm.license_scan import scan_licenses
from landtally.llm.queries import license_labels
from tests.llm.corpus import documents, make_edge_case_rows, plain_words, generate_text


def brute_force_phrases(text):
    words = plain_words(text)
    patterns = [(phrase.split(), label) for phrase, label in LICENSE_PHRASES.items()]
    return [
        (label, pos)
        for pattern, label in patterns
        for pos in range(len(words))
        if words[pos : pos + len(pattern)] == pattern
    ]


def brute_force_notices(block, threshold):
    block_bigrams = set(pairwise(plain_words(block)))
    matches = []
    for template, label in LICENSE_TEMPLATES.items():
        template_bigrams = set(pairwise(plain_words(template)))
        required_bigrams = {
            bigram
            for span in re.findall(r"\[(.*?)\]", template)
            for bigram in pairwise(plain_words(span))
        }
        if (
            len(block_bigrams & template_bigrams) >= threshold * len(template_bigrams)
            and required_bigrams <= block_bigrams
        ):
            matches.append(
                (label, len(block_bigrams & template_bigrams) / len(template_bigrams))
            )
    return [
        notice
        for notice in matches
        if notice[0] not in {LICENSE_OVERRIDES.get(label) for label, _ in matches}
    ]


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_prefilters_do_not_drop_matching_blocks(spark, threshold):
    rng = random.Random(1)

    def generate_block():
        words = plain_words(" ".join(rng.sample(list(LICENSE_TEMPLATES), 2)))
        drop_rate = rng.choice([0, 0.05, 0.1, 0.3])
        return f"{' '.join(word for word in words if rng.random() >= drop_rate)} {generate_text(rng, 5)}"

    doc_blocks = [[generate_block() for _ in range(4)] for _ in range(150)]
    expected = {
        doc_id: sorted(
            (n, *hit)
            for n, text in enumerate(blocks)
            for hit in brute_force_notices(text, threshold)
        )
        for doc_id, blocks in enumerate(doc_blocks)
    }
    df = documents(
        spark,
        enumerate(
            rng.choice([".\n", "\n\n", "!\r\n"]).join(blocks) for blocks in doc_blocks
        ),
    )
    actual = scan_licenses(df, threshold=float(threshold)).collect()
    assert {row.doc_id: list(map(tuple, row.notices)) for row in actual} == expected


def test_line_wrapped_notice_is_treated_as_one_block(spark):
    header = (
        " * Redistribution and use in source and binary forms, with or\n"
        " * without modification, are permitted provided that\n"
        " * these conditions are met:\n *\n * other text"
    )
    assert [
        notice.label
        for notice in scan_licenses(documents(spark, [(1, header)])).first().notices
    ] == ["bsd"]


def test_distinguishes_similarly_worded_licenses(spark):
    gnu_prefix = "This library is free software; you can redistribute it and/or modify it under the terms of the GNU"
    expected = {
        "Licensed under the Mozilla Public License, Version 2.0": {"mpl"},
        "Licensed under the GNU General Public License, Version 2.0": {"gpl"},
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 License": {
            "cc-by-nc"
        },
        "Creative Commons Attribution 3.0.\nImages: Creative Commons Attribution-ShareAlike": {
            "cc-by",
            "cc-by-sa",
        },
        f"{gnu_prefix} Lesser General Public License as published by the Free Software Foundation": {
            "lgpl"
        },
        "We reserved a table and talked all evening about human rights": set(),
    }
    actual = sorted(scan_licenses(documents(spark, enumerate(expected))).collect())
    assert [{notice.label for notice in row.notices} for row in actual] == list(
        expected.values()
    )


def test_phrases_and_word_counts_on_edge_case_rows(spark):
    texts = [
        "MIT License; mit\n\nLICENSE",
        "MİT license",
        "submit license",
        "cc-by cc_by CC  BY",
        "apache licenseé",
    ]
    rows = [
        *enumerate(texts),
        (49, "cc"),
        (50, "the GNU General.\nPublic License"),
        *make_edge_case_rows(),
    ]
    actual = scan_licenses(documents(spark, rows)).collect()
    assert Counter(
        (row.doc_id, row.n_words, *map(tuple, row.phrases)) for row in actual
    ) == Counter(
        (doc_id, len(plain_words(text)), *brute_force_phrases(text))
        for doc_id, text in rows
    )
    assert scan_licenses(documents(spark, [])).collect() == []


def test_job_aggregates_phrases_without_python_udfs(spark, sample_folder, monkeypatch):
    written_dfs = []
    original_stored = license_scan.stored
    monkeypatch.setattr(
        license_scan,
        "stored",
        lambda rows, purpose: written_dfs.append(rows)
        or original_stored(rows, purpose),
    )
    texts = dict(
        spark.read.parquet(f"{sample_folder}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    result_df = license_labels(spark, sample_folder)
    rows = result_df.collect()
    assert len(rows) == len(texts) and any(
        row.labels != row.base_labels for row in rows
    )
    for row in rows:
        matches = brute_force_phrases(texts[row.doc_id])
        starts = [pos for _, pos in matches]
        labels = sorted({label for label, _ in matches})
        assert row[2:6] == (
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString()
        for df in (*written_dfs, result_df)
    )
    assert not any(
        node in plans
        for node in (
            "Python",
            "Arrow",
            "Pandas",
            "ExistingRDD",
            "Cartesian",
            "NestedLoop",
        )
    )
