import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from landtally.llm.language_id import (
    identify_languages,
    train_language_model,
    viterbi_labels,
)
from landtally.llm.queries import document_languages
from tests.llm.corpus import (
    ENGLISH_SYLLABLES,
    FRENCH_SYLLABLES,
    RUSSIAN_SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
)

SYLLABLES = {"en": ENGLISH_SYLLABLES, "fr": FRENCH_SYLLABLES, "ru": RUSSIAN_SYLLABLES}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, 100, SYLLABLES[lang]), lang)
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    invalid_rows = [
        (90, None, "xx"),
        (91, "123", "yy"),
        (92, generate_text(rng, 50), None),
    ]
    return train_language_model(documents(spark, rows + invalid_rows, "lang"))


@pytest.mark.parametrize("penalty", [0.0, 0.7, 2.0, 6.0])
def test_viterbi_finds_optimal_path(penalty):
    rng = np.random.default_rng(2)
    counts = rng.integers(1, 7, 60)
    scores = 2 * rng.normal(size=(3, counts.sum()))
    offsets = np.cumsum(counts)[:-1]

    def score_path(doc_scores, path):
        return doc_scores[path, range(len(path))].sum() - penalty * sum(
            a != b for a, b in pairwise(path)
        )

    for doc_scores, path in zip(
        np.hsplit(scores, offsets),
        np.split(viterbi_labels(scores, counts, penalty), offsets),
    ):
        best_score = max(
            score_path(doc_scores, candidate)
            for candidate in product(range(3), repeat=len(path))
        )
        assert score_path(doc_scores, path) == pytest.approx(best_score)


def test_detects_spans_in_mixed_language_text(spark, model):
    rng = random.Random(3)
    segments = [
        ("en", f"{generate_text(rng, 30)} queeau {generate_text(rng, 30)}".upper()),
        ("fr", generate_text(rng, 15, FRENCH_SYLLABLES)),
        ("ru", "щ"),
        ("en", generate_text(rng, 20)),
    ]
    text = "😀 " + ". ".join(segment for _, segment in segments)
    row = identify_languages(documents(spark, [(1, text)]), model).first()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == segments
    assert row.lang_pred == "en" and 0.6 < row.score < 0.9


def test_handles_edge_case_rows(spark, model):
    rows = [*make_edge_case_rows(), (1, "́"), (2, "中文"), (3, "12 ½")]
    actual = identify_languages(documents(spark, rows), model).collect()
    assert model.languages == ["en", "fr", "ru"] and len(actual) == len(rows)
    for row in actual:
        has_letters = any(map(str.isalpha, dict(rows)[row.doc_id] or ""))
        assert (
            row.lang_pred in (SYLLABLES if has_letters else ["und"])
            and 0 <= row.score <= has_letters
        )
        assert bool(row.spans) == has_letters


def test_breaks_language_ties_alphabetically(spark, model):
    actual = identify_languages(
        documents(spark, enumerate(["постра queeau", "queeau постра"])), model
    ).collect()
    assert [(row.lang_pred, len(row.spans)) for row in actual] == [("fr", 2)] * 2


def test_uses_requested_hash_bits_and_raises_on_too_many_languages(spark):
    df = documents(spark, [(n, "text", f"l{n}") for n in range(129)], "lang")
    assert train_language_model(df, bits=10).weights.shape == (129, 1024)
    with pytest.raises(ValueError, match="more than 128 values"):
        train_language_model(df)


def test_handles_empty_input(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    untrained_model = train_language_model(documents(spark, [], "lang"))
    assert (
        identify_languages(documents(spark, [(1, "some text")]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )


def test_held_out_accuracy(spark, sample_folder):
    true_langs = dict(
        spark.read.parquet(f"{sample_folder}/documents.parquet")
        .select("doc_id", "lang")
        .collect()
    )
    rows = document_languages(spark, sample_folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )
