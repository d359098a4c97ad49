"""All addresses, numbers and names in these tests are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landtally.llm import sanitisation
from landtally.llm.identifiers import find_identifiers
from landtally.llm.queries import personal_data_spans
from landtally.llm.sanitisation import (
    SanitisationPolicy,
    find_disclosing_terms,
    personal_data,
    sanitise_documents,
)
from tests.llm.corpus import documents, make_edge_case_rows, plain_words, generate_text

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    "a",
    "b.c",
    "@",
    ".",
    "-",
    " ",
    "+1",
    "(",
    ")",
    "0",
    "25",
    "256",
    "1.2",
    "4242",
    "4242 4242",
    "é",
    "😀",
    "\n",
]


def find_spans_with_regex(text):
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(
                digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
                for i, digit in enumerate(digits)
            )
            if (
                kind == "email"
                or (
                    kind == "ip"
                    and all(int(octet) <= 255 for octet in match[0].split("."))
                )
                or (kind == "card" and 13 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return spans


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join))
def test_identifiers_match_reference_regexes(text):
    assert find_identifiers(text) == find_spans_with_regex(text)


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join))
def test_batch_prefilter_has_no_false_negatives(text):
    assert SanitisationPolicy().may_have_entities(pa.array([text]))[
        0
    ] or not SanitisationPolicy().entities_in(text)


def test_batch_prefilter_selects_only_candidate_texts():
    minimal_matches = [
        "a@b.c",
        "0.0.0.0",
        "4222222222222",
        "4-2 2222222222-2",
        "+123456789",
        "+1 (2).3--456789",
    ]
    non_matches = [
        "born 1984, page 12",
        "v1.2.3 @home",
        "+44 20",
        "2024-01-31 10:00",
        "",
        None,
    ]
    assert all(SanitisationPolicy().entities_in(text) for text in minimal_matches)
    assert (
        SanitisationPolicy()
        .may_have_entities(pa.array(minimal_matches + non_matches))
        .tolist()
        == [True] * 6 + [False] * 6
    )


def test_detects_adjacent_numbers():
    text = "call +1 (555) 010-9999 4242424242424242 10.0.0.1, not 4242424242424241"
    entities = [
        (span.kind, text[span.start : span.end])
        for span in SanitisationPolicy().entities_in(text)
    ]
    assert entities == [
        ("ip", "10.0.0.1"),
        ("number", "+1 (555) 010-9999"),
        ("number", "4242424242424242"),
    ]


def test_scans_long_character_runs_in_linear_time():
    text = f"{'a' * 300_000} {'1' * 300_000} {'0' * 9000}1.2.3.4 {'a@' * 100_000} x@y.z"
    assert [span.kind for span in SanitisationPolicy().entities_in(text)] == [
        "email",
        "ip",
    ]


def clinic_corpus():
    """Build a corpus where one term always co-occurs with an email address, one usually does, and one is common."""
    rng = random.Random(1)
    rows = [(n, f"{generate_text(rng, 40)} office") for n in range(400)]
    rows += [
        (
            400 + n,
            f"{generate_text(rng, 20)} Zyxol qorvex office Ann@Example.org {generate_text(rng, 20)}",
        )
        for n in range(8)
    ]
    rows += [(500, "é😀 ask for Qorvex today")]
    duplicate_text = (
        f"{generate_text(rng, 20)} vuvuzela 10.0.0.1 {generate_text(rng, 20)}"
    )
    return rows + [(600 + n, duplicate_text) for n in range(9)]


def test_disclosure_is_pmi_divided_by_information_content(spark):
    rows = clinic_corpus()
    disclosures = {
        row.term: row.disclosure
        for row in find_disclosing_terms(documents(spark, rows)).collect()
    }
    num_texts = len(set(dict(rows).values()))
    pmi = math.log(num_texts * 8 / (8 * 9))
    information_content = math.log(num_texts / 8)
    assert disclosures == pytest.approx(
        {"zyxol": 1.0, "qorvex": pmi / information_content}
    )


def compute_disclosures(spark, texts, *policy):
    terms_df = find_disclosing_terms(documents(spark, enumerate(texts)), *policy)
    return {row.term: row.disclosure for row in terms_df.collect()}


def brute_force_disclosures(clusters, policy):
    """Compute expected disclosures for texts grouped into duplicate clusters; the only entities must be emails."""
    clusters_by_entity = defaultdict(set)
    clusters_by_term = defaultdict(set)
    expected = {}
    for cluster_id, text in enumerate(map(" ".join, clusters)):
        for match in re.finditer(PATTERNS["email"], text):
            clusters_by_entity[match[0]].add(cluster_id)
        for term in plain_words(re.sub(PATTERNS["email"], " ", text)):
            clusters_by_term[term].add(cluster_id)
    sizes = [max(len(plain_words(text)) for text in cluster) for cluster in clusters]
    recurring = {
        frozenset(entity_clusters)
        for entity_clusters in clusters_by_entity.values()
        if policy.min_settings <= len(entity_clusters) < len(sizes)
    }
    num_comparisons = len(recurring) * (sum(sizes) // policy.min_settings)
    for entity_clusters, (term, term_clusters) in product(
        recurring, clusters_by_term.items()
    ):
        hits = len(term_clusters & entity_clusters)
        misses = len(term_clusters - entity_clusters)
        hit_rate = len(term_clusters & entity_clusters) / len(term_clusters)
        base_rate = max(
            sum(sizes[n] for n in entity_clusters) / sum(sizes),
            len(entity_clusters) / len(sizes),
        )
        if hits >= policy.min_settings and hit_rate > base_rate:
            p_value_bound = (base_rate / hit_rate) ** hits * (
                (1 - base_rate) / ((1 - hit_rate) or 1)
            ) ** misses
            disclosure = math.log(
                len(sizes) * hit_rate / len(entity_clusters)
            ) / math.log(len(sizes) / len(entity_clusters))
            if (
                p_value_bound * num_comparisons <= policy.false_alarm
                and disclosure >= policy.generalise_at
            ):
                expected[term] = max(disclosure, expected.get(term, 0))
    return expected


def test_disclosing_terms_match_brute_force(spark):
    rng = random.Random(6)
    clusters = []
    policy = SanitisationPolicy(generalise_at=0.7)
    for _ in range(600):
        person_ids = [n for n in range(12) if rng.random() < 0.004 * (1 + n * n / 2)]
        hints = [
            f"hint{n}x{k}"
            for n in range(12)
            for k in range(5)
            if rng.random() < (n in person_ids) * 0.6 + k / 150
        ]
        words = [
            *generate_text(rng, rng.randint(60, 200)).split(),
            *hints,
            *(f"p{n}@example.org" for n in person_ids),
        ]
        rng.shuffle(words)
        near_duplicates = (
            [*words[:i], "edited", *words[i + 1 :]]
            for i in rng.sample(range(60), rng.choice([0, 0, 0, 4]))
        )
        clusters.append(
            [
                " ".join(version)
                for version in [words] * rng.randint(1, 2) + list(near_duplicates)
            ]
        )
    expected = brute_force_disclosures(clusters, policy)
    assert compute_disclosures(
        spark, [text for cluster in clusters for text in cluster], policy
    ) == pytest.approx(expected)
    assert 20 < len(expected) < 60 and all(term.startswith("hint") for term in expected)


def test_disclosure_threshold_is_inclusive(spark):
    assert compute_disclosures(
        spark, dict(clinic_corpus()).values(), SanitisationPolicy(generalise_at=1)
    ) == {"zyxol": 1.0}


def test_near_duplicates_without_the_entity_count_once(spark):
    words = generate_text(random.Random(7), 40).split()
    near_duplicates = [
        " ".join([*words[: n % 40], f"edit{n}", *words[n % 40 + 1 :], "Zyxol"])
        for n in range(500)
    ]
    disclosures = compute_disclosures(
        spark, [*dict(clinic_corpus()).values(), *near_duplicates]
    )
    assert disclosures["zyxol"] == disclosures["qorvex"] > 0.96


def test_address_directory_does_not_cross_join_entities_and_terms(spark, monkeypatch):
    join_results = []
    original_join = sanitisation.pair_join
    monkeypatch.setattr(
        sanitisation,
        "pair_join",
        lambda *args: join_results.append(original_join(*args)) or join_results[-1],
    )
    rng = random.Random(8)
    directories = [
        " ".join(f"name{n} a{k}{n} b{k}{n} p{n}@example.org" for n in range(20_000))
        for k in "xyz"
    ]
    assert (
        compute_disclosures(
            spark, directories + [generate_text(rng, 40) for _ in range(100)]
        )
        == {}
    )
    assert join_results[0].count() == 3 * 20_000


@pytest.mark.parametrize(
    "closing", ["", "with many thanks and kind wishes from all of us at the desk"]
)
def test_signature_in_one_third_of_documents_is_disclosing(spark, closing):
    rng = random.Random(3)
    signed = [
        f"{generate_text(rng, 60)} {closing} Zyxol ann@example.org" for _ in range(500)
    ]
    unsigned = [f"{generate_text(rng, 60)} {closing}" for _ in range(1000)]
    assert compute_disclosures(spark, signed + unsigned) == {"zyxol": 1.0}


@pytest.mark.parametrize(
    "copied", [400, 500, 700], ids=["term and entity", "term alone", "entity alone"]
)
def test_exact_duplicates_do_not_dilute_disclosure(spark, copied):
    texts = {**dict(clinic_corpus()), 700: "write to ann@example.org"}
    disclosures = compute_disclosures(spark, [*texts.values(), *[texts[copied]] * 1000])
    assert disclosures.get("zyxol") == 1.0 and disclosures.get("qorvex", 0) > 0.96


def test_near_duplicates_of_disclosing_document_do_not_dilute_disclosure(spark):
    texts = dict(clinic_corpus())
    words = texts[400].split()
    near_duplicates = [
        " ".join(f"edit{n}" if i == n % 20 else word for i, word in enumerate(words))
        for n in range(1000)
    ]
    disclosures = compute_disclosures(spark, [*texts.values(), *near_duplicates])
    assert disclosures.get("zyxol") == 1.0 and disclosures.get("qorvex", 0) > 0.96


def test_term_at_document_start_discloses_entity_at_end(spark):
    rng = random.Random(4)
    with_name = [f"Zyxol {generate_text(rng, 50)} zyxol@example.org" for _ in range(8)]
    without_name = [f"{generate_text(rng, 50)} zyxol@example.org" for _ in range(8)]
    assert compute_disclosures(
        spark, with_name + without_name + [generate_text(rng, 50) for _ in range(400)]
    ) == {"zyxol": 1.0}


def test_rare_terms_in_near_duplicates_are_not_disclosing(spark):
    rng = random.Random(2)
    words = (
        f"{generate_text(rng, 15)} vuvuzela 10.0.0.1 {generate_text(rng, 15)}".split()
    )
    near_duplicates = [
        " ".join(f"edit{n}" if i == n % 40 else word for i, word in enumerate(words))
        for n in range(80)
    ]
    assert (
        find_disclosing_terms(
            documents(
                spark, enumerate([*near_duplicates, "a vuvuzela", *["other"] * 500])
            )
        ).collect()
        == []
    )


def test_transitive_near_duplicates_count_once(spark):
    rng = random.Random(5)
    words = generate_text(rng, 100).split()
    versions = [
        [*(f"edit{i}" for i in range(num_edits)), *words[num_edits:]]
        for num_edits in range(0, 101, 5)
    ]
    near_duplicates = [
        " ".join([*version, "vuvuzela 10.0.0.1"]) for version in versions
    ]
    assert (
        compute_disclosures(
            spark, near_duplicates + [generate_text(rng, 40) for _ in range(400)]
        )
        == {}
    )


def test_masks_disclosing_terms_everywhere_and_preserves_clean_rows(spark, as_if_huge):
    rows = [
        *clinic_corpus(),
        (700, "call +1 4242 4242 4242 or 4242-4242-4242-4242, a1.2.3.4@b.c"),
        *make_edge_case_rows(),
    ]
    df = documents(spark, rows).selectExpr("*", "-1 AS size")
    sanitised_df = sanitise_documents(df, length_column="size")
    assert sanitised_df.dtypes == df.dtypes
    sanitised_rows = sanitised_df.collect()
    changed = {
        row.doc_id: row for row in Counter(sanitised_rows) - Counter(df.collect())
    }
    assert len(sanitised_rows) == len(rows) and changed.keys() == {
        *range(400, 408),
        500,
        *range(600, 609),
        700,
    }
    assert (
        " [REMOVED] [TERM] office [EMAIL] " in changed[400].text
        and " vuvuzela [IP] " in changed[600].text
    )
    assert changed[500].text == "é😀 ask for [TERM] today"
    assert changed[700].text == "call [PHONE] or [CARD], [EMAIL]"
    assert all(row["size"] == len(row.text) for row in changed.values())


def test_masks_configured_names_and_generalises_terms(spark):
    policy = SanitisationPolicy(
        names=("ask for",), broader={"qorvex": "zyxol", "zyxol": "medicine"}
    )
    rows_by_id = {
        row.doc_id: row
        for row in personal_data(documents(spark, clinic_corpus()), policy).collect()
    }
    assert rows_by_id[500].text == "é😀 [NAME] medicine today"
    assert list(map(tuple, rows_by_id[500].spans)) == [
        ("name", 3, 10),
        ("term", 11, 17),
    ]


def test_job_counts_and_hashes_direct_identifier_spans(spark, sample_folder):
    texts = dict(
        spark.read.parquet(f"{sample_folder}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = personal_data_spans(spark, sample_folder).collect()
    assert len(rows) == len(texts) and any(row.n_card for row in rows)
    for row in rows:
        spans = find_spans_with_regex(texts[row.doc_id])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(
            serialised_spans.encode()
        ).hexdigest() and row.spans.startswith(serialised_spans)


def test_handles_empty_input_and_entity_in_every_document(spark):
    assert personal_data(documents(spark, [])).collect() == []
    shared_entity_df = documents(spark, [(n, f"w{n} always a@b.c") for n in range(5)])
    assert all(
        row.text.endswith("always [EMAIL]")
        for row in personal_data(shared_entity_df).collect()
    )
