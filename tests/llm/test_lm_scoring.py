import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from landtally.llm import lm_scoring
from landtally.llm.lm_scoring import score_documents, train_corpus_model
from landtally.llm.log_bilinear import NOISE_SAMPLES, LogBilinear, Trainer
from landtally.llm.member_softmax import GROUP_SIZE, MemberSoftmax
from landtally.llm.queries import language_model_scores
from tests.llm.corpus import (
    FRENCH_SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    spaced_words,
)


def make_random_model(rng, num_units=12, embedding_dim=4):
    unigram = rng.dirichlet(np.ones(num_units))
    return LogBilinear(
        unigram,
        embedding_dim,
        rng.normal(0, 0.7, LogBilinear(unigram, embedding_dim).parameters.size),
    )


def compute_logits(model, history):
    contexts, targets, positions, biases = (
        part.astype(float) for part in model._parts()
    )
    return targets @ (contexts[history].ravel() @ positions) + biases


def test_probabilities_match_full_softmax():
    model = make_random_model(np.random.default_rng(1))
    for history in ([0, 0], [3, 7], [7, 3]):
        unnormalised = model.unigram * np.exp(compute_logits(model, history))
        actual = np.exp(
            model.log_probabilities(np.array([[*history, unit] for unit in range(12)]))
        )
        assert actual == pytest.approx(unnormalised / unnormalised.sum(), rel=1e-4)


def test_nce_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    model = make_random_model(rng)
    trigrams = rng.integers(0, 12, (6, 3))
    noise = rng.integers(0, 12, (2, 5))

    def objective(parameters):
        perturbed_model = LogBilinear(model.unigram, model.width, parameters)
        total = 0.0
        for i, (*history, unit) in enumerate(trigrams):
            odds = np.exp(compute_logits(perturbed_model, history)) / 5
            total += (
                np.log(odds[unit] / (1 + odds[unit]))
                - np.log1p(odds[noise[i // 3]]).sum()
            )
        return total

    steps = 1e-3 * np.eye(model.parameters.size)
    numeric_grad = [
        (objective(model.parameters + step) - objective(model.parameters - step)) / 2e-3
        for step in steps
    ]
    assert model.gradient(trigrams, noise) == pytest.approx(numeric_grad, abs=0.01)


def test_member_softmax_gains_and_gradient_match_reference():
    rng = np.random.default_rng(5)
    model = MemberSoftmax(
        rng.dirichlet(np.ones(GROUP_SIZE), 3), rng.normal(size=(3, 2, GROUP_SIZE))
    )
    members = np.append(rng.integers(0, GROUP_SIZE, 40), 2 * GROUP_SIZE)
    predicted = rng.normal(size=(41, 2))
    group_ids = members // GROUP_SIZE
    target_idx = (range(41), members % GROUP_SIZE)

    def exp_logits(vectors):
        return np.exp(np.einsum("nd,ndm->nm", predicted, vectors[group_ids]))

    def objective(vectors):
        p_data = exp_logits(vectors) / (exp_logits(vectors) + NOISE_SAMPLES)
        return (
            np.log(p_data[target_idx]).sum()
            + NOISE_SAMPLES * (model.shares[group_ids] * np.log(1 - p_data)).sum()
        )

    gains = exp_logits(model.vectors)[target_idx] / (
        model.shares[group_ids] * exp_logits(model.vectors)
    ).sum(axis=1)
    assert np.exp(model.log_gains(members, predicted)) == pytest.approx(gains, rel=1e-4)
    steps = 1e-4 * np.eye(model.vectors.size).reshape(-1, *model.vectors.shape)
    numeric_grad = [
        (objective(model.vectors + step) - objective(model.vectors - step)) / 2e-4
        for step in steps
    ]
    groups, gradient = model.gradient(members, predicted)
    assert groups.tolist() == [0, 2] and gradient == pytest.approx(
        np.reshape(numeric_grad, (3, 2, -1))[groups], abs=1e-4
    )


def test_training_learns_cyclic_sequence():
    units = np.arange(200_000) % 20
    trigrams = np.stack([np.roll(units, 2), np.roll(units, 1), units], axis=1)
    trainer = Trainer(LogBilinear(np.full(20, 0.05), 16), seed=0)
    for _ in range(4):
        trainer.learn(trigrams)
    assert np.exp(trainer.model.log_probabilities(trigrams[:20])).min() > 0.9


@pytest.mark.parametrize("frequent_tokens", [0, 300, 1 << 19])
def test_token_counts_are_exact_for_any_broadcast_size(
    spark, as_if_huge, frequent_tokens
):
    rng = random.Random(3)
    train_rows = [
        (n, generate_text(rng, 80)) for n in range(50)
    ] + make_edge_case_rows()
    rows = train_rows + [
        (
            100 + n,
            f"{generate_text(rng, 30).upper()} {generate_text(rng, 9, FRENCH_SYLLABLES)}",
        )
        for n in range(10)
    ]
    counts = Counter(
        token for _, text in train_rows for token in (*spaced_words(text), None)
    )
    model = train_corpus_model(
        documents(spark, train_rows), frequent_tokens=frequent_tokens
    )
    assert (model.tokens, model.types) == (counts.total(), len(counts))
    actual = score_documents(documents(spark, rows), model).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        token_counts = [
            counts[token] for token in (*spaced_words(dict(rows)[row.doc_id]), None)
        ]
        unigram_score = sum(
            math.log10((count + 0.5) / (model.tokens + 0.5 * (model.types + 1)))
            for count in token_counts
        )
        assert row[1:4] == (
            len(token_counts),
            np.count_nonzero(token_counts),
            pytest.approx(unigram_score, rel=1e-9),
        )
        assert -math.inf < row.score < 0


def test_training_word_order_scores_higher_than_reversed(spark):
    rng = random.Random(4)
    sentences = [generate_text(rng, 8) for _ in range(30)]
    model = train_corpus_model(
        documents(
            spark, [(n, " ".join(rng.choices(sentences, k=40))) for n in range(400)]
        )
    )
    words = " ".join(sentences).split()
    eval_df = documents(spark, [(1, " ".join(words)), (2, " ".join(reversed(words)))])
    forwards, backwards = sorted(score_documents(eval_df, model).collect())
    assert forwards.unigram_score == pytest.approx(backwards.unigram_score)
    assert (
        forwards.score > 0.6 * forwards.unigram_score
        and backwards.score < backwards.unigram_score
    )


def test_predicts_frequent_tokens_from_context_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "_LEAST_SHARD_TOKENS", 150_000)
    monkeypatch.setattr(lm_scoring, "_COPIES_PER_SUM", 2)
    rng = random.Random(6)
    words = [f"xx{n}" for n in range(5000)]
    phrases = [f"{('even', 'odd')[n % 2]} {word}" for n, word in enumerate(words)]
    train_df = documents(
        spark, [(n, " ".join(rng.choices(phrases, k=500))) for n in range(500)]
    )
    model, repartitioned_model = (
        train_corpus_model(train_df.repartition(partitions)) for partitions in (1, 32)
    )
    eval_df = documents(
        spark,
        enumerate(
            f"odd xx1 {prev_word} {word}"
            for word in words
            for prev_word in ("even", "odd")
        ),
    )
    scores, repartitioned_scores = (
        [row.score for row in sorted(score_documents(eval_df, lm).collect())]
        for lm in (model, repartitioned_model)
    )
    assert scores == pytest.approx(repartitioned_scores, rel=1e-4)

    vocabulary, (unit_model, member_model) = model.vocabulary.value, model.network
    tokens = lm_scoring._tokenize(pa.array([" ".join([*words, "even", "odd"])]))[0]
    trigrams, token_counts, member_ids = vocabulary.read(
        tokens, np.array([len(tokens)])
    )
    assert np.count_nonzero(member_ids >= 0) == len(tokens) - 1536
    gains = []
    for prev_unit in trigrams[-3:-1, 2].tolist():
        trigrams[:, :2] = trigrams[member_ids.argmax(), 2], prev_unit
        gains.append(
            member_model.log_gains(
                member_ids[member_ids >= 0],
                unit_model.predicted(trigrams[member_ids >= 0]),
            )
        )
        all_unit_trigrams = np.column_stack(
            [trigrams[: len(vocabulary.masses), :2], np.arange(len(vocabulary.masses))]
        )
        prob_per_count = (
            np.exp(unit_model.log_probabilities(all_unit_trigrams)) / vocabulary.masses
        )
        token_probs = prob_per_count[trigrams[:, 2]] * (token_counts + 0.5)
        token_probs[member_ids >= 0] *= np.exp(gains[-1])
        assert token_probs.sum() + 0.5 * prob_per_count[:512].sum() == pytest.approx(
            1, abs=1e-4
        )
    assert np.mean((gains[1] > gains[0]) == np.flatnonzero(member_ids >= 0) % 2) > 0.99


def test_handles_empty_input(spark):
    model = train_corpus_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).collect() == []
    row = score_documents(documents(spark, [(1, "two words")]), model).first()
    assert row[1:4] == (3, 0, pytest.approx(0)) and -math.inf < row.score < 0


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_folder):
    rows = language_model_scores(spark, sample_folder).collect()
    held_out = [row for row in rows if row.held_out]
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert sum(row.score for row in held_out) > 0.97 * sum(
        row.base_score for row in held_out
    )
