"""Tests for the hidden Markov language model."""

import itertools
import math
import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    assign_doc_ids,
    random_words,
)
from tests.tables import collect_rows
from tickerloom.llm import hmm, language_model
from tickerloom.llm.arrays import counts_to_offsets
from tickerloom.llm.hmm import HiddenMarkovModel
from tickerloom.llm.language_model import score_documents

SEQUENCES = [[0, 1], [3], [2, 2, 0, 3, 1], [1, 0, 2]]
BOUNDS = counts_to_offsets(list(map(len, SEQUENCES)))
SYMBOLS = np.concatenate(SEQUENCES)


@pytest.fixture
def model():
    dirichlet = np.random.default_rng(12).dirichlet
    return HiddenMarkovModel(
        dirichlet([1] * 3), dirichlet([1] * 3, 3), dirichlet([1] * 4, 3)
    )


def path_probabilities(model, sequence):
    return {
        path: model.initial[path[0]]
        * math.prod(
            model.transitions[transition] for transition in itertools.pairwise(path)
        )
        * math.prod(model.emissions[emission] for emission in zip(path, sequence))
        for path in itertools.product(range(3), repeat=len(sequence))
    }


@pytest.mark.parametrize("segment", range(1, 7))
def test_likelihood_matches_sum_over_all_paths(model, segment):
    expected = [
        math.log10(sum(path_probabilities(model, seq).values())) for seq in SEQUENCES
    ]
    assert model.log10_likelihoods(BOUNDS, SYMBOLS, segment) == pytest.approx(expected)


@pytest.mark.parametrize("segment", range(1, 7))
def test_expected_counts_match_weighted_sum_over_all_paths(model, segment):
    expected = np.zeros((3, 1 + 3 + 4))
    for sequence in SEQUENCES:
        probs = path_probabilities(model, sequence)
        for path, prob in probs.items():
            transitions = [
                (state, 1 + next_state)
                for state, next_state in itertools.pairwise(path)
            ]
            emissions = [(state, 4 + symbol) for state, symbol in zip(path, sequence)]
            for event in [(path[0], 0), *transitions, *emissions]:
                expected[event] += prob / sum(probs.values())
    assert model.expected_counts(BOUNDS, SYMBOLS, segment) == pytest.approx(expected)


def test_segment_size_does_not_affect_long_sequence_results(model):
    offsets = counts_to_offsets([4000, 1, 77, 2500])
    symbols = np.random.default_rng(1).integers(4, size=offsets[-1])
    for method in (model.expected_counts, model.log10_likelihoods):
        for segment in (7, 1024):
            unsegmented = method(offsets, symbols, 4000)
            assert method(offsets, symbols, segment) == pytest.approx(unsegmented)


def reference_expected_counts(model, sequence):
    """Compute one sequence's expected counts with the textbook forward-backward algorithm."""
    emission_probs = model.emissions.T[sequence]
    alphas = np.empty_like(emission_probs)
    betas = np.ones_like(emission_probs)
    for t, probs in enumerate(emission_probs):
        alphas[t] = probs * (alphas[t - 1] @ model.transitions if t else model.initial)
        alphas[t] /= alphas[t].sum()
    transitions = np.zeros_like(model.transitions)
    emissions = np.zeros_like(model.emissions)
    for t in reversed(range(1, len(sequence))):
        weights = model.transitions * emission_probs[t] * betas[t]
        betas[t - 1] = weights.sum(axis=1) / weights.sum()
        transitions += (
            alphas[t - 1][:, None] * weights / (alphas[t - 1] @ weights).sum()
        )
    for symbol, alpha, beta in zip(sequence, alphas, betas):
        emissions[:, symbol] += alpha * beta / (alpha @ beta)
    return np.column_stack(
        [alphas[0] * betas[0] / (alphas[0] @ betas[0]), transitions, emissions]
    )


@pytest.mark.parametrize(("states", "held"), [(12, 2**19), (4, 600), (5, 600)])
def test_expected_counts_match_forward_backward_for_mixed_lengths(
    monkeypatch, states, held
):
    monkeypatch.setattr(hmm, "_SYMBOLS_AT_ONCE", held)
    model = HiddenMarkovModel.random(states, np.arange(1, 31), seed=2)
    offsets = counts_to_offsets([hmm.SEGMENT_SYMBOLS + 1, 900, *[1, 2, 7] * 200])
    symbols = np.random.default_rng(3).integers(30, size=offsets[-1])
    expected = sum(
        reference_expected_counts(model, seq)
        for seq in np.split(symbols, offsets[1:-1])
    )
    assert model.expected_counts(offsets, symbols) == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize(("limit", "tied"), [(2048, 2047), (1, 0), (5000, 3000)])
def test_tied_words_fill_remaining_vocabulary_slots(spark, limit, tied):
    words = [b"w%04d" % i for i in range(3000)]
    counts_df = spark.createDataFrame(
        pa.table({"word": [*words, b"z"], "count": [5] * 3000 + [99]})
    )
    assert language_model._most_frequent_words(counts_df, limit)[
        "word"
    ].to_pylist() == [*words[:tied], b"z"]


def test_multi_state_score_matches_forward_algorithm(spark, monkeypatch):
    models = []
    original_estimate = HiddenMarkovModel.estimated

    def estimate_spy(*args):
        models.append(original_estimate(*args))
        return models[-1]

    rng = random.Random(15)
    texts = assign_doc_ids(
        [" ".join(random_words(rng, count, 20)) for count in (0, 5, 40, 3000)]
    )
    factory = SimpleNamespace(random=HiddenMarkovModel.random, estimated=estimate_spy)
    with monkeypatch.context() as patch:
        patch.setattr(language_model, "HiddenMarkovModel", factory)
        scored_df = score_documents(
            documents(spark, texts), lit(True), states=3, iterations=2
        )

    # Every word has its own symbol here: the unknown word first, then the rest in byte order.
    model = models[-1]
    vocabulary = [None, "", *sorted(f"w{i}" for i in range(20))]
    for doc_id, score in by_id(scored_df, "score").items():
        probs, expected = model.initial, 0
        for word in [*texts[doc_id].split(), ""]:
            probs = probs * model.emissions[:, vocabulary.index(word)]
            expected += math.log10(probs.sum())
            probs = probs / probs.sum() @ model.transitions
        assert score == pytest.approx(expected)


def test_single_state_counts_and_scores_match_unigram_model(spark):
    rng = random.Random(13)
    lengths = [20_000, *[rng.randrange(60) for _ in range(80)]]
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *[" ".join(random_words(rng, count, 900)) for count in lengths],
        ]
    )
    expected = brute_force.unigram_scores(
        texts, {doc_id for doc_id in texts if doc_id % 3}
    )
    options = {
        "iterations": 1,
        "frequent_words": 10,
        "word_classes": 7,
        "block_bytes": 4000,
    }
    scored_df = score_documents(
        documents(spark, texts), col("doc_id") % 3 != 0, states=1, **options
    )
    for row in collect_rows(scored_df):
        *counts, base_score = expected.pop(row["doc_id"])
        assert [row["n_tokens"], row["n_known"], row["train_tokens"]] == counts
        assert [row["base_score"], row["score"]] == pytest.approx(
            [base_score, base_score]
        )
    assert not expected


def test_hidden_states_learn_that_documents_are_monolingual(spark):
    rng = random.Random(14)

    def generate_text(*languages):
        return " ".join(
            f"{rng.choice(languages)}{rng.randrange(40)}" for _ in range(80)
        )

    texts = {doc_id: generate_text("ab"[doc_id % 2]) for doc_id in range(200)} | {
        -1: generate_text("a", "b")
    }
    scored_df = score_documents(documents(spark, texts), col("doc_id") >= 20, states=4)
    gains = by_id(
        scored_df.withColumn("gain", col("score") - col("base_score")), "gain"
    )
    assert min(gains[doc_id] for doc_id in range(20)) > 0.8 * 80 * math.log10(2)
    assert gains[-1] < 0


def test_scores_are_zero_without_training_rows(spark):
    null_predicate = lit(None).cast("boolean")
    [row] = collect_rows(
        score_documents(documents(spark, {1: "a b"}), null_predicate, iterations=1)
    )
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (3, 0, 0)
    assert [row["base_score"], row["score"]] == pytest.approx([0, 0])
