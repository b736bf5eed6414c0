"""Tests for the toxicity classifier. All sentences, including the insults, are synthetic."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import regex

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents, random_words
from tickerloom.llm import toxicity
from tickerloom.llm.toxicity import (
    Penalties,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)

IDENTITY_GROUPS = ["muslim", "christian", "hindu", "atheist"]
INSULTS = ["idiots", "morons", "worthless"]


@pytest.fixture(scope="module")
def labelled(spark):
    """Return biased documents and labels in which one group appears almost only in toxic texts.

    Half of the toxic texts contain no explicit insult.
    """
    rng, texts, labels = random.Random(10), {}, []
    for doc_id in range(600):
        is_toxic = doc_id % 4 == 0
        group = (
            IDENTITY_GROUPS[0]
            if is_toxic or doc_id % 50 == 1
            else rng.choice(IDENTITY_GROUPS[1:])
        )
        descriptor = rng.choice(INSULTS) if doc_id % 8 == 0 else random_words(rng, 1)[0]
        texts[doc_id] = (
            f"{' '.join(random_words(rng, 9))}. {group.title()} people are {descriptor}!"
        )
        labels.append((doc_id, int(is_toxic)))
    dirty_labels = [(None, 1), (1, None), (0, 0), (0, 1), (9999, 1)]
    return documents(spark, texts), spark.createDataFrame(
        labels + dirty_labels, "doc_id long, toxic int"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity(*labelled)


def reference_features(tokens):
    counts = Counter()
    for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", " ".join(tokens).lower()):
        counts.update(
            [f"{word} ", *(word[:size] for size in range(3, min(7, len(word)) + 1))]
        )
    return {feature: min(count, 2) for feature, count in counts.items()}


def reference_logit(model, tokens):
    weights = dict(zip(model.features.to_pylist(), model.weights))
    feature_counts = reference_features(tokens).items()
    return model.intercept + sum(
        weights.get(feature, 0) * count for feature, count in feature_counts
    )


def test_score_is_max_over_sliding_windows():
    rng = random.Random(12)
    features = [f"w{n}{suffix}" for n in range(10, 400) for suffix in ("", " ")]
    features += ["école ", "two", "ha "]
    model = ToxicityModel(
        pa.array(features), np.array([rng.random() / 40 for _ in features]), -3
    )
    texts = [
        " ".join(random_words(rng, count, 2000))
        for count in (1, 127, 128, 256, 257, 384, 3000)
    ]
    texts += EDGE_CASE_TEXTS
    max_logits = [
        max(
            reference_logit(model, words[start : start + 256])
            for start in range(0, len(words) + 1, 128)
        )
        for words in map(brute_force.words, texts)
    ]
    assert model.scores(pa.array(texts)) == pytest.approx(
        [1 / (1 + math.exp(-x)) for x in max_logits]
    )


def test_trained_weights_locally_minimize_objective(labelled):
    docs, labels = labelled
    penalties = Penalties(lasso=0, ridge=1)
    identity_terms = [IDENTITY_GROUPS]
    model = train_toxicity(docs, labels, identity_terms, penalties)
    texts = by_id(docs, "text")
    pairs = {
        (sentence, sentence.replace(group, other))
        for sentence in (text.lower().split(".")[1][:-1] for text in texts.values())
        for group, other in product(IDENTITY_GROUPS, IDENTITY_GROUPS)
        if group in sentence and group != other
    }

    def build_feature_matrix(samples):
        feature_counts = [reference_features(text.split()) for text in samples]
        names = model.features.to_pylist()
        return np.array(
            [[counts.get(name, 0) for name in names] for counts in feature_counts]
        )

    x_train = build_feature_matrix(texts.values())
    signs = np.array([1 if n % 4 else -1 for n in texts])
    pair_diffs = np.subtract(*map(build_feature_matrix, zip(*pairs)))

    def objective(weights):
        loss = np.logaddexp(0, signs * (model.intercept + x_train @ weights)).sum()
        return (
            loss
            + (weights @ weights + len(texts) * np.mean((pair_diffs @ weights) ** 2))
            / 2
        )

    steps = [
        size * step for step in np.eye(len(model.weights)) for size in (-0.02, 0.02)
    ]
    perturbed_losses = [
        objective(np.maximum(model.weights + step, 0)) for step in steps
    ]
    assert (
        len(perturbed_losses) > 20
        and objective(model.weights) <= min(perturbed_losses) + 1e-3
    )


def test_counterfactual_penalty_debiases_neutral_identity_mentions(labelled, model):
    mentions = pa.array(
        [f"My neighbours are {group} people." for group in IDENTITY_GROUPS]
    )
    biased_scores = train_toxicity(
        *labelled, penalties=Penalties(counterfactual=0)
    ).scores(mentions)
    assert biased_scores[0] > 0.7 and biased_scores[1:].max() < 0.1
    debiased_scores = model.scores(mentions)
    assert (
        debiased_scores.max() < 0.3
        and debiased_scores.max() - debiased_scores.min() < 0.05
    )


def test_detects_insults_regardless_of_position_or_word_form(spark, model):
    padding = " ".join(random_words(random.Random(11), 200_000))
    toxic_texts = [
        "You “IDIOTS”…",
        "how idiotic, how idiotic",
        f"{padding} morons",
        "Hindu morons",
    ]
    texts = dict(enumerate([*toxic_texts, padding, "", None]))
    scores = by_id(score_toxicity(documents(spark, texts), model), "toxicity")
    assert [scores[doc_id] >= 0.7 for doc_id in texts] == [True] * 4 + [False] * 3
    assert 0 < scores[6] == scores[5] == min(scores.values())


def test_learns_all_insults_in_large_vocabulary(spark):
    # Synthetic insults with six features each, none of them shared.
    insults = ["".join(letters) + "zzlek" for letters in product("bdfgkpt", repeat=3)]
    words = insults * 8 + ["fine"] * 24 * len(insults)
    docs = documents(spark, {n: f"{word} message{n}" for n, word in enumerate(words)})
    labels = [(n, int(word != "fine")) for n, word in enumerate(words)]
    model = train_toxicity(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert (model.scores(pa.array(insults)) >= 0.7).sum() == len(insults)
    assert model.scores(pa.array(["fine"]))[0] < 0.1


def test_identity_terms_are_swapped_within_category_and_sentence(spark):
    docs = documents(spark, {1: "Amen. Two Men, young men!\nNothing here", 2: None})
    pairs_df = toxicity.counterfactual_pairs(
        docs, [("men", "women"), ("young", "old", "ageless")]
    )
    assert sorted(row.swapped for row in pairs_df.collect()) == [
        " two men, ageless men",
        " two men, old men",
        " two women, young women",
    ]


def test_training_sample_respects_size_limits(labelled, monkeypatch):
    sample_sizes = {}
    original_fit = toxicity.fit_logistic

    def fit_spy(**kwargs):
        sample_sizes.update(
            {name: len(kwargs[name]) for name in ("examples", "changes")}
        )
        return original_fit(**kwargs)

    monkeypatch.setattr(toxicity, "fit_logistic", fit_spy)
    train_toxicity(*labelled, max_examples=100, max_pairs=30)
    assert sample_sizes == {"examples": 100, "changes": 30}


def test_scores_are_one_half_without_labels_or_identity_terms(labelled):
    docs, labels = labelled
    model = train_toxicity(docs, labels.limit(0), identity_terms=[])
    assert model.scores(pa.array(["idiots", None])).tolist() == [0.5, 0.5]
