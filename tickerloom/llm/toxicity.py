"""A toxicity classifier with a counterfactual fairness penalty.

The model is a sparse logistic regression over word and stem features. Weights are non-negative,
so benign text cannot dilute an insult. Each text gets the score of its most toxic word window, so
weak signals that are far apart do not accumulate. Training adds counterfactual
logit pairing (Garg et al., "Counterfactual Fairness in Text Classification through Robustness",
2019): identity terms in the labelled sentences are swapped for others in the same category, and any
change in the score is penalised. This stops the model from learning mentions of frequently targeted
groups as a signal of toxicity.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    log,
    lower,
    regexp_replace,
    rlike,
    split,
    struct,
    when,
    xxhash64,
)

from tickerloom.llm import arrays
from tickerloom.llm.columns import (
    text_column,
    split_text_batches,
    with_computed_columns,
)
from tickerloom.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from tickerloom.llm.words import Words
from tickerloom.operators.common.keyed import broadcast_if_few_rows
from tickerloom.session import checkpoint

# Interchangeable identity terms, one category per line.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "straight", "heterosexual"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("black", "white", "asian", "latino", "arab", "african", "european", "indigenous"),
    ("american", "mexican", "chinese", "indian", "vietnamese", "german", "french"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("young", "elderly", "disabled", "blind", "deaf"),
)

_LETTER = r"\p{L}\p{M}\p{N}"

# Word prefixes approximate stems, so the model generalises to unseen inflections of an insult.
_STEM_LENGTHS = range(3, 8)

# Sliding window size in words. Consecutive windows overlap by half.
WINDOW_WORDS = 256

# Cap feature counts so that repeating an ambiguous word cannot produce a confident score.
_MAX_COUNT = 2

# Counting all features needs far more memory per byte of text than looking up a selected few.
_COUNTING_BYTES = 2 * 2**20

# Binary layout of one sparse matrix entry, as collected to the driver for fitting.
_CELL = np.dtype([("column", "<i4"), ("value", "i1")])


@dataclass(frozen=True)
class Penalties:
    """Regularisation terms added to the summed log loss.

    Each weight's L1 penalty is `lasso` divided by its feature's squared G statistic, so spurious
    associations are pruned first. For each example, the mean squared logit difference between
    counterfactual pairs is weighted by `counterfactual / 2`.
    """

    lasso: float = 40.0
    ridge: float = 0.05
    counterfactual: float = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted `weights` for `features`, which are stems or whole words with a trailing space."""

    features: pa.Array
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability, taken as the maximum over its windows."""
        tokens = Words.of(texts)
        stride = WINDOW_WORDS // 2
        window_offsets = arrays.counts_to_offsets(np.diff(tokens.bounds) // stride + 2)
        rows = arrays.offsets_to_row_indices(tokens.bounds)
        windows = (
            window_offsets[rows]
            + (np.arange(len(rows)) - tokens.bounds[rows]) // stride
        )
        _, token_indices, columns = _find_feature_occurrences(tokens, self.features)
        window_indices = np.concatenate(
            [windows[token_indices], windows[token_indices] + 1]
        )
        shape = window_offsets[-1], len(self.features)
        logits = (
            _build_count_matrix(shape, window_indices, np.tile(columns, 2))
            @ self.weights
        )
        return sigmoid(
            self.intercept + np.maximum.reduceat(logits, window_offsets[:-1])
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    penalties: Penalties = Penalties(),
    max_examples: int = 20_000,
    max_pairs: int = 20_000,
) -> ToxicityModel:
    """Train a model on `docs`, using `labels` that map `doc_id` to `toxic` (0 or 1).

    Training samples at most `max_examples` untruncated labelled documents and `max_pairs`
    counterfactual pairs, both by hash. Spark counts all features in the examples and selects those
    that are significantly more frequent in toxic texts. For each sampled text, fitting holds only
    the selected features that occur in it.

    Labels with a null id or value are ignored, and conflicting labels resolve to toxic. Null text
    is treated as empty. Examples are deduplicated, and a duplicate id keeps its maximum text.
    With no training examples, every score is 0.5.
    """
    examples = checkpoint(_sample_training_examples(docs, labels, max_examples))
    selected = _select_features(examples)
    features = selected["feature"].combine_chunks()
    pairs = counterfactual_pairs(examples, identity_terms)
    pairs = (
        pairs.orderBy(xxhash64(*pairs.columns))
        .limit(max_pairs)
        .toDF("text", "baseline")
    )

    train_matrix, targets = _fetch_features(
        examples.withColumn("baseline", lit("")), features
    )
    pair_diffs, _ = _fetch_features(pairs.withColumn("toxic", lit(0)), features)
    weights, intercept = fit_logistic(
        examples=train_matrix,
        labels=targets,
        changes=pair_diffs,
        lasso=penalties.lasso / selected["evidence"].to_numpy() ** 2,
        ridge=penalties.ridge,
        pairing=penalties.counterfactual * len(train_matrix) / max(1, len(pair_diffs)),
    )
    return ToxicityModel(features.filter(weights > 0), weights[weights > 0], intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` score from 0 to 1, based only on each row's full text, without a shuffle.

    Null or empty text gets the minimum score, as does any text with no model features. Long texts
    get the score of their most toxic window, regardless of its position. Null ids and duplicate
    rows pass through, and empty input produces empty output.
    """
    return with_computed_columns(
        docs, text_column(), lambda texts: [model.scores(texts)], "toxicity double"
    )


def counterfactual_pairs(
    docs: DataFrame, identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Return distinct (`sentence`, `swapped`) pairs for every same-category identity term swap."""
    categories = array(
        *[
            struct(lit(_build_terms_pattern(terms)), lit(list(terms)))
            for terms in identity_terms
        ]
    )
    sentences = docs.select(
        explode(split(lower("text"), r"[.!?\n]+")).alias("sentence")
    )
    swapped = regexp_replace("sentence", col("pattern"), col("term"))
    return (
        sentences.filter(
            col("sentence").rlike(_build_terms_pattern(chain(*identity_terms)))
        )
        .select(
            "*",
            inline(
                categories.cast("array<struct<pattern: string, terms: array<string>>>")
            ),
        )
        .filter(rlike("sentence", "pattern"))
        .withColumn("term", explode("terms"))
        .select("sentence", swapped.alias("swapped"))
        .filter("sentence != swapped")
        .distinct()
    )


def _build_terms_pattern(terms: Iterable[str]) -> str:
    alternatives = "|".join(rf"\Q{term.lower()}\E" for term in terms)
    return f"(?<![{_LETTER}])(?:{alternatives})(?![{_LETTER}])"


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    targets = labels.select(
        "doc_id", (col("toxic").cast("int") == 1).cast("int").alias("toxic")
    )
    targets = targets.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = targets.join(docs.select("doc_id").distinct(), "doc_id")
    sample = sample.orderBy(xxhash64("doc_id")).limit(max_examples)
    texts = docs.select("doc_id", coalesce(text_column(), lit("")).alias("text"))
    labelled = texts.join(broadcast_if_few_rows(sample, max_examples), "doc_id")
    deduplicated = labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    return deduplicated.select("text", "toxic").distinct()


def _select_features(examples: DataFrame) -> pa.Table:
    """Select features significantly more frequent in toxic texts, by descending G statistic."""
    num_texts, num_toxic = examples.agg(count("*"), count_if(col("toxic") == 1)).first()
    counts = (
        examples.mapInArrow(_count_features, "feature string, texts long, toxic long")
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    )
    toxic, texts = col("toxic"), col("texts")
    alt_loglik = _log_likelihood(toxic, texts) + _log_likelihood(
        num_toxic - toxic, num_texts - texts
    )
    g_statistic = 2 * (
        alt_loglik - _log_likelihood(lit(num_toxic), lit(max(1, num_texts)))
    )
    # The threshold grows with the sample: more texts mean more features and more false positives.
    is_significant = g_statistic >= 2 * math.log(num_texts + 1)
    selected = (
        counts.filter((toxic * num_texts > texts * num_toxic) & is_significant)
        .select("feature", g_statistic.alias("evidence"))
        .orderBy(desc("evidence"), "feature")
    )
    return selected.toArrow()


def _log_likelihood(toxic: Column, total: Column) -> Column:
    return sum(
        when(n > 0, n * log(n / total)).otherwise(0) for n in (toxic, total - toxic)
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _COUNTING_BYTES):
        tokens = Words.of(batch["text"])
        features, token_indices, columns = _find_feature_occurrences(tokens)
        rows = arrays.offsets_to_row_indices(tokens.bounds)[token_indices]
        matrix = _build_count_matrix((len(batch), len(features)), rows, columns)
        toxic_cols = matrix.columns[batch["toxic"].to_numpy()[matrix.rows] == 1]
        counts = [
            np.bincount(cols, minlength=len(features))
            for cols in (matrix.columns, toxic_cols)
        ]
        yield pa.record_batch([features, *counts], ["feature", "texts", "toxic"])


def _fetch_features(
    sample: DataFrame, features: pa.Array
) -> tuple[SparseMatrix, np.ndarray]:
    """Collect the feature differences (`text` minus `baseline`) and labels of a bounded sample."""

    def compute_diffs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            counts, baseline = (
                _feature_matrix(batch[name], features) for name in ("text", "baseline")
            )
            yield pa.record_batch(
                {
                    "features": _pack_matrix_rows(counts - baseline),
                    "toxic": batch["toxic"],
                }
            )

    collected = sample.mapInArrow(compute_diffs, "features binary, toxic int").toArrow()
    collected = collected.sort_by([("features", "ascending"), ("toxic", "ascending")])
    offsets, entries = arrays.flatten_binary(collected["features"], _CELL)
    shape = len(collected), len(features)
    matrix = SparseMatrix(
        shape,
        arrays.offsets_to_row_indices(offsets),
        entries["column"],
        entries["value"],
    )
    return matrix, collected["toxic"].to_numpy()


def _pack_matrix_rows(matrix: SparseMatrix) -> pa.Array:
    """Serialize each row's entries into one binary value."""
    entries = np.empty(len(matrix.values), _CELL)
    entries["column"], entries["value"] = matrix.columns, matrix.values
    offsets = arrays.counts_to_offsets(np.bincount(matrix.rows, minlength=len(matrix)))
    return arrays.build_binary_column(offsets, entries)


def _feature_matrix(texts: pa.Array, features: pa.Array) -> SparseMatrix:
    tokens = Words.of(texts)
    _, token_indices, columns = _find_feature_occurrences(tokens, features)
    return _build_count_matrix(
        (len(texts), len(features)),
        arrays.offsets_to_row_indices(tokens.bounds)[token_indices],
        columns,
    )


def _build_count_matrix(
    shape: tuple[int, int], rows: np.ndarray, columns: np.ndarray
) -> SparseMatrix:
    """Count the occurrences of each (row, column) pair, capped at `_MAX_COUNT`."""
    packed_coords, counts = np.unique(
        rows.astype(np.int64) << 32 | columns, return_counts=True
    )
    values = np.minimum(counts, _MAX_COUNT).astype(np.int8)
    return SparseMatrix(
        shape, packed_coords >> 32, packed_coords.astype(np.int32), values
    )


def _find_feature_occurrences(
    tokens: Words, features: pa.Array | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return `features` (default: all found) and the token and feature index of each occurrence."""
    decoded = [
        token.decode(errors="replace") for token in arrays.byte_strings(tokens.distinct)
    ]
    lowercased = pc.utf8_lower(pa.array(decoded, pa.string()))
    words = Words.of(pc.replace_substring_regex(lowercased, f"[^{_LETTER}]+", " "))

    candidates = _words_and_stems(words.distinct)
    if features is None:
        features = candidates.drop_null().unique()
    indices = pc.index_in(candidates, features).fill_null(-1).to_numpy()
    indices = indices.reshape(1 + len(_STEM_LENGTHS), -1).T[words.codes]
    token_offsets = arrays.counts_to_offsets((indices >= 0).sum(axis=1))[words.bounds]

    match_counts = np.diff(token_offsets)[tokens.codes]
    columns = indices[indices >= 0][
        arrays.concat_ranges(token_offsets[tokens.codes], match_counts)
    ]
    return (
        features,
        np.repeat(np.arange(len(match_counts), dtype=np.int32), match_counts),
        columns,
    )


def _words_and_stems(words: pa.Array) -> pa.Array:
    """Return all whole words, then their stems of each length (null if the word is too short)."""
    lengths = pc.utf8_length(words)
    stems = [
        pc.if_else(
            pc.less(lengths, length), None, pc.utf8_slice_codeunits(words, 0, length)
        )
        for length in _STEM_LENGTHS
    ]
    return pa.concat_arrays([pc.binary_join_element_wise(words, "", " "), *stems])
