"""Score documents with a hidden Markov language model trained on the corpus itself.

Each hidden state emits a symbol, and each symbol emits one of its words in proportion to the word
count. The most frequent words get dedicated symbols; the rest are hashed into word classes by
prefix and suffix. This keeps the model sent to tasks at a fixed size without truncating the
vocabulary, which stays in a DataFrame and is joined to each block's distinct words. Baum-Welch
sums expected counts over all training tokens per partition, then merges them with a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    floor,
    lit,
    log2,
    pmod,
    substring,
)

from tickerloom.llm.arrays import (
    build_binary_column,
    counts_to_offsets,
    flatten_binary,
    row_sums,
    offsets_to_row_indices,
)
from tickerloom.llm.columns import (
    checkpoint_in_small_batches,
    alias_passthrough_columns,
    iter_releasing_memory,
)
from tickerloom.llm.hmm import SEGMENT_SYMBOLS, HiddenMarkovModel
from tickerloom.llm.pinned import BLOCK_BYTES, Block, PinnedCorpus
from tickerloom.llm.words import Words
from tickerloom.operators.common.keyed import lookup
from tickerloom.session import checkpoint

PSEUDO_COUNT = 0.5

_SYMBOL_TYPE = "<u2"
_UNKNOWN = 0
_BANDS_PER_DOUBLING = 8
# Packed vocabulary entry for one distinct word in a block.
_ENTRY = np.dtype([("code", "<i4"), ("symbol", _SYMBOL_TYPE), ("count", "<i8")])
_ENTRIES_AT_ONCE = 2**17
_ENCODED = (
    "doc_id long, trained_on boolean, n_tokens long, n_known long, word_weight double, "
    "symbols binary"
)
_SCORES = "doc_id long, trained_on boolean, n_tokens long, n_known long, base_score double, score double"


def score_documents(
    docs: DataFrame,
    train_on: Column,
    states: int = 12,
    iterations: int = 6,
    frequent_words: int = 2048,
    word_classes: int = 8192,
    segment_tokens: int = SEGMENT_SYMBOLS,
    seed: int = 0,
    block_bytes: int = 2 * BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows matching `train_on` and compute the log10 probability of every row.

    Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended.
    All out-of-vocabulary words map to a single unknown word. Returns `doc_id`, `trained_on`,
    `n_tokens`, `n_known`, `train_tokens`, `score`, per-token `perplexity`, and `base_score`,
    a unigram baseline for comparison. Other columns are dropped.
    Training and scoring are exact for texts of any length; `segment_tokens` only affects speed.

    Null or blank text yields only the end token, and a null `train_on` is treated as false. Null
    IDs and duplicate rows are counted and scored like any other row. With no training rows, every
    token is unknown and all scores are 0. Empty input returns an empty DataFrame.
    """
    symbol_count = 1 + frequent_words + word_classes
    if min(states, word_classes, segment_tokens) < 1 or symbol_count > 2**16:
        raise ValueError(
            "The model needs states, word classes and at most 65,536 symbols."
        )
    input_df = alias_passthrough_columns(
        docs, trained_on=coalesce(train_on, lit(False))
    )
    corpus = PinnedCorpus(input_df.select("doc_id", "text", "trained_on"), block_bytes)

    word_counts = corpus.scan(_count_words, "word binary, count long").groupBy("word")
    word_counts = checkpoint(word_counts.agg(F.sum("count").alias("count")))
    vocabulary = _with_symbols(word_counts, frequent_words, word_classes)
    token_counts, pseudo_counts = _symbol_totals(vocabulary, symbol_count)

    block_words = corpus.scan(_list_words, "block long, code int, word binary")
    entries = lookup(block_words, vocabulary, "word", "inner").drop("word")
    packed_entries = entries.mapInArrow(_pack_entries, "block long, entries binary")
    encoded_df = checkpoint_in_small_batches(
        corpus.deliver(packed_entries, _encode_block, _ENCODED)
    )

    model = HiddenMarkovModel.random(states, token_counts + pseudo_counts, seed)
    training_df = encoded_df.filter("trained_on").select("symbols")
    for _ in range(iterations):
        expected_counts = _expected_counts(training_df, model, segment_tokens)
        model = HiddenMarkovModel.estimated(expected_counts, pseudo_counts)

    scored_df = encoded_df.mapInArrow(
        partial(_score_batches, model, token_counts + pseudo_counts), _SCORES
    )
    perplexity = F.pow(10.0, -col("score") / col("n_tokens"))
    train_tokens = lit(int(token_counts.sum())).cast("long")
    return scored_df.withColumns(
        {"train_tokens": train_tokens, "perplexity": perplexity}
    )


def _tokens(block: Block) -> Words:
    """Tokenize each text and append the end token, represented by the empty string."""
    words = Words.of(pc.ascii_lower(block.docs["text"]))
    distinct = pa.concat_arrays([words.distinct.cast(pa.binary()), pa.array([b""])])
    codes = np.insert(words.codes, words.bounds[1:], len(words.distinct))
    return Words(distinct, codes, words.bounds + np.arange(len(words.bounds)))


def _count_words(block: Block) -> pa.RecordBatch:
    tokens = _tokens(block)
    train_mask = block.docs["trained_on"].to_numpy(zero_copy_only=False)[
        offsets_to_row_indices(tokens.bounds)
    ]
    counts = np.bincount(tokens.codes[train_mask], minlength=len(tokens.distinct))
    return pa.record_batch({"word": tokens.distinct, "count": counts}).filter(
        counts > 0
    )


def _list_words(block: Block) -> pa.RecordBatch:
    words = _tokens(block).distinct
    block_ids = np.full(len(words), block.number)
    codes = np.arange(len(words), dtype=np.int32)
    return pa.record_batch({"block": block_ids, "code": codes, "word": words})


def _with_symbols(
    word_counts: DataFrame, frequent_words: int, word_classes: int
) -> DataFrame:
    """Add `symbol`: a dedicated ID for frequent words, or a prefix/suffix hash bucket otherwise."""
    top_words = _most_frequent_words(word_counts, frequent_words)
    ranks = top_words.append_column(
        "rank", pa.array(range(1, len(top_words) + 1), pa.int32())
    )
    ranked_df = word_counts.join(
        broadcast(word_counts.sparkSession.createDataFrame(ranks)), "word", "left"
    )
    affix_hash = F.hash(substring("word", 1, 2), substring("word", -2, 2))
    word_class = 1 + frequent_words + pmod(affix_hash, word_classes)
    return ranked_df.select(
        "word", "count", coalesce("rank", word_class).alias("symbol")
    )


def _most_frequent_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Return the `limit` most frequent words, breaking ties by byte order.

    A histogram of counts locates the cutoff, so only the bucket containing it needs ranking.
    """
    bucket = floor(_BANDS_PER_DOUBLING * log2("count"))
    cutoff, remaining = -1, limit
    for bucket_id, bucket_size in sorted(
        word_counts.groupBy(bucket).count().collect(), reverse=True
    ):
        if bucket_size > remaining:
            cutoff = bucket_id
            break
        remaining -= bucket_size
    cutoff_words = (
        word_counts.filter(bucket == cutoff)
        .orderBy(desc("count"), "word")
        .limit(remaining)
    )
    tables = (
        df.select("word").toArrow()
        for df in (word_counts.filter(bucket > cutoff), cutoff_words)
    )
    return pa.concat_tables(tables).sort_by("word")


def _symbol_totals(
    vocabulary: DataFrame, symbol_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the training token count and total pseudocount for each symbol."""
    totals = vocabulary.groupBy("symbol").agg(F.sum("count"), count("*")).toArrow()
    symbols, counts, num_words = (column.to_numpy() for column in totals.columns)
    token_counts = np.zeros(symbol_count, np.int64)
    pseudo_counts = np.zeros(symbol_count)
    token_counts[symbols], pseudo_counts[symbols] = counts, PSEUDO_COUNT * num_words
    pseudo_counts[_UNKNOWN] = PSEUDO_COUNT
    return token_counts, pseudo_counts


def _pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a task's entries into a few binary values per block to avoid per-entry JVM objects."""
    for first_batch in iter_releasing_memory(batches):
        buffered = [first_batch]
        num_rows = first_batch.num_rows
        while (
            num_rows < _ENTRIES_AT_ONCE and (batch := next(batches, None)) is not None
        ):
            buffered.append(batch)
            num_rows += batch.num_rows
        rows = pa.concat_batches(buffered).sort_by("block")
        entries = np.empty(num_rows, _ENTRY)
        for name in _ENTRY.names:
            entries[name] = rows[name].to_numpy()
        block_ids, counts = np.unique(rows["block"].to_numpy(), return_counts=True)
        packed = build_binary_column(
            counts_to_offsets(counts * _ENTRY.itemsize), entries.view(np.uint8)
        )
        yield pa.record_batch({"block": block_ids, "entries": packed})


def _encode_block(block: Block, parcels: pa.RecordBatch) -> pa.RecordBatch:
    """Encode texts as symbols. `word_weight` sums the log10 smoothed counts of a text's tokens."""
    tokens, (_, entries) = _tokens(block), flatten_binary(parcels["entries"], _ENTRY)
    counts = np.zeros(len(tokens.distinct), np.int64)
    symbols = np.full(len(tokens.distinct), _UNKNOWN, _SYMBOL_TYPE)
    counts[entries["code"]], symbols[entries["code"]] = (
        entries["count"],
        entries["symbol"],
    )
    return pa.record_batch(
        {
            "doc_id": block.docs["doc_id"],
            "trained_on": block.docs["trained_on"],
            "n_tokens": np.diff(tokens.bounds),
            "n_known": row_sums(tokens.bounds, (counts > 0)[tokens.codes]),
            "word_weight": row_sums(
                tokens.bounds, np.log10(counts + PSEUDO_COUNT)[tokens.codes]
            ),
            "symbols": build_binary_column(tokens.bounds, symbols[tokens.codes]),
        }
    )


def _expected_counts(
    training_df: DataFrame, model: HiddenMarkovModel, segment_tokens: int
) -> np.ndarray:
    """Run one E-step over the training data. The result size depends only on the model size."""
    state_cols = [f"state_{state}" for state in range(len(model.initial))]
    shape = (len(state_cols), 1 + len(state_cols) + model.emissions.shape[1])

    def sum_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            counts += model.expected_counts(
                *flatten_binary(batch["symbols"], _SYMBOL_TYPE), segment_tokens
            )
        events = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch([events, *counts[:, events]], ["event", *state_cols])

    schema = ", ".join(["event long", *[f"{name} double" for name in state_cols]])
    aggregated = (
        training_df.mapInArrow(sum_partition_counts, schema)
        .groupBy("event")
        .sum(*state_cols)
        .toArrow()
    )
    events, *state_counts = (column.to_numpy() for column in aggregated.columns)
    totals = np.zeros(shape)
    totals[:, events] = state_counts
    return totals


def _score_batches(
    model: HiddenMarkovModel, weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score encoded texts. `weights` are smoothed symbol counts that normalize P(word | symbol)."""
    log_weights = np.log10(weights, out=np.zeros(len(weights)), where=weights > 0)
    for batch in batches:
        offsets, symbols = flatten_binary(batch["symbols"], _SYMBOL_TYPE)
        word_weight = batch["word_weight"].to_numpy()
        word_emission_score = word_weight - row_sums(offsets, log_weights[symbols])
        base_score = word_weight - np.diff(offsets) * np.log10(weights.sum())
        score = model.log10_likelihoods(offsets, symbols) + word_emission_score
        passthrough = batch.drop_columns(["word_weight", "symbols"])
        names = [*passthrough.schema.names, "base_score", "score"]
        yield pa.record_batch([*passthrough.columns, base_score, score], names)
