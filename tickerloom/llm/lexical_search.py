"""Batch ranked retrieval using pipelined term partitioning.

Follows Moffat, Webber, Zobel and Baeza-Yates, "A Pipelined Architecture for Distributed Text Query
Evaluation" (2007). Terms are partitioned across a few stages, rarest first. Each bundle of queries
(items) passes through the stages with sparse accumulators, one per document matched so far, and
each stage adds the integer score contributions of its terms. The most frequent terms are in the
final stage, which selects the top k immediately, so dense accumulators are never shuffled.

Posting lists and accumulators are both partitioned by document shard, so each cogroup key covers
one bundle on one shard regardless of term frequency. No accumulator is pruned, so scores are exact.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_or,
    col,
    collect_list,
    desc,
    expr,
    floor,
    greatest,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    shiftright,
    xxhash64,
)

from tickerloom.llm.arrays import (
    build_binary_column,
    counts_to_offsets,
    byte_strings,
    flatten_binary,
    offsets_to_row_indices,
)
from tickerloom.llm.columns import (
    checkpoint_in_small_batches,
    iter_releasing_memory,
    text_column,
    split_text_batches,
)
from tickerloom.llm.pinned import BLOCK_BYTES, Batches, rebatch_by_size
from tickerloom.llm.words import Words, hash_bytes
from tickerloom.operators.common.keyed import broadcast_if_small, lookup, top_per_key
from tickerloom.session import checkpoint

SHARD_DOCS = 8192

# Shards only index terms that pass a bitmap filter of the query terms. The bitmap is always 4 MiB.
_FILTER_BITS = 2**25
# Document frequency grows by roughly this factor from one stage's terms to the next.
_STAGE_RATIO = 8

_POSTING = np.dtype([("place", "<u2"), ("count", "<u4"), ("length", "<u4")])
_ACCUMULATOR = np.dtype([("place", "<u2"), ("score", "<i8")])
_GROUP = ("bundle", "shard")
_SHARDS = (
    "doc_ids array<long>, documents long, terms long, "
    "lists array<struct<term: string, postings: binary>>"
)
_BUNDLES = "bundle long, shard long, item_id long, accumulators binary"
_SELECTED = "bundle long, shard long, item_id long, place int, score long"


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring in integer arithmetic, with k1 in tenths and b in percent."""

    k1_tenths: int = 8
    b_percent: int = 90

    def impacts(self, postings: np.ndarray, documents: int, terms: int) -> np.ndarray:
        """Return each posting's score before term weighting, given the corpus size."""
        lengths, inverse = np.unique(postings["length"], return_inverse=True)
        relative_lengths = [
            self.b_percent * length * documents // terms for length in lengths.tolist()
        ]
        norms = 100 - self.b_percent + np.array(relative_lengths, np.int64)[inverse]
        term_freqs = postings["count"].astype(np.int64)
        return 10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    stages: int = 4,
    bundle_items: int = 256,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the top `k` documents per item as `item_id`, `rank`, `doc_id` and a positive `score`.

    Items are queries with an integer `item_id` and a `text`. Terms are runs of ASCII letters,
    digits and any non-ASCII characters, with A-Z lowercased. Query terms are deduplicated. A term's
    weight is floor(1000 ln((2N + 2) / (2 df + 1))), where N is the number of documents with any
    terms and df is its document frequency. Ties are broken by ascending `doc_id`, nulls last.

    Null and blank texts have no terms, and long texts are not truncated. Duplicate rows in `docs`
    count as separate documents. Items sharing an ID are merged, and those with a null ID are
    dropped. Other columns are ignored. The result is empty if either input is empty.
    """
    if min(k, stages, bundle_items) < 1:
        raise ValueError("k, the stages and the size of a bundle must be positive.")
    query_terms = items.select(col("item_id").cast("long"), text_column()).toDF(
        "item_id", "text"
    )
    query_terms = query_terms.dropna().mapInArrow(
        _extract_item_terms, "item_id long, term string, bit long"
    )
    query_terms = checkpoint_in_small_batches(query_terms.distinct())

    texts = docs.select(col("doc_id").cast("long"), text_column()).toDF(
        "doc_id", "text"
    )
    shards = texts.mapInArrow(
        partial(_build_inverted_index, _build_term_filter(query_terms), block_bytes),
        _SHARDS,
    )
    shards = checkpoint_in_small_batches(
        shards.withColumn("shard", monotonically_increasing_id())
    )
    num_docs, num_terms = (
        n or 0 for n in shards.agg(F.sum("documents"), F.sum("terms")).first()
    )
    posting_lists = shards.select("shard", inline("lists"))
    term_assignments = broadcast_if_small(
        _assign_terms(query_terms, posting_lists, num_docs, stages, bundle_items)
    )

    scorer = _StageScorer(scoring, num_docs, num_terms, k)
    steps = [(_StageScorer.pass_on, _BUNDLES)] * (stages - 1) + [
        (_StageScorer.select, _SELECTED)
    ]
    bundles = docs.sparkSession.createDataFrame([], _BUNDLES).limit(0)
    for stage, (step, schema) in enumerate(steps):
        stage_postings = posting_lists.join(
            term_assignments.filter(col("stage") == stage), "term"
        )
        stage_postings = stage_postings.select(
            *_GROUP, "item_ids", "weight", "postings"
        ).groupBy(*_GROUP)
        bundles = (
            bundles.groupBy(*_GROUP)
            .cogroup(stage_postings)
            .applyInArrow(partial(step, scorer), schema)
        )

    doc_ids = shards.select("shard", posexplode("doc_ids").alias("place", "doc_id"))
    candidates = lookup(bundles, doc_ids, ["shard", "place"], "inner")
    top_k = top_per_key(
        candidates, "item_id", [desc("score"), asc_nulls_last("doc_id")], k
    )
    return top_k.select("item_id", "rank", "doc_id", "score")


@dataclass(frozen=True)
class _StageScorer:
    """Scores one bundle on one shard from its accumulators and the stage's posting lists."""

    scoring: Bm25
    documents: int
    terms: int
    k: int

    def pass_on(
        self, key: tuple[pa.Scalar, ...], bundle: pa.Table, lists: pa.Table
    ) -> pa.Table:
        """Add this stage's contributions and serialize the accumulators for the next stage."""
        item_ids, packed = [], []
        for item_id, doc_indices, scores in self._accumulate(bundle, lists):
            accumulators = np.empty(len(doc_indices), _ACCUMULATOR)
            accumulators["place"], accumulators["score"] = doc_indices, scores
            item_ids.append(item_id)
            packed.append(accumulators.tobytes())
        return _build_keyed_table(
            key, item_ids, accumulators=pa.array(packed, pa.binary())
        )

    def select(
        self, key: tuple[pa.Scalar, ...], bundle: pa.Table, lists: pa.Table
    ) -> pa.Table:
        """Return each item's top k in the shard. Ties rely on the shard's `doc_id` sort order."""
        item_ids, top_doc_indices, top_scores = [], [], []
        for item_id, doc_indices, scores in self._accumulate(bundle, lists):
            top_k = np.argsort(-scores, kind="stable")[: self.k]
            item_ids += [item_id] * len(top_k)
            top_doc_indices += doc_indices[top_k].tolist()
            top_scores += scores[top_k].tolist()
        index_array = pa.array(top_doc_indices, pa.int32())
        score_array = pa.array(top_scores, pa.int64())
        return _build_keyed_table(key, item_ids, place=index_array, score=score_array)

    def _accumulate(
        self, bundle: pa.Table, lists: pa.Table
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each item ID with the indices and running scores of documents scoring above 0."""
        partial_scores = defaultdict(list)
        offsets, accumulators = flatten_binary(bundle["accumulators"], _ACCUMULATOR)
        for item_id, entries in zip(
            bundle["item_id"].to_pylist(), np.split(accumulators, offsets[1:-1])
        ):
            partial_scores[item_id].append((entries["place"], entries["score"]))

        offsets, postings = flatten_binary(lists["postings"], _POSTING)
        weights = np.repeat(lists["weight"].to_numpy(), np.diff(offsets))
        contributions = weights * self.scoring.impacts(
            postings, self.documents, self.terms
        )
        by_term = (
            np.split(values, offsets[1:-1])
            for values in (postings["place"], contributions)
        )
        for item_ids, *term_scores in zip(lists["item_ids"].to_pylist(), *by_term):
            for item_id in item_ids:
                partial_scores[item_id].append(term_scores)

        for item_id, entries in partial_scores.items():
            doc_indices, increments = map(np.concatenate, zip(*entries))
            scores = np.zeros(int(doc_indices.max(initial=0)) + 1, np.int64)
            np.add.at(scores, doc_indices, increments)
            yield item_id, np.flatnonzero(scores), scores[scores > 0]


def _build_keyed_table(
    key: tuple[pa.Scalar, ...], item_ids: list[int], **columns: pa.Array
) -> pa.Table:
    key_columns = {
        name: pa.repeat(value, len(item_ids)) for name, value in zip(_GROUP, key)
    }
    return pa.table(
        {**key_columns, "item_id": pa.array(item_ids, pa.int64()), **columns}
    )


def _extract_terms(texts: pa.Array) -> Words:
    offsets, data = flatten_binary(pc.ascii_lower(texts))
    byte_map = [
        byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
    ]
    return Words.of(
        build_binary_column(offsets, np.array(byte_map, np.uint8)[data]).view(
            pa.string()
        )
    )


def _filter_bit_indices(terms: pa.Array) -> np.ndarray:
    return (hash_bytes(byte_strings(terms)) % np.uint64(_FILTER_BITS)).astype(np.int64)


def _extract_item_terms(batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        terms = _extract_terms(batch["text"])
        yield pa.record_batch(
            {
                "item_id": batch["item_id"].take(offsets_to_row_indices(terms.bounds)),
                "term": terms.distinct.take(terms.codes),
                "bit": _filter_bit_indices(terms.distinct)[terms.codes],
            }
        )


def _build_term_filter(query_terms: DataFrame) -> np.ndarray:
    """Build a fixed-size bitmap of query terms. The later join on term drops false positives."""
    mask = bit_or(expr("shiftleft(1L, int(bit & 63))"))
    nonzero_masks = query_terms.groupBy(shiftright("bit", 6)).agg(mask).toArrow()
    indices, masks = (column.to_numpy() for column in nonzero_masks.columns)
    bitmap = np.zeros(_FILTER_BITS // 64, np.int64)
    bitmap[indices] = masks
    return bitmap


def _build_inverted_index(
    bitmap: np.ndarray, block_bytes: int, batches: Batches
) -> Batches:
    """Yield one row per shard with its sorted IDs, size statistics and filtered posting lists."""
    for block in iter_releasing_memory(rebatch_by_size(batches, block_bytes)):
        for start in range(0, block.num_rows, SHARD_DOCS):
            shard = block.slice(start, SHARD_DOCS).sort_by("doc_id")
            terms = _extract_terms(shard["text"])
            posting_lists = _build_posting_lists(terms, bitmap)
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, shard.num_rows], shard["doc_id"]
                    ),
                    "documents": [np.count_nonzero(np.diff(terms.bounds))],
                    "terms": [len(terms.codes)],
                    "lists": pa.ListArray.from_arrays(
                        [0, len(posting_lists)], posting_lists
                    ),
                }
            )


def _build_posting_lists(terms: Words, bitmap: np.ndarray) -> pa.StructArray:
    bits = _filter_bit_indices(terms.distinct)
    in_filter = (bitmap[bits >> 6] >> (bits & 63) & 1).astype(bool)[terms.codes]
    term_doc_keys = (
        terms.codes[in_filter].astype(np.int64) * SHARD_DOCS
        + offsets_to_row_indices(terms.bounds)[in_filter]
    )
    term_doc_keys, term_freqs = np.unique(term_doc_keys, return_counts=True)
    codes, doc_freqs = np.unique(term_doc_keys // SHARD_DOCS, return_counts=True)
    doc_indices = term_doc_keys % SHARD_DOCS
    postings = np.rec.fromarrays(
        [doc_indices, term_freqs, np.diff(terms.bounds)[doc_indices]], _POSTING
    )
    columns = [
        terms.distinct.take(codes),
        build_binary_column(counts_to_offsets(doc_freqs), postings),
    ]
    return pa.StructArray.from_arrays(columns, ["term", "postings"])


def _assign_terms(
    query_terms: DataFrame,
    lists: DataFrame,
    documents: int,
    stages: int,
    bundle_items: int,
) -> DataFrame:
    """Return `item_ids`, `weight` and `stage` per bundle and query term found in the corpus."""
    num_bundles = max(
        1, math.ceil(query_terms.select("item_id").distinct().count() / bundle_items)
    )
    bundle = pmod(xxhash64("item_id"), lit(num_bundles)).alias("bundle")
    bundle_terms = query_terms.groupBy(bundle, "term").agg(
        collect_list("item_id").alias("item_ids")
    )

    doc_freq = F.sum(octet_length("postings")) / _POSTING.itemsize
    idf = log((2 * documents + 2) / (2 * doc_freq + 1))
    stage = greatest(stages - 1 - floor(idf / math.log(_STAGE_RATIO)), lit(0))
    term_stats = lists.groupBy("term").agg(
        floor(1000 * idf).alias("weight"), stage.alias("stage")
    )
    return checkpoint(lookup(bundle_terms, term_stats, "term", "inner"))
